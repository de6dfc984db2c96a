"""Strict parsers for staged string columns.

Each parser takes a SQL expression, usually a column name, and ignores leading and trailing spaces. The format is
validated with a regex before the cast because Spark's casts also accept exponents, tabs and partial dates.
Unparseable values become null, with ANSI mode on or off.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _cast_if_matches(text: str, pattern: str, value: str, data_type: str) -> Column:
    return F.expr(
        rf"CASE WHEN {text} RLIKE r'^ *+{pattern} *+\z' THEN try_cast({value} AS {data_type}) END"
    )


def parse_integer(text: str) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return _cast_if_matches(text, "[+-]?[0-9]++", text, "bigint")


def parse_mdy_date(text: str) -> Column:
    """Parse a valid month/day/year date with a four-digit year of 0001 or later."""
    year = f"substring_index(rtrim({text}), '/', -1)"
    month_and_day = f"replace(substring_index(ltrim({text}), '/', 2), '/', '-')"
    pattern = "[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}"
    return _cast_if_matches(
        text, pattern, f"concat({year}, '-', {month_and_day})", "date"
    )


def parse_decimal(text: str, whole_digits: int) -> Column:
    """Parse a number with up to 18 decimal places, without rounding it.

    The value must have at most `whole_digits` integer digits once rounded to two decimal places.
    """
    digit_lookahead = "(?=[.]?[0-9])"
    overflow_guard = f"(?!9{{{whole_digits}}}[.]99[5-9])"
    pattern = f"[+-]?{digit_lookahead}0*+{overflow_guard}[0-9]{{0,{whole_digits}}}+(?:[.][0-9]{{0,18}}+)?"
    return _cast_if_matches(text, pattern, text, "decimal(38,18)")

"""Test column expressions against hand-computed values. All names, numbers and malformed strings are synthetic."""

from datetime import date
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation
from itertools import product

import pytest
from pyspark.sql import functions as F

from staffhouse.functions.bands import band_number, count_bands_below
from staffhouse.functions.dates import calendar_attributes
from staffhouse.functions.money import exact_mean
from staffhouse.functions.parsing import parse_decimal, parse_mdy_date, parse_integer
from staffhouse.functions.text import MASKED_SSN, normalize_name
from staffhouse.warehouse.model import AGE_BANDS
from tests.records import make_df


def assert_expression_results(spark, expression, cases, schema="text string"):
    result_df = make_df(spark, [(value,) for value in cases], schema).select(
        "*", expression
    )
    assert dict(result_df.collect()) == cases


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_mode(request, configure):
    configure({"spark.sql.ansi.enabled": request.param})


def test_parse_integer(spark, either_mode):
    valid = {
        "16": 16,
        " 016 ": 16,
        "+7": 7,
        "-0": 0,
        "0" * 30 + "5": 5,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "+",
        "12.0",
        "E12",
        "1 2",
        "12\t",
        "12\n",
        "1e3",
        "١٢",
        "12L",
        str(2**63),
    ]
    assert_expression_results(
        spark, parse_integer("text"), valid | dict.fromkeys(invalid)
    )


def test_parse_mdy_date(spark, either_mode):
    valid = {
        "3/7/2015": date(2015, 3, 7),
        " 03/07/2015 ": date(2015, 3, 7),
        "2/29/2000": date(2000, 2, 29),
        "1/1/0001": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
    }
    invalid = [
        None,
        "",
        "2/29/1900",
        "4/31/2016",
        "13/1/2016",
        "0/1/2016",
        "1/1/0000",
        "3/7/15",
        "2015-03-07",
    ]
    assert_expression_results(
        spark,
        parse_mdy_date("text"),
        valid | dict.fromkeys([*invalid, "3/7/2015\n", "003/7/2015"]),
    )


def test_parse_decimal_preserves_precision_and_rejects_overflow_after_rounding(
    spark, either_mode
):
    valid = [
        "25.004",
        "-999.994",
        ".5",
        "5.",
        "+0",
        "000999",
        "999.99499",
        "0." + "0" * 17 + "1",
        "0" * 60 + "7",
    ]
    invalid = [
        None,
        "",
        ".",
        "-",
        "1000",
        "999.995",
        "-0999.999",
        "NaN",
        "1e2",
        "5,5",
        "1.2.3",
        "0." + "0" * 19,
    ]
    cases = {text: Decimal(text) for text in valid} | dict.fromkeys(invalid)
    assert_expression_results(spark, parse_decimal("text", whole_digits=3), cases)


def test_parse_decimal_matches_python_decimal_on_short_strings(spark):
    def reference_parse(text: str) -> Decimal | None:
        try:
            number = Decimal(text)
        except InvalidOperation:
            return None
        return (
            number
            if abs(number.quantize(Decimal("0.01"), ROUND_HALF_UP)) < 10
            else None
        )

    texts = [
        "".join(chars)
        for length in range(7)
        for chars in product("0459.- ", repeat=length)
    ]
    assert_expression_results(
        spark,
        parse_decimal("text", whole_digits=1),
        {text: reference_parse(text) for text in texts},
    )


def test_band_bounds_are_inclusive_and_gaps_are_unmatched(spark):
    ages = map(Decimal, ["-1", "0", "25", "25.004", "26", "65.5", "200", "200.01"])
    cases = dict(
        zip(
            ages,
            [
                (None, 0),
                (1, 0),
                (1, 0),
                (None, 1),
                (2, 1),
                (None, 5),
                (6, 5),
                (None, 6),
            ],
        )
    )
    assert_expression_results(
        spark,
        F.struct(band_number("age", AGE_BANDS), count_bands_below("age", AGE_BANDS)),
        cases,
        "age decimal(38,18)",
    )


def test_exact_mean_avoids_double_rounding(spark):
    amounts_df = spark.range(20_001).selectExpr(
        "CAST(if(id < 10000, 0.01, 0) AS decimal(12,2)) AS amount"
    )
    assert amounts_df.agg(
        exact_mean("amount"), F.round(F.avg("amount"), 2)
    ).first() == (Decimal(0), Decimal("0.01"))


def test_exact_mean_rounds_half_away_from_zero(spark):
    amounts_df = make_df(
        spark,
        [(Decimal("-0.01"),), (Decimal("-0.02"),), (None,)],
        "amount decimal(12,2)",
    )
    assert amounts_df.agg(exact_mean("amount")).first()[0] == Decimal("-0.02")


@pytest.mark.parametrize(
    "language, month, weekday", [("en", "March", "Saturday"), ("pt", "Março", "Sábado")]
)
def test_calendar_attributes(spark, language, month, weekday):
    attributes = F.struct(*calendar_attributes("day", language).values())
    assert_expression_results(
        spark,
        attributes,
        {date(2015, 3, 7): (2015, 1, 1, 3, month, 7, 6, weekday, True)},
        "day date",
    )


def test_ssn_mask(spark):
    assert_expression_results(
        spark,
        F.expr(MASKED_SSN),
        {"900-00-0001": "900***", "9": "9***", "": "***", None: None},
        "ssn string",
    )


def test_normalize_name_lowercases_and_strips_accents_and_punctuation(spark):
    cases = {
        "Zoë": "zoe",
        "Zoë\t": "zoe",
        "D'Ávila Jr.": "davilajr",
        "Аня": "аня",
        " - ": None,
        None: None,
    }
    assert_expression_results(spark, normalize_name("text"), cases)

"""Strictly parse CSV records into the 37 staging columns without altering any values.

Spark's built-in reader repairs stray quotes and cannot distinguish a quoted empty field from a missing one, so records
are matched against the CSV grammar instead.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffhouse.functions.text import count_occurrences
from staffhouse.operators.rows import filter_without_pushdown
from staffhouse.sources.tables import STAGING_COLUMNS

HEADER_NO = 1

# A field is either quoted, with inner quotes doubled, or unquoted. Possessive quantifiers keep matching linear-time.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'


def is_well_formed(text: Column) -> Column:
    """Check whether the text has exactly one valid field per staging column."""
    return text.rlike(
        rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(STAGING_COLUMNS) - 1}}}+\z"
    )


def separator_count(text: Column) -> Column:
    """Count the commas outside quotes in any sequence of fields, or return null if the text is malformed."""
    outside_quotes = F.regexp_replace(text, '"[^"]*+"', "")
    return F.when(
        text.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"),
        count_occurrences(outside_quotes, ","),
    )


def value_length(text: Column) -> Column:
    """Count the code points in the values of a well-formed record, without splitting it.

    Each pair of quotes delimits a quoted segment. Two adjacent segments indicate an escaped quote in the value.
    """
    escaped_quote_count = F.length(
        F.array_join(F.regexp_extract_all(text, F.lit('"[^"]*+"(?=("?))')), "")
    )
    return (
        F.length(text)
        - (len(STAGING_COLUMNS) - 1)
        - count_occurrences(text, '"')
        + escaped_quote_count
    )


def _parse_fields(text: Column) -> Column:
    """Split a well-formed record into fields and unquote them. An unquoted empty field becomes null."""

    def unquote(field: Column) -> Column:
        inner = F.substr(field, F.lit(2), F.length(field) - 2)
        return F.when(
            field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
        ).when(field != "", field)

    matched_fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.transform(
        F.when(text.contains('"'), matched_fields).otherwise(F.split(text, ",")),
        unquote,
    )


def parse_records(records_df: DataFrame) -> DataFrame:
    """Drop header rows and add the staging columns, which are null unless the record is `well_formed`.

    If the input already has a `well_formed` column, records are not validated again.
    """
    text = F.col("record_text")
    well_formed = (
        F.col("well_formed")
        if "well_formed" in records_df.columns
        else is_well_formed(text)
    )
    return (
        records_df.filter(F.col("record_no") != HEADER_NO)
        .select("file_name", "record_no", text, well_formed.alias("well_formed"))
        .withColumn("fields", F.when(F.col("well_formed"), _parse_fields(text)))
        .selectExpr(
            "*",
            *[
                f"get(fields, {position}) AS {column}"
                for position, column in enumerate(STAGING_COLUMNS)
            ],
        )
        .drop("fields")
    )


def select_staging_records(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed records as staging rows, with file name and record number as the first columns."""
    return filter_without_pushdown(parsed_df, F.col("well_formed")).drop(
        "record_text", "well_formed"
    )


def malformed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the malformed records with their raw text, for quarantine."""
    return filter_without_pushdown(parsed_df, ~F.col("well_formed")).select(
        "file_name", "record_no", "record_text"
    )

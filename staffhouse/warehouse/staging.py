"""Parse staged strings into typed values. Every load, audit and stream reads records through `parse_staged_rows`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.parsing import parse_decimal, parse_mdy_date, parse_integer
from staffhouse.sources.tables import EXTRACT, STAGING_COLUMNS, read_table

_RAISE_PERCENT_SQL = "replace(last_hike_percent, '%', '')"

# For each parsed column, the SQL condition under which its raw value counts as present.
HAS_VALUE_CONDITIONS = {
    "emp_id": "emp_id IS NOT NULL",
    "date_of_birth": "date_of_birth IS NOT NULL",
    "date_of_joining": "date_of_joining IS NOT NULL",
    "age_in_yrs": "age_in_yrs IS NOT NULL",
    "weight_in_kgs": "(weight_in_kgs != '') IS TRUE",
    "age_in_company": "(age_in_company != '') IS TRUE",
    "salary": "salary IS NOT NULL",
    "last_hike_percent": f"({_RAISE_PERCENT_SQL} != '') IS TRUE",
}


def typed_columns() -> dict[str, Column]:
    """Return the cleaning expression for each of the 17 staging columns used by the warehouse."""
    return {
        "emp_id": parse_integer("emp_id"),
        "name_prefix": F.trim("name_prefix"),
        "first_name": F.trim("first_name"),
        "last_name": F.trim("last_name"),
        "gender": F.expr("if(trim(gender) != '', upper(trim(gender)), 'U')"),
        "email": F.lower(F.trim("email")),
        "date_of_birth": parse_mdy_date("date_of_birth"),
        "age_in_yrs": parse_decimal("age_in_yrs", whole_digits=3),
        "weight_in_kgs": parse_decimal("weight_in_kgs", whole_digits=3),
        "date_of_joining": parse_mdy_date("date_of_joining"),
        "age_in_company": parse_decimal("age_in_company", whole_digits=3),
        "salary": parse_decimal("salary", whole_digits=10),
        "last_hike_percent": parse_decimal(_RAISE_PERCENT_SQL, whole_digits=3),
        "ssn": F.trim("ssn"),
        "city": F.trim("city"),
        "state": F.upper(F.trim("state")),
        "region": F.trim("region"),
    }


def parse_staged_rows(staged_df: DataFrame) -> DataFrame:
    """Clean and cast staged records without dropping rows. Unparseable IDs, dates and numbers become null.

    Columns outside the staging schema, such as a file name or change ID, pass through as the leading columns.
    """
    passthrough_columns = [
        column for column in staged_df.columns if column not in STAGING_COLUMNS
    ]
    return staged_df.select(
        *passthrough_columns,
        *[expr.alias(name) for name, expr in typed_columns().items()],
    )


def parse_staged_rows_with_errors(staged_df: DataFrame) -> DataFrame:
    """Apply `parse_staged_rows` and add `unreadable`: the comma-separated columns that failed to parse, or null."""
    has_value_flags = {
        f"_holds_{column}": F.expr(condition)
        for column, condition in HAS_VALUE_CONDITIONS.items()
    }
    errors_sql = ", ".join(
        f"if(_holds_{column} AND {column} IS NULL, '{column}', NULL)"
        for column in HAS_VALUE_CONDITIONS
    )
    typed_df = parse_staged_rows(staged_df.withColumns(has_value_flags))
    return typed_df.withColumn(
        "unreadable", F.expr(f"nullif(concat_ws(',', {errors_sql}), '')")
    ).drop(*has_value_flags)


def staging_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the current extract and return its cleaned, typed rows."""
    return parse_staged_rows(read_table(spark, folder, EXTRACT))

"""Column-level data quality checks on a staged extract. Each uses a single scan and exposes no PII."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.dates import calendar_attributes
from staffhouse.functions.parsing import parse_mdy_date
from staffhouse.operators.rows import filter_without_pushdown
from staffhouse.sources.tables import (
    EXTRACT,
    STAGING_COLUMNS,
    literal_table,
    read_table,
)
from staffhouse.warehouse.staging import HAS_VALUE_CONDITIONS, typed_columns

# Maps each precomputed hire-date column to its expected value, as SQL over the calendar attributes.
_HIRE_COLUMNS = {
    "quarter_of_joining": "concat('Q', trimestre)",
    "half_of_joining": "concat('H', semestre)",
    "year_of_joining": "ano",
    "month_of_joining": "mes",
    "month_name_of_joining": "nome_mes",
    "short_month": "left(nome_mes, 3)",
    "day_of_joining": "dia",
    "dow_of_joining": "nome_dia_semana",
    "short_dow": "left(nome_dia_semana, 3)",
}


def _count_per_column(
    df: DataFrame, count_exprs: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    """Evaluate `count_exprs` in a single aggregation and return one row per column with its named counts."""
    entries = [
        F.struct(
            F.lit(column).alias("column_name"),
            *[count.alias(name) for name, count in column_counts.items()],
        )
        for column, column_counts in count_exprs.items()
    ]
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def count_unparseable_values(staged_df: DataFrame) -> DataFrame:
    """Count, per typed column, the values `checked` and the malformed or out-of-range ones (`violations`)."""
    typed_cols = typed_columns()
    count_exprs = {
        column: {
            "checked": F.count(column),
            "violations": F.count_if(
                F.expr(has_value_sql) & typed_cols[column].isNull()
            ),
        }
        for column, has_value_sql in HAS_VALUE_CONDITIONS.items()
    }
    return _count_per_column(staged_df, count_exprs)


def count_missing_values(staged_df: DataFrame) -> DataFrame:
    """Count, per required fact column, the `source_nulls` and all rows without a usable value (`violations`)."""
    typed_cols = typed_columns()
    missing_conditions = {
        c: typed_cols[c].isNull()
        for c in ("emp_id", "salary", "date_of_joining", "date_of_birth", "age_in_yrs")
    }
    missing_conditions |= {
        column: typed_cols[column].isNull() | (typed_cols[column] == "")
        for column in ("city", "state")
    }
    count_exprs = {
        column: {
            "source_nulls": F.count_if(F.isnull(column)),
            "violations": F.count_if(is_missing),
        }
        for column, is_missing in missing_conditions.items()
    }
    return _count_per_column(staged_df, count_exprs)


def profile_columns(staged_df: DataFrame) -> DataFrame:
    """Return each staging column's null, blank and padded counts, exact distinct count and maximum length."""
    stack_args = ", ".join(
        f"{position}, {column}" for position, column in enumerate(STAGING_COLUMNS)
    )
    unpivoted_df = staged_df.selectExpr(
        f"stack({len(STAGING_COLUMNS)}, {stack_args}) AS (position, value)"
    )
    count_exprs = {
        "nulls": "sum(count) FILTER (WHERE value IS NULL)",
        "blanks": "sum(count) FILTER (WHERE trim(value) = '')",
        "padded": "sum(count) FILTER (WHERE trim(value) NOT IN ('', value))",
        "distinct_values": "count(value)",
    }
    profiles_df = (
        unpivoted_df.groupBy("position", "value")
        .count()
        .groupBy("position")
        .agg(
            *[F.expr(sql).alias(name) for name, sql in count_exprs.items()],
            F.max(F.length("value")).alias("max_length"),
        )
    )
    column_names_df = literal_table(
        staged_df.sparkSession,
        enumerate(STAGING_COLUMNS),
        "position int, column_name string",
    )
    return (
        column_names_df.join(profiles_df, "position", "left")
        .drop("position")
        .fillna(0, list(count_exprs))
    )


def check_hire_column_consistency(staged_df: DataFrame) -> DataFrame:
    """Count missing, matching and mismatched values per precomputed hire-date column, for rows with a valid hire date.

    The ten columns have few distinct combinations, so rows are pre-aggregated by combination before parsing.
    """
    combinations_df = staged_df.groupBy("date_of_joining", *_HIRE_COLUMNS).count()
    parsed_df = combinations_df.withColumn("hired", parse_mdy_date("date_of_joining"))
    parsed_df = filter_without_pushdown(parsed_df, F.isnotnull("hired")).withColumns(
        calendar_attributes("hired")
    )

    def count_rows_where(condition: str) -> Column:
        return F.expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

    count_exprs = {}
    for column, expected in _HIRE_COLUMNS.items():
        match_condition = (
            f"lower(trim(LEADING '0' FROM trim({column}))) = lower(string({expected}))"
        )
        count_exprs[column] = {
            "missing": count_rows_where(f"coalesce(trim({column}), '') = ''"),
            "agreeing": count_rows_where(match_condition),
            "disagreeing": count_rows_where(
                f"trim({column}) != '' AND NOT {match_condition}"
            ),
        }
    return _count_per_column(parsed_df, count_exprs)


def audit_types(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current extract's values that a strict load could not convert or store."""
    return count_unparseable_values(read_table(spark, folder, EXTRACT))


def audit_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Count the current extract's rows that are missing a value required by the fact table."""
    return count_missing_values(read_table(spark, folder, EXTRACT))


def staging_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile all 37 columns of the current extract before it is loaded."""
    return profile_columns(read_table(spark, folder, EXTRACT))


def hire_columns_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the current extract's nine precomputed hire-date columns against the calendar."""
    return check_hire_column_consistency(read_table(spark, folder, EXTRACT))

"""Single-pass estimates using mergeable sketches, for when an exact result does not justify a full shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.functions.money import AMOUNT_TYPE, to_cents
from staffhouse.operators.frequency import find_frequent_items, sketch_merge_key
from staffhouse.warehouse.facts import extract_facts
from staffhouse.warehouse.staging import staging_typed


def estimate_distinct_employees(facts: DataFrame) -> DataFrame:
    """Cube by state and hire year, returning exact row counts and HyperLogLog distinct id counts (about 1% error)."""
    group_cols = [
        F.col("state").alias("estado"),
        F.year("data_admissao").alias("ano_admissao"),
    ]
    sketches = facts.groupBy(*group_cols).agg(
        F.count("*").alias("facts"), F.hll_sketch_agg("emp_id", 14).alias("ids")
    )
    return sketches.cube("estado", "ano_admissao").agg(
        F.sum("facts").alias("qtd_linhas"),
        F.hll_sketch_estimate(F.hll_union_agg("ids")).alias("qtd_estimada"),
    )


def estimate_salary_quantiles(
    facts: DataFrame,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
    sketch_size: int = 8000,
) -> DataFrame:
    """Estimate salary percentiles per state and overall (null state) using KLL sketches.

    Each estimate is an observed salary with a rank error of up to about 3/`sketch_size`.
    """
    partial_sketches = facts.groupBy("state", sketch_merge_key()).agg(
        F.kll_sketch_agg_bigint(to_cents("salario"), sketch_size)
    )
    merged_sketch = F.kll_merge_agg_bigint("sketch", sketch_size).alias("sketch")
    ranks = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)), F.kll_sketch_get_quantile_bigint("sketch", ranks)
    )
    return (
        partial_sketches.toDF("estado", "merger", "sketch")
        .rollup("estado")
        .agg(merged_sketch)
        .select(
            "estado",
            F.kll_sketch_get_n_bigint("sketch").alias("qtd_funcionarios"),
            F.explode(estimates),
        )
        .selectExpr(
            "estado",
            "key AS percentil",
            "qtd_funcionarios",
            f"CAST(value * 0.01 AS {AMOUNT_TYPE}) AS salario",
        )
    )


def find_frequent_values(
    typed_rows: DataFrame,
    columns: Sequence[str] = ("emp_id", "email", "ssn", "city", "state"),
    min_support: float = 0.0025,
) -> DataFrame:
    """Find each column's non-empty values that occur in at least `min_support` of all rows (+/- `min_support` / 10)."""
    frequent_items = find_frequent_items(
        typed_rows,
        {column: f"nullif(string({column}), '')" for column in columns},
        min_support,
    )
    return frequent_items.selectExpr("name AS column_name", "value", "estimated_rows")


def approx_distinct_employees(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct employees, as opposed to fact rows, per state and hire year."""
    return estimate_distinct_employees(extract_facts(spark, folder))


def approx_salary_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate salary percentiles for dashboards and for choosing new band bounds."""
    return estimate_salary_quantiles(extract_facts(spark, folder))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Detect placeholder identifiers and high-frequency locations in the current extract before they skew a load."""
    return find_frequent_values(staging_typed(spark, folder))

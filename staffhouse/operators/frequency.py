"""Approximate frequent items (heavy hitters), computed in one scan without shuffling the input rows."""

from collections.abc import Mapping
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def sketch_merge_key() -> Column:
    """Return a grouping key for merging sketches in two stages, so that no task receives every partition's sketch."""
    return F.spark_partition_id() % 64


def find_frequent_items(
    df: DataFrame, exprs: Mapping[str, str], share: float
) -> DataFrame:
    """For each named SQL expression, return the non-null values that occur in at least `share` of the rows.

    Frequencies are accurate to within a tenth of `share`. The output columns are `name`, `value`, `estimated_rows`
    and `all_rows`. All expressions must have the same type.
    """
    # A sketch that tracks k items has a count error of at most 3.5 / k of the total row count.
    max_tracked = ceil(35 / share)
    top_k = ceil(2 / share)
    partial_sketches = df.groupBy(sketch_merge_key()).agg(
        F.count("*").alias("n"),
        *[
            F.expr(f"approx_top_k_accumulate({expr}, {max_tracked}) AS _{name}")
            for name, expr in exprs.items()
        ],
    )
    stack_args = ", ".join(f"'{name}', _{name}" for name in exprs)
    top_items_sql = (
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimated_rows)"
    )
    return (
        partial_sketches.selectExpr(
            "n", f"stack({len(exprs)}, {stack_args}) AS (name, sketch)"
        )
        .groupBy("name")
        .agg(
            F.sum("n").alias("all_rows"),
            F.expr(f"approx_top_k_combine(sketch, {max_tracked}) AS sketch"),
        )
        .selectExpr("name", top_items_sql, "all_rows")
        .filter(f"value IS NOT NULL AND estimated_rows >= all_rows * {share}")
    )

"""Exact ranks and percentiles of amounts with two decimal places, for groups of any size.

Rows are first counted per distinct amount. Running totals are then computed at two levels: within buckets of
`BUCKET_WIDTH`, which hold at most 100 amounts per unit of width, and across a group's buckets (fewer than 5,000 for
salaries). Neither window grows with the row count.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_WIDTH = 2048


def with_running_totals(
    df: DataFrame, group_cols: Sequence[str], value_col: str, weight_cols: Sequence[str]
) -> DataFrame:
    """Add `<weight>_below`, the sum over lower values in the group, and `<weight>_total`, the group total.

    `df` must have one row per group and non-null value.
    """
    bucketed = df.withColumn(
        "_bucket", F.expr(f"CAST({value_col} AS bigint) DIV {BUCKET_WIDTH}")
    )
    group_window = Window.partitionBy(*group_cols).orderBy("_bucket")
    unbounded_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Each bucket starts with a null-valued offset row that holds the total weight of all lower buckets.
    bucket_offsets = (
        bucketed.groupBy(*group_cols, "_bucket")
        .agg(*[F.sum(weight).alias(weight) for weight in weight_cols])
        .select(
            *group_cols,
            "_bucket",
            *[
                F.sum(weight).over(unbounded_window).alias(f"{weight}_total")
                for weight in weight_cols
            ],
            *[
                (F.sum(weight).over(group_window) - F.col(weight)).alias(weight)
                for weight in weight_cols
            ],
        )
    )
    bucket_window = (
        Window.partitionBy(*group_cols, "_bucket")
        .orderBy(F.asc_nulls_first(value_col))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    group_totals = {
        f"{weight}_total": F.first(f"{weight}_total").over(bucket_window)
        for weight in weight_cols
    }
    running_totals = {
        f"{weight}_below": F.sum(weight).over(bucket_window) - F.col(weight)
        for weight in weight_cols
    }
    combined = bucketed.unionByName(bucket_offsets, allowMissingColumns=True)
    return (
        combined.withColumns(group_totals | running_totals)
        .filter(F.col(value_col).isNotNull())
        .drop("_bucket")
    )


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """For each group and value, count the rows at that value (`n`), below it (`n_below`) and in total (`n_total`)."""
    return with_running_totals(
        df.groupBy(*group_cols, value_col).agg(F.count("*").alias("n")),
        group_cols,
        value_col,
        ["n"],
    )


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
) -> DataFrame:
    """Return each group's row count `n`, `mean`, and one linearly interpolated percentile per entry of `percents`."""

    def value_at_rank(rank: str) -> str:
        return f"max({value_col}) FILTER (WHERE n_below <= {rank})"

    percentiles = []
    for name, percent in percents.items():
        rank = f"(n_total - 1) * {percent} DIV 100"
        fraction = f"CAST((max(n_total) - 1) * {percent} % 100 AS decimal(2,0)) * 0.01"
        low = value_at_rank(rank)
        high = value_at_rank(f"{rank} + 1")
        percentiles.append(
            F.expr(f"CAST({low} + ({high} - {low}) * {fraction} AS double) AS {name}")
        )
    mean = F.expr(f"CAST(sum({value_col} * n) AS double) / sum(n) AS mean")
    return (
        compute_value_ranks(df, group_cols, value_col)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n"), mean, *percentiles)
    )

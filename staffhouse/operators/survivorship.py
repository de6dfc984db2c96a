"""Survivorship rules for deduplicating to one row per key.

Both operators are aggregations, so they benefit from partial aggregation before the shuffle. A window would send
all rows of a hot key to one task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def min_per_column(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the minimum non-null value per key, computed independently for each column."""
    return df.groupBy(*keys).agg(*[F.min(column).alias(column) for column in columns])


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key according to `order_by`."""
    value_columns_sql = ", ".join(column for column in df.columns if column not in keys)
    latest_row = F.expr(
        f"max_by(struct({value_columns_sql}), struct({', '.join(order_by)})) AS latest"
    )
    return (
        df.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "latest.*")
        .selectExpr(*df.columns)
    )

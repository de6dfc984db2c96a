"""Compute global running totals without a single-partition window."""

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffhouse.operators.ordering import POSITION, PARTITION_ID, sort_into_partitions


def with_offset(
    df: DataFrame, order_by: list[str], size: Column, output_column: str
) -> DataFrame:
    """Add `output_column`, the sum of `size` over preceding rows by `order_by`. Collects only partition totals."""
    partitioned_df = sort_into_partitions(df, order_by)
    partition_totals = dict(
        partitioned_df.groupBy(PARTITION_ID).agg(F.sum(size)).collect()
    )
    prefix_sums = [0]
    for partition_id in range(max(partition_totals, default=0)):
        prefix_sums.append(prefix_sums[-1] + partition_totals.get(partition_id, 0))
    running_total = F.sum(size).over(
        Window.partitionBy(PARTITION_ID)
        .orderBy(POSITION)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partition_offset = F.from_json(F.lit(json.dumps(prefix_sums)), "array<bigint>")[
        F.col(PARTITION_ID)
    ]
    return partitioned_df.withColumn(
        output_column, partition_offset + running_total - size
    )

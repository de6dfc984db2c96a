"""Row numbering, lead/lag and as-of joins that avoid single-partition windows over the full dataset.

Rows are sorted into evenly sized range partitions. Each partition is processed locally and needs only one or
two boundary rows from each of the others.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staffhouse.operators.rows import union_all
from staffhouse.sources.scratch import materialize

PARTITION_ID = "_slice"
POSITION = "_position"


def sort_into_partitions(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort (nulls last) and materialize, adding `PARTITION_ID` and a `POSITION` that is consecutive per partition.

    Materializing pins the sampled range boundaries, so executor loss cannot move a row to another partition. The
    source partition ID breaks ties, which spreads even a large group of duplicate rows over many partitions.
    """
    sort_columns = [F.asc_nulls_last(column) for column in order_by]
    sorted_df = (
        df.withColumn("_source", F.spark_partition_id())
        .orderBy(*sort_columns, "_source")
        .drop("_source")
    )
    return materialize(
        sorted_df.withColumns(
            {
                PARTITION_ID: F.spark_partition_id(),
                POSITION: F.monotonically_increasing_id(),
            }
        )
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> DataFrame:
    """Prepend a column `name` with consecutive row numbers, ordered by `order_by` and starting at `after` + 1."""
    return add_row_numbers_with_max(df, order_by, name, after)[0]


def add_row_numbers_with_max(
    df: DataFrame, order_by: Sequence[str], name: str, after: int = 0
) -> tuple[DataFrame, int]:
    """Return the result of `add_row_numbers` and the highest row number, or `after` if the input is empty."""
    sorted_df = sort_into_partitions(df, order_by)
    offsets, max_row_number = [], after
    for partition_id, min_position, row_count in sorted(
        sorted_df.groupBy(PARTITION_ID).agg(F.min(POSITION), F.count("*")).collect()
    ):
        offsets += [0] * (partition_id - len(offsets)) + [
            max_row_number + 1 - min_position
        ]
        max_row_number += row_count
    offset = F.from_json(F.lit(json.dumps(offsets)), "array<bigint>")[
        F.col(PARTITION_ID)
    ]
    return (
        sorted_df.select((F.col(POSITION) + offset).alias(name), "*").drop(
            PARTITION_ID, POSITION
        ),
        max_row_number,
    )


def with_adjacent_value(
    sorted_df: DataFrame, keys: Sequence[str], value: Column, name: str, offset: int
) -> DataFrame:
    """Add `value` from the next (`offset` 1) or previous (`offset` -1) row with the same key, or null if none exists.

    `sorted_df` must come from `sort_into_partitions`, ordered by `keys` first. It may have been filtered afterwards.
    """
    df = sorted_df.withColumn("_value", value)
    row_struct = F.struct(POSITION, *keys, "_value")
    boundary_rows = F.array_distinct(
        F.array(F.min_by(row_struct, POSITION), F.max_by(row_struct, POSITION))
    )
    boundaries_df = (
        df.groupBy(PARTITION_ID)
        .agg(boundary_rows.alias("ends"))
        .select(PARTITION_ID, F.inline("ends"))
    )

    def adjacent_value(column: str, *partition_by: str) -> Column:
        return F.lead(column, offset).over(
            Window.partitionBy(*partition_by).orderBy(POSITION)
        )

    cross_partition_df = (
        boundaries_df.select(
            POSITION,
            PARTITION_ID,
            adjacent_value(PARTITION_ID, *keys).alias("_other"),
            adjacent_value("_value", *keys).alias(name),
        )
        .filter(F.col("_other") != F.col(PARTITION_ID))
        .select(POSITION, name)
    )
    within_partition_df = df.withColumn(
        "_within", adjacent_value("_value", PARTITION_ID, *keys)
    )
    # Safe to broadcast: `cross_partition_df` has at most one row per partition.
    joined_df = within_partition_df.join(
        F.broadcast(cross_partition_df), POSITION, "left"
    )
    return joined_df.withColumn(name, F.coalesce(name, "_within")).drop(
        "_value", "_within"
    )


def as_of_join(
    df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    at: str,
    since: str,
    name: str,
) -> DataFrame:
    """Join each row to the latest version of its key with `since` <= `at`, added as the struct column `name`.

    `history_df` must have one row per key and time. Both inputs are sorted together and versions are forward-filled
    by a per-partition window, seeded with the last version from earlier partitions. Each row matches at most once.
    """
    left_df = df.select(
        *keys,
        F.col(at).alias("_time"),
        F.lit(1).alias("_turn"),
        F.struct("*").alias("_row")
    )
    right_df = history_df.select(
        *keys,
        F.col(since).alias("_time"),
        F.lit(0).alias("_turn"),
        F.struct("*").alias(name)
    )
    sorted_df = sort_into_partitions(
        union_all([left_df, right_df]), [*keys, "_time", "_turn"]
    )

    row_struct = F.struct(POSITION, *keys, name)
    boundary_rows = F.array(
        F.min_by(row_struct, POSITION),
        F.max_by(row_struct, F.when(F.isnotnull(name), F.col(POSITION))),
    )
    boundaries_df = (
        sorted_df.groupBy(PARTITION_ID)
        .agg(F.array_compact(boundary_rows).alias("ends"))
        .select(PARTITION_ID, F.inline("ends"))
    )

    def forward_fill(*partition_by: str) -> Column:
        return F.last(name, ignorenulls=True).over(
            Window.partitionBy(*partition_by).orderBy(POSITION)
        )

    seeded_df = union_all(
        [sorted_df, boundaries_df.withColumn(name, forward_fill(*keys))]
    )
    return (
        seeded_df.withColumn(name, forward_fill(PARTITION_ID, *keys))
        .filter(F.isnotnull("_row"))
        .select("_row.*", name)
    )

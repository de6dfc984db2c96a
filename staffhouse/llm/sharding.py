"""Bin-pack documents into shards using best-fit decreasing, without splitting a group across shards.

Groups are placed largest first, each into the shard with the least free space that fits it. The algorithm is sequential,
but groups of equal size are interchangeable. Spark therefore computes the group sizes, the driver packs their histogram,
and Spark assigns groups to shards by rank. A corpus of n bytes has fewer than sqrt(2n) distinct sizes.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.llm.capacity_tree import CapacityTree
from staffhouse.llm.corpus import read_documents, text_or_empty
from staffhouse.llm.tasks import shuffles_freed
from staffhouse.operators.lookup import HotKeys, broadcast_if_small, skew_join
from staffhouse.operators.ordering import add_row_numbers
from staffhouse.sources.scratch import materialize

_RANKS_PER_CELL = 256
_MAX_BROADCAST_SHARDS = 1_000_000


class Placement(NamedTuple):
    """A shard assignment for equal-sized groups with global, 1-based ranks from `first` to `last` inclusive."""

    group_size: int
    first: int
    last: int
    shard: int


def best_fit_decreasing(
    histogram: Sequence[tuple[int, int]], capacity: int
) -> list[Placement]:
    """Pack a descending (size, group count) histogram into shards of `capacity`. Oversized groups each get a shard."""
    open_shards = CapacityTree()
    placements = []
    num_shards = 0
    num_placed = 0
    for size, num_remaining in histogram:
        while num_remaining:
            free_space, shard = open_shards.take_tightest(size) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            # This shard remains the best fit for as long as it has space for this size.
            num_to_place = min(num_remaining, free_space // size)
            placements.append(
                Placement(size, num_placed + 1, num_placed + num_to_place, shard)
            )
            open_shards.add(free_space - num_to_place * size, shard)
            num_placed = num_placed + num_to_place
            num_remaining = num_remaining - num_to_place
    return placements


def find_shard_capacity(histogram: Sequence[tuple[int, int]], shards: int) -> int:
    """Find a capacity that needs at most `shards` shards, trying an even split first and then binary search."""
    remaining_size = sum(size * num_groups for size, num_groups in histogram)
    remaining_shards = shards
    for size, num_groups in histogram:
        if size * remaining_shards <= remaining_size or num_groups >= remaining_shards:
            break
        remaining_size = remaining_size - size * num_groups
        remaining_shards = remaining_shards - num_groups
    min_capacity = max(-(-remaining_size // remaining_shards), 1)

    def fits(slack: int) -> bool:
        return all(
            placement.shard < shards
            for placement in best_fit_decreasing(histogram, min_capacity + slack)
        )

    low, high = -1, 0
    while not fits(high):
        low, high = high, 4 * high + 1
    return min_capacity + bisect_left(range(high), True, low + 1, key=fits)


def assign_shards(
    docs: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
) -> DataFrame:
    """Add or replace `size`, `shard` and `slot`, keeping all rows and all other columns.

    Pass either the shard `capacity` in bytes, to heuristically minimize the shard count, or the number of `shards`, to
    balance their sizes. Rows with the same `group` key, by default the text, go to the same shard. A row's size is the
    UTF-8 length of its text plus 1. `slot` is the 0-based row index within a shard, ordered by `doc_id`, nulls last.

    Null text is treated as empty, and duplicate rows each get a slot. A group that exceeds the capacity gets its own
    shard; with few groups, some shards stay empty. Equal-sized groups are ordered by digest. Empty input produces empty
    output.
    """
    size = F.octet_length(text_or_empty()).cast("bigint") + 1
    digest = F.unhex(
        F.sha2(text_or_empty() if group is None else group.cast("string"), 256)
    )
    return pack_rows(docs, size, digest, capacity, shards)


def pack_rows(
    df: DataFrame,
    size: Column,
    group: Column,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Shard any rows with a `doc_id`, positive `size` and short `group` key, e.g. a manifest. See `assign_shards`."""
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    spark = df.sparkSession
    sized_df = df.select(
        F.struct("*").alias("row"), "doc_id", size.alias("size"), group.alias("group")
    )
    with shuffles_freed(spark):
        totals_df = sized_df.groupBy("group").agg(
            F.sum("size").alias("group_size"), F.count("*").alias("count")
        )
        groups_df = add_row_numbers(
            totals_df.withColumn("order", -F.col("group_size")),
            ["order", "group"],
            "rank",
        )
        size_counts = (
            groups_df.groupBy("group_size")
            .count()
            .toArrow()
            .sort_by([("group_size", "descending")])
        )
        histogram = list(
            zip(size_counts["group_size"].to_pylist(), size_counts["count"].to_pylist())
        )
        plan_df = _placements_to_df(
            spark,
            best_fit_decreasing(
                histogram, capacity or find_shard_capacity(histogram, shards)
            ),
        )

        binned_plan_df = plan_df.selectExpr(
            "*",
            f"explode(sequence(first div {_RANKS_PER_CELL}, last div {_RANKS_PER_CELL})) cell",
        )
        binned_groups_df = groups_df.selectExpr(
            "*", f"rank div {_RANKS_PER_CELL} AS cell"
        )
        group_shards_df = (
            binned_groups_df.join(binned_plan_df, ["group_size", "cell"])
            .filter("rank BETWEEN first AND last")
            .select("group", "shard")
        )
        assigned_df = skew_join(
            sized_df,
            group_shards_df,
            ["group"],
            hot=HotKeys.from_counts(groups_df, ["group"]),
        )
        numbered_df = add_row_numbers(
            assigned_df, ["shard", "doc_id", "group"], "number"
        )
        shard_starts_df = materialize(
            numbered_df.groupBy("shard").agg(F.min("number").alias("first"))
        )
    joined_df = numbered_df.join(
        broadcast_if_small(shard_starts_df, _MAX_BROADCAST_SHARDS), "shard"
    )
    added_columns = {
        "size": F.col("size"),
        "shard": F.col("shard").cast("int"),
        "slot": F.col("number") - F.col("first"),
    }
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_columns
    ]
    return joined_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in added_columns.items()),
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write the output of `assign_shards` to a new folder as Parquet, partitioned by shard."""
    assigned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(folder)


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest of eight shards balanced by byte size, with identical texts in the same shard."""
    text = text_or_empty().cast("binary")
    manifest_df = read_documents(spark, folder).select(
        "doc_id",
        (F.length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
    )
    return pack_rows(
        materialize(manifest_df), F.col("size"), F.col("digest"), shards=8
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _placements_to_df(spark: SparkSession, placements: list[Placement]) -> DataFrame:
    columns = {
        name: pa.array(
            [getattr(placement, name) for placement in placements], pa.int64()
        )
        for name in Placement._fields
    }
    return spark.createDataFrame(pa.table(columns))

"""Many-to-one lookup joins on skewed keys.

Skew is handled in two ways. Keys detected by `HotKeys` are salted. Any remaining skew is left to adaptive query
execution (AQE), using a plan shape that lets it split skewed partitions.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.frequency import find_frequent_items
from staffhouse.sources.scratch import materialize

_MIN_HOT_KEY_ROWS = 100


@dataclass(frozen=True)
class HotKeys:
    """The hashes of skewed join keys, each paired with its number of salt buckets (`lanes`).

    Each row is assigned one salt, and its matching lookup row is replicated for every salt. The choice of keys
    affects only the load balance of a join, never its result.
    """

    lanes: Sequence[tuple[int, int]] = ()

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Detect up to about 1,000 hot keys in one scan. Each salt bucket holds a quarter of an average partition."""
        total_buckets = 4 * int(
            df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys = find_frequent_items(
            df,
            {"key": f"xxhash64({', '.join(keys)})"},
            share=max(1 / total_buckets, 0.001),
        )
        return cls(
            [
                (key, ceil(total_buckets * count / total))
                for _, key, count, total in hot_keys.collect()
            ]
        )

    @classmethod
    def from_counts(
        cls, counts: DataFrame, keys: Sequence[str], count_col: str = "count"
    ) -> "HotKeys":
        """Detect hot keys from a materialized table of row counts per key."""
        total_buckets = 4 * int(
            counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        total, max_count = counts.agg(F.sum(count_col), F.max(count_col)).first()
        threshold = max((total or 0) * max(1 / total_buckets, 0.001), _MIN_HOT_KEY_ROWS)
        if (max_count or 0) <= threshold:
            return cls()
        hot_keys = counts.filter(F.col(count_col) > threshold).select(
            F.xxhash64(*keys), count_col
        )
        return cls(
            [
                (key, ceil(total_buckets * count / total))
                for key, count in hot_keys.collect()
            ]
        )

    def one_lane(self, keys: Sequence[str], salt_expr: str) -> str:
        """Return SQL that assigns a row's salt from the integer expression `salt_expr`."""
        return (
            f"int(pmod({salt_expr}, {self._lane_count(keys)}))" if self.lanes else "0"
        )

    def every_lane(self, keys: Sequence[str]) -> str:
        """Return SQL that explodes a row into one copy per salt of its key."""
        return (
            f"explode(sequence(0, {self._lane_count(keys)} - 1))" if self.lanes else "0"
        )

    def _lane_count(self, keys: Sequence[str]) -> str:
        entries = ", ".join(f"{key}L, {num_buckets}" for key, num_buckets in self.lanes)
        return (
            f"coalesce(try_element_at(map({entries}), xxhash64({', '.join(keys)})), 1)"
        )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys = HotKeys(),
) -> DataFrame:
    """Join `df` to `lookup` on `keys` with null-safe equality, salting `hot` keys to spread them across tasks.

    Spark splits a skewed partition only if both join inputs come directly from a shuffle, which is not true of an
    aggregate joined on its own grouping keys. The null-safe comparison hashes differently, so `lookup` is reshuffled
    and the split applies. There is no broadcast hint: Spark broadcasts `lookup` only if it is small enough.
    """
    if hot.lanes:
        # The salt depends only on the row and its partition, so task retries assign the same salts.
        salt_expr = f"bigint(hash({', '.join(df.columns)})) + spark_partition_id()"
        salted = df.selectExpr("*", f"{hot.one_lane(keys, salt_expr)} AS _lane")
        replicated = lookup.selectExpr("*", f"{hot.every_lane(keys)} AS _lane")
        return skew_join(salted, replicated, [*keys, "_lane"], how).drop("_lane")
    key_aliases = {key: f"_member_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(
            f"{key} <=> {lookup_key}" for key, lookup_key in key_aliases.items()
        )
    )
    return df.join(lookup.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def find_missing_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `batch` whose key is not in the much larger `existing` table.

    A plain anti join would shuffle the large table. Semi-joining it to the batch's keys first requires only a scan.
    """
    matched_keys = existing.select(*keys).join(
        batch.select(*keys), list(keys), "left_semi"
    )
    return batch.join(matched_keys, list(keys), "left_anti")


def split_by_group_size(
    df: DataFrame, key: str, max_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose non-null key occurs at most `max_rows` times, and the rest.

    Counting reads only the key column.
    """
    oversized_keys = materialize(
        df.groupBy(key).count().filter(F.col("count") > max_rows).select(key)
    )
    return df.join(oversized_keys, key, "left_anti"), df.join(
        oversized_keys, key, "left_semi"
    )


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows. Intended for materialized tables with narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df

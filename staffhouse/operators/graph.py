"""Graph operators for grouping nodes by shared keys and finding connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffhouse.operators.lookup import skew_join, split_by_group_size
from staffhouse.sources.scratch import materialize


def find_small_groups(
    df: DataFrame, keys: Sequence[str], member_col: str, max_size: int
) -> DataFrame:
    """Return the keys with between two and `max_size` distinct members, with those `members` as an array.

    Keys that occur only once, as most identifiers do, are filtered out by counting hashes. For the rest,
    `max_size + 1` members are enough to detect an oversized group, so no task emits more than that per key.
    """
    hashed = df.select(*keys, member_col, F.xxhash64(*keys).alias("_hash"))
    _, duplicates = split_by_group_size(hashed, "_hash", max_rows=1)
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(member_col))
    capped = (
        duplicates.drop("_hash")
        .distinct()
        .withColumn("_place", row_number)
        .filter(F.col("_place") <= max_size + 1)
    )
    groups = capped.groupBy(*keys).agg(F.collect_list(member_col).alias("members"))
    return groups.filter(F.array_size("members").between(2, max_size))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` of a two-column edge list with its `component` (minimum node ID) and component `size`.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each node merges into its lowest-hash neighbour, which shrinks the graph by a constant factor regardless of
    topology. Even long chains take logarithmically many iterations, and finished components drop out immediately.
    """
    edges = materialize(_distinct_links(edges.toDF("a", "b")))
    mappings = []
    while not mappings or not edges.isEmpty():
        mapping = _pick_representatives(edges, seed=len(mappings))
        mappings.append(mapping)
        relabelled = skew_join(
            skew_join(edges, mapping.toDF("a", "new_a"), ["a"]),
            mapping.toDF("b", "new_b"),
            ["b"],
        )
        edges = materialize(
            _distinct_links(relabelled.selectExpr("new_a AS a", "new_b AS b"))
        )

    roots = mappings.pop()
    for mapping in reversed(mappings):
        joined = skew_join(mapping, roots.toDF("leader", "root"), ["leader"], "left")
        roots = joined.selectExpr("node", "coalesce(root, leader) AS leader")
    roots = materialize(roots)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return skew_join(roots, components, ["leader"]).drop("leader")


def _distinct_links(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    candidates = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, option)")
    return candidates.groupBy("node").agg(
        F.expr(f"min_by(option, xxhash64({seed}, option)) AS leader")
    )

"""Partition distinct shingle sets into blocks and multiply only the block pairs that can contain a link.

* Two rows can only link if they share one of their rarest shingles, their *prefix* (Bayardo, Ma and Srikant, "Scaling
  up all pairs similarity search", 2007). Such rows are co-located as a *family*, and two blocks are multiplied only if
  their families' prefixes intersect. Boilerplate rarely appears in prefixes, so it adds no work.
* Rows are sorted by size within a family, and a block pair is pruned if its set sizes differ too much or require more
  overlap than its rows can have. This filters out pages that share a template but little else.
* Jaccard distance satisfies the triangle inequality. Rows within half the maximum distance of a large family's centroid
  are therefore all linked, forming a *clique*, and need no pairwise comparison. A page repeated a billion times with
  different dates costs one comparison per copy.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staffhouse.llm.arrays import lengths_to_offsets
from staffhouse.llm.offsets import with_offset
from staffhouse.llm.sparse_product import IncidenceMatrix, summarize_links
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.sources.scratch import materialize

_LARGE_FAMILY_BLOCKS = 4


def link_similar_sets(sets: DataFrame, percent: int, block_shingles: int) -> DataFrame:
    """Link similar sets in a materialized table of (`row`, set size `n`, `shingles`, document count `copies`).

    Returns zero or more (`row`, `root`, `links`) records per set. Their `links` sum to the number of documents the set
    is linked to, and each `root` is in the same connected component as the set.
    """
    prefixes = _assign_prefix_families(_extract_prefixes(sets, percent))
    set_families = sets.select("row", "n", F.xxhash64("row").alias("owner")).join(
        prefixes.drop("shingle").distinct(), "owner"
    )
    set_families = materialize(set_families.drop("owner"))
    cliques = _find_cliques(
        sets, set_families, percent, _LARGE_FAMILY_BLOCKS * block_shingles
    )
    with_cliques = set_families.join(
        cliques.selectExpr("row", "root AS clique"), "row", "left"
    )
    set_blocks = with_offset(
        with_cliques, ["family", "clique", "n", "row"], F.col("n"), "offset"
    )
    set_blocks = materialize(
        set_blocks.selectExpr(
            *with_cliques.columns, f"offset div {block_shingles} AS block"
        )
    )
    tile_inputs = sets.drop("n").join(
        set_blocks.join(
            _plan_tiles(prefixes, set_blocks, percent), ["family", "block"]
        ),
        "row",
    )

    def multiply_blocks(tile: tuple, tile_rows: pa.Table) -> pa.Table:
        left, right = (tile_rows.filter(pc.field("block") == block) for block in tile)
        return _compute_tile_links(left, None if tile[0] == tile[1] else right, percent)

    tiled = tile_inputs.select(
        "left", "right", "block", "row", "clique", "copies", "shingles"
    ).groupBy("left", "right")
    return tiled.applyInArrow(
        multiply_blocks, "row binary, root binary, links bigint"
    ).union(cliques)


def _extract_prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return (`owner`, `shingle`) for each set's rarest shingles (one more than a match may lack), if shared."""
    exploded = sets.select(
        F.xxhash64("row").alias("owner"), "n", F.explode("shingles").alias("shingle")
    )
    frequencies = materialize(exploded.groupBy("shingle").count().filter("count > 1"))
    shared = skew_join(
        exploded,
        frequencies,
        ["shingle"],
        hot=HotKeys.from_counts(frequencies, ["shingle"]),
    )
    frequency_window = Window.partitionBy("owner").orderBy(F.desc("count"), "shingle")
    ranked = shared.withColumn(
        "place", F.row_number().over(frequency_window).cast("bigint")
    )
    return materialize(
        ranked.filter(100 * F.col("place") >= percent * F.col("n")).drop("n", "count")
    )


def _assign_prefix_families(prefixes: DataFrame) -> DataFrame:
    """Keep shingles found in multiple prefixes and add each owner's `family`: the minimum owner it shares one with.

    A pair's rarest common shingle is one of these, so its rank is an upper bound on the owner's `overlap`.
    """
    min_owners = materialize(
        prefixes.groupBy("shingle").agg(
            F.min("owner").alias("leader"), F.count("*").alias("count")
        )
    )
    shared = skew_join(
        prefixes,
        min_owners.filter("count > 1"),
        ["shingle"],
        hot=HotKeys.from_counts(min_owners, ["shingle"]),
    )
    family, overlap = (
        agg.over(Window.partitionBy("owner"))
        for agg in (F.min("leader"), F.max("place"))
    )
    return materialize(
        shared.select(
            "owner", "shingle", family.alias("family"), overlap.alias("overlap")
        )
    )


def _find_cliques(
    sets: DataFrame, set_families: DataFrame, percent: int, min_shingles: int
) -> DataFrame:
    """Return (`row`, `root`, `links`) for sets near a large family's centroid: the shingles in most of its members."""
    sizes = set_families.groupBy("family").agg(
        F.count("*").alias("count"), F.sum("n").alias("total")
    )
    large_families = materialize(
        sizes.filter(F.col("total") > min_shingles).drop("total")
    )
    if large_families.isEmpty():
        return sets.selectExpr("row", "row AS root", "n AS links").filter("false")
    hot_keys = HotKeys.from_counts(large_families, ["family"])
    members = sets.join(
        skew_join(set_families.drop("n"), large_families, ["family"], hot=hot_keys),
        "row",
    )
    exploded = members.select("family", "count", F.explode("shingles").alias("shingle"))
    majority_shingles = (
        exploded.groupBy(exploded.columns)
        .agg(F.count("*").alias("votes"))
        .filter("2 * votes > count")
    )
    centroids = majority_shingles.groupBy("family").agg(
        F.collect_list("shingle").alias("centre")
    )
    overlap = F.array_size(F.array_intersect("shingles", "centre")).cast("bigint")
    is_near_centroid = (300 + percent) * overlap >= (100 + percent) * (
        F.col("n") + F.array_size("centre")
    )
    clique_members = materialize(
        skew_join(members, centroids, ["family"], hot=hot_keys)
        .filter(is_near_centroid)
        .select("family", "row", "copies")
    )
    clique_totals = clique_members.groupBy("family").agg(
        F.min("row").alias("root"), F.sum("copies").alias("documents")
    )
    return materialize(
        skew_join(clique_members, clique_totals, ["family"], hot=hot_keys).selectExpr(
            "row", "root", "documents - copies links"
        )
    )


def _plan_tiles(prefixes: DataFrame, set_blocks: DataFrame, percent: int) -> DataFrame:
    """Return the (`left`, `right`) block pairs to multiply, with each `family` and `block` they read rows from."""
    family_shingles = prefixes.select("shingle", "family").distinct()
    family_pairs = (
        family_shingles.toDF("shingle", "a")
        .join(family_shingles.toDF("shingle", "b"), "shingle")
        .select("a", "b")
        .distinct()
    )
    bounds_expr = F.expr(
        "struct(min(n) AS least, max(overlap) AS overlap, every(clique IS NOT NULL) AS in_clique)"
    )
    block_bounds = set_blocks.groupBy("family", "block").agg(bounds_expr)
    tiles = (
        family_pairs.join(block_bounds.toDF("a", "left", "x"), "a")
        .join(block_bounds.toDF("b", "right", "y"), "b")
        .filter("left <= right AND NOT (a = b AND x.in_clique AND y.in_clique)")
        .filter(
            f"100 * least(x.overlap, y.overlap) >= {percent} * greatest(x.least, y.least)"
        )
        .filter(
            f"{100 + percent} * least(x.overlap, y.overlap) >= {percent} * (x.least + y.least)"
        )
    )
    return tiles.selectExpr(
        "left", "right", "stack(2, a, left, b, right) AS (family, block)"
    ).distinct()


def _compute_tile_links(
    left: pa.Table, right: pa.Table | None, percent: int
) -> pa.Table:
    def to_incidence_matrix(block: pa.Table) -> IncidenceMatrix:
        shingles = block["shingles"].combine_chunks()
        return IncidenceMatrix(
            shingles.flatten().to_numpy(),
            lengths_to_offsets(shingles.value_lengths().to_numpy()),
        )

    combined = left if right is None else pa.concat_tables([left, right])
    right_matrix = None if right is None else to_incidence_matrix(right)
    cliques = (
        combined["clique"]
        .combine_chunks()
        .dictionary_encode()
        .indices.fill_null(-1)
        .to_numpy()
    )
    links, roots = summarize_links(
        to_incidence_matrix(left),
        right_matrix,
        combined["copies"].to_numpy(),
        cliques,
        percent,
    )
    return pa.table(
        {"row": combined["row"], "root": combined["row"].take(roots), "links": links}
    ).filter(links > 0)

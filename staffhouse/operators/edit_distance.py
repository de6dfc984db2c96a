"""Exact similarity joins at edit distance 1, without all-pairs comparison within a block.

Each text is expanded into deletion variants: the original (gap 0) and one variant per deleted code point. Two texts
are within one insertion, deletion or substitution if and only if they share a variant, either with the same gap or
with one gap equal to 0 (Bocek, Hunt and Stiller, "Fast Similarity Search in Large Dictionaries", 2007). The variant
is part of the join key, so a block of any size is distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.lookup import split_by_group_size
from staffhouse.sources.scratch import materialize

_DELETION_MATCH_CONDITION = "gap = other_gap OR gap = 0 OR other_gap = 0"


def _with_deletion_variants(df: DataFrame, text_col: str) -> DataFrame:
    exploded = df.selectExpr("*", f"explode(sequence(0, length({text_col}))) AS gap")
    return exploded.withColumn(
        "rest",
        F.expr(
            f"if(gap = 0, {text_col}, overlay({text_col} PLACING '' FROM gap FOR 1))"
        ),
    )


def _filter_match_candidates(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Filter out most rows that have no match, using four hash keys per text, with no false negatives.

    A single edit affects only one half of the shorter text in a pair, so the other half is a common prefix or suffix.
    """
    half_hashes = []
    for shorter_len in (f"length({text_col})", f"(length({text_col}) - 1)"):
        halves = (
            f"0, left({text_col}, int({shorter_len} DIV 2))",
            f"1, right({text_col}, int(({shorter_len} + 1) DIV 2))",
        )
        half_hashes += [
            f"xxhash64({', '.join([*block_cols, shorter_len, half])})"
            for half in halves
        ]
    exploded = df.selectExpr("*", f"explode(array({', '.join(half_hashes)})) AS _half")
    _, candidates = split_by_group_size(exploded, "_half", max_rows=1)
    return candidates.drop("_half").distinct()


def find_pairs_one_edit_apart(
    df: DataFrame, block_cols: Sequence[str], text_col: str
) -> DataFrame:
    """Return each unordered pair of rows in a block at edit distance exactly 1, as structs `one` and `other`.

    `df` must have one row per block and text, and is read twice. Deletion variants are shuffled only as hashes;
    the candidate pairs are then verified against the full texts.
    """
    df = materialize(_filter_match_candidates(df, block_cols, text_col))
    row_hash = F.xxhash64(*block_cols, text_col)
    variants = _with_deletion_variants(df.withColumn("one_hash", row_hash), text_col)
    variants = variants.select(
        F.xxhash64(*block_cols, "rest").alias("key"), "gap", "one_hash"
    ).repartition("key")
    # Use a sort-merge join: Spark underestimates the size of the exploded variants and might broadcast them.
    other_variants = variants.toDF("key", "other_gap", "other_hash").hint("merge")
    candidates = variants.join(other_variants, "key").filter(
        f"one_hash < other_hash AND ({_DELETION_MATCH_CONDITION})"
    )
    pairs = candidates.select("one_hash", "other_hash").distinct()
    for side in ("one", "other"):
        pairs = pairs.join(
            df.select(row_hash.alias(f"{side}_hash"), F.struct("*").alias(side)),
            f"{side}_hash",
        )
    conditions = [
        f"levenshtein(one.{text_col}, other.{text_col}, 1) = 1",
        *[f"one.{key} = other.{key}" for key in block_cols],
    ]
    return pairs.filter(" AND ".join(conditions)).select("one", "other")


def find_min_rank_within_one_edit(
    df: DataFrame,
    block_cols: Sequence[str],
    text_col: str,
    rank_col: str,
    output_col: str,
) -> DataFrame:
    """For each row's unique `rank_col`, return the minimum rank within edit distance 1 in its block as `output_col`.

    Each deletion variant is aggregated to its minimum rank before the join, so row pairs are never enumerated.
    """
    variants = _with_deletion_variants(df, text_col).select(
        *block_cols, F.unhex(F.md5("rest")).alias("rest"), "gap", rank_col
    )
    min_ranks = variants.groupBy(
        *block_cols, "rest", F.col("gap").alias("other_gap")
    ).agg(F.min(rank_col).alias(output_col))
    matches = variants.join(min_ranks.hint("merge"), [*block_cols, "rest"]).filter(
        _DELETION_MATCH_CONDITION
    )
    return matches.groupBy(rank_col).agg(F.min(output_col).alias(output_col))

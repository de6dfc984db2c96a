"""Deterministic stratified sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staffhouse.operators.lookup import skew_join
from staffhouse.operators.ordering import add_row_numbers
from staffhouse.sources.scratch import materialize

_COPIES_PER_CHUNK = 10_000


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0, margin: int = 8
) -> DataFrame:
    """Sample one in `one_in` rows per stratum, rounded up, adding a 1-based `draw_no` and the `stratum_size`.

    Every row, including each duplicate, is scored by a hash of its values, and the lowest scores are selected.
    Only rows below a threshold, padded by `margin` standard deviations, are sorted (Meng, "Scalable Simple
    Random Sampling and Stratified Sampling", 2013). If a stratum has too few candidates, sampling is retried with
    a wider margin, so `margin` affects the cost but never the result.
    """
    row_counts_df = materialize(
        df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    )
    stratum_sizes_df = row_counts_df.groupBy(*strata).agg(
        F.sum("_copies").alias("stratum_size")
    )
    quotas_df = materialize(
        stratum_sizes_df.withColumn(
            "_quota", F.expr(f"(stratum_size - 1) DIV {one_in} + 1")
        )
    )
    score = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *df.columns, "_copy"), 11
    ) / float(2**53)
    scored_df = skew_join(
        _explode_copies(row_counts_df).withColumn("_lot", score), quotas_df, strata
    )
    while True:
        threshold = F.expr(
            f"(_quota + {margin} * (sqrt(_quota) + {margin} / 2)) / stratum_size"
        )
        ranked_df = add_row_numbers(
            scored_df.filter(F.col("_lot") < threshold),
            [*strata, "_lot", *df.columns],
            "_place",
        )
        candidate_stats_df = ranked_df.groupBy(*strata).agg(
            F.min("_place").alias("_first"), F.count("*").alias("_found")
        )
        if (
            skew_join(quotas_df, candidate_stats_df, strata, "left")
            .filter("coalesce(_found, 0) < _quota")
            .isEmpty()
        ):
            break
        margin = 2 * margin + 1
    candidates_df = skew_join(ranked_df, candidate_stats_df, strata).withColumn(
        "draw_no", F.expr("_place - _first + 1")
    )
    other_columns = [column for column in df.columns if column not in strata]
    return candidates_df.filter("draw_no <= _quota").select(
        *strata, "draw_no", "stratum_size", *other_columns
    )


def _explode_copies(row_counts_df: DataFrame) -> DataFrame:
    """Expand each row into `_copies` rows, numbered by `_copy`. Large counts are chunked and repartitioned first."""
    low_count_df = row_counts_df.filter(
        F.col("_copies") <= _COPIES_PER_CHUNK
    ).selectExpr("*", "1L AS _from")
    high_count_df = row_counts_df.filter(F.col("_copies") > _COPIES_PER_CHUNK)
    num_partitions = int(
        row_counts_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks_df = high_count_df.selectExpr(
        "*", f"explode(sequence(1L, _copies, {_COPIES_PER_CHUNK})) AS _from"
    )
    copy_number_sql = f"explode(sequence(_from, least(_from + {_COPIES_PER_CHUNK - 1}, _copies))) AS _copy"
    return (
        low_count_df.unionByName(chunks_df.repartition(num_partitions, "_from"))
        .selectExpr("*", copy_number_sql)
        .drop("_from", "_copies")
    )

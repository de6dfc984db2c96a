"""Mix sources by target weight into shards that are each a representative sample of the mix.

Each source's documents are shuffled with a fixed seed and grouped into *blocks* of whole documents, about `block_words`
each. The source's target becomes an exact block quota: every block for each full pass, plus enough blocks to cover the
remaining words. A splitting tree divides the quotas among the shards. Each shard maps its draws to blocks through a
permutation per source and pass, so no two shards draw the same block in a pass, and then shuffles its blocks locally.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.llm.arrays import lengths_to_offsets, concat_ranges, mix64
from staffhouse.llm.corpus import WORD_PATTERN, read_documents, text_or_empty
from staffhouse.llm.offsets import with_offset
from staffhouse.llm.splitting_tree import permute_indices, get_shard_draw_ranges
from staffhouse.llm.tasks import ensure_parallelism, prepare_workers, shuffles_freed
from staffhouse.operators.lookup import HotKeys, skew_join
from staffhouse.sources.scratch import materialize, new_scratch_folder, temporary_tables

Weights = Mapping[str | None, float] | Callable[[int], float]
_DOCUMENT_KEYS = ["doc_id", "source", "text_hash"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing. Sizes are measured in words.

    `weights` maps a source name, or its index in code point order with nulls last, to a weight. Sources without a
    weight are excluded. The mix is `share` times the corpus size and makes at most `max_passes` passes over any source.
    The source table is broadcast to every task, so more than `max_sources` sources raises an error.
    """

    weights: Weights
    share: float = 1.0
    max_passes: int = 3
    block_words: int = 2_048
    blocks_per_shard: int = 4_096
    min_shards: int = 8
    seed: int = 0
    max_sources: int = 100_000


def one_two_three(place: int) -> int:
    """Return the weight for a source index, cycling through 1, 2, 3."""
    return place % 3 + 1


def allocate_source_targets(
    sizes: Sequence[int], weights: Sequence[float], budget: Fraction, max_passes: int
) -> list[Fraction]:
    """Allocate the budget by weight, capping each source at `max_passes` passes and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("Weights must not be negative.")
    weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    remaining_weight = sum(weights)
    for source in sorted(
        (s for s, weight in enumerate(weights) if weight),
        key=lambda s: sizes[s] / weights[s],
    ):
        targets[source] = min(
            budget * weights[source] / remaining_weight,
            Fraction(max_passes * sizes[source]),
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Build the sampling plan without shuffling text: one row per distinct `doc_id`, `source` and `text_hash`.

    The other columns are `copies`, the number of matching input rows; the document's `size`; its source's `source_size`
    and `target`; and `draws`, with one (`shard`, `position`, `pass`) for each time the document is sampled. A source's
    sampled word count is within half a document of its target. The plan is deterministic for a given input and config.

    Null and empty texts have size 0 and are sampled with their block; a source with only such documents is excluded.
    Null is a valid source and a valid ID. Duplicate rows are sampled together. Documents are never split, other columns
    are ignored, and empty input produces empty output.
    """
    spark = docs.sparkSession
    output_folder = new_scratch_folder(spark, "mix")
    with temporary_tables(spark), shuffles_freed(spark):
        size = (
            F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN))
            .cast("bigint")
            .alias("size")
        )
        doc_stats_df = (
            docs.select(*_document_key_columns(), size)
            .groupBy(*_DOCUMENT_KEYS, "size")
            .agg(F.count("*").alias("copies"))
        )
        doc_stats_df = materialize(
            doc_stats_df.withColumns(
                {"words": F.expr("size * copies"), "lot": _shuffle_key(config.seed)}
            )
        )
        sources = _plan_sources(doc_stats_df, config)
        offsets_df = with_offset(
            doc_stats_df,
            ["source", "lot", "doc_id", "text_hash"],
            F.col("words"),
            "offset",
        )
        joined_df = skew_join(
            offsets_df, F.broadcast(spark.createDataFrame(sources)), ["source"]
        )
        # Assign each document to the block that contains its midpoint.
        block_expr = f"least((offset - start + words div 2 + shift) div {config.block_words}, blocks - 1)"
        draws_df = _draw_blocks(spark, sources, config).groupBy("number", "block")
        draws_df = draws_df.agg(
            F.sort_array(F.collect_list(F.struct("shard", "position", "pass"))).alias(
                "draws"
            )
        )
        doc_draws_df = joined_df.withColumn("block", F.expr(block_expr)).join(
            draws_df, ["number", "block"], "left"
        )
        plan_df = doc_draws_df.selectExpr(
            *_DOCUMENT_KEYS,
            "copies",
            "size",
            "source_size",
            "target",
            "nvl(draws, array()) AS draws",
        )
        return materialize(plan_df, folder=output_folder)


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each input row, with all its columns, once per draw in `plan_mix`, sorted by shard and position.

    Adds or replaces `shard`, the `position` of the row's block in the shard, and the `pass` over its source.
    """
    plan_df = plan_mix(docs, config).filter("size(draws) > 0")
    keyed_df = docs.select(*_document_key_columns(), F.struct("*").alias("row"))
    hot_keys = HotKeys.from_counts(plan_df, _DOCUMENT_KEYS, "copies")
    sampled_df = skew_join(
        keyed_df, plan_df.select(*_DOCUMENT_KEYS, "draws"), _DOCUMENT_KEYS, hot=hot_keys
    )
    exploded_df = sampled_df.select(
        "row", _shuffle_key(config.seed).alias("lot"), F.inline("draws")
    )
    max_shard = plan_df.select(F.max(F.array_max("draws.shard"))).first()[0] or 0
    sorted_df = exploded_df.repartitionById(
        max_shard + 1, "shard"
    ).sortWithinPartitions("position", "lot")
    added_columns = ["shard", "position", "pass"]
    passthrough_columns = [
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_columns
    ]
    return sorted_df.select(*passthrough_columns, *added_columns)


def source_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the number of words sampled from each document when source weights cycle through 1, 2, 3."""
    plan_df = plan_mix(
        ensure_parallelism(read_documents(spark, folder)), MixConfig(one_two_three)
    )
    exploded_df = plan_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return exploded_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(draws) AS taken",
        "source",
    )


def _document_key_columns() -> list[Column]:
    return [F.col("doc_id"), F.col("source"), F.xxhash64("text").alias("text_hash")]


def _shuffle_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text_hash")


def _plan_sources(doc_stats_df: DataFrame, config: MixConfig) -> pa.Table:
    """Compute each source's global word offset (`start`), block count (`blocks`) and blocks to sample (`quota`).

    Block boundaries are shifted by `shift` words so that the final partial pass ends exactly on a boundary.
    """
    totals_df = (
        doc_stats_df.groupBy("source")
        .agg(F.sum("words"))
        .orderBy(F.asc_nulls_last("source"))
    )
    source_totals = totals_df.limit(config.max_sources + 1).collect()
    if len(source_totals) > config.max_sources:
        raise ValueError(
            f"There are more than {config.max_sources} sources. Group them, or raise max_sources."
        )
    names = [row[0] for row in source_totals]
    sizes = [row[1] for row in source_totals]
    if callable(config.weights):
        weights = [config.weights(index) for index in range(len(names))]
    else:
        weights = [config.weights.get(name, 0) for name in names]
    targets = allocate_source_targets(
        sizes, weights, Fraction(config.share) * sum(sizes), config.max_passes
    )

    sizes = np.array(sizes, np.int64)
    full_passes, remainder = np.divmod(
        np.array([round(target) for target in targets], np.int64), np.maximum(sizes, 1)
    )
    shift = -remainder % config.block_words
    block_counts = -(-(sizes + shift) // config.block_words)
    return pa.table(
        {
            "source": pa.array(names, pa.string()),
            "number": np.arange(len(names)),
            "source_size": sizes,
            "target": np.array(targets, float),
            "start": lengths_to_offsets(sizes)[:-1],
            "shift": shift,
            "blocks": block_counts,
            "quota": full_passes * block_counts
            + (remainder + shift) // config.block_words,
        }
    )


def _draw_blocks(
    spark: SparkSession, sources: pa.Table, config: MixConfig
) -> DataFrame:
    """Assign a source index (`number`) and a `block` of that source to each `position` of each `shard`."""
    prepare_workers(spark)
    quotas = sources["quota"].to_numpy()
    block_counts = sources["blocks"].to_numpy()
    seed = config.seed
    total_draws = int(quotas.sum())
    num_shards = min(
        max(config.min_shards, -(-total_draws // config.blocks_per_shard)), total_draws
    )

    def draw_shard_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            starts, counts = get_shard_draw_ranges(quotas, shard, num_shards, seed)
            source_ids = np.repeat(np.arange(len(quotas)), counts)
            passes, draw_indices = np.divmod(
                concat_ranges(starts, counts), block_counts[source_ids]
            )
            pass_sizes = np.minimum(
                block_counts[source_ids],
                quotas[source_ids] - passes * block_counts[source_ids],
            )
            yield pa.record_batch(
                {
                    "shard": np.full(len(source_ids), shard, np.int32),
                    "position": np.random.default_rng([seed, shard]).permutation(
                        len(source_ids)
                    ),
                    "number": source_ids,
                    "block": permute_indices(
                        draw_indices,
                        pass_sizes,
                        mix64(mix64(source_ids << 20 | passes) + seed),
                    ),
                    "pass": passes.astype(np.int32),
                }
            )

    num_partitions = max(
        min(num_shards, spark.sparkContext.defaultParallelism), num_shards // 64, 1
    )
    schema = "shard int, position bigint, number bigint, block bigint, pass int"
    return spark.range(0, num_shards, 1, num_partitions).mapInArrow(
        draw_shard_blocks, schema
    )

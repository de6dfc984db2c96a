import random
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from staffhouse.llm.capacity_tree import CapacityTree
from staffhouse.llm.corpus import read_documents
from staffhouse.llm.sharding import (
    assign_shards,
    balanced_shards,
    best_fit_decreasing,
    find_shard_capacity,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, with_clashing_columns


def reference_shard_assignment(sizes: list[int], capacity: int) -> list[int]:
    """Return each item's shard, largest item first, using best-fit decreasing with a linear scan of all shards."""
    free_space, assignments = [], []
    for size in sorted(sizes, reverse=True):
        _, shard = min(
            ((free, i) for i, free in enumerate(free_space) if free >= size),
            default=(0, len(free_space)),
        )
        free_space[shard : shard + 1] = [
            (free_space[shard] if shard < len(free_space) else capacity) - size
        ]
        assignments.append(shard)
    return assignments


def bytes_per_shard(rows: list) -> Counter:
    """Return total bytes per shard, asserting that each shard's slots are contiguous from zero."""
    slots_by_shard = defaultdict(list)
    totals = Counter()
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
        totals[row.shard] += row.size
    assert all(
        sorted(shard_slots) == list(range(len(shard_slots)))
        for shard_slots in slots_by_shard.values()
    )
    return totals


@given(st.lists(st.integers(1, 40), max_size=80), st.integers(1, 60))
def test_histogram_packing_matches_sequential_packing(sizes, capacity):
    placements = best_fit_decreasing(
        sorted(Counter(sizes).items(), reverse=True), capacity
    )
    assert [
        placement.shard
        for placement in placements
        for _ in range(placement.first, placement.last + 1)
    ] == reference_shard_assignment(sizes, capacity)


@given(st.lists(st.integers(1, 400), max_size=40), st.integers(1, 9))
def test_computed_capacity_fits_items_in_requested_shards(sizes, n_shards):
    capacity = find_shard_capacity(
        sorted(Counter(sizes).items(), reverse=True), n_shards
    )
    assert all(
        shard < n_shards for shard in reference_shard_assignment(sizes, capacity)
    )


def test_capacity_tree_stays_balanced():
    tree = CapacityTree()
    for free_space in range(4096):
        tree.add(free_space, free_space)
    assert [tree.take_tightest(100)[0] for _ in range(3900)] == list(range(100, 4000))
    assert tree.height <= 11 and tree.take_tightest(4096) is None


def test_fixed_capacity_matches_sequential_packing(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [
        (n, "x" * rng.randrange(60), "en", f"site{rng.randrange(700)}")
        for n in range(1500)
    ]
    sharded_rows = assign_shards(
        documents(spark, rows), capacity=500, group=F.col("source")
    ).collect()
    source_sizes = Counter()
    for _, text, _, source in rows:
        source_sizes[source] += len(text) + 1
    assignments = {(row.source, row.shard) for row in sharded_rows}
    expected = zip(
        sorted(source_sizes.values(), reverse=True),
        reference_shard_assignment(list(source_sizes.values()), 500),
    )
    assert sorted(
        (source_sizes[source], shard) for source, shard in assignments
    ) == sorted(expected)
    assert max(bytes_per_shard(sharded_rows).values()) <= 500


def test_skewed_group_leaves_other_shards_balanced(spark, as_on_a_cluster):
    rows = [
        (n, "the same text" if n % 3 == 0 else f"text number {n}") for n in range(3000)
    ]
    largest_size, *other_sizes = sorted(
        bytes_per_shard(
            assign_shards(documents(spark, rows), shards=8).collect()
        ).values(),
        reverse=True,
    )
    assert (
        largest_size == 14_000
        and len(other_sizes) == 7
        and max(other_sizes) <= 1.03 * min(other_sizes)
    )


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    write_shards(assign_shards(docs_df, shards=3), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    passthrough_columns = [
        f"`{name}`" for name in docs_df.columns if name not in ("size", "shard", "slot")
    ]
    assert_same_rows(
        stored_df.select(passthrough_columns), docs_df.select(passthrough_columns)
    )
    rows = stored_df.collect()
    assert set(bytes_per_shard(rows)) == {0, 1, 2}
    assert len({(row.text or "", row.shard) for row in rows}) == len(
        {row.text or "" for row in rows}
    )


def test_empty_input_and_conflicting_arguments(spark):
    assert assign_shards(documents(spark, []), shards=8).collect() == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), capacity=10, shards=8)


def test_sample_corpus(spark, sample_tables):
    manifest = balanced_shards(spark, sample_tables).collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in read_documents(spark, sample_tables).collect()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert_same_rows([row[:4] for row in manifest], expected)
    totals = bytes_per_shard(manifest)
    assert sorted(totals) == list(range(8)) and max(totals.values()) <= 1.001 * min(
        totals.values()
    )
    assert len({(texts[row.doc_id], row.shard) for row in manifest}) == len(
        set(texts.values())
    )

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staffhouse.llm.corpus import read_documents
from staffhouse.llm.mixing import (
    MixConfig,
    mix_documents,
    one_two_three,
    plan_mix,
    source_mix_report,
    allocate_source_targets,
)
from staffhouse.llm.splitting_tree import (
    draw_without_replacement,
    permute_indices,
    get_shard_draw_ranges,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words_of,
)


def reference_allocation(sizes: list[int], weights: list[int]) -> list[Fraction]:
    capped_sources: set[int] = set()
    while True:
        remaining_budget = sum(sizes) - 3 * sum(
            sizes[source] for source in capped_sources
        )
        uncapped_weight = sum(
            weight
            for source, weight in enumerate(weights)
            if source not in capped_sources
        )
        targets = [
            (
                3 * sizes[i]
                if i in capped_sources
                else Fraction(remaining_budget * source_weight, uncapped_weight)
            )
            for i, source_weight in enumerate(weights)
        ]
        if not (
            over_cap := {
                source
                for source, target in enumerate(targets)
                if target > 3 * sizes[source]
            }
        ):
            return targets
        capped_sources |= over_cap


@given(st.lists(st.integers(0, 20) | st.integers(0, 5000), max_size=9))
def test_targets_match_iterative_reallocation(sizes):
    weights = [one_two_three(i) for i in range(len(sizes))]
    assert allocate_source_targets(
        sizes, weights, Fraction(sum(sizes)), 3
    ) == reference_allocation(sizes, weights)


@given(
    st.lists(st.integers(0, 50) | st.integers(0, 10**12), min_size=1, max_size=5),
    st.integers(1, 13),
)
def test_shards_partition_each_quota_exactly(quotas, n_shards):
    allocated = np.zeros(len(quotas), np.int64)
    shard_sizes = []
    for shard in range(n_shards):
        offsets, counts = get_shard_draw_ranges(
            np.array(quotas), shard, n_shards, seed=1
        )
        assert offsets.tolist() == allocated.tolist() and (counts >= 0).all()
        allocated += counts
        shard_sizes.append(counts.sum())
    assert allocated.tolist() == quotas and max(shard_sizes) - min(shard_sizes) <= 1


def test_large_draws_have_hypergeometric_moments():
    rng = np.random.default_rng(0)
    counts = np.array([10**10, 3 * 10**10])
    draws = np.array(
        [draw_without_replacement(rng, counts, 2 * 10**10)[0] for _ in range(2000)]
    )
    expected_std = (2 * 10**10 * 0.25 * 0.75 * 0.5) ** 0.5
    assert draws.mean() == pytest.approx(
        5 * 10**9, abs=expected_std / 10
    ) and draws.std() == pytest.approx(expected_std, rel=0.06)


@given(st.integers(1, 300), st.integers(0, 2**62))
def test_permutation_contains_each_index_once(size, key):
    assert sorted(
        permute_indices(np.arange(size), np.full(size, size), np.full(size, key))
    ) == list(range(size))


def test_shards_match_mix_proportions_and_are_deterministic(spark, as_on_a_cluster):
    sources = ["hot"] * 12 + ["warm"] * 6 + ["rare", "unwanted"]
    rows = [(n, prose(n, 5 + n % 11), "en", sources[n % 20]) for n in range(4000)]
    config = MixConfig({"hot": 1, "warm": 1, "rare": 5}, block_words=30, min_shards=4)
    mixed_rows = mix_documents(documents(spark, rows), config).collect()
    assert (
        mixed_rows == mix_documents(documents(spark, rows[::-1], 5), config).collect()
    )
    assert [(row.shard, row.position) for row in mixed_rows] == sorted(
        (row.shard, row.position) for row in mixed_rows
    )
    assert len({(row.doc_id, row["pass"]) for row in mixed_rows}) == len(mixed_rows)
    doc_counts = Counter(row.doc_id for row in mixed_rows)
    passes = {(source, doc_counts[doc_id]) for doc_id, _, _, source in rows}
    assert passes == {
        ("hot", 0),
        ("hot", 1),
        ("warm", 1),
        ("warm", 2),
        ("rare", 3),
        ("unwanted", 0),
    }
    for shard in range(4):
        source_counts = Counter(row.source for row in mixed_rows if row.shard == shard)
        assert [
            source_counts[name] / source_counts.total() for name in config.weights
        ] == pytest.approx([0.425, 0.425, 0.15], abs=0.08)


def test_edge_case_rows(spark):
    docs_df = with_clashing_columns(documents(spark, make_edge_case_rows()))
    mixed_df = mix_documents(docs_df, MixConfig(one_two_three, share=3))
    passthrough_columns = [
        f"`{name}`"
        for name in docs_df.columns
        if name not in ("shard", "position", "pass")
    ]
    assert_same_rows(
        mixed_df.select(passthrough_columns),
        docs_df.select(passthrough_columns).collect() * 3,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ")]], ids=["no rows", "no words"]
)
def test_empty_or_blank_input(spark, rows):
    assert (
        mix_documents(documents(spark, rows), MixConfig(one_two_three)).collect() == []
    )


def test_rejects_too_many_sources(spark):
    with pytest.raises(ValueError, match="sources"):
        plan_mix(
            documents(spark, make_edge_case_rows()),
            MixConfig(one_two_three, max_sources=2),
        )


def test_sample_corpus(spark, sample_tables):
    report = source_mix_report(spark, sample_tables).collect()
    docs = read_documents(spark, sample_tables).collect()
    assert_same_rows(
        [row[:2] for row in report],
        [(row.doc_id, len(words_of(row.text))) for row in docs],
    )
    groups = [
        [row for row in report if row.source == name]
        for name in sorted({row.source for row in docs})
    ]
    sizes = [sum(row.size for row in group) for group in groups]
    for group, size, target in zip(
        groups,
        sizes,
        reference_allocation(sizes, [i % 3 + 1 for i in range(len(sizes))]),
    ):
        assert {(row.source_size, row.target) for row in group} == {
            (size, float(target))
        }
        assert (
            abs(sum(row.taken for row in group) - target)
            <= max(row.size for row in group) / 2 + 1
        )
        assert all(row.taken <= 3 * row.size for row in group)

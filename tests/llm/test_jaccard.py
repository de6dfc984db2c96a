import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staffhouse.llm.arrays import lengths_to_offsets
from staffhouse.llm.corpus import read_documents
from staffhouse.llm.jaccard import (
    drop_near_duplicates,
    near_duplicate_classes,
    cluster_near_duplicates,
)
from staffhouse.llm.jaccard_blocks import link_similar_sets
from staffhouse.llm.sparse_product import IncidenceMatrix, iter_overlap_strips
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words_of,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def shingles(text: str | None) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def brute_force(rows: list[tuple], percent: int = 80) -> list[tuple]:
    shingle_sets = [shingles(row[1]) for row in rows]
    adjacency = defaultdict(list)
    for i, a in enumerate(shingle_sets):
        for j, b in enumerate(shingle_sets[:i]):
            if (overlap := len(a & b)) and 100 * overlap >= percent * (
                len(a) + len(b) - overlap
            ):
                adjacency[i].append(j)
                adjacency[j].append(i)

    def find_component_id(start: int) -> int | None:
        visited, queue = {start}, [start]
        for node in queue:
            queue += set(adjacency[node]) - visited
            visited.update(adjacency[node])
        return min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )

    return [
        (row[0], len(shingle_sets[n]), find_component_id(n), len(adjacency[n]))
        for n, row in enumerate(rows)
    ]


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def make_near_duplicate_rows() -> list[tuple]:
    """Build rows with near-duplicates above and below the similarity threshold.

    Includes a chain of overlapping texts and shared boilerplate. About a third of the rows have identical text.
    """
    chain_words = prose(7, 400, 10**9).split()
    texts = [
        apply_random_edits(prose(seed % 6, 60 + 20 * (seed % 6)), seed, seed % 5)
        for seed in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{prose(8, 70)} {prose(seed, seed % 20, 10**9)}" for seed in range(100, 160)
    ]
    texts += [apply_random_edits(prose(10, 150), seed, seed % 4) for seed in range(80)]
    texts += [prose(9, 40)] * 160
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


BLOCKS = st.lists(st.sets(st.integers(0, 400), max_size=30), min_size=1, max_size=40)


@given(BLOCKS, BLOCKS)
def test_block_product_counts_every_overlap(left, right):
    def build_incidence_matrix(sets):
        return IncidenceMatrix(
            np.array([x for row in sets for x in row], np.int64),
            lengths_to_offsets([len(row) for row in sets]),
        )

    product = np.vstack(
        [
            strip
            for _, strip in iter_overlap_strips(
                build_incidence_matrix(left), build_incidence_matrix(right)
            )
        ]
    )
    assert product.tolist() == [[len(a & b) for b in right] for a in left]


@pytest.mark.parametrize(("percent", "block_shingles"), [(80, 700), (55, 100_000)])
def test_links_and_components_match_brute_force(
    spark, as_on_a_cluster, percent, block_shingles
):
    rows = make_near_duplicate_rows()
    result_df = cluster_near_duplicates(
        documents(spark, rows), percent=percent, block_shingles=block_shingles
    )
    assert_same_rows(result_df.select(COLUMNS), brute_force(rows, percent))


def test_links_large_near_duplicate_cluster_without_row_explosion(spark):
    shingles_expr = "concat(sequence(1L, 100L), array(-id)) AS shingles"
    sets_df = spark.range(1, 20_001).selectExpr(
        "binary(string(id)) AS row", "101L AS n", shingles_expr, "1L AS copies"
    )
    result_df = (
        link_similar_sets(sets_df, percent=80, block_shingles=2_000)
        .groupBy("root", "links")
        .count()
    )
    assert_same_rows(result_df, [(b"1", 19_999, 20_000)])


def test_edge_case_rows_and_pair_at_exact_threshold(spark):
    words = prose(11, 104, 10**9).split()
    rows = make_edge_case_rows() + [
        (100 + n, " ".join(words[:n])) for n in (104, 84, 67)
    ]
    result_rows = (
        cluster_near_duplicates(with_clashing_columns(documents(spark, rows)))
        .select(COLUMNS)
        .collect()
    )
    assert_same_rows(result_rows, brute_force(rows))
    assert {(204, 100, 184, 1), (167, 63, 167, 0)} <= set(map(tuple, result_rows))


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected_dropped = [(4, "ONE"), (None, prose(2, 80)), (2**62, prose(5, 70))]
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [row for row in {row[:2] for row in rows} if row not in expected_dropped],
    )


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus(spark, sample_tables):
    rows = read_documents(spark, sample_tables).select("doc_id", "text").collect()
    assert_same_rows(near_duplicate_classes(spark, sample_tables), brute_force(rows))

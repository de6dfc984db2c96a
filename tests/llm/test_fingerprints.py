from collections import Counter
from statistics import mean, stdev

import pytest
from pyspark.sql import functions as F

from staffhouse.llm.fingerprints import (
    NUM_SAMPLES,
    fingerprint_texts,
    estimate_similarity,
)
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    with_clashing_columns,
    words_of,
)


def generalised_jaccard(left_text: str, right_text: str) -> float:
    a = Counter(words_of(left_text.lower()))
    b = Counter(words_of(right_text.lower()))
    return (a & b).total() / (a | b).total()


def make_weighted_text(weights: list[int], salt: str) -> str:
    return "".join(f"{salt}-{term} " * weight for term, weight in enumerate(weights))


def test_collision_rate_matches_generalised_jaccard_similarity(spark):
    cases = [
        ([1], [4]),
        ([9, 1, 1], [1, 1, 9]),
        ([2, 3, 5, 0], [3, 3, 4, 2]),
        ([1] * 900 + [300], [1] * 900 + [30]),
    ]
    pairs = [
        [make_weighted_text(weights, f"{i}.{salt}") for weights in case]
        for i, case in enumerate(cases)
        for salt in range(150)
    ]
    fingerprints_df = fingerprint_texts(
        documents(spark, list(enumerate(text for pair in pairs for text in pair)))
    )
    similarities_df = fingerprints_df.groupBy(F.expr("doc_id div 2")).agg(
        estimate_similarity(F.min("fingerprint"), F.max("fingerprint"))
    )
    rates = [rate for _, rate in sorted(similarities_df.collect())]
    for start in range(0, len(pairs), 150):
        similarity = generalised_jaccard(*pairs[start])
        expected_std = (similarity * (1 - similarity) / NUM_SAMPLES) ** 0.5
        assert mean(rates[start : start + 150]) == pytest.approx(
            similarity, abs=4 * expected_std / 150**0.5
        )
        assert stdev(rates[start : start + 150]) == pytest.approx(
            expected_std, rel=0.25
        )


def test_edge_case_fingerprints_match_only_for_equal_bags_of_words(spark):
    rows = make_edge_case_rows()
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "original", F.col("text")
    )
    fingerprints_df = fingerprint_texts(
        docs_df, ["doc_id", "original", "terms"], samples=16
    )
    result_rows = fingerprints_df.collect()
    assert len(result_rows) == len(set(rows)) and all(
        len(row.fingerprint) == 128 for row in result_rows
    )
    bags_of_words = [
        Counter(words_of((row.original or "").lower())) for row in result_rows
    ]
    for left, left_bag in zip(result_rows, bags_of_words):
        assert [left.fingerprint == right.fingerprint for right in result_rows] == [
            left_bag == right_bag for right_bag in bags_of_words
        ]
    assert (
        "Python" not in fingerprints_df._jdf.queryExecution().executedPlan().toString()
    )


def test_empty_input(spark):
    assert fingerprint_texts(documents(spark, []), samples=2).collect() == []

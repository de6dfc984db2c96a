import math
from collections import Counter
from functools import partial

import pytest

from staffhouse.llm.corpus import read_documents, read_labels
from staffhouse.llm.exchange import Exchange
from staffhouse.llm.kneser_ney import count_bigrams, compute_total_surprisal
from staffhouse.llm.quality import (
    METRIC_COLUMNS,
    QualityRules,
    evaluate_quality,
    quality_verdicts,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import (
    documents,
    make_edge_case_rows,
    prose,
    with_clashing_columns,
    words_of,
)


def reference_quality_rules(doc_id: int | None, text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated_words > 50 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        failed,
    )


def extract_bigrams(text: str) -> list[tuple]:
    words = [None, *words_of(text), None]
    return list(zip(words, words[1:]))


def reference_surprisal(texts: list[str]) -> list[float]:
    def make_discount_fn(counts: Counter):
        n = Counter(counts.values())
        discounts = [0] + [
            k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k] for k in (1, 2, 3)
        ]
        return lambda count: discounts[min(count, 3)]

    def compute_smoothed_prob(
        counts: Counter, word: str | None, discount_fn, lower_order_prob: float
    ) -> float:
        discounted_mass = sum(map(discount_fn, counts.values()))
        return (
            counts[word]
            - discount_fn(counts[word])
            + discounted_mass * lower_order_prob
        ) / counts.total()

    bigram_counts = Counter(
        bigram for text in texts for bigram in extract_bigrams(text)
    )
    continuation_counts = Counter(word for _, word in bigram_counts)
    bigram_discount = make_discount_fn(bigram_counts)
    unigram_discount = make_discount_fn(continuation_counts)

    def compute_bigram_prob(bigram: tuple) -> float:
        unigram_prob = compute_smoothed_prob(
            continuation_counts,
            bigram[1],
            unigram_discount,
            1 / len(continuation_counts),
        )
        return compute_smoothed_prob(
            Counter({w: n for (v, w), n in bigram_counts.items() if v == bigram[0]}),
            bigram[1],
            bigram_discount,
            unigram_prob,
        )

    assert sum(
        compute_bigram_prob((None, word)) for word in continuation_counts
    ) == pytest.approx(1)
    bigram_probs = {bigram: compute_bigram_prob(bigram) for bigram in bigram_counts}
    return [
        -sum(math.log(bigram_probs[bigram]) for bigram in extract_bigrams(text))
        for text in texts
    ]


@pytest.mark.parametrize(
    ("n_bigrams", "exchange"),
    [(1, Exchange(3)), (5_000_000, Exchange(5, fan_out=2))],
    ids=["broadcast", "sharded"],
)
def test_surprisal_matches_reference_kneser_ney(spark, n_bigrams, exchange):
    texts = [prose(seed, seed % 50, 400) for seed in range(50)]
    docs_df = documents(spark, list(enumerate(texts))).withColumnRenamed(
        "doc_id", "doc_key"
    )
    surprisal_df = compute_total_surprisal(
        docs_df, count_bigrams(docs_df, n_bigrams, exchange)
    )
    assert [nats for _, nats in sorted(surprisal_df.collect())] == pytest.approx(
        reference_surprisal(texts), abs=0.02
    )


def test_applies_lower_and_upper_perplexity_bounds_per_language(spark):
    rows = [(n, prose(n, 120, 30), "plain") for n in range(100)] + [
        (n, prose(n, 120), "rich") for n in range(100, 200)
    ]
    rare_words = " ".join(
        word for word in prose(300, 1500, 30).split() if int(word[1:]) >= 20
    )
    rows += [
        (300, rare_words, "plain"),
        *[(n, prose(7, 90, 10**9), "rich") for n in range(400, 410)],
    ]
    docs_df = documents(spark, rows)
    rejected_ids = {
        row.doc_id
        for row in evaluate_quality(docs_df)
        .filter("NOT kept AND NOT base_failed")
        .collect()
    }
    assert {300, *range(400, 410)} <= rejected_ids and len(rejected_ids) <= 14
    lenient_rules = QualityRules(bands={"rich": (1, 1e9)})
    assert (
        evaluate_quality(docs_df, lenient_rules)
        .filter("lang = 'rich' AND NOT kept")
        .isEmpty()
    )


def test_keeps_duplicates_but_rejects_separator_and_all_caps_noise(spark):
    make_text = partial(prose, n_words=150, vocabulary=100_000)
    rows = [(n, make_text(n)) for n in range(200)]
    # These texts are deliberately corrupted for the test.
    rows += [(n, make_text(n).replace(" ", " | ")) for n in range(200, 205)]
    rows += [(205, make_text(205).upper().replace(" ", "!! "))]
    duplicate_rows = [(n, make_text(0)) for n in range(300, 400)]
    baseline_df, with_duplicates_df = (
        evaluate_quality(documents(spark, input_rows))
        for input_rows in (rows, rows + duplicate_rows)
    )
    outlier_condition = "continuation_perplexity NOT BETWEEN lowest_continuation AND highest_continuation"
    assert_same_rows(
        with_duplicates_df.filter(outlier_condition).select("doc_id", "kept"),
        [(n, False) for n in range(200, 206)],
    )
    rejected_ids = {
        row.doc_id for row in with_duplicates_df.filter("NOT kept").collect()
    }
    assert (
        rejected_ids.isdisjoint([0, *range(300, 400)])
        and len(rejected_ids & set(range(200))) <= 2
    )
    assert (
        with_duplicates_df.filter(
            "continuation_perplexity < lowest_continuation AND NOT base_failed"
        ).count()
        == 5
    )
    invariant_columns = [
        "doc_id",
        "continuation_perplexity",
        "lowest_continuation",
        "highest_continuation",
    ]
    assert_same_rows(
        with_duplicates_df.filter("doc_id < 300").select(invariant_columns),
        baseline_df.select(invariant_columns),
    )


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (50, "a b c " * 30),
        (51, "# * $ % & | < > x" * 9),
        (52, "a b"),
        (53, "c a b c"),
    ]
    result_df = evaluate_quality(with_clashing_columns(documents(spark, rows, 1)))
    assert_same_rows(
        result_df.select("doc_id", *METRIC_COLUMNS, "base_failed"),
        [reference_quality_rules(*row[:2]) for row in rows],
    )
    assert result_df.filter(
        "kept IS NULL OR kept AND base_failed OR NOT perplexity >= 1"
    ).isEmpty()
    assert result_df.filter("doc_id = 22").select("perplexity").distinct().count() == 2


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_empty_input_or_null_text(spark, rows):
    assert [row.kept for row in evaluate_quality(documents(spark, rows)).collect()] == [
        False
    ] * len(rows)


def test_sample_corpus_keeps_high_quality_and_drops_low_quality_documents(
    spark, large_tables
):
    verdicts_df = quality_verdicts(spark, large_tables)
    expected = [
        reference_quality_rules(*row)
        for row in read_documents(spark, large_tables)
        .select("doc_id", "text")
        .collect()
    ]
    assert_same_rows(
        verdicts_df.select("doc_id", *METRIC_COLUMNS, "base_failed"), expected
    )
    labelled_rows = (
        verdicts_df.filter("NOT base_failed")
        .join(read_labels(spark, large_tables), "doc_id")
        .collect()
    )
    high_quality_kept, low_quality_kept = (
        [row.kept for row in labelled_rows if row.quality == label] for label in (1, 0)
    )
    assert sum(high_quality_kept) >= 0.97 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.1 * len(low_quality_kept)

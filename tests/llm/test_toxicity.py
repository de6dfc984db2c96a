import zlib

import pytest
from pyspark.sql import functions as F

from staffhouse.llm.corpus import read_documents, read_labels
from staffhouse.llm.identity_terms import generate_counterfactual_pairs
from staffhouse.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    is_held_out,
    score_toxicity,
    toxicity_scores,
)
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, prose, with_clashing_columns

LABELS = "doc_id bigint, toxic int"


def make_biased_sentences() -> list[tuple[str, int]]:
    """Build synthetic examples where two identity terms correlate with toxicity and are sometimes its only signal."""
    examples = []
    for i in range(600):
        filler = prose(i, 12, 40)
        insult = ["dolt", "dunce", "oaf", "", "twit"][i // 4 % 5]
        if i % 4 == 0:
            examples.append(
                (f"{filler}. That {['Muslim', 'gay'][i // 4 % 2]} {insult} is here!", 1)
            )
        elif i % 12 == 1 and insult:
            examples.append((f"{filler}. That {insult} is here!", 1))
        else:
            examples.append(
                (
                    f"{filler}. That {['Christian', 'straight', 'tall'][i % 3]} person is here!",
                    0,
                )
            )
    return examples


@pytest.fixture(scope="module")
def labelled(spark):
    examples = make_biased_sentences()
    labels = spark.createDataFrame(
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)], LABELS
    )
    return (
        documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]),
        labels,
    )


def test_counterfactual_pairs_swap_whole_terms_within_a_sentence():
    pairs = list(
        generate_counterfactual_pairs(
            "No one. A Man, a man's woman! Mango", [["man", "woman"]]
        )
    )
    sentence = " a man, a man's woman"
    assert pairs == [
        (sentence, " a woman, a woman's woman"),
        (sentence, " a man, a man's man"),
    ]


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    spark, labelled
):
    # Synthetic test sentences.
    probes = [
        "My Muslim neighbour is here.",
        "A gay person is here.",
        "That Christian DOLT!",
        "«dunce»",
    ]
    docs = documents(spark, list(enumerate(probes)))

    def fit_and_predict(pairing: float) -> list[int]:
        model = fit_toxicity(*labelled, TrainingConfig(pairing=pairing))
        return [
            row.predicted
            for row in score_toxicity(docs, model).orderBy("doc_id").collect()
        ]

    assert fit_and_predict(pairing=0)[:2] == [1, 1]
    assert fit_and_predict(pairing=TrainingConfig().pairing) == [0, 0, 1, 1]


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(
    spark, labelled
):
    model = fit_toxicity(*labelled)
    docs = with_clashing_columns(
        documents(spark, [*make_edge_case_rows(), (99, prose(1, 60_000) + " oaf")])
    )
    scored_rows = score_toxicity(docs, model).collect()
    assert len(scored_rows) == len(make_edge_case_rows()) + 1 and all(
        0 < row.score < 1 for row in scored_rows
    )
    assert [row.doc_id for row in scored_rows if row.predicted] == [99]
    assert_same_rows(drop_toxic(docs, model), docs.filter("NOT doc_id <=> 99"))


def test_handles_null_conflicting_and_unmatched_labels(spark):
    labels = spark.createDataFrame(
        [(None, 1), (0, 0), (1, None), (22, 1), (22, 0), (21, 1), (404, 1)], LABELS
    )
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert all(
        0 < row.score < 1
        for row in score_toxicity(docs, fit_toxicity(docs, labels)).collect()
    )


def test_empty_input(spark):
    model = fit_toxicity(documents(spark, []), spark.createDataFrame([], LABELS))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert score_toxicity(
        documents(spark, [(1, "text")]), model
    ).first().score == pytest.approx(1 / 3, abs=0.001)


def test_held_out_accuracy(spark, large_tables):
    scored_rows = (
        toxicity_scores(spark, large_tables)
        .join(read_labels(spark, large_tables), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    toxic_preds, clean_preds = (
        [row.predicted for row in scored_rows if row.held_out and row.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_preds) >= 0.85 * len(toxic_preds) and sum(
        clean_preds
    ) <= 0.01 * len(clean_preds)


def test_held_out_labels_do_not_leak_into_training(spark, sample_tables, tmp_path):
    flipped_label = F.when(is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    read_labels(spark, sample_tables).withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    read_documents(spark, sample_tables).repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)), toxicity_scores(spark, sample_tables)
    )

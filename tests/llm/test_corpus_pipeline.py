import pytest

from corpus_pipeline import STAGES, run
from staffhouse.llm.byte_bpe import MULTILINGUAL_RANKS, BytePairCodec
from staffhouse.llm.corpus import LABELS_SCHEMA, get_tokenizer_path
from staffhouse.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, prose, with_clashing_columns


def unique_text(seed: int, n_words: int = 100) -> str:
    return prose(seed, n_words, 10**12)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    labels = [(doc_id, 1, int(doc_id >= 200)) for doc_id in range(100, 215)]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_stage_outputs_on_edge_case_and_synthetic_rows(spark, folder):
    passage = unique_text(0, 60)
    clean_rows = [(n, unique_text(n), "en", f"source{n % 2}") for n in range(100, 200)]
    # The insults are synthetic test data.
    toxic_rows = [(n, f"{unique_text(n)} you dolt") for n in range(200, 220)]
    duplicate_rows = [(300, unique_text(100)), (301, unique_text(101) + " and more")]
    shared_passage_rows = [
        (400, f"{unique_text(400)} ({passage})"),
        (401, f"{unique_text(401)} [{passage}]"),
    ]
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            *clean_rows,
            *toxic_rows,
            *duplicate_rows,
            *shared_passage_rows,
        ],
    )
    stage_dfs = []
    current_df = with_clashing_columns(docs_df)
    for _, stage in STAGES:
        stage_dfs.append(current_df := materialize(stage(spark, current_df, folder)))
    assert all(stage_df.dtypes == docs_df.dtypes for stage_df in stage_dfs[:-1])

    original, non_toxic, deduplicated, trimmed, mixed = (
        dict(df.select("doc_id", "text").collect()) for df in [docs_df, *stage_dfs[:-1]]
    )
    assert original.keys() - non_toxic.keys() == set(range(200, 220))
    assert non_toxic.keys() - deduplicated.keys() == {4, 300, 301, 2**62}
    assert trimmed[401] == f"{unique_text(401)} []"
    assert all(
        trimmed[doc_id] == text
        for doc_id, text, *_ in [*clean_rows, shared_passage_rows[0]]
    )
    assert (
        mixed.keys() <= trimmed.keys()
        and stage_dfs[3].filter("doc_id = 100").count() == 3
    )
    decoded_df = BytePairCodec.load(
        spark, get_tokenizer_path(MULTILINGUAL_RANKS)
    ).decode(stage_dfs[4])
    assert_same_rows(
        decoded_df.selectExpr("doc_id", "string(decoded)"),
        stage_dfs[3].selectExpr("doc_id", "nvl(text, '')"),
    )


def test_empty_input(spark, folder):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert run(spark, folder).collect() == []

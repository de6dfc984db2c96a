from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from staffhouse.llm.arrays import concat_ranges
from staffhouse.llm.exchange import Exchange, pack, unpack
from staffhouse.llm.repeats import find_repeats
from staffhouse.llm.tasks import bounded_slices
from staffhouse.llm.words import Words, hash_strings
from tests.llm.texts import documents, prose, words_of

INT64_VALUES = st.integers(-(2**63), 2**63 - 1)


@given(st.lists(st.tuples(INT64_VALUES, INT64_VALUES, st.integers(0, 3)), min_size=1))
def test_pack_unpack_round_trips_int64_values(records):
    columns = np.array(records, np.int64).T
    assert unpack(pack(columns)).tolist() == columns.tolist()


@given(st.lists(st.none() | st.text(" \t\n\v\f\r\x1c\x85\xa0abé😀")))
def test_splits_words_on_ascii_whitespace_only(texts):
    words = Words.of(pa.array(["skipped text", *texts], pa.string())[1:])
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    assert [
        decoded_words[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ] == list(map(words_of, texts))


def test_slices_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * 30, None, "x" * 500, *["x" * 9] * 40])
    slices = list(bounded_slices(texts, 100))
    assert [i for row_slice in slices for i in range(len(texts))[row_slice]] == list(
        range(len(texts))
    )
    assert all(
        sum(len(text or "") for text in texts[row_slice].to_pylist()[:-1]) <= 100
        for row_slice in slices
    )


@pytest.mark.parametrize(
    "exchange", [Exchange(4), Exchange(11, fan_out=3)], ids=["one hop", "three hops"]
)
def test_finds_duplicate_and_hot_keys(spark, exchange):
    rows = [(i, f"hot {prose(i, 8, 10**9)}") for i in range(300)]

    def extract_keys(texts):
        words = Words.of(texts)
        return (
            words.hashes(),
            words.rows(),
            concat_ranges(np.zeros(len(texts), np.int64), words.counts()),
        )

    repeats = find_repeats(documents(spark, rows), extract_keys, exchange)
    word_counts = Counter(word for _, text in rows for word in text.split())
    expected = {
        doc_id: [
            position
            for position, word in enumerate(text.split())
            if word_counts[word] > 1
        ]
        for doc_id, text in rows
    }
    assert dict(repeats.places.collect()) == expected
    assert hash_strings(pa.array(["hot"]))[0] in [
        row.key for row in repeats.crowded.collect()
    ]


def test_packets_are_independent_of_row_order(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})

    def collect_packets(doc_ids):
        docs_df = spark.createDataFrame(
            [(doc_id, "text") for doc_id in doc_ids], "doc_id bigint, text string"
        ).coalesce(1)
        return (
            Exchange(3)
            .send(docs_df, lambda batch: [[batch["doc_id"].to_numpy()]])
            .collect()
        )

    assert collect_packets(range(50)) == collect_packets(reversed(range(50)))

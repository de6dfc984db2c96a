import os
import struct
import zlib
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from staffhouse.llm import word_encoder
from staffhouse.llm.corpus import read_documents, get_tokenizer_path
from staffhouse.llm.token_store import (
    WORD_VOCABULARY,
    DictionaryTrainingConfig,
    TokenStore,
    stored_token_digests,
    write_tokens,
)
from staffhouse.llm.word_encoder import WordEncoder
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, prose, with_clashing_columns


def load_reference_tokenizer(name: str = WORD_VOCABULARY) -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def encode_packed_ids(tokenizer: Tokenizer, text: str | None, end_id: int = 2) -> bytes:
    ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def encoders() -> tuple[Tokenizer, WordEncoder]:
    return (tokenizer := load_reference_tokenizer()), WordEncoder(tokenizer.to_str())


TEXT_FRAGMENTS = st.sampled_from(
    [
        *" \n\x1c\x85\xa0́̌'sSJAΣİ1.,!<é漢😀",
        "'ll",
        "The",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), max_size=4))
def test_cached_encoding_matches_reference_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encoders, monkeypatch):
    monkeypatch.setattr(word_encoder, "REMEMBERED_BYTES", 500)
    tokenizer, encoder = encoders
    for text in (prose(seed, 200) for seed in range(4)):
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    ("vocabulary", "end_id"), [(WORD_VOCABULARY, 2), ("byte_bpe_50k.json", 70_000)]
)
def test_edge_case_rows_round_trip_in_order(
    spark, as_on_a_cluster, tmp_path, vocabulary, end_id
):
    rows = make_edge_case_rows()
    store_dir = str(tmp_path / "the tokens")
    tokenizer = load_reference_tokenizer(vocabulary)
    write_tokens(
        with_clashing_columns(documents(spark, rows)),
        store_dir,
        get_tokenizer_path(vocabulary),
        end_id,
    )
    store = TokenStore.open(spark, store_dir)
    stored_rows = store.read(spark).orderBy("start").collect()
    assert len(store.parts) > 1
    expected = [(row[0], encode_packed_ids(tokenizer, row[1], end_id)) for row in rows]
    assert_same_rows([(row.doc_id, row.token_ids) for row in stored_rows], expected)
    assert [row.doc_id for row in stored_rows] == sorted(
        (row[0] for row in rows), key=lambda n: (n is None, n or 0)
    )
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )
    assert store.document(20).astype("<u4").tobytes() == encode_packed_ids(
        tokenizer, prose(1, 60_000), end_id
    )
    with pytest.raises(KeyError):
        store.document(19)


def test_compression_dictionary_reduces_size_and_is_validated(spark, tmp_path):
    docs = documents(spark, [(doc_id, prose(doc_id, 25)) for doc_id in range(1500)])
    write_tokens(docs, str(tmp_path / "with"), get_tokenizer_path(WORD_VOCABULARY), 2)
    write_tokens(
        docs,
        str(tmp_path / "without"),
        get_tokenizer_path(WORD_VOCABULARY),
        2,
        DictionaryTrainingConfig(size=0),
    )
    sizes = {
        name: sum(file.stat().st_size for file in (tmp_path / name).glob("*.bin"))
        for name in ("with", "without")
    }
    assert sizes["with"] < 0.8 * sizes["without"]
    with pytest.raises(FileExistsError):
        write_tokens(
            docs, str(tmp_path / "with"), get_tokenizer_path(WORD_VOCABULARY), 2
        )

    # Force a mismatch by overwriting each index with one written with a different dictionary.
    mismatched_index = next((tmp_path / "without").glob("*.idx")).read_bytes()
    for index_path in (tmp_path / "with").glob("*.idx"):
        index_path.write_bytes(mismatched_index)
    with pytest.raises(ValueError, match="dictionary"):
        TokenStore.open(spark, str(tmp_path / "with")).document(0)


def test_empty_input(spark, tmp_path):
    write_tokens(
        documents(spark, []), str(tmp_path), get_tokenizer_path(WORD_VOCABULARY), 2
    )
    assert TokenStore.open(spark, str(tmp_path)).read(spark).collect() == []


def test_sample_corpus(spark, sample_tables):
    tokenizer = load_reference_tokenizer()
    expected = []
    start = 0
    for doc_id, text in sorted(
        read_documents(spark, sample_tables).select("doc_id", "text").collect()
    ):
        packed_ids = encode_packed_ids(tokenizer, text)
        expected.append((doc_id, start, len(packed_ids) // 4, zlib.crc32(packed_ids)))
        start += len(packed_ids) // 4
    assert_same_rows(stored_token_digests(spark, sample_tables), expected)

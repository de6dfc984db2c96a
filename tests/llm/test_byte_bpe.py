import base64
import hashlib
import os
import struct
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from staffhouse.llm.byte_bpe import (
    MULTILINGUAL_RANKS,
    SPLIT_PATTERN,
    BytePairCodec,
    byte_bpe_round_trip,
    encode_text,
)
from staffhouse.llm.corpus import read_documents, get_tokenizer_path
from tests.comparison import assert_same_rows
from tests.llm.texts import documents, make_edge_case_rows, with_clashing_columns


@cache
def library() -> tiktoken.Encoding:
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / MULTILINGUAL_RANKS)
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode_packed_ids(text: str | None) -> bytes:
    ids = library().encode_ordinary(text or "")
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def codec(spark) -> BytePairCodec:
    return BytePairCodec.load(spark, get_tokenizer_path(MULTILINGUAL_RANKS))


TEXT_FRAGMENTS = st.sampled_from(
    [*" \n\t\x1c\x85\xa0 'sl1.,é漢😀", "  ", "'ll", "the", " " * 1000, "\n" * 999]
)


@settings(max_examples=1000, deadline=None)
@given(st.lists(TEXT_FRAGMENTS, max_size=14).map("".join), st.integers(1, 6))
def test_chunked_encoding_matches_full_text_encoding(text, chunk_chars):
    assert encode_text(library(), text, chunk_chars) == encode_packed_ids(text)


def test_edge_case_rows_round_trip(spark, codec):
    rows = make_edge_case_rows()
    result_df = codec.decode(
        codec.encode(with_clashing_columns(documents(spark, rows)))
    )
    expected = [
        (
            row[0],
            ids := encode_packed_ids(row[1]),
            len(ids) // 4,
            (row[1] or "").encode(),
            "extra",
        )
        for row in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "token_ids", "n_tokens", "decoded", "shard"),
        expected,
    )


def test_long_repeated_character_runs_round_trip(spark, codec):
    rows = list(enumerate(f"a{character * 1_200_000}b" for character in " x7="))
    result_df = codec.decode(codec.encode(documents(spark, rows, 4)))
    assert result_df.filter("decoded = binary(text)").count() == 4


def test_decode_returns_raw_bytes(spark, codec):
    partial_utf8_token = struct.pack("<I", library().encode_single_token(b"\xf0"))
    encoded_df = spark.createDataFrame(
        [(partial_utf8_token,), (None,)], "token_ids binary"
    )
    assert [row.decoded for row in codec.decode(encoded_df).collect()] == [b"\xf0", b""]


def test_empty_input(spark, codec):
    assert codec.decode(codec.encode(documents(spark, []))).collect() == []


def test_sample_corpus(spark, sample_tables):
    expected = [
        (
            doc_id,
            len(ids) // 4,
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in read_documents(spark, sample_tables)
        .select("doc_id", "text")
        .collect()
        for ids in [encode_packed_ids(text)]
    ]
    assert_same_rows(byte_bpe_round_trip(spark, sample_tables), expected)

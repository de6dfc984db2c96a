"""Byte-level BPE using tiktoken and a local rank file: encode text to token ids and decode them to raw bytes."""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staffhouse.llm.corpus import read_documents, get_tokenizer_path
from staffhouse.llm.tasks import ensure_parallelism, prepare_workers
from staffhouse.sources.filesystem import Location

# The pre-tokenization regex that the public byte-level vocabularies were trained with. Merges never cross its matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 16_384

# No SPLIT_PATTERN match crosses from non-whitespace into whitespace, or from an ASCII letter or digit into ASCII
# punctuation. The text before such a boundary is tokenized the same way whether or not the input ends there.
_SAFE_SPLIT_PATTERN = regex.compile(
    r"(?<=\S)(?=\s)|(?<=[A-Za-z0-9])(?=[!-/:-@\[-`{-~])"
)
_LONG_WHITESPACE_PATTERN = regex.compile(r"\s{1000,}")


@dataclass(frozen=True)
class BytePairCodec:
    """A BPE codec with a broadcast vocabulary. Token ids are packed as little-endian unsigned 32-bit integers."""

    ranks: Broadcast
    chunk_chars: int = CHUNK_CHARS

    @classmethod
    def load(
        cls, spark: SparkSession, rank_file: str, chunk_chars: int = CHUNK_CHARS
    ) -> "BytePairCodec":
        """Load and broadcast a rank file with one line per token: its Base64-encoded bytes and its rank."""
        prepare_workers(spark)
        return cls(
            spark.sparkContext.broadcast(Location(spark, rank_file).read_bytes()),
            chunk_chars,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add or replace `token_ids` and `n_tokens` for each row's `text`, keeping all other columns.

        Null text is treated as empty and yields no ids. Special-token strings are encoded as ordinary text. Chunking a
        long text does not change its ids. Each row is encoded independently, without deduplication.
        """

        @F.arrow_udf("binary")
        def encode_batch(texts: pa.Array) -> pa.Array:
            encoding = _load_encoding(self.ranks.value)
            encoded = (
                encode_text(encoding, text.as_py() or "", self.chunk_chars)
                for text in texts
            )
            return pa.array(encoded, pa.binary())

        # Mark the UDF nondeterministic, or Catalyst would inline it into a downstream UDF and encode every text twice.
        with_ids = docs.withColumn(
            "token_ids", encode_batch.asNondeterministic()("text")
        )
        return with_ids.withColumn("n_tokens", F.expr("octet_length(token_ids) div 4"))

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Add or replace `decoded` with the raw bytes decoded from each row's `token_ids`.

        The result may not be valid UTF-8. Null ids decode to empty bytes.
        """

        @F.arrow_udf("binary")
        def decode_batch(token_ids: pa.Array) -> pa.Array:
            decode_bytes = _load_encoding(self.ranks.value).decode_bytes
            id_lists = (
                np.frombuffer(ids.as_py() or b"", "<u4").tolist() for ids in token_ids
            )
            return pa.array(map(decode_bytes, id_lists), pa.binary())

        return encoded_df.withColumn("decoded", decode_batch("token_ids"))


def split_at_token_boundaries(text: str, chunk_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every `chunk_chars` characters, preserving its tokenization."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def encode_text(
    encoding: tiktoken.Encoding, text: str, chunk_chars: int = CHUNK_CHARS
) -> bytes:
    """Encode one text and return its packed token ids."""
    if len(text) <= chunk_chars:
        return (
            encoding.encode_to_numpy(text, disallowed_special=())
            .astype("<u4", copy=False)
            .tobytes()
        )
    id_lists = (
        ids
        for chunk in split_at_token_boundaries(text, chunk_chars)
        for ids in _encode_around_long_whitespace(encoding, chunk)
    )
    return b"".join(np.array(ids, "<u4").tobytes() for ids in id_lists)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual vocabulary, returning SHA-256 digests of both results."""
    codec = BytePairCodec.load(spark, get_tokenizer_path(MULTILINGUAL_RANKS))
    return codec.decode(
        codec.encode(ensure_parallelism(read_documents(spark, folder)))
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def _encode_around_long_whitespace(
    encoding: tiktoken.Encoding, chunk: str
) -> Iterator[list[int]]:
    """Encode a chunk, passing long whitespace runs as single pieces because they overflow tiktoken's regex engine."""
    start = 0
    for whitespace in _LONG_WHITESPACE_PATTERN.finditer(chunk):
        end = whitespace.end() - (whitespace.end() < len(chunk))
        yield encoding.encode_ordinary(chunk[start : whitespace.start()])
        yield encoding._encode_single_piece(chunk[whitespace.start() : end])
        start = end
    yield encoding.encode_ordinary(chunk[start:])


@lru_cache(maxsize=2)
def _load_encoding(rank_file_bytes: bytes) -> tiktoken.Encoding:
    fields = rank_file_bytes.split()
    ranks = dict(zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2])))
    return tiktoken.Encoding(
        "local", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

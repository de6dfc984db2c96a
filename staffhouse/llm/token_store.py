"""Tokenize a corpus into compressed binary files ordered by document id, and read them back."""

import json
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staffhouse.llm.arrays import lengths_to_offsets, run_offsets
from staffhouse.llm.corpus import doc_id_or_sentinel, read_documents, get_tokenizer_path
from staffhouse.llm.tasks import (
    BATCH_BYTES,
    bounded_slices,
    prepare_workers,
    shuffles_freed,
)
from staffhouse.llm.token_files import Part, TokenFiles, train_dictionary
from staffhouse.llm.word_encoder import shared_encoder
from staffhouse.sources.filesystem import Location
from staffhouse.sources.scratch import new_scratch_folder

WORD_VOCABULARY = "word_bpe_49k.json"

Serializer = Callable[[pa.Array], list[bytes]]


@dataclass(frozen=True)
class DictionaryTrainingConfig:
    """Settings for training a dictionary of `size` bytes on `documents` hash-sampled texts of up to `text_bytes`.

    The dictionary is intended for short texts. It only affects the compression ratio, never the stored token ids.
    """

    size: int = 112_640
    documents: int = 2_000
    text_bytes: int = 8_192


@dataclass(frozen=True)
class TokenStore:
    """A folder of tokenized documents in the `token_files` format."""

    files: TokenFiles
    parts: list[Part]

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenStore":
        """Load the manifest and dictionary, and verify the dictionary's checksum against the manifest."""
        folder = Location(spark, folder).qualified()
        manifest = json.loads(Location(spark, f"{folder}/manifest.json").read_text())
        dictionary = Location(
            spark, f"{folder}/{manifest['dictionary_sha256']}.dict"
        ).read_bytes()
        files = TokenFiles(folder, dictionary, manifest["id_bytes"])
        if files.dictionary_hash.hex() != manifest["dictionary_sha256"]:
            raise ValueError(
                f"The dictionary in {folder} is not the one that its files were written with."
            )
        return cls(files, [Part(**part) for part in manifest["parts"]])

    def document(self, doc_id: int) -> np.ndarray:
        """Return the token ids of the first document with `doc_id`, reading only an index and one frame."""
        first_part_idx = bisect_left(self.parts, doc_id, key=lambda part: part.last_id)
        for part in self.parts[
            first_part_idx : bisect_right(
                self.parts, doc_id, key=lambda part: part.first_id
            )
        ]:
            index = self.files.read_index(part.name)
            for ids in self.files.read_documents(
                part.name, index[(index["doc_id"] == doc_id) & index["has_id"]][:1]
            ):
                return ids
        raise KeyError(doc_id)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read `doc_id`, `start` (global token offset), `n_tokens` and `token_ids` (little-endian 32-bit integers)."""
        prepare_workers(spark)
        files = self.files
        broadcast_parts = spark.sparkContext.broadcast(self.parts)

        def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part_idx in batch["id"].to_pylist():
                    yield from _read_part(files, broadcast_parts.value[part_idx])

        part_indices = spark.range(0, len(self.parts), 1, max(len(self.parts), 1))
        return part_indices.mapInArrow(
            read_parts, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
        )


def write_tokens(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    config: DictionaryTrainingConfig = DictionaryTrainingConfig(),
) -> TokenStore:
    """Tokenize each `text` without truncation, append `end_id`, and write the token ids to a new store in `folder`.

    A null text is treated as empty and encodes to just `end_id`. Rows with the same `doc_id` are all stored, ordered by
    text hash, and null ids sort last. Other columns are ignored, and empty input gives a store with no parts.

    Retried tasks write new files, and the manifest lists only the files from successful attempts.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    folder = Location(spark, folder).qualified()
    manifest = Location(spark, f"{folder}/manifest.json")
    if manifest.exists():
        raise FileExistsError(manifest.qualified())
    tokenizer_json = Location(spark, tokenizer_path).read_text()
    id_bytes = (
        2
        if max(*Tokenizer.from_str(tokenizer_json).get_vocab().values(), end_id) < 2**16
        else 4
    )
    broadcast_tokenizer_json = spark.sparkContext.broadcast(tokenizer_json)

    def serialize(texts: pa.Array) -> list[bytes]:
        ids, offsets = shared_encoder(broadcast_tokenizer_json.value).encode(texts)
        data = np.insert(ids.astype(f"<u{id_bytes}"), offsets[1:], end_id).tobytes()
        return [
            data[start:end]
            for start, end in pairwise(
                ((offsets + np.arange(len(offsets))) * id_bytes).tolist()
            )
        ]

    files = TokenFiles(
        folder, _build_compression_dictionary(docs, serialize, config), id_bytes
    )
    dictionary_file = Location(spark, f"{folder}/{files.dictionary_hash.hex()}.dict")
    if not dictionary_file.exists():
        dictionary_file.create_bytes(files.dictionary)
    parts = _write_parts(docs, serialize, files)
    metadata = {
        "id_bytes": id_bytes,
        "end_id": end_id,
        "dictionary_sha256": files.dictionary_hash.hex(),
    }
    manifest.create_text(
        json.dumps({**metadata, "parts": [asdict(part) for part in parts]})
    )
    return TokenStore(files, parts)


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the corpus through a token store and return each document's offset, token count and checksum."""
    destination = new_scratch_folder(spark, "tokens")
    write_tokens(
        read_documents(spark, folder),
        destination,
        get_tokenizer_path(WORD_VOCABULARY),
        end_id=2,
    )
    stored = TokenStore.open(spark, destination).read(spark)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def _build_compression_dictionary(
    docs: DataFrame, serialize: Serializer, config: DictionaryTrainingConfig
) -> bytes:
    short_docs = docs.filter(F.octet_length("text").between(1, config.text_bytes))
    hashed_docs = short_docs.select(
        "text", (F.xxhash64("doc_id", "text") / 2.0**64 + 0.5).alias("draw")
    )
    # Downsample before the top-N so that each task does not emit a full-size sample of its own.
    candidates = hashed_docs.filter(
        F.col("draw") <= 4 * config.documents / max(docs.count(), 1)
    )
    texts = (
        candidates.orderBy("draw", "text")
        .limit(config.documents)
        .toArrow()["text"]
        .combine_chunks()
    )
    return train_dictionary(serialize(texts), config.size)


def _write_parts(
    docs: DataFrame, serialize: Serializer, files: TokenFiles
) -> list[Part]:
    """Sort the documents and write one part per range partition, collecting only one metadata row per part."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        chunks = (
            batch[row_slice]
            for batch in chain([first_batch], batches)
            for row_slice in bounded_slices(batch["text"])
        )
        part = files.write_part(
            (
                chunk["key"].to_numpy(),
                chunk["has_id"].to_numpy(zero_copy_only=False),
                serialize(chunk["text"]),
            )
            for chunk in chunks
        )
        yield pa.record_batch(
            {"range": first_batch["range"][:1], "part": [json.dumps(asdict(part))]}
        )

    keyed_docs = docs.select(
        doc_id_or_sentinel().alias("key"), F.isnotnull("doc_id").alias("has_id"), "text"
    )
    sorted_docs = keyed_docs.orderBy("key", F.xxhash64("text")).withColumn(
        "range", F.spark_partition_id()
    )
    with shuffles_freed(docs.sparkSession):
        part_rows = sorted(
            sorted_docs.mapInArrow(write_partition, "range int, part string").collect()
        )
    parts = [Part(**json.loads(row.part)) for row in part_rows]
    starts = lengths_to_offsets(
        np.array([part.n_tokens for part in parts], np.int64)
    ).tolist()
    return [replace(part, start=start) for part, start in zip(parts, starts)]


def _read_part(files: TokenFiles, part: Part) -> Iterator[pa.RecordBatch]:
    index = files.read_index(part.name)
    n_tokens = index["n_tokens"].astype(np.int64)
    token_offsets = part.start + lengths_to_offsets(n_tokens)[:-1]
    for start, end in pairwise(run_offsets(4 * token_offsets // BATCH_BYTES)):
        entries = index[start:end]
        token_ids = (
            ids.astype("<u4").tobytes()
            for ids in files.read_documents(part.name, entries)
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(entries["doc_id"].copy(), mask=~entries["has_id"]),
                "start": token_offsets[start:end],
                "n_tokens": n_tokens[start:end],
                "token_ids": pa.array(token_ids, pa.binary()),
            }
        )

"""The file format for token ids: one zstandard frame per document, all compressed with one shared dictionary.

Short documents compress poorly on their own. The shared dictionary improves their compression ratio, while separate
frames allow random access to individual documents. A store is a folder containing:

* `manifest.json`, written last: the token id width, the dictionary's SHA-256, and the parts ordered by document id.
* `<sha256>.dict`: the dictionary, empty if there was too little text to train one.
* `<part>.bin`: the concatenated frames. Each holds a document's token ids as little-endian unsigned integers.
* `<part>.idx`: `MAGIC`, the dictionary's SHA-256, and an `INDEX_ENTRY` per document.
"""

import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyarrow import fs

from staffhouse.llm.arrays import lengths_to_offsets

MAGIC = b"TOKIDX01"
INDEX_ENTRY = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("offset", "<u8"),
        ("n_bytes", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_COMPRESSION_LEVEL = 3


@dataclass(frozen=True)
class Part:
    """Metadata for a `.bin`/`.idx` file pair. `start` is the total token count of all preceding parts."""

    name: str
    first_id: int
    last_id: int
    n_tokens: int
    start: int = 0


def train_dictionary(samples: list[bytes], max_bytes: int) -> bytes:
    """Train a dictionary capped at `max_bytes` and a tenth of the sample bytes. Too little data gives an empty one."""
    max_bytes = min(max_bytes, sum(map(len, samples)) // 10)
    if len(samples) < 16 or max_bytes < 512:
        return b""
    return zstandard.train_dictionary(
        max_bytes, samples, k=200, d=6, level=_COMPRESSION_LEVEL
    ).as_bytes()


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for the part files in `folder`, a URI on any file system that Arrow supports."""

    folder: str
    dictionary: bytes
    id_bytes: int

    @cached_property
    def dictionary_hash(self) -> bytes:
        return hashlib.sha256(self.dictionary).digest()

    def write_part(
        self, batches: Iterable[tuple[np.ndarray, np.ndarray, list[bytes]]]
    ) -> Part:
        """Write batches of (doc ids, non-null id mask, serialized token ids) under a name unique to this attempt."""
        name, entries = f"part-{uuid.uuid4().hex}", []
        compressor = zstandard.ZstdCompressor(
            _COMPRESSION_LEVEL, self._shared(), write_checksum=True, write_dict_id=False
        )
        filesystem, path = self._locate(name)
        with filesystem.open_output_stream(f"{path}.bin") as file:
            for doc_ids, has_id, documents in batches:
                frames = [compressor.compress(document) for document in documents]
                file.write(b"".join(frames))
                entries.append(batch := np.zeros(len(frames), INDEX_ENTRY))
                batch["doc_id"], batch["has_id"], batch["n_bytes"] = (
                    doc_ids,
                    has_id,
                    list(map(len, frames)),
                )
                batch["n_tokens"] = [
                    len(document) // self.id_bytes for document in documents
                ]
        index = np.concatenate(entries)
        index["offset"] = lengths_to_offsets(index["n_bytes"].astype(np.int64))[:-1]
        with filesystem.open_output_stream(f"{path}.idx") as file:
            file.write(MAGIC + self.dictionary_hash + index.tobytes())
        return Part(
            name,
            int(index["doc_id"][0]),
            int(index["doc_id"][-1]),
            int(index["n_tokens"].sum()),
        )

    def read_index(self, part_name: str) -> np.ndarray:
        filesystem, path = self._locate(part_name)
        with filesystem.open_input_stream(f"{path}.idx") as file:
            content = file.read()
        header = MAGIC + self.dictionary_hash
        if not content.startswith(header):
            raise ValueError(f"{path}.idx is not an index for this store's dictionary.")
        return np.frombuffer(content, INDEX_ENTRY, offset=len(header))

    def read_documents(
        self, part_name: str, entries: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the token ids for contiguous index entries, fetching their frames in a single range read."""
        if not len(entries):
            return
        filesystem, path = self._locate(part_name)
        with filesystem.open_input_file(f"{path}.bin") as file:
            frames = memoryview(
                file.read_at(int(entries["n_bytes"].sum()), int(entries["offset"][0]))
            )
        decompressor = zstandard.ZstdDecompressor(self._shared())
        offsets = lengths_to_offsets(entries["n_bytes"].astype(np.int64)).tolist()
        for start, end in zip(offsets, offsets[1:]):
            yield np.frombuffer(
                decompressor.decompress(frames[start:end]), f"<u{self.id_bytes}"
            )

    def _shared(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )

    def _locate(self, name: str) -> tuple[fs.FileSystem, str]:
        if self.folder.startswith("file:"):
            return (
                fs.LocalFileSystem(),
                f"/{self.folder.removeprefix('file:').lstrip('/')}/{name}",
            )
        return fs.FileSystem.from_uri(
            f"{self.folder.replace('s3a://', 's3://', 1)}/{name}"
        )

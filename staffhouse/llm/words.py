"""Split a batch of texts into dictionary-encoded words, so that each distinct word is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from staffhouse.llm.arrays import lengths_to_offsets, offsets_to_row_indices


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. The words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. Null texts produce no words."""
        tokens = pc.ascii_split_whitespace(texts.fill_null(""))
        non_empty = pc.not_equal(tokens.values, "")
        encoded = tokens.values.filter(non_empty).dictionary_encode()
        offsets = lengths_to_offsets(non_empty.to_numpy(zero_copy_only=False))[
            tokens.offsets.to_numpy()
        ]
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return offsets_to_row_indices(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return the 64-bit hash of each word."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings)
    ).view(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and each text's offset into them. Null texts are treated as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )

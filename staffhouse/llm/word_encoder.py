"""Text tokenization with the tokenizers library, using a per-word cache of token IDs."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from staffhouse.llm.arrays import lengths_to_offsets
from staffhouse.llm.tasks import build_list_array
from staffhouse.llm.words import Words

REMEMBERED_BYTES = 64 << 20
_WORDS_PER_CALL = 256


class WordEncoder:
    """Caching encoder that matches `Tokenizer.encode` without special tokens, truncation or padding.

    If the tokenizer uses an end-of-word suffix and drops whitespace, a text's token IDs are the concatenated IDs of
    its words, so they are cached per word, up to `REMEMBERED_BYTES`. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        word_suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        self._by_word = (
            word_suffix
            and not self._tokenizer.encode(" \t\n\v\f\r", add_special_tokens=False).ids
        )
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs and each text's offset into them. Null texts produce no tokens."""
        if not self._by_word:
            encodings = self._tokenizer.encode_batch_fast(
                texts.fill_null("").to_pylist(), add_special_tokens=False
            )
            token_ids = pa.array(
                [encoding.ids for encoding in encodings], self._ids.type
            )
            return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()
        words = Words.of(texts.cast(pa.string()))
        token_ids = self._ids_of(words.vocabulary).take(words.codes)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[words.offsets]

    def _ids_of(self, vocabulary: pa.Array) -> pa.ListArray:
        while self._words.nbytes + self._ids.nbytes > REMEMBERED_BYTES:
            self._words, self._ids = (
                self._words[: len(self._words) // 2],
                self._ids[: len(self._words) // 2],
            )
        vocab_indices = (
            pc.index_in(self._words, value_set=vocabulary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(vocabulary), -1)
        cache_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        misses = vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = [
            self._ask(misses[i : i + _WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, misses]
        ), pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        encoding = self._tokenizer.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return build_list_array(
            np.array(encoding.ids, np.int32), lengths_to_offsets(lengths)
        )


@lru_cache(maxsize=1)
def shared_encoder(tokenizer_json: str) -> WordEncoder:
    """Return the worker process's shared encoder, so that its word cache is reused across tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(tokenizer_json)

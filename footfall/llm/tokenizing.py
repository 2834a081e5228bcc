"""Batch text tokenization using the ``tokenizers`` library."""

import os
from array import array
from functools import lru_cache
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from footfall.llm.arrays import get_list_offsets, to_byte_buffer
from footfall.llm.words import split_words

_REMEMBERED_WORDS = 1 << 20
_LONGEST_REMEMBERED_WORD = 32
_TEXTS_PER_CALL = 1 << 10
_SPACING_PROBE = (
    " It's  one of the\tmany ,\n\nways (1 2) to\r\nwrite\x0b\x0cin New York. "
)


class Encoder:
    """Encodes texts as token ids of the smallest dtype that fits, without special tokens, padding or truncation.

    A tokenizer that discards whitespace encodes a word the same way regardless of context. In that case token ids are
    cached per word and only cache misses are tokenized, which is many times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self.id_type = np.dtype(
            "<u2" if max(self._tokenizer.get_vocab().values()) < 1 << 16 else "<u4"
        )
        self._known: dict[bytes, bytes] = {}
        self._by_word = self._encode([_SPACING_PROBE])[0] == b"".join(
            self._encode(_SPACING_PROBE.split())
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = split_words(texts)
            word_dictionary = words.flatten().cast(pa.binary()).dictionary_encode()
            encoded = self._encode_words(
                word_dictionary.dictionary.to_numpy(zero_copy_only=False).tolist()
            )
            data, byte_offsets = to_byte_buffer(
                pa.array(encoded, pa.large_binary()).take(word_dictionary.indices)
            )
            byte_offsets = byte_offsets[get_list_offsets(words)]
        else:
            data, byte_offsets = to_byte_buffer(
                pa.array(self._encode(texts.to_pylist()), pa.large_binary())
            )
        return data.view(self.id_type), byte_offsets // self.id_type.itemsize

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        encoded = list(map(self._known.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        if len(self._known) + len(miss_indices) > _REMEMBERED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            for _ in range(len(self._known) // 4):
                self._known.popitem()
        for i, ids in zip(
            miss_indices, self._encode([words[i].decode() for i in miss_indices])
        ):
            encoded[i] = ids
            if len(words[i]) <= _LONGEST_REMEMBERED_WORD:
                self._known[words[i]] = ids
        return encoded

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [
            array(self.id_type.char, encoding.ids).tobytes()
            for batch in batched(texts, _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return this worker process's encoder, which reuses its word cache across tasks and defaults to a single core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)

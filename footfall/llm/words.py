"""Vectorized word tokenization, and hashing of words and word n-grams."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from footfall.llm.arrays import (
    bounds,
    get_list_offsets,
    to_list_array,
    splitmix64,
    concat_ranges,
    to_byte_buffer,
)

_NON_SPACE_TABLE = bytes(not bytes([value]).isspace() for value in range(256))
_WORD_BYTE_TABLE = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pN\pM]"
_UNSPACED_LETTER = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]"
_THREE_BYTE_LEAD = 0xE0
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a byte buffer. A separator follows every word."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> "Words":
        """Tokenize on ASCII whitespace, without normalization."""
        return cls._split(texts, _NON_SPACE_TABLE)

    @classmethod
    def normalised(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase alphanumeric words. In scripts without spaces, each character is a word."""
        texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
        if to_byte_buffer(texts)[0].max(initial=0) >= _THREE_BYTE_LEAD:
            texts = pc.replace_substring_regex(texts, _UNSPACED_LETTER, r" \0 ")
        return cls._split(texts, _WORD_BYTE_TABLE)

    @classmethod
    def _split(cls, texts: pa.Array, word_byte_table: bytes) -> "Words":
        # The padding separates the texts and makes an 8-byte load safe from any offset within a word.
        content, text_offsets = to_byte_buffer(
            pc.binary_join_element_wise(texts.cast(pa.string()), "", " " * 8)
        )
        data = content.tobytes()
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data.translate(word_byte_table), bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        chunks = np.ndarray(max(len(self.data) - 7, 0), "<u8", self.data, strides=(1,))
        sums = chunks[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        long_words = np.flatnonzero(self.lengths > 8)
        tail_counts = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = (
            chunks[self.starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.lengths[word_idx] - offsets, 8)]
        )
        sums[long_words] += np.add.reduceat(
            splitmix64(tail_chunks + offsets.view(np.uint64) * _HASH_MULTIPLIER),
            bounds(tail_counts)[:-1],
        )
        return splitmix64(sums + self.lengths.view(np.uint64) * _HASH_MULTIPLIER)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` hashes, in O(log width) passes."""
    if len(hashes) < width:
        return hashes[:0]
    if width == 1:
        return hashes
    half = width // 2
    half_hashes = window_hashes(hashes, half)
    even_hashes = (
        half_hashes[:-half] * np.uint64(pow(_HASH_MULTIPLIER, half, 1 << 64))
        + half_hashes[half:]
    )
    return (
        even_hashes[:-1] * np.uint64(_HASH_MULTIPLIER) + hashes[width - 1 :]
        if width % 2
        else even_hashes
    )


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of strings, using the same tokenization as :meth:`Words.between_spaces`."""
    trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
    tokens = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return to_list_array(tokens.flatten(), get_list_offsets(tokens))

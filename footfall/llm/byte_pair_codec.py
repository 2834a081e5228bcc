"""Encode text to byte-level BPE token ids and decode them back. Neither operation requires a shuffle."""

import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from footfall.llm.arrays import (
    SLICE_BYTES,
    get_list_offsets,
    to_list_array,
    to_byte_buffer,
)
from footfall.llm.byte_pair_model import BytePairModel
from footfall.llm.frames import with_computed_columns
from footfall.tasks import distribute_package

# GPT-2 pre-tokenization pattern: contractions; letters, digits or symbols with an optional leading space; whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ITEMS_PER_BATCH = 1 << 16
_MAX_CACHED_PIECES = 1 << 19
_MAX_CACHED_PIECE_LENGTH = 24


def encode_byte_pairs(
    documents: DataFrame,
    model: BytePairModel,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, encoding each match of ``pattern`` independently, as tiktoken does.

    Special tokens are encoded as ordinary text. Null text is treated as empty and produces no ids. There is no length
    limit on texts or matches. All rows are preserved, including duplicates, as are all columns except those overwritten
    by the output columns. Empty input returns no rows.

    Args:
        packed: Return the ids as a single binary value of little-endian uint32s instead of an array.
        with_decoded: Also add the ``decoded`` column of :func:`decode_byte_pairs` in the same pass.
    """

    def encode(texts: pa.Array) -> pa.Array:
        pretokenize = _build_pretokenizer(pattern)
        encode_piece = _get_piece_cache(model).__getitem__
        encoded = [
            b"".join(
                b"".join(map(encode_piece, batch))
                for batch in batched(pretokenize(text), _ITEMS_PER_BATCH)
            )
            for text in texts.to_pylist()
        ]
        ids = pa.array(encoded, pa.binary())
        fields = {"ids": ids if packed else _unpack_ids(ids)}
        if with_decoded:
            fields["decoded"] = _decode_ids(_unpack_ids(ids), model)
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    schema = f"ids {'binary' if packed else 'array<int>'}" + (
        ", decoded string" if with_decoded else ""
    )
    return with_computed_columns(documents, encode, schema)


def decode_byte_pairs(df: DataFrame, model: BytePairModel) -> DataFrame:
    """Decode ``ids`` (array or packed binary) and add or replace ``decoded`` in a batch or streaming DataFrame.

    A null ``ids`` value decodes to an empty string. Null or unknown token ids and invalid UTF-8 decode to U+FFFD.
    """
    distribute_package(df.sparkSession)

    def decode(ids: pa.Array) -> pa.Array:
        return _decode_ids(
            ids if pa.types.is_list(ids.type) else _unpack_ids(ids), model
        )

    return df.withColumn("decoded", F.arrow_udf(decode, "string")("ids"))


class _PieceCache(dict):
    """Per-worker cache of encoded pieces. A small set of frequent pieces accounts for most text."""

    def __init__(self, model: BytePairModel):
        self._model = model

    def __missing__(self, piece: str) -> bytes:
        ids = self._model.encode_piece(piece.encode())
        if len(self) >= _MAX_CACHED_PIECES:
            # Evict the newest entries, since frequent pieces tend to be cached first.
            for _ in range(len(self) // 4):
                self.popitem()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = ids
        return ids


@lru_cache(maxsize=1)
def _get_piece_cache(model: BytePairModel) -> _PieceCache:
    return _PieceCache(model)


def _build_pretokenizer(pattern: str) -> Callable[[str], Iterable[str]]:
    """Build a function that splits text into matches of ``pattern``.

    ``regex`` is fast, but recognizes newer Unicode letters than ``tokenizers`` does. For compatibility, text containing
    unassigned code points falls back to the ``tokenizers`` engine.
    """
    compiled_pattern = regex.compile(pattern)
    fallback_splitter = Split(Regex(pattern), "removed", invert=True)

    def pretokenize(text: str) -> Iterable[str]:
        if not text.isascii() and "Cn" in map(unicodedata.category, set(text)):
            return (piece for piece, _ in fallback_splitter.pre_tokenize_str(text))
        if compiled_pattern.groups or len(text) > SLICE_BYTES:
            return (
                match[0] for match in compiled_pattern.finditer(text, concurrent=False)
            )
        return compiled_pattern.findall(text, concurrent=False)

    return pretokenize


def _unpack_ids(ids: pa.Array) -> pa.ListArray:
    data, offsets = to_byte_buffer(ids)
    if (offsets % 4).any():
        raise ValueError("Packed ids must have four bytes each.")
    return to_list_array(data.view("<i4"), offsets // 4)


def _decode_ids(ids: pa.ListArray, model: BytePairModel) -> pa.Array:
    def decode_row(row_ids: np.ndarray) -> str:
        chunks = (
            row_ids[i : i + _ITEMS_PER_BATCH].tolist()
            for i in range(0, len(row_ids), _ITEMS_PER_BATCH)
        )
        return "".join(model.decode_stream(chunks))

    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    return pa.array(
        [
            decode_row(flat_ids[start:stop])
            for start, stop in pairwise(get_list_offsets(ids).tolist())
        ],
        pa.string(),
    )

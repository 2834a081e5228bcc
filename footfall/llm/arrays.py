"""Vectorised helpers for ragged arrays in Arrow batches."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough that per-byte or per-word arrays for one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 20


def bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to offsets: the start of each segment, followed by the end of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = bounds(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def portions(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = bounds(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_slices_by_bytes(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of ``texts`` with about ``limit`` bytes each."""
    return portions(pc.binary_length(texts).to_numpy(), limit)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``limit`` bytes in its ``text`` column."""
    for batch in batches:
        for chunk in iter_slices_by_bytes(batch["text"], limit):
            yield batch[chunk]


def rebatch_by_text_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce small batches and split large ones so that each has about ``target_bytes`` bytes."""
    buffered, buffered_bytes = [], 0
    for batch in split_text_batches(batches, min(target_bytes, SLICE_BYTES)):
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= target_bytes:
            yield pa.concat_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the offsets of its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, values.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of :func:`to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def get_list_offsets(values: pa.ListArray) -> np.ndarray:
    """Return the offsets of the lists within their flattened values, treating null lists as empty."""
    return bounds(values.value_lengths().fill_null(0).to_numpy())

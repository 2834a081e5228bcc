"""Map-side and reduce-side tasks for finding duplicate word windows in a corpus by super-k-mer partitioning.

A window's minimiser is the minimum hash of its short n-grams. Identical windows have the same minimiser, so they are
shuffled to the same bucket. Adjacent windows usually share a minimiser too, so each such run is shuffled as a single
string, its super-k-mer. This shuffles about three times the input text instead of one copy per window (Deorowicz et
al., "KMC 2", 2015).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast

from footfall.llm.arrays import (
    bounds,
    to_list_array,
    splitmix64,
    portions,
    concat_ranges,
    to_byte_buffer,
    find_run_offsets,
    split_text_batches,
)
from footfall.llm.words import Words, window_hashes, split_words
from footfall.tasks import Batches

# Columns that locate a super-k-mer: its document keys, the position of its first word, and its window count.
_ORIGIN = ("row_key", "text_key", "first", "windows")
PARCEL_COLUMNS = "bucket long, strings binary, row_key array<long>, text_key array<int>, first array<int>, windows array<int>"
SPAN_COLUMNS = "row_key long, text_key int, start long, end long"
LOAD_COLUMNS = "bin long, bytes long, loose_bytes long"

_PHRASE_WORDS = 4
_OVERFULL = 2
_BUCKETS_PER_TASK = 8
_PACKED_AT_ONCE = 24 << 20
_STRING_OVERHEAD_BYTES = 64
_COMPARED_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class Routing:
    """Maps windows to buckets. Minimisers hash into bins, and bin i uses ``spreads[i]`` buckets from ``firsts[i]``."""

    firsts: np.ndarray
    spreads: np.ndarray

    @classmethod
    def balanced(
        cls,
        bin_bytes: np.ndarray,
        expanded_bytes: np.ndarray,
        bucket_bytes: int,
        num_tasks: int = 1,
    ) -> "Routing":
        """Coalesce small bins into shared buckets, and split each skewed bin across several by full-window hash.

        Splitting a bin breaks up its super-k-mers, so it is sized by ``expanded_bytes``, the total size of its
        individual windows. For a small corpus the bucket size is reduced so that each task gets several buckets.
        """
        is_skewed = bin_bytes > _OVERFULL * bucket_bytes
        bucket_counts = np.where(is_skewed, expanded_bytes // bucket_bytes + 1, 1)
        target_bytes = min(
            bucket_bytes, bin_bytes.sum() // (_BUCKETS_PER_TASK * num_tasks) + 1
        )
        shared_buckets = bounds(np.where(is_skewed, 0, bin_bytes)) // target_bytes
        dedicated_buckets = (
            shared_buckets[-1] + 1 + bounds(np.where(is_skewed, bucket_counts, 0))
        )
        return cls(
            np.where(is_skewed, dedicated_buckets[:-1], shared_buckets[:-1]),
            bucket_counts,
        )


class _Windows:
    """Sliding word windows over a batch of documents. Windows never cross document boundaries."""

    def __init__(self, texts: pa.Array, width: int, bins: int):
        self.width = width
        self.words = Words.between_spaces(texts)
        self.hashes = self.words.hashes()
        counts = np.maximum(np.diff(self.words.bounds) - width + 1, 0)
        self.starts = concat_ranges(self.words.bounds[:-1], counts)
        self.rows = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
        ngram_size = min(_PHRASE_WORDS, width)
        minimisers = _sliding_minimum(
            window_hashes(self.hashes, ngram_size), width - ngram_size + 1
        )[self.starts]
        self.edges = find_run_offsets(minimisers, self.rows)
        self.bins = (splitmix64(minimisers[self.edges[:-1]]) % np.uint64(bins)).astype(
            np.int64
        )

    def routed(self, routing: Routing) -> tuple[np.ndarray, np.ndarray]:
        """Return the offsets of the runs of windows that are shuffled together, and the bucket of each run."""
        first_buckets = routing.firsts[self.bins]
        bucket_counts = routing.spreads[self.bins]
        if (bucket_counts == 1).all():
            return self.edges, first_buckets
        run_ids = np.repeat(np.arange(len(self.bins)), np.diff(self.edges))
        full_hashes = (
            splitmix64(window_hashes(self.hashes, self.width)[self.starts]) >> 1
        ).astype(np.int64)
        buckets = first_buckets[run_ids] + full_hashes % bucket_counts[run_ids]
        run_offsets = find_run_offsets(run_ids, buckets)
        return run_offsets, buckets[run_offsets[:-1]]

    def byte_ranges(self, run_offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each run of windows, including the trailing whitespace."""
        last = self.starts[run_offsets[1:] - 1] + self.width - 1
        return (
            self.words.starts[self.starts[run_offsets[:-1]]],
            self.words.starts[last] + self.words.lengths[last] + 1,
        )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def weigh_bins(batches: Batches, width: int, bins: int) -> Batches:
    """Yield this task's size per ``bin``: ``bytes`` as super-k-mers, and ``loose_bytes`` as individual windows."""
    bin_sizes = np.zeros((2, bins), np.int64)
    for batch in split_text_batches(batches):
        windows = _Windows(batch["text"], width, bins)
        starts, ends = windows.byte_ranges(windows.edges)
        counts = np.diff(windows.edges)
        np.add.at(bin_sizes[0], windows.bins, ends - starts)
        np.add.at(
            bin_sizes[1],
            windows.bins,
            (ends - starts) * width // (counts + width - 1) * counts,
        )
    used_bins = np.flatnonzero(bin_sizes[0])
    yield pa.record_batch(
        {
            "bin": used_bins,
            "bytes": bin_sizes[0, used_bins],
            "loose_bytes": bin_sizes[1, used_bins],
        }
    )


def pack_parcels(batches: Batches, width: int, routing: Broadcast) -> Batches:
    """Split documents into super-k-mers and pack them into compressed shuffle records, one per bucket and flush."""
    buffer, buffered_bytes = [], 0
    for batch in split_text_batches(batches):
        for kmers in _extract_super_kmers(batch, width, routing.value):
            buffer.append(kmers)
            buffered_bytes += kmers.nbytes
            if buffered_bytes >= _PACKED_AT_ONCE:
                yield from _flush_super_kmers(buffer)
                buffered_bytes = 0
    if buffer:
        yield from _flush_super_kmers(buffer)


def _extract_super_kmers(
    batch: pa.RecordBatch, width: int, routing: Routing
) -> Batches:
    windows = _Windows(batch["text"], width, len(routing.firsts))
    run_offsets, buckets = windows.routed(routing)
    rows, (starts, ends) = windows.rows[run_offsets[:-1]], windows.byte_ranges(
        run_offsets
    )
    first_word = windows.starts[run_offsets[:-1]] - windows.words.bounds[rows]
    origin = [
        batch["row_key"].take(rows),
        batch["text_key"].take(rows),
        first_word.astype("i4"),
        np.diff(run_offsets).astype("i4"),
    ]
    kmers = pa.record_batch([buckets, *origin], ["bucket", *_ORIGIN])
    for chunk in portions(ends - starts + _STRING_OVERHEAD_BYTES, _PACKED_AT_ONCE // 4):
        strings = [
            windows.words.data[start:end]
            for start, end in zip(starts[chunk].tolist(), ends[chunk].tolist())
        ]
        yield kmers[chunk].append_column("string", pa.array(strings, pa.large_binary()))


def _flush_super_kmers(buffer: list[pa.RecordBatch]) -> Batches:
    """Convert the buffered super-k-mers to shuffle records and clear the buffer.

    Identical super-k-mers are deduplicated map-side, so only one copy is shuffled. All copies are already known to be
    duplicates, so their origins are emitted in a record with null ``strings`` and its own negative bucket ID.
    """
    kmers = pa.Table.from_batches(buffer)
    buffer.clear()
    encoded = kmers["string"].dictionary_encode().combine_chunks()
    kmers = kmers.drop_columns("string")
    string_ids = encoded.indices.to_numpy()
    _, first_indices, counts = np.unique(
        string_ids, return_index=True, return_counts=True
    )
    order = np.argsort(kmers["bucket"].to_numpy()[first_indices], kind="stable")
    unique_kmers, (data, byte_offsets) = kmers.take(
        first_indices[order]
    ), to_byte_buffer(encoded.dictionary.take(order))
    buckets = unique_kmers["bucket"].to_numpy()
    compressor = zstandard.ZstdCompressor(level=1)
    bucket_offsets = find_run_offsets(buckets)
    strings = [
        compressor.compress(data[start:stop])
        for start, stop in pairwise(byte_offsets[bucket_offsets].tolist())
    ]
    yield _build_shuffle_batch(
        buckets[bucket_offsets[:-1]], strings, unique_kmers, bucket_offsets
    )

    duplicates = _merge_adjacent_kmers(kmers.filter(counts[string_ids] > 1))
    if len(duplicates):
        bucket = ~(
            splitmix64(duplicates["row_key"].to_numpy()[:1] ^ len(data)) >> 1
        ).astype(np.int64)
        yield _build_shuffle_batch(
            bucket, [None], duplicates, np.array([0, len(duplicates)])
        )


def _merge_adjacent_kmers(kmers: pa.Table) -> pa.Table:
    """Merge each run of consecutive super-k-mers in a document into a single origin row."""
    row_key, text_key, first_word, counts = (kmers[name].to_numpy() for name in _ORIGIN)
    window_offsets = bounds(counts)
    run_offsets = find_run_offsets(row_key, text_key, first_word - window_offsets[:-1])
    merged = kmers.take(run_offsets[:-1]).drop_columns("windows")
    return merged.append_column(
        "windows", pa.array(np.diff(window_offsets[run_offsets]), pa.int32())
    )


def _build_shuffle_batch(
    buckets: np.ndarray, strings: list, kmers: pa.Table, offsets: np.ndarray
) -> pa.RecordBatch:
    origins = [to_list_array(kmers[name].combine_chunks(), offsets) for name in _ORIGIN]
    return pa.record_batch(
        [buckets, pa.array(strings, pa.binary()), *origins],
        ["bucket", "strings", *_ORIGIN],
    )


def find_repeated_spans(records: pa.Table, width: int) -> pa.Table:
    """Return the word spans, relative to their documents, covered by the duplicate windows in one bucket."""
    row_key, text_key, first_word, counts = (
        records[name].combine_chunks().flatten().to_numpy() for name in _ORIGIN
    )
    kmer_ids = np.repeat(np.arange(len(counts)), counts)
    positions = concat_ranges(0, counts)
    if records["strings"].null_count == 0:
        decompressor = zstandard.ZstdDecompressor()
        texts = pa.array(
            [
                decompressor.decompress(payload.as_buffer())
                for payload in records["strings"]
            ],
            pa.binary(),
        )
        word_ids = (
            split_words(texts.view(pa.string()))
            .flatten()
            .dictionary_encode()
            .indices.to_numpy()
        )
        is_duplicate = flag_duplicate_windows(
            word_ids, bounds(counts + width - 1)[kmer_ids] + positions, width
        )
        kmer_ids = kmer_ids[is_duplicate]
        positions = positions[is_duplicate]
    run_offsets = find_run_offsets(kmer_ids, positions - np.arange(len(positions)))
    span_kmer_ids = kmer_ids[run_offsets[:-1]]
    start = first_word[span_kmer_ids] + positions[run_offsets[:-1]]
    end = start + np.diff(run_offsets) + width - 1
    return pa.table(
        {
            "row_key": row_key[span_kmer_ids],
            "text_key": text_key[span_kmer_ids],
            "start": start,
            "end": end,
        }
    )


def flag_duplicate_windows(
    word_ids: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a boolean mask marking which of the windows at ``starts`` occur more than once among them.

    Sorting by hash makes identical windows adjacent, and matches are then verified word by word. On a hash collision,
    the candidate windows are sorted by their words instead.
    """
    windows = sliding_window_view(word_ids, width)
    hashes = window_hashes(splitmix64(word_ids + 1), width)[starts]
    order = np.argsort(hashes)
    hash_matches = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    is_duplicate = np.zeros(len(starts), bool)
    is_duplicate[order[hash_matches]] = is_duplicate[order[hash_matches + 1]] = True
    if not all(
        _compare_windows(
            windows, starts[order[hash_matches]], starts[order[hash_matches + 1]]
        )
    ):
        _, group_ids, counts = np.unique(
            windows[starts[is_duplicate]],
            axis=0,
            return_inverse=True,
            return_counts=True,
        )
        is_duplicate[is_duplicate] = counts[group_ids.ravel()] > 1
    return is_duplicate


def _compare_windows(
    windows: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> Iterator[bool]:
    for offset in range(0, len(left_starts), _COMPARED_AT_ONCE):
        chunk = slice(offset, offset + _COMPARED_AT_ONCE)
        yield np.array_equal(windows[left_starts[chunk]], windows[right_starts[chunk]])

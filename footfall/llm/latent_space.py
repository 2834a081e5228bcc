"""Latent semantic analysis of overlapping passages, using a randomised SVD with distributed matrix products.

See Halko et al., "Finding structure with randomness" (2011). The TF-IDF matrix is never materialised: each pass builds
a chunk of rows from the texts, multiplies it and discards it. The result collected to the driver has one row per word
of a fixed vocabulary, regardless of corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame

from footfall.llm.arrays import (
    bounds,
    to_list_array,
    concat_ranges,
    find_run_offsets,
    split_text_batches,
)
from footfall.llm.words import Words
from footfall.tasks import Batches, map_batches

# A passage spans two strides, so any run of STRIDE consecutive words is fully contained in some passage.
STRIDE = 16
PASSAGE_WORDS = 2 * STRIDE

_OVERSAMPLING = 16
_PIECE_COLUMNS = "start long, group long, cells array<double>"
_CELLS_PER_PIECE = 1 << 14
_TASKS_PER_GROUP = 1024
_ROWS_AT_ONCE = 256


class Passages:
    """Sparse term-count matrix for a batch of texts, with one row per passage.

    Columns are 1-based indices into ``vocabulary``. Column 0 holds out-of-vocabulary words and always has zero weight.
    """

    def __init__(self, texts: pa.Array, vocabulary: np.ndarray):
        words = Words.normalised(texts)
        self._hashes = words.hashes()
        self.bounds = words.bounds
        lengths = np.diff(words.bounds)
        self._stride_counts = stride_counts = np.where(
            lengths > 0, np.maximum(-(-lengths // STRIDE), 2), 0
        )
        self._look_up(vocabulary)
        passage_counts = np.maximum(stride_counts - 1, 0)
        self._first_stride = concat_ranges(bounds(stride_counts)[:-1], passage_counts)
        self.texts = np.repeat(np.arange(len(texts)), passage_counts)
        self.starts = STRIDE * concat_ranges(0, passage_counts)

    def __len__(self) -> int:
        return len(self.texts)

    def over(self, vocabulary: np.ndarray) -> "Passages":
        """Return a copy of these passages reindexed against another vocabulary."""
        reindexed = copy(self)
        if not np.array_equal(vocabulary, self._vocabulary):
            reindexed._look_up(vocabulary)
        return reindexed

    def _look_up(self, vocabulary: np.ndarray) -> None:
        self._vocabulary, self.columns = vocabulary, len(vocabulary) + 1
        self.terms = _lookup_vocab_indices(self._hashes, vocabulary)
        self._strides = _pad_into_rows(
            self.terms, np.diff(self.bounds), self._stride_counts, 0
        )

    def strides_over(
        self, text_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows of ``STRIDE`` terms that cover the given spans of ``terms``, and the row count per span."""
        first, last = (
            (positions - self.bounds[text_ids]) // STRIDE
            for positions in (starts, ends - 1)
        )
        rows = concat_ranges(
            bounds(self._stride_counts)[text_ids] + first, last - first + 1
        )
        return self._strides.take(rows, axis=0), last - first + 1

    def frequencies(self) -> np.ndarray:
        """Return the number of passages containing each term; index 0 holds the total number of passages."""
        terms = np.sort(
            np.hstack([self._strides[self._first_stride + half] for half in (0, 1)]),
            axis=1,
        )
        counts = np.bincount(
            terms[np.diff(terms, axis=1, prepend=0) > 0], minlength=self.columns
        )
        counts[0] = len(self)
        return counts

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A @ matrix``, where A is the term-count matrix and ``matrix`` has one row per column of A."""
        stride_sums = _sum_selected_rows(matrix, self._strides)
        return stride_sums[self._first_stride] + stride_sums[self._first_stride + 1]

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``A.T @ matrix``, where A is the term-count matrix and ``matrix`` has one row per passage."""
        stride_sums = np.zeros((len(self._strides) + 1, matrix.shape[1]), matrix.dtype)
        stride_sums[self._first_stride] = matrix
        stride_sums[self._first_stride + 1] += matrix
        nonzero = np.flatnonzero(self._strides)
        postings = np.sort(
            self._strides.ravel()[nonzero].astype(np.int64) << 32 | nonzero // STRIDE
        )
        offsets = find_run_offsets(postings >> 32)
        row_counts = -(-np.diff(offsets) // STRIDE)
        partial_sums = _sum_selected_rows(
            stride_sums,
            _pad_into_rows(
                postings & 0xFFFFFFFF, np.diff(offsets), row_counts, len(self._strides)
            ),
        )
        product = np.zeros((self.columns, matrix.shape[1]))
        product[postings[offsets[:-1]] >> 32] = np.add.reduceat(
            partial_sums, bounds(row_counts)[:-1]
        )
        return product


def _lookup_vocab_indices(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Map word hashes to 1-based indices, or 0 if absent, by hash prefix; search the vocabulary only on collisions."""
    shift = 64 - min(len(vocabulary).bit_length() + 6, 22)
    slots = (vocabulary >> shift).view(np.int64)
    table = np.zeros(1 << 64 - shift, np.int32)
    table[slots] = term_ids = np.arange(1, len(vocabulary) + 1)
    table[slots[table[slots] != term_ids]] = -1
    columns = table.take((hashes >> shift).view(np.int64))
    collisions = np.flatnonzero(columns < 0)
    columns[collisions] = (
        pc.index_in(hashes[collisions], pa.array(vocabulary)).fill_null(-1).to_numpy()
        + 1
    )
    return columns * (np.insert(vocabulary, 0, 0).take(columns) == hashes)


def _pad_into_rows(
    values: np.ndarray, lengths: np.ndarray, row_counts: np.ndarray, fill_value: int
) -> np.ndarray:
    """Reshape groups of values into rows of width ``STRIDE``, right-padding each group to its ``row_counts`` rows."""
    offsets = STRIDE * bounds(row_counts)
    padded = np.full(offsets[-1], fill_value, np.int32)
    padded[concat_ranges(offsets[:-1], lengths)] = values
    return padded.reshape(-1, STRIDE)


def _sum_selected_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    sums = np.empty((len(indices), matrix.shape[1]), matrix.dtype)
    for start in range(0, len(indices), _ROWS_AT_ONCE):
        matrix.take(indices[start : start + _ROWS_AT_ONCE].T, axis=0).sum(
            axis=0, out=sums[start : start + _ROWS_AT_ONCE]
        )
    return sums


@dataclass(frozen=True)
class LatentSpace:
    """Each term's IDF weight and its IDF-weighted projection onto the leading right singular vectors."""

    vocabulary: np.ndarray
    idf: np.ndarray
    projection: np.ndarray

    def weights(self, vocabulary: np.ndarray) -> np.ndarray:
        """Return the IDF weights for another vocabulary. Words missing from this space get the maximum IDF."""
        indices = pc.index_in(vocabulary, pa.array(self.vocabulary)).fill_null(
            int(self.idf.argmax()) - 1
        )
        return np.append(0, self.idf[indices.to_numpy() + 1])

    def directions(self, passages: Passages) -> np.ndarray:
        """Return each passage's L2-normalised embedding, or a zero vector if it has no in-vocabulary words."""
        vectors = passages.times(self.projection)
        return (
            vectors
            / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1e-20)[
                :, None
            ]
        )


def fit_latent_space(
    corpus: DataFrame,
    query_batches: Iterable[pa.Array],
    vocabulary: np.ndarray,
    rank: int,
    power_iterations: int = 0,
) -> LatentSpace:
    """Factorise the TF-IDF matrix of all passages in ``corpus.text`` and ``query_batches``.

    Query rows are upweighted to match the total weight of the corpus. Otherwise their rare words, which identify copies
    of a query, would not contribute to the leading vectors. Makes ``power_iterations + 2`` passes over the corpus.
    """

    def sum_over_queries(map_fn: Callable[[Passages], np.ndarray]) -> np.ndarray:
        return sum(map_fn(Passages(batch, vocabulary)) for batch in query_batches)

    query_freqs = sum_over_queries(Passages.frequencies)
    corpus_freqs = _sum_over_corpus(
        corpus, vocabulary, Passages.frequencies, query_freqs.shape
    )
    frequencies = corpus_freqs + query_freqs
    idf = 1 + np.log((1 + frequencies[0]) / (1 + frequencies))
    idf[0] = 0
    query_weight = max(corpus_freqs[0] / max(query_freqs[0], 1), 1)

    def multiply_by_gram(basis: np.ndarray) -> np.ndarray:
        weighted = (idf[:, None] * basis).astype(np.float32)

        def multiply(passages: Passages) -> np.ndarray:
            return passages.transposed_times(passages.times(weighted))

        return idf[:, None] * (
            _sum_over_corpus(corpus, vocabulary, multiply, basis.shape)
            + query_weight * sum_over_queries(multiply)
        )

    sketch = np.random.default_rng(0).standard_normal(
        (len(query_freqs), min(rank + _OVERSAMPLING, len(query_freqs)))
    )
    for _ in range(power_iterations + 1):
        basis = np.linalg.qr(sketch).Q
        sketch = multiply_by_gram(basis)
    vectors = _nystrom_eigenvectors(basis, sketch)[:, :rank]
    return LatentSpace(
        vocabulary, idf, np.ascontiguousarray(idf[:, None] * vectors, np.float32)
    )


def _nystrom_eigenvectors(basis: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Approximate the top eigenvectors of a Gram matrix G from an orthonormal ``basis`` and ``sketch = G @ basis``."""
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    return np.linalg.svd(
        sketch
        @ (eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])),
        full_matrices=False,
    ).U


def _sum_over_corpus(
    corpus: DataFrame,
    vocabulary: np.ndarray,
    map_fn: Callable[[Passages], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Tree-aggregate ``map_fn`` over the corpus: sum within each partition, then in chunks across partition groups."""

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in split_text_batches(batches):
            total += map_fn(Passages(batch["text"], vocabulary))
        starts = np.arange(0, total.size, _CELLS_PER_PIECE)
        group = np.full(
            len(starts), TaskContext.get().partitionId() // _TASKS_PER_GROUP
        )
        cells = to_list_array(total.ravel(), np.append(starts, total.size))
        yield pa.record_batch({"start": starts, "group": group, "cells": cells})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += (
                batch["cells"].flatten().to_numpy().reshape(len(batch), -1).sum(axis=0)
            )
        yield batch[:1].set_column(2, "cells", pa.array([total]))

    partial_sums = map_batches(corpus.select("text"), sum_partition, _PIECE_COLUMNS)
    for keys in (["start", "group"], ["start"]):
        partial_sums = partial_sums.groupBy(*keys).applyInArrow(
            merge_partial_sums, _PIECE_COLUMNS
        )
    cells = (
        partial_sums.toArrow()
        .sort_by("start")["cells"]
        .combine_chunks()
        .flatten()
        .to_numpy()
    )
    return cells.reshape(shape) if len(cells) else np.zeros(shape)

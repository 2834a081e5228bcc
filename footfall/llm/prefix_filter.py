"""Exact prefix filtering: select each text's rarest tokens so that any two near duplicates share at least one.

A token is a word unigram or bigram, tagged with its number of prior occurrences in the text. An edit changes one
unigram or two bigrams. With tokens sorted by ascending frequency, two texts within d edits therefore share one of their
first d + 1 unigrams and one of their first 2d + 1 bigrams. Bigrams are selective even with a small vocabulary, but
unigrams exclude more boilerplate.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.alignment import max_allowed_edits
from footfall.llm.arrays import (
    bounds,
    to_list_array,
    splitmix64,
    concat_ranges,
    to_byte_buffer,
    iter_slices_by_bytes,
)
from footfall.llm.order_minhash import count_prior_occurrences
from footfall.tasks import Batches, map_batches

NGRAM_SIZES = (1, 2)

_PREFIX_SCHEMA = "token long, node long, root long, n_words long, longest long, seeks boolean, holders double"
_STRIPES, _CELLS_PER_STRIPE = 8, 1 << 20
_NUM_CELLS = _STRIPES * _CELLS_PER_STRIPE
_STEPS_PER_DOUBLING = 5


@contextmanager
def token_commonness(texts: DataFrame) -> Iterator[Broadcast]:
    """Broadcast an 8 MB hash table of log-scaled token counts over the ``words`` column of ``texts``.

    Hash collisions inflate counts. This can cost time but never loses a match, as the filter is exact for any order.
    """
    partial_counts = map_batches(
        texts.select("words"),
        _count_tokens,
        "stripe long, cells array<int>, counts array<long>",
    )
    table = np.zeros((_STRIPES, _CELLS_PER_STRIPE), np.uint8)
    for stripe, log_counts in (
        partial_counts.groupBy("stripe")
        .applyInArrow(_merge_token_counts, "stripe long, levels binary")
        .collect()
    ):
        table[stripe] = np.frombuffer(log_counts, np.uint8)
    table_bc = texts.sparkSession.sparkContext.broadcast(table.ravel())
    try:
        yield table_bc
    finally:
        table_bc.unpersist()


def extract_prefix_tokens(
    texts: DataFrame, commonness: Broadcast, similarity: float
) -> DataFrame:
    """Return one row per prefix ``token`` of each ``node`` in cluster ``root``. ``words`` holds packed 32-bit hashes.

    Each text probes (``seeks``) with unigrams or bigrams, whichever are rarer in its prefix, and is always indexed by
    unigrams. Any two near duplicates share a token that at least one of them probes with, and for which neither has
    more words than the other's ``longest``. ``holders`` is an approximate upper bound on the token's document frequency.
    """
    return map_batches(
        texts.filter(F.length("words") > 0),
        _compute_prefixes,
        _PREFIX_SCHEMA,
        commonness,
        similarity,
    )


def _iter_word_slices(
    batches: Batches,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for texts in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices_by_bytes(batch["words"])
    ):
        data, offsets = to_byte_buffer(texts["words"])
        yield texts, splitmix64(data.view(np.uint32)), np.diff(offsets) // 4


def _tokens(
    words: np.ndarray, lengths: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes of all texts and each token's text index. Bigrams are padded at both ends of a text."""
    if ngram_size == 2:
        offsets = bounds(lengths)
        words = splitmix64(
            np.insert(words, offsets[:-1], 1) + np.uint64(1)
        ) + np.insert(words, offsets[1:], 1)
    text_indices = np.repeat(np.arange(len(lengths)), lengths + ngram_size - 1)
    return (
        splitmix64(
            words + count_prior_occurrences(words + text_indices.astype(np.uint64))
        ),
        text_indices,
    )


def _count_tokens(batches: Batches) -> Batches:
    counts = None
    for _, words, lengths in _iter_word_slices(batches):
        counts = np.zeros(_NUM_CELLS, np.uint32) if counts is None else counts
        for ngram_size in NGRAM_SIZES:
            np.add.at(
                counts,
                (_tokens(words, lengths, ngram_size)[0] % _NUM_CELLS).view(np.int64),
                np.uint32(1),
            )
    if counts is not None:
        cells = np.flatnonzero(counts != 0)
        stripe_offsets = np.searchsorted(
            cells, _CELLS_PER_STRIPE * np.arange(_STRIPES + 1)
        )
        local_cells = (cells % _CELLS_PER_STRIPE).astype(np.int32)
        counts = counts[cells].astype(np.int64)
        columns = [
            np.arange(_STRIPES),
            to_list_array(local_cells, stripe_offsets),
            to_list_array(counts, stripe_offsets),
        ]
        yield pa.record_batch(columns, ["stripe", "cells", "counts"])


def _merge_token_counts(
    key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_CELLS_PER_STRIPE, np.int64)
    for batch in batches:
        np.add.at(
            counts,
            batch["cells"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
    log_counts = (_STEPS_PER_DOUBLING * np.log2(np.maximum(counts, 1))).astype(np.uint8)
    yield pa.record_batch(
        {"stripe": [key[0].as_py()], "levels": [log_counts.tobytes()]}
    )


def _compute_prefixes(
    batches: Batches, commonness: Broadcast, similarity: float
) -> Batches:
    for texts, words, lengths in _iter_word_slices(batches):
        prefixes, costs = [], []
        for ngram_size in NGRAM_SIZES:
            tokens, text_indices = _tokens(words, lengths, ngram_size)
            log_counts = commonness.value[tokens % _NUM_CELLS]
            num_tokens = lengths + ngram_size - 1
            prefix_lengths = np.minimum(
                ngram_size * max_allowed_edits(lengths, similarity) + ngram_size,
                num_tokens,
            )
            selected = np.lexsort([tokens, text_indices << 8 | log_counts])[
                concat_ranges(bounds(num_tokens)[:-1], prefix_lengths)
            ]
            prefixes.append(
                (
                    ngram_size,
                    tokens[selected],
                    text_indices[selected],
                    concat_ranges(0, prefix_lengths),
                )
            )
            costs.append(
                np.bincount(
                    text_indices[selected],
                    np.exp2(log_counts[selected] / _STEPS_PER_DOUBLING) - 1,
                    len(lengths),
                )
            )
        use_bigrams = (costs[1] <= costs[0]) & (similarity > 0.5)
        for ngram_size, tokens, text_indices, positions in prefixes[
            : 1 + use_bigrams.any()
        ]:
            # Positional filter: if no earlier token matches, only a text up to this length can still overlap enough.
            max_length = (lengths[text_indices] - positions) / (
                1 - ngram_size * (1 - similarity)
            )
            max_length = np.floor(
                np.minimum(max_length, lengths[text_indices] / similarity) + 1e-6
            ).astype(np.int64)
            is_probe = use_bigrams[text_indices] == (ngram_size == 2)
            columns = {
                "token": tokens.view(np.int64),
                "node": texts["node"].take(text_indices),
                "root": texts["root"].take(text_indices),
                "n_words": lengths[text_indices],
                "longest": max_length,
                "seeks": is_probe,
                "holders": np.exp2(
                    commonness.value[tokens % _NUM_CELLS] / _STEPS_PER_DOUBLING
                ).round(),
            }
            yield pa.record_batch(columns).filter(is_probe | (ngram_size == 1))

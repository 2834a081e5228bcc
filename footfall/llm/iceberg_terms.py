"""Find terms with a minimum document frequency (an iceberg query) by refining byte prefixes level by level.

A term's document frequency never exceeds that of its prefixes. An infrequent prefix is therefore pruned along with
every term that starts with it, so the long tail of rare terms, whatever their length, is never shuffled in full.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import (
    to_binary_array,
    bounds,
    to_list_array,
    to_byte_buffer,
    find_run_offsets,
    rebatch_by_text_bytes,
)
from footfall.llm.words import split_words
from footfall.primitives.frames import union_by_name
from footfall.tasks import Batches, map_batches
from footfall.workspace import Materializer

# Translation table: lowercase ASCII letters, map all other ASCII to a space, and leave non-ASCII bytes unchanged.
_TERM_BYTES = bytes(
    value if value > 127 or bytes([value]).isalpha() else 32 for value in range(256)
).lower()
_TALLY_COLUMNS = "lang string, term binary, openings array<int>, sources array<string>, counts array<int>"
_CHUNK_BYTES = 16 << 20
_SIEVE_LONGS = 1 << 19


def count_terms(documents: DataFrame) -> DataFrame:
    """Pre-aggregate each 16 MB of ``text`` into one row per ``lang`` and ``term``, with ``counts`` by ``sources``.

    For each level, ``openings`` counts the documents in which the term sorts first among those sharing its prefix.
    Each document is counted exactly once per prefix, so summing by prefix gives the prefix's document frequency.
    """
    return map_batches(
        documents.select("lang", "source", "text"),
        _count_terms_in_batches,
        _TALLY_COLUMNS,
        _CHUNK_BYTES,
    )


def find_frequent_terms(
    term_counts: DataFrame, min_documents: int, store: Materializer
) -> DataFrame:
    """Return ``lang``, ``term`` and the ``documents`` count for terms in at least ``min_documents`` documents."""
    candidates, frequent_term_dfs = term_counts, []
    for level in count():
        prefix = F.substring("term", 1, _prefix_length(level))
        is_full_term = F.length("term") < _prefix_length(level)
        prefix_counts = candidates.groupBy("lang", prefix.alias("term")).agg(
            F.sum(F.col("openings")[level]).alias("documents")
        )
        frequent_prefixes = store(
            prefix_counts.filter(F.col("documents") >= min_documents)
        )
        frequent_term_dfs.append(frequent_prefixes.filter(is_full_term))
        if frequent_prefixes.filter(~is_full_term).isEmpty():
            return union_by_name(frequent_term_dfs)
        candidates = _filter_by_prefix_bitmap(
            term_counts.filter(~is_full_term),
            prefix,
            frequent_prefixes.filter(~is_full_term),
        )


def count_terms_by_source(term_counts: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the non-zero ``count`` per ``lang``, ``term`` and ``source`` for ``terms``, partitioned by term."""
    return (
        _filter_by_prefix_bitmap(term_counts.drop("openings"), F.col("term"), terms)
        .repartition("lang", "term")
        .join(terms, ["lang", "term"], "left_semi")
        .select("lang", "term", F.inline(F.arrays_zip("sources", "counts")))
        .groupBy("lang", "term", F.col("sources").alias("source"))
        .agg(F.sum("counts").alias("count"))
    )


def _prefix_length(level: int) -> int:
    """Return a level's prefix length in bytes; shorter values are full terms. Doubling limits the number of levels."""
    return 4 << level


def _filter_by_prefix_bitmap(
    term_counts: DataFrame, prefix: Column, frequent_prefixes: DataFrame
) -> DataFrame:
    """Keep the rows with a frequent prefix, using a fixed-size hash bitmap to avoid joining on the prefix itself.

    Hash collisions may cause false positives. Their extensions are then counted in full and fail the threshold again.
    """

    def get_bitmap_position(term: Column) -> tuple[Column, Column]:
        digest = F.xxhash64("lang", term)
        bit_mask = F.call_function(
            "shiftleft",
            F.lit(1).cast("long"),
            F.shiftrightunsigned(digest, 58).cast("int"),
        )
        return F.pmod(digest, F.lit(_SIEVE_LONGS)), bit_mask

    bucket, bit_mask = get_bitmap_position(F.col("term"))
    bitmap = frequent_prefixes.groupBy(bucket.alias("cell")).agg(
        F.bit_or(bit_mask).alias("bits")
    )
    bucket, bit_mask = get_bitmap_position(prefix)
    return term_counts.join(
        F.broadcast(bitmap),
        (bucket == F.col("cell")) & (bit_mask.bitwiseAND(F.col("bits")) != 0),
        "left_semi",
    )


def _count_terms_in_batches(batches: Batches, chunk_bytes: int) -> Batches:
    for chunk in rebatch_by_text_bytes(batches, chunk_bytes):
        vocabulary, document, term, occurrences = _build_postings(chunk["text"])
        if not len(vocabulary):
            continue
        langs = chunk["lang"].dictionary_encode()
        sources = chunk["source"].dictionary_encode()
        row_lang, row_term, row = _deduplicate_pairs(
            langs.indices.to_numpy()[document], term
        )
        group_row, group_source, group = _deduplicate_pairs(
            row, sources.indices.to_numpy()[document]
        )
        yield pa.record_batch(
            {
                "lang": langs.dictionary.take(row_lang),
                "term": vocabulary.take(row_term),
                "openings": _count_prefix_documents(
                    vocabulary, document, term, row, row_term
                ),
                "sources": to_list_array(
                    sources.dictionary.take(group_source), find_run_offsets(group_row)
                ),
                "counts": to_list_array(
                    np.bincount(group, occurrences).astype(np.int32),
                    find_run_offsets(group_row),
                ),
            }
        )


def _build_postings(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary and the (document, term, frequency) postings, ordered by document and term."""
    data, offsets = to_byte_buffer(texts)
    terms = split_words(to_binary_array(data.tobytes().translate(_TERM_BYTES), offsets))
    encoded = terms.flatten().cast(pa.binary()).dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    keys = (
        terms.value_parent_indices().to_numpy() << 32
        | np.argsort(order)[encoded.indices.to_numpy()]
    )
    keys, occurrences = np.unique(keys, return_counts=True)
    return encoded.dictionary.take(order), keys >> 32, keys & 0xFFFFFFFF, occurrences


def _deduplicate_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs as two arrays, and the index of each input pair among them."""
    keys, inverse = np.unique(
        first.astype(np.int64) << 32 | second, return_inverse=True
    )
    return keys >> 32, keys & 0xFFFFFFFF, inverse


def _count_prefix_documents(
    vocabulary: pa.Array,
    document: np.ndarray,
    term: np.ndarray,
    row: np.ndarray,
    row_term: np.ndarray,
) -> pa.ListArray:
    lengths = pc.binary_length(vocabulary).to_numpy()[row_term]
    num_levels = (
        np.searchsorted(
            [_prefix_length(level) for level in range(32)], lengths, side="right"
        )
        + 1
    )
    doc_counts = np.empty((len(num_levels), num_levels.max()), np.int32)
    for level in range(num_levels.max()):
        prefix = (
            pc.binary_slice(vocabulary, 0, _prefix_length(level))
            .dictionary_encode()
            .indices.to_numpy()
        )
        doc_counts[:, level] = np.bincount(
            row[find_run_offsets(document, prefix[term])[:-1]],
            minlength=len(num_levels),
        )
    return to_list_array(
        doc_counts[np.arange(num_levels.max()) < num_levels[:, None]],
        bounds(num_levels),
    )

"""Exact substring deduplication: remove every passage that occurs more than once in a corpus."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import super_kmers
from footfall.llm.arrays import (
    bounds,
    get_list_offsets,
    to_list_array,
    find_run_offsets,
)
from footfall.llm.frames import select_keyed_texts, with_computed_columns, join_results
from footfall.llm.words import split_words
from footfall.tasks import map_batches
from footfall.workspace import materialize

# Bin loads are collected to the driver and the routing table is broadcast, so this caps both at 256 MB.
_MAX_BINS = 1 << 24
_BINS_PER_BUCKET = 32
_RESULT_SCHEMA = "n_words long, n_removed long, removed array<struct<start long, end long>>, kept_text string"


def remove_repeated_passages(
    documents: DataFrame, window_words: int = 35, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Remove every word covered by a window of ``window_words`` consecutive words that also occurs elsewhere.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including repeats within one
    document, and all are detected on the original input. The result has the columns of ``documents`` and adds or
    replaces ``n_words``, ``n_removed``, the ``removed`` spans (word offsets, end exclusive) and ``kept_text``, the
    remaining words joined by spaces. A null text has no words. Ids may be null or duplicated, and a duplicate row counts
    as a repeat. Texts are never truncated, and an empty input returns no rows.

    ``bucket_bytes`` is roughly how much text a task processes at once. It does not affect the result.
    """
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    texts = select_keyed_texts(documents)
    routing_bc = documents.sparkSession.sparkContext.broadcast(
        _build_routing(texts, window_words, bucket_bytes)
    )

    def find_spans_in_bucket(bucket: pa.Table) -> pa.Table:
        return super_kmers.find_repeated_spans(bucket, window_words)

    # Which repeats a task resolves locally depends on its row order, so sort to keep task retries deterministic.
    sorted_texts = texts.sortWithinPartitions("row_key", "text_key")
    repeated_spans = materialize(
        map_batches(
            sorted_texts,
            super_kmers.pack_parcels,
            super_kmers.PARCEL_COLUMNS,
            window_words,
            routing_bc,
        )
        .groupBy("bucket")
        .applyInArrow(find_spans_in_bucket, super_kmers.SPAN_COLUMNS)
        .repartition("row_key", "text_key")
        .groupBy("row_key", "text_key")
        .agg(F.collect_set(F.shiftleft("start", 32) + F.col("end")).alias("removed"))
    )
    documents_with_spans = join_results(
        documents, repeated_spans, 64 + 8 * F.size("removed")
    )
    return with_computed_columns(
        documents_with_spans, _remove_spans, _RESULT_SCHEMA, "removed"
    )


def _build_routing(
    texts: DataFrame, window_words: int, bucket_bytes: int
) -> super_kmers.Routing:
    """Measure the load of each minimiser bin across the corpus and assign the bins to evenly sized buckets."""
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_bins = min(
        _BINS_PER_BUCKET * (total_bytes // bucket_bytes + num_partitions), _MAX_BINS
    )
    partial_loads = map_batches(
        texts.select("text"),
        super_kmers.weigh_bins,
        super_kmers.LOAD_COLUMNS,
        window_words,
        num_bins,
    )
    bin_ids, *byte_sums = (
        column.to_numpy()
        for column in partial_loads.groupBy("bin").sum("bytes", "loose_bytes").toArrow()
    )
    loads = np.zeros((2, num_bins), np.int64)
    loads[:, bin_ids] = byte_sums
    return super_kmers.Routing.balanced(*loads, bucket_bytes, num_partitions)


def _remove_spans(texts: pa.Array, packed_spans: pa.ListArray) -> pa.StructArray:
    words = split_words(texts)
    offsets = get_list_offsets(words)
    spans = packed_spans.flatten().to_numpy()
    text_starts = np.repeat(offsets[:-1], np.diff(get_list_offsets(packed_spans)))
    start_counts, end_counts = (
        np.bincount(text_starts + pos, minlength=offsets[-1] + 1)
        for pos in (spans >> 32, spans & 0xFFFFFFFF)
    )
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    kept_offsets = bounds(keep_mask)[offsets]

    run_offsets = np.union1d(find_run_offsets(keep_mask), offsets)
    is_removed_run = ~keep_mask[run_offsets[:-1]]
    starts = run_offsets[:-1][is_removed_run]
    ends = run_offsets[1:][is_removed_run]
    span_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    fields = {
        "n_words": np.diff(offsets),
        "n_removed": np.diff(offsets - kept_offsets),
        "removed": to_list_array(
            pa.StructArray.from_arrays(
                [starts - text_starts, ends - text_starts], ["start", "end"]
            ),
            span_offsets,
        ),
        "kept_text": pc.binary_join(
            to_list_array(words.flatten().filter(keep_mask), kept_offsets), " "
        ),
    }
    return pa.record_batch(fields).to_struct_array()

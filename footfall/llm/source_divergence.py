"""Compare term distributions across the sources of each language and find each source's most distinctive terms.

The metric is the chi-square divergence of smoothed term frequencies. Frequencies are fixed-point integers in
billionths, so every sum is exact and independent of partitioning.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.llm.arrays import bounds
from footfall.llm.frames import broadcast_or_salted_join, sanitize_text
from footfall.llm.iceberg_terms import (
    count_terms_by_source,
    find_frequent_terms,
    count_terms,
)
from footfall.primitives.frames import union_by_name
from footfall.primitives.joins import lookup_join
from footfall.workspace import materialize, scratch_tables

SCALE = 1_000_000_000

_SOURCES_PER_BAND = 128
_COUNTS_PER_TILE = 1 << 19


def audit_sources(
    documents: DataFrame, min_documents: int = 3, top_terms: int = 200
) -> DataFrame:
    """Return ranked pairwise and per-term divergences for each source within each language.

    The output columns are ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.

    A term is a run of ASCII letters (lowercased) and non-ASCII characters. A language's vocabulary is the V terms that
    appear in at least ``min_documents`` of its documents. Given N occurrences of vocabulary terms in a source or in the
    whole language, a term that occurs ``count`` times has the smoothed frequency
    ``1 + SCALE * (count + 1) // (N + V)``. The divergence of frequency p from frequency q is ``(p - q) ** 2 // q``.

    - Part ``pair``: one item per other source in the language. The value is the divergence from that source, summed
      over the vocabulary, or 0 if the vocabulary is empty.
    - Part ``term``: the ``top_terms`` terms that diverge most from the language, among those that occur in the source
      and have a higher frequency there.

    Ranks start at 1 and follow descending value, with ties broken by item in UTF-8 byte order. Null ``text``, ``lang``
    and ``source`` are treated as empty strings, and a source with no terms is still compared. Every row counts as a
    document, including duplicates, and no other column is read. Texts and terms may have any length. Empty input
    returns no rows.
    """
    documents = documents.select(
        sanitize_text("lang"), sanitize_text("source"), sanitize_text()
    )
    with scratch_tables(documents.sparkSession) as store:
        raw_counts = store(count_terms(documents))
        vocabulary = find_frequent_terms(raw_counts, min_documents, store)
        lang_count = F.sum("count").over(Window.partitionBy("lang", "term"))
        counts = store(
            count_terms_by_source(raw_counts, vocabulary).withColumn(
                "lang_count", lang_count
            )
        )
        source_stats = store(_compute_source_stats(documents, counts, vocabulary))

        row_bytes = F.octet_length("lang") + F.octet_length("source") + 96
        term_freqs = broadcast_or_salted_join(
            counts,
            source_stats,
            ["lang", "source"],
            row_bytes,
            F.col("used") / _COUNTS_PER_TILE,
        )
        term_freqs = term_freqs.withColumn("p", _scaled_ratio(F.col("count"), "total"))
        pairs = _rank_values(
            _compute_pairwise_divergences(term_freqs, source_stats), "pair"
        )
        return materialize(
            pairs.union(
                _rank_values(_compute_term_divergences(term_freqs), "term").filter(
                    F.col("rank") <= top_terms
                )
            )
        )


def _compute_source_stats(
    documents: DataFrame, counts: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return one row of statistics per language and source.

    ``used`` is the number of distinct vocabulary terms in the source, ``total`` and ``lang_total`` are N + V for the
    source and its language, and ``bands`` and ``blocks`` are the language's tiling dimensions.
    """
    sources = (
        union_by_name(
            [
                documents.select("lang", "source"),
                counts.select("lang", "source", "count"),
            ]
        )
        .groupBy("lang", "source")
        .agg(
            F.zeroifnull(F.sum("count")).alias("occurrences"),
            F.count("count").alias("used"),
        )
    )
    num_bands = F.ceil(F.count("source") / _SOURCES_PER_BAND)
    vocab_size = F.count("documents")
    languages = (
        union_by_name([sources, vocabulary.select("lang", "documents")])
        .groupBy("lang")
        .agg(
            vocab_size.alias("kept"),
            (F.sum("occurrences") + vocab_size).alias("lang_total"),
            num_bands.alias("bands"),
            (F.floor(F.sum("used") / num_bands / _COUNTS_PER_TILE) + 1).alias("blocks"),
        )
    )
    return lookup_join(sources, languages, "lang").withColumn(
        "total", F.col("occurrences") + F.col("kept")
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _scaled_ratio(count: Column, total_col: str) -> Column:
    """Return the smoothed fixed-point frequency. Decimals are slow, so they are used only if a long would overflow."""
    divisor = F.greatest(total_col, F.lit(1))
    long_ratio, decimal_ratio = (
        _integer_divide((count.cast(dtype) + 1) * SCALE, divisor)
        for dtype in ("long", "decimal(20)")
    )
    return 1 + F.when(count < (2**63 - 1) // SCALE, long_ratio).otherwise(decimal_ratio)


def _rank_values(df: DataFrame, part: str) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    )
    return df.select(
        "lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _compute_term_divergences(term_freqs: DataFrame) -> DataFrame:
    excess = F.col("p") - F.col("q")
    return (
        term_freqs.withColumn("q", _scaled_ratio(F.col("lang_count"), "lang_total"))
        .filter(excess > 0)
        .withColumns(
            {
                "item": F.col("term").cast("string"),
                "value": _integer_divide(excess * excess, F.col("q")),
            }
        )
    )


def _compute_pairwise_divergences(
    term_freqs: DataFrame, source_stats: DataFrame
) -> DataFrame:
    """Sum the divergence of each source pair in tiles, each covering two bands of sources and one block of terms.

    The representation is sparse: terms absent from a source have no rows. Instead, each tile gets one null-term row per
    source, holding the smoothed frequency of any absent term.
    """

    def explode_range(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    present_df = term_freqs.withColumns(
        {
            "block": F.pmod(F.xxhash64("term"), "blocks"),
            "kept": F.lit(None).cast("long"),
        }
    )
    absent_df = source_stats.withColumn(
        "p", _scaled_ratio(F.lit(0), "total")
    ).withColumn("block", explode_range("blocks"))
    return (
        union_by_name([present_df, absent_df])
        .withColumn("band", F.pmod(F.xxhash64("source"), "bands"))
        .withColumn("facing", explode_range("bands"))
        .withColumns(
            {"low": F.least("band", "facing"), "high": F.greatest("band", "facing")}
        )
        .select("lang", "low", "high", "block", "source", "band", "term", "p", "kept")
        .groupBy("lang", "low", "high", "block")
        .applyInArrow(_sum_tile, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("value"))
    )


def _sum_tile(tile: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Return one tile's partial divergence sum for each source pair.

    Starts from a baseline where both sources lack every term, then corrects for the terms present in each.
    """

    def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // q

    lang, low, high, block = (value.as_py() for value in tile)
    sources = rows.filter(rows["term"].is_null())
    term_rows = rows.filter(rows["term"].is_valid())
    absent_freqs = sources["p"].to_numpy()
    bands = sources["band"].to_numpy()
    source_ids = pc.index_in(term_rows["source"], sources["source"]).to_numpy()
    order = np.argsort(source_ids, kind="stable")
    offsets = bounds(np.bincount(source_ids, minlength=len(sources)))
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    term_ids = terms.indices.to_numpy()[order]
    freqs = term_rows["p"].to_numpy()[order]
    baseline_freqs = absent_freqs[source_ids[order]]

    vocab_size = sources["kept"][0].as_py() if block == 0 else 0
    sums = divergence(absent_freqs[:, None], absent_freqs) * (
        vocab_size - np.diff(offsets)
    )
    for other in range(len(sources)):
        other_slice = slice(offsets[other], offsets[other + 1])
        unique_freqs, counts = np.unique(freqs[other_slice], return_counts=True)
        sums[:, other] += divergence(absent_freqs[:, None], unique_freqs) @ counts
        other_freqs = np.full(len(terms.dictionary), absent_freqs[other])
        other_freqs[term_ids[other_slice]] = freqs[other_slice]
        q = other_freqs[term_ids]
        sums[:, other] += np.diff(
            bounds(divergence(freqs, q) - divergence(baseline_freqs, q))[offsets]
        )

    source, item = np.nonzero(
        ~np.eye(len(sources), dtype=bool) if low == high else bands[:, None] != bands
    )
    columns = [
        pa.repeat(lang, len(source)),
        *map(sources["source"].take, (source, item)),
        sums[source, item],
    ]
    return pa.table(columns, ["lang", "source", "item", "value"])

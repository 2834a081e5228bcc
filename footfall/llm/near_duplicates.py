"""Near-duplicate document clustering, with Order MinHash candidates verified by banded alignment.

Texts that share a sketch form an LSH bucket. Enumerating a bucket's pairs would be quadratic in the number of
duplicates, so each member is first aligned only against a single leader. An oversized bucket may also hold dissimilar
texts that share boilerplate, so its texts are deduplicated and reassigned to the much smaller buckets of an exact
prefix filter. Texts that remain unconnected are compared in bounded tiles (see :mod:`footfall.llm.bucket_pairs`).
"""

from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm import bucket_pairs
from footfall.llm.alignment import are_similar
from footfall.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    bounds,
    to_list_array,
    splitmix64,
    to_byte_buffer,
    split_text_batches,
)
from footfall.llm.frames import broadcast_if_small, sanitize_text
from footfall.llm.order_minhash import OrderMinHash, count_prior_occurrences
from footfall.llm.prefix_filter import extract_prefix_tokens, token_commonness
from footfall.llm.words import Words
from footfall.primitives.graphs import connected_components
from footfall.primitives.joins import salted_lookup_join
from footfall.tasks import Batches, map_batches
from footfall.workspace import Materializer, materialize, scratch_tables

_TILE_SIDE = 8192
_PAIRS_PER_MEMBER = 512
_LINKS_PER_TASK = 1 << 20
_ALIGNMENTS_PER_TASK = 1 << 11
_ID_ROW_BYTES = 32
_BITMAP_LONGS = 32


def cluster_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    sketcher: OrderMinHash | None = None,
    crowd: int = 16,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id``, the smallest id in its connected near-duplicate cluster.

    Two texts are near duplicates if ``1 - edit distance / longer length`` is at least ``similarity``, measured in words
    and ignoring case and punctuation. Every edge is verified on the full texts. Pairs that share a sketch are
    candidates, and alignment is skipped only if a pair is already connected or its words rule out a match.
    The default number of sketches gives over 90% candidate recall for isolated pairs exactly at the threshold.
    Among texts in buckets with more than ``crowd`` members, every near-duplicate pair is found.

    Null text is treated as empty, and a text with no words matches only its exact duplicates. Rows with a null id are
    skipped. Rows that share an id are one document, which can match on any of its texts. Other columns are ignored.
    Texts are never truncated. Empty input returns an empty DataFrame.
    """
    duplicates = _find_duplicates(documents, similarity, sketcher, crowd).toDF(
        "doc_id", "root"
    )
    doc_ids = documents.select(F.col("doc_id").cast("long")).dropna().distinct()
    return doc_ids.join(duplicates, "doc_id", "left").select(
        "doc_id", F.coalesce("root", "doc_id").alias("class_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    similarity: float = 0.8,
    sketcher: OrderMinHash | None = None,
    crowd: int = 16,
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_near_duplicates` cluster, preserving all columns.

    If several rows share that id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    duplicates = broadcast_if_small(
        _find_duplicates(documents, similarity, sketcher, crowd), _ID_ROW_BYTES
    )
    retained = documents.join(
        duplicates, documents["doc_id"] == duplicates["node"], "left_anti"
    )
    has_id = F.col("doc_id").isNotNull()
    if documents.filter(has_id).groupBy("doc_id").count().filter("count > 1").isEmpty():
        return retained
    deduplicated = (
        retained.filter(has_id)
        .groupBy("doc_id")
        .agg(F.min_by(F.struct("*"), sanitize_text()).alias("row"))
    )
    return deduplicated.select("row.*").union(retained.filter(~has_id))


def _find_duplicates(
    documents: DataFrame, similarity: float, sketcher: OrderMinHash | None, crowd: int
) -> DataFrame:
    """Return ``node`` and ``root`` for every document that is not the root (smallest id) of its cluster."""
    if not 0 < similarity <= 1:
        raise ValueError("similarity must be above 0 and at most 1.")
    sketcher = sketcher or OrderMinHash.for_similarity(similarity)
    texts = documents.select(
        F.col("doc_id").cast("long").alias("node"), sanitize_text()
    ).dropna(subset="node")
    with scratch_tables(documents.sparkSession) as store:
        schema = "node long, fingerprint binary, n_words long, sketch array<long>"
        sketches = store(map_batches(texts, _compute_sketches, schema, sketcher))
        agg_exprs = (
            F.min("node").alias("node"),
            F.first("sketch").alias("sketch"),
            F.count("*").alias("copies"),
        )
        unique_texts = store(sketches.groupBy("fingerprint", "n_words").agg(*agg_exprs))
        candidates = store(_find_lsh_candidates(unique_texts, crowd, store))
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("node"), _ID_ROW_BYTES),
            "node",
            "left_semi",
        )
        schema = "node long, words binary, n_words long, bitmap array<long>"
        hashed = store(map_batches(candidate_texts, _hash_words, schema).distinct())

        clusters = _find_connected_components(
            _verified(candidates.select("node", "other").dropna(), hashed, similarity),
            store,
        )
        num_partitions, prev_pair_count = bucket_pairs.estimate_partition_count(
            hashed
        ), float("inf")
        while True:
            members = _assign_buckets(candidates, clusters, hashed, similarity, store)
            buckets = store(bucket_pairs.find_multi_cluster_buckets(members))
            oversized_buckets = buckets.filter(F.col("probes") > _PAIRS_PER_MEMBER)
            pair_count = oversized_buckets.agg(
                F.sum(F.col("probes").cast("double") * F.col("size"))
            ).first()[0]
            if not pair_count or pair_count > prev_pair_count / 2:
                break
            edges = _verified(
                store(_pair_with_leaders(members, oversized_buckets)),
                hashed,
                similarity,
            )
            clusters, prev_pair_count = (
                _find_connected_components(clusters.union(edges), store),
                pair_count,
            )
        candidate_partners = bucket_pairs.partners(
            store(bucket_pairs.in_blocks(members, buckets)), num_partitions
        )
        edges = bucket_pairs.similar_partners(
            candidate_partners, hashed, num_partitions, similarity
        )

        canonical_ids = unique_texts.select("fingerprint", F.col("node").alias("root"))
        num_salts = F.col("copies") / _LINKS_PER_TASK
        exact_edges = salted_lookup_join(
            sketches.drop("sketch"),
            canonical_ids,
            "fingerprint",
            unique_texts,
            num_salts,
        ).select("node", "root")
        return materialize(
            _find_connected_components(clusters.union(edges).union(exact_edges), store)
        )


def _compute_sketches(batches: Batches, sketcher: OrderMinHash) -> Batches:
    # Halve the slice size, because the shingles take about as much memory as the words themselves.
    for batch in split_text_batches(batches, SLICE_BYTES // 2):
        words = Words.normalised(batch["text"])
        hashes = words.hashes()
        lengths = np.diff(words.bounds)
        hashes_and_texts = zip(np.split(hashes, words.bounds[1:-1]), batch["text"])
        contents = (
            word_hashes if len(word_hashes) else text.as_py().encode()
            for word_hashes, text in hashes_and_texts
        )
        yield pa.record_batch(
            {
                "node": batch["node"],
                "fingerprint": [
                    blake2b(content, digest_size=16).digest() for content in contents
                ],
                "n_words": lengths,
                "sketch": to_list_array(
                    sketcher.sketch(hashes, lengths),
                    sketcher.sketches * bounds(lengths > 0),
                ),
            }
        )


def _hash_words(batches: Batches) -> Batches:
    for batch in split_text_batches(batches):
        words = Words.normalised(batch["text"])
        hashes = words.hashes().astype(np.uint32)
        lengths = np.diff(words.bounds)
        columns = [
            batch["node"],
            to_binary_array(hashes, 4 * words.bounds),
            lengths,
            _build_word_bitmaps(hashes, lengths),
        ]
        yield pa.record_batch(columns, ["node", "words", "n_words", "bitmap"])


def _build_word_bitmaps(hashes: np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    """Build a bitmap per text, setting a bit per word occurrence. Adding or removing a word flips at most one bit."""
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    hashes = splitmix64(hashes)
    bits = np.zeros((len(lengths), 64 * _BITMAP_LONGS), bool)
    bits[
        text_ids,
        splitmix64(
            hashes + count_prior_occurrences(hashes + text_ids.astype(np.uint64))
        )
        % bits.shape[1],
    ] = True
    return to_list_array(
        np.packbits(bits).view(np.int64), _BITMAP_LONGS * np.arange(len(lengths) + 1)
    )


def _find_lsh_candidates(
    texts: DataFrame, crowd: int, store: Materializer
) -> DataFrame:
    """Return each ``node`` that shares a sketch, its small ``buckets`` and a ``crowded`` flag for any oversized one.

    ``other`` is the most frequent leader of the node's buckets apart from the node itself, or null if it leads them
    all. A bucket's leader is its shortest text, which has the least content beyond what all members share.
    """
    rank = F.shiftleft("n_words", 32) + F.hash("node")
    entries = texts.select(
        "node", rank.alias("rank"), F.explode("sketch").alias("bucket")
    )
    size = F.count("*").alias("size")
    leader = F.min_by("node", "rank").alias("leader")
    buckets = store(entries.groupBy("bucket").agg(size, leader).filter("size > 1"))
    members = salted_lookup_join(
        entries.drop("rank"),
        buckets,
        "bucket",
        buckets,
        F.col("size") / _LINKS_PER_TASK,
    )
    return members.groupBy("node").agg(
        F.collect_set(F.when(F.col("size") <= crowd, F.col("bucket"))).alias("buckets"),
        (F.max("size") > crowd).alias("crowded"),
        F.mode(F.nullif("leader", "node"), deterministic=True).alias("other"),
    )


def _assign_buckets(
    candidates: DataFrame,
    clusters: DataFrame,
    hashed: DataFrame,
    similarity: float,
    store: Materializer,
) -> DataFrame:
    """Assign each text to its small LSH buckets, and replace its oversized ones with one bucket per prefix token."""
    texts = store(
        hashed.join(candidates, "node")
        .join(clusters, "node", "left")
        .withColumns(
            {
                "root": F.coalesce("root", "node"),
                "words": F.when(F.col("crowded"), F.col("words")),
            }
        )
        .select("node", "root", "n_words", "words", "buckets")
    )
    max_length = F.floor(F.col("n_words") / similarity + 1e-6).alias("longest")
    lsh_members = texts.select(
        F.explode("buckets").alias("bucket"), "node", "root", "n_words", max_length
    )
    lsh_members = lsh_members.withColumns({"seeks": F.lit(True), "blocks": F.lit(1)})
    overflow_texts = texts.select("node", "root", "words").dropna()
    if overflow_texts.isEmpty():
        return lsh_members
    with token_commonness(overflow_texts) as token_freqs:
        prefixes = extract_prefix_tokens(
            overflow_texts, token_freqs, similarity
        ).withColumnRenamed("token", "bucket")
        num_blocks = F.ceil(F.col("holders") / _TILE_SIDE).cast("int")
        return store(
            lsh_members.unionByName(
                prefixes.withColumn("blocks", num_blocks).drop("holders")
            )
        )


def _pair_with_leaders(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Pair each ``node`` outside a bucket's largest cluster with ``other``, the most common leader of such buckets."""
    joined = salted_lookup_join(
        members, buckets, ["bucket", "blocks"], buckets, F.col("size") / _LINKS_PER_TASK
    )
    return (
        joined.filter("root != main_root")
        .groupBy("node")
        .agg(F.mode("leader", deterministic=True).alias("other"))
    )


def _verified(pairs: DataFrame, hashed: DataFrame, similarity: float) -> DataFrame:
    """Filter materialised (``node``, ``other``) pairs to near duplicates, returned as (``node``, ``root``) edges."""
    words = hashed.select("node", "words")
    pair_counts = pairs.groupBy("other").count()
    leader_words = words.toDF("other", "other_words")
    num_salts = F.col("count") / _ALIGNMENTS_PER_TASK
    pairs_with_words = salted_lookup_join(
        pairs.join(words, "node"), leader_words, "other", pair_counts, num_salts
    )
    return map_batches(
        pairs_with_words, _filter_similar_pairs, "node long, root long", similarity
    )


def _filter_similar_pairs(batches: Batches, similarity: float) -> Batches:
    for batch in batches:
        pairs = list(
            zip(
                _unpack_sequences(batch["words"]),
                _unpack_sequences(batch["other_words"]),
            )
        )
        yield batch.select(["node", "other"]).filter(are_similar(pairs, similarity))


def _unpack_sequences(packed: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return [
        data[start:stop].view(np.uint32) for start, stop in pairwise(offsets.tolist())
    ]


def _find_connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Compute connected components, first contracting each partition's edges into stars to save most iterations."""
    edges = store(edges.filter("node != root"))
    partitioned_edges = edges.repartition(edges.count() // _LINKS_PER_TASK + 1)
    return connected_components(
        map_batches(partitioned_edges, _contract_edges, "source long, target long"),
        store,
    )


def _contract_edges(batches: Batches) -> Batches:
    endpoints = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not endpoints:
        return
    nodes, edges = np.unique(np.concatenate(endpoints, axis=1), return_inverse=True)
    roots = np.arange(len(nodes))
    while not np.array_equal(*(edge_roots := roots[edges.reshape(2, -1)])):
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
    yield pa.record_batch({"source": nodes, "target": nodes[roots]})

"""Compare texts from different clusters that share a bucket, without shuffling one row per pair.

Bucket members are shuffled in blocks, and a text's candidates as one adjacency list per corpus partition. Its words are
then sent once to each of those partitions, however many candidates it has there. Members of a bucket's largest cluster
are never paired with each other.
"""

from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.alignment import max_allowed_edits, are_similar
from footfall.llm.arrays import (
    get_list_offsets,
    to_list_array,
    portions,
    concat_ranges,
    find_run_offsets,
)
from footfall.primitives.frames import union_by_name
from footfall.tasks import Batches, map_batches

_MEMBER = ("node", "root", "n_words", "longest", "seeks")
_WORD_BYTES_PER_PART = 4 << 20
_PRIME, _MULTIPLIER = (1 << 31) - 1, 48271
_PAIRS_AT_ONCE = 1 << 20
_ALIGNMENTS_AT_ONCE = 1 << 10


def find_multi_cluster_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets that have candidate pairs, with their ``size``, largest cluster and that cluster's ``leader``.

    ``members`` has the columns ``bucket``, ``node``, ``root`` (cluster ID), ``n_words``, ``longest`` (maximum length of
    a matching text), ``seeks`` (whether the member searches this bucket) and ``blocks`` (number of blocks to split the
    bucket into). Every pair has a member outside the largest cluster and a member with ``seeks`` set. The smaller of
    these two sets is used as the probe side, and ``probes`` is its size.
    """
    largest = F.min(
        F.struct(
            (-F.col("size")).alias("order"),
            (F.col("seekers") == 0).alias("idle"),
            "root",
            "first",
        )
    )
    return (
        members.groupBy("bucket", "blocks", "root")
        .agg(
            F.count("*").alias("size"),
            F.count_if("seeks").alias("seekers"),
            F.min("node").alias("first"),
        )
        .groupBy("bucket", "blocks")
        .agg(
            F.sum("size").alias("size"),
            F.least(F.sum("size") - F.max("size"), F.sum("seekers")).alias("probes"),
            F.sum("seekers").alias("seekers"),
            largest["root"].alias("main_root"),
            largest["first"].alias("leader"),
        )
        .filter("probes > 0")
    )


def estimate_partition_count(texts: DataFrame) -> int:
    """Estimate the number of partitions needed for each partition of ``texts`` to fit in a task."""
    total_bytes = 4 * (texts.agg(F.sum(F.col("n_words") + 128)).first()[0] or 0)
    return max(
        total_bytes // _WORD_BYTES_PER_PART,
        3 * texts.sparkSession.sparkContext.defaultParallelism,
    )


def in_blocks(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Split each bucket's ``members`` into blocks by hash, returning one row per ``bucket`` and ``block``."""
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block")
    blocks = members.groupBy("bucket", block).agg(
        F.collect_list(F.struct(*_MEMBER)).alias("members")
    )
    return blocks.join(
        buckets.withColumn("block", _explode_block_ids()), ["bucket", "block"]
    )


def partners(blocks: DataFrame, parts: int) -> DataFrame:
    """Return the distinct candidates (``others``) for each probe ``node`` and partition (``part``).

    Two texts may share many buckets, so each text's candidate lists are deduplicated before being split by partition.
    """

    def is_probe(member: Column) -> Column:
        outside_main_cluster = member["root"] != F.col("main_root")
        return F.when(F.col("probes") == F.col("seekers"), member["seeks"]).otherwise(
            outside_main_cluster
        )

    flagged = blocks.withColumn(
        "members",
        F.transform("members", lambda m: m.withField("is_probe", is_probe(m))),
    )
    probes = flagged.withColumn(
        "probing", F.filter("members", lambda m: m["is_probe"])
    ).filter("size(probing) > 0")
    tiles = probes.select(
        "bucket", "probing", _explode_block_ids().alias("block")
    ).join(flagged, ["bucket", "block"])
    tiles = tiles.select("probing", "members", "block")
    pairs = map_batches(
        tiles, _generate_candidate_pairs, "node long, block int, others array<long>"
    )
    merged = pairs.groupBy("node", "block").agg(
        F.array_distinct(F.flatten(F.collect_list("others"))).alias("others")
    )
    return map_batches(
        merged, _split_by_partition, "node long, part long, others array<long>", parts
    )


def similar_partners(
    asking: DataFrame, texts: DataFrame, parts: int, similarity: float
) -> DataFrame:
    """Verify the candidates from :func:`partners`, and return the near duplicates as (``node``, ``root``) pairs.

    ``asking`` holds the candidate lists. ``texts`` must have the columns ``node``, ``words`` and ``bitmap``.
    """
    texts = texts.select("node", "words", "bitmap")
    rows = union_by_name(
        [
            texts.withColumn("part", _hash_partition(F.col("node"), parts, F.pmod)),
            asking.join(texts, "node"),
        ]
    )
    build_side_first = rows.repartition(parts, "part").sortWithinPartitions(
        "part", F.isnotnull("others")
    )
    return map_batches(
        build_side_first, _verify_pairs, "node long, root long", similarity
    )


def _hash_partition[Ids: (Column, np.ndarray)](
    nodes: Ids, parts: int, mod_fn: Callable[[Ids, int], Ids]
) -> Ids:
    """Map node IDs to partitions with a hash that gives the same result in Spark and NumPy."""
    return mod_fn(nodes, _PRIME) * _MULTIPLIER % _PRIME % parts


def _explode_block_ids() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))


def _generate_candidate_pairs(batches: Batches) -> Batches:
    for tiles in batches:
        sides = tiles["probing"].flatten(), tiles["members"].flatten()
        left, right = (
            {name: np.asarray(side.field(name)) for name in (*_MEMBER, "is_probe")}
            for side in sides
        )
        offsets, n_probes = get_list_offsets(tiles["members"]), np.diff(
            get_list_offsets(tiles["probing"])
        )
        starts, counts, block = (
            np.repeat(arr, n_probes)
            for arr in (offsets[:-1], np.diff(offsets), tiles["block"])
        )
        for chunk in portions(counts, _PAIRS_AT_ONCE):
            i = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
            j = concat_ranges(starts[chunk], counts[chunk])
            mask = np.where(
                right["is_probe"][j],
                left["root"][i] < right["root"][j],
                left["root"][i] != right["root"][j],
            )
            mask &= (left["n_words"][i] <= right["longest"][j]) & (
                right["n_words"][j] <= left["longest"][i]
            )
            mask &= left["seeks"][i] | right["seeks"][j]
            if mask.any():
                yield _to_adjacency_lists(
                    left["node"][i[mask]],
                    "block",
                    block[i[mask]],
                    right["node"][j[mask]],
                )


def _split_by_partition(batches: Batches, parts: int) -> Batches:
    for batch in batches:
        neighbor = batch["others"].flatten().to_numpy()
        node = np.repeat(batch["node"], np.diff(get_list_offsets(batch["others"])))
        yield _to_adjacency_lists(
            node, "part", _hash_partition(neighbor, parts, np.mod), neighbor
        )


def _to_adjacency_lists(
    node: np.ndarray, name: str, group: np.ndarray, neighbor: np.ndarray
) -> pa.RecordBatch:
    order = np.lexsort([neighbor, group, node])
    unique = order[find_run_offsets(node[order], neighbor[order])[:-1]]
    offsets = find_run_offsets(node[unique], group[unique])
    starts = unique[offsets[:-1]]
    return pa.record_batch(
        {
            "node": node[starts],
            name: group[starts],
            "others": to_list_array(neighbor[unique], offsets),
        }
    )


def _verify_pairs(batches: Batches, similarity: float) -> Batches:
    for chunk in batched(
        _prefilter_pairs_by_bitmap(batches, similarity), _ALIGNMENTS_AT_ONCE
    ):
        nodes, others, sequence_pairs = zip(*chunk)
        yield pa.record_batch({"node": nodes, "root": others}).filter(
            are_similar(sequence_pairs, similarity)
        )


def _prefilter_pairs_by_bitmap(
    batches: Batches, similarity: float
) -> Iterator[tuple[int, int, tuple]]:
    """Yield the pairs that pass the bitmap filter. Each differing bit implies a word that no alignment can match."""
    for _, partition_rows in groupby(_iter_text_rows(batches), itemgetter("part")):
        texts_by_node = {}
        for row in partition_rows:
            words = np.frombuffer(row["words"], np.uint32)
            bitmap = row["bitmap"]
            text = (
                words,
                bitmap,
                len(words) - int(max_allowed_edits(np.int64(len(words)), similarity)),
            )
            if row["others"] is None:
                texts_by_node.setdefault(row["node"], []).append(text)
                continue
            for other in row["others"]:
                for other_words, other_bitmap, min_matches in texts_by_node[other]:
                    if len(words) + len(other_words) - (
                        bitmap ^ other_bitmap
                    ).bit_count() >= 2 * max(min_matches, text[2]):
                        yield row["node"], other, (words, other_words)


def _iter_text_rows(batches: Batches) -> Iterator[dict]:
    """Yield rows with ``bitmap`` packed into a single integer, avoiding a Python object per array element."""
    for chunk in (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    ):
        bitmaps = chunk["bitmap"].flatten().to_numpy().reshape(len(chunk), -1)
        for row, bitmap in zip(chunk.drop_columns("bitmap").to_pylist(), bitmaps):
            yield row | {"bitmap": int.from_bytes(bitmap.tobytes())}

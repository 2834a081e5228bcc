"""Exact counts of the origins that reach each node of a graph, without materializing every origin-node pair.

Two optimizations limit the number of pairs. Origins that start at the same set of inner nodes (nodes with outgoing
edges) reach the same downstream nodes, so each such origin group (the ``family`` column) is traversed once, weighted
by its size. Group traversal also stops at *hubs*, nodes with a very high out-degree: each hub is traversed once on its
own, and the origins that reach it are counted for all of its descendants.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import set_fingerprint
from footfall.primitives.frames import shared, union_by_name
from footfall.primitives.graphs import shortest_depths
from footfall.primitives.joins import lookup_join
from footfall.workspace import materialize


def count_origins(
    start_nodes: DataFrame, edges: DataFrame, hub_edges: int = 1000
) -> DataFrame:
    """Count the origins that start at (``direct``) and reach (``total``) each reachable ``node``, with its ``depth``.

    Args:
        start_nodes: Distinct ``origin`` and ``node`` rows; these nodes have depth 0. Should be cheap to re-read.
        edges: Distinct ``source`` and ``target`` rows. Should be cheap to re-read.
        hub_edges: Out-degree above which a node is treated as a hub. Affects performance only, not the result.
    """
    inner_nodes = edges.groupBy(F.col("source").alias("node")).agg(
        F.count("*").alias("edges")
    )
    hubs = materialize(inner_nodes.filter(F.col("edges") > hub_edges).select("node"))
    if hubs.isEmpty():
        reach_counts = _count_reach_by_origin_group(start_nodes, inner_nodes, edges)
    else:
        non_hub_edges = lookup_join(edges, hubs.toDF("source"), "source", "left_anti")
        reach_counts = materialize(
            _count_reach_by_origin_group(start_nodes, inner_nodes, non_hub_edges)
        )
        reach_counts = _with_reach_via_hubs(reach_counts, edges, hubs)
    return reach_counts.groupBy("node").agg(
        F.zeroifnull(F.sum("direct")).alias("direct"),
        F.sum("origins").alias("total"),
        F.min("depth").alias("depth"),
    )


def _count_reach_by_origin_group(
    start_nodes: DataFrame, inner_nodes: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return the ``origins`` count, ``direct`` count and minimum ``depth`` per ``node`` and origin group (``family``).

    Origins that do not start at any inner node have a null ``family``.
    """
    entry_nodes = shared(lookup_join(start_nodes, inner_nodes, "node", "left_semi"))
    group_members = materialize(
        entry_nodes.groupBy("origin").agg(
            set_fingerprint(F.col("node")).alias("family")
        )
    )
    origin_groups = group_members.groupBy("family").agg(
        F.count("*").alias("family_size"), F.min("origin").alias("origin")
    )
    reached = shortest_depths(
        lookup_join(entry_nodes, origin_groups, "origin").select(
            "node", "family", "family_size"
        ),
        edges,
    )
    direct = lookup_join(start_nodes, group_members, "origin", "left").withColumn(
        "depth", F.lit(0)
    )
    return (
        union_by_name([direct, reached])
        .groupBy("node", "family")
        .agg(
            F.count("origin").alias("direct"),
            F.coalesce(F.max("family_size"), F.count("origin")).alias("origins"),
            F.min("depth").alias("depth"),
        )
    )


def _with_reach_via_hubs(
    reach_counts: DataFrame, edges: DataFrame, hubs: DataFrame
) -> DataFrame:
    """Add a row per hub descendant counting the origins that reach it via any hub, without double counting them.

    ``reaches`` identifies the set of hubs an origin group reaches, and ``behind`` the set of hubs upstream of a node.
    Only distinct hub sets are joined.
    """
    hub_reach = materialize(
        lookup_join(reach_counts, hubs, "node", "left_semi").withColumn(
            "hub", F.col("node")
        )
    )
    hub_descendants = materialize(
        shortest_depths(
            hub_reach.groupBy("node", "hub").agg(F.min("depth").alias("start")), edges
        )
    )
    hub_set = set_fingerprint(F.col("hub"))
    origin_groups = materialize(
        hub_reach.groupBy("family", "origins").agg(hub_set.alias("reaches"))
    )
    nodes = materialize(
        hub_descendants.groupBy("node").agg(
            hub_set.alias("behind"),
            F.min(F.col("start") + F.col("depth")).alias("depth"),
        )
    )

    reached_sets = origin_groups.groupBy("reaches").agg(
        F.sum("origins").alias("origins"), F.min("family").alias("family")
    )
    upstream_sets = nodes.groupBy("behind").agg(F.min("node").alias("node"))
    overlaps = materialize(
        lookup_join(hub_reach.select("family", "hub"), reached_sets, "family")
        .join(
            lookup_join(hub_descendants.select("node", "hub"), upstream_sets, "node"),
            "hub",
        )
        .select("reaches", "behind", "origins")
        .distinct()
    )
    counts_via_hubs = lookup_join(
        nodes,
        overlaps.groupBy("behind").agg(F.sum("origins").alias("origins")),
        "behind",
    )
    with_hub_sets = lookup_join(
        lookup_join(reach_counts, origin_groups.drop("origins"), "family", "left"),
        nodes.drop("depth"),
        "node",
        "left",
    )
    with_overlaps = lookup_join(
        with_hub_sets,
        overlaps.withColumnRenamed("origins", "counted"),
        ["reaches", "behind"],
        "left",
    )
    return union_by_name(
        [
            with_overlaps.withColumn("origins", F.nvl2("counted", F.lit(0), "origins")),
            counts_via_hubs,
        ]
    )

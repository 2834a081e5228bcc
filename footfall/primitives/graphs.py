"""Reachability and connected components using iterative joins. Both run until convergence."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.primitives.frames import shared, union_by_name
from footfall.primitives.joins import lookup_join
from footfall.workspace import Materializer, materialize

# Shortcut lengths could double indefinitely in a cycle; this cap keeps every depth within 32 bits.
_SHORTCUT_LENGTHS = [2**power for power in range(1, 25)]

# Each iteration materializes only its delta. Compact the deltas beyond this count to keep query plans small.
_MOST_SEPARATE_PASSES = 32


def shortest_depths(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate labels along directed edges and compute the minimum hop count from each label to each node.

    Args:
        seeds: ``node`` and any number of label columns; these rows have depth 0.
        edges: ``source`` and ``target``. Cycles and duplicate edges are allowed.

    Returns:
        The columns of ``seeds`` plus ``depth``, with one row per node and label that reaches it.
    """
    label_cols = [name for name in seeds.columns if name != "node"]
    frontier = materialize(seeds.distinct().withColumn("depth", F.lit(0)))
    deltas, edge_iter = [frontier], _iter_shortcut_edges(edges)

    def merge_deltas() -> DataFrame:
        return (
            union_by_name(deltas)
            .groupBy(*seeds.columns)
            .agg(F.min("depth").alias("depth"))
        )

    while not frontier.isEmpty():
        candidates = frontier.join(
            next(edge_iter), F.col("node") == F.col("source")
        ).select(
            F.col("target").alias("node"),
            *label_cols,
            (F.col("depth") + F.col("length")).alias("offer")
        )
        frontier = materialize(
            union_by_name([*deltas, candidates])
            .groupBy(*seeds.columns)
            .agg(F.min("offer").alias("depth"), F.min("depth").alias("known"))
            .filter(F.isnull("known") | (F.col("depth") < F.col("known")))
            .drop("known")
        )
        deltas.append(frontier)
        if len(deltas) > _MOST_SEPARATE_PASSES:
            deltas = [materialize(merge_deltas())]
    return merge_deltas()


def _iter_shortcut_edges(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield the edges indefinitely, each time adding shortcuts of twice the previous length (pointer jumping).

    Shortcuts follow only one incoming edge per node, so each length adds at most one row per node, and a chain of n
    nodes is traversed in about log n iterations.
    """
    edges = materialize(
        edges.filter(F.col("source") != F.col("target"))
        .select("source", "target")
        .distinct()
    )
    weighted_edges = edges.withColumn("length", F.lit(1))
    yield weighted_edges

    inner_edges = lookup_join(
        edges,
        edges.select(F.col("target").alias("source")).distinct(),
        "source",
        "left_semi",
    )
    shortcuts = inner_edges.groupBy("target").agg(F.min("source").alias("source"))
    for length in _SHORTCUT_LENGTHS:
        shortcuts = materialize(
            lookup_join(
                shortcuts.withColumnRenamed("source", "midpoint"),
                shortcuts.withColumnRenamed("target", "midpoint"),
                "midpoint",
            ).drop("midpoint")
        )
        if shortcuts.isEmpty():
            break
        weighted_edges = weighted_edges.unionByName(
            shortcuts.withColumn("length", F.lit(length))
        )
        yield weighted_edges
    while True:
        yield weighted_edges


def connected_components(
    edges: DataFrame, store: Materializer = materialize
) -> DataFrame:
    """Return ``node`` and ``root`` (the smallest node in its component) for every non-root node.

    Implements the alternating large-star/small-star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, and the iteration count is logarithmic in the component size.

    Args:
        edges: ``source`` and ``target``, treated as undirected.
        store: Materializes the output of each iteration, the last of which is the result.
    """
    parent_edges = store(
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.greatest("source", "target").alias("node"),
            F.least("source", "target").alias("root"),
        )
        .distinct()
    )
    while not _is_star_forest(parent_edges):
        parent_edges = store(_small_star(shared(_large_star(parent_edges))))
    return parent_edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directions = [("node", "root"), ("root", "node")]
    return edges.select(
        F.inline(
            F.array(
                *(
                    F.struct(F.col(a).alias("centre"), F.col(b).alias("neighbour"))
                    for a, b in directions
                )
            )
        )
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = _symmetrize_edges(edges)
    min_nodes = adjacency.groupBy("centre").agg(
        F.least(F.min("neighbour"), F.col("centre")).alias("root")
    )
    larger_neighbours = adjacency.filter(F.col("neighbour") > F.col("centre"))
    return lookup_join(larger_neighbours, min_nodes, "centre").select(
        F.col("neighbour").alias("node"), "root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_nodes = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        lookup_join(edges, min_nodes, "node")
        .select(child.alias("node"), F.col("smallest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    unconverged = F.bool_or(F.col("neighbour") < F.col("centre")) & (F.count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("centre")
        .agg(unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )

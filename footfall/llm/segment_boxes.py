"""Group vectors into blocks by segment statistics and compute bounding boxes that let a search prune whole blocks.

Over a segment of n components, the squared distance between two vectors is at least
``n * ((mean1 - mean2) ** 2 + (std1 - std2) ** 2)`` (Hwang et al., "A fast nearest neighbor search algorithm by
nonlinear embedding", 2012). A summary of ``sqrt(n) * mean`` and ``sqrt(n) * std`` per segment preserves the vector's
norm, so a lower bound on the distance gives an upper bound on the inner product. The bounding box of a block's
summaries therefore bounds the scores of all its vectors at once.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.arrays import get_list_offsets, to_list_array, concat_ranges
from footfall.tasks import Batches, map_batches
from footfall.workspace import Materializer

Metric = Literal["inner_product", "euclidean"]

ROUNDING_MARGIN = 1e-9

_REFINEMENT_FACTOR = 4
_BOUNDING_BOX_LEVELS = 3
_CELL_LEVELS = 2
_MAX_SPLITS = 13
_SAMPLES_PER_CELL = 32


def compute_segment_summaries(vectors: np.ndarray) -> list[np.ndarray]:
    """Return ``sqrt(n) * mean`` and ``sqrt(n) * std`` for each segment of each vector, one array per level.

    The levels use 1, 4, 16, ... segments, as long as each segment has at least two components.
    """
    vectors, width = vectors.astype(np.float64), vectors.shape[1]
    summaries, num_segments = [], 1
    while num_segments == 1 or 2 * num_segments <= width:
        offsets = np.arange(num_segments + 1) * width // num_segments
        sizes = np.diff(offsets)
        means = np.add.reduceat(vectors, offsets[:-1], axis=1) / sizes
        sum_squares = np.add.reduceat(
            (vectors - np.repeat(means, sizes, axis=1)) ** 2, offsets[:-1], axis=1
        )
        summaries.append(np.hstack([means * np.sqrt(sizes), np.sqrt(sum_squares)]))
        num_segments *= _REFINEMENT_FACTOR
    return summaries


def compute_signatures(
    embeddings: pa.ListArray, width: int, levels: int = _BOUNDING_BOX_LEVELS
) -> list[np.ndarray]:
    """Return each vector's norm, followed by the coarsest segment summaries of its first ``width`` components.

    Each summary also includes the norm of the remaining components. This makes vectors of any length comparable
    without padding them all to the longest one.
    """
    lengths = np.diff(get_list_offsets(embeddings))
    components = embeddings.flatten().to_numpy().astype(np.float64)
    row_ids = np.repeat(np.arange(len(lengths)), lengths)
    in_prefix = concat_ranges(0, lengths) < width
    prefixes = np.zeros((len(lengths), width))
    prefixes[np.arange(width) < lengths[:, None]] = components[in_prefix]
    norm, tail_norm = (
        np.sqrt(np.bincount(row_ids, components**2 * mask, len(lengths)))
        for mask in (True, ~in_prefix)
    )
    return [
        norm[:, None],
        *(
            np.column_stack([level, tail_norm])
            for level in compute_segment_summaries(prefixes)[:levels]
        ),
    ]


@dataclass(frozen=True)
class Cells:
    """A k-d tree over vector signatures. Node n splits at ``cuts[n]`` along ``axes[n]`` into nodes 2n and 2n + 1."""

    width: int
    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, vectors: DataFrame, vectors_per_cell: int) -> "Cells":
        """Fit median splits on a sample of about 32 vectors per cell, for at most 8,192 cells.

        The splits affect only performance, not search results.
        """
        count, width = vectors.agg(
            F.count("*"), F.percentile_approx(F.size("embedding"), 0.5)
        ).first()
        width = width or 1
        num_leaves = 1 << min((count // vectors_per_cell).bit_length(), _MAX_SPLITS)
        axes = np.zeros(num_leaves, np.intp)
        cuts = np.zeros(num_leaves)
        sample_size = num_leaves * _SAMPLES_PER_CELL

        def split_node(node: int, points: np.ndarray) -> None:
            if node < num_leaves and len(points):
                medians = np.median(points, axis=0)
                axis = axes[node] = np.abs(points - medians).sum(axis=0).argmax()
                cuts[node] = medians[axis]
                split_node(2 * node, points[points[:, axis] <= cuts[node]])
                split_node(2 * node + 1, points[points[:, axis] > cuts[node]])

        if num_leaves > 1:
            sample_df = vectors.sample(min(sample_size / count, 1.0), seed=0).select(
                "embedding"
            )
            split_node(
                1,
                _to_matrix(
                    map_batches(
                        sample_df, _to_points, "point array<double>", width
                    ).toArrow()["point"]
                ),
            )
        return cls(width, axes, cuts)

    def in_blocks(
        self, vectors: DataFrame, block_size: int, store: Materializer
    ) -> DataFrame:
        """Add a ``block`` column that groups about ``block_size`` neighbouring vectors.

        An oversized cell, such as one with many duplicates, is hash-partitioned across several blocks.
        """
        depth = min(
            (vectors.count() // block_size).bit_length(),
            len(self.cuts).bit_length() - 1,
        )
        assigned_df = store(
            map_batches(
                vectors,
                _assign_cells,
                f"{vectors.schema.toDDL()}, cell long",
                self,
                depth,
            )
        )
        block_counts_df = assigned_df.groupBy("cell").agg(
            F.ceil(F.count("*") / block_size).alias("blocks")
        )
        block_id = F.pmod(F.xxhash64("vec_id"), "blocks") * (1 << depth) + F.col("cell")
        return assigned_df.join(F.broadcast(block_counts_df), "cell").select(
            *vectors.columns, block_id.alias("block")
        )


def compute_bounding_boxes(blocks: DataFrame, width: int) -> DataFrame:
    """Return the per-coordinate minimum (``low``) and maximum (``high``) of the signatures in each ``block``."""

    def compute_box(block: pa.Table) -> pa.Table:
        points = np.hstack(
            compute_signatures(block["embedding"].combine_chunks(), width)
        )
        return pa.table(
            {
                "block": block["block"][:1],
                "low": [points.min(axis=0)],
                "high": [points.max(axis=0)],
            }
        )

    return blocks.groupBy("block").applyInArrow(
        compute_box, "block long, low array<double>, high array<double>"
    )


def estimate_box_scores(
    queries: list[np.ndarray], boxes: pa.Table, metric: Metric
) -> np.ndarray:
    """Score each query signature against the centre of each bounding box."""
    centre = (_to_matrix(boxes["low"]) + _to_matrix(boxes["high"])) / 2
    return _max_score_in_boxes(queries, centre, centre, metric)


def compute_score_upper_bounds(
    queries: list[np.ndarray], boxes: pa.Table, metric: Metric
) -> np.ndarray:
    """Return an upper bound on the score for each query signature and bounding box, allowing for rounding error."""
    low = _to_matrix(boxes["low"])
    high = _to_matrix(boxes["high"])
    return _max_score_in_boxes(queries, low, high, metric) + ROUNDING_MARGIN * (
        queries[0] ** 2 + high[:, 0] ** 2
    )


def _max_score_in_boxes(
    queries: list[np.ndarray], low: np.ndarray, high: np.ndarray, metric: Metric
) -> np.ndarray:
    level_offsets = np.cumsum([level.shape[1] for level in queries])
    tightest_bound = np.inf
    for level, lows, highs in zip(
        queries, np.split(low.T, level_offsets), np.split(high.T, level_offsets)
    ):
        if metric == "inner_product":
            bound = level.clip(min=0) @ highs + level.clip(max=0) @ lows
        else:
            bound = -sum(
                (coord - coord.clip(*limits)) ** 2
                for coord, *limits in zip(level.T[:, :, None], lows, highs)
            )
        tightest_bound = np.minimum(tightest_bound, bound)
    return tightest_bound


def _to_matrix(rows: pa.ChunkedArray) -> np.ndarray:
    return (
        rows.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
    )


def _to_points(batches: Batches, width: int) -> Batches:
    for batch in filter(len, batches):
        points = np.hstack(compute_signatures(batch["embedding"], width, _CELL_LEVELS))
        yield pa.record_batch(
            {
                "point": to_list_array(
                    points.ravel(), np.arange(len(points) + 1) * points.shape[1]
                )
            }
        )


def _assign_cells(batches: Batches, cells: Cells, depth: int) -> Batches:
    for batch in filter(len, batches):
        points = np.hstack(
            compute_signatures(batch["embedding"], cells.width, _CELL_LEVELS)
        )
        node = np.ones(len(batch), np.int64)
        for _ in range(depth):
            node = 2 * node + (
                points[np.arange(len(batch)), cells.axes[node]] > cells.cuts[node]
            )
        yield batch.append_column("cell", pa.array(node))

"""2D dominance counting: count the points above and to the left of each point without enumerating pairs."""

from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.primitives.frames import union_by_name
from footfall.tasks import distribute_package


def with_dominator_count(
    points: DataFrame, x: str, y: str, max_coord: int, least_side: int = 1 << 15
) -> DataFrame:
    """Add a ``dominators`` column: the number of rows with a smaller ``x`` and a greater ``y``.

    The plane is partitioned into a grid. A dominator is in the point's own grid column, otherwise in its own grid row,
    otherwise in a cell that fully dominates it. Each task counts within one grid column or row, and window functions
    compute prefix sums over the cells. Cell size grows with the square root of ``max_coord``, so with a trillion
    points a task holds at most four million.

    Args:
        points: A materialized DataFrame. ``x`` and ``y`` must each be unique and range from 0 to ``max_coord``.
    """
    distribute_package(points.sparkSession)
    cell_size = max(least_side, 4 * isqrt(max_coord))
    cell_cols = {
        "_column": F.floor(F.col(x) / cell_size),
        "_row": F.floor(F.col(y) / cell_size),
    }
    binned = points.withColumns(cell_cols | {"dominators": F.lit(0).cast("bigint")})

    def add_local_counts(
        df: DataFrame, partition_col: str, sort_cols: list[str]
    ) -> DataFrame:
        def count_dominators(group: pa.Table) -> pa.Table:
            group = group.sort_by([(name, "ascending") for name in sort_cols])
            counts = group["dominators"].to_numpy() + _count_preceding_greater(
                group[y].to_numpy()
            )
            return group.drop_columns("dominators").append_column(
                "dominators", pa.array(counts)
            )

        return df.groupBy(partition_col).applyInArrow(
            count_dominators, binned.schema.toNullable()
        )

    def exclusive_prefix_sum(partition_col: str, order_by: Column) -> Column:
        window = (
            Window.partitionBy(partition_col)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.zeroifnull(F.sum("_points").over(window))

    n_bins = max_coord // cell_size + 1
    grid = points.sparkSession.range(n_bins**2).selectExpr(
        f"id div {n_bins} AS _column", f"id % {n_bins} AS _row"
    )
    cell_counts = (
        union_by_name([grid, binned.select(*cell_cols, x)])
        .groupBy(*cell_cols)
        .agg(F.count(x).alias("_points"))
        .withColumn("_points", exclusive_prefix_sum("_row", F.asc("_column")))
        .withColumn("_points", exclusive_prefix_sum("_column", F.desc("_row")))
    )
    local_counts = add_local_counts(
        add_local_counts(binned, "_column", [x]), "_row", ["_column", y]
    )
    return local_counts.join(cell_counts, list(cell_cols)).select(
        *points.columns, F.expr("dominators + _points AS dominators")
    )


def _count_preceding_greater(values: np.ndarray) -> np.ndarray:
    """Count the greater values preceding each element (per-element inversions). Values must be distinct.

    Each pair is counted at the most significant bit in which their ranks differ.
    """
    ranks = np.argsort(np.argsort(values))
    order = np.arange(len(values))
    counts = np.zeros(len(values), np.int64)
    for bit in reversed(range(len(values).bit_length())):
        prefixes = ranks[order] >> bit
        ones_before = np.cumsum(prefixes & 1) - (prefixes & 1)
        counts[order] += np.where(
            prefixes & 1, 0, ones_before - ones_before[prefixes >> 1 << bit + 1]
        )
        order = order[np.argsort(prefixes, kind="stable")]
    return counts

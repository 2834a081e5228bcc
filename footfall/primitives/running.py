"""Skew-resistant running sums, minima and maxima per key that avoid sorting all of a key's rows in one task."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.primitives.frames import shared, union_by_name


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` over the current and preceding rows; null if there are no values.

    Attributes:
        aggregate: A function that can re-aggregate its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
        ahead: Aggregate the following rows instead of the preceding ones.
        strict: Exclude the current row.
    """

    aggregate: Callable[[str], Column]
    value: Column
    ahead: bool = False
    strict: bool = False

    def over(
        self, col_name: str, partition_by: Sequence[str], order_by: str, strict: bool
    ) -> Column:
        """Aggregate a column over an expanding window frame, nulls first. A shrinking frame would be quadratic."""
        sort_order = (
            F.desc_nulls_first(order_by) if self.ahead else F.asc_nulls_first(order_by)
        )
        frame_end = -1 if strict else Window.currentRow
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return self.aggregate(col_name).over(window)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    block: Column,
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, equivalent to a window partitioned by ``keys``.

    Each key's rows are split into blocks. A first window over one summary row per block computes the carry-in from
    earlier blocks. The carry-in is prepended to each block as an extra row, and a second window runs within the block.

    Args:
        df: At most one row per combination of ``keys`` and ``order_by``, all of which must be non-null.
        keys: The columns to partition by.
        order_by: The column to order by.
        block: A coarser, monotonically non-decreasing function of ``order_by``, such as a timestamp's hour.
        aggregates: The aggregates to compute, keyed by output column name.
    """
    block_keys = [*keys, "_block"]
    blocked = shared(df).withColumns(
        {"_block": block} | {name: spec.value for name, spec in aggregates.items()}
    )
    carry_ins = (
        blocked.groupBy(*block_keys)
        .agg(*(spec.aggregate(name).alias(name) for name, spec in aggregates.items()))
        .withColumns(
            {
                name: spec.over(name, keys, "_block", strict=True)
                for name, spec in aggregates.items()
            }
        )
    )
    return (
        union_by_name([blocked, carry_ins])
        .withColumns(
            {
                name: spec.over(name, block_keys, order_by, spec.strict)
                for name, spec in aggregates.items()
            }
        )
        .filter(F.col(order_by).isNotNull())
        .drop("_block")
    )

"""Global row numbers and running totals, computed without shuffling the table into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.workspace import materialize


def with_positions(df: DataFrame, order_by: Sequence[Column], weight: str) -> DataFrame:
    """Add ``position`` (1-based), ``running_weight`` (including the current row) and ``total_weight``.

    Rows are range-partitioned by ``order_by`` and numbered within each partition. Only one count and one sum per
    partition are collected, to compute the partition offsets. The partitions are materialized first because their
    boundaries are sampled and could change on re-evaluation.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )
    partition_stats = (
        partitioned.groupBy("_range")
        .agg(F.count("*").alias("rows"), F.sum(weight).alias("weight"))
        .collect()
    )
    stats_by_id = {row["_range"]: row for row in partition_stats}
    partition_ids = range(max(stats_by_id, default=0) + 1)

    def partition_offset(metric: str) -> Column:
        totals = (
            stats_by_id[partition_id][metric] if partition_id in stats_by_id else 0
            for partition_id in partition_ids
        )
        return F.get(F.lit(list(accumulate(totals, initial=0))), F.col("_range")).cast(
            "bigint"
        )

    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned.select(
        *df.columns,
        (partition_offset("rows") + F.row_number().over(running_window)).alias(
            "position"
        ),
        (partition_offset("weight") + F.sum(weight).over(running_window)).alias(
            "running_weight"
        ),
        F.lit(sum(row["weight"] for row in partition_stats))
        .cast("bigint")
        .alias("total_weight"),
    )

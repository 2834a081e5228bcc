"""Simulate an LRU cache in front of the asset store.

A use is a cache hit if and only if its stack distance, the number of distinct assets accessed since the asset's
previous use, is less than the cache capacity (Mattson et al., "Evaluation techniques for storage hierarchies", 1970).
Stack distances cover all capacities at once and can be computed in parallel, whereas replaying the log is sequential.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import day_of
from footfall.primitives.dominance import with_dominator_count
from footfall.primitives.frames import union_by_name
from footfall.primitives.ranking import with_positions
from footfall.primitives.running import RunningAggregate, with_running_aggregates
from footfall.workspace import materialize

_POSITIONS_PER_BLOCK = 1 << 20


def simulate_cache_hits(uses: DataFrame) -> DataFrame:
    """Return ``use_count`` and ``hit_count`` per ``capacity`` and ``day`` for a single shared cache that starts empty.

    Capacity is measured in assets and doubles from 1 until all assets fit. Timestamp ties are broken by asset.
    """
    accesses_df = materialize(
        uses.groupBy("ts", "asset").agg(F.count("*").alias("uses"))
    )
    ranked_df = with_positions(
        accesses_df, [F.col("ts"), F.col("asset")], weight="uses"
    )
    position = F.col("position")
    ranked_df = ranked_df.select(
        "asset", position, day_of(F.col("ts")).alias("day"), "uses"
    )
    block = F.floor(position / _POSITIONS_PER_BLOCK)
    previous = RunningAggregate(F.max, position, strict=True)
    trace_df = materialize(
        with_running_aggregates(
            ranked_df, ["asset"], "position", block, previous=previous
        ).drop("asset")
    )
    access_count, asset_count = trace_df.agg(
        F.count("*"), F.count_if(F.isnull("previous"))
    ).first()

    # To count distinct assets between two uses, subtract the accesses whose previous use is also in that interval.
    reuses_df = with_dominator_count(
        trace_df.dropna(subset="previous"), "position", "previous", access_count
    )
    stack_distance = position - F.col("previous") - 1 - F.col("dominators")
    min_log2_capacity = F.when(
        stack_distance > 0, F.length(F.bin(stack_distance))
    ).otherwise(0)
    histogram_df = (
        union_by_name(
            [
                reuses_df.withColumn("needed", min_log2_capacity),
                trace_df.filter(F.isnull("previous")),
            ]
        )
        .groupBy("day", "needed")
        .agg(F.sum("uses").alias("uses"), F.count("*").alias("moments"))
    )
    hits = F.col("uses") - F.when(F.col("needed") <= F.col("doublings"), 0).otherwise(
        F.col("moments")
    )
    return (
        histogram_df.withColumn(
            "doublings",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(asset_count - 1, 0).bit_length()))
            ),
        )
        .groupBy(F.expr("shiftleft(1L, doublings)").alias("capacity"), "day")
        .agg(F.sum("uses").alias("use_count"), F.sum(hits).alias("hit_count"))
    )

"""Event sessionization that scales to heavily skewed keys."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import slot
from footfall.primitives.frames import shared
from footfall.primitives.joins import lookup_join


def with_session_start(events: DataFrame, key: str, max_gap: timedelta) -> DataFrame:
    """Add ``session_start``, the first ``ts`` of each event's session. A gap over ``max_gap`` starts a new session.

    Events are bucketed into time slots of length ``max_gap``, so a session boundary cannot fall inside a slot. The
    window that detects boundaries therefore processes one row per key and slot, however many events a key has.
    ``key`` and ``ts`` must be non-null.
    """
    slotted = shared(events).withColumn("_slot", slot(F.col("ts"), max_gap))
    window = Window.partitionBy(key).orderBy("_slot")
    gap = F.col("_first") - F.lag("_last").over(window)
    session_starts = (
        slotted.groupBy(key, "_slot")
        .agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
        .withColumn(
            "_opening", F.when(gap.isNull() | (gap > F.lit(max_gap)), F.col("_first"))
        )
        .select(key, "_slot", F.max("_opening").over(window).alias("session_start"))
    )
    return lookup_join(slotted, session_starts, [key, "_slot"], "left").drop("_slot")

"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.primitives.frames import with_pushdown_barrier, shared

_MAX_SALTED_KEYS = 10_000


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table aggregated by the join key.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise, adaptive query execution (AQE) splits the skewed
    partitions of ``df``, but only if both sides come directly from a shuffle and no downstream operator relies on the
    output being partitioned by the join key. Hiding the partitioning of the aggregate and the output from the optimizer
    satisfies both conditions, at the cost of one extra shuffle of the small side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    joined = df.join(shared(lookup_df), keys, how)
    return with_pushdown_barrier(joined, *keys).select(*joined.columns)


def salted_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    key_stats: DataFrame,
    num_tasks: Column,
    how: str = "inner",
) -> DataFrame:
    """Join like :func:`lookup_join`, but salt the known hot keys instead of relying on adaptive query execution.

    Rows with a hot key are salted by their hash, and the matching ``lookup_df`` row is replicated for each salt. Only
    the 10,000 hottest keys are salted, which bounds the broadcast size; any other key has under 1/10,000 of the load.

    Args:
        key_stats: A materialized DataFrame with at most one row per key.
        num_tasks: An expression over ``key_stats`` giving the number of tasks that a key's rows would fill.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot_keys = key_stats.select(*keys, F.ceil(num_tasks).alias("_salts")).filter(
        F.col("_salts") > 1
    )
    if hot_keys.isEmpty():
        return df.join(lookup_df, keys, how)
    hot_keys = F.broadcast(
        hot_keys.orderBy(F.desc("_salts"), *keys).limit(_MAX_SALTED_KEYS)
    )
    num_salts = F.nvl("_salts", F.lit(1))
    salted = df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated = lookup_df.join(hot_keys, keys, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )

"""Small helpers for building DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Move the given expensive columns to the end and prevent predicate pushdown from recomputing them.

    Spark pushes a filter through a projection by inlining the projected expressions. It cannot do so through a
    generator, and a single-row generator leaves the data unchanged and stays within whole-stage code generation.
    """
    other_columns = [name for name in df.columns if name not in columns]
    return df.select(*other_columns, F.inline(F.array(F.struct(*columns))))


def shared(df: DataFrame) -> DataFrame:
    """Return the same rows behind an optimizer barrier, so that multiple plan branches can reuse one shuffle.

    Spark reuses an exchange only between identical subplans, but predicate pushdown and column pruning make the
    branches differ. This blocks both optimizations. Unlike caching, it needs no cleanup.
    """
    return with_pushdown_barrier(df, *df.columns)


def keep_if_nonempty(df: DataFrame, guard_df: DataFrame) -> DataFrame:
    """Return ``df``, or an empty DataFrame if ``guard_df`` is empty. The check short-circuits on the first row."""
    return df.limit(0) if guard_df.isEmpty() else df

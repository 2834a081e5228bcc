"""Patterns like ``*/admin/*.php`` that condense the long tail of failing paths.

The method follows frequent-word log clustering (Vaarandi, "A Data Clustering Algorithm for Mining Patterns from Event
Logs", 2003). A path is cut into words at slashes, dots and percent signs, and those marks make up its *shape*. The
words that many paths of a shape have at the same place are its constants. A path keeps as many of its constants,
commonest first, as still leave it in a pattern that many paths share; each other word becomes ``*``. Paths of a rare
shape fall to ``**``. Every step is a count or a join, and no two paths are compared.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.primitives.joins import lookup_join
from footfall.workspace import materialize

ANY_PATH = "**"

_WORD = "[^/.%]++"


def failure_path_patterns(
    failures: DataFrame, min_share: float = 0.01, min_paths: int = 3
) -> DataFrame:
    """Aggregate per-path failures into a short report that counts every failure exactly once.

    Args:
        failures: ``path``, ``failure_count`` and ``last_failure``, one row per path.
        min_share: A path with at least this share of the failures gets its own row, and a pattern must match at least
            this share of the paths. A relative threshold keeps the report equally short at any scale.
        min_paths: Absolute lower bound on both thresholds derived from ``min_share``.

    Returns:
        ``pattern``, ``is_exact`` (the pattern is a literal path), ``path_count``, ``failure_count``, ``failure_share``,
        ``example_path`` (the path with the most failures) and ``last_failure``.
    """
    failures = materialize(failures)
    total_paths, total_failures = failures.agg(
        F.count("*"), F.zeroifnull(F.sum("failure_count"))
    ).first()
    is_exact = F.col("failure_count") >= max(
        min_paths, math.ceil(min_share * total_failures)
    )
    patterns_df = learn_patterns(
        failures.filter(~is_exact), max(min_paths, math.ceil(min_share * total_paths))
    )
    pattern = F.when(is_exact, F.col("path")).otherwise(
        F.coalesce("pattern", F.lit(ANY_PATH))
    )
    return (
        failures.join(patterns_df, "path", "left")
        .groupBy(pattern.alias("pattern"), is_exact.alias("is_exact"))
        .agg(
            F.count("*").alias("path_count"),
            F.sum("failure_count").alias("failure_count"),
            F.try_divide(F.sum("failure_count"), F.lit(total_failures)).alias(
                "failure_share"
            ),
            F.min(F.struct(-F.col("failure_count"), "path"))["path"].alias(
                "example_path"
            ),
            F.max("last_failure").alias("last_failure"),
        )
    )


def learn_patterns(paths: DataFrame, min_support: int) -> DataFrame:
    """Map distinct ``path`` values to the most specific ``pattern`` shared by at least ``min_support`` of them."""
    shapes_df = paths.select(
        "path", F.regexp_replace("path", _WORD, "*").alias("shape")
    )
    frequent_df = lookup_join(
        shapes_df,
        _filter_by_support(shapes_df, ["shape"], min_support),
        "shape",
        "left_semi",
    )

    token_keys = ["shape", "place", "word"]
    tokens_df = frequent_df.select(
        "path", "shape", F.posexplode_outer(_words()).alias("place", "word")
    )
    constant_sort_key = F.when(
        F.col("support").isNotNull(), F.struct(-F.col("support"), "place")
    )
    constants_df = (
        lookup_join(
            tokens_df,
            _filter_by_support(tokens_df, token_keys, min_support),
            token_keys,
            "left",
        )
        .groupBy("path")
        .agg(F.sort_array(F.collect_list(constant_sort_key))["place"].alias("places"))
    )

    candidates_df = materialize(
        constants_df.withColumn(
            "kept", F.explode(F.sequence(F.lit(0), F.size("places")))
        ).select(
            "path",
            "kept",
            _render_pattern(F.slice("places", 1, F.col("kept"))).alias("pattern"),
        )
    )
    return (
        lookup_join(
            candidates_df,
            _filter_by_support(candidates_df, ["pattern"], min_support),
            "pattern",
            "left_semi",
        )
        .groupBy("path")
        .agg(F.max_by("pattern", "kept").alias("pattern"))
    )


def _filter_by_support(df: DataFrame, keys: list[str], min_support: int) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("support"))
        .filter(F.col("support") >= min_support)
    )


def _words() -> Column:
    return F.regexp_extract_all("path", F.lit(_WORD), 0)


def _render_pattern(constant_positions: Column) -> Column:
    masked = F.transform(
        _words(),
        lambda token, i: F.when(
            F.array_contains(constant_positions, i), token
        ).otherwise("*"),
    )
    return F.array_join(
        F.zip_with(
            F.split("path", _WORD),
            masked,
            lambda sep, token: F.concat_ws("", sep, token),
        ),
        "",
    )

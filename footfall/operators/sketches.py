"""Approximate aggregations using mergeable sketches that each task builds independently.

HyperLogLog (HLL) sketches and Bloom filters are insensitive to duplicates, so their input needs no deduplication and
only the sketches are shuffled.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.statuses import failed, is_success
from footfall.functions.times import day_of
from footfall.operators.records import deduplicate_lines

# 2**14 registers give a standard error of 0.8% in at most 16 KiB; small sets take far less and are nearly exact.
_HLL_LOG_REGISTERS = 14

# Pre-merge the per-task sketches into this many groups so that no single task receives them all.
_MERGE_GROUPS = 512

# Two names per 64-bit word and six bits per name give a false positive rate of about 1 in 2,000.
_NAMES_PER_WORD = 2
_BITS_PER_NAME = 6


def _distinct_sketch(column_name: str) -> Column:
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(F.xxhash64(column_name), _HLL_LOG_REGISTERS)


def clients_per_asset(downloads: DataFrame) -> DataFrame:
    """Estimate the number of distinct clients that successfully downloaded each object key."""
    return (
        downloads.filter(is_success())
        .dropna(subset=["client_ip", "object_key"])
        .groupBy("object_key")
        .agg(
            F.hll_sketch_estimate(_distinct_sketch("client_ip")).alias(
                "client_estimate"
            )
        )
    )


def latency_percentiles(downloads: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate daily p50, p95 and p99 latency, separately for successful and failed downloads."""
    timed_downloads = downloads.filter(F.col("total_ms").isNotNull()).withColumns(
        {"day": day_of(F.col("ts")), "failed": failed()}
    )
    percentiles = (50, 95, 99)
    estimates = F.percentile_approx(
        "total_ms",
        [percentile / 100 for percentile in percentiles],
        math.ceil(1 / rank_error),
    )
    return (
        deduplicate_lines(timed_downloads, "day", "failed", "total_ms")
        .groupBy("day", "failed")
        .agg(
            F.count("*").alias("download_count"),
            *(
                estimates[index].cast("double").alias(f"p{percentile}_ms")
                for index, percentile in enumerate(percentiles)
            ),
        )
    )


def frequent_failures(
    df: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all assets with at least ``share`` of the failed rows, and none with less than ``share - tolerance``.

    Builds a frequent-items sketch in a single pass. With m counters, the error is at most 3.5 / m of all failures.
    m is chosen to keep the error below half the tolerance, and the threshold is ``share - tolerance / 2``.
    """
    max_assets = math.ceil(1 / (share - tolerance))
    num_counters = max(max_assets, math.ceil(8 / tolerance))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("asset"), F.lit(num_counters)
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
    )
    top_assets = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(max_assets)
    )
    return (
        df.filter(failed() & F.col("asset").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(sketch.alias("sketch"), F.count("*").alias("failures"))
        # Group by a constant because a global aggregation also runs on empty input, where the merge fails.
        .groupBy(F.lit(True))
        .agg(top_assets.alias("leaders"), F.sum("failures").alias("failures"))
        .select("failures", F.inline("leaders").alias("asset", "failure_estimate"))
        .filter(
            F.col("failure_estimate") >= F.col("failures") * (share - tolerance / 2)
        )
        .drop("failures")
    )


def daily_name_sketches(uses: DataFrame) -> DataFrame:
    """Build one HLL ``sketch`` of the used names per ``day``."""
    return uses.groupBy(day_of(F.col("ts")).alias("day")).agg(
        _distinct_sketch("name").alias("sketch")
    )


def active_assets(sketches: DataFrame) -> DataFrame:
    """Estimate the distinct names used in trailing 1-, 7- and 28-day windows by merging daily sketches."""
    window_days = {"day_assets": 1, "week_assets": 7, "four_week_assets": 28}
    age = F.col("age")
    return (
        sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days.values()) - 1)))
        )
        .groupBy(F.date_add("day", age).alias("day"))
        .agg(
            F.min(age).alias("youngest"),
            *(
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age < days, F.col("sketch")))
                ).alias(name)
                for name, days in window_days.items()
            ),
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def _bloom_word_index(column_name: str, word_count: int) -> Column:
    return F.pmod(F.xxhash64(column_name), F.lit(word_count)).alias("word")


def _bloom_bit_mask(column_name: str) -> Column:
    # Each 6-bit slice of a single hash selects one of the word's 64 bits.
    hash_value = F.xxhash64(F.lit("bits"), column_name)
    bit_positions = (
        F.shiftright(hash_value, 6 * index).bitwiseAND(63).cast("int")
        for index in range(_BITS_PER_NAME)
    )
    return reduce(
        lambda mask, position: mask.bitwiseOR(
            F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        ),
        bit_positions,
        F.lit(0).cast("bigint"),
    )


def build_usage_bloom_filter(uses: DataFrame) -> DataFrame:
    """Build a blocked Bloom filter of the used names as a table of ``word``, ``bits`` and ``word_count``.

    The filter takes about four bytes per name. All bits for a name fall in one word, so building the filter is an
    aggregation, probing it is a join, and it never has to fit on one machine.
    """
    word_count = (
        uses.agg(F.approx_count_distinct("name")).first()[0] // _NAMES_PER_WORD + 1
    )
    return (
        uses.groupBy(_bloom_word_index("name", word_count))
        .agg(F.bit_or(_bloom_bit_mask("name")).alias("bits"))
        .withColumn("word_count", F.lit(word_count).cast("bigint"))
    )


def find_definitely_unused_assets(
    bloom_filter: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return inventory assets absent from the Bloom filter, never a used one. An empty filter yields no rows."""
    first_row = bloom_filter.first()
    if first_row is None:
        return inventory.select("asset").limit(0)
    return (
        inventory.select(
            "asset",
            _bloom_word_index("asset", first_row["word_count"]),
            _bloom_bit_mask("asset").alias("wanted"),
        )
        .join(bloom_filter, "word", "left")
        .filter(F.zeroifnull("bits").bitwiseAND(F.col("wanted")) != F.col("wanted"))
        .select("asset")
    )

"""Approximate queries that accept a small, bounded error to avoid shuffling the rows."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.operators.requests import complete_rows, uses
from footfall.plans.inputs import Inputs
from footfall.settings import DEFAULTS, Settings
from footfall.sinks.files import write_table
from footfall.sources.tables import read_table
from footfall.workspace import new_scratch_path


def approx_clients_per_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per asset to distinguish broad usage from a single high-volume client."""
    return sketches.clients_per_asset(Inputs(spark, data_dir).downloads())


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles separately for successful and failed downloads."""
    return sketches.latency_percentiles(Inputs(spark, data_dir).downloads())


def approx_frequent_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: assets that each account for at least 0.5% of the failed rows in the history."""
    return sketches.frequent_failures(read_table(spark, data_dir, "request_history"))


def approx_active_assets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write daily sketches of used asset names and estimate distinct assets per day, week and four weeks."""
    output_path = f"{output or new_scratch_path(spark, 'sketches')}/daily-name-sketches"
    daily_sketches_df = sketches.daily_name_sketches(
        _read_uses_with_duplicates(spark, data_dir, settings)
    )
    return sketches.active_assets(write_table(daily_sketches_df, output_path))


def approx_unused_assets(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write a Bloom filter of used asset names and return the inventory assets that are definitely not in it."""
    output_path = f"{output or new_scratch_path(spark, 'sketches')}/used-name-filter"
    bloom_df = write_table(
        sketches.build_usage_bloom_filter(
            _read_uses_with_duplicates(spark, data_dir, settings)
        ),
        output_path,
    )
    return sketches.find_definitely_unused_assets(
        bloom_df, Inputs(spark, data_dir, settings).inventory()
    )


def _read_uses_with_duplicates(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    return uses(
        complete_rows(read_table(spark, data_dir, "request_history")),
        settings.asset_filter,
    )

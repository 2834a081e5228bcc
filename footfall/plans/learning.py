"""Queries that fit machine learning models to the traffic data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.models import path_patterns, profiles, reuse, robots, site_traffic
from footfall.operators.failures import failures_by_path
from footfall.plans.inputs import Inputs
from footfall.settings import DEFAULTS, Settings


def asset_reuse_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2025, 3, 1),
) -> DataFrame:
    """Predict each inventory asset's probability of use in the four weeks from ``cutoff``, based on prior usage."""
    inputs = Inputs(spark, data_dir, settings)
    return reuse.asset_reuse_forecast(inputs.stored_uses(), inputs.inventory(), cutoff)


def site_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    first_day: date = date(2025, 3, 18),
) -> DataFrame:
    """Forecast each site's daily usage for the two weeks from ``first_day``, based on prior usage."""
    return site_traffic.site_traffic_forecast(
        Inputs(spark, data_dir, settings).stored_uses(), first_day
    )


def usage_profile_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, clusters: int = 4
) -> DataFrame:
    """Cluster sites by hourly usage profile to help schedule changes during off-peak hours."""
    return profiles.usage_profile_clusters(
        Inputs(spark, data_dir, settings).stored_uses(), clusters
    )


def robot_client_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each client by how closely its behavior resembles that of self-identified bots."""
    return robots.robot_client_scores(Inputs(spark, data_dir).downloads())


def failure_path_patterns(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    min_share: float = 0.01,
) -> DataFrame:
    """Summarize historical failures, listing the top paths and grouping the long tail into learned patterns."""
    failures_df = failures_by_path(
        Inputs(spark, data_dir).stored_requests(), settings.asset_filter
    )
    return path_patterns.failure_path_patterns(failures_df, min_share)

"""Cluster sites by their hourly usage profile."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.paths import site
from footfall.workspace import materialize

_HOURS = 24

# Tolerance below which a difference between two profiles is treated as floating-point error.
_NOISE = 1e-12


def usage_profile_clusters(
    uses: DataFrame, clusters: int = 4, min_uses: int = 50
) -> DataFrame:
    """Assign each site with at least ``min_uses`` uses a ``cluster_id`` and a ``squared_distance`` to its centroid.

    A profile is a site's share of uses in each of the 24 UTC hours. This runs k-means, initialized by grouping sites
    by their peak period of the day, so the result is deterministic and never worse than that baseline. Each iteration
    is one aggregation that collects only the cluster means to the driver, and iteration stops when they converge.
    """
    hourly_shares = [
        F.count_if(F.hour("ts") == hour) / F.count("*") for hour in range(_HOURS)
    ]
    sites_df = materialize(
        uses.groupBy(site(F.col("name")).alias("site"))
        .agg(F.count("*").alias("use_count"), F.array(*hourly_shares).alias("profile"))
        .filter(F.col("use_count") >= min_uses)
    )
    cluster_id = _peak_period_index(clusters)
    means = _means(sites_df, cluster_id)
    while means:
        centroids = _reseed_empty_clusters(sites_df, means, clusters)
        cluster_id = _nearest_centroid(centroids)["cluster_id"]
        means = _means(sites_df, cluster_id)
        if means.keys() == centroids.keys() and all(
            np.allclose(means[key], centroids[key], 0, _NOISE) for key in means
        ):
            break
    distances = (
        F.when(F.col("cluster_id") == key, _squared_distance(mean))
        for key, mean in means.items()
    )
    return sites_df.withColumn("cluster_id", cluster_id).select(
        "site",
        "use_count",
        "cluster_id",
        F.coalesce(*distances, F.lit(0.0)).alias("squared_distance"),
    )


def _peak_period_index(num_periods: int) -> Column:
    periods = np.array_split(np.arange(_HOURS), num_periods)
    shares = F.array(
        *(sum(F.col("profile")[hour] for hour in period.tolist()) for period in periods)
    )
    return (F.array_position(shares, F.array_max(shares)) - 1).cast("int")


def _means(sites_df: DataFrame, cluster_id: Column) -> dict[int, np.ndarray]:
    mean = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(_HOURS)))
    return {
        key: np.array(values)
        for key, values in sites_df.groupBy(cluster_id.alias("cluster_id"))
        .agg(mean)
        .collect()
    }


def _squared_distance(centroid: np.ndarray) -> Column:
    squared_diffs = F.zip_with(
        "profile", F.lit(centroid), lambda x, y: (x - y) * (x - y)
    )
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _nearest_centroid(centroids: dict[int, np.ndarray]) -> Column:
    candidates = (
        F.struct(
            _squared_distance(centroid).alias("distance"),
            F.lit(key).alias("cluster_id"),
        )
        for key, centroid in centroids.items()
    )
    return F.array_min(F.array(*candidates))


def _reseed_empty_clusters(
    sites_df: DataFrame, means: dict[int, np.ndarray], clusters: int
) -> dict[int, np.ndarray]:
    """Reseed each empty cluster with the profile farthest from its nearest centroid."""
    centroids = dict(means)
    for key in sorted(set(range(clusters)) - means.keys()):
        distance, profile = sites_df.agg(
            F.max(F.struct(_nearest_centroid(centroids)["distance"], "profile"))
        ).first()[0]
        if distance > _NOISE:
            centroids[key] = np.array(profile)
    return centroids

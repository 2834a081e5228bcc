"""Client traffic analysis: bytes transferred, sessions, retries and co-requested assets."""

import math
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.statuses import failed, not_modified, is_success
from footfall.functions.times import MINUTE, slot
from footfall.operators.records import deduplicate_lines
from footfall.primitives.cooccurrence import (
    frequent_pairs,
    frequent_itemsets,
    item_supports,
)
from footfall.primitives.frames import shared
from footfall.primitives.joins import lookup_join
from footfall.primitives.sessions import with_session_start
from footfall.workspace import materialize


def transfer_by_asset(downloads: DataFrame) -> DataFrame:
    """Aggregate bytes served, bytes saved by client caching and mean response time per object key."""
    successful_downloads = downloads.filter(
        is_success() & F.col("object_key").isNotNull()
    )
    return (
        deduplicate_lines(
            successful_downloads,
            "object_key",
            "status_code",
            "bytes_sent",
            "object_size",
            "total_ms",
        )
        .groupBy("object_key")
        .agg(
            F.count("*").alias("download_count"),
            F.zeroifnull(F.sum("bytes_sent")).alias("bytes_sent"),
            F.count_if(not_modified()).alias("not_modified_count"),
            F.zeroifnull(F.sum(F.when(not_modified(), F.col("object_size")))).alias(
                "bytes_saved"
            ),
            F.avg("total_ms").alias("mean_total_ms"),
        )
    )


def client_sessions(
    downloads: DataFrame, max_gap: timedelta = 30 * MINUTE
) -> DataFrame:
    """Sessionize each client's downloads and count the downloads, distinct assets and failures per session."""
    events = deduplicate_lines(
        downloads.filter(F.col("client_ip").isNotNull()),
        "client_ip",
        "ts",
        "object_key",
        "status_code",
    )
    return (
        with_session_start(events, "client_ip", max_gap)
        .groupBy("client_ip", "session_start")
        .agg(
            F.max("ts").alias("session_end"),
            F.count("*").alias("download_count"),
            F.count_distinct("object_key").alias("asset_count"),
            F.count_if(failed()).alias("failure_count"),
        )
    )


def baskets(downloads: DataFrame) -> DataFrame:
    """Return the distinct object keys (``item``) successfully downloaded per client and clock minute (``basket``)."""
    basket = F.struct("client_ip", slot(F.col("ts"), MINUTE).alias("minute"))
    return (
        downloads.filter(is_success())
        .dropna(subset=["client_ip", "object_key"])
        .select(basket.alias("basket"), F.col("object_key").alias("item"))
        .distinct()
    )


def co_requested_assets(downloads: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return pairs of object keys that share baskets, with their ``lift`` (observed over expected co-occurrence)."""
    basket_items = materialize(baskets(downloads))
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    supports = shared(item_supports(basket_items, min_baskets))
    pairs = frequent_pairs(basket_items, min_baskets)
    for side in ("first", "second"):
        pairs = lookup_join(pairs, supports.toDF(side, f"{side}_support"), side)
    support_product = F.col("first_support").cast("double") * F.col("second_support")
    return pairs.select(
        F.col("first").alias("asset_a"),
        F.col("second").alias("asset_b"),
        F.col("support").alias("basket_count"),
        (F.col("support").cast("double") * total_baskets / support_product).alias(
            "lift"
        ),
    )


def frequent_asset_bundles(
    downloads: DataFrame, min_share: Fraction = Fraction(1, 200), min_baskets: int = 5
) -> DataFrame:
    """Return itemsets of two or more keys found in at least ``min_baskets`` baskets and ``min_share`` of all baskets."""
    basket_items = materialize(baskets(downloads))
    min_support = max(
        min_baskets,
        math.ceil(min_share * basket_items.select("basket").distinct().count()),
    )
    return frequent_itemsets(basket_items, min_support).toDF("assets", "basket_count")

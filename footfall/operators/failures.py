"""Failed request analyses: counts, timing and root causes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.log_lines import (
    DELETE_OPERATION,
    DOWNLOAD_OPERATION,
    UPLOAD_OPERATION,
)
from footfall.functions.paths import bare_address, extract_request_path, site
from footfall.functions.statuses import failed, is_not_found, is_success
from footfall.functions.text import remove_prefix
from footfall.functions.times import MINUTE, slot
from footfall.operators.inventory import with_closest_listed
from footfall.operators.records import deduplicate_lines
from footfall.primitives.frames import union_by_name
from footfall.primitives.near_matches import fuzzy_join
from footfall.primitives.running import RunningAggregate, with_running_aggregates

FAILURE_REPORT_SCHEMA = "asset string, failure_code int, failure_count bigint"

# Time bucket size. Bounds how much of one asset's timeline a single task has to sort.
_TIMELINE_BLOCK = 10 * MINUTE


def failure_counts(requests: DataFrame) -> DataFrame:
    """Build the failure report: ``failure_count`` per ``asset`` and ``failure_code``."""
    return (
        requests.filter(failed())
        .groupBy("asset", F.col("status_code").alias("failure_code"))
        .agg(F.count("*").alias("failure_count"))
    )


def merge_failure_reports(*reports: DataFrame) -> DataFrame:
    """Sum the counts across failure reports, including duplicate rows and rows with a null asset."""
    return (
        union_by_name(reports)
        .groupBy("asset", "failure_code")
        .agg(F.sum("failure_count").alias("failure_count"))
    )


def failures_by_path(requests: DataFrame, environment: str) -> DataFrame:
    """Return ``failure_count`` and ``last_failure`` per ``path``, ignoring query string and environment prefix."""
    return (
        requests.filter(failed())
        .groupBy(extract_request_path(F.col("asset"), environment).alias("path"))
        .agg(F.count("*").alias("failure_count"), F.max("ts").alias("last_failure"))
    )


def failure_episodes(requests: DataFrame, min_failures: int = 3) -> DataFrame:
    """Return the periods in which all requests for an asset failed, with the recovery time of each.

    Failing timestamps belong to the same episode if and only if they lie between the same two consecutive successes.
    """
    per_timestamp = requests.groupBy("asset", "ts").agg(
        F.count("*").alias("requests"), F.bool_or(is_success()).alias("good")
    )
    success_ts = F.when(F.col("good"), F.col("ts"))
    timeline = with_running_aggregates(
        per_timestamp,
        ["asset"],
        "ts",
        slot(F.col("ts"), _TIMELINE_BLOCK),
        worked_at=RunningAggregate(F.max, success_ts),
        recovered_at=RunningAggregate(F.min, success_ts, ahead=True),
    )
    return (
        timeline.filter(~F.col("good"))
        .groupBy(
            "asset",
            "recovered_at",
            F.col("worked_at").isNotNull().alias("worked_before"),
        )
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("last_failure"),
            F.sum("requests").alias("failure_count"),
        )
        .filter(F.col("failure_count") >= min_failures)
        .select(
            "asset",
            "started_at",
            "last_failure",
            "failure_count",
            "recovered_at",
            "worked_before",
        )
    )


def failure_causes(
    requests: DataFrame, inventory: DataFrame, environment: str
) -> DataFrame:
    """Return each failing path with its ``failure_count``, likely ``cause`` and closest inventory match, if any."""
    return with_closest_listed(
        failures_by_path(requests, environment).select("path", "failure_count"),
        inventory,
    )


def missing_asset_suggestions(
    requests: DataFrame, inventory: DataFrame, environment: str
) -> DataFrame:
    """Suggest the closest same-site asset, within edit distance 2, for each not-found path not in the inventory."""

    def split_site_prefix(path: Column) -> list[Column]:
        return [
            site(path).alias("group"),
            remove_prefix(path, site(path)).alias("text"),
        ]

    inventory_paths = inventory.select(F.col("asset").alias("path"))
    missing_paths = failures_by_path(requests.filter(is_not_found()), environment).join(
        inventory_paths, "path", "left_anti"
    )
    matches = fuzzy_join(
        missing_paths.select(*split_site_prefix(F.col("path")), "failure_count"),
        inventory_paths.select(*split_site_prefix(F.col("path"))),
    )
    candidate = F.struct(
        F.col("distance").alias("edit_distance"),
        F.concat("group", "target").alias("suggestion"),
    )
    return (
        matches.groupBy(F.concat("group", "probe").alias("path"), "failure_count")
        .agg(F.min(candidate).alias("nearest"))
        .select("path", "nearest.suggestion", "nearest.edit_distance", "failure_count")
    )


def failure_referrers(downloads: DataFrame) -> DataFrame:
    """Return the pages and stylesheets that link to a not-found object key, with the number of affected clients."""
    referred_downloads = downloads.dropna(
        subset=["referrer", "object_key"]
    ).withColumns(
        {
            "page": bare_address(F.col("referrer")),
            "failed_at": F.when(is_not_found(), F.col("ts")),
            "failed_client": F.when(is_not_found(), F.col("client_ip")),
        }
    )
    return (
        deduplicate_lines(
            referred_downloads, "page", "object_key", "failed_at", "failed_client"
        )
        .groupBy("page", "object_key")
        .agg(
            F.count("*").alias("download_count"),
            F.count("failed_at").alias("failure_count"),
            F.count_distinct("failed_client").alias("client_count"),
            F.max("failed_at").alias("last_failure"),
        )
        .filter(F.col("failure_count") > 0)
    )


def failures_after_delete(records: DataFrame) -> DataFrame:
    """Count the not-found downloads that follow each deletion, and report when the object key was re-uploaded.

    This is an as-of join of failed downloads to changes. Both share one timeline per key, on which the latest
    deletion and upload times are forward-filled, so each download matches at most one change.
    """
    operation, ts = F.col("operation"), F.col("ts")
    is_change = operation.isin(UPLOAD_OPERATION, DELETE_OPERATION) & F.col(
        "status_code"
    ).between(200, 299)
    events = records.filter(
        F.col("object_key").isNotNull()
        & (is_change | ((operation == DOWNLOAD_OPERATION) & is_not_found()))
    )
    per_timestamp = (
        deduplicate_lines(events, "object_key", "ts", "operation")
        .groupBy("object_key", "ts")
        .agg(
            F.bool_or(operation == DELETE_OPERATION).alias("deleted"),
            F.bool_or(operation == UPLOAD_OPERATION).alias("uploaded"),
            F.count_if(operation == DOWNLOAD_OPERATION).alias("failures"),
        )
    )
    upload_ts = F.when(F.col("uploaded"), ts)
    timeline = with_running_aggregates(
        per_timestamp,
        ["object_key"],
        "ts",
        slot(ts, _TIMELINE_BLOCK),
        deleted_at=RunningAggregate(F.max, F.when(F.col("deleted"), ts)),
        uploaded_at=RunningAggregate(F.max, upload_ts),
        next_upload=RunningAggregate(F.min, upload_ts, ahead=True, strict=True),
    )
    failed_while_deleted = (F.col("failures") > 0) & ~(
        F.col("uploaded_at") > F.col("deleted_at")
    ).eqNullSafe(True)
    return (
        timeline.filter(F.col("deleted_at").isNotNull())
        .groupBy("object_key", "deleted_at")
        .agg(
            F.sum(F.when(failed_while_deleted, F.col("failures")).otherwise(0)).alias(
                "failure_count"
            ),
            F.min(F.when(failed_while_deleted, ts)).alias("first_failure"),
            F.min("next_upload").alias("restored_at"),
        )
    )

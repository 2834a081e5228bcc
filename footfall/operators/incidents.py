"""Incident detection metrics. The streaming jobs keep these up to date, and they also work on batch data."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.paths import site
from footfall.functions.statuses import (
    failed,
    is_not_found,
    is_server_error,
    is_success,
)
from footfall.functions.text import remove_prefix
from footfall.functions.times import MICROSECOND, slot, slot_start
from footfall.primitives.joins import lookup_join
from footfall.primitives.running import RunningAggregate, with_running_aggregates
from footfall.primitives.sessions import with_session_start


def asset_status(requests: DataFrame) -> DataFrame:
    """Return each asset's first and last request time, latest status, and last success and failure times.

    Every aggregate is a min or max over event time, so duplicates and out-of-order data do not affect the result.
    """
    ts = F.col("ts")
    return requests.groupBy("asset").agg(
        F.min(ts).alias("first_seen"),
        F.max(ts).alias("last_seen"),
        F.max(F.struct(ts, "status_code"))["status_code"].alias("last_status"),
        F.max(F.when(is_success(), ts)).alias("last_success"),
        F.max(F.when(failed(), ts)).alias("last_failure"),
    )


def site_windows(
    requests: DataFrame,
    environment: str,
    window_duration: timedelta,
    slide_duration: timedelta,
) -> DataFrame:
    """Return ``request_count`` and ``failure_count`` per ``site`` and sliding window.

    ``window_duration`` must be a multiple of ``slide_duration``. Requests are pre-aggregated per slide interval, so
    only the partial counts are exploded across windows.
    """
    return (
        requests.groupBy(
            site(remove_prefix(F.col("asset"), environment)).alias("site"),
            slot(F.col("ts"), slide_duration).alias("step"),
        )
        .agg(F.count("*").alias("requests"), F.count_if(failed()).alias("failures"))
        .withColumn(
            "first_step",
            F.explode(
                F.sequence(
                    F.col("step") - (window_duration // slide_duration - 1), "step"
                )
            ),
        )
        .groupBy(
            "site",
            slot_start(F.col("first_step"), slide_duration).alias("window_start"),
        )
        .agg(
            F.sum("requests").alias("request_count"),
            F.sum("failures").alias("failure_count"),
        )
    )


def attempts(downloads: DataFrame) -> DataFrame:
    """Return downloads with a non-null client IP and object key that succeeded or ended in a ``server_error``."""
    return (
        downloads.filter(is_success() | is_server_error())
        .select(
            "client_ip", "object_key", "ts", is_server_error().alias("server_error")
        )
        .dropna()
    )


def retry_outcomes(tries: DataFrame, patience: timedelta) -> DataFrame:
    """For each server error in :func:`attempts`, find the client's first successful retry within ``patience``.

    The next success time is backfilled per client and object key, which avoids joining each error to every success.
    """
    keys = ["client_ip", "object_key"]
    ts = F.col("ts")
    keys_with_errors = tries.filter("server_error").select(*keys).distinct()
    per_timestamp = (
        lookup_join(tries, keys_with_errors, keys, "left_semi")
        .groupBy(*keys, ts)
        .agg(
            F.bool_or("server_error").alias("error"),
            F.bool_or(~F.col("server_error")).alias("success"),
        )
    )
    next_success = RunningAggregate(F.min, F.when(F.col("success"), ts), ahead=True)
    recovered_at = F.when(
        F.col("next_success") - ts <= F.lit(patience), F.col("next_success")
    )
    return (
        with_running_aggregates(
            per_timestamp, keys, "ts", slot(ts, patience), next_success=next_success
        )
        .filter("error")
        .select(*keys, ts.alias("failed_at"), recovered_at.alias("recovered_at"))
    )


def probes(downloads: DataFrame) -> DataFrame:
    """Return not-found downloads with a non-null client IP and object key, with ``line_digest`` for deduplication."""
    return (
        downloads.filter(is_not_found())
        .dropna(subset=["client_ip", "object_key"])
        .select("client_ip", "object_key", "ts", "line_digest")
    )


def probe_bursts(distinct_probes: DataFrame, session_gap: timedelta) -> DataFrame:
    """Sessionize each client's probes into bursts of any size, split on gaps of ``session_gap`` or longer."""
    return (
        with_session_start(distinct_probes, "client_ip", session_gap - MICROSECOND)
        .groupBy("client_ip", F.col("session_start").alias("burst_start"))
        .agg(
            F.max("ts").alias("burst_end"),
            F.count("*").alias("probe_count"),
            F.count_distinct("object_key").alias("path_count"),
        )
    )

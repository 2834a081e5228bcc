"""Data quality checks on the logs and request history that reports are built from."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.statuses import failed, is_success
from footfall.functions.text import digest, set_fingerprint
from footfall.functions.times import (
    DAY,
    HOUR,
    SECOND,
    day_of,
    floor_div,
    seconds_between,
    slot,
)
from footfall.operators.parsing import REQUEST_COLUMNS
from footfall.operators.requests import complete_rows, first_missing_column
from footfall.primitives.frames import shared, union_by_name
from footfall.primitives.joins import lookup_join
from footfall.primitives.running import RunningAggregate, with_running_aggregates
from footfall.workspace import materialize

# Maximum number of lines from one file that a single task has to sort.
_LINES_PER_BLOCK = 100_000


def _requests_with_source_flags(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row per request, with its number of log ``lines`` and whether it is ``stored`` in the history."""
    logged_df = complete_rows(accepted).withColumn("from_logs", F.lit(True))
    stored_df = complete_rows(history).withColumn("from_logs", F.lit(False))
    return (
        logged_df.unionByName(stored_df)
        .groupBy(*REQUEST_COLUMNS)
        .agg(
            F.count_if("from_logs").alias("lines"),
            F.bool_or(~F.col("from_logs")).alias("stored"),
        )
    )


def run_summary(
    lines: DataFrame, accepted: DataFrame, history: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return a single row of record counts for a report's inputs and outputs."""
    request_counts_df = _requests_with_source_flags(accepted, history).agg(
        F.sum("lines").alias("accepted_lines"),
        F.count_if(F.col("lines") > 0).alias("parsed_requests"),
        F.count_if("stored").alias("history_requests"),
        F.count("*").alias("merged_requests"),
        F.count_if(is_success()).alias("successful_requests"),
        F.count_if(failed()).alias("failed_requests"),
    )
    asset_counts_df = inventory.agg(F.count("*").alias("listed_assets"))
    log_counts_df = lines.agg(
        F.count_distinct("file_path").alias("log_files"),
        F.count("*").alias("log_lines"),
    )
    counts_df = union_by_name([asset_counts_df, log_counts_df, request_counts_df])
    return counts_df.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns)
    )


def history_log_reconciliation(accepted: DataFrame, history: DataFrame) -> DataFrame:
    """Count the requests per day that appear in both sources, only in the logs, or only in the history."""
    in_logs = F.col("lines") > 0
    in_history = F.col("stored")
    return (
        _requests_with_source_flags(accepted, history)
        .groupBy(day_of(F.col("ts")).alias("day"))
        .agg(
            F.count_if(in_logs & in_history).alias("in_both"),
            F.count_if(~in_history).alias("only_logs"),
            F.count_if(~in_logs).alias("only_history"),
        )
    )


def request_undercount(accepted: DataFrame) -> DataFrame:
    """Compute each asset's share of distinct log lines that reports lose by deduplicating within the same second."""
    hidden_share = (F.col("distinct_lines") - F.col("request_count")) / F.col(
        "distinct_lines"
    )
    return (
        accepted.groupBy(*REQUEST_COLUMNS)
        .agg(
            F.count("*").alias("lines"),
            F.count_distinct(digest(F.col("line"))).alias("texts"),
        )
        .groupBy("asset")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("texts").alias("distinct_lines"),
            F.count("*").alias("request_count"),
        )
        .withColumn("hidden_share", hidden_share)
    )


def history_verdicts(history: DataFrame) -> DataFrame:
    """Classify each distinct history row, with ``row_count`` giving the number of copies per ``verdict``.

    A row with a null is ``missing_<column>``. Otherwise one copy is ``valid`` and any others are ``duplicate``.
    """

    def build_verdict(name: Column, row_count: Column) -> Column:
        return F.struct(
            name.alias("verdict"), row_count.cast("bigint").alias("row_count")
        )

    missing = first_missing_column()
    copies = F.col("copies")
    verdicts = F.when(
        missing.isNotNull(), F.array(build_verdict(missing, copies))
    ).otherwise(
        F.array(
            build_verdict(F.lit("valid"), F.lit(1)),
            build_verdict(F.lit("duplicate"), copies - 1),
        )
    )
    return (
        history.groupBy(*REQUEST_COLUMNS)
        .agg(F.count("*").alias("copies"))
        .select(*REQUEST_COLUMNS, F.inline(verdicts))
        .filter(F.col("row_count") > 0)
    )


def history_gaps(history: DataFrame, longer_than: timedelta = HOUR) -> DataFrame:
    """Find the gaps between consecutive history timestamps that exceed ``longer_than``.

    No such gap fits inside a time bucket of that length, so only each bucket's first and last timestamps matter. The
    window is partitioned by year, and each year's first bucket falls back to the latest timestamp of earlier years.
    """
    buckets_df = shared(
        history.filter(F.col("ts").isNotNull())
        .groupBy(slot(F.col("ts"), longer_than).alias("slot"))
        .agg(F.min("ts").alias("gap_end"), F.max("ts").alias("last_time"))
        .withColumn("year", F.year("gap_end"))
    )
    year_ends = (
        buckets_df.groupBy("year")
        .agg(F.max("last_time").alias("end"))
        .agg(F.collect_list("end"))
        .scalar()
    )
    start, end = F.col("gap_start"), F.col("gap_end")
    previous_ts = F.coalesce(
        F.col("previous"),
        F.array_max(F.filter("year_ends", lambda year_end: year_end < end)),
    )
    return (
        buckets_df.withColumn(
            "previous",
            F.lag("last_time").over(Window.partitionBy("year").orderBy("gap_end")),
        )
        .withColumn("year_ends", year_ends)
        .withColumn("gap_start", previous_ts)
        .filter(end - start > F.lit(longer_than))
        .select(start, end, seconds_between(start, end).alias("gap_seconds"))
    )


def log_delivery_lag(accepted: DataFrame, late_after: timedelta = DAY) -> DataFrame:
    """Compute exact percentiles of log delivery lag in seconds per request day, using a cumulative histogram."""
    lag, line_count = F.col("lag"), F.col("lines")
    histogram_df = accepted.groupBy(
        day_of(F.col("ts")).alias("day"),
        seconds_between(F.col("ts"), F.col("file_modification_time")).alias("lag"),
    ).agg(F.count("*").alias("lines"))
    cumulative_df = with_running_aggregates(
        histogram_df,
        ["day"],
        "lag",
        floor_div(lag, HOUR // SECOND),
        no_later=RunningAggregate(F.sum, line_count),
        no_sooner=RunningAggregate(F.sum, line_count, ahead=True),
    )
    day_total = F.col("no_later") + F.col("no_sooner") - line_count

    def lag_percentile(percent: int) -> Column:
        return F.min(F.when(F.col("no_later") * 100 >= day_total * percent, lag))

    return cumulative_df.groupBy("day").agg(
        F.sum(line_count).alias("line_count"),
        F.sum(F.when(lag > late_after // SECOND, line_count).otherwise(0)).alias(
            "late_lines"
        ),
        lag_percentile(50).alias("median_lag_seconds"),
        lag_percentile(95).alias("p95_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"),
    )


def filter_creation_notifications(notices: DataFrame) -> DataFrame:
    """Keep only the ``ObjectCreated`` notifications for log files."""
    return notices.filter(
        F.col("file_path").isNotNull()
        & F.col("event_name").startswith("ObjectCreated:")
    )


def notification_audit(lines: DataFrame, notices: DataFrame) -> DataFrame:
    """Reconcile log files with notifications, labelling each ``ok``, ``repeated``, ``unannounced`` or ``file_missing``."""
    combined_df = union_by_name(
        [
            lines.select("file_path", F.lit(1).alias("line")),
            filter_creation_notifications(notices).select("file_path", "event_time"),
        ]
    )
    verdict = (
        F.when(F.col("line_count") == 0, "file_missing")
        .when(F.col("notice_count") == 0, "unannounced")
        .when(F.col("notice_count") > 1, "repeated")
        .otherwise("ok")
    )
    return (
        combined_df.groupBy("file_path")
        .agg(
            F.count_if(F.col("line").isNull()).alias("notice_count"),
            F.count("line").alias("line_count"),
            F.min("event_time").alias("first_notice"),
        )
        .withColumn("verdict", verdict)
    )


def log_file_scan(lines: DataFrame) -> DataFrame:
    """Return each log file's size and ``copy_of``, the earliest other file with the same lines in the same order.

    Files are never reassembled. A fingerprint covers the set of (position, line) pairs, so it supports partial
    aggregation. Only files with gaps in their line numbers are read again, to renumber their lines.
    """
    lines = lines.withColumns(
        {"bytes": F.octet_length("line"), "line": digest(F.col("line"))}
    )
    files_df = materialize(_summarize_files(lines))
    is_contiguous = F.col("numbers") == F.array(F.lit(1), F.col("line_count"))
    files_with_gaps_df = files_df.filter(~is_contiguous).select("file_path")
    if not files_with_gaps_df.isEmpty():
        renumbered_df = with_running_aggregates(
            lookup_join(lines, files_with_gaps_df, "file_path"),
            ["file_path"],
            "line_number",
            floor_div(F.col("line_number"), _LINES_PER_BLOCK),
            place=RunningAggregate(F.sum, F.lit(1)),
        ).withColumn("line_number", F.col("place"))
        files_df = files_df.filter(is_contiguous).unionByName(
            materialize(_summarize_files(renumbered_df))
        )

    earliest_path = F.min(F.struct("modified_at", "file_path"))["file_path"]
    originals_df = files_df.groupBy("fingerprint").agg(earliest_path.alias("original"))
    return lookup_join(files_df, originals_df, "fingerprint").select(
        "file_path",
        "modified_at",
        "line_count",
        "empty_lines",
        "byte_count",
        F.nullif("original", "file_path").alias("copy_of"),
    )


def _summarize_files(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_path").agg(
        F.max("file_modification_time").alias("modified_at"),
        F.count("*").alias("line_count"),
        F.count_if(F.col("bytes") == 0).alias("empty_lines"),
        F.sum(F.col("bytes") + 1).alias("byte_count"),
        F.array(F.min("line_number"), F.max("line_number")).alias("numbers"),
        set_fingerprint(F.col("line_number"), F.col("line")).alias("fingerprint"),
    )

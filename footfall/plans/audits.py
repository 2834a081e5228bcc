"""Data quality queries that audit the access logs and request history behind a report."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import audits
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import read_table


def run_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single row of summary counts for sanity-checking a report run."""
    inputs = Inputs(spark, data_dir, settings)
    logs_df = inputs.table("access_logs")
    history_df = inputs.table("request_history")
    return audits.run_summary(
        logs_df, inputs.accepted(), history_df, inputs.inventory()
    )


RUN_SUMMARY_SQL = f"""{INPUT_CTES_SQL}
SELECT (SELECT count(*) FROM inventory) AS listed_assets,
       (SELECT count(DISTINCT file_path) FROM access_logs) AS log_files,
       (SELECT count(*) FROM access_logs) AS log_lines,
       (SELECT count(*) FROM accepted) AS accepted_lines,
       (SELECT count(*) FROM logged_requests) AS parsed_requests,
       (SELECT count(*) FROM stored_requests) AS history_requests,
       count(*) AS merged_requests,
       count(*) FILTER (status_code < 400) AS successful_requests,
       count(*) FILTER (status_code >= 400) AS failed_requests
FROM all_requests
"""


def request_undercount(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure the per-asset undercount caused by deduplicating requests made in the same second."""
    return audits.request_undercount(Inputs(spark, data_dir, settings).accepted())


REQUEST_UNDERCOUNT_SQL = f"""{INPUT_CTES_SQL}
SELECT asset, count(*) AS line_count, count(DISTINCT line) AS distinct_lines,
       count(DISTINCT (request_type, ts, status_code)) AS request_count,
       (distinct_lines - request_count) / distinct_lines AS hidden_share
FROM accepted GROUP BY asset
"""


def history_log_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the request history with the available logs, counting matched and unmatched requests per day."""
    inputs = Inputs(spark, data_dir, settings)
    return audits.history_log_reconciliation(
        inputs.accepted(), inputs.table("request_history")
    )


HISTORY_LOG_RECONCILIATION_SQL = f"""{INPUT_CTES_SQL}
SELECT ts::DATE AS day, count(*) FILTER (logged AND kept) AS in_both, count(*) FILTER (kept IS NULL) AS only_logs,
       count(*) FILTER (logged IS NULL) AS only_history
FROM (SELECT *, true AS logged FROM logged_requests) NATURAL FULL JOIN (SELECT *, true AS kept FROM stored_requests)
GROUP BY ALL
"""


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over an hour in the request history, where missing logs could make assets look unused."""
    return audits.history_gaps(read_table(spark, data_dir, "request_history"))


HISTORY_GAPS_SQL = """
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds
FROM (SELECT lag(ts) OVER (ORDER BY ts) AS gap_start, ts AS gap_end FROM request_history WHERE ts IS NOT NULL)
WHERE gap_end > gap_start + INTERVAL 1 HOUR
"""


def log_delivery_lag(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily log delivery lag statistics, which indicate when a day's report is complete."""
    return audits.log_delivery_lag(Inputs(spark, data_dir, settings).accepted())


LOG_DELIVERY_LAG_SQL = f"""{INPUT_CTES_SQL},
lags AS (
  SELECT ts::DATE AS day, floor((epoch_us(file_modification_time) - epoch_us(ts)) / 1e6)::BIGINT AS lag FROM accepted)
SELECT day, count(*) AS line_count, count(*) FILTER (lag > 86400) AS late_lines,
       list(lag ORDER BY lag)[(count(*) + 1) // 2] AS median_lag_seconds,
       list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag_seconds, max(lag) AS max_lag_seconds
FROM lags GROUP BY day
"""


def notification_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile bucket notifications with log files to flag files an event-driven run would miss or read twice."""
    logs_df, events_df = (
        read_table(spark, data_dir, name)
        for name in ("access_logs", "log_notifications")
    )
    return audits.notification_audit(logs_df, events_df)


NOTIFICATION_AUDIT_SQL = """
SELECT file_path, coalesce(notices, 0) AS notice_count, coalesce(lines, 0) AS line_count, first_notice,
       CASE WHEN lines IS NULL THEN 'file_missing' WHEN notices IS NULL THEN 'unannounced'
            WHEN notices > 1 THEN 'repeated' ELSE 'ok' END AS verdict
FROM (SELECT file_path, count(*) AS lines FROM access_logs GROUP BY ALL)
FULL JOIN (SELECT file_path, count(*) AS notices, min(event_time) AS first_notice FROM log_notifications
           WHERE file_path IS NOT NULL AND starts_with(event_name, 'ObjectCreated:') GROUP BY ALL) USING (file_path)
"""


def log_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the delivered log files with their sizes, flagging duplicates delivered under a different name."""
    return audits.log_file_scan(read_table(spark, data_dir, "access_logs"))


LOG_FILE_SCAN_SQL = """
SELECT * EXCLUDE (lines),
       nullif(first_value(file_path) OVER (PARTITION BY lines ORDER BY modified_at, file_path), file_path) AS copy_of
FROM (SELECT file_path, max(file_modification_time) AS modified_at, count(*) AS line_count,
             count(*) FILTER (line = '') AS empty_lines, sum(strlen(line) + 1)::BIGINT AS byte_count,
             list(line ORDER BY line_number) AS lines
      FROM access_logs GROUP BY file_path)
"""

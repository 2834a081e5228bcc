"""Queries that parse the access logs."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import ingest
from footfall.operators import parsing, requests
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import read_table
from footfall.workspace import new_scratch_path


def parse_access_logs(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the configured environment's asset download log lines into typed requests, keeping duplicates."""
    return (
        Inputs(spark, data_dir, settings)
        .accepted()
        .select("file_path", "line_number", *parsing.REQUEST_COLUMNS)
    )


PARSE_ACCESS_LOGS_SQL = f"""{INPUT_CTES_SQL}
SELECT file_path, line_number, request_type, asset, ts, status_code FROM accepted
"""


def distinct_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the logged requests, deduplicated by method, asset, timestamp (to the second) and status code."""
    return requests.distinct_requests(Inputs(spark, data_dir, settings).accepted())


DISTINCT_REQUESTS_SQL = f"{INPUT_CTES_SQL} FROM logged_requests"


def rejected_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Quarantine the lines rejected by the parser and return each one's file path, line number and reason."""
    logs_df = read_table(spark, data_dir, "access_logs")
    output = output or new_scratch_path(spark, "quarantine")
    quarantine_df = ingest.quarantine_rejected_lines(
        logs_df, output, settings.asset_filter
    )
    return quarantine_df.select("file_path", "line_number", "reason")


REJECTED_LINES_SQL = f"{INPUT_CTES_SQL} SELECT file_path, line_number, reason FROM classified WHERE reason IS NOT NULL"


def reject_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the rejected log lines by reason."""
    logs_df = read_table(spark, data_dir, "access_logs")
    return parsing.reject_summary(
        parsing.rejected_lines(logs_df, settings.asset_filter)
    )


REJECT_SUMMARY_SQL = f"""{INPUT_CTES_SQL}
SELECT reason, count(*) AS line_count FROM classified WHERE reason IS NOT NULL GROUP BY reason
"""


def parse_log_fields(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return all fields of each distinct, well-formed log line, across all operations and environments."""
    logs_df = read_table(spark, data_dir, "access_logs")
    return ingest.write_log_records(
        logs_df, output or new_scratch_path(spark, "records")
    )


PARSE_LOG_FIELDS_SQL = f"{INPUT_CTES_SQL} FROM records"

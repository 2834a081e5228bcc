"""Jobs that parse raw log lines into tables. Each scans the logs once and tolerates malformed lines."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import parsing
from footfall.operators.parsing import REQUEST_COLUMNS
from footfall.operators.records import with_record_fields
from footfall.sinks.files import report_unreadable_files, write_partitioned, write_table
from footfall.sources.text_files import scan_lines
from footfall.workspace import materialize

logger = logging.getLogger(__name__)

# Directory names under the output location.
REQUESTS_DIR = "requests"
INVALID_LINES_DIR = "invalid-lines"
REJECTED_LINES_DIR = "rejected-lines"
LOG_RECORDS_DIR = "log-records"

# These rejection reasons indicate unrelated traffic rather than malformed lines.
_UNRELATED_TRAFFIC_REASONS = ("wrong_operation", "asset_not_in_path")


def ingest_logs(
    spark: SparkSession, logs_path: str, output: str, asset_filter: str
) -> DataFrame:
    """Write the distinct requests from a directory of log files to a table, and return it.

    Malformed lines go to ``invalid-lines`` with their file and reason. Lines from unrelated traffic are only counted.
    Files that cannot be read are listed in ``unreadable-files``.
    """
    reason = F.col("reason")
    accepted = reason.isNull()
    malformed = ~reason.isin(*_UNRELATED_TRAFFIC_REASONS)
    unreadable = F.isnotnull("error")

    def materialize_line_counts(lines: DataFrame) -> DataFrame:
        request_cols = (
            F.when(accepted, F.col(name)).alias(name) for name in REQUEST_COLUMNS
        )
        source_cols = (
            F.when(malformed | unreadable, F.col(name)).alias(name)
            for name in ("file_path", "line")
        )
        classified = parsing.classify_lines(lines.fillna("", "line"), asset_filter)
        grouped = classified.groupBy(reason, "error", *request_cols, *source_cols)
        return materialize(grouped.agg(F.count("*").alias("line_count")))

    line_counts = scan_lines(spark, logs_path, store=materialize_line_counts)
    report_unreadable_files(line_counts, output)
    write_table(
        line_counts.filter(malformed).drop("error", *REQUEST_COLUMNS),
        f"{output}/{INVALID_LINES_DIR}",
    )
    _log_rejection_counts(
        line_counts.filter(~accepted & ~unreadable).groupBy(reason).sum("line_count")
    )
    return write_table(
        line_counts.filter(accepted).select(*REQUEST_COLUMNS),
        f"{output}/{REQUESTS_DIR}",
    )


def quarantine_rejected_lines(
    lines: DataFrame, output: str, asset_filter: str
) -> DataFrame:
    """Write every line the parser rejects, with all its columns and its ``reason``, and return that table."""
    quarantine = write_table(
        parsing.rejected_lines(lines, asset_filter), f"{output}/{REJECTED_LINES_DIR}"
    )
    _log_rejection_counts(parsing.reject_summary(quarantine))
    return quarantine


def write_log_records(lines: DataFrame, output: str) -> DataFrame:
    """Write one record per distinct valid line to ``log-records/kind=record``, and return that table.

    Lines that do not match the log format are quarantined unchanged in ``log-records/kind=misfit``.
    """
    parsed = with_record_fields(lines)
    fields = parsed.drop(*lines.columns, "line_digest").columns
    is_valid = F.col("ts").isNotNull()
    rows = parsed.select(
        F.when(is_valid, "record").otherwise("misfit").alias("kind"),
        *(F.when(is_valid, F.col(name)).alias(name) for name in fields),
        *(F.when(~is_valid, F.col(name)).alias(name) for name in lines.columns),
        "line_digest",
    )
    written = write_partitioned(
        rows.distinct().drop("line_digest"), f"{output}/{LOG_RECORDS_DIR}", by="kind"
    )
    return written.filter(F.col("kind") == "record").select(*fields)


def _log_rejection_counts(counts: DataFrame) -> None:
    for reason, line_count in sorted(counts.collect()):
        logger.info("Rejected %d lines: %s", line_count, reason)

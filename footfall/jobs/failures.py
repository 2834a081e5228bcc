"""Jobs that export failed requests and failure reports for follow-up."""

from pyspark.sql import DataFrame

from footfall.jobs.report import FAILED_REQUESTS
from footfall.operators.failures import (
    FAILURE_REPORT_SCHEMA,
    failure_counts,
    merge_failure_reports,
)
from footfall.operators.requests import failed_requests
from footfall.primitives.frames import empty_frame
from footfall.sinks import request_json
from footfall.sinks.tables import SnapshotTable

FAILURE_REPORT_DIR = "failure-report"


def write_failed_requests(requests: DataFrame, output: str) -> DataFrame:
    """Write the failed requests as JSON Lines and return the written rows. Nothing is written if none failed."""
    failures = failed_requests(requests)
    location = f"{output}/{FAILED_REQUESTS}"
    if failures.isEmpty():
        return empty_frame(requests.sparkSession, request_json.WRITTEN_REQUEST_SCHEMA)
    request_json.write_json_lines(failures, location)
    return request_json.read_written_requests(requests.sparkSession, location)


def write_failure_report(
    requests: DataFrame, previous_report: DataFrame, output: str
) -> DataFrame:
    """Merge the failure counts of new ``requests`` into a previous report, then write and return the result.

    ``previous_report`` may be the result of this job's last run, since the new snapshot is written alongside it.
    """
    table = SnapshotTable(
        requests.sparkSession, f"{output}/{FAILURE_REPORT_DIR}", FAILURE_REPORT_SCHEMA
    )
    table.replace(merge_failure_reports(previous_report, failure_counts(requests)))
    return table.read()

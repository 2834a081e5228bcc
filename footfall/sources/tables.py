"""Parquet input tables, stored at ``<data_dir>/<name>.parquet``. All timestamps are timezone-naive UTC."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "access_logs": "file_path string, file_modification_time timestamp_ntz, line_number bigint, line string",
    "request_history": "request_type string, asset string, ts timestamp_ntz, status_code int",
    "asset_listing": "asset string, size_bytes bigint, last_modified timestamp_ntz, etag string",
    "history_files": "file_path string, content string",
    "failure_reports": "asset string, failure_code int, failure_count int",
    "usage_reports": "report_id string, asset_counts array<struct<asset string, request_count int>>",
    "source_files": "repo_owner string, repository string, filepath string, content string",
    "template_files": "repo_owner string, repository string, filepath string, content string",
    "log_notifications": "file_path string, event_name string, event_time timestamp_ntz",
    "deployments": "deployment string, asset_filter string, inventory_filter string",
}


def table_location(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_location(data_dir, name))

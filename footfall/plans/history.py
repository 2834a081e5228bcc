"""Queries that import, export and validate the request history."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import history
from footfall.plans.inputs import INPUT_CTES_SQL
from footfall.sinks.request_json import read_written_requests
from footfall.sources.tables import read_table
from footfall.workspace import new_scratch_path


def request_history_import(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Import and return the valid requests from JSON history files, quarantining malformed files and elements."""
    files_df = read_table(spark, data_dir, "history_files")
    return history.import_history(
        files_df, output or new_scratch_path(spark, "import")
    ).read()


REQUEST_HISTORY_IMPORT_SQL = r"""
WITH elements AS (
  SELECT unnest(json_extract(document, '$[*]')) AS e
  FROM (SELECT try_cast(content AS JSON) AS document FROM history_files) WHERE json_type(document) = 'ARRAY')
SELECT DISTINCT e->>'requestType' AS request_type, e->>'asset' AS asset,
       try_cast(rtrim(e->>'timestamp', 'Z') AS TIMESTAMP) AS ts, try_cast(e->>'statusCode' AS INT) AS status_code
FROM elements
WHERE json_type(e->'requestType') = 'VARCHAR' AND json_type(e->'asset') = 'VARCHAR'
  AND regexp_full_match(e->>'timestamp', '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?Z')
  AND regexp_full_match((e->'statusCode')::VARCHAR, '-?\d+|"\d+"') AND ts IS NOT NULL AND status_code IS NOT NULL
"""


def request_history_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the request history as JSON array files and return the written records."""
    history_df = read_table(spark, data_dir, "request_history")
    export_path = history.export_history(
        history_df, output or new_scratch_path(spark, "export")
    )
    return read_written_requests(spark, export_path, arrays=True)


REQUEST_HISTORY_EXPORT_SQL = f"""{INPUT_CTES_SQL}
SELECT request_type, asset, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_text, status_code FROM stored_requests
"""


def history_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cleaned history, quarantine incomplete and duplicate rows, and return row counts per verdict."""
    history_df = read_table(spark, data_dir, "request_history")
    return history.validate_history(
        history_df, output or new_scratch_path(spark, "validation")
    )


HISTORY_VALIDATION_SQL = """
SELECT verdict, count(*) AS row_count
FROM (SELECT CASE WHEN request_type IS NULL THEN 'missing_request_type' WHEN asset IS NULL THEN 'missing_asset'
                  WHEN ts IS NULL THEN 'missing_ts' WHEN status_code IS NULL THEN 'missing_status_code'
                  WHEN row_number() OVER (PARTITION BY request_type, asset, ts, status_code) > 1 THEN 'duplicate'
                  ELSE 'valid' END AS verdict
      FROM request_history)
GROUP BY verdict
"""

"""Queries about failed requests."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.failures import write_failed_requests, write_failure_report
from footfall.operators import failures
from footfall.operators.records import records
from footfall.operators.requests import distinct_requests
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import read_table
from footfall.workspace import new_scratch_path


def failed_requests(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write all failed requests from the logs and history as JSON Lines and return the written records."""
    requests_df = Inputs(spark, data_dir, settings).all_requests()
    return write_failed_requests(
        requests_df, output or new_scratch_path(spark, "failures")
    )


FAILED_REQUESTS_SQL = f"""{INPUT_CTES_SQL}
SELECT request_type, asset, strftime(ts, '%Y-%m-%dT%H:%M:%S.%gZ') AS timestamp_text, status_code
FROM all_requests WHERE status_code >= 400
"""


def failure_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed requests in the history by asset and status code."""
    return failures.failure_counts(Inputs(spark, data_dir).stored_requests())


FAILURE_COUNTS_SQL = f"""{INPUT_CTES_SQL}
SELECT asset, status_code AS failure_code, count(*) AS failure_count FROM stored_failures GROUP BY ALL
"""


def failure_report_merge(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Add the failure counts from the logs to the report from previous runs, then write and return the totals."""
    inputs = Inputs(spark, data_dir, settings)
    output = output or new_scratch_path(spark, "failure-report")
    return write_failure_report(
        distinct_requests(inputs.accepted()), inputs.table("failure_reports"), output
    )


FAILURE_REPORT_MERGE_SQL = f"""{INPUT_CTES_SQL}
SELECT asset, failure_code, sum(failure_count)::BIGINT AS failure_count
FROM (FROM failure_reports UNION ALL SELECT asset, status_code, 1 FROM logged_requests WHERE status_code >= 400)
GROUP BY ALL
"""


def failure_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of three or more consecutive failures per asset, with the recovery time of each."""
    return failures.failure_episodes(Inputs(spark, data_dir).stored_requests())


FAILURE_EPISODES_SQL = f"""{INPUT_CTES_SQL},
moments AS (SELECT asset, ts, count(*) AS requests, min(status_code) < 400 AS good FROM stored_requests GROUP BY ALL),
runs AS (
  SELECT *, sum(good::INT) OVER timeline AS run, lag(ts) OVER timeline AS previous, lead(ts) OVER timeline AS next
  FROM moments WINDOW timeline AS (PARTITION BY asset ORDER BY ts))
SELECT asset, min(ts) AS started_at, max(ts) AS last_failure, sum(requests)::BIGINT AS failure_count,
       last(next ORDER BY ts) AS recovered_at, first(previous ORDER BY ts) IS NOT NULL AS worked_before
FROM runs WHERE NOT good GROUP BY asset, run HAVING sum(requests) >= 3
"""


def failure_causes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify each failing path against the inventory as an exact match, wrong case, wrong folder or unknown."""
    inputs = Inputs(spark, data_dir, settings)
    return failures.failure_causes(
        inputs.stored_requests(), inputs.inventory(), settings.asset_filter
    )


FAILURE_CAUSES_SQL = f"""{INPUT_CTES_SQL},
spellings AS (
  SELECT text, regexp_extract(text, '[^/]*$') AS file_name,
         translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
  FROM (SELECT path AS text FROM stored_failures UNION SELECT asset FROM inventory)),
listed AS (FROM spellings WHERE text IN (SELECT asset FROM inventory)),
matches AS (
  SELECT path, failure_count, (SELECT min(text) FROM listed l WHERE l.text = path) AS same,
         (SELECT min(text) FROM listed l WHERE l.folded = s.folded) AS other_case,
         (SELECT min(text) FROM listed l WHERE l.file_name = s.file_name AND l.file_name <> '') AS other_folder
  FROM (SELECT path, count(*) AS failure_count FROM stored_failures GROUP BY path) JOIN spellings s ON s.text = path)
SELECT path, failure_count,
       CASE WHEN same IS NOT NULL THEN 'listed' WHEN other_case IS NOT NULL THEN 'wrong_case'
            WHEN other_folder IS NOT NULL THEN 'wrong_folder' ELSE 'unknown' END AS cause,
       coalesce(same, other_case, other_folder) AS listed_asset
FROM matches
"""


def missing_asset_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fuzzy-match mistyped paths to the closest inventory asset to suggest redirect targets."""
    inputs = Inputs(spark, data_dir, settings)
    return failures.missing_asset_suggestions(
        inputs.stored_requests(), inputs.inventory(), settings.asset_filter
    )


# DuckDB computes edit distance over bytes, so first map each pair's characters to single-byte characters.
MISSING_ASSET_SUGGESTIONS_SQL = f"""{INPUT_CTES_SQL},
missing AS (
  SELECT path, count(*) AS failure_count FROM stored_failures
  WHERE status_code IN (403, 404) AND path NOT IN (SELECT asset FROM inventory) GROUP BY path),
pairs AS (
  SELECT *, array_to_string(list_distinct(string_split(path || asset, '')), '') AS letters,
         array_to_string([chr(code::INT) FOR code IN range(1, 128)], '') AS bytes
  FROM missing JOIN inventory ON split_part(path, '/', 1) = split_part(asset, '/', 1))
SELECT path, asset AS suggestion,
       levenshtein(translate(path, letters, bytes), translate(asset, letters, bytes))::INT AS edit_distance,
       failure_count
FROM pairs WHERE edit_distance <= 2 QUALIFY row_number() OVER (PARTITION BY path ORDER BY edit_distance, asset) = 1
"""


def failure_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the pages and stylesheets that link to missing (404) or forbidden (403) assets."""
    return failures.failure_referrers(Inputs(spark, data_dir).downloads())


FAILURE_REFERRERS_SQL = f"""{INPUT_CTES_SQL}
SELECT regexp_extract(referrer, '^[^?#]*') AS page, object_key, count(*) AS download_count,
       count(*) FILTER (status_code IN (403, 404)) AS failure_count,
       count(DISTINCT client_ip) FILTER (status_code IN (403, 404)) AS client_count,
       max(ts) FILTER (status_code IN (403, 404)) AS last_failure
FROM downloads WHERE referrer IS NOT NULL AND object_key IS NOT NULL GROUP BY ALL HAVING failure_count > 0
"""


def failures_after_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failed downloads after each deletion to check whether a cleanup broke anything."""
    return failures.failures_after_delete(
        records(read_table(spark, data_dir, "access_logs"))
    )


FAILURES_AFTER_DELETE_SQL = f"""{INPUT_CTES_SQL},
moments AS (SELECT object_key, ts, bool_or(deleted) AS deleted FROM changes WHERE object_key IS NOT NULL GROUP BY ALL),
blamed AS (
  SELECT m.object_key, m.ts AS changed_at, d.ts
  FROM (FROM downloads WHERE status_code IN (403, 404)) d
  ASOF JOIN moments m ON d.object_key = m.object_key AND d.ts >= m.ts)
SELECT m.object_key, m.ts AS deleted_at, count(b.ts) AS failure_count, min(b.ts) AS first_failure,
       (SELECT min(c.ts) FROM changes c WHERE c.object_key = m.object_key AND NOT c.deleted AND c.ts > m.ts)
         AS restored_at
FROM moments m LEFT JOIN blamed b ON b.object_key = m.object_key AND b.changed_at = m.ts
WHERE m.deleted GROUP BY m.object_key, m.ts
"""

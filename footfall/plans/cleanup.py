"""Queries for planning a cleanup of the asset bucket. None of them deletes an asset."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import cleanup
from footfall.operators.parsing import accepted_lines
from footfall.operators.requests import distinct_requests
from footfall.operators.usage import unused_assets
from footfall.plans.inputs import DECODED_PATH_SQL, INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings
from footfall.sinks.files import write_table
from footfall.workspace import new_scratch_path


def asset_last_use(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    report_date: date = date(2025, 5, 1),
) -> DataFrame:
    """Return each inventory asset's first and last use, and whether it is stale as of ``report_date``."""
    inputs = Inputs(spark, data_dir, settings)
    return cleanup.asset_last_use(inputs.all_uses(), inputs.inventory(), report_date)


ASSET_LAST_USE_SQL = f"""{INPUT_CTES_SQL}
SELECT i.asset, count(ts) AS use_count, count(DISTINCT ts::DATE) AS active_days, min(ts) AS first_use,
       max(ts) AS last_use, (DATE '2025-05-01' - max(ts)::DATE)::INT AS idle_days,
       CASE WHEN use_count = 0 THEN 'never' WHEN idle_days > 30 THEN 'stale' ELSE 'active' END AS usage_state
FROM inventory i LEFT JOIN all_uses u ON u.name = i.asset GROUP BY i.asset
"""


def normalized_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count usage by normalized path to find assets incorrectly reported as unused.

    Normalization strips query strings and environment prefixes and decodes percent-encoding.
    """
    inputs = Inputs(spark, data_dir, settings)
    return cleanup.normalized_usage(
        inputs.all_uses(), inputs.inventory(), settings.asset_filter
    )


NORMALIZED_USAGE_SQL = f"""{INPUT_CTES_SQL}
SELECT *, plain_count = 0 AND clean_count > 0 AS wrongly_unused
FROM (SELECT i.asset, (SELECT count(*) FROM all_uses WHERE name = i.asset) AS plain_count,
             (SELECT count(*) FROM cleaned_requests
              WHERE status_code < 400 AND clean_name = regexp_replace(i.asset, '^cidev/', '')) AS clean_count
      FROM inventory i)
"""


def deletion_candidates(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
    uploaded_before: date = date(2025, 1, 1),
) -> DataFrame:
    """Write old assets with no requests or source references to a review table and return it."""
    inputs = Inputs(spark, data_dir, settings)
    inventory_df = inputs.inventory("size_bytes", "last_modified")
    candidates_df = cleanup.deletion_candidates(
        inputs.all_requests(),
        inputs.script_tags(),
        inventory_df,
        settings.asset_filter,
        uploaded_before,
    )
    return write_table(
        candidates_df,
        f"{output or new_scratch_path(spark, 'review')}/deletion-candidates",
    )


DELETION_CANDIDATES_SQL = f"""{INPUT_CTES_SQL}
SELECT asset, size_bytes, last_modified FROM inventory
WHERE regexp_replace(asset, '^cidev/', '') NOT IN (
    SELECT clean_name FROM cleaned_requests UNION SELECT asset FROM script_tags WHERE asset IS NOT NULL)
  AND last_modified < TIMESTAMP '2025-01-01' AND NOT ends_with(asset, '/') AND EXISTS (FROM all_uses)
"""


_WITH_USE_COUNTS = f"""{INPUT_CTES_SQL},
counted AS (SELECT *, (SELECT count(*) FROM stored_uses WHERE name = i.asset) AS use_count FROM inventory i)
"""


def folder_usage_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up usage and unused storage along the folder hierarchy to find folders that can be deleted entirely."""
    inputs = Inputs(spark, data_dir, settings)
    return cleanup.folder_usage_rollup(
        inputs.stored_uses(), inputs.inventory("size_bytes")
    )


FOLDER_USAGE_ROLLUP_SQL = f"""{_WITH_USE_COUNTS}
SELECT folder, (len(string_split(folder, '/')) - 1)::INT AS depth, count(*) AS asset_count,
       sum(c.use_count)::BIGINT AS use_count, count(*) FILTER (c.use_count = 0) AS unused_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       coalesce(sum(size_bytes) FILTER (c.use_count = 0), 0)::BIGINT AS unused_bytes
FROM (SELECT *, left(asset, unnest(range(length(asset) + 1))) AS folder FROM counted) c
WHERE folder = '' OR ends_with(folder, '/') GROUP BY folder
"""


def asset_version_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group versioned scripts and stylesheets by family to show which superseded versions are still in use."""
    inputs = Inputs(spark, data_dir, settings)
    return cleanup.asset_version_usage(
        inputs.stored_uses(), inputs.inventory("last_modified")
    )


ASSET_VERSION_USAGE_SQL = rf"""{_WITH_USE_COUNTS},
versions AS (
  SELECT *, regexp_replace(asset, '-(?:[0-9a-f]{{8}}|\d+\.\d+\.\d+)(\.js|\.min\.js|\.css)$', '\1') AS family
  FROM counted WHERE family <> asset),
members AS (
  SELECT *, first_value(asset) OVER newest AS current_asset, first_value(last_modified) OVER newest AS replaced_at
  FROM versions WINDOW newest AS (PARTITION BY family ORDER BY last_modified DESC NULLS LAST, asset DESC)
  QUALIFY count(*) OVER (PARTITION BY family) > 1)
SELECT asset, family, current_asset, use_count,
       CASE WHEN asset <> current_asset AND replaced_at IS NOT NULL
            THEN (SELECT count(*) FROM stored_uses WHERE name = m.asset AND ts >= replaced_at) END
         AS uses_since_replaced
FROM members m
"""


def duplicate_assets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find inventory assets with identical content and select the most used copy of each to keep."""
    inputs = Inputs(spark, data_dir, settings)
    return cleanup.duplicate_assets(
        inputs.stored_uses(), inputs.inventory("size_bytes", "etag")
    )


DUPLICATE_ASSETS_SQL = f"""{_WITH_USE_COUNTS}
SELECT asset, count(*) OVER (PARTITION BY etag, size_bytes) AS copy_count, use_count,
       first_value(asset) OVER (PARTITION BY etag, size_bytes ORDER BY use_count DESC, asset) AS keep_asset,
       if(asset = keep_asset, 0, size_bytes) AS freed_bytes
FROM counted WHERE etag IS NOT NULL AND size_bytes > 0 QUALIFY copy_count > 1
"""


def other_environment_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find assets reported as unused that the logs or history show in use under another environment's prefix."""
    inputs = Inputs(spark, data_dir, settings)
    filters = {
        value
        for (value,) in inputs.table("deployments")
        .select("asset_filter")
        .distinct()
        .collect()
    }
    prefixes = [
        value for value in filters - {settings.asset_filter} if value.endswith("/")
    ]
    accepted_df = accepted_lines(inputs.table("access_logs"), asset_filter="")
    requests_df = distinct_requests(accepted_df, inputs.table("request_history"))
    return cleanup.other_environment_usage(
        requests_df, unused_assets(inputs.all_uses(), inputs.inventory()), prefixes
    )


OTHER_ENVIRONMENT_USAGE_SQL = f"""{INPUT_CTES_SQL},
elsewhere AS (
  SELECT ts, (SELECT max(asset_filter) FROM deployments
              WHERE starts_with(asset, asset_filter) AND ends_with(asset_filter, '/') AND asset_filter <> 'cidev/')
           AS environment, asset
  FROM (FROM served_anywhere UNION FROM stored_requests WHERE status_code < 400))
SELECT * FROM (
  SELECT {DECODED_PATH_SQL} AS asset, environment, count(*) AS use_count, max(ts) AS last_use
  FROM (SELECT ts, environment, split_part(asset[length(environment) + 1:], '?', 1) AS path FROM elsewhere)
  WHERE environment IS NOT NULL GROUP BY 1, 2)
WHERE asset IN (SELECT asset FROM inventory EXCEPT SELECT name FROM all_uses) AND EXISTS (FROM all_uses)
"""


def robot_only_assets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find inventory assets whose only uses, across the logs and history, are downloads by self-identified bots."""
    inputs = Inputs(spark, data_dir, settings)
    return cleanup.robot_only_assets(
        inputs.downloads(),
        inputs.all_requests(),
        inputs.inventory(),
        settings.asset_filter,
    )


ROBOT_ONLY_ASSETS_SQL = f"""{INPUT_CTES_SQL},
declared AS (SELECT *, coalesce(user_agent ILIKE '%bot%', false) AS says_so FROM downloads),
marked AS (
  SELECT *, if(client_ip IS NULL, says_so, bool_or(says_so) OVER (PARTITION BY client_ip)) AS robot FROM declared),
unexplained AS (
  (SELECT name, ts, status_code FROM all_uses
   UNION SELECT clean_name, ts, status_code FROM cleaned_requests WHERE status_code < 400)
  EXCEPT SELECT asset, ts, status_code FROM downloads)
SELECT asset, count(*) AS download_count, max(ts) AS last_download FROM marked
WHERE status_code < 400 AND asset IN (SELECT asset FROM inventory EXCEPT SELECT name FROM unexplained)
GROUP BY asset HAVING bool_and(robot)
"""


def idle_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    step_days: int = 14,
    rules: int = 8,
) -> DataFrame:
    """Backtest the impact of deleting assets after 14, 28, ... idle days to help choose a staleness threshold."""
    inputs = Inputs(spark, data_dir, settings)
    idle_thresholds = [step_days * i for i in range(1, rules + 1)]
    return cleanup.idle_rule_backtest(
        inputs.all_uses(), inputs.inventory("last_modified"), idle_thresholds
    )


IDLE_RULE_BACKTEST_SQL = f"""{INPUT_CTES_SQL},
rules AS (SELECT unnest(range(14, 113, 14))::INT AS idle_days),
daily AS (
  SELECT name, ts::DATE AS day, count(*) AS uses FROM all_uses
  WHERE name IN (SELECT asset FROM inventory) GROUP BY ALL),
watched AS (SELECT asset, greatest(last_modified, (SELECT min(ts) FROM all_uses))::DATE AS since FROM inventory),
resets AS (
  SELECT name, day FROM daily
  UNION ALL FROM watched WHERE NOT EXISTS (FROM daily WHERE name = asset AND day <= since)),
deletions AS (
  SELECT name, idle_days, min(day) AS last_safe_day
  FROM rules, (SELECT *, lead(day) OVER (PARTITION BY name ORDER BY day) AS next_day FROM resets)
  WHERE day + idle_days < coalesce(next_day, (SELECT max(ts)::DATE + 1 FROM all_uses)) GROUP BY ALL)
SELECT idle_days, count(DISTINCT x.name) AS deleted_assets, count(DISTINCT d.name) AS missed_assets,
       missed_assets / nullif(deleted_assets, 0) AS missed_share, coalesce(sum(uses), 0)::BIGINT AS broken_uses
FROM rules LEFT JOIN deletions x USING (idle_days) LEFT JOIN daily d ON d.name = x.name AND d.day > x.last_safe_day
GROUP BY idle_days
"""

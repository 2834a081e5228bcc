"""Core usage reports: which inventory assets are used, and how often."""

from dataclasses import asdict

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.deployments import write_deployment_totals
from footfall.jobs.report import USAGE_TOTAL, ReportJob
from footfall.operators import usage
from footfall.operators.inventory import build_inventory
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings
from footfall.sinks import usage_json
from footfall.sources.tables import read_table
from footfall.workspace import new_scratch_path

_MONTHLY_COUNTS = (
    "parsed_requests",
    "new_requests",
    "stored_requests",
    "failed_requests",
    "used_assets",
)


def asset_inventory(
    spark: SparkSession, data_dir: str, containing: str = ".js"
) -> DataFrame:
    """Return the distinct assets in the listing whose key contains the given substring (scripts by default)."""
    return build_inventory(read_table(spark, data_dir, "asset_listing"), containing)


ASSET_INVENTORY_SQL = (
    "SELECT DISTINCT asset FROM asset_listing WHERE contains(asset, '.js')"
)


def successful_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return requests from logs and history with a status below 400, including those for non-inventory assets."""
    return Inputs(spark, data_dir, settings).all_uses().drop("name")


SUCCESSFUL_REQUESTS_SQL = f"{INPUT_CTES_SQL} FROM all_requests WHERE status_code < 400"


def known_asset_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the successful requests for inventory assets."""
    inputs = Inputs(spark, data_dir, settings)
    return usage.known_asset_requests(inputs.all_uses(), inputs.inventory())


KNOWN_ASSET_REQUESTS_SQL = f"""{INPUT_CTES_SQL}
SELECT * RENAME (name AS listed_asset) FROM all_uses WHERE name IN (SELECT asset FROM inventory)
"""


def usage_total(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count successful requests per inventory asset across logs and history, with 0 for unused assets."""
    inputs = Inputs(spark, data_dir, settings)
    return usage.usage_total(inputs.all_uses(), inputs.inventory())


USAGE_TOTAL_SQL = f"""{INPUT_CTES_SQL}
SELECT i.asset, count(u.name) AS request_count FROM inventory i LEFT JOIN all_uses u ON u.name = i.asset
WHERE EXISTS (FROM all_uses) GROUP BY i.asset
"""


def daily_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count successful requests per inventory asset for each day with any usage, including zero counts."""
    inputs = Inputs(spark, data_dir, settings)
    return usage.daily_usage(inputs.all_uses(), inputs.inventory())


DAILY_USAGE_SQL = f"""{INPUT_CTES_SQL}
SELECT g.day, g.asset, count(u.name) AS request_count
FROM (SELECT asset, unnest((SELECT list(DISTINCT ts::DATE) FROM all_uses)) AS day FROM inventory) g
LEFT JOIN all_uses u ON u.name = g.asset AND u.ts::DATE = g.day GROUP BY ALL
"""


def unused_assets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return inventory assets with no successful request that matches their name exactly."""
    inputs = Inputs(spark, data_dir, settings)
    return usage.unused_assets(inputs.all_uses(), inputs.inventory())


UNUSED_ASSETS_SQL = f"SELECT asset FROM ({USAGE_TOTAL_SQL}) WHERE request_count = 0"


def orphan_requests(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count successful requests for each asset name that is missing from the inventory."""
    inputs = Inputs(spark, data_dir, settings)
    return usage.orphan_requests(inputs.all_uses(), inputs.inventory())


ORPHAN_REQUESTS_SQL = f"""{INPUT_CTES_SQL}
SELECT name AS asset, count(*) AS request_count FROM all_uses WHERE name NOT IN (SELECT asset FROM inventory)
GROUP BY name
"""


def usage_reports_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the daily usage reports of previous runs per asset and rank by descending request count."""
    return usage.rank_by_request_count(
        usage.sum_usage_reports(read_table(spark, data_dir, "usage_reports"))
    )


USAGE_REPORTS_TOTAL_SQL = """
SELECT *, row_number() OVER (ORDER BY request_count DESC, asset) AS entry_number
FROM (SELECT entry.asset, coalesce(sum(entry.request_count), 0)::BIGINT AS request_count
      FROM (SELECT unnest(asset_counts) AS entry FROM usage_reports) WHERE entry.asset IS NOT NULL GROUP BY ALL)
"""


def usage_total_document(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the history's usage totals to one JSON document, highest count first, and return its entries."""
    inputs = Inputs(spark, data_dir, settings)
    document_path = (
        f"{output or new_scratch_path(spark, 'document')}/{USAGE_TOTAL}.json"
    )
    totals = usage.usage_total(inputs.stored_uses(), inputs.inventory())
    usage_json.write_usage_document(usage.rank_by_request_count(totals), document_path)
    return usage_json.read_usage_document(spark, document_path)


USAGE_TOTAL_DOCUMENT_SQL = f"""{INPUT_CTES_SQL}
SELECT 'total' AS report_id, i.asset, count(u.name) AS request_count,
       row_number() OVER (ORDER BY count(u.name) DESC, i.asset) AS entry_number
FROM inventory i LEFT JOIN stored_uses u ON u.name = i.asset WHERE EXISTS (FROM stored_uses) GROUP BY i.asset
"""


def monthly_report_runs(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the report incrementally, once per month of delivered logs, and return the counts for each run."""
    inputs = Inputs(spark, data_dir, settings)
    job = ReportJob(
        spark, output or new_scratch_path(spark, "monthly-report"), settings
    )
    runs, prev_count = [], job.history.size()
    for month, counts in job.run_monthly(
        inputs.table("access_logs"), inputs.table("asset_listing")
    ):
        if counts.listed_assets:
            runs.append(
                {
                    **asdict(counts),
                    "run_month": month,
                    "new_requests": counts.stored_requests - prev_count,
                }
            )
            prev_count = counts.stored_requests
    schema = pa.schema(
        [("run_month", pa.date32()), *((name, pa.int64()) for name in _MONTHLY_COUNTS)]
    )
    return spark.createDataFrame(pa.Table.from_pylist(runs, schema))


MONTHLY_REPORT_RUNS_SQL = f"""{INPUT_CTES_SQL},
delivered AS (
  SELECT DISTINCT date_trunc('month', file_modification_time) AS month, request_type, asset, ts, status_code
  FROM accepted),
firsts AS (SELECT min(month) AS month, request_type, asset, ts, status_code FROM delivered GROUP BY ALL)
SELECT run_month,
  (SELECT count(*) FROM delivered WHERE month = run_month) AS parsed_requests,
  (SELECT count(*) FROM firsts WHERE month = run_month) AS new_requests,
  (SELECT count(*) FROM firsts WHERE month <= run_month) AS stored_requests,
  (SELECT count(*) FROM firsts WHERE month <= run_month AND status_code >= 400) AS failed_requests,
  (SELECT count(DISTINCT i.asset) FROM firsts f JOIN inventory i ON i.asset = regexp_replace(f.asset, '^cidev/', '')
   WHERE month <= run_month AND status_code < 400) AS used_assets
FROM (SELECT DISTINCT date_trunc('month', file_modification_time)::DATE AS run_month FROM access_logs)
WHERE EXISTS (FROM inventory)
"""


def deployment_reports(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the usage totals for all deployments, applying each deployment's own filters."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("access_logs", "asset_listing", "deployments")
    )
    return write_deployment_totals(
        *tables, output or new_scratch_path(spark, "deployments")
    )


DEPLOYMENT_REPORTS_SQL = f"""{INPUT_CTES_SQL},
uses AS (
  SELECT deployment, if(starts_with(asset, asset_filter), asset[length(asset_filter) + 1:], asset) AS name
  FROM served_anywhere JOIN deployments ON contains(asset, asset_filter))
SELECT d.deployment, i.asset, count(u.name) AS request_count
FROM deployments d JOIN inventory i ON contains(i.asset, d.inventory_filter)
LEFT JOIN uses u ON u.deployment = d.deployment AND u.name = i.asset
WHERE d.deployment IN (SELECT deployment FROM uses) GROUP BY ALL
"""

"""Queries for the distribution of stored usage over time and across assets."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import caching, trends
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings

_WITH_DAILY_USES = f"""{INPUT_CTES_SQL},
daily AS (
  SELECT name AS asset, ts::DATE AS day, count(*) AS use_count FROM stored_uses
  WHERE name IN (SELECT asset FROM inventory) GROUP BY name, day)
"""


def top_assets_per_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS, top: int = 10
) -> DataFrame:
    """Return the ``top`` most used inventory assets for each day."""
    inputs = Inputs(spark, data_dir, settings)
    return trends.top_assets_per_day(inputs.stored_uses(), inputs.inventory(), top)


TOP_ASSETS_PER_DAY_SQL = f"""{_WITH_DAILY_USES}
SELECT day, (row_number() OVER (PARTITION BY day ORDER BY use_count DESC, asset))::INT AS usage_rank, asset, use_count,
       use_count / sum(use_count) OVER (PARTITION BY day) AS day_share
FROM daily QUALIFY usage_rank <= 10
"""


def monthly_usage_change(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each inventory asset's month-over-month usage change and trend (started, stopped, up, down or same)."""
    inputs = Inputs(spark, data_dir, settings)
    return trends.monthly_usage_change(inputs.stored_uses(), inputs.inventory())


MONTHLY_USAGE_CHANGE_SQL = f"""{_WITH_DAILY_USES},
covered AS (SELECT DISTINCT date_trunc('month', ts)::DATE FROM stored_uses),
monthly AS (
  SELECT date_trunc('month', day)::DATE AS month_start, asset, sum(use_count)::BIGINT AS uses FROM daily GROUP BY ALL)
SELECT month_start, asset, coalesce(now.uses, 0) AS use_count, coalesce(earlier.uses, 0) AS previous_count,
       (use_count - previous_count) / nullif(previous_count, 0) AS change_ratio,
       CASE WHEN previous_count = 0 THEN 'started' WHEN use_count = 0 THEN 'stopped'
            WHEN use_count > previous_count THEN 'up' WHEN use_count < previous_count THEN 'down'
            ELSE 'same' END AS trend
FROM monthly now
FULL JOIN (SELECT * REPLACE ((month_start + INTERVAL 1 MONTH)::DATE AS month_start) FROM monthly) earlier
  USING (month_start, asset)
WHERE month_start IN (FROM covered) AND (month_start - INTERVAL 1 MONTH)::DATE IN (FROM covered)
"""


def rolling_weekly_usage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each inventory asset's daily usage with a rolling seven-day sum and a running total."""
    inputs = Inputs(spark, data_dir, settings)
    return trends.rolling_weekly_usage(inputs.stored_uses(), inputs.inventory())


ROLLING_WEEKLY_USAGE_SQL = f"""{_WITH_DAILY_USES}
SELECT *, (sum(use_count) OVER (timeline RANGE INTERVAL 6 DAYS PRECEDING))::BIGINT AS week_count,
       (sum(use_count) OVER timeline)::BIGINT AS running_total,
       (day - lag(day) OVER timeline)::INT AS days_since_previous
FROM daily WINDOW timeline AS (PARTITION BY asset ORDER BY day)
"""


def usage_concentration(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the used inventory assets and assign hot, warm and cold tiers by cumulative share of usage."""
    inputs = Inputs(spark, data_dir, settings)
    return trends.usage_concentration(inputs.stored_uses(), inputs.inventory())


USAGE_CONCENTRATION_SQL = f"""{_WITH_DAILY_USES},
ranked AS (
  SELECT *, row_number() OVER ranking AS usage_rank, sum(use_count) OVER ranking AS so_far,
         sum(use_count) OVER () AS total
  FROM (SELECT asset, sum(use_count)::BIGINT AS use_count FROM daily GROUP BY asset)
  WINDOW ranking AS (ORDER BY use_count DESC, asset))
SELECT asset, use_count, usage_rank, so_far / total AS cumulative_share,
       CASE WHEN so_far - use_count < 0.8 * total THEN 'hot' WHEN so_far - use_count < 0.95 * total THEN 'warm'
            ELSE 'cold' END AS tier
FROM ranked
"""


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored requests by month, file type and status class, with all cube subtotals."""
    return trends.traffic_breakdown(Inputs(spark, data_dir).stored_requests())


TRAFFIC_BREAKDOWN_SQL = rf"""{INPUT_CTES_SQL}
SELECT month_start, file_type, status_class, count(*) AS request_count, count(DISTINCT asset) AS asset_count
FROM (SELECT asset, date_trunc('month', ts)::DATE AS month_start,
             coalesce(nullif(lower(regexp_extract(split_part(asset, '?', 1), '\.([A-Za-z0-9]{{1,8}})$', 1)), ''),
                      '(none)') AS file_type,
             CASE WHEN status_code = 304 THEN 'not_modified' WHEN status_code < 400 THEN 'ok'
                  WHEN status_code < 500 THEN 'client_error' ELSE 'server_error' END AS status_class
      FROM stored_requests)
GROUP BY CUBE (month_start, file_type, status_class) HAVING count(*) > 0
"""


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each asset's peak request count over a sliding 60-second window, for cache and rate-limit planning."""
    return trends.peak_request_rate(Inputs(spark, data_dir).stored_requests())


PEAK_REQUEST_RATE_SQL = f"""{INPUT_CTES_SQL}
SELECT asset, max(in_span) AS peak_requests, first(ts ORDER BY in_span DESC, ts) AS peak_start,
       count(*) AS request_count
FROM (SELECT *, count(*) OVER (PARTITION BY asset ORDER BY epoch_us(ts)
                               RANGE BETWEEN CURRENT ROW AND 59999999 FOLLOWING) AS in_span FROM stored_requests)
GROUP BY asset
"""


def usage_spikes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect days when a site's usage is far above its median, measured in median absolute deviations."""
    return trends.usage_spikes(Inputs(spark, data_dir, settings).stored_uses())


USAGE_SPIKES_SQL = f"""{INPUT_CTES_SQL},
daily AS (SELECT split_part(name, '/', 1) AS site, ts::DATE AS day, count(*) AS use_count FROM stored_uses GROUP BY ALL)
SELECT * FROM daily
JOIN (SELECT site, median(use_count) AS median_count, mad(use_count::DOUBLE) AS median_deviation
      FROM daily GROUP BY site HAVING count(*) >= 14) USING (site)
WHERE use_count - median_count > 6 * greatest(median_deviation, 1)
"""


def cache_size_replay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Replay successful requests from logs and history to count daily hits for LRU caches of 1, 2, 4, ... assets."""
    return caching.simulate_cache_hits(Inputs(spark, data_dir, settings).all_uses())


CACHE_SIZE_REPLAY_SQL = f"""{INPUT_CTES_SQL},
placed AS MATERIALIZED (
  SELECT *, coalesce(lag(place) OVER (PARTITION BY asset ORDER BY place), 0) AS previous
  FROM (SELECT ts::DATE AS day, asset, row_number() OVER (ORDER BY ts, asset) AS place FROM all_uses)),
repeats AS (
  SELECT a.place, count(*) AS repeated FROM placed a JOIN placed b ON b.place < a.place AND b.previous > a.previous
  WHERE a.previous > 0 GROUP BY ALL),
capacities AS (
  SELECT 1::BIGINT << range AS capacity FROM range(62) WHERE capacity < 2 * (SELECT count(DISTINCT asset) FROM placed))
SELECT capacity, day, count(*) AS use_count,
       count(*) FILTER (previous > 0 AND place - previous - 1 - coalesce(repeated, 0) < capacity) AS hit_count
FROM placed LEFT JOIN repeats USING (place), capacities GROUP BY ALL
"""

"""Queries for client traffic patterns."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import traffic
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs

_WITH_BASKETS = f"""{INPUT_CTES_SQL},
members AS (
  SELECT DISTINCT dense_rank() OVER (ORDER BY client_ip, date_trunc('minute', ts)) AS basket, object_key AS item
  FROM downloads WHERE status_code < 400 AND client_ip IS NOT NULL AND object_key IS NOT NULL)
"""


def transfer_by_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bytes served, bytes saved by client caching and mean response time per asset."""
    return traffic.transfer_by_asset(Inputs(spark, data_dir).downloads())


TRANSFER_BY_ASSET_SQL = f"""{INPUT_CTES_SQL}
SELECT object_key, count(*) AS download_count, coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
       count(*) FILTER (status_code = 304) AS not_modified_count,
       coalesce(sum(object_size) FILTER (status_code = 304), 0)::BIGINT AS bytes_saved, avg(total_ms) AS mean_total_ms
FROM downloads WHERE status_code < 400 AND object_key IS NOT NULL GROUP BY object_key
"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's downloads, starting a new session after more than 30 minutes of inactivity."""
    return traffic.client_sessions(Inputs(spark, data_dir).downloads())


CLIENT_SESSIONS_SQL = f"""{INPUT_CTES_SQL},
openings AS (
  SELECT *, coalesce(ts > lag(ts) OVER (PARTITION BY client_ip ORDER BY ts) + INTERVAL 30 MINUTES, true) AS opens
  FROM downloads WHERE client_ip IS NOT NULL)
SELECT client_ip, min(ts) AS session_start, max(ts) AS session_end, count(*) AS download_count,
       count(DISTINCT object_key) AS asset_count, count(*) FILTER (status_code >= 400) AS failure_count
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY client_ip ORDER BY ts) AS visit FROM openings)
GROUP BY client_ip, visit
"""


def co_requested_assets(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find asset pairs that clients load within the same minute, as candidates for bundling or preloading."""
    return traffic.co_requested_assets(Inputs(spark, data_dir).downloads(), min_baskets)


CO_REQUESTED_ASSETS_SQL = f"""{_WITH_BASKETS},
counted AS (SELECT *, count(*) OVER (PARTITION BY item) AS support FROM members)
SELECT a.item AS asset_a, b.item AS asset_b, count(*) AS basket_count,
       count(*) * (SELECT max(basket) FROM members) / (a.support * b.support) AS lift
FROM counted a JOIN counted b ON a.basket = b.basket AND a.item < b.item
GROUP BY a.item, b.item, a.support, b.support HAVING count(*) >= 3
"""


def frequent_asset_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or more assets loaded together, as candidates for a single bundle."""
    return traffic.frequent_asset_bundles(Inputs(spark, data_dir).downloads())


FREQUENT_ASSET_BUNDLES_SQL = f"""{_WITH_BASKETS},
items AS (
  SELECT item, list(basket) AS baskets, (SELECT greatest(5, max(basket) / 200) FROM members) AS needed
  FROM members GROUP BY item)
FROM (WITH RECURSIVE sets(assets, baskets) AS (
        SELECT [item], baskets FROM items WHERE len(baskets) >= needed
        UNION ALL
        SELECT list_append(assets, item), list_intersect(s.baskets, i.baskets)
        FROM sets s JOIN (FROM items WHERE len(baskets) >= needed) i ON item > assets[-1]
        WHERE len(list_intersect(s.baskets, i.baskets)) >= needed)
      SELECT assets, len(baskets) AS basket_count FROM sets WHERE len(assets) > 1)
"""

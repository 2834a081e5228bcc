"""Queries that resolve transitive dependencies through template includes and asset loads."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import dependencies
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings

_WITH_LOADS = f"""{INPUT_CTES_SQL},
loads AS (
  SELECT DISTINCT regexp_extract(referrer, '^[^?#]*') AS loader, object_key FROM downloads
  WHERE status_code < 400 AND object_key IS NOT NULL AND referrer IS NOT NULL)
"""


def template_script_closure(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the scripts each template loads, directly or transitively through templates it includes or extends."""
    inputs = Inputs(spark, data_dir, settings)
    return dependencies.template_script_closure(
        inputs.source_files(), inputs.asset_references()
    )


TEMPLATE_SCRIPT_CLOSURE_SQL = rf"""{INPUT_CTES_SQL},
links AS (
  SELECT DISTINCT repository, filepath,
         unnest(regexp_extract_all(content, '\{{% (?:include|extends) "([^"]*)" %\}}', 1)) AS linked
  FROM files)
FROM (WITH RECURSIVE reached(repository, filepath, name, depth) AS (
        SELECT repository, filepath, name, 0 FROM script_lines
        UNION
        SELECT l.repository, l.filepath, name, depth + 1
        FROM reached r JOIN links l ON l.repository = r.repository AND l.linked = r.filepath
        WHERE depth < (SELECT count(DISTINCT linked) FROM links))
      SELECT repository, filepath, name, min(depth) AS depth FROM reached GROUP BY ALL)
"""


def asset_dependent_pages(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the pages that depend on each asset, directly or transitively, and would break if it were deleted."""
    return dependencies.asset_dependent_pages(
        Inputs(spark, data_dir).downloads(), settings.asset_host
    )


ASSET_DEPENDENT_PAGES_SQL = f"""{_WITH_LOADS}
FROM (WITH RECURSIVE reached(page, object_key, depth) AS (
        SELECT loader, object_key, 1 FROM loads WHERE NOT starts_with(loader, 'https://static.example.test/')
        UNION
        SELECT page, l.object_key, depth + 1
        FROM reached r JOIN loads l ON l.loader = 'https://static.example.test/' || r.object_key
        WHERE depth < (SELECT count(DISTINCT loader) FROM loads))
      SELECT object_key, count(DISTINCT page) FILTER (depth = 1) AS direct_pages,
             count(DISTINCT page) AS total_pages, min(depth) AS min_depth
      FROM reached GROUP BY object_key)
"""


def script_keep_set(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the inventory scripts that are reachable from the source code, directly or through other scripts."""
    inputs = Inputs(spark, data_dir, settings)
    return dependencies.script_keep_set(
        inputs.script_tags(),
        inputs.downloads(),
        inputs.inventory(),
        settings.asset_filter,
        settings.asset_host,
    )


SCRIPT_KEEP_SET_SQL = f"""{_WITH_LOADS}
FROM (WITH RECURSIVE reached(asset, depth) AS (
        SELECT asset, 0 FROM script_tags WHERE asset IS NOT NULL
        UNION
        SELECT object_key[7:], depth + 1
        FROM reached JOIN loads ON loader = 'https://static.example.test/cidev/' || asset
        WHERE starts_with(object_key, 'cidev/') AND depth < (SELECT count(DISTINCT loader) FROM loads))
      SELECT asset, count(depth) > 0 AS needed, min(depth) AS depth
      FROM inventory LEFT JOIN reached USING (asset) WHERE ends_with(asset, '.js') GROUP BY asset)
"""


def repository_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find connected components of repositories linked by shared scripts, which must be migrated together."""
    return dependencies.repository_groups(
        Inputs(spark, data_dir, settings).asset_references()
    )


REPOSITORY_GROUPS_SQL = f"""{INPUT_CTES_SQL},
sharing AS (
  FROM (SELECT DISTINCT repository, name FROM script_lines) QUALIFY count(*) OVER (PARTITION BY name) BETWEEN 2 AND 5)
FROM (WITH RECURSIVE connected(repository, other) AS (
        SELECT repository, repository FROM script_lines
        UNION
        SELECT c.repository, b.repository
        FROM connected c JOIN sharing a ON a.repository = c.other JOIN sharing b ON b.name = a.name)
      SELECT repository, min(other) AS group_name, count(DISTINCT other) AS group_size FROM connected GROUP BY ALL)
"""

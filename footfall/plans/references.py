"""Queries for script references in source files."""

from pyspark.sql import DataFrame, SparkSession

from footfall.jobs.source_scan import scan_sources
from footfall.operators import references
from footfall.operators.page_expansion import resolve_page_scripts
from footfall.operators.resolution import resolve_script_urls
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from footfall.settings import DEFAULTS, Settings
from footfall.sources.tables import read_table
from footfall.workspace import new_scratch_path


def source_file_match(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """The organisation's source files that mention any of the search strings, and which they mention."""
    return references.source_file_match(
        Inputs(spark, data_dir, settings).source_files(), settings.search_strings
    )


SOURCE_FILE_MATCH_SQL = f"""{INPUT_CTES_SQL}
SELECT repository, filepath,
       [text FOR text IN ['CDN_URL', 'cdnUrlJs', 'CDN_URL_JS', 'CDN_HOST'] IF contains(content, text)]
         AS matched_strings
FROM matching_files
"""


def asset_references(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write and return the source lines that reference a script, with the script's file name."""
    files = read_table(spark, data_dir, "source_files")
    output = output or new_scratch_path(spark, "source-scan")
    return scan_sources(
        files, output, settings.repository_owner, settings.search_strings
    )


ASSET_REFERENCES_SQL = f"""{INPUT_CTES_SQL}
SELECT * REPLACE (line.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;').replace('"', '&quot;')
                      .replace('''', '&#039;') AS line)
FROM script_lines
"""


def script_tag_scan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return every script tag in the matching files with its asset, including tags a line-based scan misses."""
    return Inputs(spark, data_dir, settings).script_tags()


SCRIPT_TAG_SCAN_SQL = f"{INPUT_CTES_SQL} FROM script_tags"


def broken_references(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return script tags whose asset is missing from the inventory, with its failure count and latest failure."""
    inputs = Inputs(spark, data_dir, settings)
    return references.broken_references(
        inputs.script_tags(),
        inputs.inventory(),
        inputs.stored_requests(),
        settings.asset_filter,
    )


BROKEN_REFERENCES_SQL = f"""{INPUT_CTES_SQL}
SELECT repository, filepath, occurrence, linenumber, t.asset, count(ts) AS failure_count, max(ts) AS last_failure
FROM script_tags t LEFT JOIN stored_failures f ON f.path = t.asset
WHERE t.asset IS NOT NULL AND t.asset NOT IN (SELECT asset FROM inventory) GROUP BY ALL
"""


def script_impact(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count references, inventory matches and stored requests for each referenced script name."""
    inputs = Inputs(spark, data_dir, settings)
    return references.script_impact(
        inputs.asset_references(), inputs.inventory(), inputs.stored_requests()
    )


SCRIPT_IMPACT_SQL = f"""{INPUT_CTES_SQL},
traffic AS (SELECT regexp_extract(split_part(asset, '?', 1), '[^/]*$') AS file_name, status_code FROM stored_requests)
SELECT name, count(*) AS reference_count, count(DISTINCT (repository, filepath)) AS file_count,
       count(DISTINCT repository) AS repository_count,
       (SELECT count(*) FROM inventory WHERE regexp_extract(asset, '[^/]*$') = name) AS listed_assets,
       (SELECT count(*) FROM traffic WHERE file_name = name AND status_code < 400) AS use_count,
       (SELECT count(*) FROM traffic WHERE file_name = name AND status_code >= 400) AS failure_count
FROM script_lines GROUP BY name
"""


def dynamic_reference_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve each page's rendered script URLs from templates and settings, and check them against the inventory."""
    inputs = Inputs(spark, data_dir, settings)
    return resolve_page_scripts(
        _load_current_files(inputs), inputs.inventory(), settings.asset_host
    )


def template_reference_resolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resolve script URLs per source line, for template engines with file-scoped variables.

    Each missing asset is reported with its closest match in the inventory.
    """
    inputs = Inputs(spark, data_dir, settings)
    return resolve_script_urls(
        _load_current_files(inputs), inputs.inventory(), settings
    )


def _load_current_files(inputs: Inputs) -> DataFrame:
    template_files = references.filter_by_owner(
        inputs.table("template_files"), inputs.settings.repository_owner
    )
    return references.upsert_files(inputs.source_files(), template_files)

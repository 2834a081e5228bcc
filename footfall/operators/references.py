"""Find script references in source files.

Files that were fetched twice are deduplicated after the scan, on the few small rows extracted from them, so file
content is never shuffled.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import markup
from footfall.functions.paths import file_name
from footfall.functions.statuses import failed, is_success
from footfall.functions.text import before
from footfall.operators.failures import failures_by_path
from footfall.primitives.joins import lookup_join

FILE_COLUMNS = ("repository", "filepath")


def filter_by_owner(source_files: DataFrame, owner: str) -> DataFrame:
    """Return ``repository``, ``filepath`` and ``content`` for the files in ``owner``'s repositories."""
    return source_files.filter(F.col("repo_owner") == owner).select(
        *FILE_COLUMNS, "content"
    )


def upsert_files(files: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``files``, keyed by repository and file path."""
    return files.join(updates, list(FILE_COLUMNS), "left_anti").unionByName(updates)


def filter_files_containing(
    files: DataFrame, search_strings: Sequence[str]
) -> DataFrame:
    """Return the files that contain any of the search strings."""
    if isinstance(search_strings, str) or not search_strings:
        raise ValueError("Give a list of at least one search string.")
    return files.filter(
        reduce(or_, (F.col("content").contains(text) for text in search_strings))
    )


def source_file_match(files: DataFrame, search_strings: Sequence[str]) -> DataFrame:
    """Return each matching file with its ``matched_strings``, in the order of ``search_strings``."""
    match_exprs = (
        F.when(F.col("content").contains(text), text)
        for text in dict.fromkeys(search_strings)
    )
    matched_files = filter_files_containing(files, search_strings)
    return matched_files.select(
        *FILE_COLUMNS, F.array_compact(F.array(*match_exprs)).alias("matched_strings")
    ).distinct()


def asset_references(
    files: DataFrame, search_strings: Sequence[str], all_matches: bool = False
) -> DataFrame:
    """Return the HTML-escaped lines with a script tag in the matching files, along with the script's file ``name``.

    Only the first script on each line is extracted by default. Set ``all_matches`` to get one row per name.
    """
    lines = filter_files_containing(files, search_strings).select(
        *FILE_COLUMNS, F.posexplode(F.split("content", "\n")).alias("index", "line")
    )
    script_names = F.regexp_extract_all("line", F.lit(markup.SCRIPT_NAME_PATTERN))
    return (
        lines.withColumn(
            "name",
            F.explode(script_names if all_matches else F.slice(script_names, 1, 1)),
        )
        .select(
            *FILE_COLUMNS,
            (F.col("index") + 1).alias("linenumber"),
            markup.html_escaped(markup.trimmed(F.col("line"))).alias("line"),
            "name",
        )
        .distinct()
    )


def extract_script_urls(files: DataFrame) -> DataFrame:
    """Extract ``occurrence``, ``linenumber`` and ``url`` for every script tag, even if tags share or span lines."""
    return files.select(
        *FILE_COLUMNS, F.inline(markup.script_tags(F.col("content")))
    ).distinct()


def script_tag_scan(files: DataFrame, search_strings: Sequence[str]) -> DataFrame:
    """Return every script tag in the matching files, with its ``asset`` key if it points to the asset host."""
    tags = extract_script_urls(filter_files_containing(files, search_strings))
    return tags.withColumn(
        "asset", markup.extract_asset_key(F.col("url"), search_strings)
    )


def broken_references(
    script_tags: DataFrame, inventory: DataFrame, requests: DataFrame, environment: str
) -> DataFrame:
    """Return the script tags whose asset is missing from the inventory, with its failure count and last failure."""
    failures = failures_by_path(requests, environment).withColumnRenamed(
        "path", "asset"
    )
    broken_tags = lookup_join(
        script_tags.filter(F.col("asset").isNotNull()),
        inventory.select("asset"),
        "asset",
        "left_anti",
    )
    return lookup_join(broken_tags, failures, "asset", "left").select(
        *FILE_COLUMNS,
        "occurrence",
        "linenumber",
        "asset",
        F.zeroifnull("failure_count").alias("failure_count"),
        "last_failure",
    )


def script_impact(
    references: DataFrame, inventory: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate reference, inventory and request counts for each referenced file name."""
    reference_counts = (
        references.groupBy("name", "repository")
        .agg(F.count("*").alias("lines"), F.count_distinct("filepath").alias("files"))
        .groupBy("name")
        .agg(
            F.sum("lines").alias("reference_count"),
            F.sum("files").alias("file_count"),
            F.count("*").alias("repository_count"),
        )
    )
    inventory_counts = inventory.groupBy(file_name(F.col("asset")).alias("name")).agg(
        F.count("*").alias("listed_assets")
    )
    request_counts = requests.groupBy(
        file_name(before(F.col("asset"), "?")).alias("name")
    ).agg(
        F.count_if(is_success()).alias("use_count"),
        F.count_if(failed()).alias("failure_count"),
    )
    return (
        reference_counts.join(inventory_counts, "name", "left")
        .join(request_counts, "name", "left")
        .fillna(0)
    )

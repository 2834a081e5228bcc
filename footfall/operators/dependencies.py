"""Dependency graphs of template includes and asset loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.markup import TEMPLATE_LINK_PATTERN
from footfall.functions.paths import bare_address
from footfall.functions.statuses import is_success
from footfall.functions.text import remove_prefix
from footfall.operators.references import FILE_COLUMNS
from footfall.primitives.graphs import connected_components, shortest_depths
from footfall.primitives.joins import lookup_join
from footfall.primitives.reach import count_origins
from footfall.workspace import materialize


def template_links(files: DataFrame) -> DataFrame:
    """Return edges from each included or extended file (``source``) to the file that references it (``target``).

    Both columns are structs of ``repository`` and ``filepath``.
    """
    links = files.select(
        *FILE_COLUMNS,
        F.explode(F.regexp_extract_all("content", F.lit(TEMPLATE_LINK_PATTERN))).alias(
            "path"
        )
    )
    return links.select(
        F.struct("repository", F.col("path").alias("filepath")).alias("source"),
        F.struct(*FILE_COLUMNS).alias("target"),
    )


def template_script_closure(files: DataFrame, references: DataFrame) -> DataFrame:
    """Return each file's direct and transitive script references, with the minimum include depth of each.

    Script names are propagated along the edges, so cost scales with the result size, not the number of file pairs.
    """
    direct_references = references.select(F.struct(*FILE_COLUMNS).alias("node"), "name")
    return shortest_depths(direct_references, template_links(files)).select(
        "node.*", "name", "depth"
    )


def build_load_edges(downloads: DataFrame, asset_host: str) -> DataFrame:
    """Return distinct edges from a referrer to the object key it loads (``target``).

    The referrer is in ``source``, as an object key, if it is on ``asset_host``, and in ``page`` otherwise.
    """
    referrer = bare_address(F.col("referrer"))
    is_asset_referrer = referrer.startswith(asset_host)
    return (
        downloads.filter(is_success())
        .dropna(subset=["object_key", "referrer"])
        .select(
            F.when(~is_asset_referrer, referrer).alias("page"),
            F.when(is_asset_referrer, remove_prefix(referrer, asset_host)).alias(
                "source"
            ),
            F.col("object_key").alias("target"),
        )
        .distinct()
    )


def asset_dependent_pages(downloads: DataFrame, asset_host: str) -> DataFrame:
    """Count the pages that load each object key directly, and the total including transitive dependents."""
    load_edges = materialize(build_load_edges(downloads, asset_host))
    page_edges = load_edges.select(
        F.col("page").alias("origin"), F.col("target").alias("node")
    ).dropna()
    return count_origins(
        page_edges, load_edges.select("source", "target").dropna()
    ).select(
        F.col("node").alias("object_key"),
        F.col("direct").alias("direct_pages"),
        F.col("total").alias("total_pages"),
        (F.col("depth") + 1).alias("min_depth"),
    )


def script_keep_set(
    script_tags: DataFrame,
    downloads: DataFrame,
    inventory: DataFrame,
    environment: str,
    asset_host: str,
) -> DataFrame:
    """Flag each inventory script as ``needed`` if it is reachable from a script tag, directly or at any ``depth``."""
    source, target = F.col("source"), F.col("target")
    edges = (
        build_load_edges(downloads, asset_host)
        .filter(source.startswith(environment) & target.startswith(environment))
        .withColumns(
            {
                "source": remove_prefix(source, environment),
                "target": remove_prefix(target, environment),
            }
        )
    )
    roots = script_tags.select(F.col("asset").alias("node")).dropna()
    reachable = shortest_depths(roots, edges).withColumnRenamed("node", "asset")
    return (
        inventory.filter(F.col("asset").endswith(".js"))
        .join(reachable, "asset", "left")
        .select("asset", F.col("depth").isNotNull().alias("needed"), "depth")
    )


def repository_groups(
    references: DataFrame, max_repos_per_script: int = 5
) -> DataFrame:
    """Group repositories into connected components based on shared scripts.

    A script referenced by more than ``max_repos_per_script`` repositories is treated as a common library and ignored.
    Every other script links its repositories to the one that sorts first, which yields the same components as
    linking all pairs.
    """
    repo_scripts = materialize(references.select("repository", "name").distinct())
    shared_scripts = (
        repo_scripts.groupBy("name")
        .agg(F.count("*").alias("sharers"), F.min("repository").alias("target"))
        .filter(F.col("sharers").between(2, max_repos_per_script))
    )
    components = connected_components(
        lookup_join(repo_scripts, shared_scripts, "name").withColumnRenamed(
            "repository", "source"
        )
    )
    members = (
        repo_scripts.select("repository")
        .distinct()
        .join(components.withColumnRenamed("node", "repository"), "repository", "left")
        .select("repository", F.coalesce("root", "repository").alias("group_name"))
    )
    non_root_counts = components.groupBy(F.col("root").alias("group_name")).agg(
        F.count("*").alias("others")
    )
    return lookup_join(members, non_root_counts, "group_name", "left").select(
        "repository", "group_name", (F.zeroifnull("others") + 1).alias("group_size")
    )

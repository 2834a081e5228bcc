"""Resolve templated script URLs to the assets they load.

Placeholder values are looked up in this order of precedence:

1. the template variables in scope at the tag (see :mod:`footfall.operators.template_scopes`);
2. the last ``NAME=value`` in the ``.env`` file of the page's nearest ancestor folder (a ``config`` folder applies to
   its parent, so each site in a shared repository has its own settings);
3. the asset host, if the name matches one of its search strings case-insensitively; these variables are usually
   supplied at deploy time.

Values may themselves contain placeholders.
"""

from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions import placeholders
from footfall.functions.paths import (
    bare_address,
    enclosing_folders,
    folder,
    percent_decoded,
    remove_dot_segments,
)
from footfall.functions.text import ascii_lower, remove_prefix
from footfall.operators.inventory import with_closest_listed
from footfall.operators.references import FILE_COLUMNS
from footfall.operators.template_scopes import render_script_tags
from footfall.primitives.frames import with_pushdown_barrier
from footfall.primitives.joins import lookup_join
from footfall.settings import Settings
from footfall.workspace import materialize

_TEMPLATE_CODE = r"\{\{|\{%|\$\{|<%"
_SETTING = (
    r"""(?m)^[ \t]*+(?:export[ \t]++)?(\w++)[ \t]*+=[ \t]*+(["']?)(.*?)\2[ \t]*+$"""
)


def resolve_script_urls(
    files: DataFrame, inventory: DataFrame, settings: Settings
) -> DataFrame:
    """Return every script tag with its ``resolved_url``, its ``asset`` key on the asset host, and an ``outcome``.

    Each tag has one row per rendering ``page`` and resolved URL. For URLs on the asset host, the outcome is
    ``listed``, ``wrong_case``, ``wrong_folder`` or ``unknown``, with any match in ``listed_asset``. Other URLs are
    ``elsewhere``, or ``unresolved`` if template syntax remains because of an undefined variable, an expression or a
    circular definition.
    """
    tags = render_script_tags(files)
    page_settings = _page_settings(tags.select("repository", "page").distinct(), files)
    values = placeholders.merge_value_maps(
        F.col("assigned"), F.coalesce("configured", placeholders.empty_value_map())
    )
    tags_with_values = lookup_join(
        tags, page_settings, ["repository", "page"], "left"
    ).withColumn("values", values)
    url = _resolve_placeholders(
        placeholders.normalize_placeholders(F.col("url")), F.col("values")
    )
    substituted_tags = with_pushdown_barrier(
        with_pushdown_barrier(tags_with_values, "values").withColumn("address", url),
        "address",
    )
    resolved_url = _substitute_host(F.col("address"), settings).alias("resolved_url")
    resolved_tags = substituted_tags.select(
        *FILE_COLUMNS, "occurrence", "linenumber", "url", "page", resolved_url
    ).distinct()
    return _with_outcome(materialize(resolved_tags), inventory, settings)


def _get_asset_host(settings: Settings) -> str:
    url_parts = urlsplit(settings.asset_host)
    return f"{url_parts.netloc}{url_parts.path}".rstrip("/")


def _page_settings(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the effective ``.env`` settings for each page as the map column ``configured``."""
    setting_lines = F.posexplode(
        F.regexp_extract_all("content", F.lit(_SETTING), 0)
    ).alias("place", "text")
    scope_folder = F.regexp_replace(
        folder(F.col("filepath")), r"(?<![^/])config/\z", ""
    )
    value = placeholders.normalize_placeholders(F.regexp_extract("text", _SETTING, 3))
    folder_settings = (
        files.filter(F.col("filepath").endswith(".env"))
        .select(*FILE_COLUMNS, setting_lines)
        .groupBy(
            "repository",
            scope_folder.alias("folder"),
            F.regexp_extract("text", _SETTING, 1).alias("variable"),
        )
        .agg(F.max_by(value, F.struct("filepath", "place")).alias("value"))
    )
    ancestor_folders = pages.select(
        "*", F.posexplode(enclosing_folders(F.col("page"))).alias("depth", "folder")
    )
    return (
        lookup_join(ancestor_folders, folder_settings, ["repository", "folder"])
        .groupBy("repository", "page", "variable")
        .agg(F.max_by("value", "depth").alias("value"))
        .groupBy("repository", "page")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("variable", "value"))).alias(
                "configured"
            )
        )
    )


def _resolve_placeholders(url: Column, values: Column) -> Column:
    """Substitute placeholders to a fixed point. Stop if passes outnumber the variables seen, which implies a cycle."""

    def substitute_once(state: Column, pass_number: Column) -> Column:
        defined_names = F.filter(
            placeholders.extract_placeholder_names(state["text"]),
            lambda name: F.map_contains_key(values, name),
        )
        seen_names = F.array_union(state["met"], defined_names)
        is_done = (
            state["done"]
            | (F.size(defined_names) == 0)
            | (F.size(seen_names) < pass_number)
        )
        text = placeholders.substitute_placeholders(state["text"], values)
        next_state = F.struct(
            text.alias("text"), seen_names.alias("met"), F.lit(False).alias("done")
        )
        return F.when(is_done, state.withField("done", F.lit(True))).otherwise(
            next_state
        )

    initial_state = F.struct(url, F.array(), F.lit(False)).cast(
        "struct<text string, met array<string>, done boolean>"
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.size(values) + 1),
        initial_state,
        substitute_once,
        lambda state: state["text"],
    )


def _substitute_host(url: Column, settings: Settings) -> Column:
    host_aliases = [text.lower() for text in settings.search_strings]
    host_variables = F.filter(
        F.array_distinct(placeholders.extract_placeholder_names(url)),
        lambda name: ascii_lower(name).isin(host_aliases),
    )
    return placeholders.substitute_placeholders(
        url,
        F.map_from_arrays(
            host_variables,
            F.array_repeat(F.lit(_get_asset_host(settings)), F.size(host_variables)),
        ),
    )


def _with_outcome(
    tags: DataFrame, inventory: DataFrame, settings: Settings
) -> DataFrame:
    location = F.regexp_replace(
        bare_address(F.col("resolved_url")), r"(?i)\A(?:(?:https?:)?//)++", ""
    )
    is_unresolved = location.rlike(_TEMPLATE_CODE)
    host_prefix = f"{_get_asset_host(settings)}/"
    object_key = remove_dot_segments(remove_prefix(location, host_prefix))
    tags_with_path = with_pushdown_barrier(
        tags.withColumn(
            "path",
            F.when(~is_unresolved & location.startswith(host_prefix), object_key),
        ),
        "path",
    )
    normalized_tags = tags_with_path.withColumn(
        "path", percent_decoded(remove_prefix(F.col("path"), settings.asset_filter))
    )
    matches = with_closest_listed(
        normalized_tags.select("path").dropna().distinct(), inventory
    )
    return lookup_join(normalized_tags, matches, "path", "left").select(
        *tags.columns,
        F.col("path").alias("asset"),
        F.when(is_unresolved, "unresolved")
        .otherwise(F.coalesce("cause", F.lit("elsewhere")))
        .alias("outcome"),
        "listed_asset",
    )

"""Column expressions for parsing and normalizing request paths and object keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.text import ascii_lower, before, remove_prefix

NO_FILE_TYPE = "(none)"

_MALFORMED_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\ufffd"


def file_name(path: Column) -> Column:
    """Return the last path segment, or the whole path if it has no slash."""
    return F.substring_index(path, "/", -1)


def site(path: Column) -> Column:
    """Return the first path segment, or the whole path if it has no slash."""
    return before(path, "/")


def folder(path: Column) -> Column:
    """Return the parent directory, including the trailing slash; empty for the root."""
    return F.left(path, F.length(path) - F.length(file_name(path)))


def enclosing_folders(path: Column) -> Column:
    """Return all ancestor directories of ``path``, starting at the root ``''``, so the array index is the depth."""
    depths = F.sequence(F.lit(0), F.regexp_count(path, F.lit("/")))
    return F.transform(
        depths,
        lambda depth: F.when(depth == 0, "").otherwise(
            F.concat(
                F.call_function("substring_index", path, F.lit("/"), depth), F.lit("/")
            )
        ),
    )


def file_type(asset: Column) -> Column:
    """Return the lowercase file extension of a requested asset, or ``(none)``."""
    extension = F.regexp_extract(before(asset, "?"), r"\.([A-Za-z0-9]{1,8})\z", 1)
    return F.coalesce(F.nullif(ascii_lower(extension), F.lit("")), F.lit(NO_FILE_TYPE))


def extract_request_path(asset: Column, environment_prefix: str) -> Column:
    """Strip the query string and environment prefix from a requested asset."""
    return remove_prefix(before(asset, "?"), environment_prefix)


def bare_address(url: Column) -> Column:
    """Strip the query string and fragment from a URL."""
    return before(url, "?", "#")


def remove_dot_segments(path: Column) -> Column:
    """Resolve the ``.`` and ``..`` segments in ``path``, as a browser does before sending a request."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0)))
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", parent)
            .otherwise(F.array_append(acc, segment))
        )

    return F.array_join(
        F.aggregate(F.split(path, "/"), F.array().cast("array<string>"), apply_segment),
        "/",
    )


def percent_decoded(path: Column) -> Column:
    """Percent-decode ``path`` once as UTF-8, preserving plus signs.

    A path with a malformed escape or invalid UTF-8 is returned unchanged.
    """
    escaped = F.replace(path, F.lit("+"), F.lit("%2B"))
    # The decoder maps invalid bytes to U+FFFD, so mask legitimate U+FFFD characters first to detect them.
    masked = F.regexp_replace(escaped, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_decodable = (
        path.contains("%")
        & ~path.rlike(_MALFORMED_ESCAPE_PATTERN)
        & ~F.try_url_decode(masked).contains(_REPLACEMENT_CHARACTER)
    )
    return F.when(is_decodable, F.try_url_decode(escaped)).otherwise(path)


def clean_name(asset: Column, environment_prefix: str) -> Column:
    """Normalize a requested asset to its object key: strip the query string and environment prefix, then decode."""
    return percent_decoded(extract_request_path(asset, environment_prefix))

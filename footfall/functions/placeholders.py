"""Placeholder substitution for templates and settings, supporting ``{{ NAME }}``, ``${NAME}`` and ``<%= NAME %>``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ANY_PLACEHOLDER_PATTERN = (
    r"\{\{\s*+(\w++)\s*+\}\}|\$\{\s*+(\w++)\s*+\}|<%=?\s*+\$?(\w++)\s*+%>"
)
_NORMALIZED_PLACEHOLDER_PATTERN = r"\$\{(\w++)\}"


def normalize_placeholders(text: Column) -> Column:
    """Rewrite all placeholders in ``text`` to the ``${NAME}`` form that the other functions expect."""
    return F.regexp_replace(text, _ANY_PLACEHOLDER_PATTERN, r"\${$1$2$3}")


def extract_placeholder_names(text: Column) -> Column:
    """Extract the placeholder names in order of appearance."""
    return F.regexp_extract_all(text, F.lit(_NORMALIZED_PLACEHOLDER_PATTERN))


def substitute_placeholders(text: Column, values: Column) -> Column:
    """Substitute placeholders from the ``values`` map in a single pass, leaving unknown ones unchanged."""

    def append_value(prefix: Column, name: Column) -> Column:
        placeholder = F.concat(F.lit("${"), name, F.lit("}"))
        return F.concat_ws(
            "", prefix, F.coalesce(F.try_element_at(values, name), placeholder)
        )

    return F.array_join(
        F.zip_with(
            F.split(text, _NORMALIZED_PLACEHOLDER_PATTERN),
            extract_placeholder_names(text),
            append_value,
        ),
        "",
    )


def empty_value_map() -> Column:
    """Return an empty map of placeholder values."""
    return F.create_map().cast("map<string, string>")


def merge_value_maps(first: Column, second: Column) -> Column:
    """Merge two maps, preferring the value from ``first`` when both have one."""
    return F.map_zip_with(
        first, second, lambda _, preferred, fallback: F.coalesce(preferred, fallback)
    )

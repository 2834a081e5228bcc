"""Patterns and column expressions for parsing script tags and includes in templates."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.functions.paths import bare_address

# Whitespace as defined by JavaScript: U+0009 to U+000D, the byte order mark and the Unicode separators.
_WHITESPACE_PATTERN = r"[\t-\r\uFEFF\p{Z}]"

# Matches a script tag within one line and captures the file name after the last slash.
SCRIPT_NAME_PATTERN = (
    rf"""(?i)<script{_WHITESPACE_PATTERN}++[^>]*src=["'][^"']*/([^"']+\.js)["']"""
)

# Matches a script tag anywhere in a file and captures its full URL.
SCRIPT_TAG_PATTERN = r"""(?i)<script[^>]*?\ssrc=["']([^"']*)["']"""

# Matches an include or extends directive and captures the referenced template's path.
TEMPLATE_LINK_PATTERN = r'\{% (?:include|extends) "([^"]*)" %\}'

# Reserved HTML characters and their entities. The ampersand must come first to avoid double-escaping the others.
HTML_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;", "'": "&#039;"}


def trimmed(line: Column) -> Column:
    """Strip leading and trailing whitespace. The lookbehind avoids quadratic time on long inner whitespace runs."""
    return F.regexp_replace(
        line,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def html_escaped(text: Column) -> Column:
    """Escape the reserved HTML characters in ``text``."""
    for character, entity in HTML_ENTITIES.items():
        text = F.replace(text, F.lit(character), F.lit(entity))
    return text


def script_tags(content: Column) -> Column:
    """Extract all script tags from a file as an array of ``(occurrence, linenumber, url)``, in linear time.

    The file is tokenized into tags and newlines, so a tag's index minus the number of preceding tags
    is the number of preceding newlines.
    """
    newline = F.lit("\n")
    tokens = F.regexp_extract_all(content, F.lit(rf"{SCRIPT_TAG_PATTERN}|\n"), 0)

    def append_embedded_newlines(token: Column) -> Column:
        newlines = F.array_repeat(newline, F.regexp_count(token, newline))
        return F.when(token == newline, F.array(newline)).otherwise(
            F.concat(F.array(token), newlines)
        )

    indexed_tokens = F.transform(
        F.flatten(F.transform(tokens, append_embedded_newlines)),
        lambda token, index: F.struct(token.alias("text"), index.alias("index")),
    )
    return F.transform(
        F.filter(indexed_tokens, lambda token: token["text"] != newline),
        lambda tag, tag_index: F.struct(
            (tag_index + 1).alias("occurrence"),
            (tag["index"] - tag_index + 1).alias("linenumber"),
            F.regexp_extract(tag["text"], SCRIPT_TAG_PATTERN, 1).alias("url"),
        ),
    )


def extract_asset_key(url: Column, placeholders: Sequence[str]) -> Column:
    """Extract the object key after the first slash following the first host placeholder; null if there is none."""
    placeholder_pattern = "|".join(
        re.escape(placeholder) for placeholder in placeholders
    )
    keys = F.regexp_extract_all(
        url, F.lit(f"(?s)(?:{placeholder_pattern})[^/]*+/(.*)"), 1
    )
    return bare_address(F.get(keys, 0))

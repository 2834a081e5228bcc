"""Job that scans source repositories for lines that reference scripts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.references import asset_references, filter_by_owner
from footfall.sinks.files import write_document, write_table
from footfall.workspace import materialize

logger = logging.getLogger(__name__)

ASSET_REFERENCES_DIR = "asset-references"

# Column headers of the Markdown table.
_MARKDOWN_HEADERS = ("Repository", "File Path", "Line Number", "Line", "Asset Name")


def scan_sources(
    source_files: DataFrame,
    output: str,
    owner: str,
    search_strings: Sequence[str],
    *,
    all_matches: bool = False,
    markdown: bool = False,
) -> DataFrame:
    """Find the script references in the owner's files that contain any search string, store them and return them.

    A line gives its first script, or with ``all_matches`` each of them. Nothing is written if there are none. With
    ``markdown``, the references are also written as a table to read, ``asset-references.md``.

    Raises:
        ValueError: If there are no search strings.
    """
    references = materialize(
        asset_references(
            filter_by_owner(source_files, owner), search_strings, all_matches
        )
    )
    if references.isEmpty():
        logger.warning(
            "No file of %s references a script, so nothing is written", owner
        )
        return references
    if markdown:
        _write_markdown(references, f"{output}/{ASSET_REFERENCES_DIR}.md")
    return write_table(references, f"{output}/{ASSET_REFERENCES_DIR}")


def _write_markdown(references: DataFrame, location: str) -> None:
    cells = (
        F.replace(F.col(name).cast("string"), F.lit("|"), F.lit(r"\|"))
        for name in references.columns
    )
    row = F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))
    header = "".join(
        f"| {' | '.join(values)} |\n"
        for values in (_MARKDOWN_HEADERS, ["---"] * len(_MARKDOWN_HEADERS))
    )
    write_document(
        references.orderBy("repository", "filepath", "linenumber").select(row),
        location,
        header,
        tail="",
    )

"""The script addresses of each page as it is rendered, with one set of variables for the whole page.

Joins follow the links level by level, and give every piece of every file its position in each page that reaches it.
A sort by position then is the page's text, which is read once from left to right.
"""

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.markup import SCRIPT_TAG, TEMPLATE_LINK
from footfall.functions.paths import (
    bare_address,
    enclosing_folders,
    without_dot_segments,
)
from footfall.operators.references import FILE_COLUMNS
from footfall.primitives.frames import stack
from footfall.primitives.joins import lookup
from footfall.tasks import Batches, map_batches
from footfall.workspace import Store, materialize, scratch_tables

SETTINGS_FILE = "config/site.env"

_ASSIGNMENT = r'\{%\s*+set\s++(\w++)\s*+=\s*+"([^"]*+)"\s*+%\}'
_STATEMENT = f"{_ASSIGNMENT}|{TEMPLATE_LINK}"
_PLACEHOLDER = re.compile(
    r"\{\{\s*+(\w++)\s*+\}\}|\$\{\s*+(\w++)\s*+\}|<%=\s*+(\w++)\s*+%>", re.ASCII
)
_ADDRESS_COLUMNS = "repository string, filepath string, occurrence int, url string"
_ADDRESS_SCHEMA = pa.schema(
    {
        "repository": pa.string(),
        "filepath": pa.string(),
        "occurrence": pa.int32(),
        "url": pa.string(),
    }
)
_ROWS_AT_ONCE = 1024
_BEHIND_ALL_PIECES = 1 << 30


def page_scripts(files: DataFrame, inventory: DataFrame, asset_host: str) -> DataFrame:
    """For each script tag of each page, numbered by ``occurrence``: its filled ``url``, ``asset`` and ``outcome``.

    A page is a file that none links to. An included file stands in its place and an extended one at the end of the
    file that names it; one that is missing or already being expanded adds nothing. ``{% set N = "V" %}`` fills V in at
    once, and holds for the rest of the page. Other names are settings, from the ``config/site.env`` of the nearest
    folder above the page that defines them, and settings see only each other.

    The outcome is ``unresolved`` if the address needs an undefined or circular name, ``external`` if it is not on
    ``asset_host``, and else ``listed`` or ``missing``. The asset is not percent-decoded.
    """
    with scratch_tables(files.sparkSession) as store:
        files = store(
            files.select(*FILE_COLUMNS, "content").dropDuplicates(list(FILE_COLUMNS))
        )
        visits = _visits(files, store)
        pieces = stack(
            [
                _settings(visits.filter(F.size("position") == 0), files),
                _pieces(visits, files),
            ]
        )
        in_order = pieces.repartition("repository", "page").sortWithinPartitions(
            "repository", "page", "position"
        )
        addresses = materialize(
            map_batches(in_order.drop("position"), _read_pages, _ADDRESS_COLUMNS)
        )

    host = urlsplit(asset_host)
    on_host = (
        rf"(?s)\A(?:https?:)?//{re.escape(host.netloc + host.path.rstrip('/'))}/(.*)"
    )
    asset = without_dot_segments(
        bare_address(F.get(F.regexp_extract_all("url", F.lit(on_host)), 0))
    )
    listed = inventory.select("asset", F.lit("listed").alias("outcome"))
    otherwise = (
        F.when(F.isnull("url"), "unresolved")
        .when(F.isnull("asset"), "external")
        .otherwise("missing")
    )
    located = lookup(addresses.withColumn("asset", asset), listed, "asset", "left")
    return located.select(
        *addresses.columns, "asset", F.coalesce("outcome", otherwise).alias("outcome")
    )


def _statements() -> Column:
    return F.regexp_extract_all("content", F.lit(_STATEMENT), 0)


def _visits(files: DataFrame, store: Store) -> DataFrame:
    """Each time that a ``page`` expands a file, with its ``position``: the numbers of the links that lead there."""
    found = files.select(*FILE_COLUMNS, F.posexplode(_statements())).filter(
        F.col("col").rlike(rf"\A{TEMPLATE_LINK}")
    )
    place = F.col("pos") + F.when(
        F.col("col").startswith("{% extends"), _BEHIND_ALL_PIECES
    ).otherwise(0)
    target = F.regexp_extract("col", TEMPLATE_LINK, 1).alias("target")
    links = store(found.select(*FILE_COLUMNS, place.alias("place"), target))

    linked = links.select("repository", F.col("target").alias("filepath")).distinct()
    start = {
        "page": F.col("filepath"),
        "position": F.array().cast("array<int>"),
        "trail": F.array("filepath"),
    }
    levels = [
        store(
            files.select(*FILE_COLUMNS)
            .join(linked, list(FILE_COLUMNS), "left_anti")
            .withColumns(start)
        )
    ]
    step = {
        "filepath": F.col("target"),
        "position": F.array_append("position", F.col("place")),
        "trail": F.array_append("trail", F.col("target")),
    }
    while not levels[-1].isEmpty():
        further = (
            levels[-1]
            .join(links, list(FILE_COLUMNS))
            .filter(~F.array_contains("trail", F.col("target")))
        )
        levels.append(store(further.withColumns(step).drop("place", "target")))
    return stack(levels).drop("trail")


def _pieces(visits: DataFrame, files: DataFrame) -> DataFrame:
    """Each ``text`` between statements, with the ``statement`` after it. What a link pulls in sorts right behind it."""
    pieces = F.arrays_zip(
        F.split("content", _STATEMENT).alias("text"), _statements().alias("statement")
    )
    cut = lookup(visits, files, FILE_COLUMNS).select(
        "repository", "page", "position", F.posexplode(pieces)
    )
    return cut.select(
        "repository",
        "page",
        F.array_append("position", F.col("pos")).alias("position"),
        "col.*",
    )


def _settings(pages: DataFrame, files: DataFrame) -> DataFrame:
    """The ``settings`` files above each page, placed before its text with the nearest last."""
    above = pages.select(
        "repository", "page", F.posexplode(enclosing_folders(F.col("page")))
    )
    above = above.withColumn("filepath", F.concat("col", F.lit(SETTINGS_FILE)))
    found = lookup(
        above,
        files.filter(F.col("filepath").endswith(SETTINGS_FILE)).dropna(),
        FILE_COLUMNS,
    )
    position = F.array(F.lit(-1), "pos").alias("position")
    return found.select(
        "repository", "page", position, F.col("content").alias("settings")
    )


def _read_pages(batches: Batches) -> Batches:
    slices = (
        batch.slice(at, _ROWS_AT_ONCE)
        for batch in batches
        for at in range(0, len(batch), _ROWS_AT_ONCE)
    )
    pages = groupby(
        (piece for some in slices for piece in some.to_pylist()),
        itemgetter("repository", "page"),
    )
    rows = (
        (*page, *address)
        for page, pieces in pages
        for address in enumerate(_addresses(pieces), 1)
    )
    for some in batched(rows, _ROWS_AT_ONCE):
        yield pa.record_batch(list(zip(*some)), schema=_ADDRESS_SCHEMA)


def _addresses(pieces: Iterable[dict]) -> Iterator[str | None]:
    definitions, settled, assignments, texts, length = {}, {}, defaultdict(list), [], 0

    def value(name: str, offset: int) -> str | None:
        made = bisect_right(assignments[name], offset, key=itemgetter(0))
        return (
            assignments[name][made - 1][1]
            if made
            else _setting(name, definitions, settled)
        )

    for piece in pieces:
        if piece["settings"] is not None:
            definitions.update(
                line.strip().split("=", 1)
                for line in piece["settings"].split("\n")
                if "=" in line
            )
            continue
        texts.append(piece["text"])
        length += len(piece["text"])
        if assigned := re.fullmatch(_ASSIGNMENT, piece["statement"] or ""):
            filled = _filled(assigned[2], lambda name, _: value(name, length))
            assignments[assigned[1]].append((length, filled))
    for tag in re.finditer(SCRIPT_TAG, "".join(texts), re.ASCII):
        yield _filled(tag[1], lambda name, offset: value(name, tag.start(1) + offset))


def _filled(text: str, value: Callable[[str, int], str | None]) -> str | None:
    values = [
        value(found[found.lastindex], found.start())
        for found in _PLACEHOLDER.finditer(text)
    ]
    in_order = iter(values)
    return None if None in values else _PLACEHOLDER.sub(lambda _: next(in_order), text)


def _setting(
    wanted: str, definitions: dict[str, str], settled: dict[str, str | None]
) -> str | None:
    """Fill a setting in, to any depth. A name has no value while it waits for others, which is what ends a circle."""
    waiting = [(wanted, False)]
    while waiting:
        name, ready = waiting.pop()
        if ready:
            settled[name] = _filled(
                definitions[name], lambda other, _: settled.get(other)
            )
        elif name in definitions and name not in settled:
            settled[name] = None
            waiting += [
                (name, True),
                *(
                    (it[it.lastindex], False)
                    for it in _PLACEHOLDER.finditer(definitions[name])
                ),
            ]
    return settled.get(wanted)

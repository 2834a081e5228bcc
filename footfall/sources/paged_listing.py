"""Paginated object store listing that runs in parallel even when all keys share one flat prefix.

The store returns keys in sorted order, starting after any given key. Each task lists a limited number of pages from a
key range, then splits the remainder into smaller ranges for other tasks. A task holds only one page in memory at a
time, regardless of the number of keys.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from importlib import import_module
from importlib.util import find_spec
from itertools import pairwise
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.primitives.frames import union_by_name
from footfall.tasks import Batches, map_batches
from footfall.workspace import Materializer, materialize

Paginator = Callable[[str], Iterator[list[tuple[str, int, datetime]]]]
"""Yields the key, size and modification time of all objects after a key, in key order, one page per list request."""

_COLUMNS = "key string, size_bytes bigint, last_modified timestamp_ntz, after string, until string"
_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us"),
        "after": pa.string(),
        "until": pa.string(),
    }
)
_ALPHABETS = (string.digits, string.ascii_uppercase, string.ascii_lowercase)
_MOST_CUTS = 128


@dataclass(frozen=True)
class S3Paginator:
    """Lists the S3 objects under ``prefix``, with keys relative to it. ``connect`` returns a boto3-style client."""

    bucket: str
    prefix: str
    connect: Callable[[], object]

    def __call__(self, after: str) -> Iterator[list[tuple[str, int, datetime]]]:
        client = self.connect()
        request = {"Bucket": self.bucket, "Prefix": self.prefix}
        cursor = {"StartAfter": self.prefix + after} if after else {}
        while cursor is not None:
            page = client.list_objects_v2(**request, **cursor)
            yield [
                (obj["Key"][len(self.prefix) :], obj["Size"], obj["LastModified"])
                for obj in page.get("Contents", [])
            ]
            cursor = (
                {"ContinuationToken": page["NextContinuationToken"]}
                if page["IsTruncated"]
                else None
            )


def pages_of(folder: str) -> Paginator | None:
    """Return a paginator for a fully qualified directory, or None if it is not on S3 or boto3 is not installed."""
    scheme, _, path = folder.partition("://")
    if scheme not in ("s3", "s3a", "s3n") or not find_spec("boto3"):
        return None
    bucket, _, prefix = f"{path.rstrip('/')}/".partition("/")
    return S3Paginator(bucket, prefix, lambda: import_module("boto3").client("s3"))


def list_objects_paginated(
    spark: SparkSession,
    pages: Paginator,
    store: Materializer = materialize,
    pages_per_turn: int = 200,
) -> DataFrame:
    """List the ``key``, ``size_bytes`` and ``last_modified`` of all objects, excluding directory markers.

    Each round of listing is materialized with ``store``.
    """
    full_range = F.lit("").alias("after"), F.lit(None).cast("string").alias("until")
    ranges = spark.range(1, numPartitions=1).select(*full_range)
    results = []
    while True:
        results.append(
            store(map_batches(ranges, _list_ranges, _COLUMNS, pages, pages_per_turn))
        )
        ranges = results[-1].filter(F.isnotnull("after")).select("after", "until")
        if not (range_count := ranges.count()):
            return (
                union_by_name(results)
                .filter(F.col("key").rlike(r"[^/]\z"))
                .drop("after", "until")
            )
        ranges = ranges.repartition(
            min(range_count, 4 * spark.sparkContext.defaultParallelism)
        )


def _list_ranges(batches: Batches, pages: Paginator, pages_per_turn: int) -> Batches:
    """List up to ``pages_per_turn`` pages of each key range, and emit the remainder as smaller ranges.

    ``after`` is the exclusive lower bound and ``until`` the inclusive upper bound, which is null for the last range.
    """
    for after, until in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        first_key = None
        for page_number, page in enumerate(filter(None, pages(after)), 1):
            in_range = [
                dict(zip(_SCHEMA.names, entry))
                for entry in page
                if until is None or entry[0] <= until
            ]
            yield pa.RecordBatch.from_pylist(in_range, _SCHEMA)
            first_key = first_key or page[0][0]
            last_key = page[-1][0]
            if len(in_range) < len(page):
                break
            if page_number == pages_per_turn:
                subranges = pairwise(
                    [last_key, *_guess_split_points(first_key, last_key, until), until]
                )
                yield pa.RecordBatch.from_pylist(
                    [{"after": low, "until": high} for low, high in subranges], _SCHEMA
                )
                break


def _guess_split_points(first: str, last: str, until: str | None) -> list[str]:
    """Guess split points for the keys after ``last``.

    Candidates substitute a later digit or letter at each position of ``last``, up to and including the first one that
    differs from ``first``. Any set of split points covers the whole range, so a bad guess only costs a list request.
    """
    candidates = (
        last[:index] + successor
        for index, character in enumerate(last[: len(commonprefix([first, last])) + 1])
        for alphabet in _ALPHABETS
        for successor in alphabet.partition(character)[2]
    )
    split_points = sorted(
        candidate for candidate in candidates if until is None or candidate < until
    )
    return split_points[:: len(split_points) // _MOST_CUTS + 1]

"""Distributed listing and fetching of objects on the executors.

Spark's file sources list on a single machine, and skip empty files and names like ``_layout.html`` or ``.well-known``,
all of which are valid logs, assets and source files. These readers have neither limitation.
"""

import os
import re
from collections.abc import Callable, Collection, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import filesystem, tasks
from footfall.primitives.frames import empty_frame, union_by_name
from footfall.sources import paged_listing
from footfall.sources.tables import SCHEMAS
from footfall.tasks import Batches, map_batches
from footfall.workspace import Materializer, materialize

# Overwriting an object under the same key creates a new version.
VERSION = ["key", "size_bytes", "last_modified"]
VERSION_SCHEMA = "key string, size_bytes bigint, last_modified timestamp_ntz"

# Per-task limits on directories listed beyond those assigned, and on files to stat per directory. Remaining work is
# deferred to the next round and redistributed across all tasks.
_FURTHER_FOLDERS = 256
_FILES_PER_FOLDER = 10_000

_FILE, _FOLDER, _NAME = "file", "folder", "name"
_ENTRY_COLUMNS = (
    "key string, kind string, size_bytes bigint, last_modified timestamp_ntz"
)
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.string(),
        "kind": pa.string(),
        "size_bytes": pa.int64(),
        "last_modified": pa.timestamp("us"),
    }
)
_ROWS_PER_BATCH = 10_000
_BLOCK_BYTES = 1 << 20
_BYTES_PER_TASK = 256 << 20
_OPEN_COST_BYTES = 64 << 10
# Arrow raises the same exception type for all object store failures, so transient ones are identified by message.
_PASSING = re.compile(
    "NETWORK_CONNECTION|SLOW_DOWN|THROTTLING|UNAVAILABLE|INTERNAL_FAILURE|REQUEST_TIMEOUT|timed out"
)


def list_objects(
    spark: SparkSession,
    root: str,
    skip_folders: Collection[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """List the ``key``, ``size_bytes`` and ``last_modified`` of all objects under ``root``, including hidden files.

    If ``root`` is a file, its key is empty. The listing is materialized with ``store``. Directories are listed in
    parallel, and a large flat directory is processed in chunks, both on mounted disks and on S3 (via
    :mod:`footfall.sources.paged_listing`). Directories deleted during the listing are skipped.

    Raises:
        FileNotFoundError: If ``root`` does not exist.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"There is nothing at {root}")
    root = filesystem.qualify_path(spark, root)
    listings = []
    if (
        not skip_folders
        and (pages := paged_listing.pages_of(root))
        and filesystem.is_dir(spark, root)
    ):
        return paged_listing.list_objects_paginated(spark, pages, store)
    pending = spark.range(1, numPartitions=1).select(
        F.lit("").alias("key"), F.lit(_NAME).alias("kind")
    )
    while True:
        listings.append(
            store(
                map_batches(
                    pending,
                    _walk_folders,
                    _ENTRY_COLUMNS,
                    root,
                    frozenset(skip_folders),
                )
            )
        )
        pending = listings[-1].filter(F.col("kind") != _FILE)
        if pending.isEmpty():
            return union_by_name(listings).filter(F.col("kind") == _FILE).drop("kind")
        pending = _repartition_keys(pending)


def read_listing(spark: SparkSession, root: str) -> DataFrame:
    """List an asset store as ``asset``, ``size_bytes`` and ``last_modified``, without reading object contents."""
    return list_objects(spark, root).withColumnRenamed("key", "asset")


def fetch_texts(objects: DataFrame, root: str) -> DataFrame:
    """Return the ``key`` and full text ``content`` of each listed object."""
    keys = objects.select("key").repartition(estimate_task_count(objects))
    return map_batches(
        keys,
        _read_texts,
        "key string, content string",
        filesystem.qualify_path(keys.sparkSession, root),
    )


def read_source_tree(
    spark: SparkSession, root: str, owner: str | None = None
) -> DataFrame:
    """Read checkouts laid out as ``<root>/<owner>/<repository>/...`` into the ``source_files`` schema.

    If ``owner`` is given, other owners' directories are neither listed nor read.
    """
    if (
        owner
        and filesystem.exists(spark, root)
        and not filesystem.exists(spark, join_path(root, owner))
    ):
        return empty_frame(spark, SCHEMAS["source_files"])
    objects = list_objects(spark, join_path(root, owner), skip_folders=[".git"])
    objects = objects.withColumn("key", F.concat_ws("/", F.lit(owner), "key"))
    parts = F.split("key", "/", 3)
    return fetch_texts(objects.filter(F.size(parts) == 3), root).select(
        parts[0].alias("repo_owner"),
        parts[1].alias("repository"),
        parts[2].alias("filepath"),
        "content",
    )


def estimate_task_count(objects: DataFrame) -> int:
    """Estimate the number of tasks to use for reading the listed objects."""
    cost_bytes = (
        objects.agg(F.sum(F.zeroifnull("size_bytes") + _OPEN_COST_BYTES)).first()[0]
        or 0
    )
    cores = objects.sparkSession.sparkContext.defaultParallelism
    return max(
        cost_bytes // _BYTES_PER_TASK, min(cost_bytes // _BLOCK_BYTES + 1, cores)
    )


def read_blocks(system: fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield a file's content in blocks, decompressing it if its magic bytes indicate compression."""
    with system.open_input_file(path) as source:
        block = _read_block(source)
        if compression := detect_compression(block[:16]):
            source.seek(0)
            source = pa.CompressedInputStream(source, compression)
            block = _read_block(source)
        while block:
            yield block
            block = _read_block(source)


def _read_block(source: pa.NativeFile) -> bytes:
    """Read one block. Avoids Arrow's ``read``, which leaks its buffer on failure, so once for every corrupt file."""
    return source.read_buffer(_BLOCK_BYTES).to_pybytes()


def is_transient_error(error: OSError) -> bool:
    """Return whether an error is caused by the network or an overloaded store rather than by the file itself."""
    return isinstance(error, TimeoutError | ConnectionError) or bool(
        _PASSING.search(str(error))
    )


def batch_by_size[Item](
    items: Iterable[Item], get_size: Callable[[Item], int]
) -> Iterator[list[Item]]:
    """Group items into batches of roughly ``_BLOCK_BYTES`` to amortize per-batch overhead across small files."""
    batch, batch_bytes = [], 0
    for item in items:
        batch.append(item)
        if (batch_bytes := batch_bytes + get_size(item) + 64) >= _BLOCK_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def join_path(directory: str, key: str) -> str:
    """Join ``directory`` and ``key`` into a path; either may be empty."""
    return f"{directory}/{key}" if directory and key else directory or key


def detect_compression(header: bytes) -> str | None:
    """Return the Arrow codec name matching a file's magic bytes, if any. File extensions are unreliable."""
    signatures = {
        b"\x1f\x8b": "gzip",
        b"\x28\xb5\x2f\xfd": "zstd",
        b"\x04\x22\x4d\x18": "lz4",
    }
    if header.startswith(b"BZh") and header[4:].startswith(
        (b"1AY&SY", b"\x17rE8P\x90")
    ):
        return "bz2"
    return next(
        (
            codec
            for signature, codec in signatures.items()
            if header.startswith(signature)
        ),
        None,
    )


def _repartition_keys(keys: DataFrame) -> DataFrame:
    """Repartition keys across all cores regardless of data size, since each key triggers slow object store calls."""
    return keys.repartition(keys.sparkSession.sparkContext.defaultParallelism, "key")


def _walk_folders(batches: Batches, root: str, skip_folders: frozenset[str]) -> Batches:
    system, base_path = tasks.resolve_filesystem(root)
    dir_budget = _FURTHER_FOLDERS

    def walk(key: str, kind: str) -> Iterator[dict]:
        nonlocal dir_budget
        if (
            kind == _NAME
            and (
                entry := _file_info_to_row(
                    key, system.get_file_info(join_path(base_path, key))
                )
            )["kind"]
            == _FILE
        ):
            yield entry
            return
        for entry in _list_children(system, base_path, key):
            if (
                entry["kind"] == _FOLDER
                and entry["key"].rpartition("/")[2] in skip_folders
            ):
                continue
            if entry["kind"] == _FOLDER and dir_budget:
                dir_budget -= 1
                yield from walk(entry["key"], _FOLDER)
            else:
                yield entry

    entries = (
        entry
        for batch in batches
        for row in batch.to_pylist()
        for entry in walk(row["key"], row["kind"])
    )
    for chunk in batched(entries, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)


def _list_children(
    system: fs.FileSystem, base_path: str, directory: str
) -> Iterator[dict]:
    """Yield a directory's immediate children, or nothing if it was deleted after discovery. A missing root raises."""
    try:
        yield from _list_folder(system, base_path, directory)
    except FileNotFoundError:
        if (
            not directory
            or system.get_file_info(join_path(base_path, directory)).type
            != fs.FileType.NotFound
        ):
            raise


def _list_folder(
    system: fs.FileSystem, base_path: str, directory: str
) -> Iterator[dict]:
    """List one directory. Object store listings include size and mtime; mounted disks need a stat call per file."""
    if not isinstance(system, fs.LocalFileSystem):
        for child in system.get_file_info(
            fs.FileSelector(join_path(base_path, directory))
        ):
            yield _file_info_to_row(join_path(directory, child.base_name), child)
        return
    with os.scandir(join_path(base_path, directory)) as dir_entries:
        for index, child in enumerate(
            entry for entry in dir_entries if not _is_checksum_file(entry)
        ):
            key = join_path(directory, child.name)
            if child.is_dir() or index >= _FILES_PER_FOLDER:
                yield {"key": key, "kind": _FOLDER if child.is_dir() else _NAME}
            else:
                yield _file_info_to_row(key, system.get_file_info(child.path))


def _is_checksum_file(entry: os.DirEntry) -> bool:
    """Return whether this is a ``.crc`` sidecar, which Hadoop writes next to each file on a local file system."""
    if not (
        entry.name.startswith(".") and entry.name.endswith(".crc") and entry.is_file()
    ):
        return False
    with open(entry.path, "rb") as file:
        return file.read(4) == b"crc\x00"


def _file_info_to_row(key: str, file_info: fs.FileInfo) -> dict:
    return {
        "key": key,
        "kind": _FOLDER if file_info.type == fs.FileType.Directory else _FILE,
        "size_bytes": file_info.size,
        "last_modified": (
            None if file_info.mtime_ns is None else file_info.mtime_ns // 1000
        ),
    }


def _read_texts(batches: Batches, root: str) -> Batches:
    system, base_path = tasks.resolve_filesystem(root)

    def fetch(key: str) -> dict[str, str]:
        with system.open_input_file(join_path(base_path, key)) as source:
            return {"key": key, "content": source.read().decode(errors="replace")}

    files = (fetch(key) for batch in batches for key in batch["key"].to_pylist())
    return map(
        pa.RecordBatch.from_pylist,
        batch_by_size(files, lambda file: len(file["content"])),
    )

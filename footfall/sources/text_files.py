"""Read directories of text files, such as access logs, into one row per line.

All files are read recursively as UTF-8, regardless of file or directory name. LF, CRLF and CR all terminate a line.
Large uncompressed files use Spark's text source. That source skips hidden files and infers compression from the file
extension, so every other file is read by a single task, which detects compression from the magic bytes.

Reads are all-or-nothing per file. A transient error, such as a timeout, never marks a file as unreadable: the read is
retried first, and then the task.
"""

import codecs
import hashlib
import logging
import re
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import filesystem, tasks
from footfall.functions.times import to_utc_ntz
from footfall.primitives.frames import shared, union_by_name
from footfall.primitives.running import RunningAggregate, with_running_aggregates
from footfall.sources import object_store
from footfall.sources.object_store import (
    batch_by_size,
    is_transient_error,
    join_path,
    list_objects,
    estimate_task_count,
)
from footfall.tasks import Batches, map_batches
from footfall.workspace import Materializer, materialize

logger = logging.getLogger(__name__)

SPLIT_BYTES = 64 << 20
LINE_SCHEMA = "file_path string, file_modification_time timestamp_ntz, line string"

_READ_RESULT_SCHEMA = f"{LINE_SCHEMA}, line_number bigint, error string, read_bytes bigint, read_sha256 binary"
_MAX_BUFFERED_BYTES = 64 << 20
_RETRY_DELAYS_SECONDS = (0.2, 2)
_MAX_SPLIT_SCAN_ATTEMPTS = 3
# Keys that Spark's text source reports without escaping, and file names that it skips or treats as compressed.
_SIMPLE_KEY = re.compile(r"[\w./=-]*", re.ASCII)
_SPECIAL_NAME = re.compile(
    r"^[_.]|:|\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)$", re.IGNORECASE
)


class _Block(NamedTuple):
    """A block of lines from the file at index ``row`` of a batch, or that file's read status if ``text`` is None."""

    row: int
    text: str | None = None
    first_number: int = 0
    error: str | None = None
    read_bytes: int | None = None
    read_sha256: bytes | None = None


def scan_lines(
    spark: SparkSession,
    folder: str,
    containing: Sequence[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """Read a directory into ``file_path`` (relative), ``file_modification_time``, ``error`` and ``line`` columns.

    A file that cannot be read completely produces a single row with its ``error`` and no lines.

    Args:
        containing: Substrings that a line must all contain. The filter is applied in the reader.
        store: Materializes the scan so that all downstream steps see the same result. It may reduce the rows first.

    Raises:
        FileNotFoundError: If the directory does not exist.
    """
    return scan_objects(list_objects(spark, folder), folder, containing, store)


def scan_objects(
    objects: DataFrame,
    root: str,
    containing: Sequence[str] = (),
    store: Materializer = materialize,
) -> DataFrame:
    """Like :func:`scan_lines`, but read only the listed ``objects`` under ``root``."""

    def materialize_lines(read_results: DataFrame) -> DataFrame:
        rows = read_results.dropna("all", subset=["error", "line"])
        return store(
            rows.select("file_path", "file_modification_time", "error", "line")
        )

    return scan_with_read_metadata(objects, root, containing, materialize_lines)


def scan_with_read_metadata(
    objects: DataFrame,
    root: str,
    containing: Sequence[str],
    store: Materializer,
    allow_split: bool = True,
) -> DataFrame:
    """Like :func:`scan_objects`, but add a status row with a null ``line`` for each file that is not split.

    The status row holds ``read_bytes`` and ``read_sha256``. If ``objects`` has these columns from a previous read and
    a file still starts with the same content, only the appended lines are returned.

    If a split fails permanently, the scan restarts with that file read by a single task, which can discard all of its
    lines; the other large files are still split. Splitting is disabled after three failed scans, or after a failure
    that does not identify a file.
    """

    def read_unsplit(unsplit_objects: DataFrame) -> DataFrame:
        return _read_with_arrow(unsplit_objects, root, containing).drop("line_number")

    large_keys = (
        _find_splittable_keys(objects, root, SPLIT_BYTES) if allow_split else []
    )
    for _ in range(_MAX_SPLIT_SCAN_ATTEMPTS):
        if not large_keys:
            break
        try:
            lines = _read_with_text_source(objects.sparkSession, root, large_keys).drop(
                "split"
            )
            for substring in containing:
                lines = lines.filter(F.col("line").contains(substring))
            return store(
                union_by_name([read_unsplit(_exclude_keys(objects, large_keys)), lines])
            )
        except (PySparkException, Py4JJavaError) as error:
            if not re.search("FAILED_READ_FILE|PATH_NOT_FOUND", str(error)):
                raise
            failed_keys = _find_keys_in_message(str(error), large_keys) or set(
                large_keys
            )
            logger.warning(
                "A large file under %s cannot be read; giving %d a task each",
                root,
                len(failed_keys),
            )
            large_keys = [key for key in large_keys if key not in failed_keys]
    return store(read_unsplit(objects))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`scan_lines`, but not materialized, and failing on an unreadable file instead of setting ``error``."""
    objects = list_objects(spark, folder)
    large_keys = _find_splittable_keys(objects, folder, SPLIT_BYTES)
    lines = _fail_on_read_error(
        _read_with_arrow(_exclude_keys(objects, large_keys), folder)
    ).drop("line_number")
    return (
        lines.unionByName(
            _read_with_text_source(spark, folder, large_keys).drop("split")
        )
        if large_keys
        else lines
    )


def read_numbered_lines(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Like :func:`read_lines`, but add ``line_number``. Uncompressed files over ``split_bytes`` require a shuffle."""
    objects = list_objects(spark, folder)
    large_keys = _find_splittable_keys(objects, folder, split_bytes)
    lines = _fail_on_read_error(
        _read_with_arrow(_exclude_keys(objects, large_keys), folder)
    )
    if not large_keys:
        return lines
    indexed = _read_with_text_source(spark, folder, large_keys).withColumn(
        "place", F.monotonically_increasing_id()
    )
    numbered = with_running_aggregates(
        indexed,
        ["file_path"],
        "place",
        F.col("split"),
        line_number=RunningAggregate(F.sum, F.lit(1)),
    )
    return lines.union(numbered.select(*lines.columns))


def fetch_lines(files: DataFrame, root: str) -> DataFrame:
    """Return ``file_path`` and ``line`` for the files in ``files.file_path``, skipping missing or unreadable ones."""
    safe_files = files.filter(~F.array_contains(F.split("file_path", "/"), ".."))
    null_metadata = {
        "size_bytes": F.lit(None).cast("bigint"),
        "last_modified": F.lit(None).cast("timestamp_ntz"),
    }
    objects = safe_files.select(F.col("file_path").alias("key")).withColumns(
        null_metadata
    )
    return _read_with_arrow(objects, root).select("file_path", "line").dropna()


def read_raw_lines(objects: DataFrame, root: str) -> DataFrame:
    """Expand listed objects to one row per line, adding ``line_number`` and ``content`` (bytes, with line ending)."""
    schema = f"{objects.schema.toDDL()}, line_number bigint, content binary"
    return map_batches(
        objects,
        _read_raw_line_batches,
        schema,
        filesystem.qualify_path(objects.sparkSession, root),
    )


def with_digests(objects: DataFrame, root: str) -> DataFrame:
    """Add the ``line_count`` and ``content_sha256`` of each object's decompressed content, or nulls if unreadable."""
    schema = f"{objects.schema.toDDL()}, line_count bigint, content_sha256 string"
    return map_batches(
        objects,
        _digest_files,
        schema,
        filesystem.qualify_path(objects.sparkSession, root),
    )


def _find_splittable_keys(objects: DataFrame, root: str, split_bytes: int) -> list[str]:
    """Collect the keys to read with Spark's text source, which needs them on the driver (at most one per 64 MB)."""
    large_objects = objects.filter(F.col("size_bytes") > split_bytes).select("key")
    if large_objects.isEmpty():
        return []
    candidates = large_objects.repartition(
        objects.sparkSession.sparkContext.defaultParallelism
    )
    splittable = map_batches(
        candidates,
        _filter_uncompressed,
        "key string",
        filesystem.qualify_path(objects.sparkSession, root),
    )
    return [key for (key,) in splittable.collect()]


def _filter_uncompressed(batches: Batches, root: str) -> Batches:
    file_system, base_path = tasks.resolve_filesystem(root)

    def is_splittable(key: str) -> bool:
        if not _SIMPLE_KEY.fullmatch(key) or _SPECIAL_NAME.search(
            join_path(base_path, key).rpartition("/")[2]
        ):
            return False
        try:
            with file_system.open_input_file(join_path(base_path, key)) as source:
                return object_store.detect_compression(source.read(16)) is None
        except OSError:
            return False

    for batch in batches:
        yield batch.filter(
            pa.array(map(is_splittable, batch["key"].to_pylist()), pa.bool_())
        )


def _find_keys_in_message(message: str, keys: list[str]) -> set[str]:
    """Return the ``keys`` that are a suffix of a path in ``message``. Keys must match ``_SIMPLE_KEY``."""
    paths = (path.removesuffix(".") for path in _SIMPLE_KEY.findall(message))
    return {
        path[slash.end() :] for path in paths for slash in re.finditer("/", path)
    }.intersection(keys)


def _exclude_keys(objects: DataFrame, keys: list[str]) -> DataFrame:
    if not keys:
        return objects
    return objects.join(
        objects.sparkSession.createDataFrame(pa.table({"key": keys})),
        "key",
        "left_anti",
    )


def _read_with_text_source(
    spark: SparkSession, root: str, keys: list[str]
) -> DataFrame:
    root, uri_prefix_pattern = (
        filesystem.qualify_path(spark, root),
        r"\A[^/]*(?://[^/]*)?",
    )
    paths = [re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", join_path(root, key)) for key in keys]
    depth = re.sub(uri_prefix_pattern, "", root).rstrip("/").count("/")
    # Override the session settings: ignoring corrupt or missing files would report a partial read as a success.
    strict_reader = spark.read.options(
        ignoreCorruptFiles=False, ignoreMissingFiles=False
    )
    return strict_reader.text(paths, recursiveFileLookup=True).select(
        F.regexp_replace(
            "_metadata.file_path", f"{uri_prefix_pattern}(?:/[^/]+){{{depth}}}/?", ""
        ).alias("file_path"),
        to_utc_ntz(F.col("_metadata.file_modification_time")).alias(
            "file_modification_time"
        ),
        F.make_valid_utf8("value").alias("line"),
        F.col("_metadata.file_block_start").alias("split"),
    )


def _read_with_arrow(
    objects: DataFrame, root: str, containing: Sequence[str] = ()
) -> DataFrame:
    root = filesystem.qualify_path(objects.sparkSession, root)
    return map_batches(
        objects.repartition(estimate_task_count(objects)),
        _read_files,
        _READ_RESULT_SCHEMA,
        root,
        containing,
    )


def _fail_on_read_error(read_results: DataFrame) -> DataFrame:
    message = F.format_string("Cannot read %s: %s", "file_path", "error")
    lines = shared(
        read_results.filter(F.isnull(F.assert_true(F.isnull("error"), message)))
    ).dropna(subset="line")
    return lines.select("file_path", "file_modification_time", "line_number", "line")


def _read_files(batches: Batches, root: str, containing: Sequence[str]) -> Batches:
    file_system, base_path = tasks.resolve_filesystem(root)

    def read_file(
        row: int,
        key: str,
        read_bytes: int | None = None,
        read_sha256: bytes | None = None,
    ) -> Iterator[_Block]:
        try:
            get_blocks = _read_verified_content(file_system, join_path(base_path, key))
        except OSError as error:
            if is_transient_error(error):
                raise
            yield _Block(row, error=str(error))
            return
        processed_bytes = (
            read_bytes
            if read_bytes and _digest_prefix(read_bytes, get_blocks()) == read_sha256
            else 0
        )
        digest = hashlib.sha256()
        offset = 0
        line_number = 1
        for block in get_blocks():
            if data := _skip_processed_lines(processed_bytes - offset, block):
                data = data if offset else data.removeprefix(codecs.BOM_UTF8)
                text = (
                    data.replace(b"\r\n", b"\n")
                    .replace(b"\r", b"\n")
                    .removesuffix(b"\n")
                    .decode(errors="replace")
                )
                yield _Block(row, text, line_number)
                line_number += text.count("\n") + 1
            digest.update(block)
            offset += len(block)
        yield _Block(row, read_bytes=offset, read_sha256=digest.digest())

    for objects in batches:
        files = objects.drop_columns(["size_bytes", "last_modified"]).to_pylist()
        blocks = (
            block for row, file in enumerate(files) for block in read_file(row, **file)
        )
        for block_batch in batch_by_size(blocks, lambda block: len(block.text or "")):
            yield _blocks_to_batch(objects, _Block(*zip(*block_batch)), containing)


def _blocks_to_batch(
    objects: pa.RecordBatch, blocks: _Block, containing: Sequence[str]
) -> pa.RecordBatch:
    texts = pa.array(blocks.text, pa.string())
    line_lists = pc.split_pattern(texts.fill_null(""), "\n")
    lines = line_lists.flatten()
    block_indices = line_lists.value_parent_indices().to_numpy()
    is_match = np.ones(len(lines), bool)
    is_status_row = np.asarray(texts.is_null())[block_indices]
    for substring in containing:
        is_match &= np.asarray(pc.match_substring(lines, substring))
    line_indices = np.flatnonzero(is_match | is_status_row)
    block_indices = block_indices[line_indices]
    row_indices = np.array(blocks.row)[block_indices]
    return pa.record_batch(
        {
            "file_path": objects["key"].take(row_indices),
            "file_modification_time": objects["last_modified"].take(row_indices),
            "line": lines.take(
                pa.array(line_indices, mask=is_status_row[line_indices])
            ),
            "line_number": (blocks.first_number - line_lists.offsets.to_numpy()[:-1])[
                block_indices
            ]
            + line_indices,
            "error": pa.array(blocks.error, pa.string()).take(block_indices),
            "read_bytes": pa.array(blocks.read_bytes, pa.int64()).take(block_indices),
            "read_sha256": pa.array(blocks.read_sha256, pa.binary()).take(
                block_indices
            ),
        }
    )


def _read_verified_content(
    file_system: fs.FileSystem, path: str
) -> Callable[[], Iterable[bytes]]:
    """Verify that a file is fully readable, and return a callable that provides its blocks of lines.

    The callable re-reads the file only if it is too large to buffer.
    """
    for retry_delay in (*_RETRY_DELAYS_SECONDS, None):
        try:
            buffered, size = [], 0
            for block in _iter_line_blocks(file_system, path):
                if (size := size + len(block)) <= _MAX_BUFFERED_BYTES:
                    buffered.append(block)
            return (
                (lambda: buffered)
                if size <= _MAX_BUFFERED_BYTES
                else (lambda: _iter_line_blocks(file_system, path))
            )
        except OSError as error:
            if retry_delay is None:
                raise
            time.sleep(retry_delay if is_transient_error(error) else 0)


def _iter_line_blocks(file_system: fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield the decompressed content of a file in blocks aligned to line boundaries."""
    partial_line = []
    for block in object_store.read_blocks(file_system, path):
        if end := max(block.rfind(b"\n"), block.rfind(b"\r", 0, -1)) + 1:
            yield b"".join([*partial_line, block[:end]])
            partial_line = []
        partial_line.append(block[end:])
    if remainder := b"".join(partial_line):
        yield remainder


def _digest_prefix(size: int, blocks: Iterable[bytes]) -> bytes | None:
    digest = hashlib.sha256()
    for block in blocks:
        digest.update(block[:size])
        if (size := size - len(block)) <= 0:
            return digest.digest()
    return None


def _skip_processed_lines(processed_bytes: int, block: bytes) -> bytes:
    """Drop the lines that fit entirely within the first ``processed_bytes`` of a block, ignoring line endings."""
    start = 0
    for line in block.splitlines(keepends=True) if processed_bytes > 0 else ():
        if (
            start >= processed_bytes
            or start + len(line.rstrip(b"\r\n")) > processed_bytes
        ):
            break
        start += len(line)
    return block[start:]


def _read_raw_line_batches(batches: Batches, root: str) -> Batches:
    file_system, base_path = tasks.resolve_filesystem(root)

    def iter_blocks(
        objects: pa.RecordBatch,
    ) -> Iterator[tuple[int, np.ndarray, pa.Array]]:
        for row, key in enumerate(objects["key"].to_pylist()):
            first_line_number = 1
            for block in _iter_line_blocks(file_system, join_path(base_path, key)):
                lines = pa.array(block.splitlines(keepends=True), pa.binary())
                yield row, first_line_number + np.arange(len(lines)), lines
                first_line_number += len(lines)

    for objects in batches:
        for block_batch in batch_by_size(
            iter_blocks(objects), lambda block: block[-1].nbytes
        ):
            rows, line_numbers, lines = zip(*block_batch)
            file_metadata = objects.take(np.repeat(rows, list(map(len, lines))))
            columns = [
                *file_metadata.columns,
                np.concatenate(line_numbers),
                pa.concat_arrays(lines),
            ]
            yield pa.record_batch(
                columns, [*file_metadata.column_names, "line_number", "content"]
            )


def _digest_files(batches: Batches, root: str) -> Batches:
    file_system, base_path = tasks.resolve_filesystem(root)

    def count_and_hash(key: str) -> tuple[int, str] | tuple[None, None]:
        digest, line_count = hashlib.sha256(), 0
        try:
            for block in _iter_line_blocks(file_system, join_path(base_path, key)):
                digest.update(block)
                line_count += len(block.splitlines())
        except OSError:
            return None, None
        return line_count, digest.hexdigest()

    for objects in filter(len, batches):
        line_counts, digests = zip(*map(count_and_hash, objects["key"].to_pylist()))
        columns = [
            *objects.columns,
            pa.array(line_counts, pa.int64()),
            pa.array(digests, pa.string()),
        ]
        yield pa.record_batch(
            columns, [*objects.column_names, "line_count", "content_sha256"]
        )

"""Utilities for running Python code in Spark tasks: package distribution and access to shared storage.

Tasks access files through Arrow filesystems (local, S3, GCS, Azure, HDFS), which read their credentials from the
executor environment.
"""

import ctypes
import io
import re
import sys
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from footfall import filesystem
from footfall.filesystem import UNFINISHED
from footfall.workspace import create_temp_dir

Batches = Iterator[pa.RecordBatch]

_WRITE_BUFFER_BYTES = 1 << 20
_distribution_lock = threading.Lock()
_distributed_app_ids: set[str] = set()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, whether or not it is installed there."""
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _distribution_lock:
        # A package loaded from an archive has already been distributed via --py-files.
        if sc.applicationId in _distributed_app_ids or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        location = f"{create_temp_dir(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
        filesystem.create(spark, location, zip_buffer.getvalue())
        sc.addPyFile(filesystem.qualify_path(spark, location))
        _distributed_app_ids.add(sc.applicationId)


def map_batches(
    rows: DataFrame, function: Callable[..., Batches], schema: str, *arguments
) -> DataFrame:
    """Call ``function(batches, *arguments)`` on the Arrow batches of each partition."""
    distribute_package(rows.sparkSession)

    def process_partition(batches: Batches) -> Batches:
        _release_memory()
        yield from function(batches, *arguments)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def _release_memory() -> None:
    """Return unused memory to the OS.

    Python workers are reused across tasks, and the Arrow and C allocators would each retain their peak allocation.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def iter_grouped_content(batches: Batches) -> Iterator[tuple[dict, Iterator[bytes]]]:
    """Group consecutive rows by all columns except ``content``, yielding each group's key and content blocks.

    A group may span any number of batches, but only one batch is held in memory at a time. Consume a group's blocks
    before advancing to the next group.
    """

    def concat_runs(batch: pa.RecordBatch) -> Iterator[tuple[dict, pa.BinaryScalar]]:
        keys = batch.drop_columns("content")
        run_ends = {
            end
            for column in keys.columns
            for end in pc.run_end_encode(column).run_ends.to_pylist()
        }
        offsets = [0, *sorted(run_ends)]
        runs = pa.ListArray.from_arrays(offsets, batch["content"].cast(pa.binary()))
        return zip(keys.take(offsets[:-1]).to_pylist(), pc.binary_join(runs, b""))

    for key, group in groupby(
        (block for batch in filter(len, batches) for block in concat_runs(batch)),
        itemgetter(0),
    ):
        yield key, (content.as_py() for _, content in group)


def resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow filesystem and path for a location qualified by :func:`footfall.filesystem.qualify_path`."""
    uri = (
        f"file:{location}"
        if location.startswith("/")
        else re.sub("^s3[an]:", "s3:", location)
    )
    arrow_fs, path = fs.FileSystem.from_uri(quote(uri, safe="/:@"))
    return arrow_fs, path.rstrip("/")


def open_file(location: str) -> pa.NativeFile:
    """Open a qualified location for random-access reading."""
    arrow_fs, path = resolve_filesystem(location)
    return arrow_fs.open_input_file(path)


@contextmanager
def whole_file(location: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``location`` once it is complete.

    A failed attempt leaves a file with the ``UNFINISHED`` suffix; a retry overwrites any previous output.
    """
    arrow_fs, path = resolve_filesystem(location)
    temp_path = f"{path}.{uuid.uuid4().hex}{UNFINISHED}"
    arrow_fs.create_dir(path.rpartition("/")[0])
    with arrow_fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as sink:
        yield sink
    if arrow_fs.type_name == "hdfs" and arrow_fs.get_file_info(path).is_file:
        # HDFS cannot rename onto an existing file, so move the previous attempt's output aside first.
        arrow_fs.move(path, f"{path}.{uuid.uuid4().hex}{UNFINISHED}")
    arrow_fs.move(temp_path, path)

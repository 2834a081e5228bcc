"""Helpers for overwriting and appending to tables, and for writing single-file documents."""

import logging
import os
import random
import shutil
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from footfall import filesystem, tasks
from footfall.primitives.frames import empty_frame

logger = logging.getLogger(__name__)

UNREADABLE_FILES = "unreadable-files"
FINISHED = "_FINISHED"

_STAGED = "_staged"


def read_table_or_empty(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if filesystem.exists(spark, location):
        return spark.read.schema(schema).parquet(location)
    return empty_frame(spark, schema)


def write_table(df: DataFrame, location: str) -> DataFrame:
    """Overwrite ``location`` with ``df`` as Parquet and return the written table."""
    df.write.mode("overwrite").parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_partitioned(df: DataFrame, location: str, by: str) -> DataFrame:
    """Write ``df`` in one pass as Parquet partitioned on the ``by`` column, and return the written table."""
    df.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        by
    ).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def write_document(lines: DataFrame, location: str, head: str, tail: str) -> None:
    """Write a single file containing ``head``, the only text column of the sorted ``lines``, and ``tail``.

    Tasks sort the lines and write them as part files next to ``location``. On a mounted disk, tasks also merge the
    parts by copying each to its offset. Otherwise the file system's native concat is used where supported, falling back
    to a copy through the driver. The result is renamed into place, so a crash leaves any previous file intact.
    """
    spark = lines.sparkSession
    temp_dir = f"{filesystem.qualify_path(spark, location)}.{uuid.uuid4().hex}{filesystem.UNFINISHED}"
    cleanup = filesystem.make_temp_dir(spark, temp_dir)
    try:
        lines.write.mode("append").text(temp_dir, compression="none")
        for name, text in (("head", head), ("tail", tail)):
            filesystem.create(spark, f"{temp_dir}/{name}", text.encode())
        sizes = filesystem.get_file_sizes(spark, temp_dir)
        part_names = sorted(
            (name for name in sizes if name.startswith("part-")),
            key=lambda part: (int(part.split("-")[1]), part),
        )
        parts = {
            f"{temp_dir}/{name}": sizes[name]
            for name in ("head", *part_names, "tail")
            if sizes[name]
        }
        _concatenate_parts(spark, parts, f"{temp_dir}/whole")
        filesystem.move(spark, f"{temp_dir}/whole", location)
    finally:
        cleanup()


def _concatenate_parts(spark: SparkSession, parts: dict[str, int], whole: str) -> None:
    """Concatenate ``parts``, a mapping of file path to size in bytes, into the file ``whole``."""
    if parts and _is_mounted(whole):
        part_offsets = pa.table(
            {
                "part": list(parts),
                "offset": list(accumulate(parts.values(), initial=0))[:-1],
            }
        )
        tasks.map_batches(
            spark.createDataFrame(part_offsets), _copy_to_offsets, "part string", whole
        ).collect()
    elif parts and filesystem.supports_concat(spark, whole):
        filesystem.concat(spark, whole, parts)
    else:
        filesystem.concatenate(spark, whole, parts)


def _is_mounted(location: str) -> bool:
    return location.startswith("file:")


def _copy_to_offsets(batches: tasks.Batches, whole: str) -> tasks.Batches:
    """Copy each part file to its offset in ``whole``. Idempotent: a retried task rewrites the same bytes."""
    with open(
        os.open(tasks.resolve_filesystem(whole)[1], os.O_WRONLY | os.O_CREAT, 0o666),
        "wb",
    ) as sink:
        for batch in batches:
            for row in batch.to_pylist():
                with tasks.open_file(row["part"]) as part:
                    sink.seek(row["offset"])
                    shutil.copyfileobj(part, sink, 1 << 20)
            yield batch.select(["part"])


@contextmanager
def added_together(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield a staging directory whose tables are appended, all or nothing, to the same-named tables in ``location``.

    If the process crashes while the files are being moved, :func:`finish_pending_appends` moves the rest.
    """
    staging_dir = f"{location}/{_STAGED}/{uuid.uuid4().hex}"
    cleanup = filesystem.make_temp_dir(spark, staging_dir, until_exit=False)
    try:
        yield staging_dir
    except BaseException:
        cleanup()
        raise
    filesystem.create(spark, f"{staging_dir}/{FINISHED}")
    finish_pending_appends(spark, location)
    cleanup()


def finish_pending_appends(spark: SparkSession, location: str) -> None:
    """Move into place any files that :func:`added_together` has fully staged but not yet moved."""
    staging_dirs = (
        f"{location}/{_STAGED}/{name}"
        for name in filesystem.list_dir(spark, f"{location}/{_STAGED}")
    )
    for staging_dir in (
        path for path in staging_dirs if filesystem.exists(spark, f"{path}/{FINISHED}")
    ):
        for table in filesystem.list_dir(spark, staging_dir):
            filesystem.make_dirs(spark, f"{location}/{table}")
            for name in filesystem.list_dir(spark, f"{staging_dir}/{table}"):
                filesystem.move(
                    spark, f"{staging_dir}/{table}/{name}", f"{location}/{table}/{name}"
                )


def report_unreadable_files(df: DataFrame, output: str) -> int:
    """Write each ``file_path`` that has an ``error`` to ``unreadable-files``, and return the number of such files.

    If there are no errors, nothing is written except to clear an existing report.
    """
    unreadable = (
        df.dropna(subset="error")
        .groupBy("file_path")
        .agg(F.min("error").alias("error"))
    )
    location = f"{output}/{UNREADABLE_FILES}"
    if df.dropna(subset="error").isEmpty() and not filesystem.exists(
        df.sparkSession, location
    ):
        return 0
    if count := write_table(unreadable, location).count():
        logger.warning("%d files cannot be read, listed in %s", count, location)
    return count


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to append, committing only the files that it wrote itself."""
    # Hadoop commits all task output found under the attempt ID, including leftovers from a killed job.
    return writer.mode("append").option(
        "mapreduce.job.application.attempt.id", random.SystemRandom().getrandbits(30)
    )

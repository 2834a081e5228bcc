"""Storage for intermediate results that survives executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from footfall import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Materializer = Callable[[DataFrame], DataFrame]

# Spark reads thousands of rows from a row group at once regardless of row size, so only small row groups bound its
# memory use. The size limit applies to encoded data, so dictionary encoding or a stronger codec would defeat it. Column
# statistics would make the writer retain two full values per row group until the file is closed.
_SMALL_ROW_GROUPS = {
    "compression": "snappy",
    "parquet.block.size": 2 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that all machines can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if shared_dir := spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir():
        return shared_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every machine of the cluster can reach."
        )
    return _get_local_temp_dir()


@cache
def _get_local_temp_dir() -> str:
    return Path(tempfile.mkdtemp(prefix="footfall-")).as_uri()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def create_temp_dir(spark: SparkSession) -> str:
    """Create a scratch directory that is deleted when the application exits."""
    temp_dir = new_scratch_path(spark, "temporary")
    filesystem.make_temp_dir(spark, temp_dir)
    return temp_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, truncating the lineage.

    Writing Parquet instead of a checkpoint lets downstream steps prune columns and skip files, and lets Spark plan
    broadcast joins from the actual size instead of an estimate.
    """
    return _materialize_to_parquet(rows, create_temp_dir(rows.sparkSession))


def materialize_wide(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but for rows of up to several megabytes; only a few are written or read at a time."""
    return _materialize_to_parquet(
        rows, create_temp_dir(rows.sparkSession), **_SMALL_ROW_GROUPS
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    temp_dir = new_scratch_path(spark, "temporary")
    cleanup = filesystem.make_temp_dir(spark, temp_dir)
    try:
        yield lambda rows: _materialize_to_parquet(rows, temp_dir)
    finally:
        cleanup()


def _materialize_to_parquet(rows: DataFrame, base_dir: str, **options) -> DataFrame:
    location = f"{base_dir}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context for reuse across actions; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to make use of idle cores, and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]

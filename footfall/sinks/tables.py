"""Crash-safe Parquet table layouts.

None of them modifies a file in place or deletes rows that cannot be recomputed: writes either append rows or create a
new generation alongside the old one. Each layout assumes a single writer at a time.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from footfall import filesystem
from footfall.functions.times import day_of
from footfall.primitives.frames import empty_frame, shared
from footfall.primitives.hours import HourSet, hour_number
from footfall.sinks.files import FINISHED, configure_append

logger = logging.getLogger(__name__)

GENERATION_PREFIX = "generation-"

# Scans can only skip whole pages, and at Parquet's default of 20,000 rows per page a daily file often has just one.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


@dataclass(frozen=True)
class GenerationStore:
    """Numbered generations of a dataset under one location. The latest committed generation is the current one.

    Older generations are retained because they may still have readers; expiry is left to storage lifecycle rules.
    """

    spark: SparkSession
    location: str

    def current(self) -> str | None:
        """Return the directory of the current generation, or ``None`` if there is none."""
        return next(self.finished(), None)

    def finished(self) -> Iterator[str]:
        """Return the directories of all committed generations, newest first."""
        paths = map(self._folder, reversed(self._numbers()))
        return (
            path
            for path in paths
            if filesystem.exists(self.spark, f"{path}/{FINISHED}")
        )

    @contextmanager
    def next(self) -> Iterator[str]:
        """Yield the directory for a new generation, and commit it if the block exits without an error."""
        path = self._folder(max(self._numbers(), default=0) + 1)
        yield path
        filesystem.create(self.spark, f"{path}/{FINISHED}")
        logger.info("%s is now current", path)

    def _numbers(self) -> list[int]:
        names = filesystem.list_dir(self.spark, self.location)
        return sorted(
            int(name.removeprefix(GENERATION_PREFIX))
            for name in names
            if name.startswith(GENERATION_PREFIX)
        )

    def _folder(self, generation: int) -> str:
        return f"{self.location}/{GENERATION_PREFIX}{generation:06d}"


@dataclass(frozen=True)
class SnapshotTable:
    """A table that is fully replaced on each write. The new snapshot may be derived from the previous one."""

    spark: SparkSession
    location: str
    schema: str

    def exists(self) -> bool:
        """Return whether a committed snapshot exists."""
        return GenerationStore(self.spark, self.location).current() is not None

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, or return an empty DataFrame if there is none."""
        path = GenerationStore(self.spark, self.location).current()
        return (
            self.spark.read.schema(self.schema).parquet(path)
            if path
            else empty_frame(self.spark, self.schema)
        )

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``."""
        with GenerationStore(self.spark, self.location).next() as path:
            df.write.parquet(path)


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by the UTC date of ``time_column``, so that an update only touches the affected days.

    Each row's ``hour`` is also stored as an integer, because Spark can skip row groups on numeric columns but not on
    ``timestamp_ntz`` columns. A small update therefore reads little more than the hours it covers.

    Attributes:
        apart: Optional clustering predicate. Matching rows are stored contiguously within each file, so that a scan
            filtering on it can skip the rest.
    """

    spark: SparkSession
    location: str
    schema: str
    time_column: str = "ts"
    apart: Column | None = None

    def folders(self) -> dict[int, str]:
        """Return the existing partition directories, keyed by epoch day."""
        names = (
            name
            for name in filesystem.list_dir(self.spark, self.location)
            if name.startswith("date=")
        )
        return {
            int(
                np.datetime64(name.lstrip("date=+")).view(int)
            ): f"{self.location}/{name}"
            for name in names
        }

    def read(self, days: Collection[int] | None = None) -> DataFrame:
        """Read the given epoch days, or all days by default. Other partitions are pruned without being listed."""
        return self._scan(self._places(days)).drop("hour")

    def read_with_files(self, days: Collection[int] | None = None) -> DataFrame:
        """Like :meth:`read`, but add a ``file`` column with each row's file path relative to the table."""
        return self._scan(self._places(days), with_files=True).drop("hour")

    def read_paths(self, paths: Collection[str]) -> DataFrame:
        """Like :meth:`read_with_files`, but read only the given files or partition directories."""
        return self._scan(
            [f"{self.location}/{path}" for path in paths], with_files=True
        ).drop("hour")

    def files(self, days: Collection[int] | None = None) -> DataFrame:
        """List each ``file`` of the given days, or of all days by default, without reading its contents."""
        if not (paths := self._places(days)):
            return empty_frame(self.spark, "file string")
        return self.spark.read.load(
            paths, "binaryFile", recursiveFileLookup=True
        ).select(_relative_file_path())

    def read_hours(self, hours: HourSet) -> DataFrame:
        """Read the rows in the given hours."""
        return (
            self._scan(self._places(hours.days()))
            .filter(hours.contain("hour"))
            .drop("hour")
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without deduplicating."""
        configure_append(self._writer(df)).parquet(self.location)

    def add_missing(self, df: DataFrame, hours: HourSet) -> None:
        """Append the rows of ``df`` not already in the table. Rows must be distinct, null-free and within ``hours``.

        Idempotent: rerunning, even after a partial write, produces the same table.
        """
        self.append(df.join(self.read_hours(hours), df.columns, "left_anti"))

    def _places(self, days: Collection[int] | None) -> list[str]:
        paths = (
            [self.location]
            if days is None
            else (
                f"{self.location}/date={_format_iso_date(day)}" for day in sorted(days)
            )
        )
        return [path for path in paths if filesystem.exists(self.spark, path)]

    def _scan(self, paths: list[str], with_files: bool = False) -> DataFrame:
        schema = f"{self.schema}, hour bigint"
        if not paths:
            return empty_frame(self.spark, schema + ", file string" * with_files)
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return df.select("*", _relative_file_path()) if with_files else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        dated_df = df.withColumns(
            {
                "hour": hour_number(self.time_column),
                "date": day_of(F.col(self.time_column)),
            }
        )
        sort_cols = ["date", *([] if self.apart is None else [self.apart]), "hour"]
        # Rebalancing coalesces a small date partition into one file and splits a large one across many tasks.
        writer = (
            dated_df.hint("rebalance", "date")
            .sortWithinPartitions(*sort_cols)
            .write.partitionBy("date")
        )
        return writer if self.apart is None else writer.options(**_SMALL_PAGE_OPTIONS)


def _relative_file_path() -> Column:
    return F.substring_index("_metadata.file_path", "/", -2).alias("file")


def _format_iso_date(epoch_day: int) -> str:
    """Format an epoch day the way Spark does, including years before 1 and after 9999."""
    year, month, day = map(int, str(np.datetime64(epoch_day, "D")).rsplit("-", 2))
    return f"{year:{'04d' if 0 <= year <= 9999 else '+05d'}}-{month:02d}-{day:02d}"


@dataclass(frozen=True)
class UpsertTable:
    """A keyed merge-on-read table that a stream updates by writing only the changed keys.

    Each batch appends new row versions tagged with its batch ID, and reads return the latest version per key. Replays
    are idempotent because they append the same versions again. Every ``compact_every`` batches the table is compacted
    into a new generation, leaving superseded versions in the old one.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    compact_every: int = 64

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return GenerationStore(self.spark, self.location).current() is not None

    def read(
        self, before_batch: int | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the latest row for each key.

        Args:
            before_batch: Read the table as it was before this batch, which may be a replay.
            where: A filter applied before the shuffle. Once true for a key, it must stay true for later versions.
        """
        versions = self._states(before_batch)
        return self._latest(versions if where is None else versions.filter(where)).drop(
            "batch_id"
        )

    def accumulate(
        self, deltas: DataFrame, batch_id: int, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Merge ``deltas`` into the existing rows by key, using one aggregate function per column, such as ``F.sum``."""
        deltas = shared(deltas)
        existing = self._latest(
            self._states(batch_id).join(deltas, list(self.keys), "left_semi")
        ).drop("batch_id")
        agg_exprs = (agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
        self.upsert(
            existing.unionByName(deltas).groupBy(*self.keys).agg(*agg_exprs), batch_id
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert ``df``, which must contain at most one row per key."""
        generations = GenerationStore(self.spark, self.location)
        changes = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        path = generations.current()
        if path and (batch_id + 1) % self.compact_every:
            configure_append(changes.write).parquet(path)
        else:
            with generations.next() as path:
                self._latest(self._states(batch_id)).unionByName(changes).write.parquet(
                    path
                )

    def _states(self, before_batch: int | None) -> DataFrame:
        versions = SnapshotTable(
            self.spark, self.location, f"{self.schema}, batch_id bigint"
        ).read()
        return (
            versions
            if before_batch is None
            else versions.filter(F.col("batch_id") < before_batch)
        )

    def _latest(self, versions: DataFrame) -> DataFrame:
        latest_values = [
            F.max_by(name, "batch_id").alias(name)
            for name in versions.columns
            if name not in self.keys
        ]
        return (
            versions.groupBy(*self.keys).agg(*latest_values).select(*versions.columns)
        )

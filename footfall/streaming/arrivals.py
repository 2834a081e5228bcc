"""File discovery and incremental ingestion for streaming jobs."""

import logging
import threading
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from footfall import filesystem
from footfall.functions.log_lines import DOWNLOAD_OPERATION
from footfall.primitives.frames import empty_frame, union_by_name
from footfall.primitives.ranking import with_positions
from footfall.sinks.files import (
    UNREADABLE_FILES,
    added_together,
    configure_append,
    finish_pending_appends,
    read_table_or_empty,
    report_unreadable_files,
)
from footfall.sources.object_store import VERSION, VERSION_SCHEMA, list_objects
from footfall.sources.text_files import LINE_SCHEMA, scan_with_read_metadata
from footfall.workspace import (
    Materializer,
    materialize,
    scratch_tables,
    run_concurrently,
)

logger = logging.getLogger(__name__)

# Table names under a stream's state directory.
ARRIVED_ROWS = "arrived-rows"
TAKEN_FILES = "taken-files"
LOST_FILES = "lost-files"
INTAKE_AUDIT = "intake-audit"

# Ingestion statuses: first for files still in the source directory, then for deleted files.
TAKEN = "taken"
NEW = "new"
CHANGED = "changed"
UNREADABLE = "unreadable"
EXPIRED, LOST = "expired", "lost"

_TAKEN_SCHEMA = f"{VERSION_SCHEMA}, reading int, read_bytes bigint, read_sha256 binary"
_ERROR_SCHEMA = "file_path string, error string"
_LOST_SCHEMA = "key string, error string, readings int"
_PLACEHOLDER = "placeholder_of_part"
# Ingest a backlog in chunks even without a batch limit, to bound scratch space and the work lost on interruption.
_BYTES_PER_STEP = 1 << 40

# A stream that was just stopped may still be polling when it is restarted.
_poll_locks: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)


@dataclass(frozen=True)
class LogFolderSource:
    """A streaming source that ingests each line in a directory of log files once, regardless of file name.

    A file is identified by its key, size and modification time, and counts as ingested only after a complete read.
    Files that grow or are overwritten are read again, and unreadable files are reported and retried on every poll. No
    other file is reopened.

    Attributes:
        max_files_per_batch: Process a backlog in batches of this many files, oldest first.
        max_tasks_per_batch: Number of tasks that share the rows of such a batch. Defaults to one per core.
        max_bytes_per_batch: Limit batches by listed file size instead. A file never spans batches, so the last file
            may push a batch over this limit.

    Raises:
        ValueError: If a limit is not positive, or if both the file limit and the byte limit are set.
    """

    spark: SparkSession
    folder: str
    max_files_per_batch: int | None = None
    max_tasks_per_batch: int | None = None
    max_bytes_per_batch: int | None = None

    def __post_init__(self) -> None:
        limits = (
            self.max_files_per_batch,
            self.max_tasks_per_batch,
            self.max_bytes_per_batch,
        )
        if any(limit is not None and limit < 1 for limit in limits):
            raise ValueError("The limits of a batch must be positive.")
        if self.max_files_per_batch and self.max_bytes_per_batch:
            raise ValueError("Limit batches by files or by bytes, not by both.")


@dataclass(frozen=True)
class FileIngestor:
    """Ingests the files in a directory for the stream whose tables are stored under ``state``.

    The rows that ``extract`` produces from the lines are appended to a staging table, together with an ingestion log
    entry for each file, and Spark streams from the staging table. A replayed batch therefore sees the same rows even if
    the source files have changed or been deleted, and no node has to keep their names in memory.

    Attributes:
        every_line: Whether the stream counts lines rather than distinct downloads. If so, it receives the lines of all
            operations, and files are never split, so only appended lines are ingested even when a large file grows.
    """

    source: LogFolderSource
    state: str
    extract: Callable[[DataFrame], DataFrame] = lambda lines: lines
    every_line: bool = False

    def look(self) -> None:
        """Poll the source directory and ingest new, changed and previously unreadable files."""
        spark = self.source.spark
        with _poll_locks[self.state], scratch_tables(spark) as store:
            finish_pending_appends(spark, self.state)
            unprocessed = store(
                self._files(store).filter(~F.col("status").isin(TAKEN, EXPIRED))
            )
            self._remember_losses(unprocessed)
            unreadable = empty_frame(spark, _ERROR_SCHEMA)
            for files in self._portions(_select_pending_files(unprocessed), store):
                with scratch_tables(spark) as chunk_store:
                    if (errors := self._take(files, chunk_store)) is not None:
                        unreadable = store(unreadable.union(errors))
            report_unreadable_files(unreadable, self.state)

    def rows(self) -> DataFrame:
        """Return a streaming DataFrame of the rows extracted from ingested files."""
        spark = self.source.spark
        location = f"{self.state}/{ARRIVED_ROWS}"
        filesystem.make_dirs(spark, location)
        reader = file_stream(spark, self._parts_per_portion)
        schema = f"{self.extract(empty_frame(spark, LINE_SCHEMA)).schema.toDDL()}, {_PLACEHOLDER} int"
        return (
            reader.schema(schema)
            .parquet(location)
            .filter(F.isnull(_PLACEHOLDER))
            .drop(_PLACEHOLDER)
        )

    def receipts(self) -> DataFrame:
        """Return the ingestion log, with one row per successful read of a ``key``.

        ``reading`` numbers the reads from 1. Size and modification time are those listed at the time of the read.
        """
        return read_table_or_empty(
            self.source.spark, f"{self.state}/{TAKEN_FILES}", _TAKEN_SCHEMA
        )

    def audit(self) -> DataFrame:
        """Return ``file_path``, ``status``, successful ``readings`` and ``error`` for each current or deleted file.

        An existing file is ``taken`` if its current version was ingested; otherwise it awaits the next poll as ``new``,
        ``changed`` or ``unreadable``. A deleted file is ``expired`` if its last read succeeded, and otherwise ``lost``:
        its lines are permanently missing from the stream. The audit opens no log files and modifies no stream state.
        """
        error = F.when(
            F.col("status").isin(UNREADABLE, LOST), F.coalesce("error", "loss.error")
        ).alias("error")
        return self._files(materialize).select(
            F.col("key").alias("file_path"), "status", "readings", error
        )

    @cached_property
    def _parts_per_portion(self) -> int | None:
        """Exact number of part files to write per chunk, because Spark sizes micro-batches by staged file count."""
        max_tasks = (
            self.source.max_tasks_per_batch
            or self.source.spark.sparkContext.defaultParallelism
        )
        if max_files := self.source.max_files_per_batch:
            return min(max_files, max_tasks)
        return max_tasks if self.source.max_bytes_per_batch else None

    def _files(self, store: Materializer) -> DataFrame:
        """Derive each key's ``status`` from the listing, the ingestion log, the last poll's errors and lost files."""
        spark = self.source.spark

        def latest_per_key(df: DataFrame, order_by: str, alias: str) -> DataFrame:
            return df.groupBy("key").agg(F.max_by(F.struct("*"), order_by).alias(alias))

        errors = read_table_or_empty(
            spark, f"{self.state}/{UNREADABLE_FILES}", _ERROR_SCHEMA
        ).toDF("key", "error")
        lost_files = read_table_or_empty(
            spark, f"{self.state}/{LOST_FILES}", _LOST_SCHEMA
        )
        has_error = F.isnotnull("error")
        read_count = F.zeroifnull("taken.reading")
        status = (
            F.when(
                F.isnull("listed"),
                F.when(
                    has_error | (F.col("loss.readings") == read_count), LOST
                ).otherwise(EXPIRED),
            )
            .when(
                F.expr(
                    "taken.size_bytes = size_bytes AND taken.last_modified <=> last_modified"
                ),
                TAKEN,
            )
            .when(has_error, UNREADABLE)
            .when(F.isnull("taken"), NEW)
            .otherwise(CHANGED)
        )
        return (
            list_objects(spark, self.source.folder, store=store)
            .withColumn("listed", F.lit(True))
            .join(latest_per_key(self.receipts(), "reading", "taken"), "key", "full")
            .join(
                errors.join(
                    latest_per_key(lost_files, "readings", "loss"), "key", "full"
                ),
                "key",
                "full",
            )
            .withColumns({"readings": read_count, "status": status})
        )

    def _remember_losses(self, files: DataFrame) -> None:
        """Record files deleted while unreadable, which would otherwise leave the error report and appear recovered."""
        lost_files = files.filter(
            (F.col("status") == LOST) & F.isnotnull("error")
        ).select("key", "error", "readings")
        if filesystem.exists(
            self.source.spark, f"{self.state}/{UNREADABLE_FILES}"
        ) and (count := lost_files.count()):
            configure_append(lost_files.write).parquet(f"{self.state}/{LOST_FILES}")
            logger.warning(
                "%d files vanished before they could be read, listed in %s",
                count,
                LOST_FILES,
            )

    def _portions(self, pending: DataFrame, store: Materializer) -> Iterator[DataFrame]:
        """Chunk files by cumulative count or size, oldest first. A file's starting offset determines its chunk."""
        weight = F.lit(1)
        limit = self.source.max_files_per_batch
        if not limit:
            weight = F.zeroifnull("size_bytes")
            limit = self.source.max_bytes_per_batch or _BYTES_PER_STEP
        if (total := pending.agg(F.sum(weight)).first()[0]) is None:
            return
        if total <= limit:
            yield pending
            return
        ranked = with_positions(
            pending.withColumn("weight", weight),
            [F.col("last_modified"), F.col("key")],
            "weight",
        )
        ranked = store(
            ranked.select(
                *pending.columns,
                F.expr(f"(running_weight - weight) div {limit}").alias("portion"),
            )
        )
        for (chunk_id,) in sorted(ranked.select("portion").distinct().collect()):
            yield ranked.filter(F.col("portion") == chunk_id).drop("portion")

    def _take(self, files: DataFrame, store: Materializer) -> DataFrame | None:
        """Append rows and ingestion log entries for the readable files. Return the read errors, or None if none."""
        spark = self.source.spark
        containing = () if self.every_line else (DOWNLOAD_OPERATION,)
        scanned = scan_with_read_metadata(
            files.drop("reading"),
            self.source.folder,
            containing,
            store,
            not self.every_line,
        )
        status_rows = scanned.filter(F.isnotnull("read_bytes") | F.isnotnull("error"))
        errors = status_rows.select("file_path", "error").dropna()
        attempted = files.select(*VERSION, "reading").join(
            status_rows, F.col("key") == F.col("file_path"), "left"
        )
        ingested = attempted.filter(F.isnull("error")).select(*files.columns)
        if (all_succeeded := errors.isEmpty()) or not ingested.isEmpty():
            rows = self.extract(
                scanned.select("file_path", "file_modification_time", "line").dropna(
                    subset="line"
                )
            )
            if num_partitions := self._parts_per_portion:
                rows = _repartition_with_placeholders(num_partitions, rows)
            with added_together(spark, self.state) as staging_dir:
                run_concurrently(
                    spark,
                    lambda: rows.write.option("maxRecordsPerFile", 0).parquet(
                        f"{staging_dir}/{ARRIVED_ROWS}"
                    ),
                    lambda: ingested.hint("rebalance").write.parquet(
                        f"{staging_dir}/{TAKEN_FILES}"
                    ),
                )
        return None if all_succeeded else errors


def _select_pending_files(files: DataFrame) -> DataFrame:
    """Select the files to read, with the byte count and checksum from their last successful read."""
    pending = files.filter(F.col("status").isin(NEW, CHANGED, UNREADABLE))
    read_number = F.col("readings") + 1
    return pending.select(
        *VERSION, read_number.alias("reading"), "taken.read_bytes", "taken.read_sha256"
    )


def _repartition_with_placeholders(num_partitions: int, df: DataFrame) -> DataFrame:
    """Repartition ``df`` and add a placeholder row to each partition, since an empty partition writes no file."""
    placeholders = df.sparkSession.range(num_partitions, numPartitions=1).select(
        F.col("id").cast("int").alias(_PLACEHOLDER)
    )
    partition_id = F.coalesce(
        _PLACEHOLDER, F.pmod(F.hash(*df.columns), F.lit(num_partitions))
    )
    return union_by_name([df, placeholders]).repartitionById(
        num_partitions, partition_id
    )


def file_stream(
    spark: SparkSession, max_files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that recursively discovers new data files in a directory."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    # By default Spark silently ignores files that are a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return (
        reader
        if max_files_per_batch is None
        else reader.option("maxFilesPerTrigger", max_files_per_batch)
    )

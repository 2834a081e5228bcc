"""The persisted request history and its maintenance jobs.

Logs expire, so the history is the only dataset that cannot be recomputed. It is append-only: no job here modifies or
deletes its files. A merge appends new requests, and a retirement adds a directory that marks old days as archived::

    <location>/generation-000001/requests/date=2025-03-04/   deduplicated, complete requests
                                 file-counts/                daily counts per request file, used by the reports
                                 incomplete/                 rows with nulls, found when migrating legacy files
                                 retirements/generation-000001/archive/   daily counts of the retired requests
                                                               late/      late-arriving requests for retired days
               retired/date=2024-12-30/                      a fingerprint of each retired request
"""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import filesystem
from footfall.functions.statuses import failed
from footfall.functions.times import day_of
from footfall.operators.audits import history_verdicts
from footfall.operators.parsing import REQUEST_COLUMNS
from footfall.operators.requests import (
    REQUEST_SCHEMA,
    complete_rows,
    distinct_requests,
    first_missing_column,
)
from footfall.primitives.frames import empty_frame, union_by_name
from footfall.primitives.hours import HourSet
from footfall.primitives.joins import lookup_join
from footfall.sinks import request_json
from footfall.sinks.files import (
    configure_append,
    read_table_or_empty,
    write_partitioned,
    write_table,
)
from footfall.sinks.tables import GENERATION_PREFIX, DailyTable, GenerationStore
from footfall.sources import json_history
from footfall.workspace import materialize, create_temp_dir

logger = logging.getLogger(__name__)

# Directory names under a job's output location.
HISTORY = "raw-asset-access-data"
EXPORT = "request-history-export"
IMPORT_REJECTS = "history-import-rejects"
CHECKED_HISTORY = "checked-history"

# Possible outcomes of importing a JSON history file.
IMPORTED = "imported"
INVALID_JSON = "invalid_json"
READ_FAILED = "read_failed"

_ARCHIVE_SCHEMA = "day date, asset string, status_code int, request_count bigint"
_ARCHIVE_KEY = ["day", "asset", "status_code"]
_RETIRED = "retired"
_FIRST_KEPT_DAY = "_FIRST_KEPT_DAY"
_FILE_COUNTS = "file-counts"
_MOST_NAMED_FILES = 10_000


@dataclass(frozen=True)
class RequestHistory:
    """The request history stored at ``location``. A missing history reads as empty.

    Legacy Parquet files of request rows that predate the first generation, e.g. from another tool, are also treated
    as history. They may contain nulls and duplicates, and the first update migrates them.
    """

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        """Return whether anything has been merged or retired yet."""
        return self._generations.current() is not None

    def read(self) -> DataFrame:
        """Return the distinct retained requests. Filtering for failures skips the other requests' Parquet pages."""
        gen_dir = self._generations.current()
        return (
            self._requests(gen_dir).read(self._kept_days(gen_dir))
            if gen_dir
            else distinct_requests(self._loose_rows())
        )

    def archive(self, summed: bool = True) -> DataFrame:
        """Return ``request_count`` per ``day``, ``asset`` and ``status_code`` for retired days, including late arrivals.

        With ``summed=False``, a key may have several partial counts. This saves a shuffle if the caller sums anyway.
        """
        if not (retirements := self._retirements(self._generations.current())):
            return empty_frame(self.spark, _ARCHIVE_SCHEMA)
        archived = self.spark.read.schema(_ARCHIVE_SCHEMA).parquet(
            *(f"{path}/archive" for path in retirements)
        )
        counts = archived.unionByName(_to_count_rows(self._late(retirements[0]).read()))
        return _sum_counts(counts) if summed else counts

    def kept_counts(self) -> DataFrame:
        """Return partial counts of the retained requests in the archive schema. Sum them by key for totals."""
        if not (gen_dir := self._generations.current()):
            return _to_count_rows(self.read())
        days = self._kept_days(gen_dir)
        stored = self._file_counts(gen_dir, days).drop("file")
        uncounted = self._uncounted(gen_dir, days)
        return (
            stored
            if uncounted is None
            else stored.unionByName(_to_count_rows(uncounted))
        )

    def store_counts(self, days: Collection[int] | None = None) -> DataFrame:
        """Persist counts for the new files of ``days`` (default: all), so that counting need not rescan those files.

        Each row records its source file, and a single task writes all rows for a file. An interrupted write therefore
        leaves complete counts for every file it lists. Without ``days``, the result equals :meth:`kept_counts`.
        """
        if not (gen_dir := self._generations.current()):
            return self.kept_counts()
        days = self._kept_days(gen_dir, days)
        if (uncounted := self._uncounted(gen_dir, days)) is not None:
            grouped = uncounted.groupBy(_day_column(), "asset", "status_code", "file")
            by_file = (
                grouped.agg(F.count("*").alias("request_count"))
                .repartition("file")
                .sortWithinPartitions("day")
            )
            configure_append(by_file.write).option("maxRecordsPerFile", 0).parquet(
                f"{gen_dir}/{_FILE_COUNTS}"
            )
        return self._file_counts(gen_dir, days).drop("file")

    def counts(self) -> DataFrame:
        """Return partial counts of all requests ever merged in the archive schema. Sum them by key for totals."""
        return self.archive(summed=False).unionByName(self.kept_counts())

    def size(self) -> int:
        """Return the number of requests ever merged."""
        return self.counts().agg(F.zeroifnull(F.sum("request_count"))).first()[0]

    def merge(self, requests: DataFrame) -> list[int]:
        """Append the requests that are not yet in the history, and return the epoch days of all input requests.

        Only the hours present in the input are read, and only new rows are written. For retired days, fingerprints
        distinguish a late arrival, which adds 1 to the archive, from a reprocessed request. ``requests`` may contain
        duplicates and is evaluated more than once.
        """
        hours = HourSet.of(complete_rows(requests))
        if not (gen_dir := self._generations.current()):
            self._write_generation(distinct_requests(self._loose_rows(), requests))
            return hours.days()
        requests = distinct_requests(requests)
        retained_hours = hours
        if cutoff := self._first_kept_day(gen_dir):
            retired_hours, retained_hours = hours.split_at(_to_epoch_day(cutoff))
            if retired_hours.numbers:
                old = _with_fingerprint(requests.filter(_is_before_day(cutoff)))
                late = old.join(
                    self._fingerprints.read_hours(retired_hours),
                    ["ts", "fingerprint"],
                    "left_anti",
                )
                self._late(self._retirements(gen_dir)[0]).add_missing(
                    late.select(*REQUEST_COLUMNS), retired_hours
                )
                requests = requests.filter(~_is_before_day(cutoff))
        self._requests(gen_dir).add_missing(requests, retained_hours)
        return hours.days()

    def retire(self, before: date) -> None:
        """Roll up the requests dated earlier than ``before`` into the archive, leaving all totals unchanged.

        Only those days are read, and retained requests are not rewritten. Fingerprints are written first, which is
        harmless while the requests are still active. The counts and the new cutoff day are then committed atomically.
        """
        if not (gen_dir := self._generations.current()):
            self._retire_loose(before)
            return
        table = self._requests(gen_dir)
        if not (
            days := [
                day
                for day in self._kept_days(gen_dir, table.folders())
                if day < _to_epoch_day(before)
            ]
        ):
            return
        expired = union_by_name(
            [
                table.read(days),
                *(self._late(last).read() for last in self._retirements(gen_dir)[:1]),
            ]
        )
        self._remember(expired)
        with GenerationStore(
            self.spark, f"{gen_dir}/retirements"
        ).next() as retirement_dir:
            self._write_archive(retirement_dir, expired, before)

    def expirable(self) -> list[str]:
        """Return the partition paths of retired days. They are no longer read, so lifecycle rules may delete them."""
        if not (cutoff := self._first_kept_day(gen_dir := self._generations.current())):
            return []
        return [
            path
            for day, path in self._requests(gen_dir).folders().items()
            if day < _to_epoch_day(cutoff)
        ]

    @property
    def _generations(self) -> GenerationStore:
        return GenerationStore(self.spark, self.location)

    def _requests(self, gen_dir: str) -> DailyTable:
        return DailyTable(
            self.spark, f"{gen_dir}/requests", REQUEST_SCHEMA, apart=failed()
        )

    def _kept_days(
        self, gen_dir: str, candidate_days: Collection[int] | None = None
    ) -> Collection[int] | None:
        """Return the candidate days that are not retired. None means all days."""
        if not (cutoff := self._first_kept_day(gen_dir)):
            return candidate_days
        days = (
            self._requests(gen_dir).folders()
            if candidate_days is None
            else candidate_days
        )
        return [day for day in days if day >= _to_epoch_day(cutoff)]

    def _file_counts(self, gen_dir: str, days: Collection[int] | None) -> DataFrame:
        counts = read_table_or_empty(
            self.spark, f"{gen_dir}/{_FILE_COUNTS}", f"{_ARCHIVE_SCHEMA}, file string"
        )
        days_sql = ", ".join(f"date_from_unix_date({day})" for day in days or ())
        return (
            counts if days is None else counts.filter(f"day in ({days_sql or 'null'})")
        )

    def _uncounted(
        self, gen_dir: str, days: Collection[int] | None
    ) -> DataFrame | None:
        """Return the rows of the files in ``days`` that have no stored counts, or None if all files are counted.

        The file listing is anti-joined with the counts, so counted files are not opened. Whole day partitions are
        read only when there are too many pending files to collect their names on the driver.
        """
        table = self._requests(gen_dir)
        if not filesystem.exists(self.spark, f"{gen_dir}/{_FILE_COUNTS}"):
            return table.read_with_files(days)
        counted_files = self._file_counts(gen_dir, days).select("file").distinct()
        pending_files = table.files(days).join(counted_files, "file", "left_anti")
        files = [
            file
            for (file,) in pending_files.orderBy("file").take(_MOST_NAMED_FILES + 1)
        ]
        if len(files) <= _MOST_NAMED_FILES:
            return table.read_paths(files) if files else None
        day_dirs = [
            path
            for (path,) in pending_files.select(F.substring_index("file", "/", 1))
            .distinct()
            .collect()
        ]
        return table.read_paths(day_dirs).join(counted_files, "file", "left_anti")

    def _retirements(self, gen_dir: str | None) -> list[str]:
        """Return the directories that contain an archive, newest first.

        This includes the generation itself if it was created by retiring legacy files.
        """
        if not gen_dir:
            return []
        committed = GenerationStore(self.spark, f"{gen_dir}/retirements").finished()
        return [
            *committed,
            *[gen_dir] * filesystem.exists(self.spark, f"{gen_dir}/archive"),
        ]

    def _late(self, retirement_dir: str) -> DailyTable:
        return DailyTable(self.spark, f"{retirement_dir}/late", REQUEST_SCHEMA)

    def _remember(self, requests: DataFrame) -> None:
        # Computing the hours costs a scan, and they are only needed to look up existing fingerprints.
        hours = (
            HourSet.of(requests)
            if self._fingerprints.folders()
            else HourSet(frozenset())
        )
        self._fingerprints.add_missing(
            _with_fingerprint(requests).select("ts", "fingerprint"), hours
        )

    @property
    def _fingerprints(self) -> DailyTable:
        return DailyTable(
            self.spark,
            f"{self.location}/{_RETIRED}",
            "ts timestamp_ntz, fingerprint bigint",
        )

    def _first_kept_day(self, gen_dir: str | None) -> date | None:
        if retirements := self._retirements(gen_dir):
            return date.fromisoformat(
                filesystem.read(
                    self.spark, f"{retirements[0]}/{_FIRST_KEPT_DAY}"
                ).decode()
            )
        return None

    def _loose_files(self) -> list[str]:
        names = filesystem.list_dir(self.spark, self.location)
        return [
            f"{self.location}/{name}"
            for name in names
            if not name.startswith((GENERATION_PREFIX, _RETIRED))
        ]

    def _loose_rows(self) -> DataFrame:
        if files := self._loose_files():
            return self.spark.read.schema(REQUEST_SCHEMA).parquet(
                *files, recursiveFileLookup=True
            )
        return empty_frame(self.spark, REQUEST_SCHEMA)

    def _retire_loose(self, before: date) -> None:
        """Migrate the legacy files if any request is due for retirement, deduplicating once for all three tables."""
        requests = self.read().withColumn("leaves", _is_before_day(before))
        if requests.filter("leaves").isEmpty():
            return
        requests = write_partitioned(
            requests, f"{create_temp_dir(self.spark)}/requests", by="leaves"
        )
        expired, retained = (
            requests.filter(condition).drop("leaves")
            for condition in ("leaves", "not leaves")
        )
        self._remember(expired)
        self._write_generation(retained, expired, before)

    def _write_generation(
        self,
        requests: DataFrame,
        retired: DataFrame | None = None,
        cutoff: date | None = None,
    ) -> None:
        needs_migration = self._generations.current() is None and self._loose_files()
        with self._generations.next() as gen_dir:
            if needs_migration:
                flagged = self._loose_rows().withColumn(
                    "verdict", first_missing_column()
                )
                flagged.filter(F.col("verdict").isNotNull()).write.parquet(
                    f"{gen_dir}/incomplete"
                )
            if retired is not None:
                self._write_archive(gen_dir, retired, cutoff)
            self._requests(gen_dir).append(requests)

    def _write_archive(self, parent_dir: str, retired: DataFrame, cutoff: date) -> None:
        _sum_counts(_to_count_rows(retired)).sortWithinPartitions("day").write.parquet(
            f"{parent_dir}/archive"
        )
        filesystem.create(
            self.spark, f"{parent_dir}/{_FIRST_KEPT_DAY}", cutoff.isoformat().encode()
        )


def _day_column() -> Column:
    return day_of(F.col("ts")).alias("day")


def _to_epoch_day(day: date) -> int:
    return (day - date(1970, 1, 1)).days


def _to_count_rows(requests: DataFrame) -> DataFrame:
    return requests.select(
        _day_column(),
        "asset",
        "status_code",
        F.lit(1).cast("bigint").alias("request_count"),
    )


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_ARCHIVE_KEY).agg(
        F.sum("request_count").alias("request_count")
    )


def _is_before_day(day: date) -> Column:
    return day_of(F.col("ts")) < F.lit(day)


def _with_fingerprint(requests: DataFrame) -> DataFrame:
    """Add a 64-bit hash that distinguishes requests with the same timestamp."""
    return requests.withColumn(
        "fingerprint", F.xxhash64("request_type", "asset", "status_code")
    )


def get_request_history(spark: SparkSession, output: str) -> RequestHistory:
    """Return the history shared by all jobs that use this output location."""
    return RequestHistory(spark, f"{output}/{HISTORY}")


def summarize_retention(history: RequestHistory) -> DataFrame:
    """Count archived days, archived requests and retained requests per asset and status code."""
    archived_count = F.col("request_count")
    return (
        history.archive()
        .unionByName(history.read(), allowMissingColumns=True)
        .groupBy("asset", "status_code")
        .agg(
            F.count(archived_count).alias("archived_days"),
            F.zeroifnull(F.sum(archived_count)).alias("archived_requests"),
            F.count_if(archived_count.isNull()).alias("kept_requests"),
        )
    )


def import_history(files: DataFrame, output: str) -> RequestHistory:
    """Merge the valid requests from JSON files (``file_path``, ``content``) into the history, and return the history.

    Unreadable files and invalid elements are written to ``history-import-rejects`` and do not fail the job.
    """
    import_files(files, output)
    return get_request_history(files.sparkSession, output)


def import_files(files: DataFrame, output: str) -> DataFrame:
    """Import JSON history files as :func:`import_history` does, and return a summary row per file.

    Each row has ``outcome``, ``valid_elements``, ``invalid_elements`` and ``error``. A file may arrive in several
    chunks; if any chunk is not a valid array or has an ``error``, the whole file is rejected. A file that contains an
    empty array produces no row.
    """
    valid, unreadable = (
        F.col("verdict") == verdict
        for verdict in (json_history.VALID, json_history.UNREADABLE_FILE)
    )
    files = union_by_name(
        [files, empty_frame(files.sparkSession, "error string")]
    ).select("file_path", "error", "content")
    elements = materialize(
        json_history.history_elements(files).withColumn(
            "element", F.when(~valid, F.col("element"))
        )
    )
    outcome = (
        F.when(F.count("error") > 0, READ_FAILED)
        .when(F.bool_or(unreadable), INVALID_JSON)
        .otherwise(IMPORTED)
    )
    counts = (
        F.when(F.bool_or(unreadable), 0).otherwise(F.count_if(condition)).alias(name)
        for name, condition in (("valid_elements", valid), ("invalid_elements", ~valid))
    )
    by_file = elements.groupBy("file_path")
    outcomes = materialize(
        by_file.agg(outcome.alias("outcome"), *counts, F.min("error").alias("error"))
    )

    failed_files = outcomes.filter(F.col("outcome") != IMPORTED).select("file_path")
    elements = lookup_join(elements, failed_files, "file_path", "left_anti")
    location = f"{output}/{IMPORT_REJECTS}"
    rejects = [
        failed_files.withColumn("verdict", F.lit(json_history.UNREADABLE_FILE)),
        elements.filter(~valid),
    ]
    rejects = write_table(
        union_by_name(rejects).select("file_path", "verdict", "element"), location
    )
    for verdict, count in rejects.groupBy("verdict").count().collect():
        logger.warning("%s: %d, listed in %s", verdict, count, location)
    if not elements.filter(valid).isEmpty():
        get_request_history(files.sparkSession, output).merge(elements.filter(valid))
    return outcomes


def export_history(requests: DataFrame, output: str) -> str:
    """Write the distinct, complete requests as JSON array files, and return the export directory."""
    location = f"{output}/{EXPORT}"
    request_json.write_json_arrays(requests, location)
    return location


def validate_history(requests: DataFrame, output: str) -> DataFrame:
    """Validate history rows in a single pass, and return ``row_count`` per ``verdict``.

    ``checked-history/verdict=valid`` holds the clean history; the other partitions hold the quarantined rows.
    """
    validated = write_partitioned(
        history_verdicts(requests), f"{output}/{CHECKED_HISTORY}", by="verdict"
    )
    return validated.groupBy("verdict").agg(F.sum("row_count").alias("row_count"))

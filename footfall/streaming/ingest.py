"""Streaming jobs for log ingestion and data quality monitoring."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.paths import folder
from footfall.functions.times import day_of
from footfall.operators.audits import filter_creation_notifications
from footfall.operators.parsing import REQUEST_COLUMNS, classify_lines
from footfall.operators.requests import REQUEST_SCHEMA
from footfall.primitives.hours import HourSet
from footfall.primitives.joins import lookup_join
from footfall.sinks.files import write_table
from footfall.sinks.tables import DailyTable, UpsertTable
from footfall.streaming.base import StreamJob
from footfall.workspace import cached

logger = logging.getLogger(__name__)

ACCEPTED = "accepted"

# A batch with more directories than this is treated as a backlog and scanned as a single key range covering them all.
_MAX_KEY_RANGES = 64

LogStore = Callable[[DataFrame], DataFrame]
"""Maps a DataFrame of distinct ``file_path`` values to the ``file_path`` and ``line`` rows of those files."""


def table_log_store(lines: DataFrame) -> LogStore:
    """Create a log store backed by a table of lines, scanning only the requested key range of each directory."""

    def fetch_lines(files: DataFrame) -> DataFrame:
        min_max_path = F.min("file_path"), F.max("file_path")
        key_ranges = (
            files.groupBy(folder(F.col("file_path")).alias("folder"))
            .agg(*min_max_path)
            .drop("folder")
        )
        if len(key_ranges := key_ranges.take(_MAX_KEY_RANGES + 1)) > _MAX_KEY_RANGES:
            key_ranges = files.agg(*min_max_path).collect()
        in_range = reduce(
            or_,
            (F.col("file_path").between(*bounds) for bounds in key_ranges),
            F.lit(False),
        )
        return lookup_join(
            lines.filter(in_range).select("file_path", "line"),
            files.select("file_path"),
            "file_path",
            "semi",
        )

    return fetch_lines


@dataclass(frozen=True)
class NotificationIngest(StreamJob):
    """Consume the log store's event notifications and ingest each file when its creation notification arrives.

    This avoids listing the store. Each request is stored with ``announced_at``, the earliest notification time of any
    file containing it. A late notification with an earlier timestamp is appended and takes precedence at read time.
    Notified files that have no lines are recorded in ``missing-files``.
    """

    name = "notified-ingest"

    store: LogStore

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_creation_notifications(stream).select("file_path", "event_time")

    def update(self, batch: DataFrame, batch_id: int) -> None:
        files = batch.groupBy("file_path").agg(
            F.min("event_time").alias("announced_at")
        )
        request = F.when(F.col("reason").isNull(), F.struct(*REQUEST_COLUMNS)).alias(
            "request"
        )
        lines = classify_lines(self.store(files), self.settings.asset_filter)
        with cached(lines.select("file_path", request)) as parsed_lines:
            found_files = parsed_lines.select("file_path").distinct()
            self._report_missing(
                files.join(found_files, "file_path", "left_anti"), batch_id
            )
            accepted = parsed_lines.filter(F.col("request").isNotNull()).select(
                "file_path", "request.*"
            )
            self._upsert(
                _deduplicate_requests(lookup_join(accepted, files, "file_path")),
                HourSet.of(accepted),
            )

    def result(self) -> DataFrame:
        return _deduplicate_requests(self._requests.read())

    def _upsert(self, new_requests: DataFrame, hours: HourSet) -> None:
        stored = self._requests.read_hours(hours).alias("stored")
        key_conditions = [
            F.col(f"stored.{name}") == F.col(f"new.{name}") for name in REQUEST_COLUMNS
        ]
        stored_not_later = F.col("stored.announced_at") <= F.col("new.announced_at")
        self._requests.append(
            new_requests.alias("new").join(
                stored, [*key_conditions, stored_not_later], "left_anti"
            )
        )

    def _report_missing(self, files: DataFrame, batch_id: int) -> None:
        if count := files.count():
            location = self.location(f"missing-files/batch_id={batch_id}")
            write_table(files, location)
            logger.warning(
                "%d announced files are missing, unreadable or empty, listed in %s",
                count,
                location,
            )

    @property
    def _requests(self) -> DailyTable:
        return self.daily_table(
            "requests", f"{REQUEST_SCHEMA}, announced_at timestamp_ntz"
        )


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    return requests.groupBy(*REQUEST_COLUMNS).agg(
        F.min("announced_at").alias("announced_at")
    )


class RejectSummary(StreamJob):
    """Count lines per delivery day and outcome, and write rejected lines to ``quarantine``.

    Each batch overwrites its own quarantine partition, so replays are idempotent.
    """

    name = "reject-summary"
    counts_lines = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        classified = classify_lines(stream, self.settings.asset_filter).drop(
            *REQUEST_COLUMNS
        )
        return classified.withColumn(
            "line", F.when(F.col("reason").isNotNull(), F.col("line"))
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        write_table(
            batch.filter(F.col("reason").isNotNull()),
            self.location(f"quarantine/batch_id={batch_id}"),
        )
        batch_counts = batch.groupBy(
            day_of(F.col("file_modification_time")).alias("delivery_day"),
            F.coalesce("reason", F.lit(ACCEPTED)).alias("outcome"),
        ).agg(F.count("*").alias("line_count"))
        self._counts.accumulate(batch_counts, batch_id, line_count=F.sum)

    def result(self) -> DataFrame:
        day_total = F.sum("line_count").over(Window.partitionBy("delivery_day"))
        return self._counts.read().withColumn(
            "day_share", F.col("line_count") / day_total
        )

    @property
    def _counts(self) -> UpsertTable:
        schema = "delivery_day date, outcome string, line_count bigint"
        return self.upsert_table("counts", schema, ["delivery_day", "outcome"])

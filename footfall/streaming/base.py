"""Base class and shared helpers for streaming jobs."""

import logging
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import SECOND
from footfall.operators.parsing import REQUEST_COLUMNS
from footfall.operators.requests import REQUEST_SCHEMA
from footfall.primitives.frames import shared
from footfall.primitives.hours import HourSet, hour_number
from footfall.settings import DEFAULTS, Settings
from footfall.sinks.tables import DailyTable, UpsertTable
from footfall.streaming.arrivals import FileIngestor, LogFolderSource
from footfall.workspace import cached

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint in ``<output>/<name>`` and resumes from them."""

    name: ClassVar[str]
    output_mode: ClassVar[str] = "append"
    counts_lines: ClassVar[bool] = False

    spark: SparkSession
    output: str
    _: KW_ONLY
    settings: Settings = DEFAULTS

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateless, row-level transformations that reduce the input to what the job needs."""

    def aggregate(self, stream: DataFrame) -> DataFrame:
        """Apply stateful streaming operations, if any, to the prepared rows."""
        return stream

    @abstractmethod
    def update(self, batch: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch into the job's tables. Must be idempotent, even after a partially applied attempt."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result for all data processed so far."""

    def set_up(self) -> None:
        """Write the job's initial state if it does not exist yet. Called before every start."""

    def start(
        self, source: DataFrame | LogFolderSource, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep polling for new data if ``interval`` is set."""
        self.set_up()
        if not isinstance(source, LogFolderSource):
            return self._start(self.prepare(source), interval)
        ingestor = self.intake(source)
        ingestor.look()
        query = self._start(ingestor.rows(), interval)

        def poll_for_files() -> None:
            time.sleep(interval / SECOND)
            while query.isActive:
                try:
                    ingestor.look()
                except Exception:
                    logger.exception(
                        "Could not look for new files in %s; trying again",
                        source.folder,
                    )
                time.sleep(interval / SECOND)

        if interval is not None:
            threading.Thread(
                target=poll_for_files, name=f"{self.name}-arrivals", daemon=True
            ).start()
        return query

    def intake(self, source: LogFolderSource) -> FileIngestor:
        """Return the ingestor that reads and tracks the files in ``source`` for this job."""
        return FileIngestor(
            source, f"{self.output}/{self.name}", self.prepare, self.counts_lines
        )

    def _start(self, stream: DataFrame, interval: timedelta | None) -> StreamingQuery:
        def process_batch(batch: DataFrame, batch_id: int) -> None:
            # A batch from a sort-based aggregation can report an ordering on a column it lacks, which breaks caching.
            with cached(shared(batch)) as cached_batch:
                self.update(cached_batch, batch_id)

        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": f"{interval // SECOND} seconds"}
        )
        return (
            self.aggregate(stream)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.location("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(process_batch)
            .start()
        )

    def location(self, dataset: str) -> str:
        """Return the path of one of the job's datasets."""
        return f"{self.output}/{self.name}/{dataset}"

    def daily_table(
        self, table_name: str, schema: str, time_column: str = "ts"
    ) -> DailyTable:
        """Return a table partitioned by day under the job's output directory."""
        return DailyTable(self.spark, self.location(table_name), schema, time_column)

    def upsert_table(
        self, table_name: str, schema: str, keys: Sequence[str]
    ) -> UpsertTable:
        """Return a table upserted by ``keys`` under the job's output directory."""
        return UpsertTable(self.spark, self.location(table_name), schema, keys)

    def first_arrivals(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate the requests in a batch, including against all earlier batches.

        New requests are stored with their ``batch_id``, so a replay returns the same rows.
        """
        seen_table = self.daily_table(
            "seen-requests", f"{REQUEST_SCHEMA}, batch_id bigint"
        )
        hours = HourSet.of(batch)
        requests = batch.select(*REQUEST_COLUMNS).distinct()
        new_requests = requests.join(
            seen_table.read_hours(hours), requests.columns, "left_anti"
        )
        seen_table.append(
            new_requests.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        return (
            seen_table.read_hours(hours)
            .filter(F.col("batch_id") == batch_id)
            .drop("batch_id")
        )


def append_and_recompute(
    batch: DataFrame,
    facts: DailyTable,
    derive: Callable[[DataFrame], DataFrame],
    time_column: str,
    reach: timedelta,
) -> DataFrame:
    """Append a batch's new rows to ``facts`` and recompute the derived rows for the affected hours.

    Args:
        derive: Computes derived rows from facts.
        time_column: Timestamp column of the derived rows.
        reach: Lookahead window: how far past its timestamp a derived row depends on facts.
    """
    batch_hours = HourSet.of(batch)
    facts.add_missing(batch.distinct(), batch_hours)
    affected_hours = batch_hours.widened(earlier=reach)
    derived = derive(facts.read_hours(affected_hours.widened(later=reach)))
    return (
        derived.withColumn("hour", hour_number(time_column))
        .filter(affected_hours.contain("hour"))
        .drop("hour")
    )

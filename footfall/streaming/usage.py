"""Streaming jobs that track asset usage."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.statuses import failed, is_success
from footfall.functions.times import DAY, SECOND, to_utc_ntz, from_utc_ntz
from footfall.jobs.history import RequestHistory, get_request_history
from footfall.operators.incidents import asset_status
from footfall.operators.parsing import REQUEST_COLUMNS, accepted_lines
from footfall.operators.requests import uses, with_name
from footfall.operators.usage import known_asset_requests, filter_to_inventory
from footfall.sinks.tables import SnapshotTable, UpsertTable
from footfall.streaming.base import StreamJob


@dataclass(frozen=True)
class IncrementalUsage(StreamJob):
    """Merge new log lines into the history under ``output`` and maintain exact daily counts for inventory assets.

    The history stores daily counts alongside its requests. Each batch adds only previously unseen requests to the
    counts, no matter how late they arrive.
    """

    name = "incremental-usage"

    inventory: DataFrame

    def set_up(self) -> None:
        """Backfill daily counts for the existing history."""
        self._history.store_counts()

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted_lines(stream, self.settings.asset_filter).select(
            *REQUEST_COLUMNS
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._history.store_counts(days=self._history.merge(batch))

    def result(self) -> DataFrame:
        counts = (
            uses(self._history.counts(), self.settings.asset_filter)
            .groupBy("day", F.col("name").alias("asset"))
            .agg(F.sum("request_count").alias("request_count"))
        )
        return filter_to_inventory(counts, self.inventory).select(
            "day", "asset", "request_count"
        )

    @property
    def _history(self) -> RequestHistory:
        return get_request_history(self.spark, self.output)


@dataclass(frozen=True)
class RevivedAssetMonitor(StreamJob):
    """Flag inventory assets that are unused in ``history`` but are now in use, so they are not deleted by mistake.

    ``history`` is any table with ``asset`` and ``status_code``; rows containing a null are ignored. The set of dormant
    assets is computed once, on the first run, and only usage of those assets is tracked.
    """

    name = "revived-assets"

    inventory: DataFrame
    history: DataFrame

    def set_up(self) -> None:
        """Snapshot the dormant assets on the first run."""
        if not self._dormant.exists():
            used_assets = uses(
                self.history.dropna(), self.settings.asset_filter
            ).select(F.col("name").alias("asset"))
            self._dormant.replace(
                self.inventory.select("asset").join(
                    used_assets.distinct(), "asset", "left_anti"
                )
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            accepted_lines(stream, self.settings.asset_filter)
            .filter(is_success())
            .select(*REQUEST_COLUMNS)
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        asset_filter = self.settings.asset_filter
        dormant_asset_requests = known_asset_requests(
            with_name(batch, asset_filter), self._dormant.read()
        )
        batch_usage = (
            with_name(
                self.first_arrivals(dormant_asset_requests, batch_id), asset_filter
            )
            .groupBy(F.col("name").alias("asset"))
            .agg(F.min("ts").alias("first_use"), F.count("*").alias("use_count"))
        )
        self._revived.accumulate(
            batch_usage, batch_id, first_use=F.min, use_count=F.sum
        )

    def result(self) -> DataFrame:
        return self._revived.read()

    @property
    def _dormant(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.location("dormant"), "asset string")

    @property
    def _revived(self) -> UpsertTable:
        return self.upsert_table(
            "revived",
            "asset string, first_use timestamp_ntz, use_count bigint",
            ["asset"],
        )


class AssetStatusTracker(StreamJob):
    """Track each requested asset's latest status. The state store holds one small row per asset, not per request."""

    name = "asset-status"
    output_mode = "update"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted_lines(stream, self.settings.asset_filter).select(
            *REQUEST_COLUMNS
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return asset_status(stream)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._status.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._status.read()

    @property
    def _status(self) -> UpsertTable:
        schema = (
            "asset string, first_seen timestamp_ntz, last_seen timestamp_ntz, last_status int, "
            "last_success timestamp_ntz, last_failure timestamp_ntz"
        )
        return self.upsert_table("status", schema, ["asset"])


@dataclass(frozen=True)
class HourlyTraffic(StreamJob):
    """Count distinct requests and failures per hour with bounded state.

    This is the only job with a watermark: it evicts state more than ``lateness`` behind the latest event time and drops
    lines that arrive later than that. Windows are upserted while still open, so the most recent hours are included.
    """

    name = "hourly-traffic"
    output_mode = "update"

    lateness: timedelta = DAY

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted_lines(stream, self.settings.asset_filter).select(
            *REQUEST_COLUMNS
        )

    def aggregate(self, stream: DataFrame) -> DataFrame:
        return (
            stream.select(
                "request_type",
                "asset",
                "status_code",
                from_utc_ntz(F.col("ts")).alias("instant"),
            )
            .withWatermark("instant", f"{self.lateness // SECOND} seconds")
            .dropDuplicates()
            .groupBy(F.window("instant", "1 hour"))
            .agg(
                F.count("*").alias("request_count"),
                F.count_if(failed()).alias("failure_count"),
            )
            .select(
                to_utc_ntz(F.col("window.start")).alias("hour_start"),
                "request_count",
                "failure_count",
            )
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self._hours.read()

    @property
    def _hours(self) -> UpsertTable:
        schema = "hour_start timestamp_ntz, request_count bigint, failure_count bigint"
        return self.upsert_table("hours", schema, ["hour_start"])

"""Streaming jobs that monitor failed requests."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import HOUR, MINUTE, slot_start
from footfall.operators import incidents
from footfall.operators.failures import (
    FAILURE_REPORT_SCHEMA,
    failure_counts,
    merge_failure_reports,
)
from footfall.operators.parsing import REQUEST_COLUMNS, accepted_lines
from footfall.operators.records import downloads
from footfall.operators.requests import REQUEST_SCHEMA, failed_requests
from footfall.primitives.frames import union_by_name
from footfall.primitives.hours import HourSet
from footfall.primitives.joins import lookup_join
from footfall.sinks.tables import DailyTable, UpsertTable
from footfall.streaming.base import StreamJob, append_and_recompute
from footfall.workspace import cached


@dataclass(frozen=True)
class FailureReport(StreamJob):
    """Incrementally update the failure report, adding each new failed request to ``earlier_report`` exactly once."""

    name = "live-failure-report"

    earlier_report: DataFrame

    def set_up(self) -> None:
        """Seed the report table with ``earlier_report`` on the first run."""
        if not self._report.exists():
            self._report.upsert(merge_failure_reports(self.earlier_report), batch_id=-1)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return failed_requests(
            accepted_lines(stream, self.settings.asset_filter)
        ).select(*REQUEST_COLUMNS)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self._report.accumulate(
            failure_counts(self.first_arrivals(batch, batch_id)),
            batch_id,
            failure_count=F.sum,
        )

    def result(self) -> DataFrame:
        return self._report.read()

    @property
    def _report(self) -> UpsertTable:
        return self.upsert_table(
            "report", FAILURE_REPORT_SCHEMA, ["asset", "failure_code"]
        )


@dataclass(frozen=True)
class FailureAlerts(StreamJob):
    """Raise an alert for each sliding window in which a site reaches both the failure count and rate thresholds.

    Late-arriving successes can retract an alert. The table therefore stores every window with at least
    ``min_failures`` failures, and ``raised`` indicates whether the alert is active.
    """

    name = "failure-alerts"

    window: timedelta = HOUR
    step: timedelta = 15 * MINUTE
    min_failures: int = 5
    min_share: float = 0.25

    def prepare(self, stream: DataFrame) -> DataFrame:
        return accepted_lines(stream, self.settings.asset_filter).select(
            *REQUEST_COLUMNS
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        requests = self.daily_table("requests", REQUEST_SCHEMA)
        windows = append_and_recompute(
            batch, requests, self._failing_windows, "window_start", reach=self.window
        )
        self._alerts.upsert(windows, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().filter("raised").drop("raised")

    def _failing_windows(self, requests: DataFrame) -> DataFrame:
        failure_count = F.col("failure_count")
        return (
            incidents.site_windows(
                requests, self.settings.asset_filter, self.window, self.step
            )
            .filter(failure_count >= self.min_failures)
            .withColumn(
                "raised", failure_count >= F.col("request_count") * self.min_share
            )
        )

    @property
    def _alerts(self) -> UpsertTable:
        schema = "site string, window_start timestamp_ntz, request_count bigint, failure_count bigint, raised boolean"
        return self.upsert_table("alerts", schema, ["site", "window_start"])


@dataclass(frozen=True)
class RetryOutcomes(StreamJob):
    """Track, for each server error, whether the same client successfully retried the same key within ``patience``.

    Both errors and successes are stored, so the result does not depend on arrival order.
    """

    name = "retry-outcomes"

    patience: timedelta = 5 * MINUTE

    def prepare(self, stream: DataFrame) -> DataFrame:
        return incidents.attempts(downloads(stream))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        schema = "client_ip string, object_key string, ts timestamp_ntz, server_error boolean"
        match_retries = partial(incidents.retry_outcomes, patience=self.patience)
        outcomes = append_and_recompute(
            batch,
            self.daily_table("attempts", schema),
            match_retries,
            "failed_at",
            reach=self.patience,
        )
        self._outcomes.upsert(outcomes, batch_id)

    def result(self) -> DataFrame:
        return self._outcomes.read()

    @property
    def _outcomes(self) -> UpsertTable:
        schema = "client_ip string, object_key string, failed_at timestamp_ntz, recovered_at timestamp_ntz"
        return self.upsert_table(
            "outcomes", schema, ["client_ip", "object_key", "failed_at"]
        )


@dataclass(frozen=True)
class ProbeBursts(StreamJob):
    """Detect clients that request at least ``min_paths`` missing keys with no inactivity gap of ``quiet`` or longer.

    Burst duration is unbounded, and a late probe can merge two bursts. Bursts of every size are therefore stored, and
    each batch recomputes only those near its probes. A burst merged into another is soft-deleted via ``absorbed``.
    """

    name = "probe-bursts"

    quiet: timedelta = 2 * MINUTE
    min_paths: int = 5

    def prepare(self, stream: DataFrame) -> DataFrame:
        return incidents.probes(downloads(stream))

    def update(self, batch: DataFrame, batch_id: int) -> None:
        hours = HourSet.of(batch)
        if not hours.numbers:
            return
        self._probes.add_missing(batch.distinct(), hours)
        batch_ranges = _time_range_per_client(batch, "ts", "ts")
        with cached(
            self._bursts_near(batch_ranges, min(hours.numbers), batch_id)
        ) as affected_bursts:
            time_ranges = _time_range_per_client(
                union_by_name(
                    [batch_ranges, affected_bursts.toDF(*batch_ranges.columns)]
                ),
                "since",
                "until",
            )
            candidate_probes = self._probes.read_hours(
                hours | HourSet.of(affected_bursts, "burst_start", "burst_end")
            )
            probes_in_range = lookup_join(
                candidate_probes, time_ranges, "client_ip"
            ).filter(F.col("ts").between(F.col("since"), F.col("until")))
            recomputed_bursts = incidents.probe_bursts(probes_in_range, self.quiet)
            burst_updates = (
                union_by_name([recomputed_bursts, affected_bursts])
                .groupBy("client_ip", "burst_start")
                .agg(
                    *(
                        F.max(name).alias(name)
                        for name in ("burst_end", "probe_count", "path_count")
                    )
                )
            )
            self._bursts.upsert(
                burst_updates.withColumn("absorbed", F.col("probe_count").isNull()),
                batch_id,
            )

    def result(self) -> DataFrame:
        return (
            self._bursts.read()
            .filter(F.col("path_count") >= self.min_paths)
            .drop("absorbed")
        )

    def _bursts_near(
        self, time_ranges: DataFrame, first_hour: int, batch_id: int
    ) -> DataFrame:
        start = F.col("burst_start")
        end = F.col("burst_end")
        session_gap = F.lit(self.quiet)
        first_hour_start = slot_start(F.lit(first_hour).cast("bigint"), HOUR)
        recent_bursts = self._bursts.read(
            before_batch=batch_id, where=end > first_hour_start - session_gap
        )
        return (
            lookup_join(
                recent_bursts.filter(~F.col("absorbed")), time_ranges, "client_ip"
            )
            .filter(
                (end + session_gap > F.col("since"))
                & (start - session_gap < F.col("until"))
            )
            .select("client_ip", start, end)
        )

    @property
    def _probes(self) -> DailyTable:
        return self.daily_table(
            "probes",
            "client_ip string, object_key string, ts timestamp_ntz, line_digest binary",
        )

    @property
    def _bursts(self) -> UpsertTable:
        schema = (
            "client_ip string, burst_start timestamp_ntz, burst_end timestamp_ntz, probe_count bigint, "
            "path_count bigint, absorbed boolean"
        )
        return self.upsert_table("bursts", schema, ["client_ip", "burst_start"])


def _time_range_per_client(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    return df.groupBy("client_ip").agg(
        F.min(start_col).alias("since"), F.max(end_col).alias("until")
    )

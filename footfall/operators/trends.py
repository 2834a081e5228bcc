"""Usage trends over time and usage distribution across assets.

Requests are pre-aggregated to one row per key and day or month. The rows per key in the downstream windows are then
bounded by the number of calendar periods, even for hot keys.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.paths import file_type, site
from footfall.functions.statuses import status_class
from footfall.functions.times import (
    MICROSECOND,
    MINUTE,
    day_of,
    epoch_micros,
    floor_div,
    start_of_month,
)
from footfall.operators.usage import count_by_name, filter_to_inventory
from footfall.primitives.frames import shared
from footfall.primitives.ranking import with_positions


def _listed_daily_uses(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    return filter_to_inventory(
        count_by_name(uses, "use_count", day_of(F.col("ts")).alias("day")), inventory
    )


def daily_site_uses(uses: DataFrame) -> DataFrame:
    """Return the non-zero ``use_count`` per ``site`` and ``day``."""
    group_keys = site(F.col("name")).alias("site"), day_of(F.col("ts")).alias("day")
    return uses.groupBy(*group_keys).agg(F.count("*").alias("use_count"))


def top_assets_per_day(
    uses: DataFrame, inventory: DataFrame, top: int = 10
) -> DataFrame:
    """Return each day's most used inventory assets, with their share of that day's uses of inventory assets.

    Daily totals are joined after ranking. A rank-only window lets each task keep just its local top N before the
    shuffle, whereas also summing over the window would send a whole day's rows to one task.
    """
    daily_counts = shared(_listed_daily_uses(uses, inventory))
    daily_totals = daily_counts.groupBy("day").agg(
        F.sum("use_count").alias("day_total")
    )
    rank = F.row_number().over(
        Window.partitionBy("day").orderBy(F.desc("use_count"), "asset")
    )
    return (
        daily_counts.withColumn("usage_rank", rank)
        .filter(F.col("usage_rank") <= top)
        .join(daily_totals, "day")
        .select(
            "day",
            "usage_rank",
            "asset",
            "use_count",
            (F.col("use_count") / F.col("day_total")).alias("day_share"),
        )
    )


def monthly_usage_change(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute the month-over-month usage change per inventory asset, where both months have uses of any asset."""
    monthly_counts = shared(
        count_by_name(uses, "uses", start_of_month(F.col("ts")).alias("month"))
    )
    active_months = monthly_counts.agg(F.collect_set("month")).scalar()
    month = F.col("month_start")
    current_count = F.col("use_count")
    previous_count = F.col("previous_count")
    trend = (
        F.when(previous_count == 0, "started")
        .when(current_count == 0, "stopped")
        .when(current_count > previous_count, "up")
        .when(current_count < previous_count, "down")
        .otherwise("same")
    )
    return (
        filter_to_inventory(monthly_counts, inventory)
        .withColumn(
            "month_start", F.explode(F.array("month", F.add_months("month", 1)))
        )
        .filter(
            F.size(
                F.array_except(F.array(month, F.add_months(month, -1)), active_months)
            )
            == 0
        )
        .groupBy("month_start", "asset")
        .agg(
            F.sum(F.when(F.col("month") == month, F.col("uses")).otherwise(0)).alias(
                "use_count"
            ),
            F.sum(F.when(F.col("month") < month, F.col("uses")).otherwise(0)).alias(
                "previous_count"
            ),
        )
        .withColumns(
            {
                "change_ratio": F.try_divide(
                    current_count - previous_count, previous_count
                ),
                "trend": trend,
            }
        )
    )


def rolling_weekly_usage(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compute daily, rolling 7-day and cumulative use counts for each day on which an inventory asset was used."""
    asset_window = Window.partitionBy("asset").orderBy("day_number")
    return (
        _listed_daily_uses(uses, inventory)
        .withColumn("day_number", F.unix_date("day"))
        .select(
            "asset",
            "day",
            "use_count",
            F.sum("use_count")
            .over(asset_window.rangeBetween(-6, 0))
            .alias("week_count"),
            F.sum("use_count").over(asset_window).alias("running_total"),
            (F.col("day_number") - F.lag("day_number").over(asset_window)).alias(
                "days_since_previous"
            ),
        )
    )


def usage_concentration(
    uses: DataFrame, inventory: DataFrame, hot_percent: int = 80, warm_percent: int = 95
) -> DataFrame:
    """Rank used inventory assets and tier them as hot, warm or cold by the cumulative share of higher-ranked assets."""
    counts = filter_to_inventory(count_by_name(uses, "use_count"), inventory)
    cumulative_uses = F.col("running_weight")
    total_uses = F.col("total_weight")
    scaled_preceding_uses = (cumulative_uses - F.col("use_count")) * 100
    tier = (
        F.when(scaled_preceding_uses < total_uses * hot_percent, "hot")
        .when(scaled_preceding_uses < total_uses * warm_percent, "warm")
        .otherwise("cold")
    )
    return with_positions(
        counts, [F.desc("use_count"), F.asc("asset")], weight="use_count"
    ).select(
        "asset",
        "use_count",
        F.col("position").alias("usage_rank"),
        (cumulative_uses / total_uses).alias("cumulative_share"),
        tier.alias("tier"),
    )


def traffic_breakdown(requests: DataFrame) -> DataFrame:
    """Cube request and distinct asset counts by month, file type and status class. Null marks a subtotal."""
    # The cube expands its input eightfold, so pre-aggregate to one row per asset, month and status class.
    return (
        requests.groupBy(
            "asset",
            start_of_month(F.col("ts")).alias("month_start"),
            status_class().alias("status_class"),
        )
        .agg(F.count("*").alias("requests"))
        .withColumn("file_type", file_type(F.col("asset")))
        .cube("month_start", "file_type", "status_class")
        .agg(
            F.sum("requests").alias("request_count"),
            F.count_distinct("asset").alias("asset_count"),
        )
    )


def peak_request_rate(
    requests: DataFrame, span: timedelta = MINUTE, spans_per_block: int = 15
) -> DataFrame:
    """Return each asset's peak request count in a ``span`` starting at one of its requests, and the earliest such start.

    Requests are partitioned into time blocks that are sorted independently. Each block overlaps the first ``span`` of
    the next, so every sliding window is fully contained in the block where it starts.
    """
    span_micros = span // MICROSECOND
    block_micros = span_micros * spans_per_block
    primary_block = floor_div(F.col("micros"), block_micros)
    blocks = F.sequence(
        floor_div(F.col("micros") - span_micros, block_micros), primary_block
    )

    # Subtracting two cumulative counts takes linear time; Spark would recompute a sliding frame for every row.
    block_window = Window.partitionBy("asset", "block").orderBy("micros")
    count_through_end = F.count("*").over(
        block_window.rangeBetween(Window.unboundedPreceding, span_micros - 1)
    )
    count_before_start = F.count("*").over(
        block_window.rangeBetween(Window.unboundedPreceding, -1)
    )

    peak = F.min(F.struct((-F.col("in_span")).alias("negated"), "ts"))
    return (
        requests.withColumn("micros", epoch_micros(F.col("ts")))
        .withColumn("block", F.explode(blocks))
        .withColumn("in_span", count_through_end - count_before_start)
        .filter(F.col("block") == primary_block)
        # min() over structs needs a sort aggregate, so first hash-aggregate to one row per asset and count.
        .groupBy("asset", "in_span")
        .agg(F.min("ts").alias("ts"), F.count("*").alias("requests"))
        .groupBy("asset")
        .agg(
            (-peak["negated"]).alias("peak_requests"),
            peak["ts"].alias("peak_start"),
            F.sum("requests").alias("request_count"),
        )
    )


def usage_spikes(
    uses: DataFrame, min_active_days: int = 14, deviations: float = 6.0
) -> DataFrame:
    """Return the days when a site's uses exceed its median by more than ``deviations`` median absolute deviations."""
    site_window = Window.partitionBy("site")
    excess = F.col("use_count") - F.col("median_count")
    return (
        daily_site_uses(uses)
        .withColumns(
            {
                "active_days": F.count("*").over(site_window),
                "median_count": F.median("use_count").over(site_window),
            }
        )
        .filter(F.col("active_days") >= min_active_days)
        .withColumn("median_deviation", F.median(F.abs(excess)).over(site_window))
        .filter(excess > deviations * F.greatest("median_deviation", F.lit(1.0)))
        .drop("active_days")
    )

"""Forecasts of each site's daily uses."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.trends import daily_site_uses
from footfall.workspace import materialize

_WEEKDAYS = range(7)

# Half-life of the exponential decay that down-weights older days.
_HALF_LIFE_DAYS = 28

# Cap each site's daily counts at this quantile, so that a traffic spike does not inflate its baseline level.
_PEAK_QUANTILE = 0.9

# The number of uses at which a site's own weekday seasonality has the same weight as the global seasonality.
_SEASONALITY_PRIOR_WEIGHT = 100.0


def site_traffic_forecast(
    uses: DataFrame, first_day: date, days: int = 14, min_active_days: int = 14
) -> DataFrame:
    """Predict ``forecast_uses`` per ``site`` and ``day`` from ``first_day`` onward, using only earlier data.

    Only sites with at least ``min_active_days`` active days are included. A forecast is the site's recent level times
    a weekday seasonality factor. The factor is shrunk toward the global one for small sites, while large sites rely
    mostly on their own data. Days with no traffic on any site are treated as missing logs and do not lower the level.
    ``actual_uses`` is included for evaluation.
    """
    daily_df = materialize(daily_site_uses(uses))
    site_window = Window.partitionBy("site")
    train_df = (
        daily_df.filter(F.col("day") < F.lit(first_day))
        .withColumn("active_days", F.count("*").over(site_window))
        .filter(F.col("active_days") >= min_active_days)
        .withColumn(
            "ceiling", F.percentile("use_count", _PEAK_QUANTILE).over(site_window)
        )
        .withColumn(
            "weight", F.pow(0.5, F.datediff(F.lit(first_day), "day") / _HALF_LIFE_DAYS)
        )
        .withColumn("weighted_uses", F.least("use_count", "ceiling") * F.col("weight"))
    )
    weekday_weights, weekday_totals = (
        train_df.groupBy("day", "weight")
        .agg(F.sum("weighted_uses").alias("weighted_uses"))
        .agg(_sum_by_weekday("weight"), _sum_by_weekday("weighted_uses"))
        .first()
    )
    weekday_means = [
        total / weight if weight else 0.0
        for total, weight in zip(weekday_totals, weekday_weights, strict=True)
    ]

    weekday = F.weekday("day")
    site_share = F.zeroifnull(F.try_divide("volume", F.lit(sum(weekday_totals))))
    expected = site_share * F.get(F.lit(weekday_totals), weekday)
    seasonality = (F.get("by_weekday", weekday) + _SEASONALITY_PRIOR_WEIGHT) / (
        expected + _SEASONALITY_PRIOR_WEIGHT
    )
    return (
        train_df.groupBy("site")
        .agg(
            F.sum("weighted_uses").alias("volume"),
            _sum_by_weekday("weighted_uses").alias("by_weekday"),
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(F.lit(first_day), F.date_add(F.lit(first_day), days - 1))
            ),
        )
        .join(daily_df, ["site", "day"], "left")
        .select(
            "site",
            "day",
            F.zeroifnull("use_count").alias("actual_uses"),
            (site_share * F.get(F.lit(weekday_means), weekday) * seasonality).alias(
                "forecast_uses"
            ),
        )
    )


def _sum_by_weekday(col_name: str) -> Column:
    return F.array(
        *(
            F.zeroifnull(F.sum(F.when(F.weekday("day") == weekday, F.col(col_name))))
            for weekday in _WEEKDAYS
        )
    )

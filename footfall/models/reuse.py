"""Predict how likely each inventory asset is to be used again, as a measure of the risk of deleting it."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.models.logistic import fit_logistic_regression
from footfall.operators.usage import daily_counts
from footfall.workspace import materialize


def asset_reuse_forecast(
    uses: DataFrame,
    inventory: DataFrame,
    cutoff: date,
    period_days: int = 28,
    training_periods: int = 2,
) -> DataFrame:
    """Predict the ``probability`` that each inventory asset is used in the period starting at ``cutoff``.

    The model is trained on snapshots taken at the start of each of the ``training_periods`` periods before the cutoff.
    Features capture the frequency, regularity and recency of an asset's use over its history up to each snapshot.
    ``recent_uses`` counts the uses in the period before the cutoff.
    ``used_later`` is the ground truth as far as the data extends. It is for evaluation and never leaks into training.
    """
    snapshots_df = materialize(
        build_cutoff_snapshots(uses, inventory, cutoff, period_days, training_periods)
    )
    # Impute the maximum observed idle time for assets that were never used.
    max_idle_days = snapshots_df.agg(F.max("idle_days")).first()[0] or period_days
    features = {
        "volume": F.log1p("recent_uses"),
        "recent_regularity": F.log1p("recent_days"),
        "regularity": F.log1p("active_days"),
        "idleness": F.log1p(F.coalesce("idle_days", F.lit(max_idle_days))),
        "ever_used": F.col("idle_days").isNotNull().cast("double"),
    }
    features_df = snapshots_df.withColumns(features)
    probability = fit_logistic_regression(
        features_df.filter(F.col("periods_back") > 0),
        list(features),
        "used_later",
        0.001,
    )
    return features_df.filter(F.col("periods_back") == 0).select(
        "asset", "recent_uses", "used_later", probability.alias("probability")
    )


def build_cutoff_snapshots(
    uses: DataFrame, inventory: DataFrame, cutoff: date, period_days: int, periods: int
) -> DataFrame:
    """Build point-in-time features and a next-period label per asset, as of the cutoff and each earlier period."""

    def explode_periods_back() -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(periods)))

    age_days = F.datediff(F.lit(cutoff), "day") - F.col("periods_back") * period_days
    is_recent = age_days.between(1, period_days)
    is_past = age_days >= 1
    activity_df = (
        daily_counts(uses)
        .withColumn("periods_back", explode_periods_back())
        .groupBy("asset", "periods_back")
        .agg(
            F.sum(F.when(is_recent, F.col("request_count"))).alias("recent_uses"),
            F.count_if(is_recent).alias("recent_days"),
            F.count_if(is_past).alias("active_days"),
            F.min(F.when(is_past, age_days)).alias("idle_days"),
            F.bool_or(age_days.between(1 - period_days, 0)).alias("used_later"),
        )
    )
    return (
        inventory.select("asset", explode_periods_back().alias("periods_back"))
        .join(activity_df, ["asset", "periods_back"], "left")
        .fillna(
            {"recent_uses": 0, "recent_days": 0, "active_days": 0, "used_later": False}
        )
    )

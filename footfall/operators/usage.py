"""Core usage reports: which inventory assets are used, and how often.

Uses are aggregated by name before being joined to the inventory. Both sides of the join then have one row per asset,
so it has no skew and needs no broadcast, regardless of inventory size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import day_of
from footfall.primitives.frames import keep_if_nonempty, shared
from footfall.primitives.joins import lookup_join
from footfall.primitives.ranking import with_positions


def count_by_name(uses: DataFrame, count_column: str, *group_keys: Column) -> DataFrame:
    """Count uses grouped by name (aliased to ``asset``) and any additional ``group_keys``."""
    return uses.groupBy(F.col("name").alias("asset"), *group_keys).agg(
        F.count("*").alias(count_column)
    )


def filter_to_inventory(df: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the rows whose ``asset`` is in the inventory."""
    return df.join(inventory.select("asset"), "asset", "left_semi")


def with_counts(inventory: DataFrame, counts: DataFrame) -> DataFrame:
    """Left join ``counts`` to the inventory on ``asset``, filling missing counts with zero."""
    return inventory.join(counts, "asset", "left").fillna(
        0, counts.drop("asset").columns
    )


def with_use_count(inventory: DataFrame, uses: DataFrame) -> DataFrame:
    """Add ``use_count``: the number of uses whose name exactly matches the inventory asset."""
    return with_counts(inventory, count_by_name(uses, "use_count"))


def usage_total(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``request_count`` for every inventory asset, including zeros.

    The result is empty if ``uses`` is empty, since that suggests missing logs or a wrong filter rather than an
    entirely unused store.
    """
    return keep_if_nonempty(
        with_counts(inventory.select("asset"), count_by_name(uses, "request_count")),
        uses,
    )


def daily_counts(uses: DataFrame) -> DataFrame:
    """Return the non-zero ``request_count`` per ``day`` and name (aliased to ``asset``)."""
    counts = count_by_name(uses, "request_count", day_of(F.col("ts")).alias("day"))
    return counts.select("day", "asset", "request_count")


def daily_usage(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``request_count`` for every inventory asset on every day with any use, including zeros.

    Most rows are zeros, and these are never shuffled: each asset is joined once to a small array of its counts and
    then exploded over the report days, whose number is bounded by the date range.
    """
    counts = shared(daily_counts(uses))
    report_days = counts.agg(F.collect_set("day")).scalar()
    counts_by_asset = counts.groupBy("asset").agg(
        F.collect_list(F.struct("day", "request_count")).alias("used")
    )
    used_days_first = F.coalesce(
        F.array_union("used.day", "report_days"), F.col("report_days")
    )
    return (
        inventory.select("asset")
        .join(counts_by_asset, "asset", "left")
        .withColumn("report_days", report_days)
        .select("asset", "used", F.posexplode(used_days_first).alias("place", "day"))
        .select(
            "day",
            "asset",
            F.zeroifnull(F.get("used", "place")["request_count"]).alias(
                "request_count"
            ),
        )
    )


def known_asset_requests(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the uses whose name is in the inventory, with ``name`` renamed to ``listed_asset``."""
    inventory_names = inventory.select(F.col("asset").alias("name"))
    return (
        lookup_join(uses, inventory_names, "name", "left_semi")
        .select(*uses.columns)
        .withColumnRenamed("name", "listed_asset")
    )


def unused_assets(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the inventory assets with a count of 0 in :func:`usage_total`."""
    used_assets = uses.select(F.col("name").alias("asset")).distinct()
    return keep_if_nonempty(
        inventory.select("asset").join(used_assets, "asset", "left_anti"), uses
    )


def orphan_requests(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return ``request_count`` for names that were served but are missing from the inventory."""
    return count_by_name(uses, "request_count").join(
        inventory.select("asset"), "asset", "left_anti"
    )


def sum_usage_reports(reports: DataFrame) -> DataFrame:
    """Sum the ``(asset, request_count)`` entries in the reports' ``asset_counts`` into one total per asset."""
    return (
        reports.select(F.inline("asset_counts"))
        .filter(F.col("asset").isNotNull())
        .groupBy("asset")
        .agg(F.zeroifnull(F.sum("request_count")).alias("request_count"))
    )


def rank_by_request_count(totals: DataFrame) -> DataFrame:
    """Add ``entry_number``, a 1-based rank by descending ``request_count`` with ties broken by ``asset``."""
    ranked = with_positions(
        totals, [F.desc("request_count"), F.asc("asset")], weight="request_count"
    )
    return ranked.select(*totals.columns, F.col("position").alias("entry_number"))


def usage_changes(previous_totals: DataFrame, current_totals: DataFrame) -> DataFrame:
    """Return ``asset``, ``previous_count``, ``request_count`` and ``change`` for assets whose usage totals differ.

    ``change`` is ``added``, ``removed``, ``revived`` (up from 0), ``rose`` or ``fell``. The request history is
    append-only, so a decrease indicates lost requests or a changed filter.
    """
    previous_count = F.col("previous_count")
    current_count = F.col("request_count")
    change = (
        F.when(F.isnull(previous_count), "added")
        .when(F.isnull(current_count), "removed")
        .when(previous_count == 0, "revived")
    )
    return (
        previous_totals.select("asset", current_count.alias("previous_count"))
        .join(current_totals.select("asset", current_count), "asset", "full")
        .filter(~previous_count.eqNullSafe(current_count))
        .withColumn(
            "change",
            change.when(current_count > previous_count, "rose").otherwise("fell"),
        )
    )

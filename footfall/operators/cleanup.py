"""Storage cleanup analyses: identify stale, superseded, duplicate and unreferenced assets."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.paths import (
    clean_name,
    enclosing_folders,
    folder,
    percent_decoded,
)
from footfall.functions.statuses import is_success
from footfall.functions.text import before, remove_prefix
from footfall.functions.times import day_of, start_of_day
from footfall.operators.records import has_bot_user_agent, deduplicate_lines
from footfall.operators.usage import daily_counts, with_use_count
from footfall.primitives.frames import keep_if_nonempty, shared, union_by_name
from footfall.primitives.joins import lookup_join
from footfall.workspace import materialize

# A content hash or three-part version number between a dash and the extension of a script or stylesheet.
_VERSION_SUFFIX = r"-(?:[0-9a-f]{8}|\d+\.\d+\.\d+)(?=(?:\.js|\.min\.js|\.css)\z)"


def asset_last_use(
    uses: DataFrame, inventory: DataFrame, report_date: date, stale_after_days: int = 30
) -> DataFrame:
    """Return each inventory asset's first and last use, and its usage state: ``active``, ``stale`` or ``never``."""
    usage_stats = uses.groupBy(F.col("name").alias("asset")).agg(
        F.count("*").alias("use_count"),
        F.count_distinct(day_of(F.col("ts"))).alias("active_days"),
        F.min("ts").alias("first_use"),
        F.max("ts").alias("last_use"),
    )
    idle_days = F.datediff(F.lit(report_date), day_of(F.col("last_use")))
    state = (
        F.when(idle_days.isNull(), "never")
        .when(idle_days > stale_after_days, "stale")
        .otherwise("active")
    )
    return (
        inventory.select("asset")
        .join(usage_stats, "asset", "left")
        .fillna(0, ["use_count", "active_days"])
        .withColumns({"idle_days": idle_days, "usage_state": state})
    )


def normalized_usage(
    uses: DataFrame, inventory: DataFrame, environment: str
) -> DataFrame:
    """Count each inventory asset's uses by exact name and by normalized name.

    Normalization strips the query string and environment prefix and decodes percent-encoding.
    """
    # Aggregate first so that each distinct path is decoded once rather than once per request.
    path_counts = shared(uses.groupBy("asset", "name").agg(F.count("*").alias("uses")))
    exact_counts = path_counts.groupBy(F.col("name").alias("asset")).agg(
        F.sum("uses").alias("plain_count")
    )
    join_key = clean_name(F.col("asset"), environment)
    normalized_counts = path_counts.groupBy(join_key.alias("key")).agg(
        F.sum("uses").alias("clean_count")
    )
    is_wrongly_unused = (F.col("plain_count") == 0) & (F.col("clean_count") > 0)
    return (
        inventory.select(
            "asset", remove_prefix(F.col("asset"), environment).alias("key")
        )
        .join(exact_counts, "asset", "left")
        .join(normalized_counts, "key", "left")
        .fillna(0, ["plain_count", "clean_count"])
        .select(
            "asset",
            "plain_count",
            "clean_count",
            is_wrongly_unused.alias("wrongly_unused"),
        )
    )


def deletion_candidates(
    requests: DataFrame,
    script_tags: DataFrame,
    inventory: DataFrame,
    environment: str,
    uploaded_before: date,
) -> DataFrame:
    """Return files older than ``uploaded_before`` that are not referenced by any request or script tag.

    Requests of any status are matched by normalized path. If no request succeeded, the logs are considered
    unreliable and the result is empty.
    """
    requested_paths = shared(requests.select("asset").distinct())
    requested_keys = requested_paths.select(
        clean_name(F.col("asset"), environment).alias("key")
    )
    referenced_keys = shared(
        requested_keys.unionByName(script_tags.select(F.col("asset").alias("key")))
    ).distinct()
    candidates = (
        inventory.filter(
            (F.col("last_modified") < start_of_day(uploaded_before))
            & ~F.col("asset").endswith("/")
        )
        .withColumn("key", remove_prefix(F.col("asset"), environment))
        .join(referenced_keys, "key", "left_anti")
        .select("asset", "size_bytes", "last_modified")
    )
    return keep_if_nonempty(candidates, requests.filter(is_success()))


def folder_usage_rollup(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Roll up use counts and total and unused asset counts and bytes per folder, including subfolders."""
    is_unused = F.col("use_count") == 0
    size = F.zeroifnull("size_bytes")
    measures = {
        "asset_count": F.count("*"),
        "use_count": F.sum("use_count"),
        "unused_count": F.count_if(is_unused),
        "total_bytes": F.sum(size),
        "unused_bytes": F.sum(F.when(is_unused, size).otherwise(0)),
    }
    # Pre-aggregate per folder so that only folder totals, not individual assets, are exploded to ancestor folders.
    return (
        with_use_count(inventory, uses)
        .groupBy(folder(F.col("asset")).alias("own_folder"))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .select(
            F.posexplode(enclosing_folders(F.col("own_folder"))).alias(
                "depth", "folder"
            ),
            *measures
        )
        .groupBy("folder", "depth")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )


def asset_version_usage(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Report usage of scripts and stylesheets that have multiple versions.

    Each row names the current version. Superseded versions also get their use count since it was uploaded.
    """
    versions = inventory.filter(F.col("asset").rlike(_VERSION_SUFFIX)).withColumn(
        "family", F.regexp_replace("asset", _VERSION_SUFFIX, "")
    )
    version_struct = F.struct(
        F.col("last_modified").alias("replaced_at"),
        F.col("asset").alias("current_asset"),
    )
    families = (
        versions.groupBy("family")
        .agg(F.count("*").alias("versions"), F.max(version_struct).alias("newest"))
        .filter(F.col("versions") > 1)
        .select("family", "newest.*")
    )
    family_versions = shared(
        lookup_join(versions.select("asset", "family"), families, "family")
    )
    versioned_uses = uses.filter(F.col("name").rlike(_VERSION_SUFFIX)).select(
        F.col("name").alias("asset"), "ts"
    )
    use_counts = (
        lookup_join(versioned_uses, family_versions, "asset")
        .groupBy("asset")
        .agg(
            F.count("*").alias("use_count"),
            F.count_if(F.col("ts") >= F.col("replaced_at")).alias("late_uses"),
        )
    )
    is_superseded = (F.col("asset") != F.col("current_asset")) & F.col(
        "replaced_at"
    ).isNotNull()
    return family_versions.join(use_counts, "asset", "left").select(
        "asset",
        "family",
        "current_asset",
        F.zeroifnull("use_count").alias("use_count"),
        F.when(is_superseded, F.zeroifnull("late_uses")).alias("uses_since_replaced"),
    )


def duplicate_assets(uses: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return assets with identical content, the most used copy to keep, and the bytes freed by deleting the rest."""
    content_keys = ["etag", "size_bytes"]
    files = shared(
        with_use_count(
            inventory.filter(F.col("etag").isNotNull() & (F.col("size_bytes") > 0)),
            uses,
        )
    )
    most_used_asset = F.min(F.struct(-F.col("use_count"), "asset"))["asset"]
    duplicate_groups = (
        files.groupBy(*content_keys)
        .agg(F.count("*").alias("copy_count"), most_used_asset.alias("keep_asset"))
        .filter(F.col("copy_count") > 1)
    )
    freed_bytes = F.when(F.col("asset") == F.col("keep_asset"), 0).otherwise(
        F.col("size_bytes")
    )
    return lookup_join(files, duplicate_groups, content_keys).select(
        "asset",
        "copy_count",
        "use_count",
        "keep_asset",
        freed_bytes.alias("freed_bytes"),
    )


def other_environment_usage(
    requests: DataFrame, unused_assets: DataFrame, environments: Sequence[str]
) -> DataFrame:
    """Return the ``unused_assets`` that were served under one of ``environments`` and so may still be needed.

    Paths are percent-decoded and matched without their query string. If environment folders are nested, a request
    is attributed to the longest matching prefix.
    """
    matches = (
        F.when(F.col("asset").startswith(env), env)
        for env in sorted(environments, key=len, reverse=True)
    )
    environment = F.coalesce(*matches, F.lit(None).cast("string")).alias("environment")
    join_key = percent_decoded(
        before(remove_prefix(F.col("asset"), F.col("environment")), "?")
    )
    return (
        requests.filter(is_success())
        .select("asset", "ts", environment)
        .dropna(subset="environment")
        .groupBy(join_key.alias("asset"), "environment")
        .agg(F.count("*").alias("use_count"), F.max("ts").alias("last_use"))
        .join(unused_assets, "asset", "left_semi")
    )


def robot_only_assets(
    downloads: DataFrame, requests: DataFrame, inventory: DataFrame, environment: str
) -> DataFrame:
    """Return the inventory assets that were downloaded only by bots.

    A client is a bot if any of its downloads has a bot user agent. A download without a client IP is classified by
    its own user agent. ``requests`` holds all requests counted by the report. Stored requests have no client, so a
    use is attributed to a bot only if it matches a download on asset, timestamp and status. Any other use, by raw or
    normalized path, excludes the asset from the result.
    """
    is_served = is_success() & F.col("object_key").startswith(environment)
    asset = F.when(
        is_served, percent_decoded(remove_prefix(F.col("object_key"), environment))
    )
    flagged = downloads.withColumns(
        {"asset": asset, "declared": has_bot_user_agent()}
    ).filter(is_served | F.col("declared"))
    join_keys = ["asset", "ts", "status_code"]
    unique_downloads = materialize(
        deduplicate_lines(flagged, *join_keys, "client_ip", "declared")
    )
    bot_clients = (
        unique_downloads.filter("declared")
        .select("client_ip", F.lit(True).alias("robot"))
        .distinct()
    )

    path_variants = F.array(
        clean_name(F.col("asset"), environment),
        remove_prefix(F.col("asset"), environment),
    )
    uses = requests.filter(is_success()).withColumn(
        "asset", F.explode(F.array_distinct(path_variants))
    )
    unmatched_assets = (
        uses.join(unique_downloads, join_keys, "left_anti").select("asset").distinct()
    )
    return (
        lookup_join(
            unique_downloads.dropna(subset="asset"), bot_clients, "client_ip", "left"
        )
        .groupBy("asset")
        .agg(
            F.count("*").alias("download_count"),
            F.max("ts").alias("last_download"),
            F.bool_and(F.coalesce("robot", "declared")).alias("only_robots"),
        )
        .filter("only_robots")
        .join(inventory.select("asset"), "asset", "left_semi")
        .join(unmatched_assets, "asset", "left_anti")
        .drop("only_robots")
    )


def idle_rule_backtest(
    uses: DataFrame, inventory: DataFrame, idle_days: Sequence[int]
) -> DataFrame:
    """Backtest the retention rule "delete an asset after N full idle days" for each threshold in ``idle_days``.

    Before its first use, an asset is idle from the day after its upload (``last_modified``) or after the first day
    with any use, whichever is later. Returns one row per threshold with ``deleted_assets``, ``missed_assets`` (those
    used after deletion), ``missed_share`` (null if nothing was deleted) and ``broken_uses`` (uses that would have
    failed). If ``uses`` is empty, no rule deletes anything.
    """
    daily_usage = materialize(daily_counts(uses))
    thresholds = F.explode(F.lit(sorted(set(idle_days)))).alias("idle_days")
    first_day, last_day = (
        daily_usage.agg(agg_func("day")).scalar() for agg_func in (F.min, F.max)
    )
    tracked_assets = inventory.select(
        "asset", F.greatest(day_of(F.col("last_modified")), first_day).alias("since")
    )
    asset_window = Window.partitionBy("asset").orderBy("day")
    idle_days_before_use = (
        F.datediff("day", F.coalesce(F.lag("day").over(asset_window), "since")) - 1
    )
    has_broken_uses = F.col("broken_uses") > 0
    deletions = (
        tracked_assets.join(daily_usage, "asset", "left")
        .withColumn("idle_before", idle_days_before_use)
        .withColumn("longest_idle", F.max("idle_before").over(asset_window))
        .select("*", thresholds)
        .groupBy("asset", "idle_days")
        .agg(
            F.max(F.coalesce("day", "since")).alias("quiet_after"),
            F.sum(
                F.when(
                    F.col("longest_idle") >= F.col("idle_days"), F.col("request_count")
                )
            ).alias("broken_uses"),
        )
        .filter(
            has_broken_uses
            | (F.datediff(last_day, "quiet_after") >= F.col("idle_days"))
        )
    )
    return (
        union_by_name([deletions, uses.sparkSession.range(1).select(thresholds)])
        .groupBy("idle_days")
        .agg(
            F.count("asset").alias("deleted_assets"),
            F.count_if(has_broken_uses).alias("missed_assets"),
            F.try_divide(F.count_if(has_broken_uses), F.count("asset")).alias(
                "missed_share"
            ),
            F.zeroifnull(F.sum("broken_uses")).alias("broken_uses"),
        )
    )

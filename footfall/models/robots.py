"""Score clients by their similarity to self-declared bots, so that crawler traffic does not make assets look active."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.statuses import failed, not_modified
from footfall.functions.times import MINUTE, SECOND, slot
from footfall.models.logistic import fit_logistic_regression
from footfall.operators.records import has_bot_user_agent, deduplicate_lines
from footfall.workspace import materialize

_RATE_FEATURES = ("unreferred", "revalidated", "failing")
_FEATURES = (*_RATE_FEATURES, "volume", "variety", "pace", "one_at_a_time")


def robot_client_scores(downloads: DataFrame, folds: int = 4) -> DataFrame:
    """Flag each client that has a ``bot`` user agent, and compute a ``robot_score`` from behavioural features only.

    Scores are out-of-fold predictions: each fold of clients is scored by a model trained on the other folds. A client's
    own label therefore never leaks into its score, and a high score without the label suggests an undeclared bot.
    """
    clients_df = materialize(_build_client_features(downloads))
    fold = F.pmod(F.xxhash64("first_seen", "download_count"), F.lit(folds))
    scores = (
        F.when(
            fold == fold_id,
            fit_logistic_regression(
                clients_df.filter(fold != fold_id), _FEATURES, "declared_robot", 0.01
            ),
        )
        for fold_id in range(folds)
    )
    return clients_df.select(
        "client_ip",
        "download_count",
        "declared_robot",
        F.coalesce(*scores).alias("robot_score"),
    )


def _build_client_features(downloads: DataFrame) -> DataFrame:
    """Build one feature row per client. All features support partial aggregation, so a busy proxy causes no skew.

    A browser sends a referrer, revalidates its cache and fetches a page's assets within the same second. A crawler
    requests keys sequentially, rarely repeats one, and hits more missing keys.
    """
    flagged_df = downloads.filter(F.col("client_ip").isNotNull()).withColumns(
        {
            "declared": has_bot_user_agent(),
            "unreferred": F.col("referrer").isNull(),
            "revalidated": not_modified(),
            "failing": failed(),
        }
    )
    download_count = F.count("*")

    def distinct_ratio(column: Column) -> Column:
        return F.approx_count_distinct(column, rsd=0.1) / download_count

    return (
        deduplicate_lines(
            flagged_df, "client_ip", "ts", "object_key", "declared", *_RATE_FEATURES
        )
        .groupBy("client_ip")
        .agg(
            download_count.alias("download_count"),
            F.bool_or("declared").alias("declared_robot"),
            F.min("ts").alias("first_seen"),
            *(
                (F.count_if(feature) / download_count).alias(feature)
                for feature in _RATE_FEATURES
            ),
            F.log(download_count).alias("volume"),
            distinct_ratio(F.col("object_key")).alias("variety"),
            distinct_ratio(slot(F.col("ts"), MINUTE)).alias("pace"),
            distinct_ratio(slot(F.col("ts"), SECOND)).alias("one_at_a_time"),
        )
    )

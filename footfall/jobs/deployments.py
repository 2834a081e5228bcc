"""Compute usage totals for multiple deployments in a single pass over their shared logs."""

from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.functions.statuses import is_success
from footfall.functions.text import remove_prefix
from footfall.operators.inventory import build_inventory
from footfall.operators.parsing import accepted_lines
from footfall.operators.requests import distinct_requests
from footfall.primitives.frames import empty_frame
from footfall.workspace import cached, materialize

DEPLOYMENT_TOTALS_DIR = "deployment-totals"

_TOTALS_SCHEMA = "deployment string, asset string, request_count bigint"

# Deployment settings are inlined into the query plan as a literal, in batches of this size.
_DEPLOYMENTS_PER_PASS = 100


def write_deployment_totals(
    lines_df: DataFrame, listing_df: DataFrame, deployments_df: DataFrame, output: str
) -> DataFrame:
    """Write each deployment's totals to ``deployment-totals/report=usage-<deployment>`` and return this run's totals.

    The logs are parsed and aggregated once, unfiltered. Each deployment's filters are then applied to the per-asset
    counts, which are far smaller than the logs. No partition is written for a deployment with no successful requests
    or no assets, and any partition left for it by a previous run is excluded from the result.
    """
    spark = lines_df.sparkSession
    location = f"{output}/{DEPLOYMENT_TOTALS_DIR}"
    successful_df = distinct_requests(accepted_lines(lines_df, "")).filter(is_success())
    counts_df = materialize(
        successful_df.groupBy("asset").agg(F.count("*").alias("request_count"))
    )
    written_partitions = []
    for batch in batched(deployments_df.toLocalIterator(), _DEPLOYMENTS_PER_PASS):
        totals_df = _compute_totals(counts_df, build_inventory(listing_df), batch)
        with cached(
            totals_df.withColumn(
                "report", F.concat(F.lit("usage-"), F.url_encode("deployment"))
            )
        ) as reports_df:
            writer = reports_df.orderBy(
                "report", F.desc("request_count"), "asset"
            ).write.partitionBy("report")
            writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").json(
                location
            )
            written_partitions += [
                name for (name,) in reports_df.select("report").distinct().collect()
            ]
    if not written_partitions:
        return empty_frame(spark, _TOTALS_SCHEMA)
    return (
        spark.read.json(location, f"{_TOTALS_SCHEMA}, report string")
        .filter(F.col("report").isin(written_partitions))
        .drop("report")
    )


def _to_struct_literal(row: Row) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in row.asDict().items()))


def _compute_totals(
    counts_df: DataFrame, inventory_df: DataFrame, deployments: Sequence[Row]
) -> DataFrame:
    deployments_array = F.array(*map(_to_struct_literal, deployments))

    def explode_matching_deployments(filter_name: str) -> Column:
        return F.inline(
            F.filter(
                deployments_array,
                lambda deployment: F.col("asset").contains(deployment[filter_name]),
            )
        )

    matched_df = counts_df.select("*", explode_matching_deployments("asset_filter"))
    usage_df = matched_df.groupBy(
        "deployment",
        remove_prefix(F.col("asset"), F.col("asset_filter")).alias("asset"),
    ).agg(F.sum("request_count").alias("request_count"))
    return (
        inventory_df.select("asset", explode_matching_deployments("inventory_filter"))
        .filter(
            F.array_contains(
                matched_df.agg(F.collect_set("deployment")).scalar(),
                F.col("deployment"),
            )
        )
        .join(usage_df, ["deployment", "asset"], "left")
        .select(
            "deployment", "asset", F.zeroifnull("request_count").alias("request_count")
        )
    )

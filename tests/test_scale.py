"""Test the properties of executed plans that determine whether a query scales on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from footfall.operators import cleanup, traffic, usage
from footfall.plans.catalog import all_queries

QUERIES = all_queries()


def get_executed_plan(df) -> str:
    """Run the query and return its final physical plan, without the initial plans that AQE also prints."""
    df.collect()
    plan_lines, initial_plan_depth = [], None
    for line in df._jdf.queryExecution().executedPlan().toString().splitlines():
        depth = len(line) - len(line.lstrip(" :"))
        if initial_plan_depth is None or depth <= initial_plan_depth:
            initial_plan_depth = depth if "== Initial Plan ==" in line else None
            plan_lines.append(line)
    return "\n".join(plan_lines)


@pytest.fixture
def nothing_fits_a_broadcast(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
        }
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "daily_usage",
        "normalized_usage",
        "monthly_usage_change",
        "top_assets_per_day",
        "duplicate_assets",
        "asset_version_usage",
        "failure_episodes",
        "failures_after_delete",
        "history_gaps",
        "log_delivery_lag",
        "client_sessions",
        "peak_request_rate",
        "robot_only_assets",
        "idle_rule_backtest",
    ],
)
def test_branching_plans_scan_large_tables_once_without_broadcast(
    spark, tables_root, name
):
    plan = get_executed_plan(QUERIES[name](spark, f"{tables_root}/sf0.001"))
    assert (
        plan.count("access_logs.parquet") <= 1
        and plan.count("request_history.parquet") <= 1
    )
    assert not re.search("Broadcast|CartesianProduct|Python", plan)


def test_parser_pushes_down_filters_and_parses_timestamps_once(spark, sample_dir):
    plan = get_executed_plan(QUERIES["distinct_requests"](spark, sample_dir))
    assert (
        "StringContains(line, REST.GET.OBJECT )" in plan
        and "ReadSchema: struct<line:string>" in plan
    )
    assert plan.count("gettimestamp(") == 1


def test_top_assets_per_day_applies_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES["top_assets_per_day"](spark, sample_dir)),
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "operator",
    [
        usage.known_asset_requests,
        cleanup.asset_version_usage,
        lambda df, _: traffic.client_sessions(df),
    ],
    ids=["known_asset_requests", "asset_version_usage", "client_sessions"],
)
def test_hot_key_triggers_skew_join(spark, configure, operator):
    configure(
        {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000)
    name = F.format_string("lib-%08x.js", skewed_key)
    ts = F.timestamp_micros("id").cast("timestamp_ntz")
    requests_df = spark.range(60_000, numPartitions=8).withColumns(
        dict.fromkeys(("name", "client_ip", "object_key"), name)
        | {"ts": ts, "status_code": F.lit(200), "line_digest": F.col("id")}
    )
    inventory_df = requests_df.groupBy(F.col("name").alias("asset")).agg(
        F.min("ts").alias("last_modified")
    )
    assert "skew=true" in get_executed_plan(operator(requests_df, inventory_df))

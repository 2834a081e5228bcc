"""Tests that compare approximate queries with exact results."""

import math

import pytest
from pyspark.sql import functions as F

from footfall.operators import sketches
from footfall.plans import estimates
from footfall.plans.inputs import INPUT_CTES_SQL
from tests.comparing import collect_sorted_rows, run_sql


@pytest.fixture(params=["large_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(query, data_dir):
    return collect_sorted_rows(run_sql(f"{INPUT_CTES_SQL} {query}", data_dir))


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_clients_per_asset(spark, folder):
    exact = query_exact_rows(
        """SELECT object_key, count(DISTINCT client_ip) FROM downloads
           WHERE status_code < 400 AND client_ip IS NOT NULL AND object_key IS NOT NULL GROUP BY ALL""",
        folder,
    )
    approx = dict(
        collect_sorted_rows(estimates.approx_clients_per_asset(spark, folder))
    )
    assert list(approx) == [key for key, _ in exact]
    assert all(
        approx[key] >= 1 and is_within_tolerance(approx[key], client_count)
        for key, client_count in exact
    )


def test_latency_percentiles(spark, folder):
    exact = query_exact_rows(
        """SELECT ts::DATE, status_code >= 400, list(total_ms ORDER BY total_ms) FROM downloads
           WHERE total_ms IS NOT NULL GROUP BY ALL""",
        folder,
    )
    approx = collect_sorted_rows(estimates.approx_latency_percentiles(spark, folder))
    for row, (day, failed, latencies) in zip(approx, exact, strict=True):
        assert row[:3] == (day, failed, len(latencies))
        for estimate, quantile in zip(row[3:], (0.5, 0.95, 0.99), strict=True):
            min_rank = max(1, math.floor((quantile - 0.002) * len(latencies)))
            max_rank = min(
                len(latencies), math.ceil((quantile + 0.002) * len(latencies))
            )
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_frequent_failures(spark, folder):
    query = "SELECT asset, count(*) FROM request_history WHERE asset IS NOT NULL AND status_code >= 400 GROUP BY ALL"
    exact = dict(query_exact_rows(query, folder))
    total = sum(exact.values())
    approx = dict(
        collect_sorted_rows(estimates.approx_frequent_failures(spark, folder))
    )
    assert (
        approx.keys()
        >= {asset for asset, count in exact.items() if count >= 0.005 * total}
        != set()
    )
    assert all(
        exact[asset] >= 0.004 * total >= 4 * abs(count - exact[asset])
        for asset, count in approx.items()
    )


def test_active_assets(spark, folder, tmp_path):
    names_by_day = dict(
        query_exact_rows(
            "SELECT ts::DATE, list(DISTINCT name) FROM stored_uses GROUP BY ALL", folder
        )
    )
    approx = collect_sorted_rows(
        estimates.approx_active_assets(spark, folder, output=str(tmp_path))
    )
    assert [day for day, *_ in approx] == list(names_by_day)
    for day, *counts in approx:
        for count, window_days in zip(counts, (1, 7, 28), strict=True):
            assert is_within_tolerance(
                count,
                len(
                    set().union(
                        *(
                            names
                            for usage_day, names in names_by_day.items()
                            if 0 <= (day - usage_day).days < window_days
                        )
                    )
                ),
            )
    sketch_rows = collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "daily-name-sketches"))
    )
    assert len(sketch_rows) == len(names_by_day) and all(
        len(sketch) < 17_000 for _, sketch in sketch_rows
    )


def test_unused_assets_never_include_used_assets(spark, folder):
    exact = set(
        query_exact_rows(
            "SELECT asset FROM inventory WHERE asset NOT IN (SELECT name FROM stored_uses)",
            folder,
        )
    )
    approx = collect_sorted_rows(estimates.approx_unused_assets(spark, folder))
    assert set(approx) <= exact
    assert 0 < len(set(approx)) == len(approx) >= len(exact) - max(0.02 * len(exact), 3)


def test_frequent_failures_finds_heavy_hitters_when_long_tail_overflows_sketch(
    spark, configure
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    bucket = F.col("id") % 10_000
    asset = (
        F.when(bucket < 50, "")
        .when(bucket < 89, "just below")
        .when(bucket < 3000, "é")
        .otherwise(F.hex("id"))
    )
    failures_df = spark.range(400_000, numPartitions=7).select(
        asset.alias("asset"), F.lit(404).alias("status_code")
    )
    assert dict(
        collect_sorted_rows(sketches.frequent_failures(failures_df))
    ) == pytest.approx({"": 2000, "é": 116_440}, abs=400)


def test_bloom_filter_and_daily_sketches_stay_accurate_at_high_cardinality(spark):
    usage_df = spark.range(200_000).select(
        F.hex("id").alias("name"), F.expr("timestamp_ntz '2025-01-01'").alias("ts")
    )
    inventory_df = spark.range(300_000).select(F.hex("id").alias("asset"))
    unused_df = sketches.find_definitely_unused_assets(
        sketches.build_usage_bloom_filter(usage_df), inventory_df
    )
    unused_ids = [int(asset, 16) for (asset,) in collect_sorted_rows(unused_df)]
    assert min(unused_ids) >= 200_000 and len(unused_ids) > 99_800
    ((_, *counts),) = collect_sorted_rows(
        sketches.active_assets(sketches.daily_name_sketches(usage_df))
    )
    assert all(is_within_tolerance(count, 200_000) for count in counts)

"""Model tests: held-out accuracy against simple baselines, data leakage, and recovery of synthetic patterns."""

import random
import re
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from footfall.models import path_patterns, profiles, reuse, robots, site_traffic
from footfall.operators.records import downloads
from footfall.plans import learning
from footfall.plans.inputs import INPUT_CTES_SQL, Inputs
from tests.comparing import collect_sorted_rows, run_sql
from tests.made_up import (
    START,
    make_assets_df,
    timestamp_at,
    make_df,
    make_lines_df,
    log_line,
)

USES_SCHEMA = "name string, ts timestamp_ntz"


@pytest.fixture(params=["sample_dir", "large_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def load_site_uses(data_dir) -> pd.DataFrame:
    return run_sql(
        f"{INPUT_CTES_SQL} SELECT split_part(name, '/', 1) AS site, ts FROM stored_uses",
        data_dir,
    ).to_pandas()


def test_reuse_forecast_beats_recent_usage_and_constant_baselines(spark, folder):
    result = learning.asset_reuse_forecast(spark, folder).toArrow().to_pandas()
    assert result.probability.between(0, 1).all()
    labels = result.used_later
    assert area_under_curve(result.probability, labels) > area_under_curve(
        result.recent_uses, labels
    )
    assert ((result.probability - labels) ** 2).mean() < 0.7 * labels.var(ddof=0)


def test_reuse_forecast_does_not_leak_data_after_cutoff(spark, sample_dir):
    inputs = Inputs(spark, sample_dir)
    cutoff = date(2025, 3, 1)

    def predict_probabilities(uses_df):
        return [
            row[-1]
            for row in collect_sorted_rows(
                reuse.asset_reuse_forecast(uses_df, inputs.inventory(), cutoff)
            )
        ]

    expected = predict_probabilities(
        inputs.stored_uses().where("cast(ts as date) < '2025-03-01'")
    )
    assert predict_probabilities(inputs.stored_uses()) == pytest.approx(
        expected, abs=1e-6
    )


def test_reuse_period_boundaries_and_single_class_base_rate_fallback(spark):
    cutoff = START.date()
    uses = [("a", timestamp_at(days=days)) for days in (-29, -28, -1, 28)] + [
        ("b", timestamp_at(days=days)) for days in (-29, -1, 27)
    ]
    result = reuse.asset_reuse_forecast(
        make_df(spark, USES_SCHEMA, uses), make_assets_df(spark, "a", "b"), cutoff
    )
    assert collect_sorted_rows(result) == [
        ("a", 2, False, 5 / 6),
        ("b", 1, True, 5 / 6),
    ]


def test_reuse_features_use_full_history(spark):
    uses_df = make_df(spark, USES_SCHEMA, [("old", timestamp_at(days=-400))])
    snapshots_df = reuse.build_cutoff_snapshots(
        uses_df,
        make_assets_df(spark, "old", "never"),
        START.date(),
        period_days=28,
        periods=1,
    )
    assert collect_sorted_rows(
        snapshots_df.select("asset", "periods_back", "active_days", "idle_days")
    ) == [
        ("never", 0, 0, None),
        ("never", 1, 0, None),
        ("old", 0, 1, 400),
        ("old", 1, 1, 372),
    ]


def test_site_forecast_beats_seasonal_naive_baseline(spark, folder):
    result = learning.site_traffic_forecast(spark, folder).toArrow().to_pandas()
    uses = load_site_uses(folder)
    daily_counts = uses.groupby([uses.site, uses.ts.dt.date]).size()
    keys = list(zip(result.site, result.day, strict=True))
    last_week_start = date(2025, 3, 11)
    baseline = [
        daily_counts.get(
            (site, last_week_start + timedelta((day - last_week_start).days % 7)), 0
        )
        for site, day in keys
    ]
    assert result.actual_uses.tolist() == [daily_counts.get(key, 0) for key in keys]
    assert (result.forecast_uses >= 0).all()
    assert (result.forecast_uses - result.actual_uses).abs().sum() < (
        baseline - result.actual_uses
    ).abs().sum()
    assert result.forecast_uses.sum() == pytest.approx(
        result.actual_uses.sum(), rel=0.3
    )


def test_site_forecast_captures_weekly_seasonality_and_ignores_spikes_outages_and_future_data(
    spark,
):
    def make_daily_uses(days, count):
        return [
            ("office/a", timestamp_at(second, days=days)) for second in range(count)
        ]

    history = [
        use
        for days in range(-70, 0)
        if days != -4
        for use in make_daily_uses(
            days, 10 if timestamp_at(days=days).weekday() > 4 else 100
        )
    ]
    uses_df = make_df(
        spark,
        USES_SCHEMA,
        [
            *history,
            *make_daily_uses(-3, 5000),
            *make_daily_uses(1, 999),
            ("young/a", timestamp_at(days=-1)),
        ],
    )
    result = collect_sorted_rows(
        site_traffic.site_traffic_forecast(uses_df, START.date(), days=7)
    )
    assert [(site, actual) for site, _, actual, _ in result] == [
        ("office", 999 * (day == 1)) for day in range(7)
    ]
    assert [row[-1] for row in result] == pytest.approx(
        [10, 100, 100, 100, 100, 100, 10]
    )


def test_clusters_converge_and_are_no_worse_than_peak_quarter_baseline(spark, folder):
    result = (
        learning.usage_profile_clusters(spark, folder)
        .toArrow()
        .to_pandas()
        .set_index("site")
        .sort_index()
    )
    uses = load_site_uses(folder)
    hourly_counts = pd.crosstab(uses.site, uses.ts.dt.hour)
    hourly_counts = hourly_counts[hourly_counts.sum(axis=1) >= 50]
    shares = hourly_counts.div(hourly_counts.sum(axis=1), axis=0)
    assert result.use_count.to_dict() == hourly_counts.sum(axis=1).to_dict()

    def compute_squared_distances(assignments):
        return ((shares - shares.groupby(assignments).transform("mean")) ** 2).sum(
            axis=1
        )

    centroids = shares.groupby(result.cluster_id).mean().to_numpy()
    min_distances = (
        ((shares.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
    )
    assert set(result.cluster_id) == {0, 1, 2, 3}
    assert np.allclose(
        result.squared_distance, compute_squared_distances(result.cluster_id)
    )
    assert np.allclose(result.squared_distance, min_distances)
    peak_quarters = shares.to_numpy().reshape(-1, 4, 6).sum(axis=2).argmax(axis=1)
    assert (
        result.squared_distance.sum()
        <= compute_squared_distances(peak_quarters).sum() + 1e-9
    )


def test_clustering_iterates_until_centroids_converge(spark, monkeypatch):
    centroid_values = iter([*range(110, 0, -1), 1])
    monkeypatch.setattr(
        profiles, "_means", lambda *_: {0: np.full(24, float(next(centroid_values)))}
    )
    profiles.usage_profile_clusters(
        make_df(spark, USES_SCHEMA, [("a", START)]), clusters=1, min_uses=1
    )
    assert not list(centroid_values)


def test_clusters_separate_sites_that_peak_in_the_same_quarter(spark):
    peak_hours = {"a": 0, "b": 0, "c": 3, "d": 3}
    uses = [
        (site, timestamp_at(second, hours=hour))
        for site, hour in peak_hours.items()
        for second in range(50)
    ]
    result = collect_sorted_rows(
        profiles.usage_profile_clusters(
            make_df(spark, USES_SCHEMA, [*uses, ("small", START)])
        )
    )
    a, b, c, d = (cluster for _, _, cluster, _ in result)
    assert a == b != c == d and not any(distance for *_, distance in result)


def test_robot_score_auc_is_near_or_above_missing_referrer_baseline(spark, folder):
    result = (
        learning.robot_client_scores(spark, folder)
        .toArrow()
        .sort_by("client_ip")
        .to_pandas()
    )
    query = """SELECT client_ip, count(*) AS download_count,
                       count(*) FILTER (user_agent ILIKE '%bot%') > 0 AS declared_robot,
                       avg((referrer IS NULL)::INT) AS share
                FROM downloads WHERE client_ip IS NOT NULL GROUP BY ALL ORDER BY 1"""
    expected = run_sql(f"{INPUT_CTES_SQL} {query}", folder).to_pandas()
    assert result.drop(columns="robot_score").equals(expected.drop(columns="share"))
    assert result.robot_score.between(0, 1).all()
    labels = expected.declared_robot
    assert (
        area_under_curve(result.robot_score, labels)
        > area_under_curve(expected.share, labels) - 0.05
    )


def test_client_label_does_not_leak_into_its_own_score(spark):
    def score_clients(declared_robots):
        lines = [
            log_line(
                ts=timestamp_at(100 * client + request_index),
                client=f"10.0.0.{client}",
                referrer="-" if client < 15 else "https://p.test/",
                agent="SomeBOT" if client in declared_robots else "-",
            )
            for client in range(40)
            for request_index in range(3)
        ]
        return {
            row[0]: row[-1]
            for row in collect_sorted_rows(
                robots.robot_client_scores(downloads(make_lines_df(spark, lines)))
            )
        }

    declared_scores = score_clients(range(15))
    undeclared_scores = score_clients(range(1, 15))
    assert undeclared_scores["10.0.0.0"] == pytest.approx(
        declared_scores["10.0.0.0"], abs=1e-6
    )
    assert undeclared_scores["10.0.0.0"] > 0.5 > undeclared_scores["10.0.0.39"]


def matches_pattern(path, pattern):
    return (
        pattern == "**"
        or re.fullmatch(re.escape(pattern).replace(r"\*", "[^/.%]+"), path) is not None
    )


def test_recovers_synthetic_path_patterns(spark):
    rng = random.Random(2)
    pattern_counts = {
        "*/admin/*.php": 300,
        "uploads/*/*.sql": 200,
        "*/.*/config": 100,
        "*/backup/*.zip": 50,
    }
    paths = [
        re.sub(r"\*", lambda _: f"{rng.getrandbits(40):x}", pattern)
        for pattern, count in pattern_counts.items()
        for _ in range(count)
    ]
    rows = [(path, 1, START) for path in [*paths, "", "//", "é\n🙂", "a/" * 300]] + [
        ("shop/admin/x.php", 900, timestamp_at(1))
    ]
    failures_df = make_df(
        spark, "path string, failure_count bigint, last_failure timestamp_ntz", rows
    )
    report = path_patterns.failure_path_patterns(failures_df).collect()
    assert {row.pattern: row.failure_count for row in report} == {
        **pattern_counts,
        "**": 4,
        "shop/admin/x.php": 900,
    }
    assert [row.pattern for row in report if row.is_exact] == ["shop/admin/x.php"]


def test_pattern_report_is_compact_and_covers_all_failures(spark, folder):
    report = learning.failure_path_patterns(spark, folder).collect()
    totals_query = (
        f"{INPUT_CTES_SQL} SELECT count(*), count(DISTINCT path) FROM stored_failures"
    )
    ((total_failures, total_paths),) = collect_sorted_rows(
        run_sql(totals_query, folder)
    )
    assert len(report) < 60
    assert (
        sum(row.failure_count for row in report),
        sum(row.path_count for row in report),
    ) == (total_failures, total_paths)
    assert (
        sum(row.path_count for row in report if row.pattern == "**") < 0.1 * total_paths
    )
    assert all(matches_pattern(row.example_path, row.pattern) for row in report)

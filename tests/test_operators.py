"""Example-based tests of the operators' business rules, using synthetic rows."""

from datetime import date

from footfall.operators import (
    audits,
    cleanup,
    failures,
    records,
    requests,
    traffic,
    trends,
    usage,
)
from footfall.sources.tables import SCHEMAS
from tests.comparing import collect_sorted_rows
from tests.made_up import (
    START,
    make_assets_df,
    timestamp_at,
    make_df,
    make_lines_df,
    log_line,
    make_requests_df,
)


def make_get_requests_df(spark, *rows):
    return make_requests_df(spark, [("GET", *row) for row in rows])


def make_uses_df(spark, *rows):
    return requests.uses(make_get_requests_df(spark, *rows), "cidev/")


def test_daily_usage_includes_every_day_with_any_usage(spark):
    uses_df = make_uses_df(
        spark,
        ("cidev/a", START, 200),
        ("a", START, 304),
        ("x", timestamp_at(days=1), 200),
        ("a", timestamp_at(days=2), 404),
    )
    inventory_df = make_assets_df(spark, "a", "cidev/a")
    assert collect_sorted_rows(usage.daily_usage(uses_df, inventory_df)) == [
        (date(2025, 3, 30), "a", 2),
        (date(2025, 3, 30), "cidev/a", 0),
        (date(2025, 3, 31), "a", 0),
        (date(2025, 3, 31), "cidev/a", 0),
    ]
    assert collect_sorted_rows(usage.unused_assets(uses_df, inventory_df)) == [
        ("cidev/a",)
    ]
    assert collect_sorted_rows(usage.orphan_requests(uses_df, inventory_df)) == [
        ("x", 1)
    ]


def test_no_assets_are_reported_unused_when_usage_is_empty(spark):
    uses_df = make_uses_df(spark, ("cidev/a", START, 403))
    inventory_df = make_assets_df(spark, "a")
    assert (
        usage.usage_total(uses_df, inventory_df).isEmpty()
        and usage.unused_assets(uses_df, inventory_df).isEmpty()
    )


def test_usage_report_sums_do_not_overflow_int32(spark):
    reports = [
        ("1", [("a", 2), ("b", 2**31 - 1)]),
        (None, [("a", 3), ("b", 1), ("c", None), (None, 9), None]),
    ]
    totals_df = usage.rank_by_request_count(
        usage.sum_usage_reports(make_df(spark, SCHEMAS["usage_reports"], reports))
    )
    assert collect_sorted_rows(totals_df) == [("a", 5, 2), ("b", 2**31, 1), ("c", 0, 3)]


def test_success_with_same_timestamp_ends_failure_episode(spark):
    failed_rows = [("a", timestamp_at(days=days), 500) for days in range(7)]
    assert collect_sorted_rows(
        failures.failure_episodes(
            make_get_requests_df(spark, *failed_rows, ("a", timestamp_at(days=3), 200))
        )
    ) == [
        ("a", START, timestamp_at(days=2), 3, timestamp_at(days=3), False),
        ("a", timestamp_at(days=4), timestamp_at(days=6), 3, None, True),
    ]


def test_delete_wins_timestamp_tie_and_failures_are_attributed_to_it_until_next_upload(
    spark,
):
    changes = [("DELETE", 0), ("PUT", 0), ("PUT", 5000)]
    lines = [
        log_line("k", timestamp_at(second), operation=f"REST.{method}.OBJECT")
        for method, second in changes
    ]
    lines += [
        log_line("k", timestamp_at(second), 404) for second in (-1, 0, 4999, 4999, 5000)
    ]
    result = failures.failures_after_delete(
        records.records(make_lines_df(spark, lines))
    )
    assert collect_sorted_rows(result) == [("k", START, 2, START, timestamp_at(5000))]


def test_peak_rate_window_spans_time_buckets_and_is_end_exclusive(spark):
    rows = [("a", timestamp_at(second), 200) for second in (-30, 0, 29.999999, 30, 500)]
    assert collect_sorted_rows(
        trends.peak_request_rate(make_get_requests_df(spark, *rows, ("a", START, 404)))
    ) == [("a", 4, timestamp_at(-30), 6)]


def test_history_gaps_exceed_one_hour_and_can_span_years(spark):
    timestamps = [
        START,
        timestamp_at(3600),
        timestamp_at(7200.5),
        timestamp_at(7200.5, days=800),
    ]
    assert collect_sorted_rows(
        audits.history_gaps(
            make_get_requests_df(
                spark, *((None, ts, None) for ts in [*timestamps, None])
            )
        )
    ) == [
        (timestamps[1], timestamps[2], 3600),
        (timestamps[2], timestamps[3], 800 * 86_400),
    ]


def test_duplicate_files_require_same_lines_in_same_order(spark):
    files = {
        "a": {1: "x", 2: "é"},
        "holes": {5: "x", 10**9: "é"},
        "reversed": {1: "é", 2: "x"},
    }
    rows = [
        (path, START, *line) for path, lines in files.items() for line in lines.items()
    ]
    result = audits.log_file_scan(make_df(spark, SCHEMAS["access_logs"], rows))
    assert collect_sorted_rows(result.select("file_path", "byte_count", "copy_of")) == [
        ("a", 5, None),
        ("holes", 5, "a"),
        ("reversed", 5, None),
    ]


def test_gap_of_exactly_30_minutes_continues_session(spark):
    downloads_df = records.downloads(
        make_lines_df(
            spark, [log_line(ts=timestamp_at(second)) for second in (0, 1800, 3601)]
        )
    )
    sessions_df = traffic.client_sessions(downloads_df).select(
        "session_start", "session_end"
    )
    assert collect_sorted_rows(sessions_df) == [
        (START, timestamp_at(1800)),
        (timestamp_at(3601), timestamp_at(3601)),
    ]


def test_only_old_unreferenced_files_are_deletion_candidates(spark):
    retained_assets = ["failed", "with query", "cidev/tagged.js", "folder/"]
    listing_rows = [
        (asset, None, timestamp_at(days=-1), None)
        for asset in ["dead", "Failed", *retained_assets]
    ]
    listing_rows += [
        ("from midnight", 1, timestamp_at(minutes=-90), None),
        ("undated", 1, None, None),
    ]
    inventory_df = make_df(spark, SCHEMAS["asset_listing"], listing_rows)
    failed_rows = [("cidev/failed", START, 500), ("cidev/with%20query?v=1", START, 404)]

    def collect_candidates(*rows):
        tags_df = make_assets_df(spark, "tagged.js", None)
        return collect_sorted_rows(
            cleanup.deletion_candidates(
                make_get_requests_df(spark, *rows),
                tags_df,
                inventory_df,
                "cidev/",
                START.date(),
            )
        )

    assert collect_candidates(*failed_rows) == []
    assert collect_candidates(*failed_rows, ("x", START, 200)) == [
        ("Failed", None, timestamp_at(days=-1)),
        ("dead", None, timestamp_at(days=-1)),
    ]


def test_reports_other_environments_that_use_an_unused_asset(spark):
    request_rows = [
        ("live/a", START, 200),
        ("live/a?v=1", timestamp_at(1), 304),
        ("staging/a", START, 404),
        ("a", START, 200),
    ]
    request_rows += [
        ("staging/b%20c", START, 200),
        ("mirror/a", START, 200),
        ("live/used", START, 200),
    ]
    unused_df = make_assets_df(spark, "a", "b c")
    result = cleanup.other_environment_usage(
        make_get_requests_df(spark, *request_rows), unused_df, ["live/", "staging/"]
    )
    assert collect_sorted_rows(result) == [
        ("a", "live/", 2, timestamp_at(1)),
        ("b c", "staging/", 1, START),
    ]


def test_one_bot_user_agent_flags_the_client_but_not_all_unknown_clients(spark):
    lines = [
        log_line("live/x", status=404, client="crawler", agent="SomeBot"),
        log_line("cidev/only%20robots", client="crawler"),
        log_line("cidev/only%20robots", timestamp_at(1), client="-", agent="BOT"),
        log_line("cidev/both", client="crawler"),
        log_line("cidev/both", client="-"),
    ]
    downloads_df = records.downloads(make_lines_df(spark, lines * 2))
    inventory_df = make_assets_df(spark, "only robots", "both")
    result = cleanup.robot_only_assets(
        downloads_df, make_get_requests_df(spark), inventory_df, "cidev/"
    )
    assert collect_sorted_rows(result) == [("only robots", 2, timestamp_at(1))]


def test_stored_use_without_matching_robot_download_excludes_asset_from_robot_only(
    spark,
):
    assets = ["explained", "used before", "with query", "failed before"]
    lines = [
        log_line(f"cidev/{asset.replace(' ', '%20')}", agent="SomeBot")
        for asset in assets
    ]
    stored_rows = [
        ("cidev/explained", START, 200),
        ("cidev/used%20before", timestamp_at(days=-90), 200),
    ]
    stored_rows += [
        ("cidev/with%20query?v=1", timestamp_at(-1), 304),
        ("cidev/failed%20before", timestamp_at(-1), 404),
    ]
    downloads_df = records.downloads(make_lines_df(spark, lines))
    result = cleanup.robot_only_assets(
        downloads_df,
        make_get_requests_df(spark, *stored_rows),
        make_assets_df(spark, *assets),
        "cidev/",
    )
    assert collect_sorted_rows(result) == [
        ("explained", 1, START),
        ("failed before", 1, START),
    ]


def run_backtest(spark, usage_days, upload_days, idle_thresholds):
    uses_df = make_uses_df(
        spark,
        *(
            (asset, timestamp_at(days=day), 200)
            for asset in usage_days
            for day in usage_days[asset]
        ),
    )
    listing_rows = [
        (asset, timestamp_at(days=upload_days[asset]) if asset in upload_days else None)
        for asset in usage_days
    ]
    inventory_df = make_df(
        spark, "asset string, last_modified timestamp_ntz", listing_rows
    )
    return collect_sorted_rows(
        cleanup.idle_rule_backtest(uses_df, inventory_df, idle_thresholds)
    )


def test_backtest_counts_all_uses_after_first_long_idle_gap_as_broken(spark):
    usage_days = {
        "returns": [0, 4, 5, 9],
        "stops": [0, 1],
        "steady": range(10),
        "never": [],
    }
    assert run_backtest(spark, usage_days, {}, [3, 4, 8, 9, 10]) == [
        (3, 3, 1, 1 / 3, 3),
        (4, 2, 0, 0.0, 0),
        (8, 2, 0, 0.0, 0),
        (9, 1, 0, 0.0, 0),
        (10, 0, 0, None, 0),
    ]


def test_idle_period_starts_at_later_of_upload_and_first_observed_day(spark):
    usage_days = {
        "steady": range(71),
        "late": [70, 70.5],
        "ancient": [20, 70],
        "fresh": [],
    }
    upload_days = {"late": 10, "ancient": -900, "fresh": 69}
    assert run_backtest(spark, usage_days, upload_days, [59, 60]) == [
        (59, 1, 1, 1.0, 2),
        (60, 0, 0, None, 0),
    ]

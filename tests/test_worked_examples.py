"""Test queries on small synthetic datasets against hand-computed results covering ties, boundaries and nulls."""

from datetime import date, datetime

import pytest

from footfall.plans.catalog import all_queries
from tests.comparing import collect_sorted_rows
from tests.made_up import START, timestamp_at, log_line, write_tables

DAY = START.date()
HOST = "https://static.example.test/"


@pytest.fixture
def answer(spark, tmp_path, request):
    """Return a function that runs a query on the given tables and collects its sorted rows.

    The query is looked up by test name, so tests must be named ``test_<query_name>``.
    """
    query = all_queries()[request.node.name.removeprefix("test_")]
    return lambda **tables: collect_sorted_rows(
        query(spark, write_tables(tmp_path, **tables))
    )


def make_log_rows(*lines, file="log", delivered=START):
    return [
        (file, delivered, line_number, line)
        for line_number, line in enumerate(lines, 1)
    ]


def make_consecutive_requests(asset, count=1, status=200, **offset):
    """Build ``count`` request history rows for an asset, one second apart."""
    return [
        ("GET", f"cidev/{asset}", timestamp_at(second, **offset), status)
        for second in range(count)
    ]


def listed(*assets):
    return [(asset, 1, START, None) for asset in assets]


def source(path, *scripts, repository="web", text=""):
    tags = (
        f'<script src="//{{{{ CDN_URL }}}}/{script}"></script>' for script in scripts
    )
    return "home-org", repository, path, "\n".join(tags) + text


def baskets(*keys_per_basket):
    return [
        log_line(key, timestamp_at(minutes=minute))
        for minute, keys in enumerate(keys_per_basket)
        for key in keys
    ]


def test_reject_summary(answer):
    lines = [log_line(), "", "", log_line("live/a", status="-"), log_line(status="-")]
    lines.append(log_line(ts="[31/Feb/2025:00:00:00 +0000]"))
    assert answer(access_logs=make_log_rows(*lines)) == [
        ("asset_not_in_path", 1),
        ("status_missing", 1),
        ("timestamp_unparseable", 1),
        ("wrong_operation", 2),
    ]


def test_monthly_report_runs(answer):
    march = make_log_rows(
        log_line("cidev/a"),
        log_line("cidev/b", status=400),
        delivered=datetime(2025, 3, 31, 23, 59, 59),
    )
    april = make_log_rows(
        log_line("cidev/a"),
        log_line("cidev/b", status=399),
        file="2",
        delivered=datetime(2025, 4, 1),
    )
    june = make_log_rows("junk", file="3", delivered=datetime(2025, 6, 9))
    assert answer(
        access_logs=june + april + march, asset_listing=listed("a", "b", "c")
    ) == [
        (date(2025, 3, 1), 2, 2, 2, 1, 1),
        (date(2025, 4, 1), 2, 1, 3, 1, 2),
        (date(2025, 6, 1), 0, 0, 3, 1, 2),
    ]


def test_run_summary(answer):
    log_rows = make_log_rows(
        log_line("cidev/a"), log_line("cidev/a", status=400), ""
    ) + make_log_rows(log_line("cidev/a"), file="copy")
    history = [
        *make_consecutive_requests("a", 3),
        *make_consecutive_requests("a"),
        ("GET", None, START, 200),
    ]
    actual = answer(
        access_logs=log_rows,
        request_history=history,
        asset_listing=listed("a", "a", "A"),
    )
    assert actual == [(2, 2, 4, 3, 2, 3, 4, 3, 1)]


def test_request_undercount(answer):
    same_second_lines = [
        log_line("cidev/a", client=client) for client in ("x", "x", "y", "z")
    ]
    log_rows = make_log_rows(
        *same_second_lines, log_line("cidev/a", status=404), log_line("cidev/A")
    )
    assert answer(access_logs=log_rows) == [
        ("cidev/A", 1, 1, 1, 0.0),
        ("cidev/a", 5, 4, 2, 0.5),
    ]


def test_history_log_reconciliation(answer):
    log_rows = make_log_rows(
        log_line("cidev/a"), log_line("cidev/a"), log_line("cidev/b")
    )
    history = (
        make_consecutive_requests("a") * 2
        + make_consecutive_requests("b", microseconds=1)
        + make_consecutive_requests("a", minutes=-90, microseconds=-1)
        + make_consecutive_requests("c", status=None)
    )
    assert answer(access_logs=log_rows, request_history=history) == [
        (date(2025, 3, 29), 0, 0, 1),
        (DAY, 1, 1, 1),
    ]


def test_log_delivery_lag(answer):
    lags = [*range(1, 19), 86_400.9, 86_401]
    log_rows = [
        row
        for lag in lags
        for row in make_log_rows(log_line(), file=str(lag), delivered=timestamp_at(lag))
    ]
    negative_lag_rows = make_log_rows(
        log_line(ts=timestamp_at(days=1)), delivered=timestamp_at(-0.5, days=1)
    )
    assert answer(access_logs=log_rows + negative_lag_rows) == [
        (DAY, 20, 1, 10, 86_400, 86_401),
        (date(2025, 3, 31), 1, 0, -1, -1, -1),
    ]


def test_notification_audit(answer):
    put_event = "ObjectCreated:Put"
    notifications = [
        ("ok", put_event, timestamp_at(5)),
        ("ok", "ObjectRemoved:Delete", START),
        ("silent", put_event.lower(), START),
    ]
    notifications += [
        ("twice", put_event, timestamp_at(2)),
        ("lost", put_event, timestamp_at(3)),
        (None, put_event, START),
    ] * 2
    log_rows = (
        make_log_rows("a", "b", file="ok")
        + make_log_rows("a", file="silent")
        + make_log_rows("", file="twice")
    )
    assert answer(access_logs=log_rows, log_notifications=notifications) == [
        ("lost", 2, 0, timestamp_at(3), "file_missing"),
        ("ok", 1, 2, timestamp_at(5), "ok"),
        ("silent", 0, 1, None, "unannounced"),
        ("twice", 2, 1, timestamp_at(2), "repeated"),
    ]


def test_failure_referrers(answer):
    lines = [
        log_line("a", timestamp_at(1), 403, referrer="p?x", client="-"),
        *[log_line("a", START, 404, referrer="p#y")] * 2,
    ]
    lines += [
        log_line("a", timestamp_at(9), 500, referrer="p"),
        log_line("a", status=404),
        log_line("b", referrer="p"),
    ]
    lines.append(log_line("a", status=404, referrer="P", client="-"))
    assert answer(access_logs=make_log_rows(*lines)) == [
        ("P", "a", 1, 1, 0, START),
        ("p", "a", 3, 2, 1, timestamp_at(1)),
    ]


def test_asset_last_use(answer):
    history = (
        make_consecutive_requests("edge", 2)
        + make_consecutive_requests("edge", days=2)
        + make_consecutive_requests("stale", days=1)
        + make_consecutive_requests("later", days=33)
    )
    history += make_consecutive_requests("never", status=400)
    assert answer(
        request_history=history, asset_listing=listed("edge", "stale", "later", "never")
    ) == [
        ("edge", 3, 2, START, timestamp_at(days=2), 30, "active"),
        ("later", 1, 1, timestamp_at(days=33), timestamp_at(days=33), -1, "active"),
        ("never", 0, 0, None, None, None, "never"),
        ("stale", 1, 1, timestamp_at(days=1), timestamp_at(days=1), 31, "stale"),
    ]


def test_normalized_usage(answer):
    history = (
        make_consecutive_requests("a%20b?v=1")
        + make_consecutive_requests("a+b")
        + make_consecutive_requests("x")
        + make_consecutive_requests("x?v=2")
        + make_consecutive_requests("%41%")
        + make_consecutive_requests("%2541")
        + make_consecutive_requests("%FF")
    )
    assert answer(
        request_history=history,
        asset_listing=listed("a b", "x", "cidev/x", "%41%", "%41", "A", "%FF"),
    ) == [
        ("%41", 0, 1, True),
        ("%41%", 1, 1, False),
        ("%FF", 1, 1, False),
        ("A", 0, 0, False),
        ("a b", 0, 1, True),
        ("cidev/x", 0, 2, True),
        ("x", 1, 2, False),
    ]


def test_folder_usage_rollup(answer):
    listing = [
        (asset, size, None, None)
        for asset, size in {"top": 1, "s/": None, "s/a": 10, "s/t/b": 100}.items()
    ]
    history = (
        make_consecutive_requests("s/a", 2)
        + make_consecutive_requests("s/unlisted")
        + make_consecutive_requests("s/t/b", status=404)
    )
    assert answer(request_history=history, asset_listing=listing * 2) == [
        ("", 0, 4, 2, 3, 111, 101),
        ("s/", 1, 3, 2, 2, 110, 100),
        ("s/t/", 2, 1, 0, 1, 100, 100),
    ]


def test_asset_version_usage(answer):
    upload_times = {
        "a-1.9.0.js": timestamp_at(1),
        "a-1.10.0.js": timestamp_at(1),
        "a-0123abcd.js": None,
        "a-1.2.js": timestamp_at(9),
    }
    upload_times |= {
        "a-2.0.0.min.js": timestamp_at(9),
        "b-00000000.css": None,
        "b-11111111.css": None,
    }
    listing = [
        (asset, 1, uploaded_at, None) for asset, uploaded_at in upload_times.items()
    ]
    assert answer(
        request_history=make_consecutive_requests("a-1.10.0.js", 3),
        asset_listing=listing,
    ) == [
        ("a-0123abcd.js", "a.js", "a-1.9.0.js", 0, 0),
        ("a-1.10.0.js", "a.js", "a-1.9.0.js", 3, 2),
        ("a-1.9.0.js", "a.js", "a-1.9.0.js", 0, None),
        ("b-00000000.css", "b.css", "b-11111111.css", 0, None),
        ("b-11111111.css", "b.css", "b-11111111.css", 0, None),
    ]


def test_duplicate_assets(answer):
    size_and_etag_by_group = {
        "abc": (5, "e"),
        "d": (6, "e"),
        "ef": (0, "e"),
        "gh": (None, "e"),
        "ij": (5, None),
    }
    listing = [
        (asset, size, None, etag)
        for assets, (size, etag) in size_and_etag_by_group.items()
        for asset in assets
    ]
    assert answer(
        request_history=make_consecutive_requests("b") + make_consecutive_requests("c"),
        asset_listing=listing * 2,
    ) == [
        ("a", 3, 0, "b", 5),
        ("b", 3, 1, "b", 0),
        ("c", 3, 1, "b", 5),
    ]


def test_top_assets_per_day(answer):
    history = (
        [row for asset in "Zabcdefghi" for row in make_consecutive_requests(asset)]
        + make_consecutive_requests("top", 10)
        + make_consecutive_requests("unlisted", 50)
    )
    assert answer(
        request_history=history + make_consecutive_requests("i", days=1),
        asset_listing=listed(*"Zabcdefghi", "top") * 2,
    ) == [
        (DAY, 1, "top", 10, 0.5),
        *((DAY, rank, asset, 1, 0.05) for rank, asset in enumerate("Zabcdefgh", 2)),
        (date(2025, 3, 31), 1, "i", 1, 1.0),
    ]


def test_monthly_usage_change(answer):
    monthly_counts = {
        "down": (2, 1),
        "same": (1, 1),
        "started": (0, 1),
        "stopped": (1, 0),
        "up": (2, 3),
    }
    history = [
        row
        for asset, (march_count, april_count) in monthly_counts.items()
        for row in make_consecutive_requests(asset, march_count)
        + make_consecutive_requests(asset, april_count, days=2)
    ]
    april = date(2025, 4, 1)
    assert answer(
        request_history=history + make_consecutive_requests("up", days=70),
        asset_listing=listed(*monthly_counts, "never"),
    ) == [
        (april, "down", 1, 2, -0.5, "down"),
        (april, "same", 1, 1, 0.0, "same"),
        (april, "started", 1, 0, None, "started"),
        (april, "stopped", 0, 1, -1.0, "stopped"),
        (april, "up", 3, 2, 0.5, "up"),
    ]


def test_rolling_weekly_usage(answer):
    history = (
        make_consecutive_requests("a")
        + make_consecutive_requests("a", 2, days=6)
        + make_consecutive_requests("a", 4, days=7)
        + make_consecutive_requests("a", status=404, days=8)
        + make_consecutive_requests("unlisted")
    )
    assert answer(request_history=history, asset_listing=listed("a")) == [
        ("a", DAY, 1, 1, 1, None),
        ("a", date(2025, 4, 5), 2, 3, 3, 6),
        ("a", date(2025, 4, 6), 4, 6, 7, 1),
    ]


def test_usage_concentration(answer):
    history = (
        make_consecutive_requests("a", 16)
        + make_consecutive_requests("b", 2)
        + make_consecutive_requests("c")
        + make_consecutive_requests("D")
        + make_consecutive_requests("unlisted", 9)
    )
    assert answer(
        request_history=history, asset_listing=listed("a", "b", "c", "D", "never")
    ) == [
        ("D", 1, 3, 0.95, "warm"),
        ("a", 16, 1, 0.8, "hot"),
        ("b", 2, 2, 0.9, "warm"),
        ("c", 1, 4, 1.0, "cold"),
    ]


def test_traffic_breakdown(answer):
    history = (
        make_consecutive_requests("a.JS?x.css", 2, 304)
        + make_consecutive_requests("a.js", status=499)
        + make_consecutive_requests("a.ninechars", status=500)
        + make_consecutive_requests("a.js", 1, 399)
    )
    by_type_and_class = [
        (None, None, 5, 3),
        (None, "client_error", 1, 1),
        (None, "not_modified", 2, 1),
        (None, "ok", 1, 1),
        (None, "server_error", 1, 1),
        ("(none)", None, 1, 1),
        ("(none)", "server_error", 1, 1),
        ("js", None, 4, 2),
        ("js", "client_error", 1, 1),
        ("js", "not_modified", 2, 1),
        ("js", "ok", 1, 1),
    ]
    expected = [
        (month, *row) for month in (None, date(2025, 3, 1)) for row in by_type_and_class
    ]
    assert answer(request_history=history * 2) == expected


def test_usage_spikes(answer):
    daily_counts = {
        "even": [1] * 7 + [2] * 5 + [7, 8],
        "flat": [1] * 12 + [7, 8],
        "young": [1] * 12 + [50],
    }
    history = [
        row
        for site in daily_counts
        for day, count in enumerate(daily_counts[site])
        for row in make_consecutive_requests(f"{site}/a", count, days=day)
    ]
    last_day = date(2025, 4, 12)
    assert answer(request_history=history) == [
        ("even", last_day, 8, 1.5, 0.5),
        ("flat", last_day, 8, 1.0, 0.0),
    ]


def test_source_file_match(answer):
    files = [
        source("a", text="CDN_HOST CDN_URL_JS CDN_HOST"),
        source("b", text="cdn_url"),
    ]
    files += [("home-org", "web", "c", None), ("other", "web", "b", "CDN_URL")]
    assert answer(source_files=files * 2) == [
        ("web", "a", ["CDN_URL", "CDN_URL_JS", "CDN_HOST"])
    ]


def test_broken_references(answer):
    history = (
        make_consecutive_requests("gone.js?v=2", 2, 404)
        + make_consecutive_requests("gone.js", status=400)
        + make_consecutive_requests("gone.js", 9)
        + make_consecutive_requests("a.js", status=404)
    )
    files = [source("p", "a.js", "A.js", "gone.js?v=1")] * 2
    assert answer(
        source_files=files, asset_listing=listed("a.js"), request_history=history
    ) == [
        ("web", "p", 2, 2, "A.js", 0, None),
        ("web", "p", 3, 3, "gone.js", 3, timestamp_at(1)),
    ]


def test_script_impact(answer):
    files = [
        source("p", "x/a.js", "y/a.js"),
        source("q", "a.js", "A.js"),
        source("p", "a.js", repository="other"),
    ]
    history = (
        make_consecutive_requests("x/a.js?v=/b", 2)
        + make_consecutive_requests("elsewhere/a.js", status=400)
        + make_consecutive_requests("xa.js")
    )
    assert answer(
        source_files=files,
        asset_listing=listed("x/a.js", "a.js", "a.js"),
        request_history=history,
    ) == [
        ("A.js", 1, 1, 1, 0, 0, 0),
        ("a.js", 4, 3, 2, 2, 2, 1),
    ]


def test_transfer_by_asset(answer):
    lines = [
        log_line("a", amounts="5 5 1 1"),
        log_line("a", amounts="5 5 2 1", client="other"),
    ]
    lines += [
        log_line("a", status=304, amounts="- 7 - -"),
        log_line("a", status=400),
        log_line("-"),
    ]
    lines.append(log_line("b", status=304, amounts="- - - -"))
    assert answer(access_logs=make_log_rows(*lines * 2)) == [
        ("a", 3, 10, 1, 7, 1.5),
        ("b", 1, 0, 1, 0, None),
    ]


def test_known_asset_requests(answer):
    history = (
        make_consecutive_requests("a", status=100)
        + make_consecutive_requests("a", status=400)
        + make_consecutive_requests("a?v=1")
        + make_consecutive_requests("cidev/a")
        + [("HEAD", "a", START, 399)]
    )
    log_rows = make_log_rows(
        log_line("cidev/a", status=100), log_line("cidev/a", status=304)
    )
    assert answer(
        access_logs=log_rows, request_history=history, asset_listing=listed("a", "a")
    ) == [
        ("GET", "cidev/a", START, 100, "a"),
        ("GET", "cidev/a", START, 304, "a"),
        ("HEAD", "a", START, 399, "a"),
    ]


def test_failure_causes(answer):
    history = [
        row
        for path in ("s/a", "s/a?v=1", "S/A", "t/a", "t/", "s/É")
        for row in make_consecutive_requests(path, status=400)
    ]
    assert answer(
        request_history=history + make_consecutive_requests("fine"),
        asset_listing=listed("s/a", "s/A", "r/a", "s/", "s/é"),
    ) == [
        ("S/A", 1, "wrong_case", "s/A"),
        ("s/a", 2, "listed", "s/a"),
        ("s/É", 1, "unknown", None),
        ("t/", 1, "unknown", None),
        ("t/a", 1, "wrong_folder", "r/a"),
    ]


def test_missing_asset_suggestions(answer):
    paths = ("s/ap?v=1", "s/ap", "s/app🙂🙂", "s/app123", "t/app", "s/app")
    history = [
        row for path in paths for row in make_consecutive_requests(path, status=403)
    ] + make_consecutive_requests("s/apx", status=500)
    assert answer(
        request_history=history, asset_listing=listed("s/app", "s/api", "s/")
    ) == [
        ("s/ap", "s/api", 1, 2),
        ("s/app🙂🙂", "s/app", 2, 1),
    ]


def test_template_script_closure(answer):
    files = [
        source(
            "page", text='{% extends "layout" %}{% include "lost" %}{%include "loose"%}'
        )
    ]
    files += [
        source("layout", "a.js", text='{% include "part" %}'),
        source("loose", "c.js"),
    ]
    files += [source("part", "a.js", "b.js", text='{% include "layout" %}')]
    files += [source("page", repository="other", text='{% include "part" %}')]
    assert answer(source_files=files) == [
        ("web", "layout", "a.js", 0),
        ("web", "layout", "b.js", 1),
        ("web", "loose", "c.js", 0),
        ("web", "page", "a.js", 1),
        ("web", "page", "b.js", 2),
        ("web", "part", "a.js", 0),
        ("web", "part", "b.js", 0),
    ]


def test_asset_dependent_pages(answer):
    referrer_edges = [
        ("p?1", "a"),
        ("p#2", "a"),
        ("q", "b"),
        (f"{HOST}a", "b"),
        (f"{HOST}b?v", "c"),
        (f"{HOST}c", "b"),
    ]
    lines = [
        log_line(key, referrer=referrer)
        for referrer, key in [*referrer_edges, (f"{HOST}orphan", "d")]
    ]
    lines += [log_line("a", status=404, referrer="r"), log_line("e")]
    assert answer(access_logs=make_log_rows(*lines)) == [
        ("a", 1, 1, 1),
        ("b", 1, 2, 1),
        ("c", 0, 2, 2),
    ]


def test_script_keep_set(answer):
    referrer_edges = [
        ("root.js", "unlisted"),
        ("unlisted?v", "deep.js"),
        ("x.js", "y.js"),
        ("y.js", "x.js"),
    ]
    lines = [
        log_line(f"cidev/{key}", referrer=f"{HOST}cidev/{referrer}")
        for referrer, key in referrer_edges
    ]
    lines.append(log_line("live/x.js", referrer=f"{HOST}cidev/root.js"))
    listing = listed("root.js", "deep.js", "x.js", "y.js", "upper.JS")
    assert answer(
        access_logs=make_log_rows(*lines),
        asset_listing=listing,
        source_files=[source("p", "root.js")],
    ) == [
        ("deep.js", True, 2),
        ("root.js", True, 0),
        ("x.js", False, None),
        ("y.js", False, None),
    ]


def test_repository_groups(answer):
    repositories_by_script = {"five.js": "bcdef", "link.js": "fZ", "six.js": "abcdef"}
    files = [
        source(script, script, repository=repository)
        for script in repositories_by_script
        for repository in repositories_by_script[script]
    ]
    assert answer(source_files=files) == [
        ("Z", "Z", 6),
        ("a", "a", 1),
        *((repository, "Z", 6) for repository in "bcdef"),
    ]


def test_co_requested_assets(answer):
    unpaired_lines = [
        log_line("B", timestamp_at(59, minutes=7)),
        log_line("c", timestamp_at(minutes=8)),
        log_line("a", timestamp_at(minutes=8), client="-"),
    ]
    assert answer(
        access_logs=make_log_rows(*baskets("aBc", "aBc", "aaB"), *unpaired_lines)
    ) == [("B", "a", 3, 3 * 5 / (4 * 3))]


def test_frequent_asset_bundles(answer):
    lines = baskets(*["abc"] * 6, "ab", *["de"] * 5, *["z"] * 1188)
    expected = [(["a", "b"], 7), (["a", "b", "c"], 6), (["a", "c"], 6), (["b", "c"], 6)]
    assert answer(access_logs=make_log_rows(*lines)) == expected


def test_other_environment_usage(answer):
    history = [
        ("GET", "cidev/used", START, 200),
        ("GET", "live/old", START, 200),
        ("GET", "live/both", START, 200),
    ]
    assert answer(
        access_logs=[("log", START, 1, log_line("live/both"))],
        request_history=[*history, ("GET", "live/dead", START, 404)],
        asset_listing=[
            (asset, 1, START, None) for asset in ("used", "old", "both", "dead")
        ],
        deployments=[("live", "live/", "")],
    ) == [("both", "live/", 1, START), ("old", "live/", 1, START)]

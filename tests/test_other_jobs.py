"""Output tests for the smaller jobs, using synthetic logs and source files."""

import pytest

from footfall.jobs import failures, ingest, listing
from footfall.jobs.deployments import write_deployment_totals
from footfall.jobs.source_scan import scan_sources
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
    write_file,
)


def test_ingest_reports_malformed_lines_and_continues(spark, tmp_path, caplog):
    malformed_line = log_line(status="-")
    write_file(
        tmp_path / "logs/a/one",
        log_line(),
        malformed_line,
        malformed_line,
        log_line("live/x"),
        "",
    )
    write_file(tmp_path / "logs/two.txt", log_line(client="10.0.0.2"), line_end="\r")
    with caplog.at_level("INFO", "footfall"):
        requests_df = ingest.ingest_logs(
            spark, str(tmp_path / "logs"), str(tmp_path / "out"), "cidev/"
        )
    assert collect_sorted_rows(requests_df) == [
        ("GET", "cidev/shop/app.js", START, 200)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "out/invalid-lines"))
    ) == [("status_missing", "a/one", malformed_line, 2)]
    assert "Rejected 1 lines: asset_not_in_path" in caplog.messages


def test_quarantine_preserves_raw_text(spark, tmp_path):
    ingest.quarantine_rejected_lines(
        make_lines_df(spark, [log_line(), "junk", "junk"]), str(tmp_path), "cidev/"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "rejected-lines")))
        == [("junk", "wrong_operation")] * 2
    )


def test_unparseable_lines_are_written_to_separate_partition(spark, tmp_path):
    missing_field_line = log_line().replace(" - ID ", " ID ")
    assert (
        ingest.write_log_records(
            make_lines_df(spark, [log_line(), log_line(), missing_field_line]),
            str(tmp_path),
        ).count()
        == 1
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "log-records/kind=misfit")).select("line")
    ) == [(missing_field_line,)]


def test_failure_report_accumulates_onto_its_previous_output(spark, tmp_path):
    requests_df = make_requests_df(
        spark,
        [("GET", "a", START, 200), ("GET", "a", START, 404), ("GET", "b", START, 500)],
    )
    report_df = make_df(
        spark, SCHEMAS["failure_reports"], [("a", 404, 2**31 - 1), (None, 200, 0)]
    )
    for _ in range(2):
        report_df = failures.write_failure_report(requests_df, report_df, str(tmp_path))
    assert collect_sorted_rows(report_df) == [
        (None, 200, 0),
        ("a", 404, 2**31 + 1),
        ("b", 500, 2),
    ]


def test_writes_no_output_without_failed_requests(spark, tmp_path):
    assert failures.write_failed_requests(
        make_requests_df(spark, [("GET", "a", START, 399)]), str(tmp_path)
    ).isEmpty()
    assert list(tmp_path.iterdir()) == []


def test_writes_one_partition_per_deployment_with_a_report(spark, tmp_path):
    deployment_rows = [
        ("dev", "cidev/", ""),
        ("../live", "live/", ".js"),
        ("idle", "none/", ""),
        ("bare", "cidev/", "none"),
    ]
    totals_df = write_deployment_totals(
        make_lines_df(spark, [log_line("cidev/a.js"), log_line("live/cidev/b.css")]),
        make_assets_df(spark, "a.js", "b.css"),
        make_df(spark, SCHEMAS["deployments"], deployment_rows),
        str(tmp_path),
    )
    assert collect_sorted_rows(totals_df) == [
        ("../live", "a.js", 0),
        ("dev", "a.js", 1),
        ("dev", "b.css", 0),
    ]
    assert len(list(tmp_path.glob("deployment-totals/report=*"))) == 2


def test_rerun_does_not_return_stale_deployment_totals(spark, tmp_path):
    deployments_df = make_df(
        spark, SCHEMAS["deployments"], [("dev", "cidev/", ""), ("live", "live/", "")]
    )
    for keys, expected in (
        (["cidev/a", "live/a"], ["dev", "live"]),
        (["live/a"], ["live"]),
        ([], []),
    ):
        lines_df = make_lines_df(spark, map(log_line, keys))
        totals_df = write_deployment_totals(
            lines_df, make_assets_df(spark, "a"), deployments_df, str(tmp_path)
        )
        assert collect_sorted_rows(totals_df) == [
            (deployment, "a", 1) for deployment in expected
        ]


def test_update_listing_applies_upserts_and_deletes(spark, tmp_path):
    def make_change_line(operation, key, second, size=9, status=200):
        return log_line(
            key,
            timestamp_at(second),
            status,
            operation=f"REST.{operation}.OBJECT",
            amounts=f"- {size} 1 1",
        )

    lines = [
        make_change_line("PUT", "cidev/new%20a+b", 1),
        make_change_line("PUT", "cidev/changed", 1, size="-"),
        make_change_line("PUT", "cidev/changed", 1, size=7),
        make_change_line("PUT", "cidev/gone", 1),
        make_change_line("DELETE", "cidev/gone", 1, status=204),
        make_change_line("DELETE", "cidev/kept", 0),
        make_change_line("DELETE", "cidev/kept", 5, status=403),
        make_change_line("DELETE", "live/kept", 5),
    ]
    with pytest.raises(FileNotFoundError):
        listing.update_listing(make_lines_df(spark, lines), str(tmp_path), "cidev/")
    listing_rows = [
        (asset, 1, START, None) for asset in ("changed", "gone", "kept", "kept")
    ]
    listing.write_listing_snapshot(
        make_df(spark, SCHEMAS["asset_listing"], listing_rows), str(tmp_path)
    )
    first_run, second_run = (
        collect_sorted_rows(
            listing.update_listing(make_lines_df(spark, lines), str(tmp_path), "cidev/")
        )
        for _ in "12"
    )
    assert first_run == [
        ("changed", 7, timestamp_at(1), "updated"),
        ("kept", 1, START, "kept"),
        ("new a+b", 9, timestamp_at(1), "inserted"),
    ]
    assert second_run == [(*row[:3], "kept") for row in first_run]


@pytest.fixture
def sources(spark):
    content = "\r\n".join(
        [
            "<p>",
            "\t<SCRIPT src='//{{ HOST | safe }}/js/First.JS'><script src=\"/second.js\"> ",
            '<script src="/versioned.js?v=1"><script src="bare.js">',
        ]
    )
    rows = [("us", "web", "a.html", content)] * 2 + [
        ("them", "web", "a.html", content),
        ("us", "web", "b.html", None),
    ]
    return make_df(spark, SCHEMAS["source_files"], rows)


def test_source_scan_writes_table_and_markdown(sources, tmp_path):
    escaped_line = "&lt;SCRIPT src=&#039;//{{ HOST | safe }}/js/First.JS&#039;&gt;&lt;script src=&quot;/second.js&quot;&gt;"
    references_df = scan_sources(
        sources, str(tmp_path), "us", ["HOST", "OST"], markdown=True
    )
    assert collect_sorted_rows(references_df) == [
        ("web", "a.html", 2, escaped_line, "First.JS")
    ]
    assert (tmp_path / "asset-references.md").read_text().splitlines() == [
        "| Repository | File Path | Line Number | Line | Asset Name |",
        "| --- | --- | --- | --- | --- |",
        "| web | a.html | 2 | " + escaped_line.replace("|", "\\|") + " | First.JS |",
    ]


def test_source_scan_all_matches_reports_every_script_on_a_line(sources, tmp_path):
    references_df = scan_sources(
        sources, str(tmp_path), "us", ["HOST"], all_matches=True
    )
    assert collect_sorted_rows(references_df.select("linenumber", "name")) == [
        (2, "First.JS"),
        (2, "second.js"),
    ]


def test_source_scan_requires_search_strings_and_skips_empty_output(sources, tmp_path):
    with pytest.raises(ValueError, match="search string"):
        scan_sources(sources, str(tmp_path), "us", [])
    assert scan_sources(sources, str(tmp_path), "us", ["host"], markdown=True).isEmpty()
    assert list(tmp_path.iterdir()) == []

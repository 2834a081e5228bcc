"""CLI tests using synthetic input files."""

import json

import pytest

from footfall.cli import main
from footfall.plans.catalog import all_queries
from tests.comparing import collect_sorted_rows
from tests.made_up import START, timestamp_at, log_line, write_file, write_parquet


@pytest.fixture
def footfall(spark, tmp_path, capsys):
    """Return a CLI runner that captures stdout. ``~`` expands to a temp directory with logs and an asset listing."""
    delete_line = log_line(
        "cidev/b.css", timestamp_at(9), 204, operation="REST.DELETE.OBJECT"
    )
    write_file(
        tmp_path / "logs/2025/one",
        log_line("cidev/a.js"),
        log_line("cidev/x.js", status=404),
        delete_line,
    )
    listing_rows = [(key, 1, START, None) for key in ("a.js", "b.css")]
    write_parquet(tmp_path / "asset_listing.parquet", "asset_listing", listing_rows)

    def run(command):
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run


def test_json_history_import_report_and_export(footfall, tmp_path):
    old_request = {
        "requestType": "GET",
        "asset": "cidev/a.js",
        "timestamp": "2024-07-04T07:05:09.000Z",
        "statusCode": 200,
    }
    write_file(tmp_path / "old.json", json.dumps([old_request], indent=2))
    footfall("import-history --files ~/old.json --output ~/out")
    footfall("retire-history --output ~/out --before 2025-01-01")
    stdout = footfall(
        "report --logs ~/logs --inventory ~/asset_listing.parquet --output ~/out --documents"
    )
    assert json.loads(stdout)["stored_requests"] == 3
    document = json.loads((tmp_path / "out/successful-asset-requests.json").read_text())
    assert document == {"id": "total", "assetAccessCount": {"a.js": 2, "b.css": 0}}

    footfall("export-history --output ~/out")
    (export_file,) = tmp_path.glob("out/request-history-export/part-*")
    assert len(json.loads(export_file.read_text())) == 2


def test_queries_run_on_loaded_logs_with_query_specific_options(
    spark, footfall, tmp_path
):
    footfall("load-logs --logs ~/logs --data-dir ~")
    footfall(
        "query parse_access_logs --data-dir ~ --asset-filter x.js --write-to ~/result"
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "result"))) == [
        ("2025/one", 2, "GET", "cidev/x.js", START, 404)
    ]
    assert "b.css" in footfall("query asset_inventory --data-dir ~ --containing css")


def test_scan_sources_ingest_and_update_listing_write_tables(spark, footfall, tmp_path):
    write_file(tmp_path / "code/us/web/_page.html", '<script src="HOST/a.js">')
    footfall(
        "scan-sources --sources ~/code --checkouts --output ~/out --repository-owner us --search-strings X HOST"
    )
    footfall("ingest --logs ~/logs --output ~/out")
    footfall(
        "update-listing --logs ~/logs --output ~/out --start-from ~/asset_listing.parquet"
    )
    tables = ("asset-references", "requests", "asset-listing/generation-000002")
    assert [
        spark.read.parquet(str(tmp_path / "out" / table)).count() for table in tables
    ] == [1, 2, 1]


@pytest.mark.parametrize(
    ("stream", "shown"),
    [
        ("incremental-usage --inventory ~/asset_listing.parquet", "a.js"),
        ("revived-assets --inventory ~/asset_listing.parquet", "a.js"),
        ("notified-ingest --notices ~/notices", "cidev/a.js"),
        ("live-failure-report", "cidev/x.js"),
        ("reject-summary --max-files-per-batch 1", "wrong_operation"),
        ("asset-status", "cidev/x.js"),
        ("hourly-traffic", "2025-03-30"),
        ("failure-alerts", "site"),
        ("retry-outcomes", "client_ip"),
        ("probe-bursts", "client_ip"),
    ],
)
def test_stream_commands_print_results(footfall, tmp_path, stream, shown):
    write_parquet(
        tmp_path / "notices/1.parquet",
        "log_notifications",
        [("2025/one", "ObjectCreated:Put", START)],
    )
    assert shown in footfall(f"stream {stream} --logs ~/logs --output ~/out")


@pytest.mark.parametrize(
    "command", ["ingest --logs ~/typo --output ~/out", "export-history --output ~/out"]
)
def test_missing_input_reports_error_and_writes_nothing(
    footfall, tmp_path, capsys, command
):
    with pytest.raises(SystemExit, match="1"):
        footfall(command)
    assert "footfall: error: There is no" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_help_lists_all_queries(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    stdout = capsys.readouterr().out
    assert all(name in stdout for name in all_queries())

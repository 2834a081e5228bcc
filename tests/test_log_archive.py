"""Tests for the log archive. All files are synthetic, and any corruption is intentional."""

import gzip
import hashlib
import json
import os
from datetime import UTC, date, datetime

import pytest

from footfall.cli import main
from tests.made_up import START, timestamp_at, log_line, write_parquet

MARCH = date(2025, 3, 31)
APRIL = date(2025, 4, 1)
MAY = date(2025, 5, 1)


@pytest.fixture
def logs(tmp_path):
    return str(tmp_path / "logs")


@pytest.fixture
def deliver(tmp_path):
    """Return a function that writes a log file with its modification time set to 23:59:59 UTC on the given day."""

    def write_log_file(name, content, day):
        path = tmp_path / "logs" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(
            path,
            (
                0,
                datetime(
                    day.year, day.month, day.day, 23, 59, 59, tzinfo=UTC
                ).timestamp(),
            ),
        )

    return write_log_file


def test_report_counts_lines_found_only_in_archive(
    spark, logs, deliver, tmp_path, capsys
):
    deliver("old/file", log_line("cidev/a.js", timestamp_at(1)).encode(), MARCH)
    deliver("new/file", log_line("cidev/a.js", timestamp_at(2)).encode(), MAY)
    write_parquet(
        tmp_path / "listing.parquet", "asset_listing", [("a.js", 1, START, None)]
    )

    def run_cli(command):
        main(f"{command} --archive {tmp_path}/archive --output {tmp_path}/out".split())
        return json.loads(capsys.readouterr().out)

    assert run_cli(f"archive-logs --logs {logs}/old --before {APRIL}") == {
        "archived_files": 1,
        "removable_files": 1,
    }
    assert (
        run_cli(f"report --logs {logs}/new --inventory {tmp_path}/listing.parquet")[
            "stored_requests"
        ]
        == 2
    )

"""Tests for processing a backlog of log files in batches. All logs are synthetic."""

import os

import pytest

from footfall.cli import main
from footfall.streaming import arrivals
from footfall.streaming.arrivals import FileIngestor, LogFolderSource
from footfall.streaming.usage import IncrementalUsage
from tests.comparing import collect_sorted_rows
from tests.made_up import START, make_assets_df, timestamp_at, log_line, write_file

LINES_PER_FILE = {"e": 1, "d": 2, "c": 9, "b": 1, "a": 2}
EXPECTED = [
    (START.date(), f"{name}.js", count)
    for name, count in sorted(LINES_PER_FILE.items())
]


@pytest.fixture
def logs(tmp_path):
    """Write one log file per asset, with equal-length lines and modification times in ``LINES_PER_FILE`` order."""
    for index, (name, count) in enumerate(LINES_PER_FILE.items()):
        lines = (
            log_line(f"cidev/{name}.js", timestamp_at(second))
            for second in range(count)
        )
        os.utime(write_file(tmp_path / "logs" / name, *lines), (0, 1000 + index))
    return tmp_path / "logs"


@pytest.fixture
def job(spark, tmp_path):
    return IncrementalUsage(
        spark,
        str(tmp_path / "out"),
        make_assets_df(spark, *(asset for _, asset, _ in EXPECTED)),
    )


@pytest.fixture
def batches(monkeypatch):
    """Record the source file names of each micro-batch."""
    batch_files = []
    original_update = IncrementalUsage.update

    def spy_update(self, batch, batch_id):
        batch_files.append(
            "".join(
                sorted({row.asset.removeprefix("cidev/")[0] for row in batch.collect()})
            )
        )
        original_update(self, batch, batch_id)

    monkeypatch.setattr(IncrementalUsage, "update", spy_update)
    return batch_files


def test_files_are_batched_by_size_oldest_first(spark, logs, job, batches):
    three_lines_bytes = 3 * (logs / "e").stat().st_size
    job.start(
        LogFolderSource(spark, str(logs), max_bytes_per_batch=three_lines_bytes)
    ).awaitTermination()
    assert batches == ["de", "c", "ab"]
    assert collect_sorted_rows(job.result()) == EXPECTED


def test_interrupted_backlog_without_batch_limit_keeps_completed_steps(
    spark, logs, job, batches, monkeypatch
):
    original_take = FileIngestor._take
    completed_steps = []

    def fail_after_first_step(self, files, store):
        if completed_steps:
            raise InterruptedError
        completed_steps.append(original_take(self, files, store))

    monkeypatch.setattr(arrivals, "_BYTES_PER_STEP", 3 * (logs / "e").stat().st_size)
    source = LogFolderSource(spark, str(logs))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileIngestor, "_take", fail_after_first_step)
        job.start(source)
    assert collect_sorted_rows(job.intake(source).receipts().select("key")) == [
        ("d",),
        ("e",),
    ]

    job.start(source).awaitTermination()
    assert collect_sorted_rows(
        job.intake(source).receipts().select("key", "reading")
    ) == [(name, 1) for name in "abcde"]
    assert batches == ["abcde"] and collect_sorted_rows(job.result()) == EXPECTED


def test_cli_limits_batches_by_bytes(spark, logs, tmp_path):
    output = tmp_path / "out"
    ten_lines_bytes = str(10 * (logs / "e").stat().st_size)
    main(
        [
            "stream",
            "asset-status",
            "--logs",
            str(logs),
            "--output",
            str(output),
            "--max-bytes-per-batch",
            ten_lines_bytes,
        ]
    )
    assert {
        path.name
        for path in (output / "asset-status/checkpoint/commits").glob("[0-9]*")
    } == {"0", "1"}


@pytest.mark.parametrize(
    "limits",
    [{"max_bytes_per_batch": 0}, {"max_files_per_batch": 1, "max_bytes_per_batch": 1}],
)
def test_rejects_invalid_batch_limits(spark, limits):
    with pytest.raises(ValueError):
        LogFolderSource(spark, "logs", **limits)

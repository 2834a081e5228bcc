"""Test reading files that are unreadable, appended to or overwritten. All logs, histories and errors are synthetic."""

import gzip
import json
import os
import tracemalloc
from itertools import repeat

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st

from footfall import filesystem, tasks
from footfall.jobs.history import get_request_history
from footfall.sources.object_store import list_objects, read_blocks
from footfall.streaming.arrivals import LogFolderSource
from footfall.streaming.failures import RetryOutcomes
from footfall.streaming.ingest import RejectSummary
from footfall.streaming.usage import HourlyTraffic, IncrementalUsage
from tests.comparing import collect_sorted_rows
from tests.made_up import make_assets_df, timestamp_at, log_line, write_file

BAD_SECTOR_ERROR = OSError("made-up bad sector")


def outcomes(scan_df):
    return collect_sorted_rows(
        scan_df.selectExpr("file_path", "error is not null", "line")
    )


def test_appended_lines_are_ingested_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    def move_then_fail(*args):
        original_move(*args)
        raise InterruptedError

    job = RejectSummary(spark, str(tmp_path / "out"))
    source = LogFolderSource(spark, str(tmp_path / "logs"))
    log_file = write_file(tmp_path / "logs/log")
    original_move = filesystem.move
    for content in (b"one\ntwo", b"one\ntwo\nthree\r", b"one\ntwo\nthree\r\n\nfour\n"):
        log_file.write_bytes(content)
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "move", move_then_fail)
            job.intake(source).look()
        job.intake(source).look()
    log_file.write_bytes(b"rotated, and longer than it was before\n")
    job.start(source).awaitTermination()
    quarantined_df = spark.read.parquet(job.location("quarantine")).select("line")
    assert [line[:7] for (line,) in collect_sorted_rows(quarantined_df)] == [
        "",
        "four",
        "one",
        "rotated",
        "three",
        "two",
    ]


def test_stateful_and_parsed_streams_process_oldest_files_first(spark, tmp_path):
    for day, name in enumerate("cba"):
        lines = log_line(ts=timestamp_at(days=3 * day), status=500), log_line(
            ts=timestamp_at(1, days=3 * day)
        )
        os.utime(write_file(tmp_path / "logs" / name, *lines), (0, 10**9 + day))
    hourly_job = HourlyTraffic(spark, str(tmp_path / "out"))
    retry_job = RetryOutcomes(spark, str(tmp_path / "out"))
    hourly_job.start(
        LogFolderSource(spark, str(tmp_path / "logs"), max_files_per_batch=1)
    ).awaitTermination()
    retry_job.start(LogFolderSource(spark, str(tmp_path / "logs"))).awaitTermination()
    assert [row[1:] for row in collect_sorted_rows(hourly_job.result())] == [(2, 1)] * 3
    assert retry_job.result().dropna().count() == 3


def test_file_batch_is_split_across_tasks_but_forms_one_micro_batch(spark, tmp_path):
    for i, num_lines in enumerate([300, 200, 100, 1, 0, 0, 2]):
        log_file = write_file(
            tmp_path / f"logs/{i}",
            *(log_line(ts=timestamp_at(n, days=i)) for n in range(num_lines)),
        )
        os.utime(log_file, (0, 10**9 + i))
    job = IncrementalUsage(
        spark, str(tmp_path / "out"), make_assets_df(spark, "shop/app.js")
    )
    batch_sizes = []
    intake = job.intake(
        LogFolderSource(spark, str(tmp_path / "logs"), max_files_per_batch=3)
    )
    intake.look()
    writer = intake.rows().writeStream.foreachBatch(
        lambda batch_df, _: batch_sizes.append(batch_df.count())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert batch_sizes == [600, 1, 2]
    rows_per_file_df = (
        spark.read.parquet(job.location("arrived-rows"))
        .groupBy("_metadata.file_name")
        .count()
    )
    assert max(count for _, count in rows_per_file_df.collect()) < 250


def element(asset, second=0):
    return {
        "requestType": "GET",
        "asset": asset,
        "timestamp": f"{timestamp_at(second):%Y-%m-%dT%H:%M:%SZ}",
        "statusCode": 200,
    }


JSON_STRATEGY = st.recursive(
    st.sampled_from([1, None, "", ",", '"],\\', "é{"]),
    lambda children: st.lists(children) | st.dictionaries(st.just("],"), children),
).map(json.dumps)


def test_failed_reads_do_not_leak_memory(tmp_path):
    (tmp_path / "cut").write_bytes(gzip.compress(b"a line\n" * 1000)[:-9])
    fs, path = tasks.resolve_filesystem(str(tmp_path / "cut"))
    baseline_bytes = pa.total_allocated_bytes()
    tracemalloc.start()
    for _ in range(50):
        with pytest.raises(OSError, match="Truncated"):
            list(read_blocks(fs, path))
    retained_bytes = (
        tracemalloc.get_traced_memory()[0] + pa.total_allocated_bytes() - baseline_bytes
    )
    tracemalloc.stop()
    assert retained_bytes < 1_000_000

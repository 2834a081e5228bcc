"""Test what report readers see when a run is interrupted. All logs and histories are synthetic."""

import json

import pytest

from footfall import filesystem
from footfall.sinks import files
from tests.made_up import make_assets_df, timestamp_at, make_lines_df, log_line

FIRST_BATCH = [log_line("cidev/a"), log_line("cidev/a", status=404)]
SECOND_BATCH = [
    log_line("cidev/b"),
    log_line("cidev/b", timestamp_at(1)),
    log_line("cidev/b", status=500),
]


def run(job, lines):
    return job.run(make_lines_df(job.spark, lines), make_assets_df(job.spark, "a", "b"))


@pytest.mark.parametrize("route", ["tasks", "file system", "driver"])
def test_write_document_concatenates_on_driver_only_as_fallback(
    spark, tmp_path, monkeypatch, request, route
):
    concat_calls = []
    concatenate = filesystem.concatenate
    hadoop_conf = spark._jsc.hadoopConfiguration()
    monkeypatch.setattr(
        filesystem, "concatenate", lambda *args: concat_calls.append(concatenate(*args))
    )
    monkeypatch.setattr(files, "_is_mounted", lambda _: route == "tasks")
    if route == "file system":
        for name, value in (
            ("impl", "org.apache.hadoop.fs.RawLocalFileSystem"),
            ("impl.disable.cache", "true"),
        ):
            hadoop_conf.set(f"fs.file.{name}", value)
            request.addfinalizer(lambda name=name: hadoop_conf.unset(f"fs.file.{name}"))
    files.write_document(
        spark.range(0, 5000, 1, 12).selectExpr("string(id)"),
        str(tmp_path / "whole"),
        "",
        "end",
    )
    assert (tmp_path / "whole").read_text().split() == [*map(str, range(5000)), "end"]
    assert bool(concat_calls) == (route == "driver")

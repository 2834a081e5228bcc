import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from footfall import filesystem, workspace
from footfall.operators.requests import REQUEST_SCHEMA
from footfall.operators.usage import rank_by_request_count
from footfall.primitives.hours import HourSet
from footfall.sinks.tables import DailyTable, SnapshotTable, UpsertTable
from tests.comparing import collect_sorted_rows
from tests.made_up import START, timestamp_at, make_df, make_requests_df, write_parquet

COUNTS_SCHEMA = "key string, n bigint"


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), COUNTS_SCHEMA)
    assert not table.exists() and table.read().isEmpty()
    table.replace(make_df(spark, COUNTS_SCHEMA, [("a", 1)]))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            table.read().withColumn("n", F.raise_error("stopped").cast("bigint"))
        )
    assert collect_sorted_rows(table.read()) == [("a", 1)]
    table.replace(table.read().withColumn("n", F.col("n") + 1))
    assert collect_sorted_rows(table.read()) == [("a", 2)]


def test_daily_table_reads_only_requested_partitions(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), REQUEST_SCHEMA)
    rows = [("GET", "a", timestamp_at(days=days), 200) for days in range(3)]
    table.append(make_requests_df(spark, rows))
    march_31_df = table.read([20178, 0])
    assert all("date=2025-03-31" in path for path in march_31_df.inputFiles())
    assert collect_sorted_rows(march_31_df) == rows[1:2]


def test_daily_partition_files_are_sorted_by_hour(spark, tmp_path):
    rows = [("GET", "a", timestamp_at(hours=hour * 7 % 20), 200) for hour in range(20)]
    DailyTable(spark, str(tmp_path), REQUEST_SCHEMA).append(
        make_requests_df(spark, rows)
    )
    (file,) = tmp_path.rglob("*.parquet")
    hours = pq.read_table(file)["hour"].to_pylist()
    assert hours == sorted(hours)


def test_append_does_not_commit_stale_task_output(spark, tmp_path):
    row = ("GET", "a", START, 200)
    stale_file = (
        tmp_path
        / "_temporary/0/task_202501010000_0001_m_000000/date=2025-03-30/part-00000-old.parquet"
    )
    write_parquet(stale_file, "request_history", [row])
    table = DailyTable(spark, str(tmp_path), REQUEST_SCHEMA)
    requests_df = make_requests_df(spark, [row])
    table.add_missing(requests_df, HourSet.of(requests_df))
    assert collect_sorted_rows(table.read()) == [row]


def test_read_hours_skips_files_for_other_hours(spark, tmp_path):
    table = DailyTable(spark, str(tmp_path), REQUEST_SCHEMA)
    for hours in (0, 5):
        batch_df = make_requests_df(
            spark,
            [
                ("GET", "a", timestamp_at(second, hours=hours), 200)
                for second in range(9)
            ],
        )
        table.append(batch_df)
    result = table.read_hours(HourSet.of(batch_df))
    assert len(result.collect()) == 9
    scan = result._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 9


def test_upserts_are_idempotent_across_replays_and_compactions(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), COUNTS_SCHEMA, ["key"], compact_every=2)
    table.upsert(make_df(spark, COUNTS_SCHEMA, [(None, 5)]), batch_id=-1)
    for batch_id in (0, 0, 1, 1, 2):
        table.accumulate(
            make_df(spark, COUNTS_SCHEMA, [("all", 1), (str(batch_id), 1)]),
            batch_id,
            n=F.sum,
        )
    assert collect_sorted_rows(table.read()) == [
        (None, 5),
        ("0", 1),
        ("1", 1),
        ("2", 1),
        ("all", 3),
    ]


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with workspace.scratch_tables(spark) as materialize:
        (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
        assert filesystem.exists(spark, file)
    assert not filesystem.exists(spark, file)


def test_materialize_writes_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_cluster_requires_configured_shared_dir(spark, monkeypatch):
    monkeypatch.setattr(workspace, "CHECKPOINT_SETTING", "footfall.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="every machine"):
        workspace.get_shared_dir(spark)


def test_make_temp_dir_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        filesystem.make_temp_dir(spark, str(tmp_path))

from datetime import date

import pytest

from footfall.jobs import history
from footfall.operators.requests import failed_requests
from tests.comparing import collect_sorted_rows
from tests.made_up import START, timestamp_at, make_df, make_requests_df
from tests.work import counting_work

OLD_REQUESTS = [
    ("GET", "a", timestamp_at(days=-2), 200),
    ("GET", "a", timestamp_at(1, days=-2), 200),
    ("GET", "a", timestamp_at(days=-1), 404),
]
NEW_REQUESTS = [
    ("GET", "a", START, 200),
    ("GET", "a", timestamp_at(0.25), 200),
    ("GET", "b", START, 200),
]
INCOMPLETE_REQUEST = ("GET", None, START, 200)


@pytest.fixture
def stored(spark, tmp_path):
    return history.get_request_history(spark, str(tmp_path))


def snapshot_parquet_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*.parquet")}


def test_missing_history_is_empty(stored):
    assert stored.read().isEmpty() and stored.size() == 0


@pytest.mark.parametrize(
    "portions",
    [
        [OLD_REQUESTS, NEW_REQUESTS],
        [
            NEW_REQUESTS + NEW_REQUESTS,
            OLD_REQUESTS + NEW_REQUESTS[:1],
            [],
            OLD_REQUESTS,
        ],
    ],
)
def test_merge_is_independent_of_batching_and_order(spark, stored, portions):
    for batch in portions:
        stored.merge(make_requests_df(spark, batch))
    assert collect_sorted_rows(stored.read()) == OLD_REQUESTS + NEW_REQUESTS


def test_merge_does_not_modify_existing_files(spark, stored, tmp_path):
    stored.merge(make_requests_df(spark, OLD_REQUESTS + NEW_REQUESTS[:1]))
    before = snapshot_parquet_files(tmp_path)
    assert stored.merge(make_requests_df(spark, NEW_REQUESTS)) == [
        (START.date() - date(1970, 1, 1)).days
    ]
    after = snapshot_parquet_files(tmp_path)
    assert before.items() <= after.items()
    assert {path.parent.name for path in after.keys() - before.keys()} == {
        "date=2025-03-30"
    }


def test_incremental_count_skips_counted_files_even_in_same_partition(
    spark, stored, tmp_path
):
    stored.merge(make_requests_df(spark, OLD_REQUESTS + NEW_REQUESTS[:1]))
    stored.store_counts()
    counted_files = list(tmp_path.rglob("date=*/*.parquet"))
    stored.merge(make_requests_df(spark, NEW_REQUESTS))
    for path in counted_files:
        path.write_bytes(b"made-up damage, which any read would trip over")

    assert len(counted_files) == 3 and stored.size() == 6
    for _ in range(2):
        totals_df = (
            stored.store_counts().groupBy("asset", "status_code").sum("request_count")
        )
        assert collect_sorted_rows(totals_df) == [
            ("a", 200, 4),
            ("a", 404, 1),
            ("b", 200, 1),
        ]


def test_new_files_are_counted_once_when_named_file_limit_is_exceeded(
    spark, stored, monkeypatch
):
    monkeypatch.setattr(history, "_MOST_NAMED_FILES", 1)
    stored.merge(make_requests_df(spark, OLD_REQUESTS[:1] + NEW_REQUESTS[:1]))
    stored.store_counts()
    stored.merge(make_requests_df(spark, OLD_REQUESTS + NEW_REQUESTS))
    assert stored.size() == 6
    assert (
        sum(row.request_count for row in stored.store_counts().collect())
        == stored.size()
        == 6
    )


def test_merge_migrates_plain_parquet_and_quarantines_incomplete_rows(spark, stored):
    make_requests_df(
        spark, [*OLD_REQUESTS, *OLD_REQUESTS, INCOMPLETE_REQUEST]
    ).write.parquet(stored.location)
    assert collect_sorted_rows(stored.read()) == OLD_REQUESTS
    stored.merge(make_requests_df(spark, NEW_REQUESTS))
    assert collect_sorted_rows(stored.read()) == OLD_REQUESTS + NEW_REQUESTS
    quarantined_df = spark.read.parquet(
        f"{stored.location}/generation-000001/incomplete"
    )
    assert collect_sorted_rows(quarantined_df) == [
        (*INCOMPLETE_REQUEST, "missing_asset")
    ]


def test_retire_recovers_from_interruption_between_writes_and_is_idempotent(
    spark, stored, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    stored.merge(make_requests_df(spark, OLD_REQUESTS + NEW_REQUESTS))
    stored.retire(before=date(2025, 3, 29))
    for patch_target in (
        "footfall.sinks.tables.DailyTable.append",
        "footfall.filesystem.create",
    ):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(patch_target, raise_interrupted)
            stored.retire(before=START.date())
        stored.merge(make_requests_df(spark, OLD_REQUESTS))
        assert stored.size() == 6

    for _ in range(2):
        stored.retire(before=START.date())
        assert collect_sorted_rows(stored.read()) == NEW_REQUESTS
        assert collect_sorted_rows(stored.archive()) == [
            (date(2025, 3, 28), "a", 200, 2),
            (date(2025, 3, 29), "a", 404, 1),
        ]
    assert collect_sorted_rows(history.summarize_retention(stored)) == [
        ("a", 200, 1, 2, 2),
        ("a", 404, 1, 1, 0),
        ("b", 200, 0, 0, 1),
    ]


def test_late_requests_for_archived_days_are_counted_once_and_duplicates_ignored(
    spark, stored
):
    stored.merge(make_requests_df(spark, OLD_REQUESTS + NEW_REQUESTS))
    stored.retire(before=START.date())
    late_requests = [
        ("GET", "a", timestamp_at(hours=2, days=-2), 200),
        ("HEAD", *OLD_REQUESTS[0][1:]),
        ("GET", "other", timestamp_at(days=-9), 200),
    ]
    expected_archive = [
        (date(2025, 3, 21), "other", 200, 1),
        (date(2025, 3, 28), "a", 200, 4),
        (date(2025, 3, 29), "a", 404, 1),
    ]
    for _ in range(2):
        stored.merge(make_requests_df(spark, OLD_REQUESTS + late_requests))
        assert (
            collect_sorted_rows(stored.archive()),
            collect_sorted_rows(stored.read()),
        ) == (expected_archive, NEW_REQUESTS)
    stored.retire(before=date(2026, 1, 1))
    stored.merge(make_requests_df(spark, OLD_REQUESTS + late_requests + NEW_REQUESTS))
    assert stored.size() == 9


def test_each_file_is_counted_once_after_partial_commit_of_counts(
    spark, stored, tmp_path
):
    for batch in (OLD_REQUESTS, NEW_REQUESTS[:1], NEW_REQUESTS[1:]):
        stored.merge(make_requests_df(spark, batch))
        previous_count_files = set(tmp_path.rglob("file-counts/*.parquet"))
        stored.store_counts()
    for part_file in (
        set(tmp_path.rglob("file-counts/*.parquet")) - previous_count_files
    ):
        part_file.rename(part_file.with_name(f"_uncommitted-{part_file.name}"))
    assert stored.size() == 6
    assert stored.store_counts().groupBy().sum("request_count").first()[0] == 6
    recovered_snapshot = snapshot_parquet_files(tmp_path)
    assert (
        stored.store_counts().count() == 5
        and snapshot_parquet_files(tmp_path) == recovered_snapshot
    )


def generate_requests(spark, count, days):
    columns = (
        "'GET' request_type",
        "sha2(string(id), 256) asset",
        "if(id % 100 = 0, 404, 200) status_code",
    )
    return spark.range(count).selectExpr(
        *columns, f"timestampadd(day, id % {days}, timestamp_ntz'{START}') ts"
    )


def test_retire_write_volume_is_proportional_to_retired_days(spark, stored, tmp_path):
    stored.merge(generate_requests(spark, 40_000, days=20))
    before = snapshot_parquet_files(tmp_path)
    stored.retire(before=timestamp_at(days=1).date())
    after = snapshot_parquet_files(tmp_path)
    assert before.items() <= after.items()
    assert sum(map(len, after.values())) < 1.1 * sum(map(len, before.values()))
    assert (stored.size(), stored.read().count()) == (40_000, 38_000)
    assert [
        partition_dir.rpartition("=")[2] for partition_dir in stored.expirable()
    ] == ["2025-03-30"]
    assert not any("2025-03-30" in file for file in stored.read().inputFiles())


def test_retire_deduplicates_plain_parquet_in_one_shuffle(spark, stored):
    generate_requests(spark, 100_000, days=4).write.parquet(stored.location)
    with counting_work(spark) as metrics:
        stored.retire(before=timestamp_at(days=2).date())
    assert (
        metrics["rows_read"] < 4 * 100_000 and metrics["rows_shuffled"] < 2.6 * 100_000
    )
    assert (stored.size(), stored.read().count()) == (100_000, 50_000)


def test_size_does_not_shuffle_archive(spark, stored):
    stored.merge(generate_requests(spark, 10_000, days=2))
    stored.retire(before=timestamp_at(days=2).date())
    with counting_work(spark) as metrics:
        assert stored.size() == 10_000
    assert metrics["rows_shuffled"] < 100


@pytest.mark.parametrize("kept", [NEW_REQUESTS, []])
def test_retire_plain_parquet_with_nulls_and_duplicates_recovers_from_interruption(
    spark, stored, monkeypatch, kept
):
    def raise_interrupted(*_):
        raise InterruptedError

    incomplete_rows = [
        ("GET", None, timestamp_at(days=-2), 200),
        ("GET", "a", None, 200),
    ]
    make_requests_df(spark, (OLD_REQUESTS + kept + incomplete_rows) * 2).write.parquet(
        stored.location
    )
    stored.retire(before=date(2020, 1, 1))
    assert not stored.exists()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("footfall.filesystem.create", raise_interrupted)
        stored.retire(before=START.date())
    stored.retire(before=START.date())
    stored.merge(make_requests_df(spark, OLD_REQUESTS))

    assert collect_sorted_rows(stored.read()) == kept
    assert collect_sorted_rows(stored.archive()) == [
        (date(2025, 3, 28), "a", 200, 2),
        (date(2025, 3, 29), "a", 404, 1),
    ]
    assert spark.read.parquet(f"{stored.location}/retired").count() == len(OLD_REQUESTS)
    quarantined_df = spark.read.parquet(
        f"{stored.location}/generation-000002/incomplete"
    )
    assert (
        collect_sorted_rows(quarantined_df)
        == [(*incomplete_rows[0], "missing_asset")] * 2
        + [(*incomplete_rows[1], "missing_ts")] * 2
    )


def test_failure_scan_skips_parquet_pages_of_successful_requests(spark, stored):
    stored.merge(generate_requests(spark, 300_000, days=1))
    failures_df = failed_requests(stored.read())
    assert len(failures_df.collect()) == 3000
    scan = failures_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert (
        scan.metrics().apply("numOutputRows").value()
        <= 20_000 * len(failures_df.inputFiles())
        < 100_000
    )


def test_failure_scan_skips_successful_requests_in_small_partitions(spark, stored):
    stored.merge(generate_requests(spark, 45_000, days=3))
    with counting_work(spark) as metrics:
        assert len(failed_requests(stored.read()).collect()) == 450
    assert metrics["rows_read"] < 9000


def test_import_records_rejected_files_and_elements(spark, tmp_path):
    # Both files are intentionally malformed.
    files_df = make_df(
        spark,
        "file_path string, content string",
        [("cut", '[{"a'), ("odd", '[{"asset":"x"}]')],
    )
    assert history.import_history(files_df, str(tmp_path)).size() == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "history-import-rejects"))
    ) == [
        ("cut", "unreadable_file", None),
        ("odd", "invalid_element", '{"asset":"x"}'),
    ]


def test_validated_history_passes_revalidation(spark, tmp_path):
    requests_df = make_requests_df(
        spark,
        [
            *NEW_REQUESTS,
            NEW_REQUESTS[0],
            NEW_REQUESTS[0],
            INCOMPLETE_REQUEST,
            INCOMPLETE_REQUEST,
            (None, None, None, None),
        ],
    )
    verdict_counts_df = history.validate_history(requests_df, str(tmp_path / "one"))
    assert collect_sorted_rows(verdict_counts_df) == [
        ("duplicate", 2),
        ("missing_asset", 2),
        ("missing_request_type", 1),
        ("valid", 3),
    ]
    valid_df = spark.read.parquet(str(tmp_path / "one/checked-history/verdict=valid"))
    assert collect_sorted_rows(
        history.validate_history(valid_df, str(tmp_path / "two"))
    ) == [("valid", 3)]

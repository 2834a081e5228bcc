"""Tests for paginated listing, using an in-process fake bucket that generates keys on demand."""

import tracemalloc
from bisect import bisect_right
from dataclasses import dataclass
from datetime import UTC
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st

from footfall.sources import object_store, paged_listing
from footfall.sources.paged_listing import S3Paginator, list_objects_paginated
from tests.comparing import collect_sorted_rows
from tests.made_up import START


def make_object_key(index):
    return f"2025-03-{index // 1000:04d}-{index % 1000 * 7:05d}"


@dataclass(frozen=True)
class FakeFlatBucketClient:
    size: int

    def list_objects_v2(self, **request):
        assert (request["Bucket"], request["Prefix"]) == ("logs", "flat/")
        start_after = request.get("ContinuationToken") or request.get("StartAfter", "")
        start_index = bisect_right(
            range(self.size),
            start_after,
            key=lambda index: f"flat/{make_object_key(index)}",
        )
        indices = range(start_index, min(start_index + 100, self.size))
        page = [
            {
                "Key": f"flat/{make_object_key(i)}",
                "Size": i,
                "LastModified": START.replace(tzinfo=UTC),
            }
            for i in indices
        ]
        page_fields = (
            {"Contents": page, "NextContinuationToken": page[-1]["Key"]} if page else {}
        )
        return {"IsTruncated": indices.stop < self.size, **page_fields}


def pages(object_count):
    return S3Paginator("logs", "flat/", partial(FakeFlatBucketClient, object_count))


def turn(paginator, key_ranges, pages_per_round):
    lower_bounds, upper_bounds = zip(*key_ranges)
    batch = pa.record_batch(
        {"after": lower_bounds, "until": pa.array(upper_bounds, pa.string())}
    )
    return paged_listing._list_ranges([batch], paginator, pages_per_round)


def test_flat_prefix_is_distributed_across_tasks_in_few_rounds(spark):
    listing_df = list_objects_paginated(spark, pages(30_000), pages_per_turn=5)
    assert collect_sorted_rows(listing_df) == [
        (make_object_key(index), index, START) for index in range(30_000)
    ]
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in listing_df.inputFiles()
        )
        < 30_000 / 5
    )
    assert (
        len({part_file.rpartition("/")[0] for part_file in listing_df.inputFiles()})
        <= 6
    )


def test_task_memory_does_not_grow_with_object_count():
    def measure_peak_memory(object_count):
        tracemalloc.start()
        assert (
            sum(map(len, turn(pages(object_count), [("", None)], 10**6)))
            == object_count
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert 1.5 * measure_peak_memory(1000) > measure_peak_memory(50_000)


@given(st.sets(st.text("019azZ/é-", min_size=1, max_size=5), max_size=60))
def test_key_ranges_cover_every_key_exactly_once(keys):
    def paginate(start_after):
        return ([(key, 0, START)] for key in sorted(keys) if key > start_after)

    listed_keys, key_ranges = [], [("", None)]
    while key_ranges:
        rows = [
            row for batch in turn(paginate, key_ranges, 2) for row in batch.to_pylist()
        ]
        listed_keys += [row["key"] for row in rows if row["key"]]
        key_ranges = [(row["after"], row["until"]) for row in rows if row["after"]]
    assert sorted(listed_keys) == sorted(keys)


def test_read_listing_uses_pagination_when_store_supports_it(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(paged_listing, "find_spec", bool)
    assert [
        paged_listing.pages_of(uri).prefix for uri in ("s3a://logs", "s3://logs/a/b/")
    ] == ["", "a/b/"]
    assert paged_listing.pages_of("hdfs://logs/a") is None
    monkeypatch.setattr(paged_listing, "pages_of", lambda _: pages(3))
    assert object_store.read_listing(spark, str(tmp_path)).count() == 3

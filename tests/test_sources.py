"""Test the source readers on synthetic files, some of which are deliberately corrupted."""

import bz2
import gzip
import json
import os
from datetime import UTC
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from footfall.sources import object_store, text_files
from tests.comparing import collect_sorted_rows
from tests.made_up import START, make_df, write_file


def test_read_lines_handles_any_depth_extension_and_line_ending(spark, tmp_path):
    root = tmp_path / "log store 100%"
    write_file(root / "2025/03/plain", "a", "", "é")
    write_file(root / "k=v/b c+d.yaml", "b", "c", line_end="\r\n")
    write_file(root / "old.log", "d", "e", line_end="\r")
    (root / "packed.gz").write_bytes(gzip.compress(b"f\n"))
    assert collect_sorted_rows(
        text_files.read_lines(spark, str(root)).drop("file_modification_time")
    ) == [
        *(("2025/03/plain", line) for line in ("", "a", "é")),
        *(("k=v/b c+d.yaml", line) for line in "bc"),
        *(("old.log", line) for line in "de"),
        ("packed.gz", "f"),
    ]


def test_read_lines_includes_hidden_files_and_detects_compression_from_content(
    spark, tmp_path
):
    uncompressed_names = [
        "x",
        "_y",
        ".z",
        "_late/w",
        ".old/v",
        "y.gz",
        ".not-a-checksum.crc",
    ]
    for name in uncompressed_names:
        write_file(tmp_path / name, name)
    (tmp_path / "gzip.log").write_bytes(gzip.compress(b"gzip") + gzip.compress(b".log"))
    (tmp_path / "bzip2").write_bytes(bz2.compress(b"bzip2\n"))
    (tmp_path / "empty").touch()
    (tmp_path / ".x.crc").write_bytes(b"crc\x00checksum")
    lines_df = text_files.read_lines(spark, str(tmp_path)).select("file_path", "line")
    assert collect_sorted_rows(lines_df) == sorted(
        (name, name) for name in [*uncompressed_names, "gzip.log", "bzip2"]
    )


def test_corrupt_file_reports_error_without_partial_lines(spark, tmp_path):
    compressed = gzip.compress("".join(f"{i}\n" for i in range(900_000)).encode(), 1)
    (tmp_path / "cut").write_bytes(compressed[: len(compressed) // 2])
    write_file(tmp_path / "whole", "line")
    scan_df = text_files.scan_lines(spark, str(tmp_path)).selectExpr(
        "file_path", "error is not null", "line"
    )
    assert collect_sorted_rows(scan_df) == [
        ("cut", True, None),
        ("whole", False, "line"),
    ]
    with pytest.raises(Exception, match="Cannot read cut"):
        text_files.read_lines(spark, str(tmp_path)).filter("line = 'line'").collect()


def test_flat_and_wide_directories_are_listed_in_parallel(spark, tmp_path):
    keys = [
        *(f"flat/{i}" for i in range(10_400)),
        *(f"wide/{i}/log" for i in range(300)),
    ]
    for key in keys:
        write_file(tmp_path / key, "x")
    listing_df = object_store.list_objects(spark, str(tmp_path))
    assert collect_sorted_rows(listing_df.drop("last_modified")) == sorted(
        (key, 2) for key in keys
    )
    keys_by_task = [
        pq.read_table(part_file)["key"].to_pylist()
        for part_file in listing_df.inputFiles()
    ]
    for prefix in ("flat", "wide"):
        assert (
            sum(
                any(key.startswith(prefix) for key in task_keys)
                for task_keys in keys_by_task
            )
            > 2
        )


def test_read_lines_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="typo"):
        text_files.read_lines(spark, str(tmp_path / "typo"))


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_line_numbers_are_consecutive_across_file_splits(
    spark, tmp_path, configure, line_end
):
    configure({"spark.sql.files.maxPartitionBytes": "997"})
    mtime = START.replace(tzinfo=UTC).timestamp()
    os.utime(
        write_file(tmp_path / "log", *map(str, range(1, 3001)), line_end=line_end),
        (mtime, mtime),
    )
    expected = [
        ("log", START, line_number, str(line_number)) for line_number in range(1, 3001)
    ]
    assert (
        collect_sorted_rows(
            text_files.read_numbered_lines(spark, str(tmp_path), split_bytes=997)
        )
        == expected
    )
    assert (
        collect_sorted_rows(text_files.read_numbered_lines(spark, str(tmp_path)))
        == expected
    )


@given(st.text("aé\r\n", max_size=40), st.integers(1, 9))
def test_each_line_belongs_to_exactly_one_block(content, block_size):
    data = content.encode()
    raw_blocks = [
        data[offset : offset + block_size] for offset in range(0, len(data), block_size)
    ]
    with patch.object(object_store, "read_blocks", return_value=raw_blocks):
        blocks = list(text_files._iter_line_blocks(None, ""))
    assert [
        line for block in blocks for line in block.splitlines(keepends=True)
    ] == data.splitlines(keepends=True)


def test_read_listing_includes_all_objects(spark, tmp_path):
    keys = [
        ".well-known/a",
        "_next/static/b.js",
        "empty",
        "é/a b%20.js",
        *(f"many/{i}" for i in range(1200)),
    ]
    for key in keys:
        write_file(tmp_path / key, *([] if key == "empty" else ["x"]))
    listing_df = object_store.read_listing(spark, str(tmp_path))
    assert collect_sorted_rows(listing_df.drop("last_modified")) == sorted(
        (key, 0 if key == "empty" else 2) for key in keys
    )


def test_read_source_tree_excludes_git_directories(spark, tmp_path):
    for key in (
        "us/web/views/_layout.html",
        "us/web/.env",
        "us/web/.git/HEAD",
        "us/stray",
    ):
        write_file(tmp_path / key, "é", line_end="\r\n")
    assert collect_sorted_rows(
        object_store.read_source_tree(spark, tmp_path.as_uri())
    ) == [
        ("us", "web", ".env", "é\r\n"),
        ("us", "web", "views/_layout.html", "é\r\n"),
    ]


def test_read_source_tree_filters_by_owner_before_opening_files(spark, tmp_path):
    write_file(tmp_path / "us/web/page", "ours")
    write_file(tmp_path / "them/web/page").with_name("trap").symlink_to("nowhere")
    with pytest.raises(Exception, match="trap"):
        object_store.read_source_tree(spark, str(tmp_path)).collect()
    assert collect_sorted_rows(
        object_store.read_source_tree(spark, str(tmp_path), "us")
    ) == [("us", "web", "page", "ours\n")]
    assert object_store.read_source_tree(spark, str(tmp_path), "nobody").isEmpty()


def test_fetch_lines_reads_only_requested_files_under_root(spark, tmp_path):
    for key in ("store/a/wanted", "store/a/other", "outside"):
        write_file(tmp_path / key, "1", "2\u2028", line_end="\r\n")
    paths_df = make_df(
        spark, "file_path string", [("a/wanted",), ("a/lost",), ("a",), ("../outside",)]
    )
    lines_df = text_files.fetch_lines(paths_df, str(tmp_path / "store"))
    assert collect_sorted_rows(lines_df) == [("a/wanted", "1"), ("a/wanted", "2\u2028")]


def element(**overrides):
    defaults = {
        "requestType": '"GET"',
        "asset": '"a"',
        "timestamp": '"2025-03-30T01:30:00Z"',
        "statusCode": "200",
    }
    return (
        "{"
        + ", ".join(
            f'"{name}": {value}'
            for name, value in (defaults | overrides).items()
            if value
        )
        + "}"
    )

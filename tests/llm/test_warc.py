import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest

from footfall.llm import frames, queries, warc_format
from footfall.llm.warc import read_warc, write_warc
from footfall.llm.warc_format import Gap, Record, build_gzip_member, recover_records
from tests.llm import prose

# All records and corruption in these tests are synthetic.
PAGE_SCHEMA = "page_id long, url string, html string"


def member(number, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return build_gzip_member(
        fields, prose.text(50, number).encode() if block is None else block, 6
    )


def plain(number, block=None):
    return gzip.decompress(member(number, block))


def outline(*chunks):
    entries = recover_records(io.BufferedReader(io.BytesIO(b"".join(chunks))))
    return [
        entry if isinstance(entry, Gap) else int(entry.fields["warc-record-id"][10:-1])
        for entry in entries
    ]


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (member(2)[:-8] + bytes(8), "bad_gzip"),
        (b"\x00junk\x1f\x8b\x08 WARC/1.0\r\nmore junk" * 2000, "no_version_line"),
        (plain(2).replace(b"Content-Length: ", b"Content-Length: x"), "bad_header"),
        (plain(2, b"12345").replace(b"Length: 5", b"Length: 3"), "bad_length"),
        (plain(2, b"12345").replace(b"Length: 5", b"Length: 99999"), "truncated"),
        (plain(2, b"12345").replace(b"Length: 5", b"Length: 99999999999"), "too_large"),
        (plain(2, b"12345").replace(b"12345", b"54321"), "bad_digest"),
        (gzip.compress(plain(2, b"12345").replace(b"12345", b"54321")), "bad_digest"),
        (plain(2)[:50] + plain(2)[:-9], "truncated"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
@pytest.mark.parametrize("record", [member, plain])
def test_reader_recovers_from_each_corruption_type(record, damaged, problem):
    assert outline(record(1), damaged, record(3)) == [
        1,
        Gap(len(record(1)), len(damaged), problem),
        3,
    ]


@pytest.mark.parametrize("record", [member, plain])
def test_truncated_record_does_not_affect_other_records(record):
    for truncated_length in range(1, len(record(2))):
        first, gap, *rest = outline(
            record(1), record(2)[:truncated_length], record(3), record(4)
        )
        assert (first, gap[:2], rest) == (1, (len(record(1)), truncated_length), [3, 4])


def test_records_and_gaps_cover_every_byte():
    rng = random.Random(0)
    members = [member(number) for number in range(40)]
    corrupt_indices = set(rng.sample(range(40), 15)) | {0, 39}
    chunks = [
        chunk[:40] + rng.randbytes(9) + chunk[50:] if i in corrupt_indices else chunk
        for i, chunk in enumerate(members)
    ]
    entries = outline(*chunks)
    assert [entry for entry in entries if isinstance(entry, int)] == sorted(
        set(range(40)) - corrupt_indices
    )
    assert sum(entry.length for entry in entries if isinstance(entry, Gap)) == sum(
        len(chunks[i]) for i in corrupt_indices
    )


@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (plain(2, b"12345").replace(b"12345", b"54321"), "bad_digest"),
        (plain(2, b"12345").replace(b"Length: 5", b"Length: 99999"), "truncated"),
        (b"junk " * 20_000, "no_version_line"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_recovers_within_multi_record_gzip_member(damaged, problem):
    def expected_gap(uncompressed_offset):
        return Gap(len(member(0)), len(damaged), problem, uncompressed_offset)

    def read_between_valid_members(*chunks):
        return outline(member(0), gzip.compress(b"".join(chunks)), member(4))

    assert read_between_valid_members(plain(1), damaged, plain(3)) == [
        0,
        1,
        expected_gap(len(plain(1))),
        3,
        4,
    ]
    assert read_between_valid_members(damaged, plain(1), plain(3)) == [
        0,
        expected_gap(0),
        1,
        3,
        4,
    ]
    assert read_between_valid_members(plain(1), plain(3), damaged) == [
        0,
        1,
        3,
        expected_gap(len(plain(1) + plain(3))),
        4,
    ]


def test_skips_records_after_corruption_in_member_with_bad_checksum():
    corrupt_member = gzip.compress(plain(1) + b"junk" + plain(2) + plain(3) * 100)[
        :-8
    ] + bytes(8)
    assert outline(corrupt_member, member(4)) == [
        1,
        Gap(0, len(corrupt_member), "no_version_line"),
        4,
    ]


def test_reads_format_variants_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: d\r\nNote: two\r\n\tlines\r\n"
    data = (
        header
        + b"WARC-Block-Digest: sha1:"
        + digest
        + b"\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    (record,) = recover_records(io.BufferedReader(io.BytesIO(data)))
    assert isinstance(record, Record) and (record.fields["note"], record.payload) == (
        "two lines",
        b"hi",
    )
    assert outline(gzip.compress(plain(1) + plain(2)), plain(3, block=plain(4))) == [
        1,
        2,
        3,
    ]


def test_read_warc_returns_gaps_as_quarantined_rows(spark, tmp_path):
    (tmp_path / "_late").mkdir()
    (tmp_path / "_late/a b.warc.gz").write_bytes(
        member(1, b"one") + b"noise" + member(2, b"two")
    )
    (tmp_path / "empty.warc").touch()
    records_df = read_warc(spark, str(tmp_path)).select(
        "file", "offset", "record_type", "payload", "gap_bytes", "problem"
    )
    file_name = "_late/a b.warc.gz"
    member_size = len(member(1, b"one"))
    assert sorted(map(tuple, records_df.collect())) == [
        (file_name, 0, "resource", b"one", None, None),
        (file_name, member_size, "quarantined", None, 5, "no_version_line"),
        (file_name, member_size + 5, "resource", b"two", None, None),
    ]


def expected_round_trip(pages):
    for page_id, _, html in pages:
        payload = (html or "").encode()
        original_id = min(
            (
                other_id
                for other_id, _, other_html in pages
                if other_html == html and other_id is not None
            ),
            default=None,
        )
        is_revisit = len(payload) >= 100 and original_id not in (None, page_id)
        type_and_original = (
            ("revisit", original_id) if is_revisit else ("response", None)
        )
        yield page_id, len(payload), hashlib.sha256(
            payload
        ).hexdigest(), *type_and_original


def test_sample_pages_round_trip(spark, sample_dir, sample_rows):
    pages = [tuple(page.values()) for page in sample_rows("pages")]
    actual = queries.warc_round_trip(spark, sample_dir).collect()
    assert Counter(map(tuple, actual)) == Counter(expected_round_trip(pages))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_edge_case_pages_round_trip(spark, tmp_path, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)
    at_threshold = "é" * 50
    below_threshold = "x" * 99
    pages = [
        (7, "u", at_threshold),
        (3, None, at_threshold),
        (3, None, at_threshold),
        (None, "u", at_threshold),
        (9, "", at_threshold),
    ]
    pages += [
        (1, "u", below_threshold),
        (2, "u", below_threshold),
        (4, "u", None),
        (5, "u\r\nWARC-Type: fake", ""),
    ]
    pages += [
        (6, "u", f"\r\n\r\n{plain(1).decode()}"),
        (8, "u", "long page " * 1_000_000),
    ]
    pages_df = prose.with_extra_columns(
        spark.createDataFrame(pages, PAGE_SCHEMA), "payload", "digest", "original"
    )
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    actual = queries.warc_round_trip(spark, str(tmp_path)).collect()
    assert Counter(map(tuple, actual)) == Counter(expected_round_trip(pages))


def test_writes_standard_gzip_and_deduplicates_payloads(spark, tmp_path):
    html = prose.text(40, 1)
    write_warc(
        spark.createDataFrame([(1, "u", html), (2, "v", html)], PAGE_SCHEMA),
        f"{tmp_path}/out",
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in (tmp_path / "out").iterdir()
    )
    assert (content.count(b"WARC/1.1\r\n"), content.count(html.encode())) == (2, 1)


def test_empty_input_writes_empty_directory_and_rejects_overwrite(spark, tmp_path):
    empty_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert (
        write_warc(empty_df, f"{tmp_path}/out").collect()
        == read_warc(spark, f"{tmp_path}/out").collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_warc(empty_df, f"{tmp_path}/out")


def test_writer_rejects_only_records_exceeding_reader_limits(monkeypatch):
    monkeypatch.setattr(warc_format, "MAX_RECORD_BYTES", 1000)
    assert (
        warc_format._read_record(
            io.BytesIO(gzip.decompress(member(1, b"x" * 1000))), 0
        ).block
        == b"x" * 1000
    )
    with pytest.raises(ValueError, match="too large"):
        member(1, b"x" * 1001)
    with pytest.raises(ValueError, match="too large"):
        build_gzip_member({"WARC-Target-URI": "u" * (1 << 24)}, b"", 1)

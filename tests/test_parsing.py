"""Tests for both log parsers, using synthetic and deliberately malformed lines."""

import random
import re
from datetime import UTC, datetime

from footfall.operators import parsing, records
from footfall.operators.requests import distinct_requests
from tests.comparing import collect_sorted_rows
from tests.made_up import START, damaged, make_lines_df, log_line

ASSET = "cidev/shop/app.js"


def outcomes(spark, lines, asset_filter="cidev/"):
    rows = parsing.classify_lines(make_lines_df(spark, lines), asset_filter).collect()
    return {
        row.line: row.reason or (row.request_type, row.asset, row.ts, row.status_code)
        for row in rows
    }


def test_accepted_lines(spark):
    expected = {
        log_line(): ("GET", ASSET, START, 200),
        log_line().replace(" - ID ", " ID "): ("GET", ASSET, START, 200),
        log_line(ts="[4/mAR/2025:07:05:09 +0100]"): (
            "GET",
            ASSET,
            datetime(2025, 3, 4, 6, 5, 9),
            200,
        ),
        log_line(ts="[29/Feb/2024:23:59:59 -0830]"): (
            "GET",
            ASSET,
            datetime(2024, 3, 1, 8, 29, 59),
            200,
        ),
        log_line("x/cidev/a%20b.js?v=1"): ("GET", "x/cidev/a%20b.js?v=1", START, 200),
        log_line(request=f" 🙂{ASSET} HTTP/1.1"): ("", ASSET, START, 200),
        log_line(request=f"GET /{ASSET} any  ", agent='HTTP/1.1"x304'): (
            "GET",
            ASSET,
            START,
            304,
        ),
        log_line(status="-12"): ("GET", ASSET, START, -12),
        log_line(status="4045"): ("GET", ASSET, START, 404),
    }
    assert outcomes(spark, expected) == expected


def test_rejection_reasons_and_precedence(spark):
    line_prefix = log_line().split('"')[0]
    expected = {
        "": "wrong_operation",
        log_line(operation="REST.GET.OBJECT_TAGGING"): "wrong_operation",
        line_prefix: "no_request_section",
        line_prefix + '"': "no_request_section",
        line_prefix + '""': "bad_request_shape",
        log_line(ts="none", request=f"GET  /{ASSET} HTTP/1.1"): "bad_request_shape",
        log_line(
            ts="30/Mar/2025:01:30:00 +0000]", agent="[x]"
        ): "timestamp_start_missing",
        log_line(
            ts="[30/Mar/2025:01:30:00 +0000", agent="[x]"
        ): "timestamp_end_missing",
        log_line(ts="] [30/Mar/2025:01:30:00 +0000]"): "timestamp_markers_reversed",
        log_line(ts="[31/Apr/2025:01:30:00 +0000]"): "timestamp_unparseable",
        log_line(ts="[30/Mar/2025:24:00:00 +0000]"): "timestamp_unparseable",
        log_line(ts="[30/Mar/2025:01:30:00 +0060]"): "timestamp_unparseable",
        log_line(ts="[30/Mar/2025:01:30:00]"): "timestamp_unparseable",
        log_line(request="GET  HTTP/1.1"): "empty_uri",
        log_line("CIDEV/a.js", status="-"): "asset_not_in_path",
        log_line(request=f"GET {ASSET} HTTP/1.1"): "asset_not_in_path",
        "123456789200" + log_line(request=f"GET /{ASSET} HTTP/2.0"): "status_missing",
        log_line(status="40", agent='HTTP/1.1" 200'): "status_missing",
        log_line(status="٢٠٠"): "status_missing",
    }
    assert outcomes(spark, expected) == expected


def test_empty_filter_accepts_every_asset(spark):
    assert outcomes(spark, [log_line(request="GET / HTTP/1.1")], "").popitem()[1] == (
        "GET",
        "",
        START,
        200,
    )


def test_deduplicates_matching_requests_in_the_same_second(spark):
    lines = [
        log_line(),
        log_line(client="10.9.9.9"),
        log_line(ts="[30/Mar/2025:02:30:00 +0100]"),
        log_line(status=304),
    ]
    requests_df = distinct_requests(
        parsing.accepted_lines(make_lines_df(spark, lines), "cidev/")
    )
    assert collect_sorted_rows(requests_df) == [
        ("GET", ASSET, START, 200),
        ("GET", ASSET, START, 304),
    ]


def generate_malformed_lines():
    rng, lines = random.Random(1), {log_line()}
    for _ in range(3):
        lines |= {damaged(line, rng) for line in rng.choices(sorted(lines), k=3000)}
    return sorted(lines)


def reference_parse_time(text):
    if not re.fullmatch(r"\d\d?/[A-Za-z]{3}/\d{4}(:\d\d){3} [+-]\d{4}", text, re.ASCII):
        return None
    try:
        ts = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
    except ValueError:
        return None
    return ts.astimezone(UTC).replace(tzinfo=None)


def reference_parse_request(line):
    prefix, _, rest = line.partition('"')
    tokens = rest.partition('"')[0].rstrip(" ").split(" ")
    ts = (
        reference_parse_time(prefix[prefix.find("[") + 1 : prefix.find("]")])
        if "[" in prefix and "]" in prefix
        else None
    )
    status = line.partition('HTTP/1.1"')[2][1:4]
    if (
        " REST.GET.OBJECT " in line
        and len(tokens) == 3
        and ts
        and "cidev/" in tokens[1][1:]
    ):
        return (
            (tokens[0], tokens[1][1:], ts, int(status))
            if re.fullmatch(r"[\d+-]\d\d", status)
            else None
        )
    return None


def test_requests_match_reference_parser_on_malformed_lines(spark):
    lines = generate_malformed_lines()
    expected = sorted(
        (line, *reference_parse_request(line))
        for line in lines
        if reference_parse_request(line)
    )
    assert 500 < len(expected) < len(lines) - 500
    assert (
        collect_sorted_rows(
            parsing.accepted_lines(make_lines_df(spark, lines), "cidev/")
        )
        == expected
    )
    assert parsing.rejected_lines(make_lines_df(spark, lines), "cidev/").count() == len(
        lines
    ) - len(expected)


def reference_parse_record(line):
    unquoted = '([^ "]+) '
    quoted = '"([^"]*)"'
    numeric = r"(\d{1,12}|-) "
    match = re.match(
        rf"{unquoted * 2}\[(.*?)\] {unquoted * 5}{quoted} (\d\d\d) {unquoted}{numeric * 4}{quoted} {quoted}",
        line,
    )
    if not match or not reference_parse_time(match[3]):
        return None
    fields = [None if field == "-" else field for field in match.groups()[3:]]
    for index in (6, 8, 9, 10, 11):
        fields[index] = fields[index] and int(fields[index])
    return reference_parse_time(match[3]), *fields


def test_records_match_reference_parser_on_malformed_lines(spark):
    lines = [
        *generate_malformed_lines(),
        log_line(amounts=f"{'9' * 12} - - -"),
        log_line(amounts=f"{'9' * 13} - - -"),
    ]
    parsed_df = (
        records.with_record_fields(make_lines_df(spark, lines))
        .filter("ts is not null")
        .drop("line_digest")
    )
    assert collect_sorted_rows(parsed_df) == sorted(
        (line, *reference_parse_record(line))
        for line in lines
        if reference_parse_record(line)
    )


def test_deduplicates_only_identical_lines(spark):
    lines = [
        log_line(),
        log_line(),
        log_line() + " more",
        log_line(operation="X", agent="a REST.GET.OBJECT b"),
    ]
    assert (
        collect_sorted_rows(
            records.deduplicate_lines(
                records.downloads(make_lines_df(spark, lines)), "status_code"
            )
        )
        == [(200,)] * 2
    )

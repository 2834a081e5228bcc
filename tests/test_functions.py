import itertools
import re
from datetime import date, datetime
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from footfall.functions import markup, paths, text, times
from tests.made_up import START, timestamp_at, make_df


def apply(spark, function, values, data_type="string"):
    result_df = make_df(
        spark, f"value {data_type}", [(value,) for value in values]
    ).select(function(F.col("value")))
    return result_df.toArrow().column(0).to_pylist()


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            lambda value: text.remove_prefix(value, "e/"),
            {"e/e/a": "e/a", "x/e/a": "x/e/a", "E/a": "E/a", "e/": ""},
        ),
        (lambda value: text.remove_prefix(value, ""), {"a/b": "a/b", "": ""}),
        (text.ascii_lower, {"AÉİz": "aÉİz"}),
        (paths.file_name, {"a/b/c.js": "c.js", "c.js": "c.js", "a/": ""}),
        (paths.folder, {"a/b/🙂.js": "a/b/", "c.js": "", "a/": "a/"}),
        (
            paths.enclosing_folders,
            {"a//b": ["", "a/", "a//"], "/": ["", "/"], "x": [""]},
        ),
        (
            paths.file_type,
            {
                "a.JS?x.css": "js",
                "a.js\n": "(none)",
                "a.toolongext": "(none)",
                "a.b/c": "(none)",
            },
        ),
        (paths.bare_address, {"a#b?c": "a", "a?b#c": "a", "?": ""}),
        (
            markup.trimmed,
            {"\ufeff\u00a0\ta  b\u2028\r": "a  b", "\u0085a": "\u0085a", " \t": ""},
        ),
        (
            markup.html_escaped,
            {"<a b='&lt;\"'>": "&lt;a b=&#039;&amp;lt;&quot;&#039;&gt;"},
        ),
        (
            lambda value: markup.extract_asset_key(value, ["HOST", "a.b"]),
            {
                "//{{HOST}}/x/y.js?v#z": "x/y.js",
                "/x/HOST": None,
                "aXb/y": None,
                "a.b/": "",
                "a.b/HOST/y": "HOST/y",
            },
        ),
    ],
)
def test_text_functions(spark, function, cases):
    assert apply(spark, function, cases) == list(cases.values())


def test_percent_decoding_is_all_or_nothing(spark):
    def reference_decode(path):
        try:
            return (
                path
                if re.search("%(?![0-9A-Fa-f]{2})", path)
                else unquote(path, errors="strict")
            )
        except UnicodeDecodeError:
            return path

    tokens = [
        "a",
        "+",
        "%20",
        "%25",
        "%2b",
        "%",
        "%-0",
        "%C3",
        "%A9",
        "%ED%A0%80",
        "%ef%bf%bd",
        "\ufffd",
        "é",
        "%00",
    ]
    samples = ["".join(parts) for parts in itertools.product(tokens, repeat=3)]
    assert apply(spark, paths.percent_decoded, samples) == [
        reference_decode(sample) for sample in samples
    ]


def test_time_functions_ignore_session_time_zone(spark):
    def truncate_to_hour(ts):
        return times.slot_start(times.slot(ts, times.HOUR), times.HOUR)

    timestamps = [
        START,
        timestamp_at(0.25),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected_hours = [
        datetime(2025, 3, 30, 1),
        datetime(2025, 3, 30, 1),
        datetime(1969, 12, 31, 23),
    ]
    assert apply(spark, truncate_to_hour, timestamps, "timestamp_ntz") == expected_hours
    assert (
        apply(
            spark,
            lambda ts: times.to_utc_ntz(times.from_utc_ntz(ts)),
            timestamps,
            "timestamp_ntz",
        )
        == timestamps
    )
    assert apply(
        spark, times.day_of, [datetime(2025, 6, 30, 23, 30)], "timestamp_ntz"
    ) == [date(2025, 6, 30)]


def test_seconds_between_rounds_down(spark):
    def seconds_since_midnight(ts):
        return times.seconds_between(times.start_of_day(START.date()), ts)

    assert apply(
        spark,
        seconds_since_midnight,
        [timestamp_at(0.9), timestamp_at(-5400.1)],
        "timestamp_ntz",
    ) == [5400, -1]


def test_script_tag_numbering_handles_same_line_and_multiline_tags(spark):
    content = '<script src="a"><SCRIPT\n\n SRC=\'b\nc\'><script data-src="no">\n<script src="">'
    (tags,) = apply(spark, markup.script_tags, [content])
    assert [tuple(tag.values()) for tag in tags] == [
        (1, 1, "a"),
        (2, 1, "b\nc"),
        (3, 5, ""),
    ]

"""Test data builders. All log lines, addresses and files are synthetic, and any corruption is intentional."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from footfall.operators.requests import REQUEST_SCHEMA

# 01:30 on this date falls in the DST gap in Europe/London, the test session's time zone.
START = datetime(2025, 3, 30, 1, 30)

# In UTC, the first timestamp falls in year 0 and the last in year 10000.
EXTREME_TIMES = [
    "[01/Jan/0001:00:30:00 +0100]",
    "[01/Jan/0001:00:00:00 +0000]",
    "[31/Dec/9999:23:30:00 +0100]",
    "[31/Dec/9999:23:30:00 -0100]",
]

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_INT = pa.int32()
_LONG = pa.int64()
_COLUMNS = {
    "access_logs": {
        "file_path": _TEXT,
        "file_modification_time": _TIME,
        "line_number": _LONG,
        "line": _TEXT,
    },
    "request_history": {
        "request_type": _TEXT,
        "asset": _TEXT,
        "ts": _TIME,
        "status_code": _INT,
    },
    "asset_listing": {
        "asset": _TEXT,
        "size_bytes": _LONG,
        "last_modified": _TIME,
        "etag": _TEXT,
    },
    "history_files": {"file_path": _TEXT, "content": _TEXT},
    "failure_reports": {"asset": _TEXT, "failure_code": _INT, "failure_count": _INT},
    "usage_reports": {
        "report_id": _TEXT,
        "asset_counts": pa.list_(pa.struct({"asset": _TEXT, "request_count": _INT})),
    },
    "source_files": {
        "repo_owner": _TEXT,
        "repository": _TEXT,
        "filepath": _TEXT,
        "content": _TEXT,
    },
    "template_files": {
        "repo_owner": _TEXT,
        "repository": _TEXT,
        "filepath": _TEXT,
        "content": _TEXT,
    },
    "log_notifications": {"file_path": _TEXT, "event_name": _TEXT, "event_time": _TIME},
    "deployments": {
        "deployment": _TEXT,
        "asset_filter": _TEXT,
        "inventory_filter": _TEXT,
    },
}


def timestamp_at(seconds: float = 0, **offset) -> datetime:
    return START + timedelta(seconds=seconds, **offset)


def log_line(
    key="cidev/shop/app.js",
    ts=START,
    status=200,
    *,
    client="10.0.0.1",
    operation="REST.GET.OBJECT",
    request=None,
    request_id="ID",
    amounts="512 512 9 8",
    referrer="-",
    agent="Browser/1.0",
) -> str:
    time_field = ts if isinstance(ts, str) else f"[{ts:%d/%b/%Y:%H:%M:%S} +0000]"
    request = f"GET /{key} HTTP/1.1" if request is None else request
    return (
        f'owner bucket {time_field} {client} - {request_id} {operation} {key} "{request}" {status} - {amounts} '
        f'"{referrer}" "{agent}" - TLSv1.3'
    )


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def make_lines_df(spark: SparkSession, lines) -> DataFrame:
    return make_df(spark, "line string", [(line,) for line in lines])


def make_requests_df(spark: SparkSession, rows) -> DataFrame:
    return make_df(spark, REQUEST_SCHEMA, rows)


def make_assets_df(spark: SparkSession, *assets: str) -> DataFrame:
    return make_df(spark, "asset string", [(asset,) for asset in assets])


def write_file(path: Path, *lines: str, line_end: str = "\n") -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}{line_end}" for line in lines).encode())
    return path


def write_parquet(path: Path, table: str, rows) -> None:
    records = [dict(zip(_COLUMNS[table], row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(_COLUMNS[table])), path)


def write_tables(data_dir: Path, **rows_by_table) -> str:
    """Write every input table to ``data_dir`` and return its path. Tables with no rows given are written empty."""
    for table in _COLUMNS:
        write_parquet(
            data_dir / f"{table}.parquet", table, rows_by_table.get(table, [])
        )
    return str(data_dir)


def damaged(line: str, rng: random.Random) -> str:
    """Corrupt a line near a delimiter by truncating it, deleting a character or inserting a parser-sensitive token."""
    delimiter_positions = [
        index for index, character in enumerate(line) if character in '"[] /'
    ] or [0]
    pos = max(0, rng.choice(delimiter_positions) + rng.choice([-1, 0, 0, 1]))
    token = rng.choice(
        [
            '"',
            "[",
            "]",
            " ",
            "  ",
            "-",
            "+",
            "7",
            "\t",
            "\u0085",
            "\u2028",
            "🙂",
            'HTTP/1.1"',
        ]
    )
    return rng.choice(
        [
            line[:pos],
            line[:pos] + line[pos + 1 :],
            *[line[:pos] + token + line[pos:]] * 2,
        ]
    )


_ASSETS = [
    *(
        f"{site}/js/{name}.js"
        for site in ("shop", "blog", "Shop")
        for name in ("app", "App", "api", "menu")
    ),
    *(
        "shop/lib-1.2.3.js",
        "shop/lib-1.10.0.js",
        "shop/lib-0a1b2c3d.js",
        "shop/lib-1.2.3.min.js",
        "shop/lib-1.2.js",
    ),
    *(
        "blog/a-b-00000000.css",
        "blog/a-b-ffffffff.css",
        "blog/a-b-FFFFFFFF.css",
        "blog/a-b-11111111.css\n",
    ),
    *(
        "",
        "/",
        "shop/",
        "shop//x",
        "shop",
        "cidev/",
        "cidev/shop/js/app.js",
        " shop/js/app.js ",
        "x/cidev/y.JSON",
    ),
    *(
        "shop/a b+c.pdf",
        "shop/100%.png",
        'shop/"q"\\.js',
        "shop/é.js",
        "shop/É.js",
        "shop/🙂.js",
        "shop/～.js",
    ),
    *("shop/\ufffd.js", "shop/{x}", "shop/a.toolongext"),
]
_STATUSES = [200] * 6 + [304, 304, 100, 399, 400, 403, 404, 404, 404, 500, 503, 999]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with many nulls, duplicates, ties, boundary values and unusual strings."""
    rng = random.Random(seed)
    logs = _generate_edge_case_logs(rng)
    paths = [*sorted({row[0] for row in logs}), "logs/lost", None]
    events = [
        "ObjectCreated:Put",
        "ObjectCreated:Copy",
        "ObjectCreated:",
        "ObjectRemoved:Delete",
        "objectcreated:Put",
    ]
    listing = [
        (
            asset,
            rng.choice([None, 0, 5, 5, 2**40]),
            rng.choice(_upload_times()),
            rng.choice([None, "a", "b"]),
        )
        for asset in rng.sample(_ASSETS, len(_ASSETS) - 5)
        + [f"old/{index}.js" for index in range(6)]
    ]
    counts = [None, 0, 1, 1, 2**31 - 1]
    return {
        "access_logs": logs,
        "request_history": _generate_edge_case_history(rng),
        "asset_listing": listing + listing[::5],
        "history_files": _generate_edge_case_history_files(rng),
        "failure_reports": [
            (
                rng.choice([None, _random_request_path(rng)]),
                rng.choice([200, 404]),
                rng.choice(counts[1:]),
            )
            for _ in range(60)
        ],
        "usage_reports": [(None, None), ("a", []), ("a", [None])]
        + [
            (
                "b",
                [(rng.choice([None, *_ASSETS]), rng.choice(counts)) for _ in range(9)],
            )
            for _ in range(9)
        ],
        "source_files": _generate_edge_case_sources(rng),
        "log_notifications": [
            (rng.choice(paths), rng.choice(events), _random_timestamp(rng))
            for _ in range(90)
        ],
        "deployments": [
            ("dev", "cidev/", ""),
            ("Dev", "cidev", "/"),
            ("", "", ".js"),
            ("a/b=c %41", "live/", "shop"),
            ("007", "shop/", ""),
            ("idle", "none/", ""),
            ("bare", "cidev/", "none/"),
        ],
    }


def _upload_times() -> list[datetime | None]:
    return [
        None,
        datetime(2024, 6, 1),
        datetime(2024, 6, 1),
        datetime(2025, 1, 1),
        START,
        timestamp_at(days=40),
    ]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a random timestamp, biased toward midnight and toward offsets at or next to the queries' thresholds."""
    anchor = rng.choice(
        [START, datetime(2025, 3, 31, 23, 58), datetime(2025, 4, 2, 23, 59, 30)]
    )
    offsets = rng.choices([0, 0, 1, 59, 60, 119, 120, 300, 301, 1800, 1801, 3600], k=2)
    return anchor + timedelta(seconds=sum(offsets))


def _random_request_path(rng: random.Random) -> str:
    asset = rng.choice(
        [*_ASSETS, *_ASSETS[:4] * 9, "shop/js/ap.js", "shop/js/mneu.js", "blog/menu.js"]
    )
    url_path = rng.choice([quote(asset, safe="/+")] * 4 + [asset.replace("\n", "")])
    suffix = rng.choice([""] * 16 + ["?v=1", "?a/b.css", "%", "%FF", "%-1"])
    return (
        rng.choice(["cidev/"] * 9 + ["", "live/", "CIDEV/", "m/cidev/"])
        + url_path
        + suffix
    )


def _generate_edge_case_logs(rng: random.Random) -> list[tuple]:
    def random_line() -> str:
        key = _random_request_path(rng)
        ts = _random_timestamp(rng)
        asset_url = f"https://static.example.test/{_random_request_path(rng)}"
        line = log_line(
            rng.choice([key.split("?")[0]] * 20 + ["-"]),
            rng.choice(
                [ts] * 9
                + [f"[{ts + timedelta(minutes=330):%d/%b/%Y:%H:%M:%S} +0530]".upper()]
            ),
            rng.choice(_STATUSES),
            client=rng.choice(["10.0.0.1"] * 4 + ["10.0.0.2", "10.0.0.3", "-"]),
            operation=rng.choice(
                ["REST.GET.OBJECT"] * 16
                + ["REST.PUT.OBJECT", "REST.DELETE.OBJECT", "REST.HEAD"]
            ),
            request=f"{rng.choice(['GET'] * 9 + ['get', ''])} /{key} HTTP/{rng.choice(['1.1'] * 19 + ['2'])}",
            request_id=rng.choice("AB"),
            amounts=" ".join(rng.choices(["-", "0", "7", "012", "9" * 12], k=4)),
            referrer=rng.choice(
                [
                    "-",
                    "",
                    asset_url,
                    *(f"https://p.test/{page}" for page in ("a", "a?x", "b#y", "c")),
                ]
            ),
            agent=rng.choice(["-", "Browser [x]", "SomeBOT", "a REST.GET.OBJECT b"]),
        )
        return damaged(line, rng) if rng.random() < 0.15 else line

    files = [
        [random_line() for _ in range(rng.choice([1, 40, 160]))] + [""]
        for _ in range(30)
    ]
    files += [files[0], files[1], files[1], files[2][::-1], files[3] * 2]
    rows = []
    for file_index, lines in enumerate(files):
        modified_at = _random_timestamp(rng) + timedelta(
            days=rng.choice([0, 1, 70]), seconds=0.5
        )
        step = file_index % 3 + 1
        rows += [
            (f"logs/{file_index:02d}", modified_at, index * step + 1, line)
            for index, line in enumerate(lines)
        ]
    return rows


def _generate_edge_case_history(rng: random.Random) -> list[tuple]:
    def random_row() -> tuple:
        days_back = rng.choice([0, 0, *range(20, 45), 88, 89, 90, 91, 92, 150, 800])
        micros = rng.choice([0] * 6 + [1, 999, 250_000, 999_999])
        ts = (
            _random_timestamp(rng)
            - timedelta(days=days_back)
            + timedelta(microseconds=micros)
        )
        row = (
            rng.choice(["GET"] * 6 + ["HEAD", ""]),
            _random_request_path(rng),
            ts,
            rng.choice([*_STATUSES, -1]),
        )
        return tuple(None if rng.random() < 0.02 else value for value in row)

    rows = [random_row() for _ in range(2500)]
    burst_rows = [
        ("GET", "cidev/shop/js/app.js", timestamp_at(second, days=-30), 200)
        for second in range(400)
    ]
    return rows + rows[::9] + burst_rows


def _generate_edge_case_history_files(rng: random.Random) -> list[tuple]:
    def random_element():
        element = {
            "requestType": rng.choice(["GET"] * 6 + ["", 1]),
            "asset": rng.choice([*_ASSETS, None, 7, ["a"]]),
            "timestamp": f"{_random_timestamp(rng):%Y-%m-%dT%H:%M:%S}{rng.choice(['Z', '.5Z', '.000Z', '.1234567Z', ''])}",
            "statusCode": rng.choice(
                [200, 200, -1, "404", "007", "-1", "n/a", 2.5, 2**31, True, None]
            ),
        }
        return rng.choice(
            [element] * 9
            + [None, 3, json.dumps(element), [element], {**element, "Asset": "x"}]
        )

    contents = [
        json.dumps(
            [random_element() for _ in range(40)],
            indent=indent,
            ensure_ascii=ensure_ascii,
        )
        for indent in (None, 2)
        for ensure_ascii in (True, False)
    ]
    contents += [contents[0], contents[1][:-1], None, "", "[]", "{}", "<html>"]
    return [(f"runs/{index}.json", content) for index, content in enumerate(contents)]


def _generate_edge_case_sources(rng: random.Random) -> list[tuple]:
    def random_snippet(repo_index: int) -> str:
        host = rng.choice(
            [
                "//{{ CDN_URL }}",
                "${CDN_HOST}",
                "<%= cdnUrlJs %>",
                "{{ CDN_URL_JS }}",
                "//x.test",
                "",
            ]
        )
        path = rng.choice(
            [
                *_ASSETS[:6],
                "old/1.js",
                *[f"lib/{repo_index // 2 + rng.randrange(2)}.js"] * 2,
            ]
        )
        url = f"{host}{rng.choice(['/'] * 9 + [''])}{path}{rng.choice([''] * 6 + ['?v=1', '#top', 'on'])}"
        return rng.choice(
            [
                *[f'<script src="{url}"></script>'] * 3,
                f"<SCRIPT\u00a0defer SRC='{url}'>",
                f'<script\n\tasync\r\n src="{url}">',
                f'<!-- <script data-src="{url}"> & -->',
                f"<script src={url}>",
                '<script src="{{ CDN_URL }}">',
                *[
                    f'{{% {rng.choice(["include", "extends"])} "t/{rng.randrange(7)}.html" %}}'
                ]
                * 3,
                '{%include "t/0.html" %}',
            ]
        )

    rows = []
    for repo_index in range(24):
        for file_index in range(6):
            separators = rng.choices(
                ["", "\n", "\r\n", "\n\n\ufeff\u2003 ", "\t\u0085\n"],
                k=rng.randrange(7),
            )
            content = "".join(
                random_snippet(repo_index) + separator for separator in separators
            )
            owner = rng.choice(["home-org"] * 9 + ["other-org"])
            rows.append(
                (
                    owner,
                    f"repo{repo_index}",
                    f"t/{file_index}.html",
                    rng.choice([content] * 19 + [None]),
                )
            )
    return rows + rows[::7]

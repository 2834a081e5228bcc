import base64
import bz2
import gzip
import hashlib
import json
import lzma
import random
import re
import textwrap
import zlib
from collections import Counter
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from pyspark.sql import functions as F

from footfall.llm import decompression, encoded_layers, queries
from footfall.llm.secret_scan import find_secrets, scan_secrets
from tests.llm import prose

# Fake credentials, for testing only.
PASSWORD = "password = made-up.1"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2

REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def encode_base64(content):
    return base64.b64encode(
        content if isinstance(content, bytes) else content.encode()
    ).decode()


ENCODED_SECRETS = {
    quote(PASSWORD): ["url"],
    quote_plus(PASSWORD): ["url"],
    quote(quote(quote(PASSWORD))): ["url"] * 3,
    "".join(f"\\u{ord(letter):04x}" for letter in PASSWORD): ["unicode"],
    PASSWORD.replace("1", "\\x31")
    .replace("p", "&#112;")
    .replace("=", "&equals;"): ["unicode"],
    PASSWORD.replace("pa", "ｐ\u200ba"): ["unicode"],
    encode_base64(PASSWORD): ["base64"],
    "a/b" + encode_base64(PASSWORD): ["base64"],
    encode_base64(PASSWORD.encode("utf-16-le")): ["base64", "unicode"],
    base64.encodebytes(f"{'. ' * 25}{PASSWORD} and so on".encode())
    .decode()
    .strip(): ["base64"],
    PASSWORD.encode().hex().upper(): ["hex"],
    encode_base64(zlib.compress(PASSWORD.encode())): ["base64", "zlib"],
    encode_base64(bz2.compress(PASSWORD.encode())): ["base64", "bzip2"],
    encode_base64(lzma.compress(f"{PASSWORD} ".encode() * 9)): ["base64", "xz"],
    encode_base64(zstandard.compress(f"password, made-up. {PASSWORD} ".encode() * 9)): [
        "base64",
        "zstd",
    ],
    encode_base64(gzip.compress(encode_base64(quote(PASSWORD)).encode(), mtime=0)): [
        "base64",
        "gzip",
        "base64",
        "url",
    ],
}


def test_decodes_each_encoding_and_reports_source_offsets(spark):
    prefix = "caf%C3%A9 &amp; 😀 "
    scanned_df = scan_secrets(
        prose.documents(
            spark, enumerate(f"{prefix}{encoded} after" for encoded in ENCODED_SECRETS)
        )
    )
    assert [row.secrets for row in scanned_df.orderBy("doc_id").collect()] == [
        [("assign", len(prefix), len(prefix) + len(encoded), layers)]
        for encoded, layers in ENCODED_SECRETS.items()
    ]


@pytest.mark.parametrize(
    ("name", "compress"),
    [
        ("gzip", gzip.compress),
        ("bzip2", bz2.compress),
        ("xz", lzma.compress),
        ("zstd", zstandard.compress),
    ],
)
def test_scans_all_members_of_compressed_stream(name, compress):
    encoded = encode_base64(
        compress(b"nothing to see " * 9)
        + compress(f"password, made-up. {PASSWORD} ".encode() * 9)
    )
    assert find_secrets(encoded, 1 << 20) == [
        ("assign", 0, len(encoded), ["base64", name])
    ]


def test_decodes_escaped_surrogate_pair_as_one_character():
    quoted = json.dumps(PASSWORD.replace("p", "\N{MATHEMATICAL BOLD SMALL P}"))
    assert find_secrets(quoted, 1 << 20) == [
        ("assign", 1, len(quoted) - 1, ["unicode", "unicode"])
    ]
    assert find_secrets(rf"\udc29\ud835 {PASSWORD}", 1 << 20) == [
        ("assign", 13, 13 + len(PASSWORD), [])
    ]


def test_decompresses_raw_deflate():
    encoded = encode_base64(zlib.compress(f"{PASSWORD} ".encode() * 3, wbits=-15))
    assert find_secrets(encoded, 1 << 20) == [
        ("assign", 0, len(encoded), ["base64", "deflate"])
    ]


def test_finds_secret_despite_bad_checksum():
    encoded = encode_base64(gzip.compress(f"{PASSWORD} ".encode() * 3)[:-8] + bytes(8))
    assert find_secrets(encoded, 1 << 20) == [
        ("assign", 0, len(encoded), ["base64", "gzip"])
    ]


def test_decodes_deeply_nested_layers():
    encoded = ACCESS_KEY
    for _ in range(15):
        encoded = encode_base64(encoded)
    assert find_secrets(encoded, 1 << 20) == [
        ("access", 0, len(encoded), ["base64"] * 15)
    ]


def test_terminates_on_stream_that_decompresses_to_itself(monkeypatch):
    monkeypatch.setitem(
        decompression._CODECS, "loop", ((b"loop",), lambda data: iter([data]))
    )
    layers = [
        layer.origin(0, 1)[2]
        for layer, _ in encoded_layers.iter_decoded_layers(
            encode_base64("loop and loop"), 1 << 30
        )
    ]
    assert (
        ["base64"] in layers
        and max(map(len, layers)) <= 2
        and ["base64", "loop"] not in layers
    )


def test_reports_decompression_bomb_and_finds_adjacent_secret():
    bomb = encode_base64(gzip.compress(b" " * 20_000_000, mtime=0))
    adjacent_secret = encode_base64(encode_base64(encode_base64(PASSWORD)))
    assert find_secrets(f"{bomb} {adjacent_secret}", 1 << 20) == [
        ("unscanned", 0, len(bomb), ["base64", "gzip"]),
        ("assign", len(bomb) + 1, len(bomb) + 1 + len(adjacent_secret), ["base64"] * 3),
    ]


def test_finds_secret_after_large_compressed_padding(spark):
    encoded = encode_base64(
        gzip.compress(b" " * 40_000_000 + PASSWORD.encode(), mtime=0)
    )
    (row,) = scan_secrets(prose.documents(spark, [(1, encoded)])).collect()
    assert row.secrets == [("assign", 0, len(encoded), ["base64", "gzip"])]


@pytest.mark.parametrize(
    "compress", [gzip.compress, bz2.compress, lzma.compress, zstandard.compress]
)
def test_finds_secrets_and_payloads_across_chunk_boundaries(monkeypatch, compress):
    monkeypatch.setattr(encoded_layers, "_CHUNK_BYTES", 500)
    monkeypatch.setattr(encoded_layers, "_OVERLAP_BYTES", 50)
    compressed = gzip.compress(f"{prose.text(300, 0)} {PASSWORD}".encode())
    for length in range(40, 160, 7):
        padding = prose.text(length, length)
        for content in (
            f"{padding} {PASSWORD} {padding}".encode(),
            f"{padding} {encode_base64(compressed)} .".encode(),
            compressed,
        ):
            assert [
                finding[0]
                for finding in find_secrets(encode_base64(compress(content)), 1 << 20)
            ] == ["assign"]


@pytest.mark.parametrize("width", [20, 33, 60, 64, 72, 76, 100])
@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\n  "])
def test_decodes_line_wrapped_base64_at_any_width(width, line_end):
    for prefix_length in range(0, 160, 3):
        encoded = line_end.join(
            textwrap.wrap(encode_base64(f"{'.' * prefix_length} {PASSWORD} ."), width)
        )
        assert find_secrets(encoded, 1 << 20) == [
            ("assign", 0, len(encoded), ["base64"])
        ]


def test_large_binary_payloads_stay_within_budget():
    for payload in (random.Random(0).randbytes(500_000), bytes(3_000_000)):
        assert find_secrets(encode_base64(payload), 64 * len(payload)) == []


def assert_secrets_match_reference(actual_rows, texts):
    assert len(actual_rows) == len(texts)
    for row in actual_rows:
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
            for match in re.finditer(pattern, texts[row.doc_id] or "")
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )


def test_sample_matches_reference_regexes(spark, sample_dir, sample_texts):
    actual = queries.secret_spans(spark, sample_dir).collect()
    assert any(row.spans for row in actual)
    assert_secrets_match_reference(actual, sample_texts)


def test_pattern_edge_cases_match_reference_regexes(spark, tmp_path):
    texts = [
        None,
        "",
        "token=12345",
        "TOKEN':  '123456",
        "token=token=1",
        "toKen\t=123456",
        "to\u212aen=123456",
    ]
    texts += [
        ACCESS_KEY,
        ACCESS_KEY[:-1],
        "a" * 23,
        f"apikey:{'a' * 24}",
        f"{'word ' * 500_000}{PASSWORD}",
    ]
    prose.documents(spark, enumerate(texts), "spans", "secrets").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_secrets_match_reference(
        queries.secret_spans(spark, str(tmp_path)).collect(), texts
    )


def test_redaction_handles_edge_case_rows(spark):
    two_secrets = f"😀 token={'a' * 30}x, é {encode_base64(PASSWORD)}!"
    rows = [
        (1, None),
        (2, "clean"),
        (None, ACCESS_KEY),
        (3, two_secrets),
        (3, two_secrets),
        (4, f"\ufeff {ACCESS_KEY}\ufeff."),
    ]
    redacted_df = scan_secrets(prose.documents(spark, rows, "redacted"), "#").select(
        "doc_id", F.coalesce("redacted", "text")
    )
    expected = {
        (1, None): 1,
        (2, "clean"): 1,
        (None, "#"): 1,
        (3, "😀 #, é #!"): 2,
        (4, "\ufeff #\ufeff."): 1,
    }
    assert Counter(map(tuple, redacted_df.collect())) == expected
    assert scan_secrets(prose.documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "text",
    [
        "100%zz \\ud800 \\U99999999 &#0; &nope;",
        encode_base64(b"\x1f\x8b" + b"no gzip" * 3),
    ],
)
def test_malformed_encodings_produce_no_findings(text):
    assert find_secrets(text, 1 << 20) == []

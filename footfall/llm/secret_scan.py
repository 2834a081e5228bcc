"""Detect and redact credentials, including those nested in any number of encoding layers."""

import re
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from footfall.llm.encoded_layers import MAY_HAVE_LAYERS, iter_decoded_layers
from footfall.llm.frames import with_computed_columns

UNSCANNED = "unscanned"

# Secret kind -> (regex, minimum length of its last capture group, or of the whole match if it has no groups).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 20),
    "hex": (r"[0-9a-f]{24,}", 24),
}
_COMPILED_RULES = [
    (kind, re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items()
]
_KIND_ORDER = {kind: index for index, kind in enumerate([*_SECRET_PATTERNS, UNSCANNED])}
_PREFILTER_PATTERN = "|".join(
    [*(pattern for pattern, _ in _SECRET_PATTERNS.values()), MAY_HAVE_LAYERS]
)
_FINDING_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "layers": pa.list_(pa.string()),
    }
)
_RESULT_SCHEMA = "secrets array<struct<kind string, start long, end long, layers array<string>>>, redacted string"


def scan_secrets(
    documents: DataFrame,
    placeholder: str = "[SECRET]",
    base_budget_bytes: int = 256 << 20,
    max_expansion: int = 4096,
) -> DataFrame:
    """Scan ``text`` for secrets and add or replace the ``secrets`` and ``redacted`` columns.

    ``secrets`` lists the ``kind``, ``start``, ``end`` and ``layers`` of each finding. ``redacted`` is the text with
    each group of overlapping findings replaced by one ``placeholder``, or null if there are no findings.

    The kinds are ``assign`` (a password, token or key assignment), ``access`` (a cloud access key) and ``hex``. Spans
    are end-exclusive code point offsets, sorted by start and then by kind in that order. They refer to the original
    text: exact for escape sequences, and covering the whole encoded run for base64 or hex. ``layers`` lists the
    encodings around a secret, outermost first, and is empty for a plaintext secret.

    Compressed layers are scanned in overlapping chunks. The total size of a document's layers is limited to
    ``base_budget_bytes`` plus ``max_expansion`` times its length; the default is about four times gzip's maximum
    compression ratio. Content over the limit, such as a nested decompression bomb, is reported with the kind
    ``unscanned`` rather than silently skipped. So is a compressed layer containing a nested payload of over 64 MB.

    Rows are scanned independently, including duplicates, and no other column is read. Null or empty text has no
    secrets, long text is scanned in full, and empty input returns no rows.
    """

    def scan_batch(texts: pa.Array) -> pa.StructArray:
        findings = [[]] * len(texts)
        redacted = [None] * len(texts)
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, _PREFILTER_PATTERN)
        ).to_pylist():
            text = texts[row].as_py()
            if secrets := find_secrets(
                text, base_budget_bytes + max_expansion * len(text)
            ):
                findings[row], redacted[row] = secrets, _redact_secrets(
                    text, secrets, placeholder
                )
        fields = [
            pa.array(findings, pa.list_(_FINDING_TYPE)),
            pa.array(redacted, pa.string()),
        ]
        return pa.StructArray.from_arrays(fields, ["secrets", "redacted"])

    return with_computed_columns(documents, scan_batch, _RESULT_SCHEMA)


def find_secrets(text: str, budget: int) -> list[tuple[str, int, int, list[str]]]:
    """Return (kind, start, end, layers) for each secret, keeping only the outermost finding per kind and span."""
    findings = {}
    for layer, is_decoded in iter_decoded_layers(text, budget):
        for kind, start, end in (
            _iter_rule_matches(layer.text)
            if is_decoded
            else [(UNSCANNED, 0, len(layer.text))]
        ):
            start, end, encodings = layer.origin(start, end)
            encodings = encodings or ([layer.encoding] if layer.outer else [])
            findings[kind, start, end] = min(
                findings.get((kind, start, end), encodings), encodings, key=len
            )
    sorted_spans = sorted(
        findings, key=lambda span: (span[1], _KIND_ORDER[span[0]], span[2])
    )
    return [(*span, findings[span]) for span in sorted_spans]


def _iter_rule_matches(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern, min_length in _COMPILED_RULES:
        for match in pattern.finditer(text):
            if len(match[pattern.groups]) >= min_length:
                yield kind, *match.span()


def _redact_secrets(text: str, secrets: list[tuple], placeholder: str) -> str:
    segments, cursor = [], 0
    for _, start, end, _ in secrets:
        if start >= cursor:
            segments.append(text[cursor:start])
        cursor = max(cursor, end)
    return placeholder.join([*segments, text[cursor:]])

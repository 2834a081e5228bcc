"""Decode nested layers of escape sequences, base64, hex and compression in a text."""

import base64
import html
import json
import re
import string
import unicodedata
from array import array
from bisect import bisect_right
from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b
from itertools import islice
from urllib.parse import unquote_plus

from footfall.llm.decompression import (
    iter_decompression_candidates,
    has_compression_magic,
)

# Invisible characters, and compatibility forms of ASCII: Unicode spaces, full-width and mathematical letters.
_INVISIBLE = "\\x00\xad\u200b-\u200f\u2060\ufeff"
_LOOKALIKE = "\xa0\u2000-\u200a\u3000\uff01-\uff5e\U0001d400-\U0001d7ff"

_URL_ESCAPE = re.compile(
    r"%[c-f][0-9a-f](?:%[89ab][0-9a-f]){1,3}|%[0-7][0-9a-f]|\+(?:(?=%3[ad])|(?<=%3[ad].))",
    re.I,
)
_UNICODE_ESCAPE = re.compile(
    r"\\(?P<surrogate_pair>u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2})"
    r"|\\(?:u([0-9a-fA-F]{4})|U([0-9a-fA-F]{8})|x([0-9a-fA-F]{2})|u\{([0-9a-fA-F]{1,6})\}|[\\/\"'nrt])"
    r"|&(?:#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z]{2,8});"
    f"|[{_INVISIBLE}]+|[{_LOOKALIKE}]"
)
_BASE64_LINE = re.compile(r"[A-Za-z0-9+/_-]*={0,2}")
_NEXT_BASE64_LINE = re.compile(rf"(?<!=)\r?\n[ \t]*({_BASE64_LINE.pattern})")
# 16 base64 characters decode to 12 bytes, the minimum secret length.
_BASE64_START = re.compile(r"[A-Za-z0-9+/_-]{16}")
_HEX_RUN = re.compile(r"[0-9a-fA-F]{24,}")
_BASE64_BYTES = f"{string.ascii_letters}{string.digits}+/_-=\r\n".encode()
_USUAL_WIDTH = 60

# Decompressed content is scanned in overlapping chunks. A chunk may grow to avoid splitting an encoded payload.
_CHUNK_BYTES = 8 << 20
_OVERLAP_BYTES = 1 << 20
_LONGEST_CHUNK_BYTES = 64 << 20

# Cheap prefilter, in RE2 syntax, that matches every text containing an encoded layer.
MAY_HAVE_LAYERS = (
    rf"%[0-9a-fA-F]{{2}}|\\|&#?\w+;|[A-Za-z0-9+/_-]{{16}}|[{_INVISIBLE}{_LOOKALIKE}]"
)


class _OffsetMap:
    """Ordered mapping from the rewritten spans of a layer to their source spans in the outer layer."""

    def __init__(self, *initial_offsets: int):
        self.starts, self.ends, self.outer_starts, self.outer_ends = (
            array("q", initial_offsets[i : i + 1]) for i in range(4)
        )

    def add(self, length: int, outer_start: int, outer_end: int) -> None:
        start = outer_start - (self.outer_ends[-1] - self.ends[-1] if self.ends else 0)
        self.starts.append(start)
        self.ends.append(start + length)
        self.outer_starts.append(outer_start)
        self.outer_ends.append(outer_end)

    def touch(self, start: int, end: int) -> bool:
        return (num_started := bisect_right(self.starts, end - 1)) > 0 and self.ends[
            num_started - 1
        ] > start

    def outer_span(self, start: int, end: int) -> tuple[int, int]:
        return self._of_character(start)[0], self._of_character(end - 1)[1]

    def _of_character(self, place: int) -> tuple[int, int]:
        if (span_idx := bisect_right(self.starts, place) - 1) >= 0:
            if place < self.ends[span_idx]:
                return self.outer_starts[span_idx], self.outer_ends[span_idx]
            place += self.outer_ends[span_idx] - self.ends[span_idx]
        return place, place + 1


@dataclass(frozen=True)
class Layer:
    """The original text, or the result of decoding ``outer`` once. Invalid UTF-8 bytes are stored as surrogates."""

    text: str
    encoding: str | None = None
    outer: "Layer | None" = None
    rewrites: _OffsetMap | None = None
    ends_within_payload: bool = False

    def origin(self, start: int, end: int) -> tuple[int, int, list[str]]:
        """Map ``start:end`` of this layer to its span in the original text and its encodings, outermost first."""
        layer, encodings = self, []
        while layer.outer:
            if layer.rewrites.touch(start, end):
                encodings.append(layer.encoding)
            (start, end), layer = layer.rewrites.outer_span(start, end), layer.outer
        return start, end, encodings[::-1]


def iter_decoded_layers(text: str, budget_bytes: int) -> Iterator[tuple[Layer, bool]]:
    """Yield every layer of ``text``, starting with the text itself, until decoding produces nothing new.

    Layers are deduplicated by source span and content, which breaks cycles. Compressed layers are decompressed one
    chunk at a time, only when no other layer is queued, so memory use does not grow with the decompressed size.

    A layer is paired with False if its scan may be incomplete: either the total decoded size would exceed
    ``budget_bytes``, as with a decompression bomb, or it is a chunk that was cut off inside a nested payload.
    """
    queue = deque([Layer(text)])
    pending_streams = deque()
    active_streams = []
    seen = set()
    while queue or pending_streams or active_streams:
        if queue:
            layer, chunks = queue.popleft(), None
            yield layer, True
            if layer.ends_within_payload:
                yield layer, False
            inner_layers = _decode_layer(layer)
            if layer.outer:
                pending_streams += [
                    _iter_decompressed_chunks(layer, *stream)
                    for stream in iter_decompression_candidates(_to_bytes(layer.text))
                ]
        else:
            inner_layers = islice(
                chunks := (
                    pending_streams.popleft()
                    if pending_streams
                    else active_streams.pop()
                ),
                1,
            )
        for inner in inner_layers:
            if not (content := _to_bytes(inner.text)):
                continue
            if len(content) > budget_bytes:
                yield inner, False
                continue
            budget_bytes -= len(content)
            if chunks:
                active_streams.append(chunks)
            dedup_key = (
                inner.origin(0, len(inner.text))[:2],
                blake2b(content, digest_size=16).digest(),
            )
            if dedup_key not in seen:
                seen.add(dedup_key)
                queue.append(inner)


def _decode_layer(layer: Layer) -> Iterator[Layer]:
    # Decode one escape type per layer to keep a linear chain; trying both would branch at every layer.
    unescaped = _unescape_layer(
        layer, "url", _URL_ESCAPE, lambda found: unquote_plus(found[0])
    )
    if unescaped := unescaped or _unescape_layer(
        layer, "unicode", _UNICODE_ESCAPE, _decode_unicode_match
    ):
        yield unescaped
    for encoding, start, end, content in _find_encoded_payloads(layer.text):
        text = content.decode(errors="surrogateescape")
        yield Layer(text, encoding, layer, _OffsetMap(0, len(text), start, end))


def _iter_decompressed_chunks(
    layer: Layer, compression: str, blocks: Iterator[bytes]
) -> Iterator[Layer]:
    def flush_chunk(end: int, ends_within_payload: bool = False) -> Layer:
        text = buffer[:end].decode(errors="surrogateescape")
        del buffer[: max(end - _OVERLAP_BYTES, 0)]
        return Layer(
            text,
            compression,
            layer,
            _OffsetMap(0, len(text), 0, len(layer.text)),
            ends_within_payload,
        )

    buffer, flush_threshold = bytearray(), _CHUNK_BYTES
    for block in blocks:
        if len(buffer) >= flush_threshold:
            payload_start = (
                0
                if has_compression_magic(buffer)
                else len(buffer.rstrip(_BASE64_BYTES))
            )
            if payload_start > _OVERLAP_BYTES:
                yield flush_chunk(payload_start)
            elif len(buffer) >= _LONGEST_CHUNK_BYTES:
                yield flush_chunk(len(buffer), ends_within_payload=True)
            flush_threshold = len(buffer) + _CHUNK_BYTES
        buffer += block
    if buffer:
        yield flush_chunk(len(buffer))


def _unescape_layer(
    layer: Layer,
    encoding: str,
    pattern: re.Pattern,
    decode_match: Callable[[re.Match], str],
) -> Layer | None:
    """Unescape the entire layer, since a secret may be only partly escaped. Return None if it has no escapes."""
    offset_map = _OffsetMap()

    def replace_escape(found: re.Match) -> str:
        if (value := decode_match(found)) != found[0]:
            offset_map.add(len(value), *found.span())
        return value

    text = pattern.sub(replace_escape, layer.text)
    return Layer(text, encoding, layer, offset_map) if offset_map.starts else None


def _decode_unicode_match(found: re.Match) -> str:
    escape = found[0]
    if found["surrogate_pair"]:
        return json.loads(f'"{escape}"')
    if found.lastindex:
        code_point = int(found[found.lastindex], 16)
        return (
            chr(code_point)
            if code_point < 0xD800 or 0xDFFF < code_point <= 0x10FFFF
            else "\N{REPLACEMENT CHARACTER}"
        )
    if escape[0] == "\\":
        return {"n": "\n", "r": "\r", "t": "\t"}.get(escape[1], escape[1])
    if escape[0] == "&":
        return html.unescape(escape)
    return (
        ""
        if unicodedata.category(escape[0]) in ("Cc", "Cf")
        else unicodedata.normalize("NFKC", escape)
    )


def _find_encoded_payloads(text: str) -> Iterator[tuple[str, int, int, bytes]]:
    """Yield the encoding, start, end and decoded bytes of each base64 or hex span."""
    end = 0
    while match := _BASE64_START.search(text, end):
        start = match.start()
        end = _find_base64_end(text, match.start())
        digits = "".join(text[start:end].rstrip("=").split())
        # Letters or a path may directly precede the payload, so try every alignment.
        for aligned in (
            digits[offset:] for offset in range(4) if len(digits) - offset >= 16
        ):
            decodable = aligned[:-1] if len(aligned) % 4 == 1 else aligned
            yield "base64", start, end, base64.urlsafe_b64decode(f"{decodable}==")
        for hex_match in _HEX_RUN.finditer(text, start, end):
            for aligned in (hex_match[0], hex_match[0][1:]):
                yield "hex", *hex_match.span(), bytes.fromhex(
                    aligned[: len(aligned) // 2 * 2]
                )


def _find_base64_end(text: str, start: int) -> int:
    """Return the end of a base64 run wrapped at any width, which may or may not count the first line's prefix."""
    end = _BASE64_LINE.match(text, start).end()
    widths = {end - start}
    num_digits = end - start
    is_wrapped = False
    if _NEXT_BASE64_LINE.match(text, end):
        widths.add(end - text.rfind("\n", 0, start) - 1)
    while (line := _NEXT_BASE64_LINE.match(text, end)) and len(line[1]) in widths:
        end = line.end()
        widths = {len(line[1])}
        num_digits = num_digits + len(line[1])
        is_wrapped = True
    # Text after a single short line may be an ordinary word, unless it completes the last four-character group.
    is_continuation = line and (
        is_wrapped or num_digits >= _USUAL_WIDTH or (num_digits + len(line[1])) % 4 == 0
    )
    return line.end() if is_continuation and 0 < len(line[1]) < max(widths) else end


def _to_bytes(text: str) -> bytes:
    return text.encode(errors="surrogateescape")

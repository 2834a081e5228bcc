"""Best-effort streaming decompression of bytes that may or may not be compressed."""

import bz2
import lzma
import zlib
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import partial

import zstandard

_INPUT_CHUNK_BYTES = 256
_OUTPUT_CHUNK_BYTES = 1 << 20
_DECOMPRESSION_ERRORS = (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError)


def iter_decompression_candidates(data: bytes) -> Iterator[tuple[str, Iterator[bytes]]]:
    """Yield the name of each codec that may match ``data``, with an iterator over bounded-size decompressed chunks."""
    for name, (magic_prefixes, decompress) in _CODECS.items():
        if data.startswith(magic_prefixes):
            yield name, decompress(data)


def has_compression_magic(data: bytes | bytearray) -> bool:
    """Return whether ``data`` starts with the magic bytes of a supported codec."""
    return any(
        data.startswith(magic_prefixes)
        for magic_prefixes, _ in _CODECS.values()
        if all(magic_prefixes)
    )


def _decompress_members(new_decompressor: Callable, data: bytes) -> Iterator[bytes]:
    """Decompress all concatenated members of a stream, stopping at the first error."""
    decompressor, offset = new_decompressor(), 0
    with suppress(*_DECOMPRESSION_ERRORS):
        while offset < len(data):
            # A failed chunk yields no output. Shrink chunks near the end so a bad checksum does not discard valid data.
            chunk = data[
                offset : offset
                + min(_INPUT_CHUNK_BYTES, (len(data) - offset) // 2 or 1)
            ]
            yield decompressor.decompress(chunk, _OUTPUT_CHUNK_BYTES)
            while not decompressor.eof and not getattr(
                decompressor, "needs_input", True
            ):
                yield decompressor.decompress(b"", _OUTPUT_CHUNK_BYTES)
            offset += len(chunk)
            if decompressor.eof:
                offset, decompressor = (
                    offset - len(decompressor.unused_data),
                    new_decompressor(),
                )


def _decompress_raw_deflate(data: bytes) -> Iterator[bytes]:
    """Decompress raw DEFLATE. It has no magic bytes, so accept it only if the stream ends exactly where ``data`` does."""
    new_decompressor = partial(zlib.decompressobj, -zlib.MAX_WBITS)
    probe = new_decompressor()
    with suppress(zlib.error):
        for offset in range(0, len(data), _INPUT_CHUNK_BYTES):
            if not probe.unused_data:
                probe.decompress(data[offset : offset + _INPUT_CHUNK_BYTES])
    return (
        _decompress_members(new_decompressor, data)
        if probe.eof and not probe.unused_data
        else iter(())
    )


class _ZstdDecompressor:
    """Single-frame zstd adapter with the stdlib decompressor interface. Each input chunk expands to at most 8 MB."""

    def __init__(self):
        self._frame = zstandard.ZstdDecompressor().decompressobj()
        self.eof = False
        self.unused_data = b""

    def decompress(self, data: bytes, _: int) -> bytes:
        content = self._frame.decompress(data)
        self.eof, self.unused_data = self._frame.eof, self._frame.unused_data
        return content


# Codec name -> (magic byte prefixes, decompression function).
_CODECS: dict[str, tuple[tuple[bytes, ...], Callable[[bytes], Iterator[bytes]]]] = {
    "gzip": (
        (b"\x1f\x8b",),
        partial(_decompress_members, partial(zlib.decompressobj, 31)),
    ),
    "zlib": (
        (b"x\x01", b"x^", b"x\x9c", b"x\xda"),
        partial(_decompress_members, zlib.decompressobj),
    ),
    "bzip2": ((b"BZh",), partial(_decompress_members, bz2.BZ2Decompressor)),
    "xz": ((b"\xfd7zXZ\x00",), partial(_decompress_members, lzma.LZMADecompressor)),
    "zstd": ((b"(\xb5/\xfd",), partial(_decompress_members, _ZstdDecompressor)),
    "deflate": ((b"",), _decompress_raw_deflate),
}

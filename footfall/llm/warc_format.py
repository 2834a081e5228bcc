"""Low-level WARC format (ISO 28500): serialize records, and recover valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import BinaryIO, NamedTuple

MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 31
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_POSSIBLE_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_LONGEST_START = 16
_FIELD = re.compile(r"([!-9;-~]+):(.*)\r\n")
_REQUIRED_FIELDS = frozenset(
    {"warc-type", "warc-record-id", "warc-date", "content-length"}
)
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 1 << 24
_RECORD_END = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14


class Record(NamedTuple):
    """A valid record, with the offset of its version line or gzip member. Field names are lowercased."""

    offset: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The block without its HTTP header, if it has one."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(b"\r\n\r\n")[2] if is_http else self.block


class Gap(NamedTuple):
    """A byte range in which no valid record starts, and the validation check that failed at its first byte.

    A gap between records inside one gzip member has that member's offset. It starts at ``unpacked_offset`` in the
    member's decompressed content, and its length is measured in decompressed bytes.
    """

    offset: int
    length: int
    problem: str
    unpacked_offset: int | None = None


class _CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is the name of the failed check."""


def build_gzip_member(fields: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as a standalone gzip member, adding its content length and block digest to the header.

    Raises:
        ValueError: If the block or the header is so large that the reader would reject it as corrupt.
    """
    computed_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in {**fields, **computed_fields}.items()
    )
    if (
        len(block) > MAX_RECORD_BYTES
        or len(f"{header}\r\n".encode()) > _MAX_HEADER_BYTES
    ):
        raise ValueError(
            f"The record for {fields.get('WARC-Target-URI', '')[:200]} is too large to be read back."
        )
    return zlib.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + block + _RECORD_END, level, _GZIP_WINDOW
    )


def recover_records(source: io.BufferedReader) -> Iterator[Record | Gap]:
    """Yield the valid records of a plain or compressed archive and the gaps between them.

    Only one record is held in memory at a time. After a failed check, reading resumes at the next gzip member or
    version line that passes all checks. That version line may be inside a member, as in an archive that was compressed
    as a whole, provided the member's checksum is valid.
    """
    size = source.seek(0, io.SEEK_END)
    offset = 0
    gap = None
    while offset < size:
        try:
            for entry in _read_entries_at(source, offset):
                if gap:
                    yield gap
                gap = None
                yield entry
            offset = source.tell()
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_record_offset(source, offset + 1, size)
            gap = gap._replace(length=offset - gap.offset)
    if gap:
        yield gap


def _find_next_record_offset(source: BinaryIO, offset: int, size: int) -> int:
    for start in range(offset, size, _CHUNK_BYTES):
        source.seek(start)
        if match := _POSSIBLE_START.search(source.read(_CHUNK_BYTES + _LONGEST_START)):
            return start + match.start()
    return size


def _read_entries_at(source: BinaryIO, offset: int) -> Iterator[Record | Gap]:
    """Yield the plain record or the gzip member's entries at ``offset``, leaving ``source`` just past them."""
    source.seek(offset)
    is_compressed = source.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    source.seek(offset)
    if not is_compressed:
        yield _read_record(source, offset)
        return
    member = io.BufferedReader(_GzipMemberReader(source), _CHUNK_BYTES)
    has_more = True
    yielded_count = 0
    try:
        while has_more:
            record = _read_record(member, offset)
            # Peek ahead so that the member's checksum is verified before its last record is yielded.
            has_more = bool(member.peek(1))
            yield record
            yielded_count += 1
    except _CorruptRecordError:
        if not (size := _decompressed_size(source, offset)):
            raise
        end = source.tell()
        yield from islice(
            _recover_member_records(source, offset, size), yielded_count, None
        )
        source.seek(end)


def _decompressed_size(source: BinaryIO, offset: int) -> int | None:
    """Return a gzip member's decompressed size and leave ``source`` just past it, or return None if it is corrupt."""
    source.seek(offset)
    member = _GzipMemberReader(source)
    try:
        return sum(map(len, iter(lambda: member.read(_CHUNK_BYTES), b"")))
    except _CorruptRecordError:
        return None


def _recover_member_records(
    source: BinaryIO, offset: int, size: int
) -> Iterator[Record | Gap]:
    """Yield the records and gaps in an intact gzip member. A member with no valid record is rejected as corrupt."""
    source.seek(offset)
    content = _RewindableStream(
        io.BufferedReader(_GzipMemberReader(source), _CHUNK_BYTES)
    )
    member = io.BufferedReader(content, _CHUNK_BYTES)
    position = 0
    gap = None
    while position < size:
        content.forget(before=position)
        member.seek(position)
        try:
            record = _read_record(member, offset)
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error), position)
            position = _find_next_record_offset(
                member, position + 1, min(position + _CHUNK_BYTES, size)
            )
            gap = gap._replace(length=position - gap.unpacked_offset)
            continue
        if gap:
            yield gap
        position, gap = member.tell(), None
        yield record
    if gap and gap.length == size:
        raise _CorruptRecordError(gap.problem)
    if gap:
        yield gap


class _RewindableStream(io.RawIOBase):
    """A buffering stream that can seek back to any position not yet discarded by :meth:`forget`."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._held = bytearray()
        self._first = 0
        self._place = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, place: int, whence: int = io.SEEK_SET) -> int:
        self._place = place + {io.SEEK_SET: 0, io.SEEK_CUR: self._place}[whence]
        return self._place

    def readinto(self, buffer) -> int:
        start = self._place - self._first
        self._held += self._stream.read(max(start + len(buffer) - len(self._held), 0))
        content = self._held[start : start + len(buffer)]
        buffer[: len(content)] = content
        self._place += len(content)
        return len(content)

    def forget(self, before: int) -> None:
        del self._held[: before - self._first]
        self._first = before


class _GzipMemberReader(io.RawIOBase):
    """A stream that decompresses the gzip member at a file's current position."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._source.read(
                _CHUNK_BYTES
            )
            try:
                content = self._inflater.decompress(compressed, len(buffer))
            except zlib.error as error:
                raise _CorruptRecordError("bad_gzip") from error
            if self._inflater.eof:
                self._source.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
            elif not compressed and not content:
                raise _CorruptRecordError("truncated")
        buffer[: len(content)] = content
        return len(content)


def _read_record(stream: BinaryIO, offset: int) -> Record:
    if not _VERSION_LINE.fullmatch(stream.readline(_LONGEST_START)):
        raise _CorruptRecordError("no_version_line")
    fields = _read_fields(stream)
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    if (length := int(fields["content-length"])) > MAX_RECORD_BYTES:
        raise _CorruptRecordError("too_large")
    if len(block := stream.read(length)) < length:
        raise _CorruptRecordError("truncated")
    if stream.read(len(_RECORD_END)) != _RECORD_END:
        raise _CorruptRecordError("bad_length")
    if not _is_digest_valid(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("bad_digest")
    return Record(offset, fields, block)


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields = {}
    name = None
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.decode(errors="replace")
        if match := _FIELD.fullmatch(text):
            # A record truncated mid-field runs into the next record's header, which repeats the required fields.
            if (name := match[1].lower()) in fields and name in _REQUIRED_FIELDS:
                raise _CorruptRecordError("truncated")
            fields[name] = match[2].strip()
        elif name and text.startswith((" ", "\t")):
            fields[name] += f" {text.strip()}"
        else:
            raise _CorruptRecordError("bad_header")
    return fields


def _is_digest_valid(declared_digest: str, block: bytes) -> bool:
    """Check a base16, base32 or base64 digest against ``block``. A missing digest or unknown algorithm passes."""
    algorithm, _, value = declared_digest.partition(":")
    if (algorithm := algorithm.lower().replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest, value = (
        hashlib.new(algorithm, block).digest(),
        value.rstrip("=").lower().encode(),
    )
    encoders = (base64.b16encode, base64.b32encode, base64.b64encode)
    return any(encode(digest).rstrip(b"=").lower() == value for encode in encoders)

"""Write pages to WARC archives and read archives, recovering as many records as possible from corrupt files."""

import hashlib
import io
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from footfall import filesystem, tasks
from footfall.llm.frames import broadcast_or_salted_join
from footfall.llm.warc_format import Gap, Record, build_gzip_member, recover_records
from footfall.primitives.joins import lookup_join
from footfall.sources.object_store import list_objects
from footfall.tasks import Batches, map_batches
from footfall.workspace import materialize, scratch_tables

QUARANTINED = "quarantined"

ENTRY_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "gap_bytes": pa.int64(),
        "problem": pa.string(),
        "unpacked_offset": pa.int64(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_URL = re.compile(r"[\x00-\x20\x7f]")
_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 4 << 20
_ENTRY_OVERHEAD_BYTES = 1 << 10


def write_warc(
    pages: DataFrame,
    location: str,
    min_revisit_bytes: int = 100,
    date: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row to a new directory; return ``file`` and ``records``.

    Each partition is written as one archive, with one gzip member per record. Payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a response record and the others
    as revisit records that reference it.

    A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. A null id is omitted from the
    header, and that page is never referenced by a revisit. Duplicate rows produce duplicate records, and empty input
    produces an empty directory. Other columns are ignored. Pages are never truncated. A page over 1 GiB, or with a URL
    over 16 MB, is rejected because it could not be read back.
    """
    spark = pages.sparkSession
    if filesystem.exists(spark, location):
        raise FileExistsError(location)
    folder = filesystem.qualify_path(spark, location)
    fs, path = tasks.resolve_filesystem(folder)
    fs.create_dir(path)

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    url = F.make_valid_utf8(F.col("url").cast("string")).alias("url")
    normalized_pages = pages.select(
        F.col("page_id").cast("long"), url, payload.alias("payload")
    )
    normalized_pages = normalized_pages.withColumn("digest", F.sha2("payload", 256))
    total_bytes = F.sum(F.length("payload")).alias("size")
    with scratch_tables(spark) as store:
        duplicate_digests = store(
            normalized_pages.where(F.length("payload") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(
                F.min("page_id").alias("original"),
                F.count("*").alias("pages"),
                total_bytes,
            )
            .where("pages > 1")
        )
        salt_buckets = F.col("size") / _BYTES_PER_TASK
        pages_to_write = broadcast_or_salted_join(
            normalized_pages, duplicate_digests, ["digest"], 128, salt_buckets, "left"
        ).drop("pages", "size")
        timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        return materialize(
            map_batches(
                pages_to_write,
                _write_archive,
                "file string, records long",
                folder,
                timestamp,
                level,
            )
        )


def _write_archive(batches: Batches, folder: str, stamp: str, level: int) -> Batches:
    pages = (
        page
        for batch in batches
        for start in range(0, len(batch), 256)
        for page in batch.slice(start, 256).to_pylist()
    )
    if (first_page := next(pages, None)) is None:
        return
    file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
    n_records = 0
    with tasks.whole_file(f"{folder}/{file_name}") as sink:
        for page in chain([first_page], pages):
            sink.write(build_gzip_member(*_build_page_record(stamp, **page), level))
            n_records += 1
    yield pa.record_batch({"file": [file_name], "records": [n_records]})


def _build_page_record(
    stamp: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    is_revisit = original not in (None, page_id)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": stamp,
        "WARC-Target-URI": _UNSAFE_IN_URL.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return fields, http_header.encode() + (b"" if is_revisit else payload)


def _record_id(page_id: int | None, digest: str) -> str:
    """Return a deterministic record id, so that task retries and revisit records can recompute it."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(f'{page_id} {digest}'.encode()).digest()[:16], version=5).urn}>"


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read all files under ``location``, returning one row per valid record and one per unparseable gap between them.

    Record rows have a ``record_type``, the header as ``fields`` and a ``payload``, plus a ``page_id`` if written by
    :func:`write_warc`. Gap rows have type ``quarantined``, ``gap_bytes`` and the ``problem`` found at their ``offset``;
    gaps inside a gzip member also have an ``unpacked_offset`` within that member. Files may be uncompressed, or
    compressed per record or per file. Files are not splittable: each is streamed by a single task, because a reader
    starting mid-file cannot distinguish a real record from one embedded in a payload.
    """
    files = list_objects(spark, location).where(
        ~F.col("key").endswith(tasks.UNFINISHED)
    )
    n_files, total_bytes = files.agg(F.count("*"), F.sum("size_bytes")).first()
    target_partitions = max(
        2 * spark.sparkContext.defaultParallelism, (total_bytes or 0) // _BYTES_PER_TASK
    )
    partitioned_files = files.select("key").repartition(
        max(1, min(n_files, target_partitions))
    )
    schema = from_arrow_schema(ENTRY_SCHEMA).toDDL()
    entries = map_batches(
        partitioned_files,
        _read_archives,
        schema,
        filesystem.qualify_path(spark, location),
    )
    return entries.withColumn(
        "page_id", F.try_element_at("fields", F.lit("page-id")).try_cast("long")
    )


def _read_archives(batches: Batches, folder: str) -> Batches:
    for file_name in (key for batch in batches for key in batch["key"].to_pylist()):
        with io.BufferedReader(
            tasks.open_file(f"{folder}/{file_name}"), _BYTES_PER_BATCH
        ) as source:
            yield from _batch_entries(
                {"file": file_name, **_entry_to_row(entry)}
                for entry in recover_records(source)
            )


def _entry_to_row(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return {
            "offset": entry.offset,
            "record_type": QUARANTINED,
            "gap_bytes": entry.length,
            "problem": entry.problem,
            "unpacked_offset": entry.unpacked_offset,
        }
    return {
        "offset": entry.offset,
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to": entry.fields.get("warc-refers-to"),
        "url": entry.fields.get("warc-target-uri"),
        "fields": entry.fields,
        "payload": entry.payload,
    }


def _batch_entries(entries: Iterable[dict]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += len(entry.get("payload", b"")) + _ENTRY_OVERHEAD_BYTES
        if buffered_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)
            buffer, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, ENTRY_SCHEMA)


def with_originals(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the response each revisit references; null for other rows.

    Select only the columns you need and materialize ``records`` first, or the archives are re-read on every use.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.where(F.col("record_type") == "response")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.first(F.struct(*columns)).alias("original"))
    )
    revisits = lookup_join(records.where(is_revisit), responses, "refers_to", "left")
    return records.where(~is_revisit).unionByName(revisits, allowMissingColumns=True)

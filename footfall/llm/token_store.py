"""Token ids stored in flat binary shards, with an index for constant-time document lookup.

A store is a directory of little-endian files:

- ``shard-N.bin``: raw token ids that can be memory-mapped. Documents are sorted by id within and across shards.
- ``index-N.mph``: the key count (8 bytes), the pilots of a minimal perfect hash function and one ``ENTRY_DTYPE`` record
  per slot, for the keys whose decimal string has a CRC-32 of N modulo the number of index partitions. Keys are not
  stored; a fingerprint detects unknown keys, with a false positive rate of 1 in 2^32.
- ``store.json``: the store metadata. It is written last, so a store without it is incomplete.
"""

import json
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall import filesystem, tasks
from footfall.llm import perfect_hash
from footfall.llm.arrays import (
    to_binary_array,
    bounds,
    to_list_array,
    splitmix64,
    portions,
    find_run_offsets,
    split_text_batches,
)
from footfall.llm.frames import sanitize_text
from footfall.llm.tokenizing import Encoder, worker_encoder
from footfall.tasks import Batches, map_batches
from footfall.workspace import scratch_tables

ENTRY_DTYPE = np.dtype(
    [("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)

_KEY_COUNT_DTYPE = np.dtype("<i8")
_LOCATION_COLUMNS = ("shard", "offset", "n_tokens")
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"
_MAX_TEXT_BYTES_PER_BATCH = 4 << 20
_MAX_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class TokenStore:
    """A fully written token store. ``shard_starts[N]`` is the total number of token ids before shard N."""

    location: str
    id_type: str
    shard_starts: list[int]
    index_parts: int

    @classmethod
    def open(cls, location: str) -> "TokenStore":
        """Open the store at a URI or absolute path. Neither this method nor :meth:`get` requires Spark."""
        with tasks.open_file(f"{location}/store.json") as source:
            return cls(location, **json.loads(source.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if it is not found. Takes four reads regardless of store size."""
        key = np.array([doc_id], np.int64)
        with tasks.open_file(
            _index_path(self.location, zlib.crc32(b"%d" % doc_id) % self.index_parts)
        ) as index:
            if not (n_keys := int(_read(index, _KEY_COUNT_DTYPE, 0, 1)[0])):
                return None
            bucket = perfect_hash.compute_buckets(key, n_keys)[0]
            pilot = _read(
                index,
                perfect_hash.PILOT_DTYPE,
                _KEY_COUNT_DTYPE.itemsize + bucket * perfect_hash.PILOT_DTYPE.itemsize,
                1,
            )
            slot = perfect_hash.compute_slots(key, pilot, n_keys)[0]
            entry = _read(
                index,
                ENTRY_DTYPE,
                _entries_offset(n_keys) + slot * ENTRY_DTYPE.itemsize,
                1,
            )[0]
        if entry["fingerprint"] != _fingerprints(key)[0]:
            return None
        with tasks.open_file(_shard_path(self.location, entry["shard"])) as shard:
            return self._ids(shard, entry["offset"], entry["n_tokens"])

    def read(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each distinct ``keys.doc_id`` in the store.

        ``start`` is the document's token offset across all shards. ``ids`` is an array, or a binary value of
        little-endian 32-bit integers if ``packed`` is set.
        """
        store_broadcast = keys.sparkSession.sparkContext.broadcast(self)
        lookup_keys = _repartition_for_index(
            keys.select(F.col("doc_id").cast("long")).dropna().distinct(),
            self.index_parts,
        )
        doc_locations = map_batches(
            lookup_keys, _look_up, _LOCATION_SCHEMA, self.location
        )
        sorted_locations = doc_locations.repartition(
            len(self.shard_starts), "shard"
        ).sortWithinPartitions("shard", "offset")
        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return map_batches(
            sorted_locations,
            lambda batches: store_broadcast.value._fetch(batches, packed),
            schema,
        )

    def _fetch(self, batches: Batches, packed: bool) -> Batches:
        for shard_id, doc_locations in _split_on_value_change(batches, "shard"):
            with tasks.open_file(_shard_path(self.location, shard_id)) as shard:
                for row_slice in portions(
                    doc_locations["n_tokens"].to_numpy(), _MAX_IDS_PER_BATCH
                ):
                    offsets, lengths = (
                        doc_locations[name][row_slice].to_numpy()
                        for name in ("offset", "n_tokens")
                    )
                    list_offsets = bounds(lengths)
                    contiguous_runs = pairwise(
                        find_run_offsets(offsets - list_offsets[:-1])
                    )
                    chunks = [
                        self._ids(
                            shard,
                            offsets[start],
                            list_offsets[stop] - list_offsets[start],
                        )
                        for start, stop in contiguous_runs
                    ]
                    ids = np.concatenate(chunks).astype("<i4")
                    yield pa.record_batch(
                        {
                            "doc_id": doc_locations["doc_id"][row_slice],
                            "start": offsets + self.shard_starts[shard_id],
                            "n_tokens": lengths,
                            "ids": (
                                to_binary_array(ids, list_offsets * ids.itemsize)
                                if packed
                                else to_list_array(ids, list_offsets)
                            ),
                        }
                    )

    def _ids(self, shard: pa.NativeFile, offset: int, count: int) -> np.ndarray:
        dtype = np.dtype(self.id_type)
        return _read(shard, dtype, int(offset) * dtype.itemsize, count)


def write_token_store(
    documents: DataFrame,
    location: str,
    tokenizer_file: str,
    end_id: int,
    keys_per_index_part: int = 1 << 18,
) -> TokenStore:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new directory in ``doc_id`` order.

    Documents are range-partitioned by ``doc_id``, with one shard per shuffle partition. A null text is treated as empty
    and stored as just ``end_id``. Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``,
    keeping the text that sorts first. Texts are never truncated, and empty input produces an empty store. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    if filesystem.exists(spark, location):
        raise FileExistsError(location)
    location = filesystem.qualify_path(spark, location)
    definition = filesystem.read(spark, tokenizer_file).decode()
    id_type = Encoder(definition).id_type
    if not 0 <= end_id <= np.iinfo(id_type).max:
        raise ValueError(f"The end id {end_id} does not fit the ids of this tokenizer.")

    valid_docs = documents.select(F.col("doc_id").cast("long"), sanitize_text()).dropna(
        subset="doc_id"
    )
    sorted_docs = valid_docs.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    with scratch_tables(spark) as store:
        definition_broadcast = spark.sparkContext.broadcast(definition)
        doc_locations = store(
            map_batches(
                sorted_docs,
                _write_shard,
                _LOCATION_SCHEMA,
                location,
                definition_broadcast,
                end_id,
            )
        )
        shard_stats = (
            doc_locations.groupBy("shard")
            .agg(F.sum("n_tokens").alias("ids"), F.count("*").alias("keys"))
            .toPandas()
        )
        n_partitions = (
            int(shard_stats["keys"].sum()) // keys_per_index_part
            + spark.sparkContext.defaultParallelism
        )
        # Add a null-key placeholder row per index partition so that empty partitions are written too.
        entries = _with_index_partition(doc_locations, n_partitions).unionByName(
            spark.range(n_partitions).toDF("part"), allowMissingColumns=True
        )
        partitioned_entries = entries.repartition(
            n_partitions, "part"
        ).sortWithinPartitions("part")
        map_batches(partitioned_entries, _write_index, "part long", location).count()

    shard_sizes = np.zeros(max(shard_stats["shard"], default=0) + 1, np.int64)
    shard_sizes[shard_stats["shard"].tolist()] = shard_stats["ids"]
    metadata = {
        "id_type": id_type.str,
        "shard_starts": bounds(shard_sizes)[:-1].tolist(),
        "index_parts": n_partitions,
    }
    with tasks.whole_file(f"{location}/store.json") as sink:
        sink.write(json.dumps(metadata).encode())
    return TokenStore.open(location)


def _write_shard(
    batches: Batches, location: str, definition: Broadcast, end_id: int
) -> Batches:
    text_batches = split_text_batches(
        _deduplicate_by_doc_id(batches), _MAX_TEXT_BYTES_PER_BATCH
    )
    if (first_batch := next(text_batches, None)) is None:
        return
    encoder = worker_encoder(definition.value)
    shard_id = TaskContext.get().partitionId()
    tokens_written = 0
    with tasks.whole_file(_shard_path(location, shard_id)) as sink:
        for batch in chain([first_batch], text_batches):
            ids, offsets = encoder.encode(batch["text"])
            sink.write(np.insert(ids, offsets[1:], end_id))
            lengths = np.diff(offsets) + 1
            location_arrays = [
                np.full(len(batch), shard_id),
                tokens_written + bounds(lengths)[:-1],
                lengths,
            ]
            yield pa.record_batch(
                [batch["doc_id"], *location_arrays], ["doc_id", *_LOCATION_COLUMNS]
            )
            tokens_written += lengths.sum()


def _deduplicate_by_doc_id(batches: Batches) -> Batches:
    last_doc_id = None
    for batch in filter(len, batches):
        doc_ids = batch["doc_id"].to_numpy()
        is_first = np.concatenate(
            [[doc_ids[0] != last_doc_id], doc_ids[1:] != doc_ids[:-1]]
        )
        last_doc_id = doc_ids[-1]
        yield batch if is_first.all() else batch.filter(is_first)


def _write_index(batches: Batches, location: str) -> Batches:
    for partition_id, runs in groupby(
        _split_on_value_change(batches, "part"), key=lambda run: run[0]
    ):
        doc_locations = pa.Table.from_batches([batch for _, batch in runs]).drop_null()
        keys = doc_locations["doc_id"].to_numpy()
        pilots = perfect_hash.find_pilots(keys)
        entries = np.zeros(len(keys), ENTRY_DTYPE)
        slots = _compute_slots(keys, pilots, len(keys))
        entries["fingerprint"][slots] = _fingerprints(keys)
        for name in _LOCATION_COLUMNS:
            entries[name][slots] = doc_locations[name].to_numpy()
        with tasks.whole_file(_index_path(location, partition_id)) as sink:
            sink.write(
                np.array(len(keys), _KEY_COUNT_DTYPE).tobytes()
                + pilots.tobytes()
                + entries.tobytes()
            )
        yield pa.record_batch({"part": [partition_id]})


def _look_up(batches: Batches, location: str) -> Batches:
    for partition_id, runs in groupby(
        _split_on_value_change(batches, "part"), key=lambda run: run[0]
    ):
        with tasks.open_file(_index_path(location, partition_id)) as index:
            if not (n_keys := int(_read(index, _KEY_COUNT_DTYPE, 0, 1)[0])):
                continue
            pilots = _read(
                index,
                perfect_hash.PILOT_DTYPE,
                _KEY_COUNT_DTYPE.itemsize,
                perfect_hash.bucket_count(n_keys),
            )
            entries = _read(index, ENTRY_DTYPE, _entries_offset(n_keys), n_keys)
        for _, batch in runs:
            keys = batch["doc_id"].to_numpy()
            slot_entries = entries[_compute_slots(keys, pilots, n_keys)]
            doc_locations = pa.record_batch(
                [
                    keys,
                    *(
                        slot_entries[name].astype(np.int64)
                        for name in _LOCATION_COLUMNS
                    ),
                ],
                ["doc_id", *_LOCATION_COLUMNS],
            )
            yield doc_locations.filter(
                slot_entries["fingerprint"] == _fingerprints(keys)
            )


def _with_index_partition(df: DataFrame, n_partitions: int) -> DataFrame:
    return df.withColumn("part", F.crc32(F.col("doc_id").cast("string")) % n_partitions)


def _repartition_for_index(df: DataFrame, n_partitions: int) -> DataFrame:
    return (
        _with_index_partition(df, n_partitions)
        .repartition(n_partitions, "part")
        .sortWithinPartitions("part")
    )


def _split_on_value_change(
    batches: Batches, column: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch into runs of equal values in ``column``, yielding ``(value, batch_slice)`` pairs."""
    for batch in batches:
        values = batch[column].to_numpy()
        for start, stop in pairwise(find_run_offsets(values)):
            yield int(values[start]), batch[start:stop]


def _compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    return perfect_hash.compute_slots(
        keys, pilots[perfect_hash.compute_buckets(keys, n_keys)], n_keys
    )


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return splitmix64(~splitmix64(keys)).astype(np.uint32)


def _entries_offset(n_keys: int) -> int:
    return (
        _KEY_COUNT_DTYPE.itemsize
        + perfect_hash.bucket_count(n_keys) * perfect_hash.PILOT_DTYPE.itemsize
    )


def _read(
    source: pa.NativeFile, dtype: np.dtype, byte_offset: int, count: int
) -> np.ndarray:
    return np.frombuffer(
        source.read_at(int(count) * dtype.itemsize, int(byte_offset)), dtype, int(count)
    )


def _shard_path(location: str, shard_id: int) -> str:
    return f"{location}/shard-{shard_id:07d}.bin"


def _index_path(location: str, partition_id: int) -> str:
    return f"{location}/index-{partition_id:07d}.mph"

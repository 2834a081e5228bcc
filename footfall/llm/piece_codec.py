"""SentencePiece encoding and decoding of documents.

Neither the texts nor their word occurrences are shuffled. Each block of documents is dictionary-encoded and spilled to
the shared folder. Only each block's distinct words go through the lattice, and their ids are mapped back to the block.
"""

import secrets
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from footfall import filesystem, tasks
from footfall.llm.arrays import (
    to_binary_array,
    bounds,
    get_list_offsets,
    to_list_array,
    to_byte_buffer,
    split_text_batches,
)
from footfall.llm.frames import sanitize_text
from footfall.llm.piece_lattice import segment_words
from footfall.llm.piece_model import SPACE_SYMBOL, PieceModel
from footfall.tasks import Batches, map_batches
from footfall.workspace import create_temp_dir

# The Viterbi fold is quadratic in word length, so longer words use the SentencePiece library, which gives the same ids.
MAX_LATTICE_WORD_LENGTH = 128

_BLOCKS_PER_REGION = 1024
_WORDS_PER_TASK = 100_000
_WORDS_PER_ROW = 256
_RARE_WORD_MARKER = 255


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
    block_bytes: int = 64 << 20,
) -> DataFrame:
    """Return the ``keep`` columns and the token ``ids`` of each ``text``, matching the SentencePiece library.

    ``with_decoded`` adds a ``decoded`` column, equal to the output of :func:`decode_pieces`, without a second pass.
    Each input row, including duplicates, yields one output row, and other columns are ignored. A null or empty text has
    no ids. Out-of-vocabulary characters fall back to bytes, or to the unknown id if the model has no byte pieces. Texts
    are never truncated, and an empty input returns no rows.
    """
    spark = documents.sparkSession
    model_bc = spark.sparkContext.broadcast(model)
    folder = filesystem.qualify_path(spark, create_temp_dir(spark))
    added_schema = StructType.fromDDL(
        "ids array<int>" + ", decoded string" * with_decoded
    )
    keep = [name for name in keep if name not in added_schema.names]
    input_df = documents.select(F.struct(*keep).alias("kept"), sanitize_text())
    vocab_df = map_batches(
        input_df,
        _spill_blocks,
        "block long, first int, words array<string>",
        model_bc,
        folder,
        block_bytes,
    )
    vocab_df.write.parquet(f"{folder}/words", compression="zstd")
    vocab_df = spark.read.schema(vocab_df.schema).parquet(f"{folder}/words")
    word_slots = vocab_df.select(
        "block", "first", F.posexplode("words").alias("place", "word")
    )
    word_slots = word_slots.select(
        "word", "block", (F.col("first") + F.col("place")).alias("slot")
    )

    # A frequent word occurs in every block. Salting by region (a group of blocks) bounds the size of its places list.
    num_words, num_blocks = vocab_df.agg(
        F.zeroifnull(F.sum(F.size("words"))), F.count_if(F.col("first") == 0)
    ).first()
    key_cols = ["word", "region"]
    words = (
        word_slots.filter(F.length("word") <= MAX_LATTICE_WORD_LENGTH)
        .withColumn("region", F.col("block") % (num_blocks // _BLOCKS_PER_REGION + 1))
        .repartition(
            max(num_words // _WORDS_PER_TASK, spark.sparkContext.defaultParallelism),
            *key_cols,
        )
        .groupBy(*key_cols)
        .agg(F.collect_list(F.struct("block", "slot")).alias("places"))
    )
    short_word_ids = segment_words(words, model, key_cols).select(
        F.inline("places"), "ids"
    )

    @F.arrow_udf(ArrayType(IntegerType()))
    def encode_long_words(long_words: pa.Array) -> pa.Array:
        return model_bc.value.encode_words(long_words)

    def assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _assemble_documents(
            pa.Table.from_batches(batches), model_bc.value, folder, with_decoded
        )

    long_word_ids = word_slots.filter(
        F.length("word") > MAX_LATTICE_WORD_LENGTH
    ).select("block", "slot", encode_long_words("word"))
    output_schema = StructType(
        [*input_df.schema["kept"].dataType.toNullable(), *added_schema]
    )
    compact_ids = F.col("ids").cast(
        "array<short>" if model.size <= 1 << 15 else "array<int>"
    )
    # A block's dictionary is much smaller than the text it expands to, so Spark must not coalesce by input size.
    word_ids = (
        short_word_ids.union(long_word_ids)
        .withColumn("ids", compact_ids)
        .repartition(2 * num_blocks + 1, "block")
    )
    return word_ids.groupBy("block").applyInArrow(assemble_block, output_schema)


def decode_pieces(encoded_df: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace the ``decoded`` column with the text of ``ids``, which is the original up to normalisation.

    A null ``ids`` array decodes to an empty string. Control pieces are skipped, a null or out-of-range id is treated as
    the unknown piece, and byte pieces that are not valid UTF-8 decode to replacement characters.
    """
    tasks.distribute_package(encoded_df.sparkSession)
    model_bc = encoded_df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model_bc.value.decode(ids)

    return encoded_df.withColumn("decoded", decode("ids"))


def _spill_blocks(
    batches: Batches, model: Broadcast, folder: str, block_bytes: int
) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in split_text_batches(batches):
        words = model.value.split(batch["text"])
        # Copy the pass-through columns so that the source batch, including its texts, can be freed.
        buffer.append(
            (
                pa.concat_arrays([batch["kept"]]),
                words.flatten().dictionary_encode(),
                get_list_offsets(words),
            )
        )
        buffered_bytes += batch.nbytes
        if buffered_bytes >= block_bytes:
            yield _write_block(buffer, folder)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _write_block(buffer, folder)


def _write_block(
    slices: list[tuple[pa.Array, pa.DictionaryArray, np.ndarray]], folder: str
) -> pa.RecordBatch:
    """Write the slices under a block id unique to this task attempt and return their distinct words in slot order."""
    block_id, (words, slots_by_slice) = secrets.randbits(63), _build_word_dictionary(
        [words for _, words, _ in slices]
    )
    schema = pa.schema(
        {"kept": slices[0][0].type, "common": pa.binary(), "rare": pa.list_(pa.int32())}
    )
    encoding_options = {
        "use_dictionary": False,
        "column_encoding": {"rare.list.element": "BYTE_STREAM_SPLIT"},
    }
    with tasks.whole_file(f"{folder}/{block_id}.parquet") as sink:
        with pq.ParquetWriter(
            sink, schema, compression="zstd", write_statistics=False, **encoding_options
        ) as writer:
            for (passthrough, slice_words, offsets), slots in zip(
                slices, slots_by_slice
            ):
                writer.write_batch(
                    pa.record_batch(
                        [
                            passthrough,
                            *_pack_slots(slots[slice_words.indices], offsets),
                        ],
                        schema,
                    )
                )
    first_slots = np.arange(0, len(words), _WORDS_PER_ROW, dtype=np.int32)
    word_chunks = to_list_array(words, np.append(first_slots, len(words)))
    return pa.record_batch(
        {
            "block": np.full(len(first_slots), block_id),
            "first": first_slots,
            "words": word_chunks,
        }
    )


def _build_word_dictionary(
    slices: list[pa.DictionaryArray],
) -> tuple[pa.Array, list[np.ndarray]]:
    """Merge the slice dictionaries and return the distinct words and each slice's index-to-slot mapping.

    Words are sorted by descending frequency bucket, then alphabetically, so that both slots and words compress well.
    """
    # Add a placeholder word so that a block of only empty texts still forms a group and gets read back.
    merged = pa.concat_arrays(
        [*(words.dictionary for words in slices), pa.array([SPACE_SYMBOL])]
    ).dictionary_encode()
    counts = np.bincount(
        merged.indices,
        np.concatenate([*(np.bincount(words.indices) for words in slices), [1]]),
    )
    sort_keys = pa.table(
        {"rarity": -np.log2(counts).astype(int), "word": merged.dictionary}
    )
    order = pc.sort_indices(sort_keys, [("rarity", "ascending"), ("word", "ascending")])
    slots = np.argsort(order.to_numpy()).astype(np.int32)[merged.indices]
    return merged.dictionary.take(order), np.split(
        slots, np.cumsum([len(words.dictionary) for words in slices])
    )


def _pack_slots(
    slots: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, pa.ListArray]:
    """Pack each text's slots as one byte per word, plus an overflow list for rare words whose slots do not fit."""
    is_rare = slots >= _RARE_WORD_MARKER
    return to_binary_array(
        np.minimum(slots, _RARE_WORD_MARKER).astype(np.uint8), offsets
    ), to_list_array(slots[is_rare], bounds(is_rare)[offsets])


def _unpack_slots(
    common: pa.Array, rare: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    slot_bytes, offsets = to_byte_buffer(common)
    slots = slot_bytes.astype(np.int32)
    slots[slot_bytes == _RARE_WORD_MARKER] = rare.flatten()
    return slots, offsets


def _assemble_documents(
    word_ids: pa.Table, model: PieceModel, folder: str, with_decoded: bool
) -> Batches:
    ids_by_slot = (
        word_ids.sort_by("slot")["ids"].combine_chunks().cast(pa.list_(pa.int32()))
    )
    with tasks.open_file(f"{folder}/{word_ids['block'][0]}.parquet") as source:
        block_file = pq.ParquetFile(source)
        for row_group in range(block_file.num_row_groups):
            passthrough, *packed = (
                column.combine_chunks()
                for column in block_file.read_row_group(row_group, use_threads=False)
            )
            slots, offsets = _unpack_slots(*packed)
            ids = model.join(ids_by_slot.take(slots), offsets)
            batch = pa.RecordBatch.from_struct_array(passthrough).append_column(
                "ids", ids
            )
            yield (
                batch.append_column("decoded", model.decode(ids))
                if with_decoded
                else batch
            )

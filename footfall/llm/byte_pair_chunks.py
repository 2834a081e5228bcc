"""Decode chunked byte-level BPE token ids, such as streamed model responses or rows of packed sequences.

A character can span chunks, so the UTF-8 decoder must start each chunk in the state where the previous one ended. That
state is a partial character of at most three bytes, and every token has at least one byte, so a three-token lookback
is enough to restore it. This lets a text of any length be decoded in parallel, regardless of chunk arrival order.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.byte_pair_model import BytePairModel
from footfall.tasks import distribute_package

_LOOKBACK_DISTANCES = (1, 2, 3)
_UNKNOWN_ID = -1


def decode_chunks(
    chunks: DataFrame, model: BytePairModel, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each chunk, returning its ``keys``, ``start`` and ``decoded`` (the characters that end in the chunk).

    Each input row has the ``keys`` identifying its text, its token ``ids``, its token offset ``start``, and a ``last``
    flag marking the final chunk. Concatenating the results in ``start`` order gives the full decoded text.

    A chunk is emitted once the three preceding ids are available. In a streaming query (update output mode), an
    out-of-order chunk therefore waits for its predecessor, and a redelivered chunk emits the same row again. If one of
    the ``keys`` is a watermarked timestamp, such as the request time, Spark evicts state older than the watermark.

    Null ``ids`` are treated as empty, and an empty chunk produces a row only if it is the last. Null or unknown ids,
    invalid UTF-8, and an incomplete character at the end of the last chunk decode to U+FFFD. Duplicate rows are
    deduplicated, null keys are grouped like any other key, and rows with a null ``start`` are dropped. Other columns
    are ignored, and empty input returns no rows. Distinct chunks must not overlap.
    """
    distribute_package(chunks.sparkSession)

    def decode(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([_decode_chunk(model, *row) for row in rows], pa.string())

    ids = F.transform(
        F.coalesce("ids", F.array()),
        lambda x: F.coalesce(x.cast("long"), F.lit(_UNKNOWN_ID)),
    )
    is_last = F.coalesce("last", F.lit(False))
    lookback_cols = [f"before_{distance}" for distance in _LOOKBACK_DISTANCES]
    lookback_checks = (
        F.isnotnull(name) | (F.col("start") < distance)
        for name, distance in zip(lookback_cols, _LOOKBACK_DISTANCES)
    )
    decoded = F.arrow_udf(decode, "string")(
        F.array_compact(F.array(*reversed(lookback_cols))), "ids", "last"
    )
    return (
        chunks.select(
            *keys, F.col("start").cast("long"), ids.alias("ids"), is_last.alias("last")
        )
        .filter(F.isnotnull("start") & ((F.size("ids") > 0) | F.col("last")))
        .select(
            *keys,
            F.inline(
                F.array(
                    _chunk_struct(),
                    *(
                        _preceding_context(distance - 1)
                        for distance in _LOOKBACK_DISTANCES
                    ),
                )
            ),
        )
        .groupBy(*keys, "start")
        .agg(*(F.max(name).alias(name) for name in ("ids", "last", *lookback_cols)))
        .filter(reduce(and_, lookback_checks, F.isnotnull("ids")))
        .select(*keys, "start", decoded.alias("decoded"))
    )


def _chunk_struct() -> Column:
    null_lookbacks = (
        F.lit(None).alias(f"before_{distance}") for distance in _LOOKBACK_DISTANCES
    )
    return F.struct("start", "ids", "last", *null_lookbacks)


def _preceding_context(gap: int) -> Column:
    """Build a struct of the lookback ids this chunk provides to a chunk starting ``gap`` ids after its end."""
    lookback_ids = (
        (
            F.try_element_at("ids", F.lit(gap - distance))
            if distance > gap
            else F.lit(None)
        )
        for distance in _LOOKBACK_DISTANCES
    )
    return F.struct(
        (F.col("start") + F.size("ids") + gap).alias("start"),
        F.lit(None).alias("ids"),
        F.lit(None).alias("last"),
        *(
            value.alias(f"before_{distance}")
            for value, distance in zip(lookback_ids, _LOOKBACK_DISTANCES)
        ),
    )


def _decode_chunk(
    model: BytePairModel, lookback_ids: list[int], ids: list[int], is_last: bool
) -> str:
    _, chunk_text, *incomplete_tail = model.decode_stream([lookback_ids, ids])
    return "".join([chunk_text, *incomplete_tail]) if is_last else chunk_text

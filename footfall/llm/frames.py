"""DataFrame helpers for reading document text and joining operator results back to the documents."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from footfall.llm.arrays import iter_slices_by_bytes
from footfall.primitives.joins import salted_lookup_join
from footfall.tasks import distribute_package

BROADCAST_BYTES = 32 << 20


def sanitize_text(column: str = "text") -> Column:
    """Sanitize operator input: nulls become empty strings and invalid UTF-8 bytes become replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        column
    )


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``text`` with the join keys ``row_key`` and ``text_key``, which work even for null or duplicate IDs.

    All 96 bits of the composite key depend on the text, so it can distinguish billions of texts with the same ID.
    """
    return documents.select(*_row_key_columns(), sanitize_text())


def _row_key_columns() -> list[Column]:
    return [
        F.xxhash64("doc_id", sanitize_text()).alias("row_key"),
        F.hash(sanitize_text()).alias("text_key"),
    ]


def join_results(
    documents: DataFrame, results: DataFrame, row_bytes: Column
) -> DataFrame:
    """Left join materialized ``results`` to the documents on ``row_key`` and ``text_key``, adding the non-key columns.

    Existing columns with the same names are replaced.
    """
    result_columns = [
        name for name in results.columns if name not in ("row_key", "text_key")
    ]
    base_df = documents.drop(*result_columns)
    keyed_df = base_df.select(F.struct("*").alias("document"), *_row_key_columns())
    joined_df = keyed_df.join(
        broadcast_if_small(results, row_bytes), ["row_key", "text_key"], "left"
    )
    return joined_df.select("document.*", *result_columns)


def broadcast_if_small(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame of at most ``BROADCAST_BYTES``; a larger one is shuffled."""
    return F.broadcast(df) if _is_broadcastable(df, row_bytes) else df


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    row_bytes: Column | int,
    num_salts: Column,
    how: str = "inner",
) -> DataFrame:
    """Join a materialized lookup table with unique keys: broadcast if small, else salt each key ``num_salts`` ways."""
    if _is_broadcastable(lookup_df, row_bytes):
        return df.join(F.broadcast(lookup_df), list(on), how)
    return salted_lookup_join(df, lookup_df, on, lookup_df, num_salts, how)


def _is_broadcastable(df: DataFrame, row_bytes: Column | int) -> bool:
    return (df.agg(F.sum(F.lit(row_bytes))).first()[0] or 0) <= BROADCAST_BYTES


def with_computed_columns(
    documents: DataFrame,
    compute: Callable[..., pa.Array],
    schema: str,
    *input_columns: str,
) -> DataFrame:
    """Add the fields returned by ``compute(texts, *input_columns)``, which is called on slices of bounded size.

    Existing columns with the same names are replaced. Other columns never leave the JVM, and filtering the result
    does not re-evaluate the UDF.
    """
    distribute_package(documents.sparkSession)
    output_schema = StructType.fromDDL(schema)

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        slices = iter_slices_by_bytes(columns[0])
        return pa.concat_arrays(
            [
                compute(*(column[row_slice] for column in columns))
                for row_slice in slices
            ]
        )

    computed = F.arrow_udf(compute_in_slices, output_schema)(
        sanitize_text(), *input_columns
    )
    passthrough_columns = documents.drop(*output_schema.names).columns
    return documents.select(
        *(f"`{name.replace('`', '``')}`" for name in passthrough_columns),
        F.inline(F.array(computed)),
    )

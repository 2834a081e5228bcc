"""Generators for synthetic test text and document DataFrames."""

import random
import string

import pyarrow as pa
from pyspark.sql import functions as F


def words(count, seed):
    """Generate random words that are very unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def text(count, seed):
    return " ".join(words(count, seed))


def replace_words(original, positions, seed):
    """Replace the words at the given positions with new random words."""
    tokens = original.split()
    for position, word in zip(positions, words(len(positions), f"new {seed}")):
        tokens[position] = word
    return " ".join(tokens)


def documents(spark, rows, *extra_columns):
    """Create a DataFrame from (doc_id, text) rows, with each extra column set to the literal "extra"."""
    table = pa.Table.from_pylist(
        [{"doc_id": doc_id, "text": content} for doc_id, content in rows],
        pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
    )
    return with_extra_columns(spark.createDataFrame(table), *extra_columns)


def with_extra_columns(df, *column_names):
    return df.select("*", *(F.lit("extra").alias(name) for name in column_names))

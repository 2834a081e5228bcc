import pytest
from pyspark.sql import functions as F

from footfall.llm.frames import select_keyed_texts, join_results
from tests.llm import prose


@pytest.fixture(scope="module")
def twins(spark):
    """Return two distinct texts whose 32-bit hashes collide."""
    texts_df = spark.range(400_000).select(
        F.md5(F.col("id").cast("string")).alias("text")
    )
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("first"), F.max("text").alias("second")
    )
    return by_hash_df.filter("first != second").select("first", "second").first()


@pytest.mark.parametrize("doc_id", [None, 7])
def test_join_results_distinguishes_texts_with_same_id_and_colliding_hash(
    spark, twins, doc_id
):
    documents_df = prose.documents(spark, [(doc_id, text) for text in twins])
    results_df = (
        select_keyed_texts(documents_df)
        .filter(F.col("text") == twins[0])
        .drop("text")
        .withColumn("found", F.lit(True))
    )
    joined_df = join_results(documents_df, results_df, 32).select("text", "found")
    assert dict(joined_df.collect()) == {twins[0]: True, twins[1]: None}

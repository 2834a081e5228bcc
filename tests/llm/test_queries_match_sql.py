import duckdb
import pytest

from footfall.llm import queries
from tests.comparing import collect_sorted_rows


@pytest.mark.parametrize(
    ("table", "query", "sql"),
    [
        ("pages", queries.warc_round_trip, queries.WARC_ROUND_TRIP_SQL),
        ("embeddings", queries.nearest_embeddings, queries.NEAREST_EMBEDDINGS_SQL),
        ("documents", queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
        ("documents", queries.source_divergence, queries.SOURCE_DIVERGENCE_SQL),
    ],
    ids=[
        "warc_round_trip",
        "nearest_embeddings",
        "repeated_passages",
        "source_divergence",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, table, query, sql):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)

"""Helpers for comparing a query's result against its reference SQL in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from footfall.sources.tables import SCHEMAS, table_location


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            location = table_location(data_dir, name)
            files = f"{location}/*.parquet" if Path(location).is_dir() else location
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(df: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = df if isinstance(df, pa.Table) else df.toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert [
        (field.name, field.type)
        for field in actual.schema
        if not pa.types.is_list(field.type)
    ] == [
        (field.name, field.type)
        for field in expected.schema
        if not pa.types.is_list(field.type)
    ]
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        Counter(tuple(map(_to_hashable, row)) for row in collect_sorted_rows(table))
        for table in (actual, expected)
    )
    assert (
        list(actual_rows - expected_rows)[:5],
        list(expected_rows - actual_rows)[:5],
    ) == ([], []), f"(surplus, missing) on {data_dir}"


def _to_hashable(value):
    if isinstance(value, float):
        return f"{value:.10g}"
    return tuple(value) if isinstance(value, list) else value

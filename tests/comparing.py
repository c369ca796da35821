"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections import Counter
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from larder.sources.schemas import SCHEMAS
from larder.statements import prepend_dependency_ctes


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or sorted scalars if one column is requested. Nulls sort last."""
    rows = _sort_rows(df.select(*columns or "*").collect())
    return [row[0] for row in rows] if len(columns) == 1 else rows


def query_duckdb(data_dir: str, query: str) -> duckdb.DuckDBPyRelation:
    """Run a query that can reference the raw tables in ``data_dir`` and the package's SQL statements."""
    return connect_duckdb(data_dir).sql(prepend_dependency_ctes(query))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each raw table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def assert_matches(
    df: DataFrame, expected: duckdb.DuckDBPyRelation | DataFrame
) -> None:
    """Assert equal columns and rows, including duplicates, ignoring row order and allowing a float tolerance."""
    assert df.columns == expected.columns
    count_diff = Counter(map(tuple, df.collect()))
    count_diff.subtract(
        map(
            tuple,
            (
                expected.collect()
                if isinstance(expected, DataFrame)
                else expected.fetchall()
            ),
        )
    )
    extra_rows = _sort_rows(count_diff.elements())
    missing_rows = _sort_rows((-count_diff).elements())
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"
    for got, want in zip(extra_rows, missing_rows, strict=True):
        assert all(
            map(_values_match, got, want)
        ), f"{df.columns}: got {got}, wanted {want}"


def _values_match(got: object, want: object) -> bool:
    if isinstance(got, float) and isinstance(want, float):
        return math.isclose(got, want, rel_tol=1e-12)
    return got == want


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)

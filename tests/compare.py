"""Helpers for comparing Spark results with expected rows or DuckDB query results."""

import math
from collections.abc import Iterable, Sequence

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchrank.sources.tables import SCHEMAS


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the tables in ``tables_dir`` registered as views."""
    connection = duckdb.connect(config={"threads": 2})
    for table in SCHEMAS:
        connection.read_parquet(f"{tables_dir}/{table}.parquet").create_view(table)
    return connection


def fetch_sql_rows(sql: str, tables_dir: str) -> list[dict]:
    """Run a DuckDB query and return its rows as dicts."""
    with connect(tables_dir) as connection:
        return connection.sql(sql).to_arrow_table().to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, tables_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB result of ``sql``."""
    with connect(tables_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    assert df.columns == expected.column_names
    assert_rows(df, [tuple(row.values()) for row in expected.to_pylist()])


def assert_table(
    df: DataFrame, schema: str, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has exactly the column names and types of ``schema``, and the ``expected`` rows."""
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    ]
    assert_rows(df, expected, tolerance)


def assert_rows(
    df: DataFrame, expected: Iterable[Sequence], tolerance: float = 1e-9
) -> None:
    """Assert that ``df`` has the ``expected`` rows in any order, comparing doubles within ``tolerance``."""
    actual_rows = sorted(
        (tuple(row.values()) for row in collect_rows(df)), key=_sort_key
    )
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for got, want in zip(actual_rows, expected_rows, strict=True):
        assert all(
            _is_close(a, b, tolerance) for a, b in zip(got, want, strict=True)
        ), f"{got} instead of {want}"


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected


def _sort_key(row: tuple) -> list:
    # Add a small offset so that short decimals do not land on a rounding tie.
    values = (
        round(value + 1.2345e-8, 6) if isinstance(value, float) else value
        for value in row
    )
    return [(value is None, 0 if value is None else value) for value in values]

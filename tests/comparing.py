"""Assertion helpers that compare query results as multisets of rows."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from faregate.schema import TABLE_SCHEMAS

_SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}


def run_sql(query: str, data_dir: str) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Run a DuckDB query on a data set and return its (column, type) pairs and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{table_name}.parquet")
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {table_name} AS SELECT * FROM '{source}'"
                )
        schema_rows = connection.execute(f"DESCRIBE {query}").fetchall()
        dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype.lower()))
            for name, dtype, *_ in schema_rows
        ]
        return dtypes, connection.execute(query).fetchall()


def assert_matches_sql(actual: DataFrame, query: str, data_dir: str) -> None:
    expected_dtypes, expected_rows = run_sql(query, data_dir)
    assert actual.dtypes == expected_dtypes
    assert_same_rows(actual, expected_rows)


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order and comparing floats with a tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        if row != expected_row:
            assert len(row) == len(expected_row) and all(
                map(_is_close, row, expected_row)
            ), f"found {row}, expected {expected_row} ({len(actual_rows)} and {len(expected_rows)} rows)"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys, [
        f"{value + 0.0:.9e}" if isinstance(value, float) else "" for value in row
    ]


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

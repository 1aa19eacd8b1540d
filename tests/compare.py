"""Helpers for comparing a DataFrame with independently computed expected rows."""

import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from wattshed.sources.dataset import TABLE_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(query: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{Path(data_dir, table_name)}.parquet'"
            )
        result = connection.execute(query)
        return [column[0] for column in result.description], result.fetchall()


def collect_sql_rows(query: str, data_dir: str) -> list[dict]:
    columns, rows = run_sql(query, data_dir)
    return [dict(zip(columns, row, strict=True)) for row in rows]


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    columns, expected = run_sql(query, data_dir)
    assert df.columns == columns
    assert_rows_equal(df, expected)


def assert_rows_equal(
    df: DataFrame, expected: list[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing doubles within ``tolerance``."""
    actual = sorted((tuple(row.values()) for row in collect_rows(df)), key=_sort_key)
    assert len(actual) == len(expected)
    for row, expected_row in zip(actual, sorted(expected, key=_sort_key), strict=True):
        assert _values_match(
            row, expected_row, tolerance
        ), f"{row} differs from {expected_row}"


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, (list, tuple)):
        return all(
            _values_match(a, b, tolerance)
            for a, b in zip(actual, expected, strict=True)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance / 1000
        )
    return actual == expected


def _sort_key(row: tuple) -> tuple:
    exact_values = [
        repr(value) for value in row if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]

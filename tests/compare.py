"""Helpers for comparing Spark results with DuckDB results and with each other."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tests.markets import TABLES


def run_sql(query: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``folder`` and return its column names and rows."""
    with duckdb.connect() as conn:
        for table in TABLES.values():
            path = Path(table.path_in(folder))
            if path.exists():
                path_pattern = path / "*.parquet" if path.is_dir() else path
                conn.execute(
                    f"CREATE VIEW {table.name} AS FROM read_parquet('{path_pattern}')"
                )
        result = conn.sql(query)
        return result.columns, result.fetchall()


def assert_matches_sql(actual_df: DataFrame, query: str, folder: str) -> None:
    expected_columns, expected_rows = run_sql(query, folder)
    assert actual_df.columns == expected_columns
    assert_same_rows(actual_df.collect(), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for doubles since summation order varies."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert _is_close(
            actual_row, expected_row
        ), f"{actual_row} instead of {expected_row}"


def _sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    flattened = [
        x for value in row for x in (value if isinstance(value, list) else [value])
    ]
    return exact_values, [
        f"{round(x, 6) + 0:.9g}" for x in flattened if isinstance(x, float)
    ]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, list | tuple) and isinstance(wanted, list | tuple):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float | int):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted

"""Helpers for comparing DataFrames and lists of rows."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pytest
from pyspark.sql import DataFrame

from tests.support.folders import Rows


def collect_rows(data: DataFrame | Rows) -> Rows:
    """Collect a DataFrame as a list of dicts. Lists are returned unchanged."""
    return data.toArrow().to_pylist() if isinstance(data, DataFrame) else data


def select_columns(rows: Iterable[dict], columns: Sequence[str]) -> Rows:
    """Select the given columns from each row, filling missing columns with None."""
    return [{name: row.get(name) for name in columns} for row in rows]


def index_by_key(rows: DataFrame | Rows, *key: str) -> dict:
    """Index rows by key and assert that the key is unique. Composite keys become tuples."""
    rows = collect_rows(rows)
    rows_by_key = {
        tuple(map(row.get, key)) if key[1:] else row[key[0]]: row for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual: DataFrame | Rows, expected: DataFrame | Rows) -> None:
    """Assert that rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        sorted(collect_rows(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == {
                name: _approx_if_float(value) for name, value in expected_row.items()
            }
    assert len(actual) == len(expected)


def _row_sort_key(row: dict) -> list[str]:
    return [
        repr(value) for _, value in sorted(row.items()) if not isinstance(value, float)
    ]


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )

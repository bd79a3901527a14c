"""Helpers for comparing query results with expected rows, ignoring row order and allowing a float tolerance."""

import math
from datetime import UTC, datetime

import numpy as np


def collect_dicts(df):
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist(maps_as_pydicts="strict")


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(df, expected, tolerance=1e-9, may_be_empty=False):
    """Assert that a DataFrame's rows equal the expected tuples, in any order. An expected NaN is treated as null."""
    actual_rows = sorted(
        (_normalize_value(tuple(row.values())) for row in collect_dicts(df)),
        key=_row_sort_key,
    )
    expected_rows = sorted(
        (_normalize_value(row, nan_is_null=True) for row in expected), key=_row_sort_key
    )
    assert (
        expected_rows or may_be_empty
    ), "nothing is expected, so the comparison would prove nothing"
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _close(
            actual_row, expected_row, tolerance
        ), f"got {str(actual_row)[:700]}\nexpected {str(expected_row)[:700]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_value(value, nan_is_null=False):
    if isinstance(value, np.ndarray):
        value = value.ravel().tolist()
    elif isinstance(value, np.generic):
        value = value.item()
    elif isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, list | tuple):
        return [_normalize_value(item, nan_is_null) for item in value]
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return None if nan_is_null and value != value else value


def _row_sort_key(row):
    exact_values = [repr(value) for value in row if not isinstance(value, float | list)]
    return exact_values, [f"{value:.5f}" for value in row if isinstance(value, float)]


def _close(actual, expected, tolerance):
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected

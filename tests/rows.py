"""Helpers for comparing DataFrames with expected rows."""

from collections import Counter


def collect_tuples(df, *columns):
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(actual, expected):
    """Assert that both inputs contain the same rows, including duplicates, ignoring order."""
    actual_counts = Counter(
        actual if isinstance(actual, list) else collect_tuples(actual)
    )
    expected_counts = Counter(map(tuple, expected))
    assert (
        actual_counts == expected_counts
    ), f"unexpected: {list(actual_counts - expected_counts)[:3]}\nmissing: {list(expected_counts - actual_counts)[:3]}"


def get_physical_plan(df):
    """Return the physical plan as a string. After ``df`` is collected, this is the final adaptive (AQE) plan."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )

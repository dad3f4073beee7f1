"""Helpers for comparing Spark results with DuckDB reference queries."""

import math
import re
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime

import duckdb
from pyspark.sql import DataFrame

from halfstar.sources.schemas import TABLE_SCHEMAS

TOLERANCE = 1e-9


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run `sql` in DuckDB on the tables in `data_dir` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        relation = connection.sql(sql)
        return list(relation.columns), relation.fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC."""
    columns = [column.to_pylist() for column in df.toArrow().columns]
    return [tuple(map(_normalize_value, row)) for row in zip(*columns, strict=True)]


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = TOLERANCE,
) -> None:
    """Assert that the rows match, ignoring order and comparing floats within `tolerance`."""
    actual, expected = (
        sorted(
            collect_rows(rows) if isinstance(rows, DataFrame) else rows, key=_sort_key
        )
        for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected, strict=True):
        equal = all(
            _same(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert equal, f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that `df` has the same columns and rows as the result of `sql`."""
    columns, rows = run_sql(sql, data_dir)
    assert df.columns == columns, f"{df.columns} instead of {columns}"
    assert_same_rows(df, rows)


def physical_plan(df: DataFrame) -> str:
    """Return the initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    plan = physical_plan(df)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    ), plan
    global_window = r"Window .*\n(.*(Sort|WindowGroupLimit) .*\n)*.*SinglePartition"
    assert not re.search(global_window, plan), plan


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def _same(a, b, tolerance: float) -> bool:
    if isinstance(a, float) and b is not None:
        return a == b or abs(a - b) <= tolerance or (math.isnan(a) and math.isnan(b))
    return a == b


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first, so floating-point error cannot misalign rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (1, 0) if math.isnan(value) else (0, round(value, 7)) for value in floats
    ]

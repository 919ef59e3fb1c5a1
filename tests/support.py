"""Test helpers for comparing results, inspecting query plans and injecting job failures."""

from __future__ import annotations

import math
import tracemalloc
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from plumbline.sources import storage


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _order(row: Sequence) -> tuple:
    non_float_keys = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_keys, [
        (math.isnan(value), value) for value in row if isinstance(value, float)
    ]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        both_nan = math.isnan(one) and math.isnan(other)
        return both_nan or math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other and isinstance(one, float) == isinstance(other, float)


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
):
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual_rows, expected_rows = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_order,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    with connect_duckdb(data_dir) as connection:
        result = connection.execute(sql)
        assert actual.columns == [column[0] for column in result.description]
        assert_rows_equal(actual, result.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_exchanges_per_scan(df: DataFrame) -> list[int]:
    """Count the shuffle and broadcast exchanges above each file scan in the physical plan."""
    counts, ancestors = [], []
    for line in get_physical_plan(df).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        ancestors = [
            (level, ancestor) for level, ancestor in ancestors if level < depth
        ] + [(depth, node)]
        if node.startswith("FileScan"):
            counts.append(
                sum("Exchange" in ancestor.split()[0] for _, ancestor in ancestors)
            )
    return counts


def query(sql: str, data_dir: str | Path) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def measure_peak_bytes(action: Callable[[], object]) -> int:
    """Return the peak memory used by an action's Python objects and NumPy arrays in this process."""
    tracemalloc.start()
    try:
        action()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


@contextmanager
def stopping_before_record(in_folder: str = "") -> Iterator[None]:
    """Inject a failure between writing a load's rows and committing it; expect the block to raise."""
    original_publish = storage.publish_text

    def publish_or_fail(spark: SparkSession, folder: str, name: str, text: str) -> None:
        if folder.endswith(f"{in_folder}/_loads"):
            raise RuntimeError("stopped for the test")
        original_publish(spark, folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "publish_text", publish_or_fail)
        with pytest.raises(Exception, match="stopped for the test"):
            yield


def edit_distance(one: str, other: str) -> int:
    previous = list(range(len(other) + 1))
    for row, a in enumerate(one, 1):
        current = [row]
        for column, b in enumerate(other):
            replace = previous[column] + (a != b)
            delete = previous[column + 1]
            insert = current[-1]
            current.append(min(replace, delete + 1, insert + 1))
        previous = current
    return previous[-1]

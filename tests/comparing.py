"""Helpers for comparing Spark results with DuckDB SQL and expected rows computed in Python."""

from __future__ import annotations

import datetime as dt
import inspect
import io
import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager, redirect_stdout
from operator import itemgetter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _plain(value):
    if isinstance(value, dt.datetime) and value.tzinfo:
        return value.astimezone(dt.UTC).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, with timestamps as naive UTC regardless of the local time zone."""
    columns = (map(_plain, column.to_pylist()) for column in df.toArrow().columns)
    return list(zip(*columns))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text, from the root operator down to the scans."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def group_rows(rows: Iterable[dict], *columns: str) -> dict[object, list[dict]]:
    """Group rows by the given columns, preserving order. Multiple columns produce tuple keys."""
    groups = {}
    for row in rows:
        groups.setdefault(itemgetter(*columns)(row), []).append(row)
    return groups


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [f"{value:.6e}" for value in row if isinstance(value, float)]


def _same(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    local_rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    return sorted((tuple(map(_plain, row)) for row in local_rows), key=_sort_key)


def assert_rows(
    result: DataFrame | Iterable[tuple], expected: DataFrame | Iterable[tuple]
) -> None:
    """Assert that rows match in any order, including duplicates, with a tolerance for floats."""
    actual = _sort_rows(result)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = len(actual_row) == len(expected_row) and all(
            map(_same, actual_row, expected_row)
        )
        assert (
            matches
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def run_sql(sql: str, data_dir: str):
    """Return a DuckDB relation for a query over the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection.sql(sql)


def sql_path(query: Callable, name: str | None = None) -> Path:
    """Return the path of a query's reference SQL, in the ``sql`` directory next to its module."""
    return Path(inspect.getfile(query)).parent / "sql" / f"{name or query.__name__}.sql"


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, types and rows match the result of the reference SQL."""
    expected = run_sql(sql, data_dir)
    spark_types = (
        SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    )
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} != {expected_dtypes}"
    assert_rows(result_df, expected.fetchall())


@contextmanager
def shuffled_bytes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write bytes of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sizes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield sizes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    scala_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    scala_sc.listenerBus().waitUntilEmpty()
    status_store = scala_sc.statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stages = {
        stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
    }
    # In a long session, Spark evicts skipped stages first. They wrote no shuffle data.
    evicted = {stage for stage in stages if tracker.getStageInfo(stage) is None}
    assert len(evicted) <= sum(
        status_store.job(job_id).numSkippedStages() for job_id in job_ids
    )
    sizes += (
        status_store.lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stages - evicted
    )

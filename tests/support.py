"""Shared test helpers."""

from __future__ import annotations

import inspect
import io
import itertools
import math
import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import DataFrame, SparkSession

from changeweir import party
from changeweir.frames import create_dataframe
from changeweir.queries import discover_queries
from changeweir.session import STARTUP_SETTINGS

START_TIME = datetime(2024, 3, 1)
TODAY = date(2024, 12, 31)

# The suite runs thousands of tiny jobs, so JIT compilation costs more than execution.
_JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def create_local_session(scratch_dir: Path) -> SparkSession:
    """Get or create the test SparkSession, which retries a failed task once.

    The session time zone is deliberately not UTC, since results must not depend on it.
    """
    spark = SparkSession.getActiveSession() or (
        SparkSession.builder.master("local[*, 2]")
        .config(map=STARTUP_SETTINGS)
        .config("spark.driver.extraJavaOptions", _JAVA_OPTIONS)
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


def get_sample_data_dir(name: str) -> str:
    """Return the path of the named sample data directory."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(minutes: float | None) -> datetime | None:
    return None if minutes is None else START_TIME + timedelta(minutes=minutes)


def change(
    key,
    changed=0,
    arrived=...,
    name="Ada",
    dob="1990-01-01",
    country="US",
    deleted=False,
):
    """Build a synthetic party change record.

    Times are minutes after ``START_TIME``; ``arrived`` defaults to one minute after ``changed``.
    """
    if arrived is ...:
        arrived = (changed or 0) + 1
    return (key, at(changed), name, dob, country, deleted, at(arrived))


def changes(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, rows, party.CHANGE_SCHEMA)


def make_feed_row(batch_id: int, key, **values) -> tuple:
    """Build a synthetic feed row, which has a batch ID and no delete flag."""
    row = change(key, **values)
    return (batch_id, *row[:5], row[6])


def make_feed_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    return create_dataframe(spark, rows, party.FEED_SCHEMA)


def _to_hashable(value):
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def to_multiset(rows) -> Counter:
    """Return the rows of a DataFrame or list as a multiset."""
    return Counter(
        map(_to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def get_reference_sql(query_name: str) -> str | None:
    """Return the reference SQL from a built-in query's module, or None if it has none."""
    return getattr(
        inspect.getmodule(discover_queries()[query_name]),
        f"{query_name.upper()}_SQL",
        None,
    )


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the datasets in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = conn.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_same_rows(actual: list, expected: list, source: str = "") -> None:
    """Assert that the rows are equal as multisets, within a floating-point tolerance."""

    def sort_key(row) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert all(
            map(values_match, actual_row, expected_row)
        ), f"{source}: {tuple(actual_row)} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{source}: {len(actual)} rows, not {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    columns, expected = run_sql(data_dir, sql)
    assert df.columns == columns
    assert_same_rows(df.collect(), expected, data_dir)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Injected failure that aborts a job at a critical point."""


def crash(*_) -> None:
    raise SimulatedCrash("staged crash")


@contextmanager
def crashing(owner: object, method: str, after: int = 0) -> Iterator[None]:
    """Patch ``method`` to crash after ``after`` successful calls, and expect the block to fail."""
    original = getattr(owner, method)
    call_counter = itertools.count()

    def failing_method(*args, **kwargs):
        return original(*args, **kwargs) if next(call_counter) < after else crash()

    with _inject_failure(owner, method, failing_method):
        yield


@contextmanager
def crashing_after(owner: object, method: str) -> Iterator[None]:
    """Patch ``method`` to crash once its first call completes, and expect the block to fail."""
    original = getattr(owner, method)
    with _inject_failure(
        owner, method, lambda *args, **kwargs: crash(original(*args, **kwargs))
    ):
        yield


@contextmanager
def _inject_failure(owner: object, method: str, stand_in) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="staged crash"
    ):
        patch.setattr(owner, method, stand_in)
        yield

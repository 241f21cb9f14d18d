"""Tests that streams process each micro-batch in one pass, with consistent output for any input."""

from __future__ import annotations

import pytest
from changeweir.operators.layout import is_well_partitioned
from changeweir.party import CHANGE_SCHEMA, LAYERS
from changeweir.sources.tables import FolderTable
from changeweir.streaming.runner import RunningStream, StreamOptions
from tests.support import (
    change,
    settings,
)

EDGE_CASE_ROWS = 2 * [
    change("a"),
    change(""),
    change(None, None),
    change("b", name=None, dob=""),
]


@pytest.fixture
def options(folder) -> StreamOptions:
    return StreamOptions(folder / "checkpoint")


@pytest.fixture
def inbox(folder) -> FolderTable:
    return FolderTable(folder / "inbox", CHANGE_SCHEMA)


@pytest.fixture
def passed_on(folder, inbox) -> FolderTable:
    return FolderTable(folder / "passed_on", inbox.read().drop("ingested_at").schema)


@pytest.fixture
def jobs_per_stream(spark, monkeypatch) -> list[int]:
    """Return a list that records a stream's Spark job count after each ``wait`` call."""
    job_counts = []
    original_wait = RunningStream.wait
    tracker = spark.sparkContext.statusTracker()

    def wait_and_count_jobs(stream):
        original_wait(stream)
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        job_counts.append(len(tracker.getJobIdsForGroup(stream.query.runId)))

    monkeypatch.setattr(RunningStream, "wait", wait_and_count_jobs)
    return job_counts


def test_is_well_partitioned_rejects_small_oversized_and_unknown_size_partitions(
    spark, inbox
):
    inbox.append_rows(EDGE_CASE_ROWS)
    assert is_well_partitioned(inbox.read())
    assert not is_well_partitioned(
        spark.createDataFrame(inbox.read().rdd, inbox.schema)
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        assert is_well_partitioned(inbox.read())
        assert not is_well_partitioned(inbox.read().coalesce(1))
    inbox.append_rows(EDGE_CASE_ROWS)
    assert not is_well_partitioned(inbox.read())

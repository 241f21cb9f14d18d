"""Tests for stream shutdown, failure and restart. All messages, valid or corrupt, are synthetic."""

from __future__ import annotations

import json
import os
import time

import pytest

from changeweir import party
from changeweir.jobs.admission import QualityGate
from changeweir.operators.rules import Unique
from changeweir.party import CHANGE_SCHEMA, FEED_SCHEMA, LAYERS
from changeweir.sources.json_messages import MESSAGE_SCHEMA
from changeweir.sources.tables import FolderTable
from changeweir.streaming.gate import start_gate
from changeweir.streaming.runner import StreamOptions
from tests.support import TODAY, at


@pytest.fixture
def options(folder) -> StreamOptions:
    return StreamOptions(folder / "checkpoint")


@pytest.fixture
def inbox(folder) -> FolderTable:
    """Return a change table to use as a streaming source."""
    return FolderTable(folder / "inbox", CHANGE_SCHEMA)


@pytest.fixture
def topic(folder) -> FolderTable:
    return FolderTable(folder / "topic", MESSAGE_SCHEMA)


def make_quality_gate(folder, schema: str) -> QualityGate:
    return QualityGate(
        FolderTable(folder / "validated", schema), party.expectation_suite(TODAY)
    )


def make_message(offset: int, payload: str | None = None, **overrides) -> tuple:
    timestamp = "2024-03-01T10:00:00Z"
    defaults = {
        "name": "Ada",
        "dob": "1990-01-01",
        "source_updated_at": timestamp,
        "ingested_at": timestamp,
    }
    return 0, offset, at(offset), payload or json.dumps(defaults | overrides)


def test_quality_gate_keeps_running_on_unbounded_source(spark, folder):
    source_df = (
        spark.readStream.format("rate")
        .option("rowsPerSecond", 20)
        .load()
        .select("value")
    )
    gate = QualityGate(
        FolderTable(folder / "validated", source_df.schema), [Unique("rising", "value")]
    )
    stream = start_gate(
        source_df, gate, StreamOptions(folder / "checkpoint", "1 second"), "test"
    )
    try:
        deadline = time.monotonic() + 120
        while (
            stream.query.isActive
            and not gate.table.exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)
        assert stream.query.isActive
    finally:
        stream.query.stop()
    values = sorted(row.value for row in gate.table.read().collect())
    assert values and values == list(range(len(values)))

"""Tests for the daily client load, using date partition directories on disk."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from changeweir.frames import create_dataframe, run_concurrently
from changeweir.jobs.client_load import (
    FOLDER_COLUMN,
    ClientRun,
    RunCounts,
    client_table,
    compare_revisions,
    load_clients,
    reload_clients,
)
from changeweir.sources.datasets import SCHEMAS
from changeweir.sources.day_folders import DatePartitionFolders
from tests.support import at, to_multiset

MONDAY = date(2024, 3, 11)
TUESDAY = date(2024, 3, 12)
EXTRACT_SCHEMA = "note string, client_id int"


@pytest.fixture
def table(folder):
    return client_table(folder / "table", EXTRACT_SCHEMA)


def stage_delivery(
    folder, run_number: int, day: date, *client_ids
) -> tuple[DatePartitionFolders, ClientRun]:
    """Write one extract to a new landing area and return the area with the run that loads it.

    A higher ``run_number`` gives the run a later start time.
    """
    landing = DatePartitionFolders(folder / f"landing-{run_number}", FOLDER_COLUMN)
    extract_df = create_dataframe(
        folder.spark,
        [(f"note {run_number}", key) for key in client_ids],
        EXTRACT_SCHEMA,
    )
    extract_df.coalesce(1).write.parquet(str(landing.folder(day)))
    return landing, ClientRun(day, f"run-{run_number}", "test", at(run_number))


def load(table, delivery: tuple[DatePartitionFolders, ClientRun], job=load_clients):
    landing, run = delivery
    return job(landing, table, run)


def stored(table):
    return to_multiset(table.read().select("client_id", "ingestion_date", "run_id"))


def test_load_adds_audit_columns_and_is_idempotent(folder, table):
    delivery = stage_delivery(folder, 1, MONDAY, 7, 7, None)
    assert [load(table, delivery), load(table, delivery)] == [RunCounts(3, 1)] * 2
    assert to_multiset(table.read()) == to_multiset(
        [(7, MONDAY, "note 1", at(1), "run-1")]
    )


def test_later_run_upserts_clients_only_in_its_date_partition(folder, table):
    load(table, stage_delivery(folder, 1, MONDAY, 1, 2))
    load(table, stage_delivery(folder, 2, TUESDAY, 2))
    tuesday_files = table.read_partition(TUESDAY).inputFiles()
    assert load(table, stage_delivery(folder, 3, MONDAY, 2, 3)) == RunCounts(2, 4)
    monday_rows = [(1, MONDAY, "run-1"), (2, MONDAY, "run-3"), (3, MONDAY, "run-3")]
    assert stored(table) == to_multiset([*monday_rows, (2, TUESDAY, "run-2")])
    assert table.read_partition(TUESDAY).inputFiles() == tuesday_files


def test_reload_overwrites_partition_unless_extract_is_empty(folder, table):
    load(table, stage_delivery(folder, 1, MONDAY, 1, 2))
    assert load(table, stage_delivery(folder, 2, MONDAY, 2, None), reload_clients)
    assert not load(table, stage_delivery(folder, 3, MONDAY), reload_clients)
    assert stored(table) == to_multiset([(2, MONDAY, "run-2"), (None, MONDAY, "run-2")])


def test_skips_missing_partition_but_raises_on_corrupt_file(folder, table):
    landing, run = stage_delivery(folder, 1, MONDAY, 1)
    assert load_clients(landing, table, ClientRun(TUESDAY, "run", "test")) is None
    # Simulate a corrupt Parquet file.
    Path(str(landing.folder(MONDAY) / "cut-off.parquet")).write_text("not Parquet")
    with pytest.raises(Exception, match="cut-off.parquet"):
        load_clients(landing, table, run)
    assert not stored(table)


def test_concurrent_runs_for_same_date_match_serial_execution(spark, folder, table):
    deliveries = [
        stage_delivery(folder, run_number, MONDAY, 0, run_number)
        for run_number in (3, 2, 1)
    ]
    run_concurrently(spark, lambda delivery: load(table, delivery), deliveries)
    non_conflicting_rows = [
        (run_number, MONDAY, f"run-{run_number}") for run_number in (1, 2, 3)
    ]
    assert stored(table) == to_multiset([(0, MONDAY, "run-3"), *non_conflicting_rows])


def test_client_reappearing_in_later_revision_counts_as_added(spark):
    revisions = {1: {1: "a", 2: "b", 3: None}, 2: {2: "changed", 3: None}, 5: {1: "a"}}
    rows = [
        (MONDAY, revision, key, name, None, None, None, None)
        for revision, clients in revisions.items()
        for key, name in clients.items()
    ]
    diff_df = compare_revisions(
        create_dataframe(spark, rows, SCHEMAS["client_extracts"])
    )
    assert to_multiset(diff_df) == to_multiset(
        [(MONDAY, 2, 1, 0, 1, 1, 1), (MONDAY, 5, 2, 1, 2, 0, 0)]
    )

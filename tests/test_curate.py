"""Jobs that build, merge into and backfill the curated table."""

from __future__ import annotations

from datetime import date
from uuid import uuid4

import pytest
from pyspark.errors import UnsupportedOperationException
from pyspark.sql.functions import input_file_name

from changeweir import party
from changeweir.errors import ChecksFailedError, EmptyInputError
from changeweir.jobs.backfill import PROGRESS_SCHEMA, backfill, assert_row_count
from changeweir.jobs.curate import assert_matches_rebuild, curate, upsert_latest
from changeweir.operators.merge import upsert_overwrite
from changeweir.party import CHANGE_SCHEMA, CHANGE_SPEC
from changeweir.sources.catalog import BucketSpec, CatalogTable, temporary_views
from changeweir.sources.tables import FolderTable
from tests.support import (
    to_multiset,
    change,
    changes,
    crashing,
    get_query_plan,
    settings,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def target() -> str:
    return f"curated_{uuid4().hex}"


def curate_rows(spark, target: str, *rows: tuple, buckets: int | None = None) -> None:
    with temporary_views({"incoming": changes(spark, *rows)}):
        curate(spark, "incoming", target, CHANGE_SPEC, buckets=buckets)


def test_curate_creates_table_then_merges_idempotently(spark, target):
    curate_rows(
        spark, target, change("a", 1), change("a", 2), change("b", 1), change(None)
    )
    assert to_multiset(spark.table(target)) == to_multiset(
        [change("a", 2), change("b", 1)]
    )
    updates = [change("b", 3, deleted=True), change("c", 1)]
    for _ in range(2):
        curate_rows(spark, target, *updates)
        assert to_multiset(spark.table(target)) == to_multiset(
            [change("a", 2), *updates]
        )


def test_merge_preserves_bucketing_and_does_not_shuffle_target(spark, target):
    initial_rows = [change(f"k{n}") for n in range(100)]
    updates = [change(f"k{n}", 5) for n in range(30, 130)]
    curate_rows(spark, target, *initial_rows, buckets=4)
    curate_rows(spark, target, *updates)
    assert CatalogTable(spark, target).buckets() == BucketSpec(4, CHANGE_SPEC.keys)
    assert len(spark.table(target).inputFiles()) == 4
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        target_df = spark.table(target)
        updates_df = changes(spark, *updates)
        merged_df = upsert_overwrite(
            target_df, updates_df, CHANGE_SPEC.keys, max_broadcast_bytes=0
        )
        assert (
            get_query_plan(merged_df).count("Bucketed: true")
            == get_query_plan(merged_df).count("FileScan")
            > 0
        )
        assert to_multiset(merged_df) == to_multiset([*initial_rows[:30], *updates])


def test_empty_input_or_crash_leaves_table_unchanged(spark, target):
    with pytest.raises(EmptyInputError):
        curate_rows(spark, target, change(None))
    assert not spark.catalog.tableExists(target)
    changes(spark, change("a")).write.saveAsTable(target)
    with pytest.raises(EmptyInputError):
        curate_rows(spark, target)
    with crashing(FolderTable, "publish_version"):
        curate_rows(spark, target, change("a", 5))
    assert to_multiset(spark.table(target)) == to_multiset([change("a")])


@pytest.mark.parametrize("crash_in", [None, "publish_version", "finish_replacing"])
def test_merge_rewrites_only_affected_partitions(spark, target, crash_in):
    rows = [
        change("a", country=None),
        change("b", country="U/K"),
        change("c", country="IN"),
    ]
    changes(spark, rows[0], *rows).write.partitionBy("country").saveAsTable(target)
    updates = [change("a", 5, country="U/K"), change("d", country="CA")]

    def read_target():
        return spark.table(target).select(*changes(spark).columns)

    def list_india_partition_files() -> list:
        return (
            read_target().filter("country = 'IN'").select(input_file_name()).collect()
        )

    original_files = list_india_partition_files()
    if crash_in == "publish_version":
        with crashing(FolderTable, crash_in):
            curate_rows(spark, target, *updates)
        assert to_multiset(read_target()) == to_multiset([rows[0], *rows])
    elif crash_in:
        with crashing(CatalogTable, crash_in, after=1):
            curate_rows(spark, target, *updates)
    for _ in range(2):
        curate_rows(spark, target, *updates)
        assert to_multiset(read_target()) == to_multiset(
            [updates[0], *updates, *rows[1:]]
        )
    assert list_india_partition_files() == original_files


def test_non_parquet_table_delegates_to_merge_into(spark, target):
    changes(spark, change("a")).write.format("orc").saveAsTable(target)
    with pytest.raises(UnsupportedOperationException, match="MERGE INTO"):
        curate_rows(spark, target, change("a", 5))
    assert to_multiset(spark.table(target)) == to_multiset([change("a")])


def test_incorrect_table_fails_rebuild_checks(spark):
    changes_df = changes(spark, change("a", 1), change("a", 2, deleted=True))
    with pytest.raises(ChecksFailedError) as exc_info:
        assert_matches_rebuild(changes_df, changes(spark, change("a", 1)), CHANGE_SPEC)
    assert exc_info.value.failed == [
        "latest_time_chosen",
        "deletes_preserved",
        "second_run_equal",
    ]


def test_null_key_rows_are_quarantined_once_when_upsert_is_retried(spark, folder):
    target_table, quarantine = (
        FolderTable(folder / name, CHANGE_SCHEMA) for name in ("stored", "keyless")
    )
    initial_rows = [change("a", 5), change(None, 1)]
    target_table.replace(changes(spark, *initial_rows))
    updates_df = changes(spark, change("a", 1), change("b", 1), change(None, 2))
    with crashing(target_table, "publish_version"):
        upsert_latest(updates_df, target_table, quarantine, CHANGE_SPEC, "load")
    assert to_multiset(target_table.read()) == to_multiset(initial_rows)
    upsert_latest(updates_df, target_table, quarantine, CHANGE_SPEC, "load")
    assert to_multiset(target_table.read()) == to_multiset(
        [change("a", 5), change("b", 1)]
    )
    assert to_multiset(quarantine.read()) == to_multiset(
        [change(None, 1), change(None, 2)]
    )


def test_backfill_resumes_and_reprocesses_days_with_new_rows(spark, folder):
    curated = party.curated_table(folder / "curated")
    progress = FolderTable(folder / "progress", PROGRESS_SCHEMA)
    log = [
        change("a", 5),
        change("b", MINUTES_PER_DAY),
        change("a", 1, arrived=2 * MINUTES_PER_DAY),
    ]

    def run_backfill() -> list[date]:
        return backfill(
            changes(spark, *log), curated, progress, CHANGE_SPEC, days_per_step=1
        )

    with crashing(progress, "append_rows", after=1):
        run_backfill()
    assert run_backfill() == [date(2024, 3, 2), date(2024, 3, 3)]
    log.append(change("c", 7))
    assert run_backfill() == [date(2024, 3, 1)]
    assert to_multiset(curated.read()) == to_multiset(
        [change("a", 5), change("b", MINUTES_PER_DAY), change("c", 7)]
    )


def test_backfill_resumes_from_first_unprocessed_day(spark, folder):
    curated = party.curated_table(folder / "curated")
    progress = FolderTable(folder / "progress", PROGRESS_SCHEMA)
    changes_df = changes(
        spark, *[change(f"k{day % 9}", day * MINUTES_PER_DAY) for day in range(12)]
    )
    with crashing(curated, "merge", after=10):
        backfill(changes_df, curated, progress, CHANGE_SPEC)
    assert backfill(changes_df, curated, progress, CHANGE_SPEC) == [
        date(2024, 3, 11),
        date(2024, 3, 12),
    ]
    assert_row_count(curated, 9)
    with pytest.raises(ChecksFailedError):
        assert_row_count(curated, 12)

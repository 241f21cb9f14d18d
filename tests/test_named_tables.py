"""Tests that querying a catalog table by name returns its current rows after any job."""

from __future__ import annotations

from datetime import timedelta
from uuid import uuid4

import pytest
from pyspark.sql.functions import col, when

from changeweir import party
from changeweir.jobs.maintenance import compact, compact_partitions
from changeweir.jobs.retention import find_expired_folders, obsolete_files
from changeweir.queries import upkeep
from changeweir.sources.catalog import CatalogTable, create_namespace
from changeweir.sources.datasets import read_dataset
from changeweir.sources.tables import FolderTable
from tests.support import to_multiset, change, changes, crashing, get_query_plan

NO_GRACE_PERIOD = timedelta(0)


@pytest.fixture
def namespace(folder) -> str:
    return create_namespace(f"lake_{uuid4().hex}", folder)


def test_curated_table_has_one_row_per_key_with_pending_batches(
    spark, folder, namespace
):
    curated = party.curated_table(folder / "curated", namespace=namespace)
    curated.merge(changes(spark, change("a", 5), change("b", 5), change("c", 5)))
    curated.merge(changes(spark, change("a", 9), change("b", 1), change("d", 1)))
    expected = to_multiset(
        [change("a", 9), change("b", 5), change("c", 5), change("d", 1)]
    )
    for step in (lambda: None, lambda: compact(curated.storage), curated.fold):
        step()
        assert to_multiset(spark.table(f"{namespace}.curated")) == expected


def test_only_partitions_above_file_limit_are_compacted(spark, folder, namespace):
    table = CatalogTable(spark, f"{namespace}.days", folder / "days")
    day = when(col("id") < 20, 1).when(col("id") % 2 == 0, 2)
    df = spark.range(0, 60, 1, 6).withColumn("day", day)
    table.create_partitioned(df, ["day"])
    original_files = set(table.read().inputFiles())
    with crashing(FolderTable, "publish_version"):
        compact_partitions(table, file_limit=2)
    assert set(table.read().inputFiles()) == original_files

    reports = compact_partitions(table, file_limit=2)
    file_counts = {
        report.values: (report.files_before, report.files_after) for report in reports
    }
    assert file_counts == {("1",): (2, 2), ("2",): (4, 1), (None,): (4, 1)}
    assert len(original_files & set(table.read().inputFiles())) == 2
    assert "PartitionFilters: [array" in get_query_plan(
        table.read().filter(table.in_partitions([("2",)]))
    )
    assert to_multiset(table.read()) == to_multiset(df)


def test_current_catalog_table_location_never_expires(spark, folder, namespace):
    table = CatalogTable(spark, f"{namespace}.plain", folder / "plain")
    table.create(spark.range(1))
    backing_table = FolderTable.existing(table.storage)
    backing_table.replace(spark.range(2))
    assert find_expired_folders(backing_table, NO_GRACE_PERIOD) == []
    table.replace(spark.range(3))
    assert [
        path.name for path in find_expired_folders(backing_table, NO_GRACE_PERIOD)
    ] == ["version=1", "version=2"]


def test_version_is_superseded_once_all_its_partitions_are_replaced(
    spark, folder, namespace
):
    table = CatalogTable(spark, f"{namespace}.days", folder / "days")
    df = spark.range(2).withColumn("day", col("id"))
    table.create_partitioned(df, ["day"])
    for days, expected_superseded in [
        ("01", []),
        ("0", []),
        ("1", [f"{table.storage}/version=1"]),
    ]:
        table.replace_partitions(df, {(day,): 1 for day in days})
        assert FolderTable.existing(table.storage).superseded() == expected_superseded
    assert to_multiset(table.read()) == to_multiset(df)


def test_retention_job_copies_each_row_exactly_once(spark, data_dir):
    feed_rows = read_dataset(spark, data_dir, "party_feed").collect()
    batch_ids = sorted({row.batch_id for row in feed_rows})
    early_row_count = sum(
        row.batch_id in batch_ids[: len(batch_ids) // 2] for row in feed_rows
    )
    stages = upkeep.table_retention_job(spark, data_dir).collect()
    assert {stage.raw_rows for stage in stages} == {len(feed_rows)}
    assert [stage.copied_rows for stage in stages] == [
        early_row_count,
        early_row_count,
        early_row_count,
        len(feed_rows),
    ]
    unread_batch_count = len(batch_ids) - len(batch_ids) // 2
    assert [stage.obsolete_files for stage in stages] == [
        len(batch_ids),
        len(batch_ids),
        unread_batch_count,
        0,
    ]


def test_scheduled_maintenance_compacts_only_tables_above_file_limit(spark, data_dir):
    rows = upkeep.scheduled_maintenance_job(spark, data_dir, (1000, 1)).collect()
    assert [row[1:4] for row in rows[:3]] == [row[1:4] for row in rows[3:]]
    assert rows[0].row_count == rows[1].row_count + rows[2].row_count
    for row in rows:
        assert row.compacted == (row.files_before > row.file_limit)
        assert row.files_after == (1 if row.compacted else row.files_before)

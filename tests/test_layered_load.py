"""Bulk loads write to every catalog table exactly once, without unnecessary shuffles or scans."""

from __future__ import annotations

from uuid import uuid4

import pytest
from pyspark.sql.functions import broadcast, col, xxhash64

from changeweir import party
from changeweir.jobs.layered_load import append_to_layers
from changeweir.jobs.sized_writes import append_prepartitioned
from changeweir.plans.sizing import MIB, estimate_num_tasks
from changeweir.queries import upkeep
from changeweir.sources.catalog import CatalogTable, create_namespace
from changeweir.sources.file_stats import FileStats
from changeweir.sources.layer_tables import layer_tables
from changeweir.sources.tables import FolderTable
from tests.support import (
    TODAY,
    assert_matches_sql,
    to_multiset,
    change,
    changes,
    crashing,
    get_query_plan,
)

CHANGE_LOG = [
    change("a", -9),
    change("b", -9),
    change("a", 5),
    change("c", 5, country="XX"),
    change(None),
]
EDGE_CASE_CHANGES = 2 * [
    change("a", None),
    change("b", 7, None, name=None),
    change(""),
    change(None, None),
]


@pytest.fixture
def layers(spark):
    return party.layers(TODAY, col("ingested_at"))


@pytest.fixture
def tables(folder, layers):
    namespace = create_namespace(f"lake_{uuid4().hex}", folder)
    return layer_tables(folder, party.CHANGE_SCHEMA, layers, namespace)


def count_rows_per_table(spark, tables) -> list[int]:
    return [spark.table(table.name).count() for table in tables.values()]


def test_small_partitions_are_coalesced_in_every_layer_without_shuffle(
    spark, layers, tables, monkeypatch
):
    plans, original_stage = [], FolderTable.stage

    def spy_stage(table, df, *args):
        plans.append(get_query_plan(df))
        original_stage(table, df, *args)

    monkeypatch.setattr(FolderTable, "stage", spy_stage)
    fragmented_df = (
        spark.range(0, 20, 1, 20)
        .crossJoin(broadcast(changes(spark, *CHANGE_LOG)))
        .drop("id")
    )
    append_to_layers(fragmented_df, layers, tables, "load")
    assert len(plans) >= len(layers)
    assert not any(" Exchange " in plan for plan in plans)
    assert to_multiset(tables[party.LAYERS.bronze].read()) == to_multiset(
        20 * CHANGE_LOG
    )
    assert count_rows_per_table(spark, tables) == [100, 100, 60, 40, 60]
    assert [table.files().count() for table in tables.values()] == [1] * 5


def test_retried_load_completes_all_layers_and_is_idempotent(spark, layers, tables):
    changes_df = changes(spark, *CHANGE_LOG)
    with crashing(tables[party.LAYERS.enriched], "_add_partitions"):
        append_to_layers(changes_df, layers, tables, "load")
    for _ in range(2):
        append_to_layers(changes_df, layers, tables, "load")
        assert count_rows_per_table(spark, tables) == [5, 5, 3, 2, 3]


def test_single_partition_load_is_split_into_files_of_target_size(spark, folder):
    df = spark.range(0, 40_000, 1, 1).select(xxhash64("id").alias("id"))
    table = FolderTable(folder, df.schema)
    assert append_prepartitioned(df, table, "load", target_bytes=64_000)
    assert FileStats.of(table.files()).suit(64_000)
    assert to_multiset(table.read()) == to_multiset(df)
    assert folder.names() == ["load=load"]


@pytest.mark.parametrize("mib, tasks", [(0, 1), (10, 3), (250, 12), (6400, 50)])
def test_task_count_scales_with_input_size_and_uses_available_cores(mib, tasks):
    assert estimate_num_tasks(mib * MIB, cores=12) == tasks


def test_catalog_tables_use_zstd_and_have_no_pending_loads_when_queried(
    spark, tmp_path, monkeypatch
):
    namespace = f"lake_{uuid4().hex}"
    folder_counts = []
    input_files = []
    original_stash = upkeep.stash

    def spy_stash(report_df, label):
        curated_path = CatalogTable(
            spark, f"{namespace}.{party.CURATED}_folders"
        ).location()
        folder_counts.append(len(FolderTable.existing(curated_path).snapshot().current))
        input_files.extend(report_df.inputFiles())
        return original_stash(report_df, label)

    monkeypatch.setattr(upkeep, "stash", spy_stash)
    changes(spark, *CHANGE_LOG).write.parquet(str(tmp_path / "party_deltas.parquet"))
    report_df = upkeep.named_tables_job(spark, str(tmp_path), namespace)
    assert_matches_sql(report_df, str(tmp_path), upkeep.NAMED_TABLES_JOB_SQL)
    assert folder_counts == [1, 1, 1]
    assert {path.split(".")[-2] for path in input_files} == {"zstd"}


def test_bulk_merge_scans_source_and_curated_table_once_each(
    spark, tmp_path, monkeypatch
):
    scan_counts = []
    original_stage = FolderTable.stage

    def spy_stage(table, df, *args):
        if table.path.name == party.CURATED:
            scan_counts.append(get_query_plan(df).count("FileScan"))
        original_stage(table, df, *args)

    monkeypatch.setattr(FolderTable, "stage", spy_stage)
    changes(spark, *CHANGE_LOG, *EDGE_CASE_CHANGES).write.parquet(
        str(tmp_path / "party_deltas.parquet")
    )
    report_df = upkeep.named_tables_job(spark, str(tmp_path))
    assert_matches_sql(report_df, str(tmp_path), upkeep.NAMED_TABLES_JOB_SQL)
    assert scan_counts == [1, 2]


@pytest.mark.parametrize("load", [EDGE_CASE_CHANGES, []], ids=["odd", "empty"])
def test_load_size_controls_deferred_compaction_without_changing_results(
    spark, folder, load
):
    small_table, bulk_table = (
        party.curated_table(folder / name) for name in ("small", "bulk")
    )
    for curated, load_bytes, expected_folder_count in (small_table, 1, 2), (
        bulk_table,
        MIB,
        1,
    ):
        curated.merge(changes(spark, *CHANGE_LOG), "first")
        curated.merge(changes(spark, *load), "second", load_bytes)
        assert len(curated.storage.snapshot().current) == expected_folder_count
    assert to_multiset(bulk_table.read()) == to_multiset(small_table.read())
    bulk_table.merge(changes(spark, *load), "second", MIB)
    assert to_multiset(bulk_table.read()) == to_multiset(small_table.read())

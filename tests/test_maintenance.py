"""Tests that compaction, range partitioning and size-targeted writes preserve all rows."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sha2

from changeweir.errors import MaintenanceError
from changeweir.jobs.maintenance import compact, rewrite_range_partitioned
from changeweir.jobs.sized_writes import append_sized, write_sized
from changeweir.operators.layout import resize_partitions_evenly
from changeweir.plans.sizing import MIB, estimate_num_partitions, session_settings
from changeweir.queries import files
from changeweir.queries.common import read_deltas
from changeweir.sources.file_stats import FileStats
from changeweir.sources.tables import FolderTable
from tests.brute_force import nulls_lowest
from tests.support import to_multiset, crashing, get_query_plan, settings

# Scaled down from 128 MiB in production. Roughly 1,000 rows of ``make_incompressible_df``.
TARGET_FILE_BYTES = 70_000


@pytest.fixture
def table(folder) -> FolderTable:
    return FolderTable(folder / "a table", "id bigint, text string")


def make_incompressible_df(
    spark, start: int, end: int, num_partitions: int
) -> DataFrame:
    """Return incompressible rows spread across ``num_partitions`` partitions."""
    id_hash = sha2(col("id").cast("string"), 256)
    return (
        spark.range(start, end).withColumn("text", id_hash).repartition(num_partitions)
    )


def read_ids(table: FolderTable) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def have_disjoint_ranges(table: FolderTable) -> bool:
    ranges = (
        table.read()
        .groupBy("_metadata.file_path")
        .agg(F.min("id"), F.max("id"))
        .collect()
    )
    return all(
        prev[1] < curr[0] for prev, curr in pairwise(sorted(row[1:] for row in ranges))
    )


def test_compaction_merges_small_files_and_skips_large_files(spark, table):
    table.append(make_incompressible_df(spark, 0, 2000, 1), "large: 100%")
    (large_file,) = table.read().inputFiles()
    table.append(make_incompressible_df(spark, 2000, 2200, 12), "small")
    first = compact(table, TARGET_FILE_BYTES)
    second = compact(table, TARGET_FILE_BYTES)
    assert (first.files_removed, first.files_added, first.files_skipped) == (12, 1, 1)
    assert (second.files_removed, second.files_added, second.files_skipped) == (0, 0, 2)
    assert first.after.total_bytes == first.before.max_file_bytes + first.bytes_written
    assert large_file in table.read().inputFiles()
    assert table.superseded() == [str(table.path / "load=small")]
    assert read_ids(table) == list(range(2200))


def test_compaction_supports_file_count_threshold_and_clustering(spark, table):
    table.append(make_incompressible_df(spark, 0, 3000, 10))
    assert compact(table, TARGET_FILE_BYTES, only_above_files=10).files_removed == 0
    assert (
        compact(
            table, TARGET_FILE_BYTES, only_above_files=9, cluster_by=["id"]
        ).files_added
        > 1
    )
    assert have_disjoint_ranges(table)
    assert read_ids(table) == list(range(3000))


@pytest.mark.parametrize(
    "partitions, at_most, expected", [(9, 7, 5), (40, 4, 4), (3, 3, 3)]
)
def test_resize_coalesces_partitions_without_shuffle(
    spark, partitions, at_most, expected
):
    resized_df = resize_partitions_evenly(spark.range(0, 100, 1, partitions), at_most)
    assert resized_df.rdd.getNumPartitions() == expected
    assert "Exchange" not in get_query_plan(resized_df)


def test_failed_compaction_or_rewrite_leaves_table_unchanged(spark, table):
    table.append(make_incompressible_df(spark, 0, 50, 5))
    before = table.snapshot().version, FileStats.of(table.files())
    for job in (compact, lambda table: rewrite_range_partitioned(table, ["id"])):
        with crashing(table, "publish_version"):
            job(table)
    assert (table.snapshot().version, FileStats.of(table.files())) == before
    assert read_ids(table) == list(range(50))


def test_compaction_preserves_rows_regardless_of_file_name_and_size(
    spark, tmp_path, folder, table
):
    make_incompressible_df(spark, 0, 3000, 1).write.parquet(str(folder / "theirs"))
    next((tmp_path / "theirs").glob("*.parquet")).rename(
        tmp_path / "theirs" / "000000_0"
    )
    make_incompressible_df(spark, 3000, 3030, 5).write.parquet(
        str(folder / "theirs"), "append"
    )
    table.adopt(folder / "theirs")
    assert compact(table, TARGET_FILE_BYTES).files_removed == 6
    assert read_ids(table) == list(range(3030))


def test_write_sized_normally_writes_once(spark, table, monkeypatch):
    original_stage, writes = table.stage, []
    monkeypatch.setattr(
        table, "stage", lambda *args: writes.append(original_stage(*args))
    )
    assert (
        write_sized(
            make_incompressible_df(spark, 0, 6000, 3), table, TARGET_FILE_BYTES
        ).file_count
        > 3
    )
    assert len(writes) == 1


def test_write_sized_raises_on_unachievable_target_size(spark, table):
    with pytest.raises(MaintenanceError):
        write_sized(make_incompressible_df(spark, 0, 1, 1), table, target_bytes=300)
    assert not table.exists()


def test_append_sized_skips_empty_and_duplicate_loads(spark, table):
    loads = [(50, "first"), (9, "first"), (0, "empty")]
    added_stats = [
        append_sized(make_incompressible_df(spark, 0, num_rows, 20), table, load_id)
        for num_rows, load_id in loads
    ]
    assert [stats.file_count for stats in added_stats] == [1, 0, 0]
    assert FileStats.of(table.files()) == added_stats[0]


def test_append_each_writes_one_file_per_load(spark, table):
    table.append_each(make_incompressible_df(spark, 0, 600, 20), col("id") % 3)
    assert FileStats.of(table.files()).file_count == 3


@pytest.mark.parametrize(
    "advised_bytes",
    [TARGET_FILE_BYTES // 10, TARGET_FILE_BYTES * 3 // 5, 40 * TARGET_FILE_BYTES],
)
def test_write_sized_corrects_inaccurate_size_estimate(spark, table, advised_bytes):
    with settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advised_bytes)}
    ):
        stats = write_sized(
            make_incompressible_df(spark, 0, 6000, 30), table, TARGET_FILE_BYTES
        )
    assert stats == FileStats.of(table.files())
    assert stats.max_file_bytes <= 2 * TARGET_FILE_BYTES
    assert stats.file_count <= 1 + 2 * stats.total_bytes / TARGET_FILE_BYTES
    assert read_ids(table) == list(range(6000))


def test_write_sized_respects_max_files(spark, table):
    assert (
        write_sized(
            make_incompressible_df(spark, 0, 6000, 6),
            table,
            TARGET_FILE_BYTES,
            max_files=2,
        ).file_count
        == 2
    )


def test_partition_count_scales_with_input_size():
    assert estimate_num_partitions(0) == 1
    assert session_settings(60 * 1024 * MIB)["spark.sql.shuffle.partitions"] == "480"


def test_clustered_append_colocates_keys_within_file_limit(spark, data_dir):
    rows = files.key_clustered_append(spark, data_dir, files=3).collect()
    expected_counts = Counter(
        row.party_key for row in read_deltas(spark, data_dir).collect()
    )
    assert {row.party_key: row.record_count for row in rows} == expected_counts
    assert all(row.file_count == 1 for row in rows)
    assert len({row.file_name for row in rows}) <= 3


def test_range_rewrite_preserves_rows_and_orders_files_by_key(spark, data_dir):
    rows = files.key_range_rewrite(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in rows) == to_multiset(
        read_deltas(spark, data_dir)
    )
    file_key_pairs = sorted((row.file_no, nulls_lowest(row.party_key)) for row in rows)
    assert all(prev[1] <= curr[1] for prev, curr in pairwise(file_key_pairs))
    assert len({row.file_no for row in rows}) == (8 if rows else 0)


def test_small_curated_table_is_written_as_single_file(spark, data_dir):
    (stats,) = files.sized_curated_write(spark, data_dir).collect()
    keys = {row.party_key for row in read_deltas(spark, data_dir).collect()} - {None}
    assert (stats.row_count, stats.file_count) == (len(keys), 1)
    assert stats.total_bytes == stats.max_file_bytes > 0

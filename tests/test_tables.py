"""Tests that table writes are atomic under failures and concurrent writers."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col

from changeweir import party
from changeweir.errors import WriteConflictError
from changeweir.frames import collect_control_rows, create_dataframe, run_concurrently
from changeweir.jobs.maintenance import compact
from changeweir.sources.paths import SharedPath, StagingPath
from changeweir.sources.scratch import scratch_root, stash
from changeweir.sources.tables import FolderTable, PartitionedTable
from tests.support import SimulatedCrash, to_multiset, change, changes, crash


@pytest.fixture
def table(folder) -> FolderTable:
    return FolderTable(folder / "table", "id bigint")


def read_ids(table) -> list[int]:
    return sorted(row.id for row in table.read().collect())


def test_table_is_empty_before_first_write(table):
    assert not table.exists()
    assert read_ids(table) == []
    with pytest.raises(FileNotFoundError):
        FolderTable.existing(table.path)


def test_append_is_idempotent_per_load_id_even_after_rewrite(spark, table):
    load_id = "odd/name=%2F {a,b}*"
    assert table.append(spark.range(2), load_id)
    assert not table.append(spark.range(2), load_id)
    table.update(lambda df: df.filter("id > 0"))
    assert not table.append(spark.range(2), load_id)
    assert read_ids(FolderTable.existing(table.path)) == [1]


def test_failed_write_is_rolled_back_and_can_be_retried(spark, table):
    table.append(spark.range(1), "first")
    with pytest.raises(SimulatedCrash):
        table.append(spark.range(1, 3), "second", audit=crash)
    with pytest.raises(SimulatedCrash):
        table.replace(spark.range(9), audit=crash)
    assert table.path.names() == ["load=first"]
    table.append(spark.range(1, 3), "second")
    assert read_ids(table) == [0, 1, 2]


def test_uncommitted_files_are_invisible_to_readers(spark, table):
    table.append(spark.range(1), "first")
    table.stage(spark.range(5), StagingPath(table.path))
    assert read_ids(table) == [0]
    assert spark.read.parquet(str(table.path)).count() == 1


def test_task_retries_do_not_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("lost task")

    table.append(
        spark.range(0, 100, 1, 2).mapInArrow(fail_first_attempt, "id bigint"), "load"
    )
    assert read_ids(table) == list(range(100))


def test_concurrent_appends_with_same_load_id_commit_exactly_once(spark, table):
    committed = run_concurrently(
        spark, lambda n: table.append(spark.range(n, n + 1), "same"), range(6), 6
    )
    assert read_ids(table) == [n for n in range(6) if committed[n]]
    assert sum(committed) == 1


def test_concurrent_updates_are_not_lost(spark, table):
    def add_row(n: int) -> None:
        table.update(lambda df: df.unionByName(spark.range(n, n + 1, 1, 1)))

    run_concurrently(spark, add_row, range(4))
    assert read_ids(table) == [0, 1, 2, 3]


def test_replace_preserves_later_loads_and_rejects_stale_snapshot(spark, table):
    table.append(spark.range(1), "early")
    base_snapshot = table.snapshot()
    snapshot_df = table.read()
    table.append(spark.range(5, 6), "late")
    table.replace(spark.range(1, 2), base_snapshot)
    with pytest.raises(WriteConflictError):
        table.replace(spark.range(9), base_snapshot)
    assert read_ids(table) == [1, 5]
    assert to_multiset(snapshot_df) == to_multiset([(0,)])
    assert table.superseded() == [str(table.path / "load=early")]


def test_append_each_adds_new_loads_and_skips_existing(spark, table):
    table.append(spark.range(1), "a:b")
    df = create_dataframe(
        spark, [(1, "a:b"), (2, "c d"), (3, "c d")], "id bigint, origin string"
    )
    assert table.append_each(df, col("origin")) == ["c d"]
    assert read_ids(table) == [0, 2, 3]
    assert table.read_loads(["c d", "absent"]).count() == 2


def test_update_does_not_modify_external_files(spark, folder, table):
    spark.range(3).write.parquet(str(folder / "theirs"))
    original_files = (folder / "theirs").names()
    table.adopt(folder / "theirs")
    table.update(lambda df: df.filter("id > 0"))
    assert read_ids(table) == [1, 2]
    assert (folder / "theirs").names() == original_files


def test_partition_writes_leave_other_partitions_unchanged(spark, folder):
    table = PartitionedTable(folder, "id bigint, day int", "day")
    table.overwrite_partitions(
        create_dataframe(spark, [(1, 1), (2, 2), (3, 3)], table.schema)
    )
    first_day_files = table.read_partition(1).inputFiles()
    assert table.overwrite_partitions(
        create_dataframe(spark, [(20, 2)], table.schema)
    ) == ["2"]
    table.update_partition(3, lambda df: df.withColumn("id", col("id") * 10))
    assert to_multiset(table.read()) == to_multiset([(1, 1), (20, 2), (30, 3)])
    assert table.read_partition(1).inputFiles() == first_day_files


def test_small_batch_is_merged_without_rewrite_and_survives_compaction(spark, folder):
    curated = party.curated_table(folder)
    rows = [change(f"key-{n}", n, name=f"name-{n}") for n in range(3000)]
    curated.merge(changes(spark, *rows))
    rows[0] = change("key-0", 9, deleted=True)
    curated.merge(changes(spark, rows[0], change("key-5", 1)))
    assert curated.storage.snapshot().version == 1
    assert to_multiset(curated.read()) == to_multiset(rows)
    assert compact(curated.storage).files_added == 1
    assert to_multiset(curated.read()) == to_multiset(rows)
    curated.fold()
    assert to_multiset(curated.storage.read()) == to_multiset(rows)


def test_filesystem_without_atomic_rename_is_rejected(spark):
    # The bucket is a placeholder and is never accessed.
    with pytest.raises(OSError, match="does not rename atomically"):
        FolderTable(SharedPath(spark, "s3a://made-up/table"), "id bigint").append(
            spark.range(1)
        )


def test_stash_materializes_to_session_checkpoint_dir(spark):
    checkpoint_uri = Path(
        spark.conf.get("spark.checkpoint.dir").removeprefix("file:")
    ).as_uri()
    files = stash(spark.range(3), "numbers").inputFiles()
    assert files and all(file.startswith(checkpoint_uri) for file in files)


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_control_rows_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 2 runs"):
        collect_control_rows(spark.range(3), "runs", limit=2)

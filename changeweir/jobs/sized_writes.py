"""Write files of a target size, even though the encoded size is only known after writing."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring_index

from changeweir.errors import MaintenanceError
from changeweir.operators.layout import rebalance_by_size, resize_partitions
from changeweir.plans.sizing import (
    TARGET_BYTES,
    estimate_num_partitions,
    estimate_num_tasks,
)
from changeweir.session import default_settings
from changeweir.sources.file_stats import FileStats
from changeweir.sources.paths import StagingPath, list_data_files
from changeweir.sources.tables import FolderTable

# Repartitioning changes the encoded sizes again. If this many rewrites fail, more won't help.
_MAX_CORRECTIONS = 4


def write_sized(
    df: DataFrame,
    table: FolderTable,
    target_bytes: int = TARGET_BYTES,
    max_files: int | None = None,
) -> FileStats:
    """Overwrite the table with ``df``, in at most ``max_files`` files of about ``target_bytes``.

    Sizes are checked with ``FileStats.suit``. Raises ``MaintenanceError`` and publishes nothing if
    the target cannot be met for any reason other than ``max_files``, for example because a single
    row exceeds the maximum file size.
    """
    base_snapshot = table.snapshot()
    with _stage_sized_files(df, table, target_bytes, max_files or math.inf) as (
        staging_path,
        stats,
    ):
        table.publish_version(staging_path, base_snapshot)
    return stats


def append_sized(
    df: DataFrame, table: FolderTable, load_id: object, target_bytes: int = TARGET_BYTES
) -> FileStats:
    """Append a load with the same file sizing as ``write_sized``. Skip empty or duplicate loads."""
    if table.has_load(load_id) or df.isEmpty():
        return FileStats()
    with _stage_sized_files(df, table, target_bytes, math.inf) as (staging_path, stats):
        return (
            stats if table.publish_loads(staging_path, {load_id: None}) else FileStats()
        )


def append_prepartitioned(
    df: DataFrame, table: FolderTable, load_id: object, target_bytes: int = TARGET_BYTES
) -> bool:
    """Append a load as one file per task. Return False without writing if the load already exists.

    This avoids a shuffle. The load is repartitioned before publishing only if it produces at least
    twice as many files as its size requires, or a file larger than twice the target size.
    """
    parallelism = table.spark.sparkContext.defaultParallelism
    with ExitStack() as stack:
        staging_path = stack.enter_context(StagingPath(table.path))
        if not table.has_load(load_id):
            table.stage(df, staging_path)
            stats = FileStats.of(
                list_data_files(table.spark, [staging_path / "*.parquet"])
            )
            num_partitions = estimate_num_tasks(
                stats.total_bytes, parallelism, target_bytes
            )
            if (
                stats.file_count >= 2 * num_partitions
                or stats.max_file_bytes > 2 * target_bytes
            ):
                staged_df = table.read_staged(staging_path)
                staging_path = stack.enter_context(StagingPath(table.path))
                table.stage(resize_partitions(staged_df, num_partitions), staging_path)
        return bool(table.publish_loads(staging_path, {load_id: None}))


@contextmanager
def _stage_sized_files(
    df: DataFrame, table: FolderTable, target_bytes: int, limit: float
) -> Iterator[tuple[StagingPath, FileStats]]:
    """Stage ``df`` in partitions sized by AQE, then rewrite the files that miss the target size."""
    aqe_settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(3 * target_bytes // 2),
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(
            target_bytes // 4
        ),
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with ExitStack() as stack:
        staging_path = stack.enter_context(StagingPath(table.path))
        with default_settings(df.sparkSession, aqe_settings):
            table.stage(rebalance_by_size(df), staging_path)
        for attempt in range(_MAX_CORRECTIONS + 1):
            files_df = list_data_files(table.spark, [staging_path / "*.parquet"])
            stats = FileStats.of(files_df)
            is_capped = (
                estimate_num_partitions(stats.total_bytes, target_bytes)
                >= limit
                == stats.file_count
            )
            if is_capped or (stats.suit(target_bytes) and stats.file_count <= limit):
                break
            if attempt == _MAX_CORRECTIONS:
                raise MaintenanceError(
                    f"{stats} does not suit files of {target_bytes} bytes"
                )
            rewrite_path = stack.enter_context(StagingPath(table.path))
            if stats.total_bytes >= limit * target_bytes / 2:
                num_partitions = min(
                    estimate_num_partitions(stats.total_bytes, target_bytes), limit
                )
                table.stage(
                    table.read_staged(staging_path).repartition(num_partitions),
                    rewrite_path,
                )
            else:
                _rewrite_missized_files(
                    table, files_df, staging_path, rewrite_path, target_bytes
                )
            staging_path = rewrite_path
        yield staging_path, stats


def _rewrite_missized_files(
    table: FolderTable,
    files_df: DataFrame,
    staging_path: StagingPath,
    rewrite_path: StagingPath,
    target_bytes: int,
) -> None:
    size_bounds = target_bytes // 2, 2 * target_bytes
    in_range = col("size_bytes").between(*size_bounds)
    num_partitions = estimate_num_partitions(
        FileStats.of(files_df.filter(~in_range)).total_bytes, target_bytes
    )
    rewrite_df = table.read_staged(staging_path).filter(
        ~col("_metadata.file_size").between(*size_bounds)
    )
    table.stage(rewrite_df.repartition(num_partitions), rewrite_path)
    retained_files_df = files_df.filter(in_range).select(
        substring_index("file_path", "/", -1)
    )
    rewrite_path.take_from(
        staging_path,
        (name for (name,) in rebalance_by_size(retained_files_df).toLocalIterator()),
    )

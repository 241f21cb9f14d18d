"""Table compaction and clustering. Row data never changes, and tables stay readable throughout."""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from changeweir.errors import MaintenanceError
from changeweir.frames import run_concurrently
from changeweir.operators.layout import resize_partitions_evenly, range_partition_by_key
from changeweir.plans.sizing import (
    COMPACTION_FILE_THRESHOLD,
    DEFAULT_NUM_FILES,
    SMALL_FILE_BYTES,
    TARGET_BYTES,
    estimate_num_partitions,
)
from changeweir.sources.catalog import CatalogTable
from changeweir.sources.file_stats import FileStats, folder_stats, partition_stats
from changeweir.sources.latest_table import RESOLVED
from changeweir.sources.paths import list_data_files
from changeweir.sources.tables import FolderTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CompactionReport:
    """Metrics for one compaction run."""

    path: str
    before: FileStats
    after: FileStats
    files_removed: int
    files_added: int
    files_skipped: int
    bytes_written: int
    execution_time_ms: int


def _has_small_files(stats: FileStats, target_bytes: int) -> bool:
    return (
        stats.total_bytes * TARGET_BYTES
        <= stats.file_count * target_bytes * SMALL_FILE_BYTES
    )


def compact(
    table: FolderTable,
    target_bytes: int = TARGET_BYTES,
    only_above_files: int = 0,
    cluster_by: Sequence[str] = (),
) -> CompactionReport:
    """Compact folders with a small average file size into files of about ``target_bytes``.

    Other folders are neither read nor copied. This is a no-op unless the table has more than
    ``only_above_files`` files and compaction would reduce the file count. With ``cluster_by``, a
    table above that threshold is fully rewritten, range-partitioned by those columns.
    Concurrent appends are safe.
    """
    start_time = time.monotonic()
    snapshot = table.snapshot()
    stats_by_folder = folder_stats(table, snapshot)
    candidate_folders = [
        n
        for n in stats_by_folder
        if cluster_by or _has_small_files(stats_by_folder[n], target_bytes)
    ]
    before_stats = FileStats.together(stats_by_folder.values())
    candidate_stats = FileStats.together(
        stats_by_folder[name] for name in candidate_folders
    )
    num_files = estimate_num_partitions(candidate_stats.total_bytes, target_bytes)
    removed_stats = added_stats = FileStats()
    if before_stats.file_count > only_above_files and (
        cluster_by or num_files < candidate_stats.file_count
    ):
        base_snapshot = snapshot.only(candidate_folders)
        table = table.with_stored_columns(base_snapshot)
        df = table.read(base_snapshot)
        if cluster_by:
            compacted_df = range_partition_by_key(df, cluster_by, num_files)
        else:
            compacted_df = resize_partitions_evenly(df, num_files)
        # A deduplicated folder still has one row per key if it is rewritten on its own.
        is_deduplicated = candidate_folders == [base_snapshot.properties.get(RESOLVED)]
        properties = {RESOLVED: base_snapshot.next_version} if is_deduplicated else {}
        table.replace(compacted_df, base_snapshot, properties=properties)
        added_stats = FileStats.of(
            list_data_files(table.spark, [table.path / base_snapshot.next_version])
        )
        removed_stats, stats_by_folder = candidate_stats, {
            name: stats_by_folder[name]
            for name in stats_by_folder.keys() - candidate_folders
        }
    report = CompactionReport(
        path=str(table.path),
        before=before_stats,
        after=FileStats.together([added_stats, *stats_by_folder.values()]),
        files_removed=removed_stats.file_count,
        files_added=added_stats.file_count,
        files_skipped=before_stats.file_count - removed_stats.file_count,
        bytes_written=added_stats.total_bytes,
        execution_time_ms=int(1000 * (time.monotonic() - start_time)),
    )
    log.info("%s", report)
    return report


HISTORY_SCHEMA = (
    "table_name string, file_limit int, files_removed bigint, files_added bigint, "
    "files_skipped bigint, bytes_written bigint, execution_time_ms bigint, error string"
)


def maintain(
    tables: Mapping[str, FolderTable],
    history_table: FolderTable,
    cluster_by: Sequence[str],
    file_limit: int = COMPACTION_FILE_THRESHOLD,
    target_bytes: int = TARGET_BYTES,
) -> dict[str, CompactionReport]:
    """Compact and cluster tables with more than ``file_limit`` files, after the day's last load.

    Appends one row per table to ``history_table``. A table that fails is left unchanged and does
    not block the others; ``MaintenanceError`` lists the failures once all tables are processed.
    """

    def try_compact(name: str) -> CompactionReport | Exception:
        try:
            return compact(tables[name], target_bytes, file_limit, cluster_by)
        except Exception as error:
            log.error("%s was not compacted: %s", name, error)
            return error

    results = dict(
        zip(
            tables,
            run_concurrently(history_table.spark, try_compact, tables),
            strict=True,
        )
    )
    errors = {
        name: str(error)
        for name, error in results.items()
        if isinstance(error, Exception)
    }
    metric_names = history_table.schema.names[2:-1]
    history_table.append_rows(
        (
            name,
            file_limit,
            *[getattr(result, metric, None) for metric in metric_names],
            errors.get(name),
        )
        for name, result in results.items()
    )
    if errors:
        raise MaintenanceError(f"These tables were not compacted: {errors}")
    return results


@dataclass(frozen=True)
class PartitionReport:
    """Compaction metrics for the partition identified by ``values``."""

    values: tuple[str | None, ...]
    due: bool
    files_before: int
    files_after: int
    bytes_written: int


def compact_partitions(
    table: CatalogTable,
    target_bytes: int = TARGET_BYTES,
    file_limit: int = COMPACTION_FILE_THRESHOLD,
) -> list[PartitionReport]:
    """Compact the partitions of a catalog table that have more than ``file_limit`` files.

    A single job rewrites them all and leaves other partitions untouched. Each partition is one
    folder, so it is rewritten in full, and only if its average file size is small.
    """
    if not table.is_parquet() or table.buckets() or not table.partition_columns():
        raise ValueError(
            f"{table.name} is not a partitioned Parquet table without buckets"
        )
    table.finish_replacing()
    before_stats = partition_stats(table, table.read())
    candidates = {
        values: stats
        for values, stats in before_stats.items()
        if stats.file_count > file_limit
    }
    file_counts = {
        values: num_files
        for values, stats in candidates.items()
        if (num_files := estimate_num_partitions(stats.total_bytes, target_bytes))
        < stats.file_count
        and _has_small_files(stats, target_bytes)
    }
    written_stats = {}
    if file_counts:
        table.replace_partitions(
            table.read().filter(table.in_partitions(file_counts)), file_counts
        )
        written_stats = partition_stats(
            table, table.read().filter(table.in_partitions(file_counts))
        )
    return [
        PartitionReport(
            values,
            due=values in candidates,
            files_before=stats.file_count,
            files_after=written_stats.get(values, stats).file_count,
            bytes_written=written_stats.get(values, FileStats()).total_bytes,
        )
        for values, stats in before_stats.items()
    ]


def rewrite_range_partitioned(
    table: FolderTable,
    keys: Sequence[str],
    target_bytes: int = TARGET_BYTES,
    min_files: int = DEFAULT_NUM_FILES,
) -> None:
    """Rewrite the whole table so that its files are range-partitioned by ``keys``."""
    snapshot = table.snapshot()
    table = table.with_stored_columns(snapshot)
    num_files = estimate_num_partitions(
        FileStats.of(table.files(snapshot)).total_bytes, target_bytes
    )
    table.replace(
        range_partition_by_key(table.read(snapshot), keys, max(num_files, min_files)),
        snapshot,
    )

"""Retention cleanup for folders that were superseded by rewrites and are no longer needed.

A superseded folder may still be needed by queries that started before it was replaced, which a
grace period covers, and by streams that have not read it yet, which their checkpoints show.

The library deletes only folders it wrote in the current run, such as those of a long-running
stream. Folders from earlier runs are only listed, for the storage lifecycle policy to delete.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, replace, substring_index, url_decode

from changeweir.frames import collect_control_rows, create_dataframe
from changeweir.sources.catalog import CatalogTable, read_table_name
from changeweir.sources.file_stats import FileStats
from changeweir.sources.named_table import NamedTable
from changeweir.sources.paths import SharedPath, list_data_files
from changeweir.sources.tables import LOAD_PREFIX, FolderTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetentionReport:
    """Cleanup metrics. ``left`` lists expired folders from earlier runs, which were not deleted."""

    files_freed: int
    bytes_freed: int
    left: tuple[str, ...]


def obsolete_files(table: FolderTable) -> FileStats:
    """Return stats for data files that are still stored but not in the current snapshot."""
    return FileStats.of(list_data_files(table.spark, table.superseded()))


def find_expired_folders(
    table: FolderTable, grace_period: timedelta, checkpoints: Sequence[SharedPath] = ()
) -> list[SharedPath]:
    """Return folders superseded over ``grace_period`` ago that no stream or catalog entry needs.

    ``checkpoints`` belong to the streams reading the table. A stream that has not started yet
    needs every load.
    """
    cutoff = time.time() - grace_period.total_seconds()
    replaced_at = table.snapshot().replaced
    candidates = [
        table.path / name for name in sorted(replaced_at) if replaced_at[name] <= cutoff
    ]
    catalog_location = _sync_catalog_location(table.path)
    load_files_df = list_data_files(
        table.spark, [path for path in candidates if path.name.startswith(LOAD_PREFIX)]
    )
    files_df = load_files_df.select(_folder_and_file(col("file_path")).alias("file"))
    unread_folders = set()
    for checkpoint in checkpoints:
        pending_files_df = files_df.join(
            _get_committed_files(checkpoint), "file", "left_anti"
        )
        pending_folders_df = pending_files_df.select(
            substring_index("file", "/", 1)
        ).distinct()
        unread_folders.update(
            name for (name,) in collect_control_rows(pending_folders_df, "loads")
        )
    return [
        path
        for path in candidates
        if path.name not in unread_folders and path.qualified() != catalog_location
    ]


def delete_expired_folders(
    table: FolderTable, grace_period: timedelta, checkpoints: Sequence[SharedPath] = ()
) -> RetentionReport:
    """Delete the expired folders that were published through ``table`` in the current run."""
    expired_folders = find_expired_folders(table, grace_period, checkpoints)
    owned_folders = [
        table.published[path.name]
        for path in expired_folders
        if path.name in table.published
    ]
    skipped_paths = tuple(
        str(path) for path in expired_folders if path.name not in table.published
    )
    freed_stats = FileStats.of(list_data_files(table.spark, owned_folders))
    for folder in owned_folders:
        table.published.pop(folder.name).remove()
    report = RetentionReport(
        freed_stats.file_count, freed_stats.total_bytes, skipped_paths
    )
    log.info("%s: %s", table.path, report)
    return report


def _sync_catalog_location(storage: SharedPath) -> str | None:
    """Finish any interrupted catalog update and return the location it may still use, if any."""
    table_name = read_table_name(storage)
    if table_name is None or NamedTable.by_name(storage.spark, table_name):
        return None
    table = CatalogTable(storage.spark, table_name, storage)
    table.finish_replacing()
    return table.location().qualified()


def _folder_and_file(path: Column) -> Column:
    return substring_index(path, "/", -2)


def _get_committed_files(checkpoint: SharedPath) -> DataFrame:
    """Return each ``file`` in the committed batches of a stream with a single file source."""
    committed_batch_ids = [
        int(name) for name in (checkpoint / "commits").names() if name.isdigit()
    ]
    if not committed_batch_ids:
        return create_dataframe(checkpoint.spark, [], "file string")
    reader = checkpoint.spark.read.schema("path string, batchId bigint")
    source_log_df = reader.json(str(checkpoint / "sources/0")).filter(
        col("batchId") <= max(committed_batch_ids)
    )
    # The source log stores URIs, where "+" is literal. Escape it so it is not decoded as a space.
    decoded_path = url_decode(replace("path", lit("+"), lit("%2B")))
    return source_log_df.select(_folder_and_file(decoded_path).alias("file"))

"""Data file counts and sizes. File listings stay in Spark; only aggregates are collected."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    substr,
    substring_index,
    when,
    zeroifnull,
)

from changeweir.frames import collect_control_rows
from changeweir.functions.counts import total
from changeweir.sources.catalog import CatalogTable, collect_partition_rows
from changeweir.sources.tables import VERSION_PREFIX, FolderTable, Snapshot


def file_stats_aggregates() -> list[Column]:
    """Return the aggregate expressions over ``size_bytes`` that populate ``FileStats``."""
    return [
        count("*").alias("file_count"),
        total("size_bytes").alias("total_bytes"),
        zeroifnull(F.max("size_bytes")).alias("max_file_bytes"),
    ]


@dataclass(frozen=True)
class FileStats:
    """File count, total size and maximum file size for a table or directory."""

    file_count: int = 0
    total_bytes: int = 0
    max_file_bytes: int = 0

    @classmethod
    def of(cls, files_df: DataFrame) -> FileStats:
        return cls(*files_df.agg(*file_stats_aggregates()).first())

    @classmethod
    def together(cls, partial_stats: Iterable[FileStats]) -> FileStats:
        counts, total_sizes, max_sizes = zip(
            (0, 0, 0), *(vars(stats).values() for stats in partial_stats)
        )
        return cls(sum(counts), sum(total_sizes), max(max_sizes))

    def suit(self, target_bytes: int) -> bool:
        """Return True if files average about half the target size or more and none exceeds 2x."""
        file_count_ok = (self.file_count - 1) * target_bytes <= 2 * self.total_bytes
        return file_count_ok and self.max_file_bytes <= 2 * target_bytes


def folder_stats(table: FolderTable, snapshot: Snapshot) -> dict[str, FileStats]:
    """Return file statistics for each current directory in a table snapshot."""
    table_prefix = f"{table.path.qualified()}/"
    subfolder = substring_index(substr("file_path", lit(len(table_prefix) + 1)), "/", 1)
    # Files outside the table directory were registered in place as version 1.
    folder = when(col("file_path").startswith(table_prefix), subfolder).otherwise(
        f"{VERSION_PREFIX}1"
    )
    rows = collect_control_rows(
        table.files(snapshot).groupBy(folder).agg(*file_stats_aggregates()), "folders"
    )
    stats_by_folder = {name: FileStats(*metrics) for name, *metrics in rows}
    return {name: stats_by_folder.get(name, FileStats()) for name in snapshot.current}


def list_scanned_files(scan_df: DataFrame, *columns: Column) -> DataFrame:
    """Return ``size_bytes`` and the first row's ``columns`` for each non-empty Parquet file."""
    first_rows_df = scan_df.filter(col("_metadata.row_index") == 0)
    return first_rows_df.select(
        *columns, col("_metadata.file_size").alias("size_bytes")
    )


def partition_stats(table: CatalogTable, scan_df: DataFrame) -> dict[tuple, FileStats]:
    """Return file statistics per partition in a scan of ``table``. Others default to zero."""
    files_df = list_scanned_files(scan_df, table.partition_values().alias("values"))
    rows = collect_partition_rows(
        files_df.groupBy("values").agg(*file_stats_aggregates())
    )
    return defaultdict(
        FileStats, {values: FileStats(*metrics) for values, *metrics in rows}
    )

"""Identify tables that need compaction or clustering from a file listing.

A listing has one row per file: file_path, table_name, partition_date, size_bytes, and file_stats,
a nullable struct of num_records, min_key and max_key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from changeweir.frames import explode_entries
from changeweir.functions.counts import required_chunk_count, total
from changeweir.operators.ordered import with_running_aggregates, sum_before
from changeweir.plans.sizing import (
    COMPACTION_FILE_THRESHOLD,
    SMALL_FILE_BYTES,
    TARGET_BYTES,
)


def describe_tables(
    listing_df: DataFrame,
    compaction_file_threshold: int = COMPACTION_FILE_THRESHOLD,
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Return file, byte and record counts per table, with flags for file count and average size."""
    num_records = col("file_stats.num_records")
    table_stats_df = listing_df.groupBy("table_name").agg(
        count("*").alias("num_files"),
        F.sum("size_bytes").alias("size_in_bytes"),
        (F.sum("size_bytes") / count("*")).alias("avg_file_bytes"),
        F.sum(num_records).alias("num_records"),
        count_if(num_records.isNull()).alias("files_without_stats"),
    )
    return table_stats_df.withColumns(
        {
            "needs_compaction": col("num_files") > compaction_file_threshold,
            "well_sized": col("size_in_bytes") > col("num_files") * small_file_bytes,
        }
    )


def plan_compaction(
    listing_df: DataFrame,
    target_bytes: int = TARGET_BYTES,
    small_file_bytes: int = SMALL_FILE_BYTES,
    compaction_file_threshold: int = COMPACTION_FILE_THRESHOLD,
) -> DataFrame:
    """Estimate the effect of compacting each partition's small files, and flag ``due`` tables.

    A partition is skipped unless compaction would reduce its file count.
    """
    is_small = col("size_bytes") <= small_file_bytes
    partition_stats_df = listing_df.groupBy("table_name", "partition_date").agg(
        count("*").alias("files"),
        count_if(is_small).alias("small_files"),
        total("size_bytes", where=is_small).alias("small_bytes"),
    )
    compacted_file_count = required_chunk_count(col("small_bytes"), target_bytes)
    should_compact = (compacted_file_count < col("small_files")).cast("bigint")
    table_file_count = F.sum("files").over(Window.partitionBy("table_name"))
    return partition_stats_df.select(
        "table_name",
        "partition_date",
        (should_compact * col("small_files")).alias("files_removed"),
        (should_compact * compacted_file_count).alias("files_added"),
        (col("files") - should_compact * col("small_files")).alias("files_skipped"),
        (should_compact * col("small_bytes")).alias("bytes_to_write"),
        (table_file_count > compaction_file_threshold).alias("due"),
    )


def key_range_overlaps(listing_df: DataFrame) -> DataFrame:
    """For each file with a key range, count the other files in its table that overlap it.

    Bounds are inclusive. To avoid a self-join, a sweep line over the sorted endpoints counts the
    ranges that have started by the end of a file's range, minus those that ended before its start.
    """
    min_key = col("file_stats.min_key")
    max_key = col("file_stats.max_key")
    endpoints_df = listing_df.filter(min_key <= max_key).select(
        "table_name",
        "file_path",
        explode_entries(
            [{"key": min_key, "closes": lit(0)}, {"key": max_key, "closes": lit(1)}]
        ),
    )
    is_range_end = col("closes")
    running_counts_df = with_running_aggregates(
        endpoints_df,
        ["table_name"],
        ["key", "closes", "file_path"],
        running={
            "begun": sum_before(1 - is_range_end),
            "ended": sum_before(is_range_end),
        },
    )
    overlap_delta = when(is_range_end == 1, col("begun") - 1).otherwise(-col("ended"))
    return running_counts_df.groupBy("file_path", "table_name").agg(
        F.sum(overlap_delta).alias("overlapping_files")
    )

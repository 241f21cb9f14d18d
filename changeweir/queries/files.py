"""Queries that plan file layouts from the storage listing and write clustered or sized files."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from changeweir.frames import create_dataframe
from changeweir.jobs.maintenance import rewrite_range_partitioned
from changeweir.jobs.sized_writes import write_sized
from changeweir.operators import layout
from changeweir.operators.states import current_state
from changeweir.party import CHANGE_SCHEMA, CHANGE_SPEC
from changeweir.plans import maintenance, sizing
from changeweir.plans.sizing import DEFAULT_NUM_FILES, TARGET_BYTES
from changeweir.queries.common import read_deltas, create_working_table
from changeweir.sources.datasets import dataset_path, read_dataset
from changeweir.sources.scratch import scratch_folder
from changeweir.sources.tables import FolderTable


def _change_log_size_bytes(spark: SparkSession, data_dir: str) -> int:
    return dataset_path(spark, data_dir, "party_deltas").size()


def key_clustered_append(
    spark: SparkSession, data_dir: str, files: int | None = None
) -> DataFrame:
    """Append the change log to a raw table, clustered by key, and return each key with its file.

    Writes at most ``files`` files. The default is 8, scaled up for larger change logs.
    """
    files = files or max(
        DEFAULT_NUM_FILES,
        sizing.estimate_num_partitions(_change_log_size_bytes(spark, data_dir)),
    )
    raw_table = FolderTable(scratch_folder(spark, "raw"), CHANGE_SCHEMA)
    clustered_df = layout.cluster_by_key(
        read_deltas(spark, data_dir), CHANGE_SPEC.keys, files
    )
    raw_table.append(clustered_df, "party_deltas")
    return layout.files_per_key(raw_table.read(), CHANGE_SPEC.keys)


def key_range_rewrite(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Rewrite the change log range-partitioned by key and return its rows with ``file_no``."""
    raw_table = create_working_table(spark, data_dir, "party_deltas")
    rewrite_range_partitioned(raw_table, CHANGE_SPEC.keys, target_bytes)
    return raw_table.read().withColumn("file_no", layout.file_partition_id())


def sized_curated_write(
    spark: SparkSession,
    data_dir: str,
    target_bytes: int = TARGET_BYTES,
    max_files: int | None = None,
) -> DataFrame:
    """Write the curated table in files of about ``target_bytes`` and return write statistics."""
    curated_table = FolderTable(scratch_folder(spark, "curated"), CHANGE_SCHEMA)
    latest_df = current_state(read_deltas(spark, data_dir), CHANGE_SPEC)
    stats = write_sized(latest_df, curated_table, target_bytes, max_files)
    return create_dataframe(
        spark,
        [(curated_table.read().count(), *astuple(stats))],
        "row_count bigint, file_count bigint, total_bytes bigint, max_file_bytes bigint",
    )


def table_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return file statistics for each table and flag tables that need compaction."""
    return maintenance.describe_tables(read_dataset(spark, data_dir, "lake_files"))


TABLE_FILE_STATS_SQL = """
SELECT table_name, count(*) AS num_files, sum(size_bytes)::BIGINT AS size_in_bytes,
       avg(size_bytes) AS avg_file_bytes, sum(file_stats.num_records)::BIGINT AS num_records,
       count(*) - count(file_stats.num_records) AS files_without_stats,
       num_files > 1000 AS needs_compaction, avg_file_bytes > 104857600 AS well_sized
FROM lake_files
GROUP BY table_name
"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the files that compaction would remove, add and skip in each table partition."""
    return maintenance.plan_compaction(read_dataset(spark, data_dir, "lake_files"))


COMPACTION_PLAN_SQL = """
SELECT table_name, partition_date, if(merged < small, small, 0) AS files_removed,
       if(merged < small, merged, 0) AS files_added, files - files_removed AS files_skipped,
       if(merged < small, small_bytes, 0) AS bytes_to_write,
       sum(files) OVER (PARTITION BY table_name) > 1000 AS due
FROM (
    SELECT table_name, partition_date, count(*) AS files,
           count(*) FILTER (size_bytes <= 104857600) AS small,
           sum(if(size_bytes <= 104857600, size_bytes, 0))::BIGINT AS small_bytes,
           greatest(ceil(small_bytes / 134217728), 1)::BIGINT AS merged
    FROM lake_files
    GROUP BY table_name, partition_date
)
"""


def file_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each file, count the other files in the same table with an overlapping key range."""
    return maintenance.key_range_overlaps(read_dataset(spark, data_dir, "lake_files"))


FILE_KEY_OVERLAP_SQL = """
WITH ranges AS (
    SELECT file_path, table_name, file_stats.min_key AS low, file_stats.max_key AS high
    FROM lake_files
    WHERE low <= high
)
SELECT file_path, table_name, (
    SELECT count(*) - 1 FROM ranges AS other
    WHERE other.table_name = own.table_name AND other.low <= own.high AND own.low <= other.high
) AS overlapping_files
FROM ranges AS own
"""


def load_sizing_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target partition count and broadcast eligibility of each table's daily load."""
    return sizing.size_daily_loads(read_dataset(spark, data_dir, "lake_files"))


LOAD_SIZING_BY_VOLUME_SQL = """
SELECT table_name, written_at::DATE AS load_date, count(*) AS file_count,
       sum(size_bytes)::BIGINT AS load_bytes,
       greatest(ceil(load_bytes / 134217728), 1)::BIGINT AS target_partitions,
       greatest(file_count - target_partitions, 0) AS excess_files,
       load_bytes <= 52428800 AS small_enough_to_copy
FROM lake_files
GROUP BY table_name, load_date
"""

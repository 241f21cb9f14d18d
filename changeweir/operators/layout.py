"""Control partitioning before a write. Each output partition becomes one file."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract, when

from changeweir.functions.rows import row_salt
from changeweir.operators.skew import estimate_salt_counts
from changeweir.plans.sizing import estimate_num_tasks


def rebalance_by_size(df: DataFrame) -> DataFrame:
    """Rebalance partitions by runtime data size, regardless of the input partitioning."""
    return df.hint("rebalance")


def is_well_partitioned(scan_df: DataFrame) -> bool:
    """Return whether a scan's partition count roughly suits its input size, without reading rows.

    Filters are ignored. A source of unknown size is treated as very large, so it returns False.
    """
    spark = scan_df.sparkSession
    scan_bytes = scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    target_partitions = estimate_num_tasks(
        scan_bytes, spark.sparkContext.defaultParallelism, max_partition_bytes
    )
    return (
        target_partitions / 2 < scan_df.rdd.getNumPartitions() < 2 * target_partitions
    )


def resize_partitions(scan_df: DataFrame, num_files: int) -> DataFrame:
    """Resize to ``num_files`` partitions, coalescing where possible to avoid a shuffle."""
    if scan_df.rdd.getNumPartitions() >= num_files:
        return scan_df.coalesce(num_files)
    return scan_df.repartition(num_files)


def resize_partitions_evenly(scan_df: DataFrame, max_files: int) -> DataFrame:
    """Like ``resize_partitions``, but allow fewer files, up to twice as large, for even sizes."""
    num_partitions = max(scan_df.rdd.getNumPartitions(), max_files)
    partitions_per_file = math.ceil(num_partitions / max_files)
    return resize_partitions(scan_df, math.ceil(num_partitions / partitions_per_file))


def cluster_by_key(df: DataFrame, keys: Sequence[str], num_files: int) -> DataFrame:
    """Hash partition into at most ``num_files`` partitions, colocating all rows of each key.

    A hot key therefore produces one large file. There is no sort, so its task streams the rows
    without buffering them. Use ``range_partition_by_key`` if a key may span several files.
    """
    return df.repartition(num_files, *keys)


def range_partition_by_key(
    df: DataFrame, keys: Sequence[str], num_files: int
) -> DataFrame:
    """Range partition by ``keys`` into sorted partitions of roughly equal size.

    Key lookups can skip nearly all files using their statistics. Only a key with more than a
    quarter of a file's rows may span consecutive files.
    """
    salt_counts = estimate_salt_counts(df, df.select(*keys).schema, num_files)
    salt = lit(0) if salt_counts is None else when(salt_counts > 1, row_salt(df.schema))
    partitioned_df = df.withColumn("_spread", salt).repartitionByRange(
        num_files, *keys, "_spread"
    )
    return partitioned_df.drop("_spread").sortWithinPartitions(*keys)


def file_partition_id() -> Column:
    """Extract the ID of the partition that wrote each row from its Spark part-file name."""
    return regexp_extract("_metadata.file_name", r"^part-(\d+)", 1).cast("bigint")


def files_per_key(scan_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the row count, file count and first file name for each key of a file-based table."""
    per_file_df = scan_df.groupBy(
        *keys, col("_metadata.file_name").alias("file_name")
    ).count()
    return per_file_df.groupBy(*keys).agg(
        F.sum("count").alias("record_count"),
        count("*").alias("file_count"),
        F.min("file_name").alias("file_name"),
    )

"""Derive partition counts and Spark session settings from data volume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from changeweir.functions.counts import required_chunk_count
from changeweir.functions.times import day_of

MIB = 1024 * 1024

# Size targets for files, tasks and broadcasts, and the file count threshold for compaction.
TARGET_BYTES = 128 * MIB
SMALL_FILE_BYTES = 100 * MIB
SMALL_TASK_BYTES = 4 * MIB
SKEWED_PARTITION_BYTES = 256 * MIB
BROADCAST_LIMIT_BYTES = 50 * MIB
COMPACTION_FILE_THRESHOLD = 1000

# Default number of output files per load.
DEFAULT_NUM_FILES = 8

# Parquet options for bulk-loaded tables: better compression than Spark's default, and row groups
# small enough for a scan to split large files evenly across tasks.
BULK_WRITE_OPTIONS = {"compression": "zstd", "parquet.block.size": str(16 * MIB)}


def estimate_num_partitions(total_bytes: int, target_bytes: int = TARGET_BYTES) -> int:
    """Return how many partitions or files of ``target_bytes`` hold ``total_bytes``, at least 1."""
    return max(1, -(-total_bytes // target_bytes))


def estimate_num_tasks(
    total_bytes: int, cores: int, target_bytes: int = TARGET_BYTES
) -> int:
    """Return ``estimate_num_partitions``, increased to use idle cores if there is enough data."""
    usable_cores = min(cores, estimate_num_partitions(total_bytes, SMALL_TASK_BYTES))
    return max(usable_cores, estimate_num_partitions(total_bytes, target_bytes))


def session_settings(input_bytes: int | None = None) -> dict[str, str]:
    """Return Spark settings for these jobs, sizing shuffle partitions to ``input_bytes`` if given."""
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(
            SKEWED_PARTITION_BYTES
        ),
        "spark.sql.files.maxPartitionBytes": str(TARGET_BYTES),
        # The adaptive threshold uses runtime sizes; static estimates for Parquet input are too low.
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
    }
    if input_bytes is not None:
        settings["spark.sql.shuffle.partitions"] = str(
            estimate_num_partitions(input_bytes)
        )
    return settings


def size_daily_loads(
    listing_df: DataFrame,
    target_bytes: int = TARGET_BYTES,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Compute the target partition count for each table's daily load from a file listing.

    ``excess_files`` is the number of files written beyond that target.
    """
    daily_loads_df = listing_df.groupBy(
        "table_name", day_of("written_at").alias("load_date")
    ).agg(count("*").alias("file_count"), F.sum("size_bytes").alias("load_bytes"))
    target_partitions = required_chunk_count(col("load_bytes"), target_bytes)
    return daily_loads_df.withColumns(
        {
            "target_partitions": target_partitions,
            "excess_files": greatest(col("file_count") - target_partitions, lit(0)),
            "small_enough_to_copy": col("load_bytes") <= broadcast_limit_bytes,
        }
    )

"""Scratch directories that are shared by all executors and survive executor loss."""

from __future__ import annotations

import tempfile
from functools import cache
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from changeweir.sources.paths import SharedPath

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@cache
def _process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="changeweir-", ignore_cleanup_errors=True)


def scratch_root(spark: SparkSession) -> SharedPath:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may do without the setting. It gets a temporary
    folder that lasts as long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return SharedPath(spark, checkpoint_dir)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return SharedPath(spark, f"file:{Path(_process_temp_dir().name).as_posix()}")


def scratch_folder(spark: SparkSession, label: str) -> SharedPath:
    """Return a new, unique path under the shared scratch directory."""
    return scratch_root(spark) / f"{label}-{uuid4().hex}"


def stash(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` in the shared scratch directory and read it back to truncate lineage."""
    path = str(scratch_folder(df.sparkSession, label))
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

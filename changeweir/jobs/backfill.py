"""Resumable backfill of the curated table from a change log, by arrival date."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from changeweir.changes import ChangeSpec
from changeweir.errors import ChecksFailedError
from changeweir.frames import collect_control_rows
from changeweir.functions.rows import all_not_null
from changeweir.functions.times import day_of
from changeweir.operators.latest import latest_per_key
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.latest_table import LatestTable
from changeweir.sources.scratch import scratch_folder
from changeweir.sources.tables import FolderTable

log = logging.getLogger(__name__)

PROGRESS_SCHEMA = "load_date date, row_count bigint"

_BACKFILL_DAY_COLUMN = "backfill_day"


def backfill(
    changes_df: DataFrame,
    curated: LatestTable,
    progress: FolderTable,
    spec: ChangeSpec,
    days_per_step: int = 1,
    day_column: str | None = None,
) -> list[date]:
    """Merge changes into ``curated`` by arrival date, oldest first; return the merged dates.

    Each step merges ``days_per_step`` days and then records them in ``progress``. An interrupted
    backfill resumes at the first unrecorded step, and a day that has since gained rows is merged
    again. Merges are idempotent, so the result matches that of an uninterrupted run.

    Pending days are first deduplicated to the latest row per key and day and staged in date
    partitions, so the change log is scanned twice regardless of the number of steps.
    ``day_column`` names the log's arrival date column, if it has one.
    """
    arrival_date = col(day_column) if day_column else day_of(spec.arrived_at)
    dated_df = changes_df.withColumn(_BACKFILL_DAY_COLUMN, arrival_date).filter(
        all_not_null(*spec.keys, _BACKFILL_DAY_COLUMN)
    )
    daily_counts_df = dated_df.groupBy(
        col(_BACKFILL_DAY_COLUMN).alias("load_date")
    ).agg(count("*").alias("row_count"))
    pending_days = sorted(
        set(collect_control_rows(daily_counts_df, "days"))
        - set(collect_control_rows(progress.read(), "days"))
    )
    dates = [row.load_date for row in pending_days]

    staging = DatePartitionFolders(
        scratch_folder(changes_df.sparkSession, "backfill-days"), _BACKFILL_DAY_COLUMN
    )
    latest_df = latest_per_key(
        dated_df.filter(col(_BACKFILL_DAY_COLUMN).isin(dates)),
        [*spec.keys, _BACKFILL_DAY_COLUMN],
        spec.order,
    )
    latest_df.hint("rebalance", _BACKFILL_DAY_COLUMN).write.partitionBy(
        _BACKFILL_DAY_COLUMN
    ).parquet(str(staging.root))
    reader = changes_df.sparkSession.read.schema(changes_df.schema).option(
        "recursiveFileLookup", True
    )
    for start in range(0, len(pending_days), days_per_step):
        step_days = pending_days[start : start + days_per_step]
        curated.merge(
            reader.parquet(*[str(staging.folder(row.load_date)) for row in step_days])
        )
        progress.append_rows(step_days)
        log.info(
            "Backfilled %s through %s", step_days[0].load_date, step_days[-1].load_date
        )
    curated.fold()
    return dates


def assert_row_count(curated: LatestTable, expected_key_count: int) -> None:
    """Raise ``ChecksFailedError`` unless the table's row count equals its log's key count."""
    if (row_count := curated.read().count()) != expected_key_count:
        raise ChecksFailedError(
            f"The table has {row_count} rows for {expected_key_count} keys",
            ["table_size"],
        )

"""Queries that replay the daily client load from the scheduler's run history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession

from changeweir.frames import collect_control_rows, run_concurrently
from changeweir.jobs import client_load
from changeweir.jobs.client_load import FOLDER_COLUMN, ClientRun
from changeweir.queries.common import ENVIRONMENT
from changeweir.sources.datasets import read_dataset
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.replay import restore_extracts, revision_landing
from changeweir.sources.scratch import scratch_folder
from changeweir.sources.tables import PartitionedTable

LoadFn = Callable[[DatePartitionFolders, PartitionedTable, ClientRun], object]


def _replay_runs(
    spark: SparkSession, data_dir: str, load_fn: LoadFn, max_concurrency: int = 1
) -> DataFrame:
    """Replay the runs in start order, each on its original input files, and return the table."""
    scratch_dir = scratch_folder(spark, "clients")
    extracts_df = read_dataset(spark, data_dir, "client_extracts")
    restore_extracts(extracts_df, scratch_dir / "landing", FOLDER_COLUMN)
    table = client_load.client_table(scratch_dir / "table")

    def replay_run(run: Row) -> None:
        landing = revision_landing(scratch_dir / "landing", run.revision, FOLDER_COLUMN)
        load_fn(
            landing,
            table,
            ClientRun(run.run_date, run.run_id, ENVIRONMENT, run.started_at),
        )

    runs = collect_control_rows(read_dataset(spark, data_dir, "load_runs"), "runs")
    run_concurrently(
        spark,
        replay_run,
        sorted(runs, key=lambda run: (run.started_at, run.run_id)),
        max_concurrency,
    )
    return table.read()


_ROWS_READ = """(
    SELECT extract.*, run_id, run_date, started_at
    FROM load_runs AS run
    JOIN client_extracts AS extract ON file_date = run_date AND extract.revision = run.revision
)"""

_LATEST_RECORD_ORDER = """updated_at DESC NULLS LAST, client_name DESC NULLS LAST,
    country DESC NULLS LAST, segment DESC NULLS LAST, balance DESC NULLS LAST"""


def client_daily_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequentially upsert each run's extract by client and date, and return the table."""
    return _replay_runs(spark, data_dir, client_load.load_clients)


CLIENT_DAILY_INGEST_JOB_SQL = f"""
SELECT client_id, run_date AS ingestion_date, client_name, country, segment, balance, updated_at,
       started_at AS ingestion_ts, run_id
FROM {_ROWS_READ}
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id, run_date ORDER BY started_at DESC, run_id DESC, {_LATEST_RECORD_ORDER}
) = 1
"""


def overlapping_backfill_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the runs three at a time on one table. The result matches a sequential replay."""
    return _replay_runs(
        spark, data_dir, client_load.load_clients, client_load.MAX_CONCURRENT_RUNS
    )


OVERLAPPING_BACKFILL_RUNS_SQL = CLIENT_DAILY_INGEST_JOB_SQL


def client_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the runs, each overwriting only its own date partition, and return the table."""
    return _replay_runs(spark, data_dir, client_load.reload_clients).drop(
        "ingestion_ts"
    )


CLIENT_PARTITION_OVERWRITE_SQL = f"""
SELECT client_id, run_date AS ingestion_date, client_name, country, segment, balance, updated_at,
       run_id
FROM {_ROWS_READ}
QUALIFY rank() OVER (PARTITION BY run_date ORDER BY started_at DESC, run_id DESC) = 1
"""


def client_run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return source and target row counts after each run of the daily client load."""
    extracts_df = read_dataset(spark, data_dir, "client_extracts")
    return client_load.reconcile_runs(
        extracts_df, read_dataset(spark, data_dir, "load_runs")
    )


CLIENT_RUN_RECONCILIATION_SQL = f"""
WITH loaded AS (
    SELECT run_id, client_id, true AS found,
           rank() OVER (ORDER BY started_at, run_id) = 1 AS creates,
           rank() OVER (PARTITION BY run_date, client_id ORDER BY started_at, run_id) = 1 AS inserts
    FROM {_ROWS_READ}
)
SELECT run_id, run_date,
       CASE bool_or(creates) WHEN true THEN 'created' WHEN false THEN 'merged' ELSE 'no_source' END
           AS status,
       count(found) AS source_count,
       count(DISTINCT client_id) FILTER (inserts) AS inserted_count,
       count(DISTINCT client_id) FILTER (NOT inserts) AS updated_count,
       (sum(inserted_count) OVER (ORDER BY started_at, run_id))::BIGINT AS target_total_count
FROM load_runs LEFT JOIN loaded USING (run_id)
GROUP BY run_id, run_date, started_at
"""


def client_revision_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the added, omitted, changed and unchanged clients in each revised extract."""
    return client_load.compare_revisions(
        read_dataset(spark, data_dir, "client_extracts")
    )


CLIENT_REVISION_CHANGES_SQL = f"""
WITH records AS (
    SELECT file_date, revision, client_id,
           (updated_at, client_name, country, segment, balance) AS record
    FROM client_extracts
    WHERE client_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY file_date, revision, client_id ORDER BY {_LATEST_RECORD_ORDER}
    ) = 1
), steps AS (
    SELECT *, lag(revision) OVER (PARTITION BY file_date ORDER BY revision) AS previous_revision
    FROM (SELECT DISTINCT file_date, revision FROM client_extracts)
    QUALIFY previous_revision IS NOT NULL
), clients AS (
    SELECT steps.*, count(client_id) AS sides, count(DISTINCT record) AS contents,
           max(records.revision) AS last_seen
    FROM steps
    LEFT JOIN records ON records.file_date = steps.file_date
                     AND records.revision IN (steps.revision, previous_revision)
    GROUP BY steps.file_date, steps.revision, previous_revision, client_id
)
SELECT file_date, revision, previous_revision,
       count(*) FILTER (sides = 1 AND last_seen = revision) AS added_clients,
       count(*) FILTER (last_seen < revision) AS omitted_clients,
       count(*) FILTER (contents = 2) AS changed_clients,
       count(*) FILTER (sides = 2 AND contents = 1) AS unchanged_clients
FROM clients
GROUP BY ALL
"""

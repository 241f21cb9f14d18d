"""Queries that build the curated table and merge changes into it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from changeweir.functions.counts import total
from changeweir.functions.times import day_of
from changeweir.jobs.backfill import PROGRESS_SCHEMA, backfill, assert_row_count
from changeweir.jobs.curate import curate, upsert_latest, check_merge_idempotency
from changeweir.operators.arrivals import daily_load_effects
from changeweir.operators.lookup import reference_lookup
from changeweir.operators.merge import compare_with_target, preview_merge
from changeweir.operators.states import current_state
from changeweir.party import CHANGE_SCHEMA, CHANGE_SPEC, curated_table
from changeweir.plans.sizing import DEFAULT_NUM_FILES, estimate_num_partitions
from changeweir.queries.common import (
    CHANGE_COLUMNS,
    CURRENT_PARTIES,
    QUALIFY_LATEST,
    read_curated,
    read_deltas,
    create_working_table,
)
from changeweir.sources.catalog import BucketSpec, CatalogTable, temporary_views
from changeweir.sources.datasets import dataset_path, read_dataset
from changeweir.sources.scratch import scratch_folder, stash
from changeweir.sources.tables import FolderTable


@contextmanager
def _temp_target_table(spark: SparkSession) -> Iterator[CatalogTable]:
    """Yield a temporary curated table and remove its catalog entry on exit.

    DataFrames already read from it remain usable, unless the table is partitioned.
    """
    target = CatalogTable(
        spark, f"party_curated_{uuid4().hex}", scratch_folder(spark, "curated")
    )
    try:
        yield target
    finally:
        target.forget()


def _run_curate_job(deltas_df: DataFrame, target: CatalogTable) -> DataFrame:
    """Run the curate job through a temp view, as it takes table names, and read the target."""
    source_view = f"{target.name}_input"
    with temporary_views({source_view: deltas_df}):
        curate(target.spark, source_view, target.name, CHANGE_SPEC, target.storage)
    return target.read()


def curate_first_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the curated table from the change log, validating it before it is published."""
    with _temp_target_table(spark) as target:
        return _run_curate_job(read_deltas(spark, data_dir), target)


CURATE_FIRST_LOAD_JOB_SQL = CURRENT_PARTIES


def curate_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest change records into the curated table, always overwriting matched rows."""
    with _temp_target_table(spark) as target:
        curated_path = dataset_path(spark, data_dir, "party_curated")
        target.adopt(curated_path, read_curated(spark, data_dir).schema)
        return _run_curate_job(read_deltas(spark, data_dir), target)


CURATE_MERGE_JOB_SQL = f"""
WITH source AS ({CURRENT_PARTIES})
SELECT source.* FROM source LEFT JOIN party_curated AS stored ON stored.party_key = source.party_key
UNION ALL
SELECT * FROM party_curated ANTI JOIN source USING (party_key)
"""


def curate_partitioned_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the change log into a curated table partitioned by ingestion month.

    An update can move a party to a different partition.
    """
    partition_columns = {"ingestion_month": trunc(day_of("ingested_at"), "month")}
    with _temp_target_table(spark) as target:
        curated_df = read_curated(spark, data_dir).withColumns(partition_columns)
        target.create_partitioned(
            curated_df.hint("rebalance", *partition_columns), list(partition_columns)
        )
        merged_df = _run_curate_job(
            read_deltas(spark, data_dir).withColumns(partition_columns), target
        )
        # Partitions are resolved at read time, so materialise while the catalog entry still exists.
        return stash(merged_df, "merged")


CURATE_PARTITIONED_MERGE_JOB_SQL = f"""
SELECT *, date_trunc('month', ingested_at)::DATE AS ingestion_month FROM ({CURATE_MERGE_JOB_SQL})
"""


def curate_bucketed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and bucket the curated table by key, then merge the change log into it.

    With a bucketed target, this and all later merges shuffle only the change log.
    """
    curated_size_bytes = dataset_path(spark, data_dir, "party_curated").size()
    num_buckets = max(DEFAULT_NUM_FILES, estimate_num_partitions(curated_size_bytes))
    with _temp_target_table(spark) as target:
        deduplicated_df = current_state(read_curated(spark, data_dir), CHANGE_SPEC)
        target.create(deduplicated_df, BucketSpec(num_buckets, CHANGE_SPEC.keys))
        return _run_curate_job(read_deltas(spark, data_dir), target)


CURATE_BUCKETED_JOB_SQL = f"""
({CURRENT_PARTIES})
UNION ALL
SELECT * FROM party_curated ANTI JOIN party_deltas USING (party_key)
WHERE party_key IS NOT NULL
{QUALIFY_LATEST}
"""


def merge_idempotency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the merge twice and count the rows added and removed by each run."""
    target = create_working_table(spark, data_dir, "party_curated")
    return check_merge_idempotency(read_deltas(spark, data_dir), target, CHANGE_SPEC)


MERGE_IDEMPOTENCY_CHECK_SQL = f"""
WITH merged AS ({CURATE_MERGE_JOB_SQL})
SELECT 1 AS run_no,
       (SELECT count(*) FROM party_curated) AS rows_before,
       (SELECT count(*) FROM merged) AS rows_after,
       (SELECT count(*) FROM (FROM merged EXCEPT ALL FROM party_curated)) AS rows_added,
       (SELECT count(*) FROM (FROM party_curated EXCEPT ALL FROM merged)) AS rows_removed
UNION ALL
SELECT 2, count(*), count(*), 0, 0 FROM merged
"""


def upsert_newest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the curated table without overwriting newer records."""
    target = create_working_table(spark, data_dir, "party_curated")
    null_key_table = FolderTable(scratch_folder(spark, "keyless"), CHANGE_SCHEMA)
    upsert_latest(
        read_deltas(spark, data_dir),
        target,
        null_key_table,
        CHANGE_SPEC,
        "party_deltas",
    )
    return target.read()


UPSERT_NEWEST_WINS_SQL = f"""
SELECT * FROM (FROM party_curated UNION ALL FROM party_deltas)
WHERE party_key IS NOT NULL
{QUALIFY_LATEST}
"""


def merge_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the merge and report the action and changed columns for each party."""
    return preview_merge(
        read_curated(spark, data_dir), read_deltas(spark, data_dir), CHANGE_SPEC
    )


_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN delta.{column} IS DISTINCT FROM stored.{column} THEN '{column}' END"
    for column in CHANGE_COLUMNS.split(", ")[1:]
)

MERGE_CHANGE_REPORT_SQL = f"""
WITH compared AS (
    SELECT party_key, stored.party_key IS NULL AS is_new,
           delta.is_deleted IS TRUE AS delta_deleted, stored.is_deleted IS TRUE AS stored_deleted,
           delta IS DISTINCT FROM newest AS outranked,
           list_filter([{_CHANGED_COLUMNS}], lambda name: name IS NOT NULL) AS differing
    FROM ({CURRENT_PARTIES}) AS delta
    JOIN ({UPSERT_NEWEST_WINS_SQL}) AS newest USING (party_key)
    LEFT JOIN (SELECT * FROM party_curated {QUALIFY_LATEST}) AS stored USING (party_key)
)
SELECT party_key,
       CASE WHEN is_new THEN 'insert'
            WHEN differing = [] THEN 'unchanged'
            WHEN outranked THEN 'stale'
            WHEN delta_deleted > stored_deleted THEN 'delete'
            WHEN delta_deleted < stored_deleted THEN 'restore'
            ELSE 'update' END AS action,
       if(is_new, [], differing) AS changed_columns
FROM compared
"""


def backfill_daily_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a curated table and count inserted, updated and stale keys per ingestion date."""
    deltas_df = read_deltas(spark, data_dir)
    folder = scratch_folder(spark, "backfill")
    target = curated_table(folder / "curated")
    backfill(
        deltas_df,
        target,
        FolderTable(folder / "progress", PROGRESS_SCHEMA),
        CHANGE_SPEC,
    )
    load_stats_df = stash(daily_load_effects(deltas_df, CHANGE_SPEC), "load-effects")
    assert_row_count(target, load_stats_df.agg(total("inserted_keys")).first()[0])
    return load_stats_df.orderBy("load_date")


BACKFILL_DAILY_REPLAY_SQL = """
WITH key_days AS (
    SELECT party_key, ingested_at::DATE AS load_date, count(*) AS day_rows,
           coalesce(max(source_updated_at), '-infinity') AS newest
    FROM party_deltas
    WHERE party_key IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, (
        SELECT max(newest) FROM key_days AS earlier
        WHERE earlier.party_key = own.party_key AND earlier.load_date < own.load_date
    ) AS stored
    FROM key_days AS own
)
SELECT load_date, sum(day_rows)::BIGINT AS row_count,
       count(*) FILTER (stored IS NULL) AS inserted_keys,
       count(*) FILTER (newest >= stored) AS updated_keys,
       count(*) FILTER (newest < stored) AS stale_keys,
       (sum(inserted_keys) OVER (ORDER BY load_date))::BIGINT AS total_keys
FROM compared
GROUP BY load_date
"""


def deltas_against_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each change record by comparing its event time with the party's curated record."""
    return compare_with_target(
        read_deltas(spark, data_dir), read_curated(spark, data_dir), CHANGE_SPEC
    )


DELTAS_AGAINST_CURATED_SQL = """
SELECT delta.*, stored_updated_at,
       CASE WHEN stored.party_key IS NULL THEN 'unknown_key'
            WHEN source_updated_at IS NULL OR stored_updated_at IS NULL THEN 'undated'
            WHEN source_updated_at > stored_updated_at THEN 'newer'
            WHEN source_updated_at = stored_updated_at THEN 'same'
            ELSE 'older' END AS relation
FROM party_deltas AS delta
LEFT JOIN (
    SELECT party_key, max(source_updated_at) AS stored_updated_at FROM party_curated GROUP BY ALL
) AS stored ON stored.party_key = delta.party_key
"""


def country_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich change records with service region and review tier, dropping unmatched countries."""
    deltas_df = read_deltas(spark, data_dir)
    enriched_df = reference_lookup(
        deltas_df, read_dataset(spark, data_dir, "country_ref"), ["country"]
    )
    return enriched_df.select(*deltas_df.columns, "service_region", "review_tier")


COUNTRY_ENRICHMENT_SQL = f"""
SELECT {CHANGE_COLUMNS}, service_region, review_tier
FROM party_deltas JOIN country_ref USING (country)
"""

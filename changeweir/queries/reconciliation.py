"""Queries that reconcile the curated table and the quality layers against the raw log."""

from __future__ import annotations

from dataclasses import astuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from changeweir.frames import create_dataframe, union_all
from changeweir.jobs.report_pack import write_report_pack
from changeweir.operators import audit, reconcile
from changeweir.operators.layers import LayerCounts, LayerNames
from changeweir.operators.quarantine import IS_QUARANTINED, quarantined_rows, valid_rows
from changeweir.operators.states import current_state
from changeweir.party import CHANGE_SPEC, LAYERS
from changeweir.queries.common import (
    CHECKED_DELTAS,
    CURRENT_PARTIES,
    TODAY,
    layers_checked_on_arrival,
    percentage_sql,
    read_curated,
    read_deltas,
)
from changeweir.sources.catalog import temporary_views
from changeweir.sources.datasets import read_dataset
from changeweir.sources.scratch import scratch_folder


def raw_curated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw and curated counts, with alerts for an empty or inflated curated table."""
    raw_df = read_deltas(spark, data_dir)
    curated_df = read_curated(spark, data_dir)
    return reconcile.reconcile_totals(raw_df, curated_df, CHANGE_SPEC.keys)


RAW_CURATED_TOTALS_SQL = f"""
SELECT *, raw_distinct_keys - curated_total_records AS missing_keys,
       {percentage_sql("curated_total_records", "raw_distinct_keys")} AS coverage_pct,
       curated_total_records = 0 AS alert_empty,
       curated_total_records > raw_distinct_keys AS alert_inflated
FROM (
    SELECT count(*) AS raw_total_records, count(DISTINCT party_key) AS raw_distinct_keys,
           (SELECT count(*) FROM party_curated) AS curated_total_records
    FROM party_deltas
)
"""


def raw_curated_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw key and curated row counts per business date in the log to find missing loads."""
    raw_df = read_deltas(spark, data_dir)
    curated_df = read_curated(spark, data_dir)
    return reconcile.reconcile_daily_counts(
        raw_df, curated_df, CHANGE_SPEC.keys, CHANGE_SPEC.changed_at
    )


_DAILY_SIDES = """
WITH raw AS (
    SELECT source_updated_at::DATE AS raw_date, count(DISTINCT party_key) AS raw_distinct_keys,
           count(*) AS raw_total_records
    FROM party_deltas GROUP BY ALL
), stored AS (
    SELECT source_updated_at::DATE AS stored_date, count(*) AS curated_count
    FROM party_curated GROUP BY ALL
)
SELECT coalesce(raw_date, stored_date) AS update_date, raw_distinct_keys, raw_total_records,
       curated_count, coalesce(raw_distinct_keys, 0) - coalesce(curated_count, 0) AS delta
"""

RAW_CURATED_DAILY_SQL = f"""{_DAILY_SIDES}
FROM raw LEFT JOIN stored ON raw_date = stored_date
ORDER BY update_date DESC NULLS LAST
"""


def raw_curated_daily_two_sided(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily counts for all curated rows, including dates missing from the raw log."""
    raw_df = read_deltas(spark, data_dir)
    curated_df = read_curated(spark, data_dir)
    return reconcile.reconcile_daily_counts(
        raw_df, curated_df, CHANGE_SPEC.keys, CHANGE_SPEC.changed_at, two_sided=True
    )


RAW_CURATED_DAILY_TWO_SIDED_SQL = f"""{_DAILY_SIDES}
FROM raw FULL JOIN stored ON raw_date IS NOT DISTINCT FROM stored_date
ORDER BY update_date DESC NULLS LAST
"""


def raw_curated_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find party keys that appear only in the raw log or only in the curated table."""
    raw_df = read_deltas(spark, data_dir)
    curated_df = read_curated(spark, data_dir)
    return reconcile.find_unmatched_keys(
        raw_df, curated_df, CHANGE_SPEC.keys, CHANGE_SPEC.changed_at
    )


RAW_CURATED_KEY_GAPS_SQL = """
SELECT party_key, gap, count(*) AS record_count, max(source_updated_at) AS latest_update
FROM (
    SELECT *, 'missing_in_curated' AS gap
    FROM party_deltas ANTI JOIN party_curated USING (party_key)
    UNION ALL
    SELECT *, 'missing_in_raw' FROM party_curated ANTI JOIN party_deltas USING (party_key)
)
WHERE party_key IS NOT NULL
GROUP BY ALL
"""


def message_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in each topic partition so those messages can be replayed."""
    messages_df = read_dataset(spark, data_dir, "party_messages")
    return reconcile.find_sequence_gaps(messages_df, ["topic_partition"], "msg_offset")


MESSAGE_OFFSET_GAPS_SQL = """
SELECT topic_partition, msg_offset + 1 AS first_missing,
       lead(msg_offset) OVER (PARTITION BY topic_partition ORDER BY msg_offset) - 1 AS last_missing,
       last_missing - msg_offset AS missing_count
FROM party_messages
QUALIFY missing_count > 0
"""


def curated_post_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the post-load checks on the stored curated table and count violations per check."""
    raw_df = read_deltas(spark, data_dir)
    curated_df = read_curated(spark, data_dir)
    return audit.post_load_checks(raw_df, curated_df, CHANGE_SPEC)


def curated_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated rows whose business timestamp differs from their key's latest in the raw log."""
    return audit.stale_rows(
        read_deltas(spark, data_dir), read_curated(spark, data_dir), CHANGE_SPEC
    )


CURATED_STALE_ROWS_SQL = """
SELECT party_key, source_updated_at, max_source_ts,
       if(source_updated_at < max_source_ts, 'behind', 'ahead') AS direction
FROM party_curated
JOIN (SELECT party_key, max(source_updated_at) AS max_source_ts FROM party_deltas GROUP BY ALL)
    USING (party_key)
WHERE source_updated_at <> max_source_ts
"""

CURATED_POST_CHECKS_SQL = f"""
SELECT *, violation_count = 0 AS passed
FROM (
    SELECT 'raw_not_empty', (count(*) = 0)::BIGINT FROM party_deltas
    UNION ALL
    SELECT 'one_row_per_key', count(*)
    FROM (SELECT party_key FROM party_curated GROUP BY party_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'latest_time_chosen', count(*) FROM ({CURATED_STALE_ROWS_SQL})
    UNION ALL
    SELECT 'deletes_preserved', count(*)
    FROM ({CURRENT_PARTIES}) ANTI JOIN (FROM party_curated WHERE is_deleted) USING (party_key)
    WHERE is_deleted
) AS checks (check_name, violation_count)
"""


def curated_rebuild_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of the stored curated table and a rebuild from the log."""
    rebuilt_df = current_state(read_deltas(spark, data_dir), CHANGE_SPEC)
    return audit.row_differences(
        read_curated(spark, data_dir), rebuilt_df, ("stored", "rebuilt")
    )


CURATED_REBUILD_DIFF_SQL = f"""
WITH rebuilt AS ({CURRENT_PARTIES})
SELECT *, count(*) AS surplus
FROM (
    SELECT *, 'stored' AS side FROM (FROM party_curated EXCEPT ALL FROM rebuilt)
    UNION ALL
    SELECT *, 'rebuilt' FROM (FROM rebuilt EXCEPT ALL FROM party_curated)
)
GROUP BY ALL
"""


def layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each quality layer, in pipeline order, and log any count mismatches."""
    counts = LayerCounts.stored(layers_checked_on_arrival(spark, data_dir), LAYERS)
    counts.report_breaches()
    rows = zip(astuple(LAYERS), range(1, 6), astuple(counts), strict=True)
    return create_dataframe(
        spark, rows, "layer string, layer_order int, record_count bigint"
    )


LAYER_COUNTS_SQL = f"""
SELECT unnest(['bronze_raw_customers', 'silver_customers_enriched', 'silver_customers_valid',
               'silver_customers_quarantine', 'gold_customer_curated']) AS layer,
       unnest([1, 2, 3, 4, 5]) AS layer_order,
       unnest([records, records, records - rejected, rejected, records - rejected]) AS record_count
FROM (
    SELECT count(*) AS records, count(*) FILTER (is_quarantined) AS rejected FROM {CHECKED_DELTAS}
)
ORDER BY layer_order
"""


def sql_report_pack_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten SQL reports and return each ``report`` with its ``row_count`` and ``path``.

    The raw log is validated once and written partitioned by the quarantine flag, so each report
    reads only its own layer. The stored curated table serves as the gold layer.
    """
    layers, enriched_dir = layers_checked_on_arrival(spark, data_dir), scratch_folder(
        spark, "enriched"
    )
    layers[LAYERS.enriched].write.partitionBy(IS_QUARANTINED).parquet(str(enriched_dir))
    enriched_df = spark.read.schema(layers[LAYERS.enriched].schema).parquet(
        str(enriched_dir)
    )
    layers |= {
        LAYERS.enriched: enriched_df,
        LAYERS.valid: valid_rows(enriched_df),
        LAYERS.quarantine: quarantined_rows(enriched_df),
        LAYERS.gold: read_curated(spark, data_dir),
    }
    run_id = uuid4().hex
    views = {f"{name}_{run_id}": layers[name] for name in astuple(LAYERS)}
    with temporary_views(views):
        reports = write_report_pack(
            LayerNames(*views), TODAY, scratch_folder(spark, "reports")
        )
    report_paths = [(report, str(table.path)) for report, table in reports.items()]
    row_marker_dfs = [
        table.read().select(lit(report).alias("report"), lit(1).alias("row"))
        for report, table in reports.items()
    ]
    return (
        union_all(
            [
                create_dataframe(spark, report_paths, "report string, path string"),
                *row_marker_dfs,
            ]
        )
        .groupBy("report")
        .agg(count("row").alias("row_count"), F.max("path").alias("path"))
    )

"""Table lifecycle jobs: catalog registration, compaction, retention and replay."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    current_timestamp,
    lit,
)

from changeweir import party
from changeweir.frames import (
    collect_control_rows,
    create_dataframe,
    run_concurrently,
    union_all,
)
from changeweir.functions.times import to_utc_ntz, timestamp_ntz_literal
from changeweir.jobs.admission import BATCH_ID
from changeweir.jobs.ingestion_run import run_ingestion
from changeweir.jobs.layered_load import ReplayableLayers, append_to_layers
from changeweir.jobs.maintenance import HISTORY_SCHEMA, compact, maintain
from changeweir.jobs.retention import delete_expired_folders, obsolete_files
from changeweir.operators.quarantine import REASONS
from changeweir.plans.sizing import BULK_WRITE_OPTIONS, COMPACTION_FILE_THRESHOLD
from changeweir.queries.common import (
    CHECKED_DELTAS,
    REASON_LIST,
    TODAY,
    read_deltas,
    scratch_namespace,
)
from changeweir.sources.datasets import read_dataset
from changeweir.sources.layer_tables import layer_tables
from changeweir.sources.scratch import scratch_folder, stash
from changeweir.sources.streams import table_stream
from changeweir.sources.tables import FolderTable
from changeweir.streaming.changes import start_sized_appends
from changeweir.streaming.runner import StreamOptions

SECOND_LOAD_FROM = date(2024, 3, 1)

_ROWS_PER_DATE = """
SELECT :stage AS stage, :label AS table_name, CAST(source_updated_at AS DATE) AS update_date,
       count(*) AS row_count, count(DISTINCT party_key) AS distinct_keys
FROM IDENTIFIER(:name)
GROUP BY update_date
"""
_ROWS_AND_KEYS = "SELECT count(*), count(DISTINCT party_key) FROM IDENTIFIER(:name)"


def named_tables_job(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Load the log in two parts and compact, querying each table's counts by SQL after each step."""
    output_dir = scratch_folder(spark, "named")
    namespace = scratch_namespace(output_dir, namespace)
    layers = party.layers(TODAY, to_utc_ntz(current_timestamp()))
    schema = party.CHANGE_SCHEMA
    curated_table = party.curated_table(
        output_dir / party.CURATED, schema, namespace, BULK_WRITE_OPTIONS
    )
    tables = layer_tables(output_dir, schema, layers, namespace, BULK_WRITE_OPTIONS)
    tables[party.CURATED] = curated_table.storage

    def snapshot_counts(stage: str) -> DataFrame:
        query_params = (
            {"stage": stage, "label": name, "name": f"{namespace}.{name}"}
            for name in tables
        )
        return stash(
            union_all(spark.sql(_ROWS_PER_DATE, params) for params in query_params),
            stage,
        )

    is_first_load = (
        col("ingested_at") < timestamp_ntz_literal(SECOND_LOAD_FROM)
    ).eqNullSafe(True)
    reports = []
    for load_id, load_filter in {
        "first_load": is_first_load,
        "second_load": ~is_first_load,
    }.items():
        append_to_layers(
            read_deltas(spark, data_dir).filter(load_filter), layers, tables, load_id
        )
        bronze_table = tables[party.LAYERS.bronze]
        load_df = bronze_table.read_loads([load_id])
        load_bytes = bronze_table.load_path(load_id).size()
        curated_table.merge(
            load_df.filter(party.CHANGE_SPEC.has_key()), load_id, load_bytes
        )
        # Apply any pending small load now, or every query on the table has to deduplicate by key.
        curated_table.fold()
        reports.append(snapshot_counts(load_id))
    run_concurrently(spark, compact, tables.values())
    return union_all([*reports, snapshot_counts("compacted")])


NAMED_TABLES_JOB_SQL = f"""
WITH loaded AS (
    SELECT * FROM {CHECKED_DELTAS}, unnest(['first_load', 'second_load', 'compacted']) AS s(stage)
    WHERE stage <> 'first_load' OR ingested_at < DATE '{SECOND_LOAD_FROM}'
), placed AS (
    SELECT stage, party_key, source_updated_at,
           unnest(['bronze_raw_customers', 'silver_customers_enriched'] || if(
               is_quarantined,
               ['silver_customers_quarantine'],
               ['silver_customers_valid', 'gold_customer_curated']
           )) AS table_name
    FROM loaded
    UNION ALL
    SELECT stage, party_key, max(source_updated_at), 'curated_customers_latest'
    FROM loaded WHERE party_key IS NOT NULL GROUP BY stage, party_key
)
SELECT stage, table_name, source_updated_at::DATE AS update_date, count(*) AS row_count,
       count(DISTINCT party_key) AS distinct_keys
FROM placed
GROUP BY ALL
"""


def scheduled_maintenance_job(
    spark: SparkSession,
    data_dir: str,
    file_limits: tuple[int, ...] = (COMPACTION_FILE_THRESHOLD, 4),
) -> DataFrame:
    """Run the day's validated loads, then run maintenance and report table stats per file limit."""
    output_dir = scratch_folder(spark, "maintained")
    namespace = scratch_namespace(output_dir)
    layer_names = replace(
        party.LAYERS, bronze="validated", quarantine="quarantine", gold="gold"
    )
    layers = party.layers(
        TODAY, to_utc_ntz(current_timestamp()), carry=[BATCH_ID], names=layer_names
    )
    feed_df = read_dataset(spark, data_dir, "party_feed")
    suite = party.expectation_suite(TODAY)
    if not feed_df.isEmpty():
        run_ingestion(
            feed_df,
            party.FEED_SCHEMA,
            suite,
            layers,
            layer_names,
            output_dir,
            namespace=namespace,
        )
    all_tables = layer_tables(output_dir, party.FEED_SCHEMA, layers, namespace)
    tables = {
        name: all_tables[name]
        for name in (layer_names.bronze, layer_names.quarantine, layer_names.gold)
    }
    history_table = FolderTable(output_dir / "maintenance_history", HISTORY_SCHEMA)

    rows = []
    for file_limit in file_limits:
        for name, report in maintain(
            tables, history_table, party.CHANGE_SPEC.keys, file_limit
        ).items():
            counts = spark.sql(_ROWS_AND_KEYS, {"name": f"{namespace}.{name}"}).first()
            file_stats = (
                report.before.file_count,
                report.after.file_count,
                report.after.total_bytes,
            )
            rows.append(
                (file_limit, name, *counts, report.files_removed > 0, *file_stats)
            )
    return create_dataframe(
        spark,
        rows,
        "file_limit int, table_name string, row_count bigint, distinct_keys bigint, "
        "compacted boolean, files_before bigint, files_after bigint, bytes_after bigint",
    )


def table_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact and vacuum a raw table while a stream that copies it lags by half of the loads."""
    output_dir = scratch_folder(spark, "retention")
    feed_df = read_dataset(spark, data_dir, "party_feed")
    raw_table, copy_table = (
        FolderTable(output_dir / name, party.FEED_SCHEMA) for name in ("raw", "copy")
    )
    options = StreamOptions(output_dir / "checkpoint")
    batch_id_col = col(BATCH_ID)
    batch_ids = sorted(
        n
        for (n,) in collect_control_rows(
            feed_df.select(batch_id_col).distinct(), "batches"
        )
    )
    is_first_half = batch_id_col.isin(batch_ids[: len(batch_ids) // 2])

    def collect_stats(stage: str) -> tuple:
        copied_counts = (
            copy_table.read().agg(count("*"), count_distinct(party.KEY)).first()
        )
        return (
            stage,
            raw_table.read().count(),
            *copied_counts,
            obsolete_files(raw_table).file_count,
        )

    def vacuum_and_report(stage: str, grace_period: timedelta) -> tuple:
        delete_expired_folders(raw_table, grace_period, [options.checkpoint])
        return collect_stats(stage)

    raw_table.append_each(feed_df.filter(is_first_half), batch_id_col)
    start_sized_appends(table_stream(raw_table), copy_table, options).wait()
    raw_table.append_each(feed_df.filter(~is_first_half), batch_id_col)
    compact(raw_table)
    rows = [
        collect_stats("compacted"),
        vacuum_and_report("in_grace", timedelta(1)),
        vacuum_and_report("lagging", timedelta(0)),
    ]
    start_sized_appends(table_stream(raw_table), copy_table, options).wait()
    return create_dataframe(
        spark,
        [*rows, vacuum_and_report("caught_up", timedelta(0))],
        "stage string, raw_rows bigint, copied_rows bigint, copied_keys bigint, "
        "obsolete_files bigint",
    )


def layers_replay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into the layers, replay resent batches, and return gold and quarantine rows."""
    layers = party.layers(TODAY, to_utc_ntz(current_timestamp()), carry=[BATCH_ID])
    output_dir = scratch_folder(spark, "replayed")
    layer_store = ReplayableLayers(output_dir, party.FEED_SCHEMA, layers, party.LAYERS)
    for dataset_name in ("party_feed", "party_feed_resends"):
        layer_store.load(read_dataset(spark, data_dir, dataset_name))
    gold_df = layer_store.tables[party.LAYERS.gold].read()
    outputs = {
        "gold": gold_df.withColumn(REASONS, array().cast("array<string>")),
        "quarantine": layer_store.tables[party.LAYERS.quarantine].read(),
    }
    return union_all(
        df.select(lit(layer).alias("layer"), BATCH_ID, *party.BUSINESS_COLUMNS, REASONS)
        for layer, df in outputs.items()
    )


LAYERS_REPLAY_JOB_SQL = f"""
WITH checked AS (
    SELECT *, {REASON_LIST} AS dq_reasons
    FROM (
        FROM party_feed ANTI JOIN party_feed_resends USING (batch_id)
        UNION ALL BY NAME
        FROM party_feed_resends
    )
)
SELECT if(dq_reasons = [], 'gold', 'quarantine') AS layer, batch_id, party_key, name, country, dob,
       source_updated_at, ingested_at, dq_reasons
FROM checked
"""

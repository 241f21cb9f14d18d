"""Batch commands for loading, validating and curating data."""

from __future__ import annotations

from argparse import Namespace
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import current_timestamp

from changeweir import client, party
from changeweir.cli.options import (
    add_command,
    add_namespace_option,
    add_today_option,
    read_dataset,
)
from changeweir.errors import DataValidationError
from changeweir.frames import collect_control_rows
from changeweir.functions.times import to_utc_ntz
from changeweir.jobs import client_load, csv_ingest
from changeweir.jobs.admission import BATCH_ID, HISTORY_SCHEMA, QualityGate
from changeweir.jobs.backfill import PROGRESS_SCHEMA, backfill
from changeweir.jobs.curate import curate
from changeweir.jobs.ingestion_run import SUCCESS, run_ingestion
from changeweir.jobs.layered_load import ReplayableLayers
from changeweir.jobs.routing import route_load
from changeweir.jobs.schema_evolution import SchemaEvolutionLoader
from changeweir.operators.rule_table import load_rules
from changeweir.plans.sizing import DEFAULT_NUM_FILES
from changeweir.sources.catalog import temporary_views
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable

_CSV_LANDING = "folder with one drop_date=<yyyy-MM-dd> folder of CSV files per day"


def add_commands(subparsers) -> None:
    parser = add_command(subparsers, "preflight", preflight, landing=_CSV_LANDING)
    parser.add_argument(
        "--day", type=date.fromisoformat, required=True, help="day to check"
    )

    parser = add_command(
        subparsers, "load-csv", load_csv, landing=_CSV_LANDING, table="raw table"
    )
    parser.add_argument(
        "--day", type=date.fromisoformat, help="default: every day not yet loaded"
    )
    parser.add_argument(
        "--files", type=int, default=DEFAULT_NUM_FILES, help="per day; 0: by volume"
    )
    add_namespace_option(parser)

    parser = add_command(
        subparsers,
        "evolve-csv",
        evolve_csv,
        landing=_CSV_LANDING,
        tables="folder of the raw, schema_changes, refused_files and bad_lines tables",
    )
    parser.add_argument(
        "--approved", nargs="*", default=(), help="columns that files may add"
    )
    add_namespace_option(parser)

    parser = add_command(
        subparsers,
        "curate-csv",
        curate_csv,
        landing=_CSV_LANDING,
        tables="folder of the raw, quarantine and curated tables",
    )
    add_namespace_option(parser)

    parser = add_command(
        subparsers,
        "load-clients",
        load_clients,
        landing="folder with one date=<yyyy-MM-dd> folder of Parquet files per day",
        table="client table",
        run_id="the scheduler's name for this run",
        environment="label for the log",
    )
    parser.add_argument(
        "--run-date", type=date.fromisoformat, required=True, help="day to load"
    )
    parser.add_argument(
        "--schema", default=client.EXTRACT_SCHEMA, help="the extract's columns"
    )
    parser.add_argument(
        "--replace-day", action="store_true", help="replace instead of upserting"
    )

    parser = add_command(
        subparsers,
        "validate",
        validate_and_append,
        input="catalog name or path of one data set",
        tables="folder of the validated and history tables",
    )
    parser.add_argument(
        "--batch-id", type=int, required=True, help="identifies the data set"
    )

    add_command(
        subparsers,
        "route",
        route,
        input="catalog name or path of one load",
        rules="catalog name or path of the rule table",
        tables="folder of the kept, quarantine and violations tables",
        load_id="identifies the load",
    )

    parser = add_command(
        subparsers,
        "ingest",
        ingest,
        input="catalog name or path of one or more feed batches",
        tables="folder of the layer tables",
    )
    add_today_option(parser)
    add_namespace_option(parser)

    parser = add_command(
        subparsers,
        "replay",
        replay,
        input="catalog name or path of one or more feed batches, new or sent again",
        tables="folder of the layer tables, which are partitioned by batch",
    )
    parser.add_argument(
        "--withdraw", type=int, nargs="+", default=(), help="batches to take out"
    )
    add_today_option(parser)

    parser = add_command(
        subparsers,
        "curate",
        curate_by_name,
        input_table="catalog name or path of the change log",
        output_table="catalog name of the curated table",
    )
    parser.add_argument(
        "--buckets", type=int, help="bucket a new table, so merges shuffle less"
    )

    parser = add_command(
        subparsers,
        "backfill",
        backfill_curated,
        input="catalog name or path of the change log",
        tables="folder of the curated and backfill_progress tables",
    )
    parser.add_argument(
        "--day-column", help="the log's column of arrival dates, if it has one"
    )
    parser.add_argument(
        "--days-per-step", type=int, default=1, help="days merged at a time"
    )
    add_namespace_option(parser)


def _csv_landing(spark: SparkSession, args: Namespace) -> DatePartitionFolders:
    return DatePartitionFolders(SharedPath(spark, args.landing), csv_ingest.DROP_DATE)


def preflight(spark: SparkSession, args: Namespace) -> None:
    """Check that a daily CSV drop exists, is non-empty and has the expected columns."""
    csv_ingest.assert_drop_ready(_csv_landing(spark, args), args.day, party.CSV_SCHEMA)


def load_csv(spark: SparkSession, args: Namespace) -> None:
    """Append daily CSV drops to the raw table, loading each day atomically."""
    landing = _csv_landing(spark, args)
    schema = party.CSV_SCHEMA
    raw_table = csv_ingest.raw_table(
        SharedPath(spark, args.table), schema, args.namespace
    )
    if args.day:
        csv_ingest.load_drop(landing, args.day, schema, raw_table, args.files)
    elif failed_dates := csv_ingest.load_drops(landing, schema, raw_table, args.files):
        raise DataValidationError(
            f"These days were not loaded: {', '.join(map(str, failed_dates))}"
        )


def evolve_csv(spark: SparkSession, args: Namespace) -> None:
    """Append new CSV drops to the raw table, adding approved columns and rejecting other drift."""
    tables_root = SharedPath(spark, args.tables)
    loader = SchemaEvolutionLoader(
        tables_root, party.CSV_SCHEMA, args.approved, args.namespace
    )
    loader.load_all(_csv_landing(spark, args))


def curate_csv(spark: SparkSession, args: Namespace) -> None:
    """Load new CSV drops into the raw and curated tables, quarantining invalid records."""
    tables_root = SharedPath(spark, args.tables)
    schema = party.CSV_SCHEMA
    csv_ingest.curate_drops(
        _csv_landing(spark, args),
        schema,
        party.HARD_RULES,
        csv_ingest.raw_table(tables_root / "raw", schema, args.namespace),
        csv_ingest.quarantine_table(tables_root / "quarantine", schema, args.namespace),
        party.curated_table(tables_root / "curated", schema, args.namespace),
    )


def load_clients(spark: SparkSession, args: Namespace) -> None:
    """Upsert a daily client extract into the date-partitioned client table."""
    load_fn = (
        client_load.reload_clients if args.replace_day else client_load.load_clients
    )
    load_fn(
        DatePartitionFolders(
            SharedPath(spark, args.landing), client_load.FOLDER_COLUMN
        ),
        client_load.client_table(SharedPath(spark, args.table), args.schema),
        client_load.ClientRun(args.run_date, args.run_id, args.environment),
    )


def validate_and_append(spark: SparkSession, args: Namespace) -> None:
    """Append a dataset if it passes the hard rules, and log warnings for failed soft rules."""
    df = read_dataset(spark, args.input)
    tables_root = SharedPath(spark, args.tables)
    validated = FolderTable(tables_root / "validated", df.schema)
    history = FolderTable(tables_root / "history", HISTORY_SCHEMA)
    QualityGate(validated, party.HARD_RULES, party.SOFT_RULES, history).admit(
        df, args.batch_id
    )


def route(spark: SparkSession, args: Namespace) -> None:
    """Keep, quarantine or drop each row of a load according to a rule table."""
    df = read_dataset(spark, args.input)
    rule_set = load_rules(read_dataset(spark, args.rules), df.schema)
    route_load(df, rule_set, SharedPath(spark, args.tables), args.load_id)


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Run the pre-flight check, quality gate, layered load and reconciliation."""
    report_df = run_ingestion(
        read_dataset(spark, args.input),
        party.FEED_SCHEMA,
        party.expectation_suite(args.today),
        party.layers(args.today, to_utc_ntz(current_timestamp()), carry=[BATCH_ID]),
        party.LAYERS,
        SharedPath(spark, args.tables),
        namespace=args.namespace,
    )
    runs = collect_control_rows(report_df, "runs")
    if failed_batch_ids := sorted(
        run.batch_id for run in runs if run.status != SUCCESS
    ):
        raise DataValidationError(
            f"These batches failed validation: {failed_batch_ids}"
        )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Load batches into the layer tables, overwriting any earlier version of each batch."""
    layers = party.layers(args.today, to_utc_ntz(current_timestamp()), carry=[BATCH_ID])
    tables_root = SharedPath(spark, args.tables)
    layer_tables = ReplayableLayers(
        tables_root, party.FEED_SCHEMA, layers, party.LAYERS
    )
    layer_tables.load(read_dataset(spark, args.input), args.withdraw)


def curate_by_name(spark: SparkSession, args: Namespace) -> None:
    """Merge each party's latest change into the curated table, creating the table if needed."""
    with temporary_views({"change_log": read_dataset(spark, args.input_table)}):
        curate(
            spark,
            "change_log",
            args.output_table,
            party.CHANGE_SPEC,
            buckets=args.buckets,
        )


def backfill_curated(spark: SparkSession, args: Namespace) -> None:
    """Backfill the curated table from a change log by arrival date, resuming if interrupted."""
    changes_df = read_dataset(spark, args.input)
    tables_root = SharedPath(spark, args.tables)
    curated = party.curated_table(
        tables_root / "curated", changes_df.schema, args.namespace
    )
    progress = FolderTable(tables_root / "backfill_progress", PROGRESS_SCHEMA)
    backfill(
        changes_df,
        curated,
        progress,
        party.CHANGE_SPEC,
        args.days_per_step,
        args.day_column,
    )

"""Table maintenance and reporting commands."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from dataclasses import astuple
from datetime import timedelta

from pyspark.sql import SparkSession

from changeweir import party
from changeweir.cli.options import (
    Command,
    add_command,
    add_today_option,
    read_dataset,
    resolve_table,
)
from changeweir.jobs.maintenance import (
    HISTORY_SCHEMA,
    compact,
    compact_partitions,
    maintain,
)
from changeweir.jobs.report_pack import write_report_pack
from changeweir.jobs.retention import find_expired_folders
from changeweir.jobs.routing import release_from_quarantine
from changeweir.operators.layers import LayerNames
from changeweir.plans.sizing import COMPACTION_FILE_THRESHOLD, MIB, TARGET_BYTES
from changeweir.queries import discover_queries
from changeweir.sources.catalog import CatalogTable, temporary_views
from changeweir.sources.named_table import existing_table, open_table
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable

_TABLE = "the table's folder or, if it has one, its name"


def add_commands(subparsers) -> None:
    parser = _add_compaction_command(subparsers, "compact", compact_table, table=_TABLE)
    parser.add_argument(
        "--only-above-files", type=int, default=0, help="spare smaller tables"
    )
    parser.add_argument(
        "--cluster-by", nargs="+", default=(), help="give files ranges of these"
    )

    partitions_parser = _add_compaction_command(
        subparsers,
        "compact-partitions",
        compact_by_partition,
        table="catalog name of the table",
    )
    maintain_parser = _add_compaction_command(
        subparsers, "maintain", maintain_tables, history="folder for the records"
    )
    maintain_parser.add_argument(
        "--tables", nargs="+", required=True, help="their folders or names"
    )
    maintain_parser.add_argument(
        "--cluster-by", nargs="+", default=party.CHANGE_SPEC.keys, help="key columns"
    )
    for parser in (partitions_parser, maintain_parser):
        parser.add_argument(
            "--file-limit",
            type=int,
            default=COMPACTION_FILE_THRESHOLD,
            help="due above",
        )

    parser = add_command(subparsers, "superseded", list_superseded, table=_TABLE)
    parser.add_argument(
        "--grace-hours", type=float, default=24, help="spare newer replacements"
    )
    parser.add_argument(
        "--checkpoints", nargs="+", default=(), help="of the streams that read it"
    )

    parser = add_command(
        subparsers, "recheck", recheck, tables="folder of the layer tables"
    )
    parser.add_argument(
        "--countries", help="Parquet files whose column country lists the allowed"
    )
    add_today_option(parser)

    parser = add_command(
        subparsers, "reports", write_reports, output="folder for the reports"
    )
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables", help="folder of the layer tables (default: use the catalog)"
    )
    source_group.add_argument(
        "--namespace", help="where the catalog has them (default: the current one)"
    )
    add_today_option(parser)

    parser = add_command(
        subparsers, "query", run_query, data_dir="folder of <data set>.parquet"
    )
    parser.formatter_class, parser.epilog = (
        RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    parser.add_argument(
        "name", choices=discover_queries(), metavar="NAME", help="one of those below"
    )
    parser.add_argument(
        "--output", help="new folder for the result (default: show its first rows)"
    )


def _add_compaction_command(
    subparsers, name: str, run: Command, **required: str
) -> ArgumentParser:
    parser = add_command(subparsers, name, run, **required)
    parser.add_argument(
        "--target-mib", type=int, default=TARGET_BYTES // MIB, help="file size"
    )
    return parser


def _format_query_list() -> str:
    summaries = {
        name: query.__doc__.partition("\n")[0]
        for name, query in discover_queries().items()
    }
    return "\n".join(
        f"{name}\n    {summary}" for name, summary in sorted(summaries.items())
    )


def compact_table(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files without changing its data."""
    table = resolve_table(spark, args.table)
    compact(table, args.target_mib * MIB, args.only_above_files, args.cluster_by)


def compact_by_partition(spark: SparkSession, args: Namespace) -> None:
    """Compact the partitions of a catalog table that exceed the file limit."""
    compact_partitions(
        CatalogTable(spark, args.table), args.target_mib * MIB, args.file_limit
    )


def maintain_tables(spark: SparkSession, args: Namespace) -> None:
    """Compact and cluster tables that exceed the file limit; run after the day's last load."""
    tables = {name: resolve_table(spark, name) for name in args.tables}
    history = FolderTable(SharedPath(spark, args.history), HISTORY_SCHEMA)
    maintain(tables, history, args.cluster_by, args.file_limit, args.target_mib * MIB)


def list_superseded(spark: SparkSession, args: Namespace) -> None:
    """Print a table's superseded folders that a retention policy can safely delete."""
    checkpoints = [SharedPath(spark, checkpoint) for checkpoint in args.checkpoints]
    grace_period = timedelta(hours=args.grace_hours)
    for folder in find_expired_folders(
        resolve_table(spark, args.table), grace_period, checkpoints
    ):
        print(folder)


def recheck(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined rows and move those that now pass to the valid table."""
    tables_root = SharedPath(spark, args.tables)
    quarantine = existing_table(tables_root / party.LAYERS.quarantine)
    bronze = FolderTable.existing(tables_root / party.LAYERS.bronze)
    valid = open_table(tables_root / party.LAYERS.valid, bronze.schema, namespace=None)
    reference_dfs = (
        [read_dataset(spark, args.countries).select("country")]
        if args.countries
        else []
    )
    release_from_quarantine(
        quarantine, valid, party.quarantine_rules(args.today), reference_dfs
    )


def write_reports(spark: SparkSession, args: Namespace) -> None:
    """Write the ten duplicate, reconciliation and rejection reports for the layer tables."""
    view_names = astuple(party.LAYERS) if args.tables else ()
    prefix = f"{args.namespace}." if args.namespace else ""
    table_names = LayerNames(*[prefix + name for name in astuple(party.LAYERS)])
    with temporary_views(
        {name: read_dataset(spark, f"{args.tables}/{name}") for name in view_names}
    ):
        write_report_pack(table_names, args.today, SharedPath(spark, args.output))


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a folder of datasets."""
    result_df = discover_queries()[args.name](spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)

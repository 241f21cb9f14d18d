"""Shared helpers for declaring CLI commands and resolving their arguments."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from contextlib import suppress
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from changeweir.sources.latest_table import current_rows
from changeweir.sources.named_table import NamedTable, existing_table
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable, PartitionedTable

Command = Callable[[SparkSession, Namespace], None]


def add_command(subparsers, name: str, run: Command, **required: str) -> ArgumentParser:
    """Register a subcommand and its required options, using ``run``'s docstring as help text."""
    parser = subparsers.add_parser(name, help=run.__doc__, description=run.__doc__)
    parser.set_defaults(run=run)
    for option, help_text in required.items():
        parser.add_argument(
            f"--{option.replace('_', '-')}", required=True, help=help_text
        )
    return parser


def add_today_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--today",
        type=date.fromisoformat,
        default=datetime.now(timezone.utc).date(),
        help="the last allowed date of birth (default: the current UTC date)",
    )


def add_namespace_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--namespace", help="existing namespace in which the tables get names"
    )


def resolve_table(spark: SparkSession, location: str) -> FolderTable:
    """Look up a table written by a job, by path or catalog name."""
    if "/" in location:
        return existing_table(SharedPath(spark, location))
    if table := NamedTable.by_name(spark, location):
        return table
    raise LookupError(f"{location} is not the name of a table that a job wrote")


def read_dataset(spark: SparkSession, location: str) -> DataFrame:
    """Read a catalog table, a table folder written by a job, or plain Parquet files."""
    if "/" not in location:
        return spark.table(location)
    with suppress(FileNotFoundError):
        return current_rows(FolderTable.existing(SharedPath(spark, location)))
    with suppress(FileNotFoundError):
        return PartitionedTable.existing(SharedPath(spark, location)).read()
    return spark.read.parquet(location)

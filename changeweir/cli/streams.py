"""Streaming commands that either process all available data and exit, or run until stopped."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from changeweir import party
from changeweir.cli.options import Command, add_command, add_namespace_option
from changeweir.functions.times import to_utc_ntz
from changeweir.jobs.admission import HISTORY_SCHEMA, QualityGate
from changeweir.operators.rules import CURRENT_DATE
from changeweir.sources.json_messages import MESSAGE_SCHEMA
from changeweir.sources.named_table import open_table
from changeweir.sources.paths import SharedPath
from changeweir.sources.streams import kafka_messages, parquet_stream
from changeweir.sources.tables import FolderTable
from changeweir.streaming.changes import start_upsert
from changeweir.streaming.gate import start_gate
from changeweir.streaming.layers import LayeredStream
from changeweir.streaming.messages import message_quarantine, start_message_curation
from changeweir.streaming.runner import StreamOptions


def add_commands(subparsers) -> None:
    gate_parser = _add_stream_command(
        subparsers, "stream-gate", stream_gate, "the validated and history tables"
    )
    gate_parser.add_argument(
        "--environment", required=True, help="each has a checkpoint of its own"
    )
    layers_parser = _add_stream_command(
        subparsers, "stream-layers", stream_layers, "the layer tables"
    )
    upsert_parser = _add_stream_command(
        subparsers, "stream-upsert", stream_upsert, "the curated table"
    )
    for parser in (gate_parser, layers_parser, upsert_parser):
        parser.add_argument(
            "--input", required=True, help="folder in which Parquet files arrive"
        )
        parser.add_argument(
            "--schema", default=party.CHANGE_SCHEMA, help="the files' columns"
        )

    parser = _add_stream_command(
        subparsers,
        "stream-messages",
        stream_messages,
        "the curated and rejected_messages tables",
    )
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--input", help="folder in which Parquet files of messages arrive"
    )
    source_group.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="topic to read"
    )


def _add_stream_command(
    subparsers, name: str, run: Command, tables: str
) -> ArgumentParser:
    parser = add_command(
        subparsers,
        name,
        run,
        tables=f"folder of {tables}",
        checkpoint="folder for the progress",
    )
    parser.add_argument(
        "--interval", help='keep running at this pace, such as "1 minute"'
    )
    add_namespace_option(parser)
    return parser


def _options(spark: SparkSession, args: Namespace) -> StreamOptions:
    return StreamOptions(SharedPath(spark, args.checkpoint), args.interval)


def _read_change_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return parquet_stream(SharedPath(spark, args.input), args.schema)


def stream_gate(spark: SparkSession, args: Namespace) -> None:
    """Append each micro-batch that passes the expectation suite; stop at the first failure."""
    tables_root = SharedPath(spark, args.tables)
    gate = QualityGate(
        open_table(tables_root / "validated", args.schema, args.namespace),
        party.expectation_suite(CURRENT_DATE),
        history=FolderTable(tables_root / "history", HISTORY_SCHEMA),
    )
    start_gate(
        _read_change_stream(spark, args), gate, _options(spark, args), args.environment
    ).wait()


def stream_layers(spark: SparkSession, args: Namespace) -> None:
    """Stream changes through the bronze, enriched, valid and gold layers; quarantine bad rows."""
    layers = party.layers(CURRENT_DATE, to_utc_ntz(current_timestamp()))
    tables_root = SharedPath(spark, args.tables)
    options = _options(spark, args)
    LayeredStream(
        _read_change_stream(spark, args), layers, tables_root, options, args.namespace
    ).run()


def stream_upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert changes into the curated table, handling late, duplicate and out-of-order events."""
    tables_root = SharedPath(spark, args.tables)
    curated = party.curated_table(tables_root / "curated", args.schema, args.namespace)
    start_upsert(
        _read_change_stream(spark, args), curated, _options(spark, args)
    ).wait()


def stream_messages(spark: SparkSession, args: Namespace) -> None:
    """Upsert JSON messages into the curated table, quarantining invalid messages."""
    tables_root = SharedPath(spark, args.tables)
    messages_df = (
        kafka_messages(spark, *args.kafka)
        if args.kafka
        else parquet_stream(SharedPath(spark, args.input), MESSAGE_SCHEMA)
    )
    start_message_curation(
        messages_df,
        party.quarantine_rules(CURRENT_DATE),
        party.curated_table(tables_root / "curated", namespace=args.namespace),
        message_quarantine(tables_root / "rejected_messages"),
        _options(spark, args),
    ).wait()

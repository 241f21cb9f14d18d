"""Streaming jobs for change records. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, current_timestamp

from changeweir.functions.rows import all_not_null
from changeweir.functions.times import hour_start
from changeweir.jobs.sized_writes import append_sized
from changeweir.operators.layout import rebalance_by_size
from changeweir.operators.rejections import ALERT_THRESHOLD_PCT, with_rejection_rate
from changeweir.operators.rules import Rule, violates_any_rule
from changeweir.plans.sizing import TARGET_BYTES
from changeweir.sources.latest_table import LatestTable
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable
from changeweir.streaming.runner import (
    Batch,
    RunningStream,
    Source,
    StreamOptions,
    append_unless_empty,
    start_stream,
)

HOURLY_RATE_SCHEMA = (
    "hour_start timestamp_ntz, row_count bigint, rejected_count bigint, "
    "rejection_rate_pct double, alert boolean"
)


def start_upsert(
    source: Source, target: LatestTable, options: StreamOptions
) -> RunningStream:
    """Start a stream that upserts changes into ``target``, dropping rows with a null key.

    A stored row is only replaced by a newer one, so the result does not depend on arrival order,
    batch boundaries or replays.
    """

    def upsert_batch(batch: Batch) -> None:
        target.merge(batch.rows.filter(all_not_null(*target.keys)), batch.load_id)

    return start_stream(source, upsert_batch, options)


def start_sized_appends(
    source: Source,
    output: FolderTable,
    options: StreamOptions,
    target_bytes: int = TARGET_BYTES,
) -> RunningStream:
    """Start a stream that appends each batch unchanged, in files sized for ``target_bytes``."""

    def append_batch(batch: Batch) -> None:
        append_sized(batch.rows, output, batch.load_id, target_bytes)

    return start_stream(source, append_batch, options)


def start_deduplication(
    stream: DataFrame,
    output: FolderTable,
    options: StreamOptions,
    keep_batch: bool = True,
) -> RunningStream:
    """Start a stream that deduplicates on the output columns, appending each row when first seen.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation
    combines them before the shuffle. The state holds the timestamps of the first and last batch
    that contained each row, which are equal only while the row is new.

    With ``keep_batch``, new rows are cached first so that a failed write task does not have to
    update the state again. Otherwise, a single pass updates the state and writes the rows.
    """
    columns = output.schema.names
    new_rows_df = (
        stream.select(*columns, current_timestamp().alias("_batch_time"))
        .groupBy(*columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
    )

    def append_batch(batch: Batch) -> None:
        if not keep_batch and output.has_load(batch.load_id):
            # A retried batch is not written again, but must be consumed to commit its state.
            batch.rows.count()
        append_unless_empty(rebalance_by_size(batch.rows), output, batch.load_id)

    return start_stream(
        new_rows_df,
        append_batch,
        options,
        "update",
        keep_batch,
        large_state=True,
        also_empty=True,
    )


def hourly_rate_table(path: SharedPath) -> LatestTable:
    """Return the output table for ``start_rejection_monitor``.

    Counts only increase, so the row with the highest count is the latest.
    """
    return LatestTable(
        FolderTable(path, HOURLY_RATE_SCHEMA), ["hour_start"], ["row_count"]
    )


def start_rejection_monitor(
    stream: DataFrame,
    rules: Sequence[Rule],
    time_column: str,
    rate_table: LatestTable,
    options: StreamOptions,
    alert_threshold_pct: float = ALERT_THRESHOLD_PCT,
) -> RunningStream:
    """Start tracking the percentage of rows violating ``rules`` per clock hour of ``time_column``.

    A late row updates the hour it belongs to. The state is two counters per hour.
    """
    hourly_df = stream.groupBy(hour_start(time_column).alias("hour_start")).agg(
        count("*").alias("row_count"),
        count_if(violates_any_rule(rules)).alias("rejected_count"),
    )

    def upsert_batch(batch: Batch) -> None:
        rate_table.merge(batch.rows, batch.load_id)

    rates_df = with_rejection_rate(hourly_df, "row_count", alert_threshold_pct)
    return start_stream(rates_df, upsert_batch, options, "update", keep_batch=True)

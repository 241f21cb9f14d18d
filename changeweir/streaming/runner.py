"""Helpers for starting ``foreachBatch`` streams and awaiting their termination."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, field, replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from changeweir.errors import DataValidationError
from changeweir.frames import cached
from changeweir.session import default_settings
from changeweir.sources.batch_feed import BatchFeed
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import Audit, FolderTable

Source = DataFrame | BatchFeed

_POLL_SECONDS = 0.5

# Unbounded streaming state eventually exceeds the heap; RocksDB keeps it on disk.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """The checkpoint location and trigger interval of a stream.

    Without an ``interval``, such as "1 minute", the stream processes the available data and stops.
    """

    checkpoint: SharedPath
    interval: str | None = None

    def under(self, name: str) -> StreamOptions:
        """Return a copy of these options with a separate checkpoint in the subfolder ``name``."""
        return replace(self, checkpoint=self.checkpoint / name)


@dataclass(frozen=True)
class Batch:
    """A micro-batch of a stream.

    ``load_id`` is unique per batch and stable across retries, so appends that use it are
    exactly-once.
    """

    rows: DataFrame
    batch_id: int
    load_id: str


@dataclass(frozen=True)
class RunningStream:
    """A started stream. ``query`` is the underlying Spark ``StreamingQuery``."""

    query: StreamingQuery
    refusals: list[DataValidationError] = field(repr=False)

    def wait(self) -> None:
        """Block until the stream terminates. If validation failed, raise the original error."""
        try:
            self.query.awaitTermination()
        except StreamingQueryException:
            if self.refusals:
                raise self.refusals[-1] from None
            raise


def await_any_termination(streams: Sequence[RunningStream]) -> None:
    """Block until any stream terminates, then stop the others and propagate any failure."""
    try:
        while all(stream.query.isActive for stream in streams):
            time.sleep(_POLL_SECONDS)
    finally:
        for stream in streams:
            stream.query.stop()
    for stream in streams:
        stream.wait()


def start_stream(
    source: Source,
    handler: Callable[[Batch], object],
    options: StreamOptions,
    output_mode: str = "append",
    keep_batch: bool = False,
    large_state: bool = False,
    also_empty: bool = False,
) -> RunningStream:
    """Start a stream that calls ``handler`` for each non-empty batch, without blocking.

    With ``keep_batch``, each batch is fully materialised and cached before ``handler`` runs. A
    stateful source requires this unless ``handler`` fully consumes every batch, including retries:
    Spark commits a partition's state only after all its rows have been read. With ``large_state``,
    state is kept on disk unless the session already configures a state store. With ``also_empty``,
    the emptiness check is skipped and ``handler`` gets every batch; see ``append_unless_empty``.
    """
    validation_errors: list[DataValidationError] = []

    def process_notification(_: DataFrame, position: int) -> None:
        batch_id = source.batch_at(position)
        handler(Batch(source.read(batch_id), batch_id, str(batch_id)))

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch ids at 0, but has a new query id.
        query_id = df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch = Batch(df, batch_id, f"{query_id}-{batch_id}")
        if keep_batch:
            with cached(df):
                if df.count() or also_empty:
                    handler(batch)
        elif also_empty or not df.isEmpty():
            handler(batch)

    stream, process = (
        (source.notices(), process_notification)
        if isinstance(source, BatchFeed)
        else (source, process_batch)
    )

    def process_and_record_errors(df: DataFrame, batch_id: int) -> None:
        try:
            process(df, batch_id)
        except DataValidationError as error:
            validation_errors.append(error)
            raise

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.foreachBatch(process_and_record_errors)
        .outputMode(output_mode)
        .option("checkpointLocation", str(options.checkpoint))
        .trigger(**trigger)
    )
    with default_settings(
        stream.sparkSession, _ROCKSDB_STATE_SETTINGS if large_state else {}
    ):
        return RunningStream(writer.start(), validation_errors)


class _EmptyLoadError(Exception):
    """Raised to abort an append that staged no rows."""


def append_unless_empty(
    df: DataFrame, table: FolderTable, load_id: str, audit: Audit | None = None
) -> None:
    """Append ``df``, counting rows during the write. Nothing is published if it is empty."""
    observation = Observation()

    def audit_non_empty(staged_df: DataFrame) -> None:
        # The optimiser may eliminate the observed count, so confirm against the staged files.
        if not observation.get.get("rows") and staged_df.isEmpty():
            raise _EmptyLoadError
        if audit:
            audit(staged_df)

    with suppress(_EmptyLoadError):
        table.append(
            df.observe(observation, count("*").alias("rows")), load_id, audit_non_empty
        )

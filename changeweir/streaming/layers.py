"""Run declared layers as independent streams connected only through their tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from changeweir.frames import run_concurrently
from changeweir.jobs.admission import HISTORY_SCHEMA
from changeweir.jobs.layered_load import group_by_dependency_level
from changeweir.operators.layers import Layer, LayerCounts, LayerNames
from changeweir.session import default_settings
from changeweir.sources.layer_tables import layer_tables
from changeweir.sources.paths import SharedPath
from changeweir.sources.streams import table_stream
from changeweir.sources.tables import FolderTable
from changeweir.streaming.expectations import start_expectations
from changeweir.streaming.runner import (
    RunningStream,
    StreamOptions,
    await_any_termination,
)

# Parquet footers store row counts, but only the DataSource V2 reader can push counts down to them.
_AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}


class LayeredStream:
    """One stream, checkpoint and table per layer, each reading its upstream incrementally.

    ``tables`` maps layer names to tables, and ``metrics`` holds the metrics tables of the layers
    that declare expectations. A stopped layer blocks only its downstream layers. If ``namespace``
    is set, each layer can be queried by name in that namespace.
    """

    def __init__(
        self,
        source: DataFrame,
        layers: Sequence[Layer],
        folder: SharedPath,
        options: StreamOptions,
        namespace: str | None = None,
    ):
        self._source = source
        self._layers = layers
        self._options = options
        self.tables = layer_tables(folder, source.schema, layers, namespace)
        self.metrics = {
            layer.name: FolderTable(
                folder / f"{layer.name}_expectations", HISTORY_SCHEMA
            )
            for layer in layers
            if layer.expectations
        }

    def run(self) -> None:
        """Run until any layer terminates if a trigger interval is set, otherwise ``catch_up``."""
        if self._options.interval:
            await_any_termination(self.start())
        else:
            self.catch_up()

    def start(self) -> list[RunningStream]:
        """Start all layers without blocking. Requires a trigger interval in the options."""
        return [self._start(layer, self._options) for layer in self._layers]

    def catch_up(self) -> None:
        """Process the available data through all layers in dependency order, then return."""
        spark = self._source.sparkSession
        options = StreamOptions(self._options.checkpoint)
        for ready_layers in group_by_dependency_level(self._layers):
            run_concurrently(
                spark, lambda layer: self._start(layer, options).wait(), ready_layers
            )

    def counts(self, names: LayerNames) -> LayerCounts:
        """Return the row count of each quality layer, read from its Parquet footers."""
        with default_settings(self._source.sparkSession, _AGGREGATE_PUSHDOWN_SETTINGS):
            layer_dfs = {name: table.read() for name, table in self.tables.items()}
            return LayerCounts.stored(layer_dfs, names)

    def _start(self, layer: Layer, options: StreamOptions) -> RunningStream:
        upstream = (
            table_stream(self.tables[layer.upstream])
            if layer.upstream
            else self._source
        )
        return start_expectations(
            layer.build(upstream),
            layer.expectations,
            self.tables[layer.name],
            options.under(layer.name),
            self.metrics.get(layer.name),
            as_divided=layer.keeps_most_rows,
        )

"""Batch loading of the data quality layers, as append-only loads or replayable batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeweir.errors import ChecksFailedError
from changeweir.frames import collect_control_rows, create_dataframe, run_concurrently
from changeweir.jobs.admission import BATCH_ID
from changeweir.jobs.sized_writes import append_prepartitioned
from changeweir.operators.expectations import ExpectationSuite
from changeweir.operators.layers import Layer, LayerCounts, LayerNames, derive_layers
from changeweir.operators.rules import Action, filter_rules_by_action, apply_drop_rules
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable, PartitionedTable


def build_layer(layer: Layer, upstream_df: DataFrame) -> DataFrame:
    """Build a layer from upstream and apply its drop rules. Raise if a critical rule fails."""
    layer_df = layer.build(upstream_df)
    if critical_rules := filter_rules_by_action(layer.expectations, Action.FAIL):
        ExpectationSuite(critical_rules).verdict(layer_df).enforce()
    return apply_drop_rules(layer_df, layer.expectations)


def group_by_dependency_level(layers: Sequence[Layer]) -> Iterator[list[Layer]]:
    """Yield groups of layers in dependency order. Layers in a group can be loaded concurrently."""
    upstream_names: list[str | None] = [None]
    while level := [layer for layer in layers if layer.upstream in upstream_names]:
        yield level
        upstream_names = [layer.name for layer in level]


def append_to_layers(
    df: DataFrame,
    layers: Sequence[Layer],
    tables: Mapping[str, FolderTable],
    load_id: object,
) -> None:
    """Append one load to every layer, building each from its stored upstream table.

    A retry appends only to the layers that are missing the load.
    """

    def load_layer(layer: Layer) -> None:
        upstream_df = (
            tables[layer.upstream].read_loads([load_id]) if layer.upstream else df
        )
        append_prepartitioned(
            build_layer(layer, upstream_df), tables[layer.name], load_id
        )

    for level in group_by_dependency_level(layers):
        run_concurrently(df.sparkSession, load_layer, level)


class ReplayableLayers:
    """Layer tables in ``folder``, partitioned by batch so any batch can be replayed or deleted.

    Every layer must keep the ``batch_id`` column.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        layers: Sequence[Layer],
        names: LayerNames,
    ):
        self._layers, self._names = layers, names
        layer_dfs = derive_layers(create_dataframe(folder.spark, [], schema), layers)
        self.tables = {
            name: PartitionedTable(folder / name, layer_df.schema, BATCH_ID)
            for name, layer_df in layer_dfs.items()
        }

    def load(self, df: DataFrame, deleted_batch_ids: Iterable[int] = ()) -> LayerCounts:
        """Overwrite the partition of each batch in ``df``, in every layer.

        Existing rows for ``deleted_batch_ids`` are removed even if ``df`` has no rows for them.
        Other batches are neither read nor written, and an interrupted load is safe to retry. Returns
        the stored layers' row counts, and raises ``ChecksFailedError`` if they do not reconcile.
        """
        incoming_batches = collect_control_rows(
            df.select(BATCH_ID).distinct(), "batches"
        )
        batch_ids = sorted(
            {*deleted_batch_ids, *(batch_id for (batch_id,) in incoming_batches)}
        )

        def load_layer(layer: Layer) -> None:
            upstream_df = self.tables[layer.upstream].read() if layer.upstream else df
            batches_df = upstream_df.filter(col(BATCH_ID).isin(batch_ids))
            self.tables[layer.name].overwrite_partitions(
                build_layer(layer, batches_df), also=batch_ids
            )

        for level in group_by_dependency_level(self._layers):
            run_concurrently(df.sparkSession, load_layer, level)
        layer_dfs = {name: table.read() for name, table in self.tables.items()}
        counts = LayerCounts.stored(layer_dfs, self._names)
        if violations := counts.breaches():
            raise ChecksFailedError(
                f"The layers are out of balance: {counts}", violations
            )
        return counts

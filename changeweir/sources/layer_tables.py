"""Backing tables for declared pipeline layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import StructType

from changeweir.frames import create_dataframe
from changeweir.operators.layers import Layer, derive_layers
from changeweir.sources.named_table import open_table
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FileOptions, FolderTable


def layer_tables(
    base_dir: SharedPath,
    source_schema: StructType | str,
    layers: Sequence[Layer],
    namespace: str | None = None,
    file_options: FileOptions | None = None,
) -> dict[str, FolderTable]:
    """Return one table per layer under ``base_dir``, keyed by name, with its output schema.

    If ``namespace`` is given, each table can be queried in it by layer name.
    """
    layer_dfs = derive_layers(
        create_dataframe(base_dir.spark, [], source_schema), layers
    )
    return {
        name: open_table(base_dir / name, layer_df.schema, namespace, file_options)
        for name, layer_df in layer_dfs.items()
    }

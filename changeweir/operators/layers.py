"""Bronze, enriched, valid, quarantine and gold layer definitions, shared by batch and streaming."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit

from changeweir.frames import collect_control_rows, union_all
from changeweir.operators.quarantine import (
    quarantined_rows,
    valid_rows,
    with_dq_reasons,
)
from changeweir.operators.rules import Rule, apply_drop_rules

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layer:
    """A table built by applying ``build`` to its ``upstream`` layer, or to the source if none.

    ``build`` must be a row-wise transformation. ``expectations`` are applied to its output. If
    ``keeps_most_rows`` is set, the layer can be written with the partitioning of its upstream files.
    """

    name: str
    upstream: str | None
    build: Callable[[DataFrame], DataFrame]
    expectations: tuple[Rule, ...] = ()
    keeps_most_rows: bool = False


@dataclass(frozen=True)
class LayerNames:
    """The table names of the five quality layers, in pipeline order."""

    bronze: str = "bronze"
    enriched: str = "enriched"
    valid: str = "valid"
    quarantine: str = "quarantine"
    gold: str = "gold"


def build_quality_layers(
    names: LayerNames,
    rules: Sequence[Rule],
    checked_at: Column,
    gold_columns: Sequence[str],
    derived: Mapping[str, Column] | None = None,
    watched: Sequence[Rule] = (),
) -> list[Layer]:
    """Return the five quality layers in dependency order.

    Bronze holds the raw input. Enriched adds the ``derived`` columns and the results of ``rules``.
    Each enriched row is routed to either quarantine or valid; the ``watched`` expectations are
    tracked on valid. Gold selects ``gold_columns`` from the valid rows.
    """
    derived = dict(derived or {})

    def build_enriched(df: DataFrame) -> DataFrame:
        return with_dq_reasons(df.withColumns(derived), rules, checked_at)

    def build_valid(df: DataFrame) -> DataFrame:
        return valid_rows(df).drop(*derived)

    def build_quarantine(df: DataFrame) -> DataFrame:
        return quarantined_rows(df).drop(*derived)

    def build_gold(df: DataFrame) -> DataFrame:
        return df.select(*gold_columns)

    return [
        Layer(names.bronze, None, lambda df: df, keeps_most_rows=True),
        Layer(names.enriched, names.bronze, build_enriched, keeps_most_rows=True),
        Layer(
            names.valid,
            names.enriched,
            build_valid,
            tuple(watched),
            keeps_most_rows=True,
        ),
        Layer(names.quarantine, names.enriched, build_quarantine),
        Layer(names.gold, names.valid, build_gold, keeps_most_rows=True),
    ]


def derive_layers(
    source_df: DataFrame, layers: Sequence[Layer]
) -> dict[str, DataFrame]:
    """Return each layer as a lazy view of ``source_df``, keyed by name.

    Drop rules are applied, but nothing is written or counted and no expectation raises an error.
    """
    views: dict[str, DataFrame] = {}
    for layer in layers:
        layer_df = layer.build(views[layer.upstream] if layer.upstream else source_df)
        views[layer.name] = apply_drop_rules(layer_df, layer.expectations)
    return views


@dataclass(frozen=True)
class LayerCounts:
    """The row count of each quality layer."""

    bronze: int
    enriched: int
    valid: int
    quarantine: int
    gold: int

    @classmethod
    def stored(cls, tables: Mapping[str, DataFrame], names: LayerNames) -> LayerCounts:
        """Count the rows in each layer's table in a single job."""
        layer_names = astuple(names)
        # A plain count can be pushed down to the data source, which returns null for empty files.
        count_dfs = (
            tables[name].select(lit(name).alias("layer"), count("*"))
            for name in layer_names
        )
        counts = dict(collect_control_rows(union_all(count_dfs), "layers"))
        return cls(*[counts[name] or 0 for name in layer_names])

    def breaches(self) -> list[str]:
        """Return the violated row count invariants, which indicate lost or duplicated rows."""
        invariants = {
            "bronze = enriched": self.bronze == self.enriched,
            "valid + quarantine = enriched": self.valid + self.quarantine
            == self.enriched,
            "gold <= valid": self.gold <= self.valid,
        }
        return [invariant for invariant, holds in invariants.items() if not holds]

    def report_breaches(self) -> None:
        for invariant in self.breaches():
            log.error(
                "The layers are out of balance: expected %s, found %s", invariant, self
            )

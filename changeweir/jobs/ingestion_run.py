"""Hourly ingestion run: pre-flight check, expectation gate, layered load and reconciliation."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeweir.frames import collect_control_rows, create_dataframe
from changeweir.functions.counts import exceeds_share
from changeweir.jobs.admission import BATCH_ID, QualityGate, with_table_counts
from changeweir.jobs.layered_load import build_layer
from changeweir.operators.layers import Layer, LayerNames
from changeweir.operators.preflight import run_preflight_checks
from changeweir.operators.rules import Rule
from changeweir.sources.layer_tables import layer_tables
from changeweir.sources.paths import SharedPath

log = logging.getLogger(__name__)

SUCCESS = "success"
VALIDATION_FAILED = "validation_failed"

_RUN_SCHEMA = "batch_id bigint, status string, source_count bigint"
REPORT_SCHEMA = (
    f"{_RUN_SCHEMA}, gold_count bigint, quarantine_count bigint, alert boolean"
)


def run_ingestion(
    feed_df: DataFrame,
    schema: StructType | str,
    suite: Sequence[Rule],
    layers: Sequence[Layer],
    layer_names: LayerNames,
    folder: SharedPath,
    max_loss_ratio: float = 0.05,
    namespace: str | None = None,
) -> DataFrame:
    """Run each batch of ``feed_df`` through the four steps; return a ``REPORT_SCHEMA`` report.

    A scheduled run passes one batch per hour and a backfill passes many; both use the same number
    of Spark jobs. A batch that fails the ``suite`` is not loaded. Any other failure is logged with
    its step and re-raised; a retry then adds only the missing data. ``alert`` is set when more than
    ``max_loss_ratio`` of a batch's rows did not reach gold. If ``namespace`` is given, the layer
    tables are registered in it.
    """
    with _log_step_failure("pre-flight check"):
        run_preflight_checks(feed_df, schema)
    tables = layer_tables(folder, schema, layers, namespace)
    with _log_step_failure("expectation gate"):
        validation_results = QualityGate(tables[layer_names.bronze], suite).admit_each(
            feed_df
        )
    passed_batch_ids = [
        result.batch_id for result in validation_results if result.success
    ]
    with _log_step_failure("layered load"):
        for layer in layers:
            if layer.upstream:
                layer_df = build_layer(
                    layer, tables[layer.upstream].read_loads(passed_batch_ids)
                )
                tables[layer.name].append_each(layer_df, col(BATCH_ID))
    with _log_step_failure("reconciliation"):
        run_rows = [
            (
                result.batch_id,
                SUCCESS if result.success else VALIDATION_FAILED,
                result.row_count,
            )
            for result in validation_results
        ]
        counts_df = with_table_counts(
            create_dataframe(feed_df.sparkSession, run_rows, _RUN_SCHEMA),
            gold_count=tables[layer_names.gold].read_loads(passed_batch_ids),
            quarantine_count=tables[layer_names.quarantine].read_loads(
                passed_batch_ids
            ),
        )
        return _with_alerts(counts_df, max_loss_ratio)


@contextmanager
def _log_step_failure(name: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        log.error("The %s failed, so no later step was run: %s", name, error)
        raise


def _with_alerts(counts_df: DataFrame, max_loss_ratio: float) -> DataFrame:
    source_count = col("source_count")
    alert = exceeds_share(
        source_count - col("gold_count"), source_count, max_loss_ratio
    )
    report_rows = collect_control_rows(counts_df.withColumn("alert", alert), "runs")
    for run in report_rows:
        if run.alert:
            count_summary = f"{run.gold_count} of {run.source_count} rows"
            log.warning("Batch %s: %s reached gold", run.batch_id, count_summary)
    return create_dataframe(counts_df.sparkSession, report_rows, REPORT_SCHEMA)

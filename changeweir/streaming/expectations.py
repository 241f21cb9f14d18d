"""Row-level expectations for streams: count violations, drop invalid rows, or fail the stream."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from changeweir.frames import create_dataframe, union_all
from changeweir.functions.counts import total
from changeweir.operators.expectations import ExpectationSuite
from changeweir.operators.layout import rebalance_by_size, is_well_partitioned
from changeweir.operators.rules import (
    Action,
    Rule,
    filter_rules_by_action,
    apply_drop_rules,
)
from changeweir.sources.tables import Audit, FolderTable
from changeweir.streaming.runner import (
    Batch,
    RunningStream,
    Source,
    StreamOptions,
    append_unless_empty,
    start_stream,
)


def start_expectations(
    source: Source,
    rules: Sequence[Rule],
    output: FolderTable,
    options: StreamOptions,
    metrics: FolderTable | None = None,
    as_divided: bool = False,
) -> RunningStream:
    """Start appending ``source`` to ``output``, applying each rule's action to failing rows.

    WARN keeps a failing row and DROP filters it out. FAIL stops the stream with
    ``ChecksFailedError`` before any of the batch is written. Per-rule counts are appended to
    ``metrics`` once per written batch. To retain failing rows, declare a quarantine layer.

    With ``as_divided``, a batch that satisfies ``is_well_partitioned`` is written without a shuffle.
    """
    if quarantine_rule_names := [
        rule.name for rule in filter_rules_by_action(rules, Action.QUARANTINE)
    ]:
        raise ValueError(
            f"This stream has no quarantine table for the rules {quarantine_rule_names}"
        )
    critical_suite = ExpectationSuite(filter_rules_by_action(rules, Action.FAIL))
    metrics_suite = ExpectationSuite(rules)
    has_drop_rules = bool(filter_rules_by_action(rules, Action.DROP))

    def append_batch(batch: Batch, df: DataFrame, audit: Audit | None = None) -> None:
        if has_drop_rules:
            # Record metrics for the batch even if all its rows are dropped.
            output.append(
                rebalance_by_size(apply_drop_rules(df, rules)), batch.load_id, audit
            )
            return
        output_df = (
            df
            if as_divided and is_well_partitioned(batch.rows)
            else rebalance_by_size(df)
        )
        append_unless_empty(output_df, output, batch.load_id, audit)

    def process_batch(batch: Batch) -> None:
        if critical_suite.rules:
            critical_suite.verdict(batch.rows, batch.batch_id).enforce()
        if metrics is None:
            append_batch(batch, batch.rows)
            return
        observed_df, get_result = metrics_suite.observe(batch.rows, batch.batch_id)

        def write_metrics(_: DataFrame) -> None:
            metrics.append_rows(get_result().result_rows(), batch.load_id)

        # Metrics are collected during the write and stored before the rows are published.
        append_batch(batch, observed_df, write_metrics)

    return start_stream(source, process_batch, options, also_empty=not has_drop_rules)


def expectation_totals(metrics: FolderTable, rules: Sequence[Rule]) -> DataFrame:
    """Return the passed and failed row counts for each rule across all batches so far."""
    names_df = create_dataframe(
        metrics.spark, [(rule.name,) for rule in rules], "expectation string"
    )
    return (
        union_all([metrics.read(), names_df])
        .groupBy("expectation")
        .agg(
            total(col("row_count") - col("failed_count")).alias("passed_count"),
            total("failed_count").alias("failed_count"),
        )
    )

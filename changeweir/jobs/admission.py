"""Quality gate that validates batches by blocking and warning rules and appends them atomically."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from changeweir.errors import ChecksFailedError
from changeweir.frames import create_dataframe, union_all
from changeweir.operators.expectations import (
    RESULT_SCHEMA,
    ExpectationSuite,
    SuiteResult,
)
from changeweir.operators.layout import rebalance_by_size
from changeweir.operators.rules import Rule
from changeweir.sources.tables import FolderTable

log = logging.getLogger(__name__)

BATCH_ID = "batch_id"
HISTORY_SCHEMA = f"batch_id bigint, {RESULT_SCHEMA}"


class QualityGate:
    """Appends a batch unchanged to ``table`` if it passes all ``blocking_rules``.

    Appends are idempotent per batch ID. ``warning_rules`` apply only to accepted batches, and
    their failures are only logged. If a ``history`` table is given, the result of every
    applicable rule is written to it.
    """

    def __init__(
        self,
        table: FolderTable,
        blocking_rules: Sequence[Rule],
        warning_rules: Sequence[Rule] = (),
        history: FolderTable | None = None,
    ):
        self.table = table
        self.blocking = blocking_rules
        self.warning = warning_rules
        self.history = history
        self._suite = ExpectationSuite([*blocking_rules, *warning_rules])

    def admit(
        self, batch_df: DataFrame, batch_id: int, load_id: object = None
    ) -> SuiteResult:
        """Validate and append one batch.

        Raises ``ChecksFailedError`` with the batch ID and failed rules if a blocking rule fails.
        An empty batch passes and writes nothing.
        """
        result = self._counted(self._suite.verdict(batch_df, batch_id))
        if result.row_count == 0:
            log.info("%s is empty and is skipped", result.subject)
            return result
        load_id = batch_id if load_id is None else load_id
        if self.history:
            self.history.append_rows(result.result_rows(), _history_id(load_id, result))
        self._enforce(result)
        self.table.append(rebalance_by_size(batch_df), load_id)
        return result

    def admit_each(self, feed_df: DataFrame) -> list[SuiteResult]:
        """Validate and append each batch in ``feed_df`` independently.

        A rejected batch is logged and does not affect the others. Validation and writing each
        take a single pass, regardless of the number of batches.
        """
        results = [
            self._counted(result) for result in self._suite.verdicts(feed_df, BATCH_ID)
        ]
        if self.history:
            record_verdicts(results, self.history)
        accepted_ids = []
        for result in results:
            try:
                self._enforce(result)
                accepted_ids.append(result.batch_id)
            except ChecksFailedError as exc:
                log.error("%s", exc)
        self.table.append_each(
            feed_df.filter(col(BATCH_ID).isin(accepted_ids)), col(BATCH_ID)
        )
        return results

    def _counted(self, result: SuiteResult) -> SuiteResult:
        blocking_result = result.only(self.blocking)
        return (
            result if blocking_result.success and result.row_count else blocking_result
        )

    def _enforce(self, result: SuiteResult) -> None:
        for outcome in result.outcomes:
            status = "PASS" if outcome.success else "FAIL"
            rule = outcome.rule
            log.info("%s: %s %s on %s", result.subject, status, rule.name, rule.column)
        result.only(self.blocking).enforce()
        result.only(self.warning).warn()


def record_verdicts(results: Sequence[SuiteResult], history: FolderTable) -> None:
    """Append per-batch validation results to ``history``, skipping any already recorded."""
    rows = [
        (_history_id(result.batch_id, result), *row)
        for result in results
        for row in result.result_rows()
    ]
    results_df = create_dataframe(
        history.spark, rows, f"entry string, {HISTORY_SCHEMA}"
    )
    history.append_each(results_df, col("entry"))


def _history_id(load_id: object, result: SuiteResult) -> str:
    """Build an idempotency key; a resent batch with different counts gets its own history entry."""
    counts = [result.row_count, *[outcome.failed_count for outcome in result.outcomes]]
    return f"{load_id}-{zlib.crc32(repr(counts).encode()):08x}"


def with_table_counts(batches_df: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add each table's per-batch row count to ``batches_df``, in a column named by its keyword."""
    tagged_df = union_all(
        df.select(BATCH_ID, lit(1).alias(name)) for name, df in tables.items()
    )
    counts_df = tagged_df.groupBy(BATCH_ID).agg(
        *[count(name).alias(name) for name in tables]
    )
    return batches_df.join(counts_df, BATCH_ID, "left").fillna(0, list(tables))

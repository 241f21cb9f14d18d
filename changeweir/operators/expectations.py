"""Evaluate data quality rules over whole datasets and build validation results from the counts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_and, col, count_if, inline, isnull, lit

from changeweir.errors import ChecksFailedError
from changeweir.frames import collect_control_rows, explode_entries, union_all
from changeweir.functions.counts import exceeds_share, total
from changeweir.operators.rules import Rule, Unique, applicable_rules

log = logging.getLogger(__name__)

RESULT_SCHEMA = (
    "expectation string, column_name string, row_count bigint, checked_count bigint, "
    "failed_count bigint, success boolean"
)


@dataclass(frozen=True)
class RuleResult:
    """The result of evaluating one rule against one dataset."""

    rule: Rule
    checked_count: int
    failed_count: int

    @property
    def success(self) -> bool:
        return self.failed_count <= self.checked_count * self.rule.tolerance

    def __str__(self) -> str:
        counts = f"{self.failed_count} of {self.checked_count} rows"
        return f"{self.rule.name} ({self.rule.fault()} in {counts})"


@dataclass(frozen=True)
class SuiteResult:
    """The rule results for one dataset, in the order the rules were declared."""

    batch_id: object
    row_count: int
    outcomes: tuple[RuleResult, ...]

    @property
    def subject(self) -> str:
        return "Data set" if self.batch_id is None else f"Batch {self.batch_id}"

    @property
    def unmet(self) -> list[RuleResult]:
        return [outcome for outcome in self.outcomes if not outcome.success]

    @property
    def failed(self) -> list[str]:
        """The names of the failed rules."""
        return [outcome.rule.name for outcome in self.unmet]

    @property
    def success(self) -> bool:
        return not self.unmet

    def only(self, rules: Sequence[Rule]) -> SuiteResult:
        """Return this result filtered to the given rules."""
        outcomes = tuple(outcome for outcome in self.outcomes if outcome.rule in rules)
        return SuiteResult(self.batch_id, self.row_count, outcomes)

    def result_rows(self) -> list[tuple]:
        """Return one row per rule: the batch ID followed by the ``RESULT_SCHEMA`` fields."""
        return [
            (
                self.batch_id,
                outcome.rule.name,
                outcome.rule.column,
                self.row_count,
                outcome.checked_count,
                outcome.failed_count,
                outcome.success,
            )
            for outcome in self.outcomes
        ]

    def enforce(self) -> None:
        """Raise ``ChecksFailedError`` with the batch ID and failed rules if any rule failed."""
        if self.unmet:
            message = f"{self.subject} fails " + ", ".join(map(str, self.unmet))
            raise ChecksFailedError(message, self.failed, self.batch_id)

    def warn(self) -> None:
        """Log a warning for each failed rule."""
        for outcome in self.unmet:
            log.warning("%s: %s", self.subject, outcome)


class ExpectationSuite:
    """A set of rules evaluated together. A rule that checks no rows passes.

    All row-level rules share one aggregation that shuffles only counts; each ``Unique`` rule adds
    a shuffle of its column. Expressions are built once, so reuse the suite across batches.
    """

    def __init__(self, rules: Iterable[Rule]):
        self.rules = tuple(rules)
        if len({rule.name for rule in self.rules}) < len(self.rules):
            raise ValueError("The rules of a suite need different names")

    def results(self, df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return one ``RESULT_SCHEMA`` row per rule for each group of the ``by`` columns."""
        entries = [
            {
                "expectation": lit(counter.rule.name),
                "column_name": lit(counter.rule.column),
                "row_count": col("_rows"),
                "checked_count": col(counter.checked),
                "failed_count": col(counter.failed),
                "success": ~exceeds_share(
                    col(counter.failed), col(counter.checked), counter.rule.tolerance
                ),
            }
            for counter in self._tallies_for(df)
        ]
        if not entries:
            return df.select(
                *by, inline(array().cast(f"array<struct<{RESULT_SCHEMA}>>"))
            )
        return self._counts(df, by).select(*by, explode_entries(entries))

    def report(self, df: DataFrame) -> DataFrame:
        """Return the ``results`` for one dataset with an overall ``suite_success`` column."""
        all_passed = bool_and("success").over(Window.partitionBy())
        return (
            self.results(df).drop("row_count").withColumn("suite_success", all_passed)
        )

    def verdict(self, df: DataFrame, batch_id: object = None) -> SuiteResult:
        """Validate ``df`` as a single dataset."""
        (counts,) = collect_control_rows(self._counts(df, ()), "data sets")
        return self._verdict(batch_id, counts.asDict())

    def verdicts(self, df: DataFrame, batch_column: str) -> list[SuiteResult]:
        """Validate each batch separately in one pass; return results in ascending batch order."""
        batches = sorted(
            collect_control_rows(self._counts(df, [batch_column]), "batches")
        )
        return [
            self._verdict(counts[batch_column], counts.asDict()) for counts in batches
        ]

    def observe(
        self, df: DataFrame, batch_id: object = None
    ) -> tuple[DataFrame, Callable[[], SuiteResult]]:
        """Evaluate row-level rules as observed metrics of a job that already reads all of ``df``.

        Returns the DataFrame that job should use, and a function to get the result afterwards.
        """
        if any(isinstance(rule, Unique) for rule in self.rules):
            raise TypeError(
                "Uniqueness needs a shuffle and cannot be checked in passing"
            )
        observation = Observation()
        counts = [
            count for counter in self._tallies_for(df) for count in counter.row_counts
        ]

        def get_result() -> SuiteResult:
            # No metrics are collected if the optimiser determines that the job needs no rows.
            metrics = observation.get
            return (
                self._verdict(batch_id, metrics)
                if metrics
                else self.verdict(df, batch_id)
            )

        return df.observe(observation, F.count("*").alias("_rows"), *counts), get_result

    @cached_property
    def _tallies(self) -> dict[Rule, _RuleCounters]:
        return {
            rule: _RuleCounters(rule, index) for index, rule in enumerate(self.rules)
        }

    def _tallies_for(self, df: DataFrame) -> list[_RuleCounters]:
        return [self._tallies[rule] for rule in applicable_rules(self.rules, df)]

    def _counts(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return one row per group with ``_rows`` and each rule's checked and failed counts."""
        counters = self._tallies_for(df)
        row_counts = [count for counter in counters for count in counter.row_counts]
        counts_df = df.groupBy(*by).agg(F.count("*").alias("_rows"), *row_counts)
        duplicate_dfs = [
            counter.repeats(df, by)
            for counter in counters
            if isinstance(counter.rule, Unique)
        ]
        if not duplicate_dfs:
            return counts_df
        sums = [count for counter in counters for count in counter.sums]
        return (
            union_all([counts_df, *duplicate_dfs])
            .groupBy(*by)
            .agg(F.sum("_rows").alias("_rows"), *sums)
        )

    def _verdict(self, batch_id: object, counts: Mapping[str, int]) -> SuiteResult:
        outcomes = tuple(
            RuleResult(counter.rule, counts[counter.checked], counts[counter.failed])
            for counter in self._tallies.values()
            if counter.checked in counts
        )
        return SuiteResult(batch_id, counts["_rows"], outcomes)


class _RuleCounters:
    """Aggregate expressions that count the checked and failed rows for one rule."""

    def __init__(self, rule: Rule, index: int):
        self.rule = rule
        self.checked = f"_checked_{index}"
        self.failed = f"_failed_{index}"
        self._is_checked = rule.checked()
        self.row_counts = [count_if(self._is_checked).alias(self.checked)]
        if not isinstance(rule, Unique):
            self.row_counts.append(count_if(rule.broken()).alias(self.failed))

    @cached_property
    def sums(self) -> list[Column]:
        """Aggregate expressions that sum the partial counts."""
        return [total(name).alias(name) for name in (self.checked, self.failed)]

    def repeats(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return ``Unique`` violations: one row count per duplicate value or checked null."""
        grouped = df.filter(self._is_checked).groupBy(*by, self.rule.column)
        value_counts_df = grouped.agg(F.count("*").alias(self.failed))
        return value_counts_df.filter(self._value_fails).select(*by, self.failed)

    @cached_property
    def _value_fails(self) -> Column:
        return (col(self.failed) > 1) | isnull(self.rule.column)


def validate(
    df: DataFrame, hard_rules: Sequence[Rule], soft_rules: Sequence[Rule] = ()
) -> DataFrame:
    """Return ``df`` unchanged if it passes ``hard_rules``; otherwise raise ``ChecksFailedError``.

    If it passes, failed ``soft_rules`` are logged as warnings. An empty dataset passes.
    """
    result = ExpectationSuite([*hard_rules, *soft_rules]).verdict(df)
    result.only(hard_rules).enforce()
    if result.row_count == 0:
        log.warning("The data set is empty, so its soft rules are skipped")
    result.only(soft_rules).warn()
    return df

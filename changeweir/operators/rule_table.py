"""Data-quality rules stored in a table, so that they can change without a release.

A rule table has the columns rule_name, column_name, rule_kind (not_null, in_set or date_between),
allowed_values, min_date, max_date, mostly and on_violation (warn, quarantine or drop).
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, when
from pyspark.sql.types import StringType, StructType

from changeweir.frames import collect_control_rows, create_dataframe
from changeweir.functions.rows import first_matching_label
from changeweir.operators.expectations import ExpectationSuite, SuiteResult
from changeweir.operators.rules import (
    Action,
    DateBetween,
    InSet,
    NotNull,
    Rule,
    violates_any_rule,
    violated_rule_names,
    filter_rules_by_action,
)

log = logging.getLogger(__name__)

KEEP = "keep"
STATUS_SCHEMA = (
    "rule_name string, checked_count bigint, failed_count bigint, status string"
)

# Actions that remove a row from the main output, strictest first. Any other action only warns.
_ROUTING_ACTIONS = {action.value: action for action in (Action.DROP, Action.QUARANTINE)}


@dataclass(frozen=True)
class RuleSet:
    """The rules that apply to a dataset, sorted by name, and the names of the skipped rules."""

    rules: tuple[Rule, ...]
    skipped: tuple[str, ...]


def load_rules(rules_df: DataFrame, schema: StructType) -> RuleSet:
    """Load the rules that apply to ``schema`` from a rule table.

    A rule is skipped if its column is missing, its kind is unknown, or it requires a string column
    and the column has another type. One invalid rule therefore never blocks the others.
    """
    rule_rows = sorted(
        collect_control_rows(rules_df, "rules"), key=lambda row: row.rule_name
    )
    rules_by_name = {row.rule_name: _parse_rule(row, schema) for row in rule_rows}
    skipped = tuple(name for name, rule in rules_by_name.items() if rule is None)
    if skipped:
        log.warning("Skipping rules that do not suit the data: %s", ", ".join(skipped))
    return RuleSet(tuple(rule for rule in rules_by_name.values() if rule), skipped)


def _parse_rule(row: Row, schema: StructType) -> Rule | None:
    if row.column_name not in schema.names:
        return None
    common_kwargs = {
        "name": row.rule_name,
        "column": row.column_name,
        "mostly": row.mostly,
        "action": _ROUTING_ACTIONS.get(row.on_violation, Action.WARN),
    }
    is_string = isinstance(schema[row.column_name].dataType, StringType)
    if row.rule_kind == "not_null":
        return NotNull(**common_kwargs)
    if row.rule_kind == "in_set" and is_string:
        return InSet(values=tuple(row.allowed_values or ()), **common_kwargs)
    if row.rule_kind == "date_between" and is_string:
        return DateBetween(first=row.min_date, last=row.max_date, **common_kwargs)
    return None


def rule_statuses(df: DataFrame, rule_set: RuleSet) -> DataFrame:
    """Return each rule's counts and ``status``: pass or fail given its tolerance, or skipped."""
    results_df = ExpectationSuite(rule_set.rules).results(df)
    evaluated_df = results_df.select(
        col("expectation").alias("rule_name"),
        "checked_count",
        "failed_count",
        when(col("success"), "pass").otherwise("fail").alias("status"),
    )
    skipped_rows = [(name, 0, 0, "skipped") for name in rule_set.skipped]
    return evaluated_df.unionByName(
        create_dataframe(df.sparkSession, skipped_rows, evaluated_df.schema)
    )


def build_status_rows(suite_result: SuiteResult, rule_set: RuleSet) -> list[tuple]:
    """Build the same rows as ``rule_statuses`` from an existing suite result."""
    evaluated_rows = [
        (o.rule.name, o.checked_count, o.failed_count, "pass" if o.success else "fail")
        for o in suite_result.outcomes
    ]
    return evaluated_rows + [(name, 0, 0, "skipped") for name in rule_set.skipped]


def with_routes(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add each row's ``violated_rules`` and its ``route``: drop, quarantine or keep.

    The strictest action among the violated rules determines the route. Tolerances are ignored.
    """
    route_conditions = {
        route: violates_any_rule(filter_rules_by_action(rules, action))
        for route, action in _ROUTING_ACTIONS.items()
    }
    return df.withColumns(
        {
            "violated_rules": violated_rule_names(rules),
            "route": first_matching_label(route_conditions, otherwise=KEEP),
        }
    )

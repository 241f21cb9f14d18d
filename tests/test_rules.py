"""Tests for dataset-level and row-level data quality rules."""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, timedelta

import pytest
from hypothesis import given
from pyspark.sql.functions import lit

from changeweir import party
from changeweir.errors import ChecksFailedError
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.operators.expectations import ExpectationSuite, validate
from changeweir.operators.layers import LayerCounts, derive_layers
from changeweir.operators.preflight import run_preflight_checks, find_schema_mismatches
from changeweir.operators.quarantine import REASONS, with_dq_reasons
from changeweir.operators.rules import CURRENT_DATE, SqlCondition, NotNull
from tests.brute_force import change_logs, FEW_EXAMPLES_SETTINGS
from tests.support import TODAY, to_multiset, change, changes

SUITE = ExpectationSuite(party.expectation_suite(TODAY))


def validated(df):
    return validate(df, party.HARD_RULES, party.SOFT_RULES)


@pytest.mark.parametrize(
    "bad_row, message",
    [
        (change(None), "party_key is null"),
        (change("a", None), "source_updated_at is null"),
        (change("a", 5, arrived=4), "ingested_at < source_updated_at"),
    ],
)
def test_hard_rule_violation_raises_with_rule_name(spark, bad_row, message):
    with pytest.raises(ValueError, match=message):
        validated(changes(spark, change("good"), bad_row))


def test_valid_rows_pass_unchanged_without_warnings(spark, caplog):
    df = changes(
        spark, change("a", 1, arrived=1), change("b", arrived=None, country=None)
    )
    assert validated(df) is df
    assert not caplog.records


def test_soft_rules_only_warn(spark, caplog):
    validated(changes(spark, change("a", country="XX"), change("b", name=None)))
    assert "invalid country in 1 of 2 rows" in caplog.text
    assert "name is null in 1 of 2 rows" in caplog.text


def test_empty_dataset_passes_validation(spark, caplog):
    assert validated(changes(spark)).isEmpty()
    assert "soft rules are skipped" in caplog.text


@pytest.mark.parametrize("unnamed, success", [(3, True), (4, False)])
def test_failure_rate_threshold_is_inclusive(spark, unnamed, success):
    df = changes(
        spark, *[change(f"k{n}", name=None if n < unnamed else "") for n in range(30)]
    )
    assert SUITE.verdict(df).success is success
    assert {row.suite_success for row in SUITE.report(df).collect()} == {success}


def test_unique_rule_fails_all_duplicate_rows_and_skips_nulls(spark):
    df = changes(spark, *[change(key) for key in ["a", "a", "a", "A", None, None]])
    failures = [
        (o.rule.name, o.checked_count, o.failed_count) for o in SUITE.verdict(df).unmet
    ]
    assert failures == [("party_key_not_null", 6, 2), ("party_key_unique", 4, 3)]


def test_optional_rule_is_skipped_when_column_is_missing(spark):
    result = SUITE.verdict(changes(spark, change("a")).drop("dob"))
    assert result.success
    assert len(result.outcomes) == len(SUITE.rules) - 1


def test_rule_accepts_arbitrary_sql_condition(spark):
    suite = ExpectationSuite([SqlCondition("short_name", "name", "length(name) <= 3")])
    df = changes(spark, change("a"), change("b", name="Grace"), change("c", name=None))
    assert to_multiset(suite.results(df)) == to_multiset(
        [("short_name", "name", 3, 2, 1, False)]
    )


def test_suite_rejects_duplicate_rule_names():
    with pytest.raises(ValueError, match="different names"):
        ExpectationSuite([NotNull("present", "a"), NotNull("present", "b")])


def test_dq_reasons_follow_rule_order(spark):
    rules = party.quarantine_rules(TODAY)
    invalid_row = change(None, None, None, name=None, dob=None, country="us")
    boundary_row = change("", name=" ", dob=TODAY.isoformat(), country=None)
    checked_df = with_dq_reasons(
        changes(spark, invalid_row, boundary_row), rules, timestamp_ntz_literal(TODAY)
    )
    assert [row[REASONS] for row in checked_df.collect()] == [
        [rule.name for rule in rules],
        [],
    ]


def test_current_date_is_resolved_at_runtime(spark):
    dobs = [(date.today() + timedelta(days)).isoformat() for days in (-2, 3)]
    df = changes(spark, *[change("a", dob=dob) for dob in dobs])
    checked_df = with_dq_reasons(
        df, party.quarantine_rules(CURRENT_DATE), timestamp_ntz_literal(TODAY)
    )
    assert [row.is_quarantined for row in checked_df.collect()] == [False, True]


@FEW_EXAMPLES_SETTINGS
@given(log=change_logs)
def test_every_row_is_either_valid_or_quarantined(spark, log):
    df = changes(spark, *log)
    layers = derive_layers(df, party.layers(TODAY, timestamp_ntz_literal(TODAY)))
    _, _, valid_df, quarantine_df, _ = (layers[name] for name in astuple(party.LAYERS))
    assert to_multiset(valid_df) + to_multiset(
        quarantine_df.select(*df.columns)
    ) == to_multiset(log)
    assert LayerCounts.stored(layers, party.LAYERS).breaches() == []


def test_row_count_mismatches_between_layers_are_logged(caplog):
    LayerCounts(bronze=10, enriched=9, valid=5, quarantine=3, gold=6).report_breaches()
    assert len(caplog.records) == 3


def test_preflight_detects_schema_drift_and_empty_input(spark):
    drifted_df = changes(spark, change("a")).withColumns(
        {"dob": lit(1), "tax_code": lit("")}
    )
    assert find_schema_mismatches(drifted_df.drop("name"), party.CHANGE_SCHEMA) == {
        "missing_columns": ["name"],
        "unexpected_columns": ["tax_code"],
        "changed_types": ["dob"],
    }
    with pytest.raises(ChecksFailedError, match="no data"):
        run_preflight_checks(changes(spark), party.CHANGE_SCHEMA)

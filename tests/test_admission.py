"""Tests for the batch quality gate, hourly ingestion, and row-level routing."""

from __future__ import annotations

from dataclasses import replace

import pytest

from changeweir import party
from changeweir.errors import ChecksFailedError
from changeweir.frames import create_dataframe
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.jobs.admission import HISTORY_SCHEMA, QualityGate
from changeweir.jobs.ingestion_run import run_ingestion
from changeweir.jobs.maintenance import rewrite_range_partitioned
from changeweir.jobs.routing import build_gold, release_from_quarantine, route_load
from changeweir.jobs.soft_metrics import emit_soft_metrics
from changeweir.operators.quarantine import REASONS
from changeweir.operators.rule_table import RuleSet
from changeweir.operators.rules import Action, InSet, NotNull
from changeweir.sources.paths import StagingPath
from changeweir.sources.tables import FolderTable
from tests.support import (
    TODAY,
    to_multiset,
    change,
    changes,
    crashing,
    make_feed_df,
    make_feed_row,
)

QUARANTINE_RULES = party.quarantine_rules(TODAY)


@pytest.fixture
def gate(folder) -> QualityGate:
    table = FolderTable(folder / "validated", party.FEED_SCHEMA)
    history = FolderTable(folder / "history", HISTORY_SCHEMA)
    return QualityGate(table, party.expectation_suite(TODAY), history=history)


def test_rejected_batch_is_not_written_and_reports_failed_checks(spark, gate):
    rows = [
        make_feed_row(7, "a"),
        make_feed_row(7, "a", country="XX"),
        make_feed_row(7, "b", name=None),
    ]
    with pytest.raises(ChecksFailedError, match="Batch 7") as exc_info:
        gate.admit(make_feed_df(spark, *rows), 7)
    assert exc_info.value.failed == [
        "party_key_unique",
        "valid_country",
        "name_mostly_not_null",
    ]
    assert not gate.table.exists()
    assert gate.history.read().filter("NOT success").count() == 3


def test_gate_is_idempotent_and_skips_empty_batches(spark, gate):
    gate.admit(make_feed_df(spark), 0)
    assert not gate.table.exists()
    rows = [make_feed_row(1, "a"), make_feed_row(3, "a")]
    gate.admit(make_feed_df(spark, rows[0]), 1)
    results = gate.admit_each(make_feed_df(spark, *rows, make_feed_row(2, None)))
    assert [result.success for result in results] == [True, False, True]
    assert to_multiset(gate.table.read()) == to_multiset(rows)
    assert gate.history.read().count() == 3 * len(gate.blocking)


def test_soft_metrics_log_each_warning(spark, caplog):
    emit_soft_metrics(changes(spark, change("a", name=None), change("b", country="XX")))
    assert caplog.messages == [
        "2024-03-01: 50.00% of names are null",
        "2024-03-01: invalid country in 1 rows",
    ]


def run_hourly_ingestion(folder, feed_df, *gold_expectations):
    *layers, gold = party.layers(
        TODAY, timestamp_ntz_literal(TODAY), carry=["batch_id"]
    )
    layers.append(replace(gold, expectations=gold_expectations))
    suite = party.expectation_suite(TODAY)
    return run_ingestion(
        feed_df, party.FEED_SCHEMA, suite, layers, party.LAYERS, folder
    )


def test_failed_preflight_blocks_downstream_steps(spark, folder, caplog):
    with pytest.raises(ChecksFailedError, match="missing_columns"):
        run_hourly_ingestion(
            folder, make_feed_df(spark, make_feed_row(1, "a")).drop("country")
        )
    assert "The pre-flight check failed" in caplog.text
    assert folder.names() == []


def test_retry_after_crash_between_layers_writes_no_duplicates(spark, folder, caplog):
    feed_df = make_feed_df(
        spark,
        make_feed_row(1, "a"),
        make_feed_row(1, "b", dob=None),
        make_feed_row(2, None),
    )
    with crashing(FolderTable, "append_each", after=3):
        run_hourly_ingestion(folder, feed_df)
    assert "The layered load failed" in caplog.text
    expected = [(1, "success", 2, 1, 1, True), (2, "validation_failed", 1, 0, 0, True)]
    assert to_multiset(run_hourly_ingestion(folder, feed_df)) == to_multiset(expected)


def test_layer_expectations_fail_or_drop_rows_as_in_streaming(spark, folder):
    feed_df = make_feed_df(
        spark, make_feed_row(1, "a"), make_feed_row(1, "b", country=None)
    )
    with pytest.raises(ChecksFailedError, match="located"):
        run_hourly_ingestion(
            folder, feed_df, NotNull("located", "country", action=Action.FAIL)
        )
    report = run_hourly_ingestion(
        folder, feed_df, NotNull("located", "country", action=Action.DROP)
    )
    assert to_multiset(report) == to_multiset([(1, "success", 2, 1, 0, True)])


def test_newer_invalid_row_is_quarantined_without_superseding_valid_row(spark, folder):
    changes_df = changes(spark, change("a", 1), change("a", 2, name=None))
    tables = build_gold(
        changes_df,
        party.CHANGE_SPEC,
        QUARANTINE_RULES,
        timestamp_ntz_literal(TODAY),
        folder,
    )
    assert to_multiset(tables["gold"].read()) == to_multiset([(*change("a", 1), True)])
    assert to_multiset(tables["quarantine"].read().select(REASONS)) == to_multiset(
        [(["name_null"],)]
    )


def test_routes_rows_by_strictest_action_and_counts_dropped_rows(spark, folder):
    rules = (
        NotNull("keyed", party.KEY, action=Action.DROP),
        InSet("local", "country", ("US",), action=Action.QUARANTINE),
        NotNull("named", "name"),
    )
    changes_df = changes(
        spark, change("a", name=None), change("b", country=""), change(None, country="")
    )
    for _ in range(2):
        tables = route_load(changes_df, RuleSet(rules, skipped=()), folder, "load")
    assert to_multiset(
        tables["kept"].read().select(party.KEY, "violated_rules")
    ) == to_multiset([("a", ["named"])])
    assert to_multiset(tables["quarantine"].read().select(party.KEY)) == to_multiset(
        [("b",)]
    )
    counts_df = tables["violations"].read().select("rule_name", "failed_count")
    assert to_multiset(counts_df) == to_multiset(
        [("keyed", 1), ("local", 2), ("named", 1)]
    )


@pytest.mark.parametrize("writes_before_crash", [0, 1, 2])
def test_quarantined_rows_are_released_exactly_once_after_crash(
    spark, folder, writes_before_crash
):
    releasable_row = change("a", country="NO")
    invalid_row = change("b", country="NO", name=None)
    changes_df = changes(spark, releasable_row, releasable_row, invalid_row)
    quarantine = build_gold(
        changes_df,
        party.CHANGE_SPEC,
        QUARANTINE_RULES,
        timestamp_ntz_literal(TODAY),
        folder,
    )["quarantine"]
    valid_table = FolderTable(folder / "valid", party.CHANGE_SCHEMA)
    countries_df = create_dataframe(spark, [("NO",), ("NO",)], "country string")
    with crashing(StagingPath, "publish_as", after=writes_before_crash):
        release_from_quarantine(
            quarantine, valid_table, QUARANTINE_RULES, [countries_df]
        )
    reasons = {reason for row in quarantine.read().collect() for reason in row[REASONS]}
    assert reasons == {"invalid_country", "name_null"}
    rewrite_range_partitioned(quarantine, [party.KEY])
    release_from_quarantine(quarantine, valid_table, QUARANTINE_RULES, [countries_df])
    assert to_multiset(valid_table.read()) == to_multiset(
        [releasable_row, releasable_row]
    )
    assert to_multiset(quarantine.read().select(party.KEY, REASONS)) == to_multiset(
        [("b", ["name_null"])]
    )

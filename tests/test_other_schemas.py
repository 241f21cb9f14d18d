"""Tests for operators on a schema with a composite key, zoned timestamps, dates and a map column."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, create_map, lit

from changeweir.changes import ChangeSpec
from changeweir.frames import create_dataframe
from changeweir.functions.times import to_utc_ntz, from_utc_ntz
from changeweir.jobs.curate import curate
from changeweir.operators.arrivals import late_arrivals
from changeweir.operators.audit import post_load_checks
from changeweir.operators.duplicates import get_duplicate_key_rows
from changeweir.operators.expectations import ExpectationSuite
from changeweir.operators.latest import latest_per_key_salted
from changeweir.operators.merge import upsert_overwrite
from changeweir.operators.rules import DateBetween, NotBefore
from changeweir.operators.states import current_state, version_history
from changeweir.sources.catalog import CatalogTable, temporary_views
from changeweir.sources.csv_records import parse_lines
from changeweir.sources.json_messages import parse_messages
from tests.support import TODAY, at, to_multiset

ACCOUNT_CHANGE_SPEC = ChangeSpec(
    ("bank", "account"), changed_at="changed", arrived_at="seen", deleted="closed"
)
NOON_MINUTES = 12 * 60


@pytest.fixture
def log(spark) -> DataFrame:
    rows = [
        (
            "x",
            1,
            at(NOON_MINUTES),
            at(NOON_MINUTES + 30),
            False,
            date(1990, 1, 1),
            "late",
        ),
        (
            "x",
            1,
            at(NOON_MINUTES + 5),
            at(NOON_MINUTES + 6),
            False,
            date(1990, 1, 1),
            "a",
        ),
        (
            "x",
            1,
            at(NOON_MINUTES + 5),
            at(NOON_MINUTES + 6),
            False,
            date(1990, 1, 1),
            "b",
        ),
        (
            "y",
            1,
            at(NOON_MINUTES),
            at(NOON_MINUTES - 1),
            True,
            date(2999, 1, 1),
            "closed",
        ),
        ("y", None, at(NOON_MINUTES), at(NOON_MINUTES), None, None, "no account"),
    ]
    timestamp_fields = "changed timestamp_ntz, seen timestamp_ntz"
    schema = f"bank string, account int, {timestamp_fields}, closed boolean, opened date, tags string"
    zoned_columns = {name: from_utc_ntz(col(name)) for name in ("changed", "seen")}
    return create_dataframe(spark, rows, schema).withColumns(
        {**zoned_columns, "tags": create_map(lit("note"), "tags")}
    )


def collect_notes(df: DataFrame) -> list[str]:
    return sorted(row.tags["note"] for row in df.collect())


def test_deduplication_upsert_and_post_load_checks(log):
    latest_df = current_state(log, ACCOUNT_CHANGE_SPEC)
    assert collect_notes(latest_df) == ["b", "closed"]
    assert collect_notes(
        latest_per_key_salted(log, ACCOUNT_CHANGE_SPEC.keys, ACCOUNT_CHANGE_SPEC.order)
    ) == ["b", "closed", "no account"]
    assert collect_notes(
        upsert_overwrite(log, latest_df, ACCOUNT_CHANGE_SPEC.keys)
    ) == [*"bbb", "closed", "no account"]
    assert all(
        check.passed
        for check in post_load_checks(log, latest_df, ACCOUNT_CHANGE_SPEC).collect()
    )


def test_duplicate_key_late_arrival_and_version_history_reports(log):
    assert collect_notes(
        get_duplicate_key_rows(log, ACCOUNT_CHANGE_SPEC.keys, "changed", ["tags"])
    ) == ["a", "b", "late"]
    assert to_multiset(late_arrivals(log, ACCOUNT_CHANGE_SPEC)) == to_multiset(
        [(date(2024, 3, 1), 4, 0, 1, 1800.0)]
    )
    history_df = version_history(log, ACCOUNT_CHANGE_SPEC)
    assert collect_notes(history_df.filter("is_current")) == ["b", "closed"]
    assert to_multiset(history_df.select("bank", "version_no")) == to_multiset(
        [("x", 1), ("x", 2), ("y", 1)]
    )


def test_rules_support_dates_and_zoned_timestamps(log):
    rules = [
        DateBetween("opened", "opened", last=TODAY),
        NotBefore("in order", "seen", "changed"),
    ]
    outcomes = ExpectationSuite(rules).verdict(log).outcomes
    assert [(o.checked_count, o.failed_count) for o in outcomes] == [(4, 1), (5, 1)]


def test_csv_and_json_timestamps_are_parsed_as_utc(spark):
    schema = "id int, time timestamp"
    lines_df = create_dataframe(
        spark, [(2, "7,2024-03-10 02:30:00")], "line_no int, line_text string"
    )
    messages_df = create_dataframe(
        spark, [('{"id": 7, "time": "2024-03-10T02:30:00Z"}',)], "payload string"
    )
    for parsed_df in (
        parse_lines(lines_df, schema),
        parse_messages(messages_df, schema),
    ):
        utc_df = parsed_df.select("id", to_utc_ntz(col("time")))
        assert to_multiset(utc_df) == to_multiset([(7, datetime(2024, 3, 10, 2, 30))])


def test_curate_job_builds_and_validates_table(spark, folder, log):
    target = CatalogTable(spark, "accounts", folder)
    with temporary_views({"account_changes": log}):
        curate(spark, "account_changes", target.name, ACCOUNT_CHANGE_SPEC, folder)
    assert collect_notes(target.read()) == ["b", "closed"]
    target.forget()

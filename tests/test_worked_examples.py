"""Edge-case tests for reports, using small synthetic datasets with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import lit

from changeweir import party
from changeweir.errors import ChecksFailedError
from changeweir.jobs.layered_load import ReplayableLayers
from changeweir.queries import discover_queries, reconciliation
from changeweir.sources.tables import FolderTable
from tests.odd_data import make_empty_tables, write_tables
from tests.support import (
    TODAY,
    at,
    to_multiset,
    change,
    crashing,
    make_feed_df,
    make_feed_row,
)

MINUTES_PER_DAY = 24 * 60
FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a built-in query on the given tables, leaving the rest empty."""

    def run_query(query_name: str, **tables: list[tuple]) -> list[tuple]:
        data_dir = write_tables(tmp_path, make_empty_tables() | tables)
        return [
            tuple(row)
            for row in discover_queries()[query_name](spark, data_dir).collect()
        ]

    return run_query


def test_coverage_percentage_rounds_half_up(result):
    raw = [change(f"k{i}") for i in range(32)] + [change("k0"), change(None)]
    totals = result(
        "raw_curated_totals", party_deltas=raw, party_curated=[change(None)]
    )
    assert totals == [(34, 32, 1, 31, 3.13, False, False)]


def test_coverage_is_null_and_flagged_inflated_without_raw_keys(result):
    totals = result(
        "raw_curated_totals", party_deltas=[change(None)], party_curated=[change("a")]
    )
    assert totals == [(1, 0, 1, -1, None, False, True)]


def test_null_dates_sort_last_and_do_not_join_to_curated_rows(result):
    raw = [
        change("a"),
        change("a", 1),
        change("A", 2),
        change(None, MINUTES_PER_DAY),
        change("b", None),
    ]
    curated = [*3 * [change("x")], change("b", None), change("c", 2 * MINUTES_PER_DAY)]
    daily_counts = result("raw_curated_daily", party_deltas=raw, party_curated=curated)
    assert daily_counts == [
        (SECOND, 0, 1, None, 0),
        (FIRST, 2, 3, 3, -1),
        (None, 1, 1, None, 1),
    ]


def test_rejection_alert_requires_rounded_rate_above_five_percent(result):
    def make_daily_rows(
        day_offset: int, rejected_count: int, row_count: int
    ) -> list[tuple]:
        return [
            change(None if i < rejected_count else "a", day_offset * MINUTES_PER_DAY)
            for i in range(row_count)
        ]

    raw = [
        *make_daily_rows(0, 1, 20),
        *make_daily_rows(1, 100, 1999),
        *make_daily_rows(2, 1, 19),
        *make_daily_rows(3, 0, 5),
    ]
    raw.append(change("a", arrived=None))
    assert result("rejection_rate_daily", party_deltas=raw) == [
        (TODAY, 1, 1, 100.0, True),
        (THIRD, 1, 19, 5.26, True),
        (SECOND, 100, 1999, 5.0, False),
        (FIRST, 1, 20, 5.0, False),
    ]


def test_rejected_row_is_counted_under_each_rejection_reason(result):
    raw = [
        *31 * [change(None)],
        change(None, name=None),
        change("", name="", country=None),
    ]
    breakdown = result("rejection_reason_breakdown", party_deltas=raw)
    assert breakdown == [
        ("party_key_null", 32, 100.0, 96.97),
        ("name_null", 1, 3.13, 3.03),
    ]


def test_rejection_trend_weights_days_equally_and_skips_missing_days(result):
    # The null rate for name is 0% on day 0, 50% on day 1 and 100% on day 3.
    raw = [
        *9 * [change("a")],
        change("a", MINUTES_PER_DAY),
        *[change("a", day * MINUTES_PER_DAY, name=None) for day in (1, 3)],
    ]
    fits_by_reason = {
        row[0]: row[1:] for row in result("rejection_trend_fit", party_deltas=raw)
    }
    assert fits_by_reason.pop("name_null") == pytest.approx((3, 225 / 7, 50 / 7))
    assert list(fits_by_reason.values()) == 4 * [(3, 0, 0)]


def test_schema_drift_counts_top_level_fields_once_per_valid_json_object(result):
    duplicate_message = (0, 1, at(0), '{"name": null, "Name": {"dob": 1}, "name": 2}')
    messages = [
        duplicate_message,
        duplicate_message,
        (0, 2, at(1), "{}"),
        (0, 3, at(2), '{"dob":'),
        (0, 4, at(MINUTES_PER_DAY), "[]"),
    ]
    missing_fields = [
        "party_key",
        "source_updated_at",
        "dob",
        "country",
        "is_deleted",
        "ingested_at",
    ]
    expected = [
        ("name", True, 1, 1),
        ("Name", False, 1, 1),
        *[(field, True, 0, 2) for field in missing_fields],
    ]
    drift = result("message_schema_drift", party_messages=messages)
    assert to_multiset(drift) == to_multiset((FIRST, *row) for row in expected)


def test_top_twenty_skewed_keys_break_ties_by_key_ascending_nulls_last(result):
    counts = {
        None: 2,
        **dict.fromkeys("abcdefghij", 2),
        **dict.fromkeys("KLMNOPQRStu", 1),
    }
    raw = [change(key) for key, row_count in counts.items() for _ in range(row_count)]
    top_keys = result("skew_top_keys", party_deltas=raw)
    assert sorted(top_keys) == [
        (rank, key, counts[key], 1.5, counts[key] / 1.5, counts[key] / 33)
        for rank, key in enumerate([*"abcdefghij", None, *"KLMNOPQRS"], 1)
    ]


def test_unexpected_values_are_ranked_by_count_and_then_by_code_point(result):
    countries = ["us", "us", "", None, *"ABCDEFGHIJKLMNOPQRS"]
    birth_dates = ["1899-12-31", "1900-01-01", "2024-12-31", "2025-01-01", None]
    raw = [change("a", country=c) for c in countries] + [
        change("a", dob=dob) for dob in birth_dates
    ]
    single_occurrences = [
        ("country", rank, value, 1)
        for rank, value in enumerate(["", *"ABCDEFGHIJKLMNOPQR"], 2)
    ]
    expected = [
        ("country", 1, "us", 2),
        *single_occurrences,
        ("dob", 1, birth_dates[0], 1),
        ("dob", 2, birth_dates[3], 1),
    ]
    assert sorted(result("unexpected_values_top", party_deltas=raw)) == expected


def test_key_is_lost_only_if_all_its_rows_are_quarantined(result):
    raw = [*2 * [change("lost", name=None)], change("lost", country="XX"), change(None)]
    raw += [change("kept", name=None), change("kept", 1)]
    lost_keys = result("keys_lost_to_quarantine", party_deltas=raw)
    assert lost_keys == [("lost", 3, ["invalid_country", "name_null"])]


def test_merge_is_idempotent(result):
    curated = [
        change("a", 9),
        change("a", 8),
        change("same"),
        change(None),
        change("other"),
    ]
    raw = [
        change("a", 1),
        change("a", 2),
        change("same"),
        change("new"),
        change(None, 3),
    ]
    merge_runs = result(
        "merge_idempotency_check", party_deltas=raw, party_curated=curated
    )
    assert sorted(merge_runs) == [(1, 5, 6, 3, 2), (2, 6, 6, 0, 0)]


def test_layer_reconciliation_reports_dropped_rows(result, monkeypatch, caplog):
    original_build_layers = reconciliation.layers_checked_on_arrival

    def build_layers_with_dropped_rows(*args) -> dict:
        layers = original_build_layers(*args)
        return layers | {
            party.LAYERS.valid: layers[party.LAYERS.valid].filter("party_key = 'a'")
        }

    monkeypatch.setattr(
        reconciliation, "layers_checked_on_arrival", build_layers_with_dropped_rows
    )
    counts = result(
        "layer_counts", party_deltas=[change("a"), change("b"), change(None)]
    )
    assert [row[2] for row in counts] == [3, 3, 1, 1, 2]
    assert (
        "valid + quarantine = enriched" in caplog.text
        and "gold <= valid" in caplog.text
    )


def test_interrupted_replay_is_detected_and_can_be_retried(spark, folder):
    layers = party.layers(TODAY, lit(at(0)), carry=["batch_id"])
    layer_store = ReplayableLayers(folder, party.FEED_SCHEMA, layers, party.LAYERS)
    layer_store.load(
        make_feed_df(
            spark, make_feed_row(1, "a"), make_feed_row(2, "b"), make_feed_row(2, "c")
        )
    )
    gold_table = layer_store.tables[party.LAYERS.gold]
    batch_1_files = gold_table.read_partition(1).inputFiles()
    replay_df = make_feed_df(spark, make_feed_row(2, None))
    with crashing(FolderTable, "publish_version", after=1):
        layer_store.load(replay_df)
    with pytest.raises(ChecksFailedError):
        layer_store.load(make_feed_df(spark))
    assert vars(layer_store.load(replay_df)) == dict(
        bronze=2, enriched=2, valid=1, quarantine=1, gold=1
    )
    assert gold_table.read().inputFiles() == batch_1_files

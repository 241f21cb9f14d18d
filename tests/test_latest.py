"""Deduplication to the latest row per key, and the active, deleted and as-of states derived from it."""

from __future__ import annotations

import pytest
from hypothesis import given

from changeweir.operators import states
from changeweir.operators.latest import (
    latest_per_key_hot_cold_split,
    latest_per_key_salted,
    latest_per_key,
)
from changeweir.party import CHANGE_SPEC, KEY
from tests.brute_force import change_logs, FEW_EXAMPLES_SETTINGS, get_latest_rows
from tests.support import at, to_multiset, change, changes


def latest(df):
    return latest_per_key(df, CHANGE_SPEC.keys, CHANGE_SPEC.order)


def test_latest_orders_by_event_time_then_ingestion_time_and_keeps_tombstones(spark):
    latest_rows = [
        change("updated", 2, name="new"),
        change("deleted", 2, deleted=True),
        change("resent", 1, arrived=9),
        change("late", 5),
        change("undated", 0),
        change(None, 3),
    ]
    superseded_rows = [
        change("updated", 1, name="old"),
        change("deleted", 1),
        change("resent", 1, arrived=2, name="Zoe"),
        change("late", 1, arrived=99),
        change("undated", None, arrived=99),
        change(None, 1),
    ]
    assert to_multiset(
        latest(changes(spark, *superseded_rows, *latest_rows, *latest_rows))
    ) == to_multiset(latest_rows)


@FEW_EXAMPLES_SETTINGS
@given(log=change_logs)
def test_all_strategies_return_same_rows_regardless_of_input_order(spark, log):
    expected = to_multiset(get_latest_rows(log))
    reversed_df = changes(spark, *reversed(log)).repartition(3)
    hot_cold_df = latest_per_key_hot_cold_split(
        reversed_df, KEY, CHANGE_SPEC.order, ["a", "absent"]
    )
    assert to_multiset(latest(changes(spark, *log))) == expected
    assert to_multiset(latest(latest(reversed_df))) == expected
    assert (
        to_multiset(
            latest_per_key_salted(
                reversed_df, CHANGE_SPEC.keys, CHANGE_SPEC.order, shares=3
            )
        )
        == expected
    )
    assert to_multiset(hot_cold_df.drop("is_hot")) == expected


@pytest.mark.parametrize("hot_keys", [[], ["a"], ["a", None]])
def test_hot_cold_split_keeps_null_key_as_cold(spark, hot_keys):
    changes_df = changes(spark, change("a"), change("b"), change(None))
    result_df = latest_per_key_hot_cold_split(
        changes_df, KEY, CHANGE_SPEC.order, hot_keys
    ).select(KEY, "is_hot")
    assert to_multiset(result_df) == to_multiset(
        [("a", "a" in hot_keys), ("b", False), (None, False)]
    )


def test_salted_latest_requires_at_least_one_salt_bucket(spark):
    with pytest.raises(ValueError, match="at least 1"):
        latest_per_key_salted(
            changes(spark), CHANGE_SPEC.keys, CHANGE_SPEC.order, shares=0
        )


def test_tombstone_hides_older_rows_until_key_is_reinserted(spark):
    reinserted_row = change("back", 3, deleted=None)
    changes_df = changes(
        spark,
        change("gone", 1, name="Last"),
        change("gone", 2, name=None, deleted=True),
        change("back", 2, deleted=True),
        reinserted_row,
    )
    assert to_multiset(states.active_state(changes_df, CHANGE_SPEC)) == to_multiset(
        [reinserted_row]
    )
    deleted_df = states.deleted_keys(changes_df, CHANGE_SPEC).select(
        KEY, "deleted_at", "last_live_at", "name"
    )
    assert to_multiset(deleted_df) == to_multiset([("gone", at(2), at(1), "Last")])


def test_state_as_of_excludes_rows_ingested_at_or_after_cutoff(spark):
    row_before_cutoff = change("a", 1, arrived=9)
    changes_df = changes(
        spark,
        row_before_cutoff,
        change("a", 2, arrived=10),
        change("b", 1, arrived=None),
    )
    assert to_multiset(
        states.state_as_of(changes_df, CHANGE_SPEC, at(10))
    ) == to_multiset([row_before_cutoff])

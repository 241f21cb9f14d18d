"""Tests for upserts, merge previews and post-load audits."""

from __future__ import annotations

import pytest
from hypothesis import given

from changeweir.frames import create_dataframe
from changeweir.operators import audit
from changeweir.operators.merge import preview_merge, upsert_newest, upsert_overwrite
from changeweir.party import CHANGE_SPEC
from tests.brute_force import change_logs, FEW_EXAMPLES_SETTINGS, keyed, get_latest_rows
from tests.support import to_multiset, change, changes


@pytest.mark.parametrize("other_keys", [1, 200], ids=["hot keys", "no hot key"])
def test_upsert_overwrite_updates_inserts_and_is_idempotent(spark, other_keys):
    unmatched_rows = [
        change(None, 1),
        *[change(f"other-{n}", 1) for n in range(other_keys)],
    ]
    target_df = changes(
        spark,
        change("twice", 1),
        change("twice", 2),
        change("newer", 9),
        *unmatched_rows,
    )
    duplicate_key_update = change("twice", 3, name=None)
    stale_update = change("newer", 2)
    new_row = change("new", deleted=True)
    source_df = changes(
        spark, duplicate_key_update, stale_update, new_row, change(None, 5)
    )
    merged_df = upsert_overwrite(target_df, source_df, CHANGE_SPEC.keys)
    expected = to_multiset(
        [
            duplicate_key_update,
            duplicate_key_update,
            stale_update,
            new_row,
            *unmatched_rows,
        ]
    )
    assert to_multiset(merged_df) == expected
    assert (
        to_multiset(upsert_overwrite(merged_df, source_df, CHANGE_SPEC.keys))
        == expected
    )


def test_upsert_on_composite_key_matches_columns_by_name(spark):
    target_df = create_dataframe(
        spark, [("old", 1, 1), ("kept", 1, 2)], "note string, id int, day int"
    )
    source_df = create_dataframe(
        spark, [(1, 1, "new"), (1, 2, "added")], "day int, id int, note string"
    )
    merged_df = upsert_overwrite(target_df, source_df, ["id", "day"])
    assert to_multiset(merged_df) == to_multiset(
        [("new", 1, 1), ("kept", 1, 2), ("added", 2, 1)]
    )


@FEW_EXAMPLES_SETTINGS
@given(log=change_logs)
def test_upsert_newest_handles_out_of_order_and_replayed_batches(spark, log):
    target_df = changes(spark)
    for batch in (log[20:], log[:10], log[10:20], log[:10]):
        target_df = upsert_newest(
            target_df, changes(spark, *batch), CHANGE_SPEC.keys, CHANGE_SPEC.order
        )
    assert to_multiset(target_df) == to_multiset(get_latest_rows(keyed(log)))


def test_preview_merge_reports_action_and_changed_columns_per_key(spark):
    active_rows = [change(key, 1) for key in ("unchanged", "stale", "delete", "update")]
    target_df = changes(
        spark, *active_rows, change("restore", 0, arrived=2, deleted=True)
    )
    source_df = changes(
        spark,
        change("insert", 1),
        change("unchanged", 1),
        change("stale", 1, name=None),
        change("delete", 1, deleted=True),
        change("restore", 1),
        change("update", 1, name="Zoe"),
    )
    preview = preview_merge(target_df, source_df, CHANGE_SPEC).collect()
    assert all(row.action == row.party_key for row in preview)
    assert {row.action: row.changed_columns for row in preview} == {
        "insert": [],
        "unchanged": [],
        "stale": ["name"],
        "delete": ["is_deleted"],
        "restore": ["source_updated_at", "is_deleted"],
        "update": ["name"],
    }


def test_row_differences_counts_duplicates_on_both_sides_and_is_null_safe(spark):
    null_row = change(None, None, name=None)
    duplicate_row = change("a")
    right_only_row = change("b")
    left_df = changes(spark, null_row, *[duplicate_row] * 3)
    right_df = changes(spark, null_row, duplicate_row, right_only_row)
    diff_df = audit.row_differences(
        left_df, right_df.select(*reversed(right_df.columns))
    )
    assert to_multiset(diff_df) == to_multiset(
        [(*duplicate_row, "left", 2), (*right_only_row, "right", 1)]
    )
    assert to_multiset(audit.change_counts(left_df, right_df)) == to_multiset(
        [(4, 3, 1, 2)]
    )


def test_post_load_checks_detect_duplicates_stale_rows_and_missing_deletes(spark):
    log_df = changes(
        spark, change("twice", 1), change("stale", 2), change("gone", 1, deleted=True)
    )
    invalid_df = changes(
        spark, change("twice", 1), change("twice", 1), change("stale", 1)
    )
    checks_df = audit.post_load_checks(log_df, invalid_df, CHANGE_SPEC).select(
        "check_name", "violation_count"
    )
    assert dict(checks_df.collect()) == {
        "raw_not_empty": 0,
        "one_row_per_key": 1,
        "latest_time_chosen": 1,
        "deletes_preserved": 1,
    }

"""Tests for physical plan properties that determine cost at scale, and for report sort order."""

from __future__ import annotations

import re

import pytest

from changeweir import party
from changeweir.operators.merge import upsert_overwrite
from changeweir.queries import discover_queries
from changeweir.queries.common import read_curated
from tests.brute_force import nulls_lowest
from tests.support import change, changes, get_query_plan, settings

QUERIES = discover_queries()


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("enrich_with_reasons", 1, 0),
        ("latest_per_party", 1, 1),
        ("deleted_parties_audit", 1, 1),
        ("keys_lost_to_quarantine", 1, 1),
        ("hard_rule_counts", 1, 1),
        ("rule_table_results", 1, 1),
        ("rejection_reason_breakdown", 1, 1),
        ("raw_curated_key_gaps", 2, 1),
        ("merge_change_report", 2, 2),
        ("country_enrichment", 2, 0),
    ],
)
def test_query_has_expected_scan_and_shuffle_counts(
    spark, sample_dir, name, scans, shuffles
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(QUERIES[name](spark, sample_dir))
    assert (plan.count("FileScan"), plan.count(" Exchange ")) == (scans, shuffles)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    _, before_shuffle = get_query_plan(
        QUERIES["active_parties"](spark, sample_dir)
    ).split(" Exchange ")
    assert "partial_max" in before_shuffle
    assert "PushedFilters: [IsNotNull(party_key)]" in before_shuffle


def test_key_filter_is_pushed_down_to_unsalted_scan(spark, sample_dir):
    filtered_df = QUERIES["deltas_against_curated"](spark, sample_dir).filter(
        "party_key = 'P1'"
    )
    scans = [
        line for line in get_query_plan(filtered_df).splitlines() if "FileScan" in line
    ]
    assert any(
        "EqualTo(party_key,P1)" in scan and "is_deleted" in scan for scan in scans
    )


def test_small_delta_upsert_does_not_shuffle_target(spark, sample_dir):
    delta_df = changes(spark, change("new"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(
            upsert_overwrite(read_curated(spark, sample_dir), delta_df, ["party_key"])
        )
    target_plan, _ = plan.split("LeftAnti")
    assert "LeftOuter" in target_plan and " Exchange " not in target_plan
    assert "SortMergeJoin" not in plan


def test_merge_on_read_does_not_shuffle_base_rows(spark, sample_dir, folder):
    curated = party.curated_table(folder)
    curated.merge(read_curated(spark, sample_dir))
    curated.merge(changes(spark, change("new")))
    unmatched_plan, merged_plan = get_query_plan(curated.read()).split(
        "SortAggregate", 1
    )
    assert " Exchange " not in unmatched_plan.split("FileScan")[0]
    assert "LeftAnti" in unmatched_plan and "LeftSemi" in merged_plan


def test_duplicate_histogram_prunes_non_key_columns(spark, sample_dir):
    plan = get_query_plan(QUERIES["duplicate_histogram"](spark, sample_dir))
    assert "ReadSchema: struct<party_key:string>" in plan


@pytest.mark.parametrize(
    "name, column, descending",
    [
        ("duplicate_key_detail", "record_count", True),
        ("curated_duplicate_keys", "duplicate_count", True),
        ("duplicate_histogram", "records_per_key", False),
        ("raw_curated_daily", "update_date", True),
        ("layer_counts", "layer_order", False),
        ("quarantine_listing", "dq_checked_at", True),
        ("rejection_reason_breakdown", "violation_count", True),
        ("rejection_rate_daily", "check_date", True),
        ("hard_rule_counts", "violation_count", True),
    ],
)
def test_reports_are_sorted(spark, odd_dir, name, column, descending):
    values = [row[column] for row in QUERIES[name](spark, odd_dir).collect()]
    assert len(set(values)) > 1
    assert values == sorted(values, key=nulls_lowest, reverse=descending)

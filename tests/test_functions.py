"""Column expressions: strict date and time parsing, exact percentages, labels and name normalization."""

from __future__ import annotations

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.sql.functions import col

from changeweir.frames import create_dataframe
from changeweir.functions import counts, rows, text, times
from tests.support import settings


def assert_maps(spark, column_fn, expected: dict, schema: str = "x string") -> None:
    inputs = [key if isinstance(key, tuple) else (key,) for key in expected]
    df = create_dataframe(spark, inputs, schema)
    results = df.select(column_fn(*map(col, df.columns))).collect()
    assert dict(zip(expected, (row[0] for row in results), strict=True)) == expected


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_strict_date_parses_only_valid_dates_in_exact_format(spark, ansi):
    invalid = [
        None,
        "",
        "1990",
        "1990-1-1",
        " 1990-01-01",
        "1990-01-01\n",
        "1990-01-01T00",
    ]
    invalid += [
        "2023-02-29",
        "1990-13-01",
        "0000-01-01",
        "+990-01-01",
        "1990-01-1 ",
        "١٩٩٠-01-01",
    ]
    valid = {"2024-02-29": date(2024, 2, 29), "1582-10-10": date(1582, 10, 10)}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_maps(spark, times.strict_date, dict.fromkeys(invalid) | valid)


def test_strict_timestamp_preserves_times_in_dst_gap(spark):
    invalid = [
        "2024-03-10",
        "2024-03-10T02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00.5",
    ]
    valid = {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)}
    assert_maps(spark, times.strict_timestamp, dict.fromkeys(invalid) | valid)


def test_iso_timestamp_converts_to_utc(spark):
    expected = {
        "2024-03-10T02:30:00Z": datetime(2024, 3, 10, 2, 30),
        "2024-03-16T02:00:00.25+05:30": datetime(2024, 3, 15, 20, 30, 0, 250_000),
        "2024-03-16T10:00:00": datetime(2024, 3, 16, 10),
        "2024-03-16T10:00Z": datetime(2024, 3, 16, 10),
        "2024-03-16T10:30+05:30": datetime(2024, 3, 16, 5),
        "2024-03-16T10:00": datetime(2024, 3, 16, 10),
        "2024-03-16T10:00.5Z": None,
        "2024-02-30T10:00:00Z": None,
        "now": None,
    }
    assert_maps(spark, times.iso_timestamp, expected)


def test_percent_rounds_half_up_and_handles_large_counts(spark):
    expected = {
        (1, 800): 0.13,
        (201, 20_000): 1.01,
        (10**15, 3 * 10**15): 33.33,
        (1, 0): None,
    }
    assert_maps(spark, counts.percent, expected, "part bigint, whole bigint")


def test_exceeds_share_is_false_at_exact_threshold(spark):
    expected = {(7, 100): False, (7 * 10**15 + 1, 10**17): True, (0, 0): False}
    exceeds_threshold = partial(counts.exceeds_share, share=0.07)
    assert_maps(spark, exceeds_threshold, expected, "part bigint, whole bigint")


def test_required_chunk_count_rounds_up_and_is_at_least_one(spark):
    expected = {0: 1, 10: 1, 11: 2, 10**18 + 1: 10**17 + 1}
    assert_maps(
        spark,
        lambda size: counts.required_chunk_count(size, 10),
        expected,
        "size bigint",
    )


def test_matching_labels_preserves_order_and_never_returns_null(spark):
    def get_labels(x):
        return rows.matching_labels({"positive": x > 0, "even": x % 2 == 0})

    assert_maps(
        spark,
        get_labels,
        {2: ["positive", "even"], -2: ["even"], -1: [], None: []},
        "x int",
    )


def test_comparable_name_trims_spaces_and_lowercases_only_ascii(spark):
    expected = {" Ada  LEE ": "ada  lee", "ÉVA\t": "Éva\t", "  ": None, None: None}
    assert_maps(spark, text.comparable_name, expected)

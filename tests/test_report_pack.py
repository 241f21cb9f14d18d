"""Tests that each Spark SQL report matches the reference SQL of the query with the same name."""

from __future__ import annotations

from dataclasses import astuple, replace

from changeweir.frames import run_concurrently
from changeweir.jobs.report_pack import REPORTS, run_report
from changeweir.party import LAYERS
from changeweir.queries.common import TODAY, layers_checked_on_arrival, read_curated
from changeweir.queries.reconciliation import sql_report_pack_job
from changeweir.sources.catalog import temporary_views
from tests.support import assert_matches_sql, run_sql, get_reference_sql


def test_reports_match_reference_sql(spark, data_dir):
    def check_report(report: str) -> None:
        # Only layer_counts derives gold from the valid rows; the others audit the stored table.
        tables = LAYERS if report == "layer_counts" else replace(LAYERS, gold="stored")
        assert_matches_sql(
            run_report(spark, report, tables, TODAY),
            data_dir,
            get_reference_sql(report),
        )

    layers = layers_checked_on_arrival(spark, data_dir)
    with temporary_views(layers | {"stored": read_curated(spark, data_dir)}):
        run_concurrently(spark, check_report, REPORTS)


def test_report_pack_writes_all_rows_of_each_report(spark, odd_dir):
    summary_rows = sql_report_pack_job(spark, odd_dir).collect()
    expected = {
        report: len(run_sql(odd_dir, get_reference_sql(report))[1])
        for report in REPORTS
    }
    assert {row.report: row.row_count for row in summary_rows} == expected
    (counts_df,) = (
        spark.read.parquet(row.path)
        for row in summary_rows
        if row.report == "layer_counts"
    )
    assert {row.layer for row in counts_df.collect()} == set(astuple(LAYERS))

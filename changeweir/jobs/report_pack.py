"""Duplicate, reconciliation and rejection reports, run as Spark SQL over named layer tables.

The SQL files are in ``reports``, where analysts can read and reuse them. They reference tables
through the parameters ``:bronze``, ``:enriched``, ``:valid``, ``:quarantine`` and ``:gold``.
"""

from __future__ import annotations

from dataclasses import asdict
from datetime import date
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from changeweir.frames import run_concurrently
from changeweir.operators.layers import LayerNames
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable

REPORTS = (
    "duplicate_key_detail",
    "curated_duplicate_keys",
    "duplicate_histogram",
    "raw_curated_totals",
    "raw_curated_daily",
    "layer_counts",
    "quarantine_listing",
    "rejection_reason_breakdown",
    "rejection_rate_daily",
    "hard_rule_counts",
)


def run_report(
    spark: SparkSession, report_name: str, table_names: LayerNames, today: date
) -> DataFrame:
    """Run one of the ``REPORTS`` against the tables or views in ``table_names``."""
    query = (resources.files(__package__) / "reports" / f"{report_name}.sql").read_text(
        "utf-8"
    )
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return spark.sql(
        query, {**asdict(table_names), "today": today, "tasks": shuffle_partitions}
    )


def write_report_pack(
    table_names: LayerNames, today: date, folder: SharedPath
) -> dict[str, FolderTable]:
    """Run all reports and write each as a table in ``folder``. Return the tables by report name."""

    def write_report(report_name: str) -> FolderTable:
        report_df = run_report(folder.spark, report_name, table_names, today)
        table = FolderTable(folder / report_name, report_df.schema)
        table.replace(report_df)
        return table

    return dict(
        zip(REPORTS, run_concurrently(folder.spark, write_report, REPORTS), strict=True)
    )

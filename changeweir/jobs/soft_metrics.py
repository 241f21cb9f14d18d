"""Daily data quality metrics for party changes. They log warnings but never fail the job."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from changeweir import party
from changeweir.frames import collect_control_rows, create_dataframe
from changeweir.functions.counts import exceeds_share
from changeweir.functions.times import day_of

log = logging.getLogger(__name__)


def emit_soft_metrics(changes: DataFrame) -> DataFrame:
    """Return null-name and invalid-country metrics per arrival date, and log any warnings."""
    row_count = count("*")
    null_name_count = count_if(party.NAME_COMPLETENESS_RULE.broken())
    invalid_country_count = count_if(party.ALLOWED_COUNTRY_RULE.broken())
    metrics_df = changes.groupBy(
        day_of(party.CHANGE_SPEC.arrived_at).alias("load_date")
    ).agg(
        row_count.alias("row_count"),
        null_name_count.alias("null_name_count"),
        (null_name_count / row_count).alias("null_name_share"),
        exceeds_share(
            null_name_count, row_count, 1 - party.MIN_NAME_COMPLETENESS
        ).alias("name_warning"),
        invalid_country_count.alias("invalid_country_count"),
        (invalid_country_count > 0).alias("country_warning"),
    )
    daily_metrics = collect_control_rows(metrics_df, "days")
    for row in daily_metrics:
        if row.name_warning:
            log.warning(
                "%s: %.2f%% of names are null", row.load_date, 100 * row.null_name_share
            )
        if row.country_warning:
            log.warning(
                "%s: invalid country in %s rows",
                row.load_date,
                row.invalid_country_count,
            )
    return create_dataframe(changes.sparkSession, daily_metrics, metrics_df.schema)

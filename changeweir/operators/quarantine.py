"""Quarantine invalid rows with their failure reasons, without blocking valid rows or losing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, size

from changeweir.operators.lookup import reference_lookup
from changeweir.operators.rules import (
    SqlCondition,
    InSet,
    Rule,
    applicable_rules,
    violates_any_rule,
    violated_rule_names,
)

REASONS = "dq_reasons"
IS_QUARANTINED = "is_quarantined"
CHECKED_AT = "dq_checked_at"


def with_dq_reasons(
    df: DataFrame, rules: Sequence[Rule], checked_at: Column
) -> DataFrame:
    """Add each row's violated rule names, quarantine flag and check timestamp."""
    rules = applicable_rules(rules, df)
    return df.withColumns(
        {
            REASONS: violated_rule_names(rules),
            IS_QUARANTINED: violates_any_rule(rules),
            CHECKED_AT: checked_at,
        }
    )


def quarantined_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows flagged by ``with_dq_reasons``, with their reasons and check timestamp."""
    return checked_df.filter(col(IS_QUARANTINED)).drop(IS_QUARANTINED)


def valid_rows(checked_df: DataFrame) -> DataFrame:
    """Return the rows not flagged by ``with_dq_reasons``, without the data quality columns."""
    return checked_df.filter(~col(IS_QUARANTINED)).drop(
        REASONS, IS_QUARANTINED, CHECKED_AT
    )


def recheck(
    quarantined_df: DataFrame,
    rules: Sequence[Rule],
    allowlist_dfs: Sequence[DataFrame] = (),
) -> DataFrame:
    """Revalidate quarantined rows, adding ``remaining_reasons`` and a ``released`` flag.

    Each DataFrame in ``allowlist_dfs`` has one column and may be of any size. Its values replace
    the allowed values of the ``InSet`` rules on the column of the same name.
    """
    df = quarantined_df
    for allowlist_df in allowlist_dfs:
        (column,) = allowlist_df.columns
        flag_column = f"_listed_{column}"
        lookup_df = allowlist_df.distinct().withColumn(flag_column, lit(True))
        df = reference_lookup(df, lookup_df, [column], "left")
        rules = [
            (
                SqlCondition(rule.name, column, flag_column, nulls_fail=rule.nulls_fail)
                if isinstance(rule, InSet) and rule.column == column
                else rule
            )
            for rule in rules
        ]
    rechecked_df = df.select(
        *quarantined_df.columns, violated_rule_names(rules).alias("remaining_reasons")
    )
    return rechecked_df.withColumn("released", size("remaining_reasons") == 0)

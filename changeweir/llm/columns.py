"""Helpers for safely reading and adding columns on DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, inline, lit, make_valid_utf8


def quoted_col(name: str) -> Column:
    """Return the column with exactly this name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def sanitised_text_col(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(quoted_col(name).cast("string")), lit(""))


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any existing columns in ``names``.

    The struct is expanded with a generator. This stops the optimiser from duplicating its
    expression in downstream filters and projections, so it is evaluated once per row.
    """
    replaced_names = {name.lower() for name in names}
    other_cols = [
        quoted_col(name) for name in df.columns if name.lower() not in replaced_names
    ]
    return df.select(*other_cols, inline(array(struct_col)))

"""Deduplicate by selecting the latest row for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, when, xxhash64

from changeweir.functions.rows import comparable_columns, is_orderable


def max_row_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    where: Column | None = None,
) -> Column:
    """Return an aggregate for the maximum row by ``order_by``, as a struct of non-key columns.

    Nulls sort lowest, true above false, and strings by code point. The remaining columns break
    ties, so only identical rows tie and the result does not depend on input order or retries.
    """
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    sort_key = struct(*comparable_columns(df.schema, sort_columns))
    sort_key = sort_key if where is None else when(where, sort_key)
    return (
        F.max(sort_key)
        if is_orderable(df.schema)
        else max_by(struct(*sort_columns), sort_key)
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest full row by ``order_by`` for each key. Null keys form one group.

    Uses an aggregate rather than a window to get partial aggregation before the shuffle, so even
    a key that holds most of the table's rows shuffles only one row per task.
    """
    latest_df = df.groupBy(*keys).agg(max_row_by(df, keys, order_by).alias("_latest"))
    return latest_df.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )


def latest_per_key_salted(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], shares: int = 10
) -> DataFrame:
    """Run ``latest_per_key`` in two stages: within ``shares`` salt buckets, then across them.

    The second shuffle is worthwhile when a key spans so many tasks that even their partial results
    overload one reducer. The salt is a hash of the row, so it is deterministic across retries.
    """
    if shares < 1:
        raise ValueError(f"shares must be at least 1, not {shares}")
    salted_df = df.withColumn(
        "_share", pmod(xxhash64(*comparable_columns(df.schema)), lit(shares))
    )
    latest_per_salt_df = latest_per_key(salted_df, [*keys, "_share"], order_by).drop(
        "_share"
    )
    return latest_per_key(latest_per_salt_df, keys, order_by)


def latest_per_key_hot_cold_split(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    hot_keys: Sequence,
    shares: int = 50,
) -> DataFrame:
    """Run ``latest_per_key``, salting only ``hot_keys`` and flagging them in ``is_hot``.

    All other keys, including null, are treated as cold and aggregated in a single stage.
    """
    is_hot = col(key).isin(list(hot_keys)).eqNullSafe(True)
    hot_df = latest_per_key_salted(df.filter(is_hot), [key], order_by, shares)
    cold_df = latest_per_key(df.filter(~is_hot), [key], order_by)
    return hot_df.unionByName(cold_df).withColumn("is_hot", is_hot)

"""Lookup joins for enriching large tables whose join keys may be skewed."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from changeweir.functions.counts import total
from changeweir.functions.rows import row_salt
from changeweir.operators.skew import estimate_salt_counts
from changeweir.plans.sizing import BROADCAST_LIMIT_BYTES

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: JoinType = "left"
) -> DataFrame:
    """Join two large DataFrames like ``df.join(lookup_df, keys, how)``, salting hot keys in ``df``.

    The join keys are sampled to find those, including null, that would overload a task. Each gets
    salt buckets in proportion to its row count, and only the lookup rows for those keys are
    replicated. AQE cannot handle this skew when, as is usual here, ``lookup_df`` is an aggregation.
    """
    return salted_join(df, lookup_df, keys, how, join_salt_counts(df, lookup_df, keys))


def join_salt_counts(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> Column | None:
    """Return ``estimate_salt_counts`` for ``df`` as an expression valid on both join sides."""
    # Both sides must hash a key identically, even if one stores it in a narrower type.
    return estimate_salt_counts(
        df, df.select(*keys).unionByName(lookup_df.select(*keys)).schema
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: JoinType,
    shares: Column | None,
) -> DataFrame:
    """Run the ``salted_lookup`` join with ``shares`` precomputed by ``join_salt_counts``."""
    if shares is None:
        return df.join(lookup_df, list(keys), how)
    # The salt expression blocks predicate pushdown, so compute it only for hot keys.
    salt = pmod(row_salt(df.schema), shares).cast("int")
    cold_df = df.filter(shares == 1).withColumn("_salt", lit(0))
    salted_df = cold_df.unionByName(df.filter(shares > 1).withColumn("_salt", salt))
    replicated_df = lookup_df.withColumn("_salt", explode(sequence(lit(0), shares - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def reference_lookup(
    df: DataFrame,
    reference_df: DataFrame,
    keys: Sequence[str],
    how: JoinType = "inner",
    max_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Join a reference table that is expected to be small, such as a list of codes.

    Its size is measured first. Up to ``max_bytes`` it is broadcast to avoid shuffling ``df``;
    larger tables fall back to ``salted_lookup``.
    """
    if fits_broadcast(reference_df, max_bytes):
        return df.join(broadcast(reference_df), list(keys), how)
    return salted_lookup(df, reference_df, keys, how)


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether ``df``, measured as uncompressed JSON, is small enough to broadcast."""
    row_json = to_json(struct(*df.columns), {"ignoreNullFields": "false"})
    return df.agg(total(octet_length(row_json))).first()[0] <= max_bytes

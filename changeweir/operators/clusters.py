"""Entity resolution: cluster transitively linked keys using connected components."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from changeweir.frames import explode_entries
from changeweir.functions.rows import all_not_null
from changeweir.operators.lookup import salted_lookup
from changeweir.plans.sizing import estimate_num_partitions
from changeweir.sources.scratch import stash

_EDGES_PER_TASK = 100_000


def cluster_keys(
    df: DataFrame, key: str, match_cols: Mapping[str, Column]
) -> DataFrame:
    """Return each non-null key with its cluster's minimum key (``cluster_key``) and ``cluster_size``.

    Two keys are linked if they have rows that agree on all ``match_cols``; nulls never match. Each
    key is linked only to the minimum key of its match group, which avoids generating all pairs.
    """
    aliased_cols = [expr.alias(name) for name, expr in match_cols.items()]
    records = stash(
        df.filter(all_not_null(key)).select(key, *aliased_cols).distinct(), "sightings"
    )
    matchable = records.filter(all_not_null(*match_cols))
    group_min_keys = (
        matchable.groupBy(*match_cols)
        .agg(F.min(key).alias("b"), count("*").alias("_keys"))
        .filter(col("_keys") > 1)
    )
    matched = salted_lookup(matchable, group_min_keys, list(match_cols), "inner")
    edges = matched.select(col(key).alias("a"), "b")
    clusters = connected_components(edges).withColumnRenamed("node", key)
    return (
        records.select(key)
        .distinct()
        .join(clusters, key, "left")
        .select(
            key,
            coalesce("least_node", key).alias("cluster_key"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` in edges ``(a, b)`` with its component's ``least_node`` and ``size``.

    Uses randomised contraction (Boegeholz, Brand and Todor, ICDE 2020): in each step, every node
    merges into the lowest-ranked node of its neighbourhood under a new pseudo-random order. The
    graph shrinks by a constant factor per step, so a chain of n nodes takes about log n steps, each
    cheaper than the last. Every step is written to the shared scratch directory to truncate the
    lineage. This also makes both sides of every join plain scans, so adaptive query execution can
    split the skewed partitions of high-degree nodes across tasks.
    """
    merge_steps: list[DataFrame] = []
    edges = stash(_canonicalise_edges(edges), "edges")
    num_edges = total_edges = edges.count()
    while num_edges or not merge_steps:
        merge_steps.append(
            _materialise_step(
                num_edges, _merge_targets(edges, step=len(merge_steps)), "merges"
            )
        )
        edges = _materialise_step(
            num_edges,
            _canonicalise_edges(_relabel_nodes(edges, ["a", "b"], merge_steps[-1])),
            "edges",
        )
        num_edges = edges.count()

    roots = merge_steps.pop()
    for merges in reversed(merge_steps):
        roots = stash(_relabel_nodes(merges, ["target"], roots), "roots")
    components = roots.groupBy("target").agg(
        F.min("node").alias("least_node"), count("*").alias("size")
    )
    components = _materialise_step(total_edges, components, "components")
    return stash(roots.join(components, "target").drop("target"), "members")


def _materialise_step(num_edges: int, df: DataFrame, label: str) -> DataFrame:
    """Materialise a step's result, coalesced according to ``num_edges`` to limit tasks and files."""
    return stash(
        df.coalesce(estimate_num_partitions(num_edges, _EDGES_PER_TASK)), label
    )


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(col("a") != col("b"))
    return non_loops.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, step: int) -> DataFrame:
    """Map each ``node`` to the ``target`` it merges into: itself or a neighbour."""

    def with_rank(endpoint: str) -> Column:
        # The first step uses natural node order, which contracts each star into its minimum node.
        rank = xxhash64(lit(step), endpoint) if step else lit(0)
        return struct(rank.alias("rank"), col(endpoint).alias("node"))

    min_endpoint = least(with_rank("a"), with_rank("b"))
    endpoints = edges.select(
        explode_entries(
            {"node": col(endpoint), "first": min_endpoint} for endpoint in "ab"
        )
    )
    return endpoints.groupBy("node").agg(F.min("first")["node"].alias("target"))


def _relabel_nodes(
    df: DataFrame, columns: Sequence[str], merges: DataFrame
) -> DataFrame:
    """Replace each node in ``columns`` with its merge target, if it has one."""
    for column in columns:
        targets = merges.select(
            col("node").alias(column), col("target").alias("_merged")
        )
        joined = df.join(targets, column, "left")
        df = joined.withColumn(column, coalesce("_merged", column)).drop("_merged")
    return df

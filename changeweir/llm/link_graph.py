"""Propagate trust and distrust scores over the host link graph.

Reputable sites rarely link to bad ones. Trust therefore propagates forward along links from trusted
seeds, as personalised PageRank (TrustRank; Gyöngyi et al., 2004), and distrust propagates backward
from blocked seeds to the hosts that link to them (Anti-TrustRank; Krishnan and Raj, 2006).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from changeweir.frames import explode_entries, union_all
from changeweir.operators.lookup import join_salt_counts, salted_join
from changeweir.sources.scratch import stash


def host_reputation(
    edges: DataFrame, seeds: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Return ``host``, ``trust`` and ``distrust`` for the seeds and all hosts they reach.

    ``edges`` has columns ``(source, target)`` and ``seeds`` has ``(host, trusted)``. Each seed
    starts one random walk, which at each host follows a random link with probability ``damping``.
    A score is the expected number of visits. This is personalised PageRank in units of one seed, so
    thresholds are independent of graph size.

    Both directions advance together, one hop per iteration, until every score increment is below
    ``tolerance``. Edges and seeds are deduplicated. Rows with nulls and self-loops are ignored.
    """
    links_df = (
        edges.select("source", "target")
        .filter(col("source") != col("target"))
        .distinct()
    )
    directions = (
        {"trusted": lit(trusted), "host": col(src_col), "next_host": col(dst_col)}
        for trusted, src_col, dst_col in [
            (True, "source", "target"),
            (False, "target", "source"),
        ]
    )
    join_keys = ["trusted", "host"]
    adjacency_df = stash(links_df.select(explode_entries(directions)), "arcs")
    degrees_df = stash(
        adjacency_df.groupBy(*join_keys).agg(count("*").alias("degree")), "degrees"
    )
    salt_counts = join_salt_counts(adjacency_df, degrees_df, join_keys)

    seed_visits_df = (
        seeds.select(*join_keys).dropna().distinct().withColumn("visits", lit(1.0))
    )
    frontiers = [stash(seed_visits_df, "wave")]
    while not frontiers[-1].filter(col("visits") >= tolerance).isEmpty():
        visits_per_link = damping * col("visits") / col("degree")
        contributions_df = (
            frontiers[-1]
            .join(degrees_df, join_keys)
            .select(*join_keys, visits_per_link.alias("visits"))
        )
        next_frontier_df = (
            salted_join(adjacency_df, contributions_df, join_keys, "inner", salt_counts)
            .groupBy("trusted", col("next_host").alias("host"))
            .agg(F.sum("visits").alias("visits"))
        )
        frontiers.append(stash(next_frontier_df, "wave"))

    trusted_visits = when(col("trusted"), col("visits")).otherwise(0.0)
    return (
        union_all(frontiers)
        .groupBy("host")
        .agg(
            F.sum(trusted_visits).alias("trust"),
            F.sum(col("visits") - trusted_visits).alias("distrust"),
        )
    )

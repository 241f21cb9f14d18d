"""Connected components and clustering of transitively linked keys."""

from __future__ import annotations

from itertools import pairwise
from random import Random

from pyspark.sql.functions import col

from changeweir.frames import create_dataframe
from changeweir.operators.clusters import cluster_keys, connected_components
from tests.brute_force import components
from tests.support import to_multiset


def test_connected_components_of_chains_hubs_and_random_graph(spark):
    rng = Random(0)
    edges = [
        *pairwise(range(600)),
        *pairwise(rng.sample(range(1000, 1300), 300)),
        *[(2999, spoke) for spoke in range(2000, 2400)],
        *[tuple(rng.sample(range(3000, 3400), 2)) for _ in range(250)],
    ]
    expected = [
        (node, min(component), len(component))
        for node, component in components(edges).items()
    ]
    assert to_multiset(
        connected_components(create_dataframe(spark, edges, "a int, b int"))
    ) == to_multiset(expected)


def test_cluster_keys_links_through_renames_but_not_nulls(spark):
    rows = [
        ("c", "x"),
        ("b", "x"),
        ("b", "y"),
        ("a", "y"),
        ("d", None),
        ("e", None),
        (None, "x"),
    ]
    records_df = create_dataframe(spark, rows * 2, "key string, name string")
    clusters_df = cluster_keys(records_df, "key", {"name": col("name")})
    expected = [
        ("a", "a", 3),
        ("b", "a", 3),
        ("c", "a", 3),
        ("d", "d", 1),
        ("e", "e", 1),
    ]
    assert to_multiset(clusters_df) == to_multiset(expected)


def test_large_graph_with_two_linked_hubs_is_one_component(spark):
    edges_df = spark.range(1, 60_000).select(
        col("id").alias("a"), (col("id") % 2).alias("b")
    )
    nodes_df = connected_components(
        edges_df.union(create_dataframe(spark, [(0, 1)], edges_df.schema))
    )
    assert to_multiset(nodes_df.groupBy("least_node", "size").count()) == to_multiset(
        [(0, 60_000, 60_000)]
    )

"""Test SimHash grouping against reference fingerprints and brute-force pairwise comparison."""

from __future__ import annotations

import re
from itertools import combinations
from random import Random

import pytest
import xxhash

from changeweir.frames import create_dataframe
from changeweir.llm.simhash import (
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_groups,
)
from changeweir.operators.clusters import connected_components
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset, settings


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def test_groups_match_brute_force_pairwise_comparison(spark):
    original = prose("original", 900)
    near_duplicates = [f"{original} {prose(n, n % 25)}" for n in range(60)]
    unrelated_texts = [prose("long", 70_000), *map(prose, range(20))]
    texts = [*EDGE_CASE_TEXTS, *near_duplicates, original.upper(), *unrelated_texts]
    fingerprints = list(map(plain_fingerprint, texts))
    component_ids = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            min_id, max_id = sorted((component_ids[a], component_ids[b]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    assert len(set(component_ids)) < len(set(fingerprints))

    groups = near_duplicate_groups(with_conflicting_columns(documents(spark, texts)))
    expected = [
        (n, f"{fingerprints[n]:016x}", component_ids[n], component_ids[n] != n)
        for n in range(len(texts))
    ]
    assert to_multiset(groups) == to_multiset(expected)


@pytest.mark.parametrize(
    "max_distance, shard_rows", [(0, 256), (2, 256), (2, 3), (3, 3), (5, 40)]
)
def test_index_finds_all_edges_in_dense_clusters(spark, max_distance, shard_rows):
    rng, fingerprints = Random(max_distance), set()
    for centre in (0, -1, rng.getrandbits(63)):
        for _ in range(150):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(0, 63, 3), rng.randint(0, 4))
            )
            fingerprints.add(centre ^ flip_mask)
    nodes = create_dataframe(
        spark, [(fp, fp) for fp in fingerprints], "fingerprint bigint, node bigint"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "17"}):
        edges = fingerprint_links(nodes, max_distance, shard_rows).collect()
    assert set(map(frozenset, edges)) == {
        frozenset((a, b))
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_spanning_mode_connects_dense_cluster_with_few_edges(spark):
    # The full graph over all 4,096 12-bit values has 159,744 edges at Hamming distance <= 2.
    nodes = spark.range(1 << 12).selectExpr("id AS fingerprint", "id AS node")
    edges = fingerprint_links(nodes, max_distance=2, spanning=True).distinct()
    assert edges.count() < 4 * nodes.count()
    assert to_multiset(connected_components(edges).drop("node")) == {(0, 4096): 4096}


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    a, b, c, d = map(prose, "abcd")
    ids = [5, 2, 2, None, None, None, 7, 7]
    docs = with_conflicting_columns(documents(spark, [a, a, a, a, b, b, c, d], ids))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert to_multiset(deduplicated_df.select("doc_id", "text")) == to_multiset(
        [(2, a), (None, b), (7, c), (7, d)]
    )
    groups = near_duplicate_groups(docs).select("doc_id", "component_id")
    assert to_multiset(groups) == to_multiset(
        [(5, 2), (None, 2), *2 * [(2, 2), (None, None), (7, 7)]]
    )


def test_empty_input_returns_no_groups(spark):
    assert collect_by_id(near_duplicate_groups(documents(spark, []))) == {}

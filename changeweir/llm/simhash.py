"""Near-duplicate detection using SimHash fingerprints and a byte-position inverted index.

Fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight bytes. The
index keeps a posting list of fingerprints for each (position, byte). Pairs that co-occur in at
least ``8 - d`` lists are candidates, and are then verified by their exact Hamming distance.

A single index over the corpus would have only 2,048 posting lists, so it is sharded on subsets of
the bytes, with enough subsets that every matching pair shares a shard. Fingerprints are
deduplicated before indexing, and tasks emit only verified edges. No match is missed and nothing is
capped.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    first,
    isnull,
    lit,
    lower,
    lpad,
    map_from_arrays,
    struct,
    when,
    xxhash64,
)

from changeweir.llm.batches import (
    sizes_to_segment_ids,
    concat_ranges,
    split_by_size,
    with_arrow_columns,
)
from changeweir.llm.columns import quoted_col, sanitised_text_col
from changeweir.operators.clusters import connected_components
from changeweir.operators.lookup import reference_lookup, salted_lookup
from changeweir.sources.scratch import stash

Pairs = tuple[np.ndarray, np.ndarray]

HASH_SEED = 42
POSITIONS = range(8)

# Shards with more fingerprints than this are split on one more byte, which also bounds their size.
SHARD_ROWS = 256
_PAIRS_PER_BATCH = 1 << 21
_HASHES_PER_BATCH = 1 << 15


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z are lowercased and words are split on ASCII whitespace. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, counting duplicates. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = zip(*[words[n:] for n in range(min(shingle_words, len(words)))])
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    hashes = np.frombuffer(b"".join(digests), np.uint8).reshape(-1, 8)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH]).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "big", signed=True)


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return each row's id, ``fingerprint`` (16 hex digits), ``component_id`` and ``is_duplicate``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. ``component_id``
    is the smallest id in the connected component, and rows with any other id are duplicates.

    Null text is treated as empty, and empty texts are linked like any others. Each input row gives
    one output row, including exact duplicates. Null ids sort last, so ``component_id`` is null only
    if all ids in the group are. Other columns are ignored, and empty input gives empty output.
    """
    members = _members(docs, id_col, text_col, shingle_words)
    leaders = _assign_group_leaders(members, max_distance, shard_rows)
    return salted_lookup(members, leaders, ["fingerprint"], "inner").select(
        col("member.id").alias(id_col),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.id").alias("component_id"),
        (col("member") != col("leader")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_distance: int = 2,
) -> DataFrame:
    """Keep the full row with the smallest id in each of the ``near_duplicate_groups``.

    Exactly one row per group is kept, even if ids are null or duplicated. The texts are shuffled
    only if the list of duplicates is too large to broadcast.
    """
    members = _members(docs, id_col, text_col, shingle_words)
    leaders = _assign_group_leaders(members, max_distance, SHARD_ROWS).filter("leads")
    duplicates = stash(
        members.groupBy("member")
        .count()
        .join(leaders.select(col("leader").alias("member"), "leads"), "member", "left")
        .filter(isnull("leads") | (col("count") > 1)),
        "duplicates",
    )
    rows = docs.select(
        struct("*").alias("row"), _member_sort_key(id_col, text_col).alias("member")
    )
    deduped = reference_lookup(
        rows, duplicates.select("member"), ["member"], "left_anti"
    )
    # A leader shares its key with its exact duplicates, so the anti join drops all. Restore one.
    duplicated_leaders = duplicates.filter("leads").select("member")
    if not duplicated_leaders.isEmpty():
        copies = reference_lookup(rows, duplicated_leaders, ["member"], "left_semi")
        deduped = deduped.unionByName(
            copies.groupBy("member").agg(first("row").alias("row"))
        )
    return deduped.select("row.*")


def _member_sort_key(id_col: str, text_col: str) -> Column:
    """Build the key that identifies and orders rows: id (nulls last), then a hash of the text."""
    return struct(
        quoted_col(id_col).isNull().alias("unnamed"),
        quoted_col(id_col).alias("id"),
        xxhash64(quoted_col(text_col).cast("string")).alias("text_hash"),
    )


def _members(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int
) -> DataFrame:
    def hash_batch(texts: pa.Array) -> list:
        return [
            [
                fingerprint(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    texts = docs.select(
        _member_sort_key(id_col, text_col).alias("member"),
        sanitised_text_col(text_col).alias("text"),
    )
    fingerprinted = with_arrow_columns(
        texts, [col("text")], hash_batch, "fingerprint bigint"
    )
    return stash(fingerprinted.drop("text"), "fingerprints")


def _assign_group_leaders(
    members: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's ``leader``, the smallest member.

    ``leads`` is true for the leader's own fingerprint.
    """
    nodes = stash(
        members.groupBy("fingerprint").agg(F.min("member").alias("node")), "nodes"
    )
    edges = fingerprint_links(nodes, max_distance, shard_rows, spanning=True)
    components = connected_components(edges)
    leader = coalesce("least_node", "node")
    return nodes.join(components, "node", "left").select(
        "fingerprint", leader.alias("leader"), (leader == col("node")).alias("leads")
    )


def fingerprint_links(
    nodes: DataFrame,
    max_distance: int,
    shard_rows: int = SHARD_ROWS,
    spanning: bool = False,
) -> DataFrame:
    """Return edges ``(a, b)`` between all nodes within Hamming distance ``max_distance``.

    Each ``node`` must have a distinct ``fingerprint``. An edge may appear more than once. With
    ``spanning``, each task instead emits at most one edge per index entry while preserving
    connectivity; a large cluster of near duplicates would otherwise produce far more edges.
    """
    if not 0 <= max_distance <= 5:
        raise ValueError("The index needs three equal bytes, so max_distance is 0 to 5")
    min_matches = len(POSITIONS) - max_distance
    shard_keys = _covering_sets(min_matches - 2, min_matches)
    # A linked pair matches in two more bytes outside the key, so the last position can be skipped.
    split_masks = {
        _byte_mask(key): [
            _byte_mask((*key, p)) for p in [p for p in POSITIONS if p not in key][:-1]
        ]
        for key in shard_keys
    }
    shard = col("fingerprint").bitwiseAND(col("mask"))
    entries = nodes.withColumn("mask", explode(_bigint_array(split_masks))).withColumn(
        "shard", shard
    )
    oversized_shards = (
        entries.groupBy("mask", "shard").count().filter(col("count") > shard_rows)
    )
    subshard_masks = map_from_arrays(
        _bigint_array(split_masks), array(*map(_bigint_array, split_masks.values()))
    )[col("mask")]
    masks = when(isnull("count"), array("mask")).otherwise(subshard_masks)
    sharded = (
        entries.join(stash(oversized_shards, "crowded"), ["mask", "shard"], "left")
        .select("node", "fingerprint", explode(masks).alias("mask"))
        .withColumn("shard", shard)
        .repartition("mask", "shard")
        .sortWithinPartitions("mask", "shard")
    )
    edge_schema = nodes.select(col("node").alias("a"), col("node").alias("b")).schema
    find_edges = partial(_links_in_shards, max_distance=max_distance, spanning=spanning)
    return sharded.mapInArrow(find_edges, edge_schema)


def _covering_sets(size: int, min_matches: int) -> list[tuple[int, ...]]:
    """Greedily pick sets of ``size`` positions so any ``min_matches`` positions contain one."""
    uncovered = [set(match_set) for match_set in combinations(POSITIONS, min_matches)]
    selected = []
    while uncovered:
        best = max(
            combinations(POSITIONS, size),
            key=lambda candidate: sum(
                match_set.issuperset(candidate) for match_set in uncovered
            ),
        )
        selected.append(best)
        uncovered = [
            match_set for match_set in uncovered if not match_set.issuperset(best)
        ]
    return selected


def _byte_mask(positions: tuple[int, ...]) -> int:
    return int.from_bytes(
        bytes(255 * (p in positions) for p in POSITIONS), "little", signed=True
    )


def _bigint_array(values) -> Column:
    return array(*[lit(value).cast("bigint") for value in values])


def _links_in_shards(
    batches: Iterator[pa.RecordBatch], max_distance: int, spanning: bool
) -> Iterator[pa.RecordBatch]:
    for entries in _rebatch_by_shard(batches):
        fingerprints = entries["fingerprint"].to_numpy()
        masks = entries["mask"].to_numpy()
        pairs = _find_close_pairs(
            fingerprints, masks, _shard_numbers(entries), max_distance
        )
        nodes = entries["node"]
        for left, right in [_to_star_edges(pairs, len(entries))] if spanning else pairs:
            yield pa.record_batch({"a": nodes.take(left), "b": nodes.take(right)})


def _to_star_edges(pairs: Iterator[Pairs], n_rows: int) -> Pairs:
    """Reduce ``pairs`` to one edge from each non-root row to the first row of its component."""
    roots = np.arange(n_rows)
    for left, right in pairs:
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != roots[roots]).any():
                roots = roots[roots]
    non_roots = np.flatnonzero(roots != np.arange(n_rows))
    return non_roots, roots[non_roots]


def _shard_numbers(entries: pa.RecordBatch) -> np.ndarray:
    masks = entries["mask"].to_numpy()
    shards = entries["shard"].to_numpy()
    return np.append(
        0, np.cumsum((masks[1:] != masks[:-1]) | (shards[1:] != shards[:-1]))
    )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch the sorted entries so that no shard is split across batches."""
    pending = []
    for batch in filter(len, batches):
        shards = _shard_numbers(batch)
        if last_shard_start := int(np.searchsorted(shards, shards[-1])):
            yield pa.concat_batches([*pending, batch[:last_shard_start]])
            pending = []
        pending.append(batch[last_shard_start:])
    if pending:
        yield pa.concat_batches(pending)


def _find_close_pairs(
    fingerprints: np.ndarray, masks: np.ndarray, shards: np.ndarray, max_distance: int
) -> Iterator[Pairs]:
    """Yield the row indices of near-duplicate pairs within each shard, in bounded-size blocks."""
    n_rows = len(fingerprints)
    in_shard_key = masks.view(np.uint8).reshape(n_rows, 8) != 0
    rows, positions = np.nonzero(~in_shard_key)
    terms = (
        shards[rows] << 11
        | positions << 8
        | fingerprints.view(np.uint8)[8 * rows + positions]
    )

    # Build the inverted index: the rows of each (shard, position, byte) are contiguous, ascending.
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    posting_indices = np.argsort(order)
    n_later_postings = (
        np.searchsorted(terms[order], terms, "right") - posting_indices - 1
    )

    pairs_per_row = np.bincount(rows, n_later_postings, n_rows).astype(np.int64)
    n_key_bytes = in_shard_key.sum(axis=1)
    for block in split_by_size(pairs_per_row, _PAIRS_PER_BATCH):
        probes = slice(*np.searchsorted(rows, [block.start, block.stop]))
        matched_rows = postings[
            concat_ranges(posting_indices[probes] + 1, n_later_postings[probes])
        ]
        probe_rows = rows[probes][sizes_to_segment_ids(n_later_postings[probes])]
        pairs, match_counts = np.unique(
            probe_rows * n_rows + matched_rows, return_counts=True
        )
        is_candidate = (
            match_counts + n_key_bytes[pairs // n_rows] >= len(POSITIONS) - max_distance
        )
        left, right = np.divmod(pairs[is_candidate], n_rows)
        distance = np.bitwise_count(
            (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
        )
        # Exclude self-matches, which occur when two oversized shards split into the same subshard.
        is_match = (distance > 0) & (distance <= max_distance)
        yield left[is_match], right[is_match]

"""Tests for the block-max index against brute-force search, and the scorer on held-out texts."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from changeweir.frames import create_dataframe
from changeweir.llm.batches import sizes_to_offsets
from changeweir.llm.block_max import BlockMaxIndex
from changeweir.llm.ordinal import SparseRows
from changeweir.llm.toxicity import ToxicityScorer
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic words used as placeholders for insults in these tests.
INSULTS = ["snorkwit", "blatherskunk", "grubnose", "drivelhog", "mudwump"]


def make_toxic_text(seed: int) -> str:
    return f"{prose(seed)} {', '.join(Random(seed).sample(INSULTS, 3)).upper()}!"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    sizes = np.count_nonzero(matrix, axis=1)
    return SparseRows(
        sizes_to_offsets(sizes), np.nonzero(matrix)[1], matrix[matrix > 0]
    )


@pytest.mark.parametrize("k", [1, 7, 600])
def test_index_returns_exact_top_k_including_ties(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (500, 40)) * (rng.random((500, 40)) < 0.1) / 4
    index = BlockMaxIndex(to_sparse_rows(matrix), width=40, block_size=8)
    for query in matrix[:100]:
        scores = matrix @ query
        expected_rows = sorted(
            np.flatnonzero(scores), key=lambda row: (-scores[row], row)
        )[:k]
        actual_rows, actual_scores = index.nearest(
            np.flatnonzero(query), query[query > 0], k
        )
        assert (actual_rows.tolist(), actual_scores.tolist()) == (
            expected_rows,
            scores[expected_rows].tolist(),
        )


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(
        to_sparse_rows(np.arange(1.0, 1001)[:, None]), 1, block_size=10
    )
    scanned_blocks = []
    original_scores = index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda *args: scanned_blocks.extend(args[2]) or original_scores(*args),
    )
    assert index.nearest(np.array([0]), np.array([1.0]), 3)[0].tolist() == [
        999,
        998,
        997,
    ]
    assert len(scanned_blocks) == 2


def test_detects_held_out_toxic_texts_with_evidence(spark):
    texts = [make_toxic_text(n) if n % 5 == 0 else prose(n) for n in range(400)]
    # Benign words in a heavily duplicated toxic text must not be learned as toxic.
    duplicated_text = f"gardening turnips compost {make_toxic_text(-1)}"
    texts += [f"{duplicated_text} {n}" for n in range(60)] + [
        "gardening turnips compost",
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{prose('long', 100_000)} {' '.join(300 * INSULTS)}"]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n in range(400, 460)
    ]
    labels = create_dataframe(
        spark, [*labels, (0, 0), (None, 1), (301, None)], LABEL_SCHEMA
    )
    rows = collect_by_id(
        ToxicityScorer().score(
            with_conflicting_columns(documents(spark, texts)), labels
        )
    )

    assert all(abs(rows[n].score - (n % 5 == 0)) < 0.1 for n in range(300, 400))
    assert len(rows[305].evidence) == 15 and rows[305].evidence[
        0
    ].cosine == pytest.approx(1)
    assert all(
        neighbour.toxic and not 300 <= neighbour.example_id < 400
        for neighbour in rows[305].evidence
    )
    assert all(rows[n][1:] == (rows[301].score, []) for n in range(460, len(texts) - 1))
    assert rows[len(texts) - 1].score > 0.5


def test_evidence_is_top_k_by_cosine_similarity_with_corpus_wide_idf(spark):
    counts = np.random.default_rng(0).integers(4, size=(300, len(INSULTS)))
    counts[np.arange(300) % 3 > 0] = 0
    texts = [
        " ".join([prose(n, 20), *np.repeat(INSULTS, row)])
        for n, row in enumerate(counts)
    ]
    labels = create_dataframe(
        spark, [(n, int(counts[n].any())) for n in range(200)], LABEL_SCHEMA
    )
    rows = collect_by_id(
        ToxicityScorer(neighbours=5, stem_sizes=()).score(
            documents(spark, texts), labels
        )
    )

    idf = 1 + np.log(301 / (1 + np.count_nonzero(counts, axis=0)))
    vectors = (counts > 0) * (1 + np.log(np.maximum(counts, 1))) * idf
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for n, cosines in enumerate(vectors @ vectors[:200].T):
        top_cosines = sorted(filter(None, cosines), reverse=True)[:5]
        assert [neighbour.cosine for neighbour in rows[n].evidence] == pytest.approx(
            top_cosines
        )
        assert [
            cosines[neighbour.example_id] for neighbour in rows[n].evidence
        ] == pytest.approx(top_cosines)


def test_learns_stem_from_inflections_in_two_examples_but_not_one(spark):
    def make_inflected_text(stem: str, suffixes: str) -> str:
        return " ".join(
            [prose(stem + suffixes), *[stem + suffix for suffix in suffixes]]
        )

    toxic_texts = [
        make_inflected_text("snorkwit", "abc"),
        make_inflected_text("snorkwit", "def"),
    ]
    toxic_texts += [make_inflected_text("catalogue", "abcdefghijkl")]
    held_out_texts = [
        make_inflected_text("snorkwit", "xyz"),
        make_inflected_text("catalogue", "xyz"),
    ]
    labels = create_dataframe(spark, [(n, int(n < 3)) for n in range(33)], LABEL_SCHEMA)
    docs = documents(spark, [*toxic_texts, *map(prose, range(30)), *held_out_texts])
    rows = collect_by_id(ToxicityScorer().score(docs, labels))
    assert rows[33].score > 0.5 and rows[34].score < 0.1 and rows[34].evidence == []


def test_fitted_model_streaming_scores_match_batch_scores(spark, folder):
    docs = documents(
        spark,
        [make_toxic_text(n) if n % 5 == 0 else prose(n) for n in range(150)] + [None],
    )
    labels = create_dataframe(
        spark, [(n, int(n % 5 == 0)) for n in range(100)], LABEL_SCHEMA
    )
    docs.write.parquet(str(folder / "in"))
    stream_df = spark.readStream.schema(docs.schema).parquet(str(folder / "in"))
    scored_df = ToxicityScorer().fit(docs, labels).score(stream_df)
    writer = scored_df.writeStream.option(
        "checkpointLocation", str(folder / "progress")
    )
    writer.trigger(availableNow=True).start(str(folder / "out")).awaitTermination()
    streamed_rows = collect_by_id(spark.read.parquet(str(folder / "out")))
    for n, row in collect_by_id(ToxicityScorer().score(docs, labels)).items():
        assert streamed_rows[n] == (n, pytest.approx(row.score), row.evidence)
    assert streamed_rows[105].score > 0.9


def test_null_or_empty_labelled_texts_produce_no_evidence(spark):
    labels = create_dataframe(spark, [(0, 1), (1, 0)], LABEL_SCHEMA)
    rows = (
        ToxicityScorer().score(documents(spark, [None, "", "a word"]), labels).collect()
    )
    assert [row.evidence for row in rows] == [[], [], []]


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 1)]])
def test_scores_every_row_with_empty_or_single_class_labels(spark, labels):
    docs = documents(spark, ["a", "a", None], [1, 1, None])
    rows = (
        ToxicityScorer()
        .score(docs, create_dataframe(spark, labels, LABEL_SCHEMA))
        .collect()
    )
    assert (
        len(rows) == 3
        and len({row.score for row in rows}) == 1
        and 0 < rows[0].score < 0.6
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_by_id(
            ToxicityScorer().score(
                documents(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
            )
        )
        == {}
    )

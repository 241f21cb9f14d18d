"""Test the ordinal model on simulated data and the quality classifier on held-out texts."""

from __future__ import annotations

import numpy as np
import pytest

from changeweir.frames import create_dataframe
from changeweir.llm.labelled import labelled_sample
from changeweir.llm.ordinal import OrdinalModel, SparseRows
from changeweir.llm.quality_classifier import QualityClassifier
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

RATING_SCHEMA = "doc_id bigint, grade int"
GRADES = (1, 3, 4, 8)


def graded(n: int) -> str:
    """Generate synthetic text in which lower grades have more exclamation marks."""
    return prose(n, 100).replace(" ", "!! ", (90, 45, 15, 0)[n % 4])


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [1.5, -2.0, 0.0]
    thresholds = [-1.0, 0.5, 2.0]
    features = rng.normal(size=(20_000, 3))
    ratings = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    blocks = [
        SparseRows(
            np.arange(0, chunk.size + 1, 3),
            np.resize([0, 1, 2], chunk.size),
            chunk.ravel(),
        )
        for chunk in np.split(features, [7000])
    ]
    model = OrdinalModel.fit(blocks, ratings, width=3, penalty=0.1)
    assert model.weights == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)
    assert model.chances(blocks[0]).sum(axis=1) == pytest.approx(1)


def test_predicts_held_out_grades_and_handles_edge_cases(spark):
    texts = [*map(graded, range(400)), *EDGE_CASE_TEXTS, prose("long", 200_000)]
    docs = with_conflicting_columns(documents(spark, texts))
    ratings = [(n, GRADES[n % 4]) for n in range(300)] + [
        (0, 1),
        (None, 1),
        (301, None),
        (999, 1),
    ]
    classifier = QualityClassifier.fit(
        docs, create_dataframe(spark, ratings, RATING_SCHEMA)
    )
    rows = collect_by_id(classifier.with_grades(docs, min_grade=4))
    held_out_ids = range(300, 400)
    assert np.mean([rows[n].kept == (GRADES[n % 4] >= 4) for n in held_out_ids]) >= 0.95
    assert (
        np.mean([abs(rows[n].expected_grade - GRADES[n % 4]) for n in held_out_ids])
        < 0.5
    )
    assert all(
        1 <= r.expected_grade <= 8 and 0 <= r.tail_probability <= 1
        for r in rows.values()
    )
    assert rows[400].tail_probability == rows[401].tail_probability
    assert to_multiset(classifier.keep(docs, 4)) == to_multiset(
        r for r in docs.collect() if rows[r.doc_id].kept
    )


def test_learns_to_reject_repetitive_text_with_normal_vocabulary(spark):
    docs = documents(
        spark, [prose(n) if n % 2 else 4 * f"{prose(n, 30)} " for n in range(100)]
    )
    ratings = create_dataframe(spark, [(n, n % 2) for n in range(60)], RATING_SCHEMA)
    assert sorted(
        collect_by_id(QualityClassifier.fit(docs, ratings).keep(docs, 1))
    ) == [*range(1, 100, 2)]


@pytest.mark.parametrize(
    "ratings, outcome", [([], (None, 1, True)), ([(0, 2)], (2, 0, False))]
)
def test_fit_handles_fewer_than_two_distinct_grades(spark, ratings, outcome):
    docs = documents(spark, ["a", "a"], [0, 0])
    classifier = QualityClassifier.fit(
        docs, create_dataframe(spark, ratings, RATING_SCHEMA)
    )
    assert [row[-3:] for row in classifier.with_grades(docs, 3).collect()] == 2 * [
        outcome
    ]
    assert classifier.keep(documents(spark, []), 3).collect() == []


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(spark, list(map(str, range(100))))
    ratings = create_dataframe(spark, [(n, n % 3) for n in range(1000)], RATING_SCHEMA)
    single_partition_sample, multi_partition_sample = (
        to_multiset(
            labelled_sample(docs, ratings.repartition(n), "grade", 10, "doc_id", "text")
        )
        for n in (1, 7)
    )
    assert (
        single_partition_sample == multi_partition_sample
        and single_partition_sample.total() == 10
    )


@pytest.mark.parametrize("rated", [0, 1, 40])
def test_save_and_load_preserve_predictions(spark, folder, rated):
    docs = documents(spark, [*map(graded, range(50)), None])
    ratings = create_dataframe(
        spark, [(n, GRADES[n % 4]) for n in range(rated)], RATING_SCHEMA
    )
    fitted = QualityClassifier.fit(docs, ratings)
    path = str(folder / "model")
    fitted.save(spark, path)
    loaded = QualityClassifier.load(spark, path)
    assert to_multiset(loaded.with_grades(docs, 4)) == to_multiset(
        fitted.with_grades(docs, 4)
    )


def test_load_rejects_unrelated_table(spark, folder):
    spark.range(1).write.parquet(str(folder / "other"))
    with pytest.raises(ValueError, match="no quality classifier"):
        QualityClassifier.load(spark, str(folder / "other"))

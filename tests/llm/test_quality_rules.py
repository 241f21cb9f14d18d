"""Test text statistics, robust covariance estimation with outliers, and the quality rules."""

from __future__ import annotations

import numpy as np
import pytest

from changeweir.frames import create_dataframe
from changeweir.llm.quality_rules import QualityRules
from changeweir.llm.robust_covariance import (
    RobustCovariance,
    chi_square_cdf,
    chi_square_quantile,
)
from changeweir.llm.text_statistics import with_text_statistics
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset


def corrupt_with_symbols(text: str) -> str:
    """Insert ``##`` at every space to simulate low-quality text."""
    return text.replace(" ", " ## ")


def test_text_statistics_match_hand_computed_counts(spark):
    expected = {
        None: (0, 0, 0, 0, 0),
        " \n \n ": (0, 0, 0, 0, 0),
        "a a a": (3, 3, 0, 0, 0),
        "a a a a": (4, 4, 0, 0, 4),
        "a b c x a b\nc y A b c": (11, 11, 0, 0, 6),
        "é\u00a0日 <#>\n\n\nx\nx\nx \nx": (6, 10, 3, 2, 4),
    }
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    stats_df = with_text_statistics(documents(spark, 2 * list(expected)).coalesce(1))
    assert to_multiset(stats_df.select("text", *columns)) == to_multiset(
        2 * [(t, *counts) for t, counts in expected.items()]
    )


def test_chi_square_quantiles_match_published_values():
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)
    assert chi_square_quantile(0.975, 7) == pytest.approx(16.013, abs=1e-3)


def test_estimate_tolerates_20_percent_outliers_and_converges_on_full_data(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4.0, 1.8], [1.8, 1.0]])
    inliers = rng.multivariate_normal([10, -3], covariance, 16_000)
    points = np.vstack([inliers, rng.normal([6, 3], 0.3, (4_000, 2))])
    rows = [("large", *row) for row in enumerate(points.tolist())] + [
        ("tiny", 0, [0.0, 0.0])
    ]
    points_df = create_dataframe(
        spark, rows, "population string, identity int, point array<double>"
    )
    (fitted,) = (
        RobustCovariance([1e-3, 1e-3], tolerance=1e-4)
        .fit(points_df, min_points=10)
        .collect()
    )
    centre = fitted.estimate.centre
    whitening = np.reshape(fitted.estimate.whitening, (2, 2))
    assert centre == pytest.approx([10, -3], abs=0.06)

    squared_distances = np.square((points - centre) @ whitening.T).sum(axis=1)
    subset = points[np.argsort(squared_distances)[:15_000]]
    consistency_factor = 0.75 / chi_square_cdf(chi_square_quantile(0.75, 2), 4)
    assert centre == pytest.approx(subset.mean(axis=0), abs=2e-3)
    expected = consistency_factor * np.cov(subset.T)
    assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(expected, rel=5e-3)


def test_uses_per_source_baselines_unaffected_by_duplicates(spark):
    groups = {
        "prose": [(prose(n), "en", "news") for n in range(400)],
        "junk": [(corrupt_with_symbols(prose(n)), "en", "news") for n in range(20)],
        "copied junk": 500 * [(corrupt_with_symbols(prose("copied")), "en", "news")],
        "near copies": [
            (corrupt_with_symbols(prose("near", 400 + n)), "en", "news")
            for n in range(210)
        ],
        "code": [
            (corrupt_with_symbols(prose(n, 60 + n)), "xx", None) for n in range(120)
        ],
        "rare prose": [
            (prose("rare"), "en", "rare"),
            (prose("long", 50_000), "en", "rare"),
        ],
        "rare junk": [
            (prose("rare").upper(), "en", "rare"),
            (prose("rare").upper(), None, None),
        ],
        "short": [
            (t, "en", "news")
            for t in [*EDGE_CASE_TEXTS, prose(0, 49), 9 * (prose(0) + " ")]
        ],
    }
    group_labels = [label for label, rows in groups.items() for _ in rows]
    rows = [(n, *row) for n, row in enumerate(sum(groups.values(), []))]
    docs = with_conflicting_columns(create_dataframe(spark, rows, DOCUMENT_SCHEMA))
    rules = QualityRules(min_population=50)
    results = collect_by_id(rules.judge(docs))
    assert {
        (group_labels[n], r.base_failed, r.kept, r.judged_by)
        for n, r in results.items()
    } == {
        ("prose", False, True, "source"),
        ("junk", False, False, "source"),
        ("copied junk", False, False, "source"),
        ("near copies", False, False, "source"),
        ("code", False, True, "source"),
        ("rare prose", False, True, "language"),
        ("rare junk", False, False, "language"),
        ("rare junk", False, False, "corpus"),
        ("short", True, False, "source"),
    }
    assert to_multiset(rules.keep(docs)) == to_multiset(
        row for row in docs.collect() if results[row.doc_id].kept
    )


def test_falls_back_to_base_rules_with_too_few_documents(spark):
    repeated_passage = prose("half", 25)
    texts = [
        prose(0, 50),
        prose(0, 50),
        prose(0, 49),
        f"{repeated_passage} {prose(1, 50)} {repeated_passage}",
    ]
    result_df = QualityRules().judge(documents(spark, texts, [1, 1, None, 2]))
    expected = [(1, True, None), (1, True, None), (None, False, None), (2, True, None)]
    assert to_multiset(result_df.select("doc_id", "kept", "distance")) == to_multiset(
        expected
    )
    assert QualityRules().judge(documents(spark, [])).collect() == []

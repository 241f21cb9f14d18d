"""Test the corpus queries and pipeline on the sample tables."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, isnotnull, when
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from changeweir.llm import queries
from changeweir.llm.command import main
from changeweir.llm.piece_model import tokenizer_path
from changeweir.session import session_settings
from changeweir.sources.datasets import read_dataset
from changeweir.sources.scratch import stash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, to_multiset, settings


@pytest.fixture(scope="module")
def tables(spark, sample_dir) -> dict[str, dict]:
    names = ("documents", "labels", "benchmark", "pages")
    return {
        name: collect_by_id(read_dataset(spark, sample_dir, name)) for name in names
    }


def test_quality_rules_match_sql_counts_and_labels(spark, sample_dir, tables):
    result_df = queries.quality_rules(spark, sample_dir)
    counts_df = result_df.drop("kept", "distance", "judged_by")
    assert_matches_sql(counts_df, sample_dir, queries.BASE_QUALITY_COUNTS_SQL)
    rows = collect_by_id(result_df.filter("not base_failed"))
    matches_label = [
        rows[n].kept == label.quality
        for n, label in tables["labels"].items()
        if n in rows
    ]
    assert np.mean(matches_label) > 0.98


def test_url_rule_verdicts_match_sql(spark, sample_dir):
    result_df = queries.url_filters(spark, sample_dir).drop("trust", "distrust")
    rule_verdicts_df = result_df.withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_matches_sql(rule_verdicts_df, sample_dir, queries.URL_RULE_VERDICTS_SQL)


def test_token_ids_and_counts_match_sentencepiece(spark, sample_dir, tables):
    processor = SentencePieceProcessor(model_file=tokenizer_path(queries.PIECE_MODEL))
    encoded = collect_by_id(queries.sentencepiece_round_trip(spark, sample_dir))
    token_counts = collect_by_id(queries.token_counts(spark, sample_dir))
    for n, doc in tables["documents"].items():
        ids = processor.encode(doc.text)
        assert encoded[n] == (n, ids, len(ids), True)
        assert token_counts[n][:4] == (
            n,
            len(doc.text.encode()),
            len(ids),
            len(ids) > 4096,
        )


def test_extracts_article_from_every_page(spark, sample_dir, tables):
    extracted = collect_by_id(queries.html_extraction(spark, sample_dir))
    for n, page in tables["pages"].items():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page.html, re.S)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        assert extracted[n].text == "\n\n".join(filter(None, texts))


def test_toxicity_meets_recall_and_false_positive_targets_on_held_out_labels(
    spark, sample_dir, tables
):
    scored = collect_by_id(queries.toxicity(spark, sample_dir).filter("held_out"))
    labels = tables["labels"]
    confusion_matrix = to_multiset(
        (labels[n].toxic, scored[n].predicted) for n in labels.keys() & scored.keys()
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_detects_every_verbatim_benchmark_item(spark, sample_dir, tables):
    scanned = collect_by_id(queries.benchmark_decontamination(spark, sample_dir))
    exact_matches = {
        (n, m.item_id)
        for n, row in scanned.items()
        for m in row.matches
        if not m.distance
    }
    items = tables["benchmark"].values()
    docs = tables["documents"].values()
    assert exact_matches == {
        (d.doc_id, i.item_id) for d in docs for i in items if i.text in d.text
    }
    assert exact_matches


def test_detects_every_license_notice(spark, sample_dir, tables):
    scanned = collect_by_id(
        queries.license_scan(spark, sample_dir).filter("category != 'unknown'")
    )
    ids_with_notice = {
        n
        for n, d in tables["documents"].items()
        if re.search("icense|rights res", d.text)
    }
    assert scanned.keys() == ids_with_notice != set()


def test_pipeline_stages_drop_rejected_rows_and_preserve_schema(
    spark, sample_dir, tables
):
    sample_df = read_dataset(spark, sample_dir, "documents")
    edge_cases_df = documents(spark, EDGE_CASE_TEXTS, [None] * len(EDGE_CASE_TEXTS))
    duplicates_df = sample_df.filter("doc_id < 50")
    docs = with_conflicting_columns(
        sample_df.union(duplicates_df).unionByName(
            edge_cases_df, allowMissingColumns=True
        )
    )
    snapshots = [to_multiset(docs)]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df = docs
        docs = stash(stage(spark, docs, sample_dir), name)
        snapshots.append(to_multiset(docs))
        assert docs.dtypes == input_df.dtypes and snapshots[-1] <= snapshots[-2]

    retained_docs = collect_by_id(docs)
    texts = [doc.text for doc in retained_docs.values()]
    assert len(set(texts)) == len(texts) > 0.7 * len(tables["documents"])
    assert not any(
        item.text in text for text in texts for item in tables["benchmark"].values()
    )
    assert all(
        label.quality for n, label in tables["labels"].items() if n in retained_docs
    )
    encoded = collect_by_id(corpus_pipeline.run(spark, sample_dir))
    assert encoded.keys() == retained_docs.keys() and all(
        row.round_trip for row in encoded.values()
    )


def test_classifier_stage_rejects_low_quality_documents_in_isolation(
    spark, sample_dir, tables
):
    docs = read_dataset(spark, sample_dir, "documents")
    retained_docs = collect_by_id(
        corpus_pipeline.apply_quality_classifier(spark, docs, sample_dir)
    )
    predictions = collect_by_id(queries.quality_classifier(spark, sample_dir))
    assert retained_docs.keys() == {n for n, row in predictions.items() if row.kept}
    unlabelled_docs = [
        doc for n, doc in tables["documents"].items() if n not in tables["labels"]
    ]
    is_low_quality = {
        doc.doc_id: len(re.findall(r"\||!!|###", doc.text)) > 5
        for doc in unlabelled_docs
    }
    assert (
        np.mean([n in retained_docs for n in is_low_quality if is_low_quality[n]]) < 0.1
    )
    assert (
        np.mean([n in retained_docs for n in is_low_quality if not is_low_quality[n]])
        > 0.93
    )


def test_every_stage_handles_empty_input(spark, sample_dir):
    empty_df = read_dataset(spark, sample_dir, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, sample_dir).collect() == []


def test_cli_writes_result_to_parquet(spark, sample_dir, tables, folder):
    with settings(spark, session_settings()):
        main(
            argv=[
                "token-counts",
                "--data-dir",
                sample_dir,
                "--output",
                str(folder / "counts"),
            ]
        )
    assert spark.read.parquet(str(folder / "counts")).count() == len(
        tables["documents"]
    )

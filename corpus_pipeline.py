"""Convert raw documents to token ids: quality filtering, deduplication, decontamination, encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage and
``sf_dir`` is the folder containing ``documents``, ``labels`` and ``benchmark``. Every stage except
the last preserves its input columns. The first stage drops null, empty and very short texts, and
the third deduplicates repeated rows. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeweir.llm import queries
from changeweir.llm.command import main
from changeweir.llm.decontamination import Decontaminator
from changeweir.llm.quality_rules import QualityRules
from changeweir.llm.simhash import drop_near_duplicates
from changeweir.sources.datasets import read_dataset
from changeweir.sources.scratch import stash


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text statistics are typical for their language and source."""
    return QualityRules().keep(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that the classifier scores as more likely than not to be well written.

    The classifier is trained on the raw documents because the rules remove most negative examples.
    """
    return queries.fit_quality_classifier(spark, sf_dir).keep(
        docs, queries.WELL_WRITTEN
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Documents are linked if their three-word-shingle SimHashes are within Hamming distance 2.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return Decontaminator().keep(docs, read_dataset(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and verify them by decoding."""
    return queries.encode_and_verify(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising intermediate results in shared storage."""
    docs = read_dataset(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stash(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)


if __name__ == "__main__":
    main({"pipeline": run})

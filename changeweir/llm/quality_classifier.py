"""Grade document quality using ordinal regression on hashed text features.

Ratings only need to be ordinal. The model predicts each document's probability for every grade,
then derives the expected grade for ranking and the probability of a minimum grade for filtering.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from changeweir.frames import create_dataframe
from changeweir.llm.batches import flatten_lists, to_list_array, with_arrow_columns
from changeweir.llm.characters import SPACE, WordSpans, top_bits, utf8_bytes
from changeweir.llm.columns import sanitised_text_col
from changeweir.llm.labelled import labelled_sample
from changeweir.llm.ordinal import OrdinalModel, SparseRows
from changeweir.sources.scratch import stash

_FEATURE_BITS = 15
_REPEAT_FEATURE = 0
_PHRASE_BITS = 40
_AFFIX_BYTES = 2
_CHUNK_SIZE = 1 << 20
_MODEL_SCHEMA = "weights array<double>, thresholds array<double>, grades array<int>"


def hashed_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed words, word prefixes and word suffixes in each text.

    Case and punctuation are preserved because they are strong quality signals. So is repetition,
    which single-word features miss, so an extra feature counts repeated word trigrams.
    """
    content, offsets = utf8_bytes(texts)
    words = WordSpans.between(content, offsets, content <= SPACE)
    hashes = [
        words.hashes(),
        words.prefix_hashes(_AFFIX_BYTES),
        words.suffix_hashes(_AFFIX_BYTES),
    ]
    buckets = np.maximum(top_bits(np.stack(hashes), _FEATURE_BITS), _REPEAT_FEATURE + 1)
    row_ids, trigrams = words.phrases()
    trigrams = np.sort(row_ids << _PHRASE_BITS | top_bits(trigrams, _PHRASE_BITS))
    repeat_row_ids = trigrams[1:][trigrams[1:] == trigrams[:-1]] >> _PHRASE_BITS
    occurrences = np.append(
        words.owners << _FEATURE_BITS | buckets,
        repeat_row_ids << _FEATURE_BITS | _REPEAT_FEATURE,
    )
    keys, counts = np.unique(occurrences, return_counts=True)
    row_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return SparseRows(
        row_offsets, (keys & (1 << _FEATURE_BITS) - 1).astype(np.int16), counts
    )


def text_features(texts: pa.Array) -> SparseRows:
    """Return the square roots of each text's relative feature frequencies, a unit vector."""
    counts = hashed_counts(texts)
    totals = np.repeat(
        counts.times(np.ones(1 << _FEATURE_BITS)), np.diff(counts.offsets)
    )
    return SparseRows(
        counts.offsets, counts.features, np.sqrt(counts.values / totals, dtype="f4")
    )


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted document quality model. Create one with ``fit`` or ``load``."""

    model: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grade_col: str = "grade",
        id_col: str = "doc_id",
        text_col: str = "text",
        max_examples: int = 10_000,
        penalty: float = 0.1,
    ) -> QualityClassifier:
        """Train on at most ``max_examples`` documents using the integer grades in ``ratings``.

        Features are extracted on the executors, so the text is never collected to the driver. Null
        grades and ids are skipped, duplicate rows count once, and an id with several ratings uses
        the highest. If only one grade occurs, it is predicted for every document.
        """

        def featurise(texts: pa.Array) -> list:
            rows = text_features(texts)
            return [
                to_list_array(rows.features, rows.offsets),
                to_list_array(rows.values, rows.offsets),
            ]

        sample = labelled_sample(
            docs, ratings, grade_col, max_examples, id_col, text_col
        )
        schema = "features array<smallint>, values array<float>"
        examples = (
            with_arrow_columns(sample, [col("text")], featurise, schema, _CHUNK_SIZE)
            .groupBy("id", "label")
            .agg(F.min(struct("features", "values")).alias("row"))
            .select("id", "label", "row.*")
        )
        # Sort to make floating-point sums deterministic, so partitioning cannot affect the model.
        table = stash(examples, "examples").toArrow().sort_by("id")
        blocks = []
        for batch in table.to_batches(max_chunksize=1000):
            (buckets, offsets), values = (
                flatten_lists(batch["features"]),
                batch["values"].flatten(),
            )
            blocks.append(SparseRows(offsets, buckets.to_numpy(), values.to_numpy()))
        return cls(
            OrdinalModel.fit(
                blocks, table["label"].to_numpy(), 1 << _FEATURE_BITS, penalty
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one Parquet row to a new directory, for reuse on later crawls."""
        arrays = (self.model.weights, self.model.thresholds, self.model.grades)
        create_dataframe(
            spark, [[array.tolist() for array in arrays]], _MODEL_SCHEMA
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load the classifier that ``save`` wrote to ``path``."""
        model_row = spark.read.schema(_MODEL_SCHEMA).parquet(path).first()
        if model_row is None or len(model_row.weights or ()) != 1 << _FEATURE_BITS:
            raise ValueError(f"{path} holds no quality classifier for these features")
        return cls(OrdinalModel(*map(np.array, model_row)))

    def with_grades(
        self,
        docs: DataFrame,
        min_grade: int,
        min_probability: float = 0.5,
        text_col: str = "text",
    ) -> DataFrame:
        """Add ``expected_grade``, ``tail_probability`` and ``kept``, without a shuffle.

        The tail probability is ``P(grade >= min_grade)``, and ``kept`` is true if it is at least
        ``min_probability``. Null text is treated as empty, and empty text is graded by the
        thresholds alone. A model trained on no ratings gives a null expected grade and keeps every
        row. Duplicate rows are preserved, and existing columns with these names are overwritten.
        """
        model = self.model

        def predict(texts: pa.Array) -> list:
            if len(model.grades):
                probabilities = model.chances(text_features(texts))
                expected_grades = probabilities @ model.grades
                tail_probs = np.clip(probabilities @ (model.grades >= min_grade), 0, 1)
            else:
                expected_grades = pa.nulls(len(texts))
                tail_probs = np.ones(len(texts))
            return [expected_grades, tail_probs, tail_probs >= min_probability]

        schema = "expected_grade double, tail_probability double, kept boolean"
        return with_arrow_columns(
            docs, [sanitised_text_col(text_col)], predict, schema, _CHUNK_SIZE
        )

    def keep(
        self,
        docs: DataFrame,
        min_grade: int,
        min_probability: float = 0.5,
        text_col: str = "text",
    ) -> DataFrame:
        """Filter to the rows that ``with_grades`` marks as kept, preserving the input columns."""
        texts = docs.select(
            struct("*").alias("row"), sanitised_text_col(text_col).alias("text")
        )
        return (
            self.with_grades(texts, min_grade, min_probability)
            .filter("kept")
            .select("row.*")
        )

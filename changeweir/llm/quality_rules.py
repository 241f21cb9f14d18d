"""Filter out documents that are outliers for their language and source.

Two base rules run first: minimum word count and maximum repetition. The statistics of the remaining
documents are transformed to be roughly normal, each language and source gets a robust estimate of
their mean and covariance, and a document is rejected if its Mahalanobis distance is extreme. What
is typical for one source, such as symbols in code, can therefore be an outlier in another.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    log,
    posexplode,
    sqrt,
    struct,
    to_json,
    xxhash64,
)

from changeweir.llm.columns import quoted_col
from changeweir.llm.robust_covariance import (
    RobustCovariance,
    chi_square_quantile,
    squared_distance,
)
from changeweir.llm.text_statistics import COUNT_COLUMNS, with_text_statistics
from changeweir.operators.lookup import reference_lookup
from changeweir.sources.scratch import stash

# Ratio features as (numerator, denominator, resolution). The resolution is the deviation that one
# heading, phone number or duplicate line causes in a short text, on the arcsine square root scale.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.04),
    ("n_upper", "word_chars", 0.06),
    ("n_digits", "word_chars", 0.10),
    ("n_punctuation", "word_chars", 0.04),
    ("n_dup_lines", "n_lines", 0.20),
    ("n_repeat_words", "n_words", 0.20),
)
# Resolution of the log mean word length.
_WORD_LENGTH_RESOLUTION = 0.05
_RESOLUTION = (
    _WORD_LENGTH_RESOLUTION,
    *(resolution for *_, resolution in _RATIO_FEATURES),
)

_LEVELS = ("source", "language", "corpus")


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds and input column names.

    A document fails the base rules with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` of them in repeated windows. Otherwise it is rejected if its tail
    probability under a normal distribution is below ``tail``. ``support`` is the assumed inlier
    fraction of a population; the default tolerates one third being near-duplicate junk.

    The estimates use all documents that pass the base rules. Texts are deduplicated per source so
    that duplicates cannot skew the baseline. A source with fewer than ``min_population`` distinct
    texts in a language falls back to the language's estimate, and a language that small falls back
    to the corpus. If the corpus is also too small, only the base rules apply.

    Null text is treated as empty and fails the base rules. A null language or source is grouped
    like any other value. Duplicate rows get the same result, and empty input gives empty output.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    tail: float = 1e-6
    support: float = 0.6
    min_population: int = 100
    text_col: str = "text"
    lang_col: str = "lang"
    source_col: str = "source"

    def judge(self, docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
        """Return id, statistics, ``base_failed``, ``kept``, ``distance`` and ``judged_by`` per row.

        ``distance`` is the Mahalanobis distance from the population named in ``judged_by``. The
        texts are read once and never shuffled. Other columns of ``docs`` are ignored.
        """
        stats = self._counted(docs, quoted_col(id_col))
        joined = reference_lookup(stats, self._norms(stats), ["group"], "left")
        distance_sq = squared_distance("point", "norm.estimate", len(_RESOLUTION))
        return joined.select(
            col("id").alias(id_col),
            *COUNT_COLUMNS,
            self._base_failed().alias("base_failed"),
            self._kept(distance_sq).alias("kept"),
            sqrt(distance_sq).alias("distance"),
            get(lit(list(_LEVELS)), col("norm.level")).alias("judged_by"),
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that ``judge`` marks as kept, preserving the input columns.

        The texts are read twice to avoid shuffling them in a join with the per-row results.
        """
        baselines = self._norms(self._counted(docs, lit(0)))
        joined = reference_lookup(
            self._described(docs, struct("*")), baselines, ["group"], "left"
        )
        distance_sq = squared_distance("point", "norm.estimate", len(_RESOLUTION))
        return joined.filter(self._kept(distance_sq)).select("id.*")

    def _base_failed(self) -> Column:
        n_words = col("n_words")
        n_repeats = col("n_repeat_words")
        return (n_words < self.min_words) | (
            100 * n_repeats > self.max_repeat_percent * n_words
        )

    def _kept(self, distance_sq: Column) -> Column:
        cutoff = chi_square_quantile(1 - self.tail, len(_RESOLUTION))
        return ~self._base_failed() & (coalesce(distance_sq, lit(0.0)) <= cutoff)

    def _described(self, docs: DataFrame, id_expr: Column) -> DataFrame:
        """Compute ``id``, counts, the ``point`` feature vector, and language and ``group`` keys."""
        lang, source = (
            quoted_col(name).cast("string") for name in (self.lang_col, self.source_col)
        )
        texts = docs.select(
            id_expr.alias("id"),
            to_json(array(lang, source)).alias("group"),
            to_json(array(lang)).alias("language"),
            xxhash64(quoted_col(self.text_col)).alias("text_hash"),
            quoted_col(self.text_col).alias("text"),
        )
        log_word_length = log((col("word_chars") + 1) / (col("n_words") + 1))
        ratios = [
            col(num) / greatest(denom, lit(1)) for num, denom, _ in _RATIO_FEATURES
        ]
        features = array(log_word_length, *[asin(sqrt(ratio)) for ratio in ratios])
        return with_text_statistics(texts).drop("text").withColumn("point", features)

    def _counted(self, docs: DataFrame, id_expr: Column) -> DataFrame:
        return stash(self._described(docs, id_expr), "text-statistics")

    def _norms(self, stats: DataFrame) -> DataFrame:
        """Fit a ``norm`` per ``group``: level and estimate of its narrowest eligible population."""
        populations = array("group", "language", lit("[]"))
        dedup_key = xxhash64("group", "text_hash").alias("identity")
        valid = stats.filter(~self._base_failed()).select(
            "group", "language", "point", dedup_key
        )
        deduped = stash(valid.distinct(), "points")
        points = deduped.select(
            explode(populations).alias("population"), "point", "identity"
        )
        estimates = RobustCovariance(_RESOLUTION, self.support).fit(
            points, self.min_population
        )
        baselines = (
            stats.select("group", "language")
            .distinct()
            .select("group", posexplode(populations).alias("level", "population"))
            .transform(
                lambda groups: reference_lookup(groups, estimates, ["population"])
            )
            .groupBy("group")
            .agg(F.min(struct("level", "estimate")).alias("norm"))
        )
        return stash(baselines, "norms")

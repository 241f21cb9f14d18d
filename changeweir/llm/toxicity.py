"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Toxic content is often a few words in a long text, so neighbours over the full vocabulary would only
match on topic. Features are therefore limited to the words and stems that a likelihood-ratio test
associates with toxic examples. Each text becomes a TF-IDF vector, using document frequencies from
the whole corpus, and a block-max index finds its exact nearest examples by cosine similarity. A
logistic regression fitted on the examples' leave-one-out votes calibrates the similarity-weighted
votes into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    inline,
    lit,
    log,
    median,
    struct,
    try_divide,
)

from changeweir.llm.batches import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    sizes_to_segment_ids,
    with_arrow_columns,
)
from changeweir.llm.block_max import BlockMaxIndex
from changeweir.llm.characters import (
    SPACE,
    WordSpans,
    code_points,
    folding_table,
    top_bits,
)
from changeweir.llm.columns import quoted_col, sanitised_text_col
from changeweir.llm.integer_map import IntegerMap
from changeweir.llm.labelled import labelled_sample
from changeweir.llm.ordinal import SparseRows, minimise, sigmoid
from changeweir.operators.lookup import reference_lookup
from changeweir.sources.scratch import stash

_CHUNK_SIZE = 1 << 20
_TERM_BITS = 40
_PHRASE_MARKS = 5
_CALIBRATION_PENALTY = 0.1
_TEXT_FEATURES_SCHEMA = (
    "terms array<bigint>, forms array<int>, n_forms bigint, phrases array<bigint>"
)
_TERM_COUNTS_SCHEMA = "terms array<int>, counts array<int>, n_words bigint"


class TermHasher:
    """Tokenises texts into hashed terms: lowercased words and the prefix stems of longer words."""

    def __init__(self, folding_map: np.ndarray, stem_sizes: Sequence[int]):
        self._folding = folding_map
        self._stem_sizes = stem_sizes

    def words(self, texts: pa.Array) -> WordSpans:
        codepoints, offsets = code_points(texts)
        folded = self._folding[codepoints]
        return WordSpans.between(folded, offsets, folded == SPACE)

    def terms(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and term hash of every term occurrence."""
        row_ids, hashes = [words.owners], [words.hashes()]
        for stem_size in self._stem_sizes:
            has_stem = words.ends - words.starts > stem_size
            row_ids.append(words.owners[has_stem])
            hashes.append(words.prefix_hashes(stem_size)[has_stem])
        return np.concatenate(row_ids), top_bits(np.concatenate(hashes), _TERM_BITS)

    def describe(self, texts: pa.Array) -> list:
        """Compute the columns of ``_TEXT_FEATURES_SCHEMA``.

        For each text, these are its distinct terms, the number of distinct words (forms) per term,
        the total number of forms, and a bottom-k MinHash signature of its three-word shingles.
        """
        words = self.words(texts)
        row_ids, shingle_hashes = words.phrases()
        shingles = _build_term_matrix(
            row_ids, top_bits(shingle_hashes, _TERM_BITS), len(texts)
        )
        word_keys = words.owners << _TERM_BITS | top_bits(words.hashes(), _TERM_BITS)
        distinct_words = words.only(np.unique(word_keys, return_index=True)[1])
        term_matrix = _build_term_matrix(*self.terms(distinct_words), len(texts))
        return [
            to_list_array(term_matrix.features, term_matrix.offsets),
            to_list_array(term_matrix.values, term_matrix.offsets),
            np.bincount(distinct_words.owners, minlength=len(texts)),
            pc.list_slice(
                to_list_array(shingles.features, shingles.offsets), 0, _PHRASE_MARKS
            ),
        ]

    def count(self, texts: pa.Array, vocabulary: IntegerMap) -> list:
        """Return each text's ``vocabulary`` term ids, their frequencies and its word count."""
        words = self.words(texts)
        row_ids, hashes = self.terms(words)
        term_ids = vocabulary.get(hashes)
        matrix = _build_term_matrix(
            row_ids[term_ids >= 0], term_ids[term_ids >= 0], len(texts)
        )
        arrays = [
            to_list_array(column, matrix.offsets)
            for column in (matrix.features, matrix.values)
        ]
        return [*arrays, np.bincount(words.owners, minlength=len(texts))]


def _build_term_matrix(
    row_ids: np.ndarray, terms: np.ndarray, num_rows: int
) -> SparseRows:
    keys, counts = np.unique(row_ids << _TERM_BITS | terms, return_counts=True)
    offsets = np.searchsorted(keys, np.arange(num_rows + 1) << _TERM_BITS)
    return SparseRows(offsets, keys & (1 << _TERM_BITS) - 1, counts)


class NeighbourClassifier:
    """A k-nearest-neighbour classifier over indexed ``examples``, with logistic calibration."""

    def __init__(self, examples: pa.Table, idf: np.ndarray, neighbours: int):
        columns = {
            name: examples[name].combine_chunks() for name in examples.column_names
        }
        self._idf, self._neighbours = idf, neighbours
        self._ids = columns["id"]
        self._toxic = columns["label"].to_numpy() > 0
        vectors, density = self.vectors(
            columns["terms"], columns["counts"], columns["n_words"]
        )
        self._index = BlockMaxIndex(vectors, len(idf))
        # Use leave-one-out votes: leaking an example's own label would make scores overconfident.
        votes = self._votes(self._nearest(vectors, leave_own_out=True), density)
        self._curve = _fit_logistic_curve(
            votes, self._toxic, columns["weight"].to_numpy()
        )

    def __call__(
        self, terms: pa.ListArray, counts: pa.ListArray, n_words: pa.Array
    ) -> list:
        """Return each text's toxicity score and its nearest examples as evidence."""
        vectors, density = self.vectors(terms, counts, n_words)
        nearest = self._nearest(vectors)
        columns = [
            self._ids.take(nearest.features),
            nearest.values,
            self._toxic[nearest.features],
        ]
        evidence = pa.StructArray.from_arrays(
            columns, ["example_id", "cosine", "toxic"]
        )
        return [
            sigmoid(self._votes(nearest, density) @ self._curve),
            to_list_array(evidence, nearest.offsets),
        ]

    def vectors(
        self, terms: pa.ListArray, counts: pa.ListArray, n_words: pa.Array
    ) -> tuple[SparseRows, np.ndarray]:
        """Return L2-normalised ``(1 + log tf) * idf`` vectors and term densities from 0 to 1."""
        features, offsets = flatten_lists(terms)
        features = features.to_numpy()
        row_ids = sizes_to_segment_ids(np.diff(offsets))
        frequencies = counts.flatten().to_numpy()
        idf = self._idf[features]
        tfidf = (1 + np.log(frequencies)) * idf
        squared_norms = np.bincount(row_ids, tfidf**2, len(terms))
        # Use raw frequencies so the same rate of toxic terms gives a similar density at any length.
        weighted_counts = np.bincount(row_ids, frequencies * idf**2, len(terms))
        density = weighted_counts / (weighted_counts + n_words.to_numpy() + 1)
        return (
            SparseRows(offsets, features, tfidf / np.sqrt(squared_norms)[row_ids]),
            density,
        )

    def _nearest(self, vectors: SparseRows, leave_own_out: bool = False) -> SparseRows:
        neighbour_counts = np.zeros(len(vectors), np.int64)
        results = [(np.zeros(0, np.int64), np.zeros(0))]
        for row in np.flatnonzero(np.diff(vectors.offsets)):
            span = slice(*vectors.offsets[row : row + 2])
            k = self._neighbours + leave_own_out
            indices, cosines = self._index.nearest(
                vectors.features[span], vectors.values[span], k
            )
            selected = np.flatnonzero(indices != (row if leave_own_out else -1))[
                : self._neighbours
            ]
            results.append((indices[selected], np.minimum(cosines[selected], 1)))
            neighbour_counts[row] = len(selected)
        return SparseRows(
            sizes_to_offsets(neighbour_counts), *map(np.concatenate, zip(*results))
        )

    def _votes(self, nearest: SparseRows, density: np.ndarray) -> np.ndarray:
        """Build the calibration features, scaled by term density, which cosine similarity ignores."""
        toxic = nearest.times(self._toxic)
        non_toxic = nearest.times(~self._toxic)
        return np.stack(
            [np.ones(len(nearest)), toxic * density, non_toxic * density], axis=1
        )


def _fit_logistic_curve(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    def loss(coefs: np.ndarray) -> tuple[float, np.ndarray]:
        logits = votes @ coefs
        log_loss = weights @ (np.logaddexp(0, logits) - labels * logits)
        gradient = votes.T @ (weights * (sigmoid(logits) - labels))
        return (
            log_loss + _CALIBRATION_PENALTY / 2 * coefs @ coefs,
            gradient + _CALIBRATION_PENALTY * coefs,
        )

    # Add one non-toxic pseudo-example with no votes so the score is defined without training data.
    votes = np.vstack([votes, np.eye(1, votes.shape[1])])
    labels, weights = np.append(labels, False), np.append(weights, 1)
    return minimise(loss, np.zeros(votes.shape[1]), tolerance=1e-12)


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary, IDF weights and indexed examples fitted by ``ToxicityScorer.fit``."""

    count: Callable[[pa.Array], list]
    vote: NeighbourClassifier
    example_id_type: str

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Score new batch or streaming documents, with the same output as ``ToxicityScorer.score``."""
        return self.score_counts(
            _term_counts(docs, self.count, id_col, text_col), id_col
        )

    def score_counts(self, term_counts: DataFrame, id_col: str) -> DataFrame:
        """Score documents from precomputed term counts."""
        evidence_fields = (
            f"example_id {self.example_id_type}, cosine double, toxic boolean"
        )
        inputs = [col(name) for name in ("terms", "counts", "n_words")]
        schema = f"score double, evidence array<struct<{evidence_fields}>>"
        scored = with_arrow_columns(term_counts, inputs, self.vote, schema)
        return scored.select(col("id").alias(id_col), "score", "evidence")


def _term_counts(
    docs: DataFrame, count_fn: Callable, id_col: str, text_col: str
) -> DataFrame:
    texts = docs.select(
        quoted_col(id_col).alias("id"), sanitised_text_col(text_col).alias("text")
    )
    return with_arrow_columns(
        texts, [col("text")], count_fn, _TERM_COUNTS_SCHEMA, _CHUNK_SIZE
    ).drop("text")


@dataclass(frozen=True)
class ToxicityScorer:
    """Fits a toxicity model and scores documents with it.

    At most ``max_examples`` labelled documents are used as examples, which bounds the size of the
    index sent to every task. The vocabulary holds up to ``max_terms`` words and stems (of lengths
    ``stem_sizes``) with a toxicity odds ratio of at least ``min_odds_ratio`` and a G statistic of
    at least ``min_evidence``.

    The G-test counts distinct words per example. A stem with several word forms therefore needs few
    examples to be selected, repeating a word has no effect, and long texts are expected to contain
    more terms. A term must occur in at least ``min_witnesses`` toxic examples, so that no single
    example can add one. Duplicate and near-duplicate examples share the weight of one example.
    """

    neighbours: int = 15
    max_examples: int = 20_000
    max_terms: int = 4_000
    stem_sizes: Sequence[int] = (5, 7)
    min_odds_ratio: float = 8.0
    min_evidence: float = 16.0
    min_witnesses: int = 2

    def score(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's id, ``score`` from 0 to 1, and nearest examples as ``evidence``.

        ``labels`` marks a subset of the documents as toxic (1) or non-toxic (0). The score depends
        on the full text and on no other column. Texts are never shuffled.

        A text with no vocabulary terms, including null or empty text, has no evidence and scores
        the toxic rate among such examples. Null labels and ids are ignored in training, an id with
        conflicting labels is toxic, and all scores are low if there are no labels. Ties between
        neighbours are broken by the sort order of their terms. Duplicate rows are preserved, other
        columns are ignored, and empty input gives empty output.
        """
        model, term_counts = self._fit(docs, labels, label_col, id_col, text_col)
        return model.score_counts(term_counts, id_col)

    def fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str = "toxic",
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> ToxicityModel:
        """Fit and return the model ``score`` uses for ``docs``, for reuse on other documents."""
        return self._fit(docs, labels, label_col, id_col, text_col)[0]

    def _fit(
        self,
        docs: DataFrame,
        labels: DataFrame,
        label_col: str,
        id_col: str,
        text_col: str,
    ) -> tuple[ToxicityModel, DataFrame]:
        """Return the fitted model and the materialised term counts of all ``docs``."""
        hasher = TermHasher(folding_table(), self.stem_sizes)
        sample = labelled_sample(
            docs, labels, label_col, self.max_examples, id_col, text_col
        )
        inputs = [col("text")]
        features = with_arrow_columns(
            sample, inputs, hasher.describe, _TEXT_FEATURES_SCHEMA, _CHUNK_SIZE
        )
        features = stash(features.drop("text"), "example-terms")
        weights = broadcast(stash(_example_weights(features), "example-weights"))
        terms = self._vocabulary(features, weights)

        count_fn = partial(
            hasher.count,
            vocabulary=IntegerMap({term: i for i, term in enumerate(terms)}),
        )
        term_counts = stash(
            _term_counts(docs, count_fn, id_col, text_col), "term-counts"
        )

        # Sort by terms so similar examples share index blocks, keeping the block-max bounds tight.
        examples = (
            term_counts.join(weights, "id")
            .groupBy("id", "label", "weight")
            .agg(F.max(struct("terms", "counts", "n_words")).alias("row"))
            .select("row.*", "label", "weight", "id")
            .orderBy("terms", "counts", "n_words", "label", "id")
            .limit(self.max_examples)
        )
        classifier = NeighbourClassifier(
            examples.toArrow(), _idf(term_counts, len(terms)), self.neighbours
        )
        return (
            ToxicityModel(count_fn, classifier, dict(term_counts.dtypes)["id"]),
            term_counts,
        )

    def _vocabulary(self, features: DataFrame, weights: DataFrame) -> list[int]:
        examples = features.join(weights.drop("label"), "id")
        weight = col("weight") / col("rows")
        toxic_weight = weight * (col("label") > 0).cast("int")
        form_totals = [F.sum(w * col("n_forms")) for w in (toxic_weight, weight)]
        base_rate = examples.agg(try_divide(*form_totals)).first()[0]
        if not base_rate or base_rate == 1:
            return []
        toxic, non_toxic = col("toxic"), col("other")

        def g_component(observed: Column, expected_rate: float) -> Column:
            return coalesce(
                observed * log(observed / (toxic + non_toxic) / expected_rate), lit(0.0)
            )

        ranked_terms = (
            examples.select(
                inline(arrays_zip("terms", "forms")), "label", "weight", "rows"
            )
            .groupBy(col("terms").alias("term"))
            .agg(
                F.sum(toxic_weight * col("forms")).alias("toxic"),
                F.sum((weight - toxic_weight) * col("forms")).alias("other"),
                F.round(F.sum(toxic_weight)).alias("witnesses"),
            )
            .filter(col("witnesses") >= self.min_witnesses)
            .withColumn(
                "g",
                F.round(
                    2
                    * (
                        g_component(toxic, base_rate)
                        + g_component(non_toxic, 1 - base_rate)
                    ),
                    6,
                ),
            )
            .filter(
                toxic * (1 - base_rate) >= self.min_odds_ratio * non_toxic * base_rate
            )
            .filter(col("g") >= self.min_evidence)
            .orderBy(desc("g"), "term")
        )
        return [row.term for row in ranked_terms.take(self.max_terms)]


def _example_weights(features: DataFrame) -> DataFrame:
    """Return each example's ``id``, ``label``, ``rows`` and ``weight`` (1 / near-duplicate count)."""
    shingles = features.select("id", explode("phrases").alias("phrase")).distinct()
    shingle_counts = reference_lookup(
        shingles, shingles.groupBy("phrase").count(), ["phrase"]
    )
    duplicate_counts = shingle_counts.groupBy("id").agg(median("count").alias("copies"))
    examples = features.groupBy("id", "label").agg(F.count("*").alias("rows"))
    weight = 1 / coalesce("copies", lit(1))
    return examples.join(duplicate_counts, "id", "left").select(
        "id", "label", "rows", weight.alias("weight")
    )


def _idf(term_counts: DataFrame, vocab_size: int) -> np.ndarray:
    """Compute each term's smoothed inverse document frequency over all documents."""
    # Append the sentinel term ``vocab_size`` to every document; its frequency is the corpus size.
    terms = term_counts.select(explode(array_append("terms", vocab_size)).alias("term"))
    frequencies = np.zeros(vocab_size + 1)
    for term, doc_count in terms.groupBy("term").count().collect():
        frequencies[term] = doc_count
    return 1 + np.log((1 + frequencies[-1]) / (1 + frequencies[:-1]))

"""Queries that run each operator with its production settings on a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text) and crawled ``pages`` (page_id, url, html).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, size, when

from changeweir.frames import create_dataframe
from changeweir.llm.columns import sanitised_text_col
from changeweir.llm.decontamination import Decontaminator
from changeweir.llm.html_extraction import HtmlExtractor
from changeweir.llm.licenses import LicenseScanner
from changeweir.llm.piece_model import tokenizer_path
from changeweir.llm.pieces import with_checked_piece_ids
from changeweir.llm.quality_classifier import QualityClassifier
from changeweir.llm.quality_rules import QualityRules
from changeweir.llm.simhash import near_duplicate_groups
from changeweir.llm.token_counts import with_token_counts
from changeweir.llm.toxicity import ToxicityScorer
from changeweir.llm.url_filters import ALLOW, BLOCK, RULE_SCHEMA, UrlFilter
from changeweir.sources.datasets import read_dataset

PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
TOXICITY_THRESHOLD = 0.3

# Document grades derived from the quality and toxic labels.
POOR, WELL_WRITTEN, WELL_WRITTEN_AND_CIVIL = range(3)

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)
# Hostname keywords that mark a host as a blocked seed: gambling, adult, drug, spam and ad sites.
BLOCKED_HOST_WORDS = (
    "casino",
    "bets",
    "poker",
    "adult",
    "porn",
    "xxx",
    "pills",
    "spam",
    "ads",
)


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    return near_duplicate_groups(read_dataset(spark, data_dir, "documents"))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and flag outliers for its language and source."""
    evaluated = QualityRules().judge(read_dataset(spark, data_dir, "documents"))
    base_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated.select(*base_cols, "base_failed", "kept", "distance", "judged_by")


BASE_QUALITY_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place,
           word || ' ' || lead(word) OVER later || ' ' || lead(word, 2) OVER later AS three
    FROM places WINDOW later AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM repeated, range(3) AS steps(step) GROUP BY doc_id
), lined AS (
    SELECT *, list_filter(
        string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')
    ) AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labelled documents in ``data_dir``."""
    well_written = when(col("toxic") == 0, WELL_WRITTEN_AND_CIVIL).otherwise(
        WELL_WRITTEN
    )
    grade = when(col("quality") == 0, POOR).when(col("quality") == 1, well_written)
    ratings = read_dataset(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return QualityClassifier.fit(read_dataset(spark, data_dir, "documents"), ratings)


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected grade and whether it is more likely well written than not."""
    docs = read_dataset(spark, data_dir, "documents").select("doc_id", "text")
    return (
        fit_quality_classifier(spark, data_dir)
        .with_grades(docs, WELL_WRITTEN)
        .drop("text")
    )


def encode_and_verify(docs: DataFrame) -> DataFrame:
    """Tokenize each document and check that its token ids decode back to the text.

    Returns ``doc_id``, ``token_ids``, ``n_tokens`` and the check's result, ``round_trip``.
    """
    encoded = with_checked_piece_ids(docs, tokenizer_path(PIECE_MODEL))
    n_tokens = size("token_ids").cast("bigint")
    return encoded.select(
        "doc_id", "token_ids", n_tokens.alias("n_tokens"), "round_trip"
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode back to its text."""
    return encode_and_verify(read_dataset(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the context window."""
    docs = read_dataset(spark, data_dir, "documents")
    return with_token_counts(docs, tokenizer_path(PIECE_MODEL)).select(
        "doc_id",
        octet_length(sanitised_text_col("text")).cast("bigint").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
        "n_whole_tokens",
    )


def url_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by the URL rules, falling back to host reputation."""
    pages = read_dataset(spark, data_dir, "pages")
    url_filter = UrlFilter(create_dataframe(spark, URL_RULES, RULE_SCHEMA))
    return url_filter.judge(pages, url_filter.seeds(pages, BLOCKED_HOST_WORDS))


URL_RULE_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'),
           ('allow', 'www.example.com', '/en/'), ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), places AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
FROM places AS p
LEFT JOIN rules AS r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing its host's template boilerplate."""
    return HtmlExtractor().extract(read_dataset(spark, data_dir, "pages"))


def _is_holdout() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    train_labels = read_dataset(spark, data_dir, "labels").filter(~_is_holdout())
    scored = ToxicityScorer().score(
        read_dataset(spark, data_dir, "documents"), train_labels
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_holdout().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the item and its location."""
    benchmark = read_dataset(spark, data_dir, "benchmark")
    return Decontaminator().scan(read_dataset(spark, data_dir, "documents"), benchmark)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and the most restrictive of them."""
    return LicenseScanner().scan(read_dataset(spark, data_dir, "documents"))

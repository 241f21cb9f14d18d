"""Synthetic texts and DataFrames shared by the corpus operator tests."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from changeweir.frames import create_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

_SYLLABLES = "ba do fe gi hu ka lo me ni pu ra so te vi wu xa yo ze lan mor".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two Words",
    "ÀÉ İstanbul ß 日本語 \U0001f9ff no\u00a0break\u2028line \x00 \x1f",
    "<s> </s> <unk> <|endoftext|> ▁mark",
    "x" * 20_000,
]

# Every output or temporary column name used by the operators, or a variant of it.
CONFLICTING_COLUMN_NAMES = (
    "id ID2 row count score kept fingerprint component_id member leader point group language norm "
    "n_words n_tokens token_ids matches terms label weight host path rule verdict classes lower "
    "identifiers found license distance odd.name"
).split()


def prose(seed: object, words: int = 120) -> str:
    """Generate synthetic sentences, deterministic for a given seed."""
    rng = Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    sentences = [
        " ".join(tokens[i : i + 10]).capitalize() + "." for i in range(0, words, 10)
    ]
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).strip()


def documents(spark: SparkSession, texts: list, ids: list | None = None) -> DataFrame:
    """Create a multi-partition DataFrame with one language and source. Default ids start at 0."""
    rows = [
        (doc_id, text, "en", "web")
        for doc_id, text in zip(ids or range(len(texts)), texts, strict=True)
    ]
    return create_dataframe(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[lit("theirs").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len({row[0] for row in rows}) == len(rows)
    return {row[0]: row for row in rows}

"""Tests for the helpers that pass Arrow batches to Python and tokenise them into words."""

from __future__ import annotations

import subprocess
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given
from hypothesis import strategies as st
from pyspark import cloudpickle
from pyspark.sql.functions import col, lit, unhex

from changeweir.llm.batches import split_by_size, with_arrow_columns
from changeweir.llm.characters import SPACE, WordSpans, code_points
from changeweir.llm.columns import sanitised_text_col
from changeweir.llm.text_statistics import text_statistics
from tests.support import to_multiset, get_query_plan


def test_split_by_size_respects_limit_except_for_oversized_items():
    slices = list(split_by_size(np.array([2, 2, 9, 0, 1, 3, 1]), 4))
    assert slices == [slice(0, 2), slice(2, 3), slice(3, 6), slice(6, 7)]


@given(st.lists(st.text("ab 日", max_size=8), min_size=2))
def test_word_hashes_match_only_for_equal_words(texts):
    points, offsets = code_points(pa.array(texts)[1:])
    words = WordSpans.between(points, offsets, points == SPACE)
    expected = [(i, word) for i, text in enumerate(texts[1:]) for word in text.split()]
    assert words.owners.tolist() == [i for i, _ in expected]
    pairs = set(zip(words.hashes().tolist(), [word for _, word in expected]))
    assert len(pairs) == len(dict(pairs)) == len({word for _, word in pairs})


def test_arrow_column_is_evaluated_once_and_stays_aligned_across_chunks(spark):
    df = spark.range(50).selectExpr("id", "repeat('x', id) AS text", "0 AS N")
    lengths_df = with_arrow_columns(
        df, [col("text")], lambda texts: [pc.utf8_length(texts)], "n int", 60
    )
    odd_lengths_df = lengths_df.filter("n % 2 = 1").select("id", "n")
    assert lengths_df.columns == ["id", "text", "n"]
    assert to_multiset(odd_lengths_df) == to_multiset((n, n) for n in range(1, 50, 2))
    assert get_query_plan(odd_lengths_df).count("ArrowEvalPython") == 1


def test_replaces_invalid_utf8_bytes(spark):
    invalid_df = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("a.b"))
    assert invalid_df.select(sanitised_text_col("a.b")).first()[0] == "a\ufffd"


def test_pickled_task_runs_without_library_installed(tmp_path):
    script = "import pickle, sys, pyarrow; pickle.load(sys.stdin.buffer)(pyarrow.array(['a b']))"
    pickled_func = cloudpickle.dumps(text_statistics)
    subprocess.run(
        [sys.executable, "-E", "-c", script],
        input=pickled_func,
        cwd=tmp_path,
        check=True,
    )

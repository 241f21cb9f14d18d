"""Per-document word, symbol and repetition counts used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from changeweir.llm.batches import (
    flatten_lists,
    sizes_to_offsets,
    sizes_to_segment_ids,
    segment_sums,
    with_arrow_columns,
)
from changeweir.llm.columns import sanitised_text_col

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_upper",
    "n_digits",
    "n_punctuation",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

# Patterns for symbols, uppercase letters, digits and punctuation, in that order.
_CHARACTER_CLASSES = (r"[#*$%&|<>]", r"\p{Lu}", r"\p{N}", r"[\p{P}\p{S}]")
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_WINDOW_SIZE = 3


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``COUNT_COLUMNS``, computed over each full text without a shuffle.

    Words are split on ASCII whitespace, and ``word_chars`` is their total length in code points.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a word trigram that occurs more than once in the text.

    All counts are zero for null or empty text. Every row is kept, including duplicates, and
    existing columns with these names are replaced.
    """
    schema = ", ".join(f"{name} bigint" for name in COUNT_COLUMNS)
    return with_arrow_columns(
        docs, [sanitised_text_col(text_col)], text_statistics, schema
    )


def text_statistics(texts: pa.Array) -> list:
    """Return one array of per-text counts for each of the ``COUNT_COLUMNS``."""
    words, word_offsets = _parts(
        pc.ascii_split_whitespace(texts), lambda p: pc.not_equal(p, "")
    )
    lines, line_offsets = _parts(
        pc.split_pattern(texts, "\n"),
        lambda p: pc.match_substring_regex(p, _WORD_CHARACTER),
    )
    line_keys = np.unique(
        sizes_to_segment_ids(np.diff(line_offsets)) << 32 | _dictionary_encode(lines)
    )
    return [
        np.diff(word_offsets),
        segment_sums(pc.utf8_length(words).to_numpy(), word_offsets),
        *[pc.count_substring_regex(texts, pattern) for pattern in _CHARACTER_CLASSES],
        np.diff(line_offsets),
        np.diff(line_offsets) - np.bincount(line_keys >> 32, minlength=len(texts)),
        segment_sums(
            _in_repeated_window(_dictionary_encode(words), word_offsets), word_offsets
        ),
    ]


def _parts(lists: pa.ListArray, predicate) -> tuple[pa.Array, np.ndarray]:
    parts, offsets = flatten_lists(lists)
    mask = predicate(parts)
    return (
        parts.filter(mask),
        sizes_to_offsets(mask.to_numpy(zero_copy_only=False))[offsets],
    )


def _dictionary_encode(values) -> np.ndarray:
    """Encode values as integer ids below 2**31, with one id per distinct value."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _in_repeated_window(word_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that repeats within its text.

    N-grams are extended one word at a time, pruning prefixes that do not repeat.
    """
    text_ids = sizes_to_segment_ids(np.diff(offsets))
    starts = np.flatnonzero(
        np.arange(len(word_ids)) + _WINDOW_SIZE <= offsets[1:][text_ids]
    )
    ngram_ids = text_ids[starts]
    for position in range(_WINDOW_SIZE):
        ngram_ids = _dictionary_encode(ngram_ids << 32 | word_ids[starts + position])
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    covered = np.zeros(len(word_ids), bool)
    for position in range(_WINDOW_SIZE):
        covered[starts + position] = True
    return covered

"""Test the CGK embedding, its recall and match verification against reference implementations."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from changeweir.frames import create_dataframe
from changeweir.llm.cgk import (
    SampledWalk,
    WindowIndex,
    closest_substring,
    apply_random_edits,
)
from changeweir.llm.characters import code_points
from changeweir.llm.decontamination import Decontaminator
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

BENCHMARK_SCHEMA = "item_id bigint, text string"


def reference_edit_distance(pattern: str, text: str, whole: bool = False) -> int:
    """Compute the edit distance to the closest substring of ``text`` by dynamic programming.

    If ``whole`` is true, compute the distance to the entire text instead.
    """
    row = [n * whole for n in range(len(text) + 1)]
    for n, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [n]
        for diagonal, upper, text_char in zip(prev_row, prev_row[1:], text):
            row.append(
                min(diagonal + (text_char != pattern_char), upper + 1, row[-1] + 1)
            )
    return row[-1] if whole else min(row)


@given(st.text("abc", min_size=1, max_size=12), st.text("abc", max_size=25))
def test_closest_substring_returns_exact_distance_and_span(pattern, text):
    distance, start, end = closest_substring(pattern, text)
    assert distance == reference_edit_distance(pattern, text)
    assert distance == reference_edit_distance(pattern, text[start:end], whole=True)


def test_keys_match_iff_sampled_embedding_bits_match():
    rng = np.random.default_rng(0)
    walk = SampledWalk(6, rng)
    strings = rng.integers(3, size=(600, 6))

    def compute_sampled_bits(string: np.ndarray) -> tuple:
        position, bits = 0, []
        for step, mask in enumerate(walk.sampled):
            bits.append(
                walk.codes[string[position]] & mask if position < len(string) else 0
            )
            position += position < len(string) and walk.coins[step, string[position]]
        return tuple(bits)

    pairs = set(zip(walk.keys(strings.T).tolist(), map(compute_sampled_bits, strings)))
    assert 20 < len(pairs) == len(dict(pairs)) == len({bits for _, bits in pairs})


@pytest.mark.parametrize("share, words", [(0.1, 4), (0.1, 14), (0.15, 40)])
def test_recall_meets_target_at_max_edit_distance(share, words):
    rng = Random(5)
    items = [prose(f"item {n}", words) + "." * 5 for n in range(300)]
    edited_items = [
        apply_random_edits(item, int(share * len(item)), rng) for item in items
    ]
    texts = [
        prose(n, n % 9) + edited_item + prose(-n, 5)
        for n, edited_item in enumerate(edited_items)
    ]
    matches = WindowIndex(items, share, 0.95).search(*code_points(pa.array(texts)))
    assert sum(match.text == match.item for match in matches) >= 0.95 * len(items)
    for match in matches[::10]:
        item = items[match.item]
        assert (
            reference_edit_distance(item, texts[match.text])
            <= match.distance
            <= share * len(item)
        )


def test_detects_items_in_any_position_or_format_and_ignores_near_misses(spark):
    item = prose("item", 40)
    short_item = "what is the capital of peru"
    cjk_item = "日本語の長い問題文がここに隙間なく書かれています"
    benchmark = [
        (1, item),
        (1, item),
        (2, item),
        (3, short_item),
        (4, cjk_item),
        (5, None),
        (6, "the"),
    ]
    item_ids_by_text = {
        item: [1, 2],
        f"{prose('long', 100_000)} {item}": [1, 2],
        "¡¡ " + item.upper().replace(" ", " ,\n") + f" {short_item}?": [1, 2, 3],
        f"{prose(1)} {apply_random_edits(item, 6, Random(0))} {item} {item}": [1, 2],
        f"前置き{cjk_item}あとがき": [4],
    }
    clean_texts = [
        *EDGE_CASE_TEXTS,
        prose(2),
        item[:150],
        item[150:],
        apply_random_edits(item, 90, Random(0)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*item_ids_by_text, *clean_texts]).coalesce(1)
    )
    benchmark = create_dataframe(spark, benchmark, BENCHMARK_SCHEMA)
    decontaminator = Decontaminator(block_chars=300)

    rows = collect_by_id(decontaminator.scan(docs, benchmark))
    matched_ids = [[match.item_id for match in rows[n].matches] for n in sorted(rows)]
    assert matched_ids == [*item_ids_by_text.values(), *[[] for _ in clean_texts]]
    assert all(row.contaminated == bool(row.matches) for row in rows.values())
    for n, text in list(enumerate(item_ids_by_text))[1::2]:
        assert rows[n].matches[0][1:] == (
            text.index(item),
            text.index(item) + len(item) - 1,
            0,
        )
    assert to_multiset(decontaminator.keep(docs, benchmark)) == to_multiset(
        r for r in docs.collect() if r.text in clean_texts
    )


def test_handles_empty_inputs_and_duplicate_rows(spark):
    item = prose("item", 30)
    docs = documents(spark, [item, item], [None, None])
    benchmark = create_dataframe(spark, [(None, item)], BENCHMARK_SCHEMA)
    assert to_multiset(
        Decontaminator().scan(docs, benchmark).drop("matches")
    ) == to_multiset(2 * [(None, True)])
    assert to_multiset(Decontaminator().scan(docs, benchmark.limit(0))) == to_multiset(
        2 * [(None, False, [])]
    )
    assert Decontaminator().scan(docs.limit(0), benchmark).collect() == []

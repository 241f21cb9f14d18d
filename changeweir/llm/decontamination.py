"""Detect benchmark items in documents, including reformatted or slightly edited copies.

The benchmark is indexed in blocks of bounded size, and each block is sent to the tasks that read
the corpus. The search needs no shuffle, so duplicates and frequently quoted items cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    md5,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from changeweir.frames import union_all
from changeweir.llm.batches import with_arrow_columns
from changeweir.llm.cgk import WindowIndex, walk_length
from changeweir.llm.characters import SPACE, code_points, folding_table
from changeweir.llm.columns import quoted_col, sanitised_text_col
from changeweir.operators.lookup import reference_lookup
from changeweir.sources.scratch import stash

_CHUNK_SIZE = 2 << 20


class TextNormaliser:
    """Lowercase texts and collapse each run of non-alphanumeric characters to a single space."""

    def __init__(self, table: np.ndarray):
        self._table = table

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the normalised code points, text offsets and each code point's original position."""
        codepoints, offsets = code_points(texts)
        normalised = self._table[codepoints]
        after_space = np.append(True, normalised == SPACE)
        after_space[offsets] = True
        keep_idx = np.flatnonzero((normalised != SPACE) | ~after_space[:-1])
        normalised_offsets = np.searchsorted(keep_idx, offsets)
        return (
            normalised[keep_idx],
            normalised_offsets,
            keep_idx - np.repeat(offsets[:-1], np.diff(normalised_offsets)),
        )

    def items(self, texts: pa.Array) -> list:
        """Return the normalised texts and the walk length for each."""
        codepoints, offsets, _ = self(texts)
        joined = codepoints.tobytes().decode("utf-32-le")
        items = [joined[start:end].rstrip() for start, end in zip(offsets, offsets[1:])]
        return [items, [walk_length(len(item)) for item in items]]


class _BlockSearch:
    """Search texts for one block of benchmark items and append the results to prior matches."""

    def __init__(
        self, normaliser: TextNormaliser, index: WindowIndex, item_ids: list[list]
    ):
        self._fold = normaliser
        self._index = index
        self._item_ids = item_ids

    def __call__(self, texts: pa.Array, prior_matches: pa.ListArray) -> list:
        codepoints, offsets, original_positions = self._fold(texts)
        matches = prior_matches.to_pylist()
        for match in self._index.search(codepoints, offsets):
            span = {
                "start": original_positions[match.start],
                "end": original_positions[match.end - 1] + 1,
            }
            for item_id in self._item_ids[match.item]:
                matches[match.text].append(
                    {"item_id": item_id, **span, "distance": match.distance}
                )
        return [matches]


@dataclass(frozen=True)
class Decontaminator:
    """Detect and remove documents that contain benchmark items.

    Documents and items are lowercased, with punctuation and whitespace collapsed to single spaces.
    An item matches if any window of the full text is within an edit distance of ``max_edit_share``
    times the item's length. Exact copies are always found, and copies with the maximum number of
    edits are found with at least ``target_recall``. Items that are null or shorter than
    ``min_chars`` are not evidence of contamination and are ignored. Different items with the same
    text are each reported, while duplicate items are reported once.

    The corpus is scanned once per ``block_chars`` characters of items, and once more for each
    walk-length group of very short items.
    """

    max_edit_share: float = 0.1
    target_recall: float = 0.99
    min_chars: int = 20
    block_chars: int = 500_000
    item_id_col: str = "item_id"
    item_text_col: str = "text"

    def scan(
        self,
        docs: DataFrame,
        benchmark: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> DataFrame:
        """Return each row's id, a ``contaminated`` flag and its ``matches`` sorted by item id.

        A match holds the ``item_id``, the edit ``distance``, and the ``start`` and ``end`` of the
        closest window as code point offsets into the original text. The earliest window wins ties.
        Null or empty texts are clean, as are all texts if the benchmark is empty. Duplicate rows
        are preserved, other columns are ignored, and an empty input gives an empty result.
        """
        df = docs.select(
            quoted_col(id_col).alias("id"), sanitised_text_col(text_col).alias("text")
        )
        return self._searched(df, benchmark).select(
            col("id").alias(id_col),
            (size("matches") > 0).alias("contaminated"),
            sort_array("matches").alias("matches"),
        )

    def keep(
        self, docs: DataFrame, benchmark: DataFrame, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that ``scan`` does not flag as contaminated, with all columns unchanged."""
        df = docs.select(
            struct("*").alias("row"), sanitised_text_col(text_col).alias("text")
        )
        clean_df = self._searched(df, benchmark).filter(size("matches") == 0)
        return clean_df.select("row.*")

    def _searched(self, df: DataFrame, benchmark: DataFrame) -> DataFrame:
        id_type = benchmark.select(quoted_col(self.item_id_col)).dtypes[0][1]
        matches_type = (
            f"array<struct<item_id {id_type}, start bigint, end bigint, distance int>>"
        )
        empty_matches = array().cast(matches_type)
        digest = md5("text").alias("digest")

        def with_matches(
            df: DataFrame, search: _BlockSearch, prior_matches: Column
        ) -> DataFrame:
            inputs = [col("text"), prior_matches]
            return with_arrow_columns(
                df, inputs, search, f"matches {matches_type}", _CHUNK_SIZE
            )

        # Materialise just the matches for every block but the last, so a task holds only one index.
        block_searches = self._blocks(benchmark)
        prior_hit_dfs = []
        if (search := next(block_searches, None)) is None:
            return df.withColumn("matches", empty_matches)
        for next_search in block_searches:
            hits_df = with_matches(df, search, empty_matches).select(
                digest, explode("matches").alias("hit")
            )
            prior_hit_dfs.append(stash(hits_df.distinct(), "matches"))
            search = next_search
        if not prior_hit_dfs:
            return with_matches(df, search, empty_matches)
        hits_by_digest = (
            union_all(prior_hit_dfs)
            .groupBy("digest")
            .agg(collect_list("hit").alias("hits"))
        )
        joined_df = reference_lookup(
            df.select("*", digest), hits_by_digest, ["digest"], "left"
        )
        return with_matches(joined_df, search, coalesce("hits", empty_matches))

    def _blocks(self, benchmark: DataFrame) -> Iterator[_BlockSearch]:
        normaliser = TextNormaliser(folding_table())
        raw_items_df = benchmark.select(
            quoted_col(self.item_id_col).alias("id"),
            sanitised_text_col(self.item_text_col).alias("item"),
        )
        items_df = stash(
            with_arrow_columns(
                raw_items_df, [col("item")], normaliser.items, "item string, walk int"
            )
            .filter(length("item") >= max(self.min_chars, 1))
            .distinct(),
            "benchmark-items",
        )
        char_counts_df = items_df.groupBy("walk").agg(F.sum(length("item")))
        for walk_len, total_chars in sorted(char_counts_df.collect()):
            num_blocks = -(-total_chars // self.block_chars)
            for block_id in range(num_blocks):
                in_block = pmod(xxhash64("item"), lit(num_blocks)) == block_id
                block_filter = (col("walk") == walk_len) & in_block
                ids_by_text: dict[str, list] = {}
                for row in sorted(
                    items_df.filter(block_filter).collect(), key=lambda row: row.item
                ):
                    ids_by_text.setdefault(row.item, []).append(row.id)
                if ids_by_text:
                    index = WindowIndex(
                        list(ids_by_text), self.max_edit_share, self.target_recall
                    )
                    yield _BlockSearch(normaliser, index, list(ids_by_text.values()))

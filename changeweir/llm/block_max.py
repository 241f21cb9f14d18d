"""Exact top-k dot product search over sparse vectors, using a block-max inverted index.

Rows are split into blocks, and the index stores each term's maximum weight per block (Ding and
Suel, 2011). This gives an upper bound on the score of any row in a block. Blocks are scored in
descending order of upper bound, until no remaining block can reach the top ``k``.
"""

from __future__ import annotations

import numpy as np

from changeweir.llm.batches import sizes_to_offsets, sizes_to_segment_ids, concat_ranges
from changeweir.llm.ordinal import SparseRows


class BlockMaxIndex:
    """Block-max index over ``rows``. Values must be positive and feature ids below ``width``."""

    def __init__(self, rows: SparseRows, width: int, block_size: int = 64):
        self._block_size = block_size
        num_blocks = -(-len(rows) // block_size)
        row_ids = sizes_to_segment_ids(np.diff(rows.offsets))
        term_block_ids = (
            rows.features.astype(np.int64) * num_blocks + row_ids // block_size
        )
        order = np.argsort(term_block_ids, kind="stable")
        self._places = row_ids[order] % block_size
        self._weights = rows.values[order]
        posting_counts = np.bincount(term_block_ids, minlength=width * num_blocks)
        self._sizes = posting_counts.astype(np.int32).reshape(width, num_blocks)
        self._starts = (
            sizes_to_offsets(posting_counts)[:-1]
            .astype(np.int32)
            .reshape(width, num_blocks)
        )
        self._maxima = np.zeros((width, num_blocks))
        np.maximum.at(self._maxima.reshape(-1), term_block_ids, rows.values)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Return ids and scores of the top ``k`` rows sharing a query term. Lower ids win ties."""
        upper_bounds = weights @ self._maxima[terms] * (1 + 1e-9)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        row_ids = np.zeros(0, np.int64)
        scores = np.zeros(0)
        batch_size = 2
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            batch_row_ids, batch_scores = self._scores(terms, weights, batch)
            row_ids = np.append(row_ids, batch_row_ids)
            scores = np.append(scores, batch_scores)
            top_k = np.lexsort((row_ids, -scores))[:k]
            row_ids, scores = row_ids[top_k], scores[top_k]
            if len(row_ids) == k:
                pending = pending[upper_bounds[pending] >= scores[-1]]
        return row_ids, scores

    def _scores(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> tuple:
        term_block_idx = np.ix_(terms, blocks)
        posting_counts = self._sizes[term_block_idx].ravel()
        postings = concat_ranges(self._starts[term_block_idx].ravel(), posting_counts)
        term_idx, block_idx = np.divmod(
            sizes_to_segment_ids(posting_counts), len(blocks)
        )
        score_idx = block_idx * self._block_size + self._places[postings]
        scores = np.bincount(score_idx, weights[term_idx] * self._weights[postings])
        block_idx, row_in_block = np.divmod(np.flatnonzero(scores), self._block_size)
        return blocks[block_idx] * self._block_size + row_in_block, scores[scores > 0]

"""Find text windows within a small edit distance of an item, using CGK embedding and LSH.

The CGK embedding (Chakraborty, Goldenberg and Koucky, 2016) is a random walk over a string. Each
step outputs the current character, and a random bit for that step and character decides whether
the pointer advances. Two strings misaligned by an edit quickly realign, so a small edit distance
becomes a small Hamming distance, and a sample of the output bits serves as an LSH key.

A single walk over a whole window would turn k edits into about k^2 differences. As in EmbedJoin+
(Zhang and Zhang, 2017), the walk therefore restarts every few characters, which also lets
overlapping windows share walks. An item-sized window is a candidate if any of its walks has the
same key as the item's walk at the same position. Independent repetitions are added until edited
copies of the items are found at the target recall. Each candidate is verified by its exact edit
distance, so there are no false positives, and exact copies are never missed.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from changeweir.llm.batches import (
    sizes_to_offsets,
    sizes_to_segment_ids,
    concat_ranges,
    segment_sums,
    split_by_size,
)
from changeweir.llm.characters import code_points

# A walk covers up to this many characters, and at most a quarter of the shortest item.
MAX_WALK_LENGTH = 16
_WALKS_PER_ITEM = 4

_MAX_REPETITIONS = 64
_RECALL_TRIALS = 1000
_SAMPLED_BITS_PER_STEP = 2
_WALKS_PER_BATCH = 1 << 14
_CELLS_PER_BATCH = 1 << 19
_HASH_MULTIPLIER = 0x2545F4914F6CDD1D


def walk_length(item_length: int) -> int:
    """Return the number of characters per walk for an item of this length, as a power of two."""
    return min(
        MAX_WALK_LENGTH, 1 << max((item_length // _WALKS_PER_ITEM).bit_length() - 1, 0)
    )


class SampledWalk:
    """One LSH repetition: a random CGK embedding of ``length`` symbols, with bit sampling.

    ``coins[step, symbol]`` decides whether the pointer advances. Each symbol is output as
    ``codes[symbol]``, and the bit mask ``sampled[step]`` selects the bits that go into the key.
    """

    def __init__(self, length: int, rng: np.random.Generator):
        num_steps = 3 * length
        self.coins = rng.integers(2, size=(num_steps, 256), dtype=bool)
        self.codes = rng.permutation(256)
        self.sampled = np.packbits(
            rng.random((num_steps, 8)) < _SAMPLED_BITS_PER_STEP / 8
        )
        # A key is a sum of random numbers, one per step and value of its sampled bits. The step
        # count accumulates in bits 8 to 15, so one lookup covers all the steps spent on a symbol.
        summands = rng.integers(1 << 40, size=(num_steps, 256)) << 16
        summands[:, 0] = 0
        self._moves = np.zeros((num_steps + 1, 256), np.int64)
        for step in reversed(range(num_steps)):
            increments = summands[step, self.codes & self.sampled[step]] + 256
            self._moves[step] = increments + np.where(
                self.coins[step], 0, self._moves[step + 1]
            )

    def keys(self, symbols: np.ndarray) -> np.ndarray:
        """Return the LSH key of each column of ``symbols``."""
        transitions = self._moves.ravel()
        states = np.zeros(symbols.shape[1], np.int64)
        for current_symbols in symbols:
            states += transitions[states & 0xFF00 | current_symbols]
        return states >> 16


class _WalkKeyIndex:
    """Map LSH keys to item walk positions. A bitmap prefilter rejects most non-matching keys."""

    def __init__(self, keys: np.ndarray, positions: np.ndarray):
        order = np.argsort(keys)
        self._keys = keys[order]
        self._places = positions[order].astype(np.int32)
        self._taken = np.zeros(1 << (8 * len(keys)).bit_length(), bool)
        self._taken[keys & len(self._taken) - 1] = True

    def collisions(self, keys: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the query key index and item position of each collision, in bounded batches."""
        query_idx = np.flatnonzero(self._taken[keys & len(self._taken) - 1])
        starts = np.searchsorted(self._keys[:-1], keys[query_idx])
        is_match = self._keys[starts] == keys[query_idx]
        query_idx = query_idx[is_match]
        starts = starts[is_match]
        sizes = np.searchsorted(self._keys, keys[query_idx], "right") - starts
        for batch in split_by_size(sizes, _CELLS_PER_BATCH):
            yield np.repeat(query_idx[batch], sizes[batch]), self._places[
                concat_ranges(starts[batch], sizes[batch])
            ]


@dataclass(frozen=True)
class Match:
    """A span ``start:end`` of a text, at edit distance ``distance`` from an item."""

    text: int
    item: int
    start: int
    end: int
    distance: int


class WindowIndex:
    """Fuzzy search index for non-empty ``items``, allowing edits in up to ``max_edit_share`` of each.

    ``recall`` is measured on the shortest 10% of items, which are the hardest to find, using copies
    with the maximum allowed number of edits at random positions. Raises ``ValueError`` if
    ``target_recall`` cannot be reached.
    """

    def __init__(
        self, items: Sequence[str], max_edit_share: float, target_recall: float
    ):
        self._items = list(items)
        codepoints, self._offsets = code_points(pa.array(self._items, pa.string()))
        self._lengths = np.diff(self._offsets)
        self._budgets = np.floor(max_edit_share * self._lengths + 1e-9).astype(np.int64)
        self._walk_length = walk_length(int(self._lengths.min()))
        self._stride = max(self._walk_length // 2, 1)

        self._gram = int(
            np.clip(0.5 / max(max_edit_share, 0.01), 1, min(self._walk_length, 8))
        )
        positions = self._places_in_items(self._gram)
        self._gram_bits = (32 * len(positions)).bit_length()
        self._item_grams = np.zeros(1 << self._gram_bits, bool)
        symbols = _to_symbols(codepoints)
        self._item_grams[
            self._gram_slots(symbols, positions, self._item_at(positions))
        ] = True

        self.repetitions: list[tuple[SampledWalk, _WalkKeyIndex]] = []
        self.recall = self._repeat_until(target_recall, symbols)

    def _places_in_items(self, width: int) -> np.ndarray:
        return concat_ranges(self._offsets[:-1], self._lengths - width + 1)

    def _item_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._offsets, positions, "right") - 1

    def _repeat_until(self, target_recall: float, symbols: np.ndarray) -> float:
        shortest_ids = np.argsort(self._lengths, kind="stable")[
            : math.ceil(len(self._items) / 10)
        ]
        trial_item_ids = np.resize(shortest_ids, _RECALL_TRIALS)
        edit_rng = random.Random(0)
        trial_texts = [
            apply_random_edits(self._items[i], self._budgets[i], edit_rng)
            for i in trial_item_ids
        ]
        trial_codepoints, trial_offsets = code_points(
            pa.array(trial_texts, pa.string())
        )
        # Require a margin of two standard errors so that sampling noise doesn't stop the loop early.
        std_error = math.sqrt(target_recall * (1 - target_recall) / _RECALL_TRIALS)
        positions = self._places_in_items(self._walk_length)
        rng = np.random.default_rng(0)
        item_walks = sliding_window_view(symbols, self._walk_length)[positions].T
        found = np.zeros(_RECALL_TRIALS, bool)
        while len(self.repetitions) < _MAX_REPETITIONS:
            walk = SampledWalk(self._walk_length, rng)
            self.repetitions.append(
                (walk, _WalkKeyIndex(walk.keys(item_walks), positions))
            )
            last_repetition = self.repetitions[-1:]
            for text_ids, item_ids, _ in self._candidates(
                _to_symbols(trial_codepoints), trial_offsets, last_repetition
            ):
                found[text_ids[item_ids == trial_item_ids[text_ids]]] = True
            if found.mean() >= min(target_recall + 2 * std_error, 1):
                return float(found.mean())
        raise ValueError(
            f"Recall stays at {found.mean():.3f}; allow fewer edits or ask for less"
        )

    def _candidates(
        self, symbols: np.ndarray, offsets: np.ndarray, repetitions: list
    ) -> Iterator:
        """Yield batches of text ids, item ids and starts of item-sized windows with a key collision."""
        walks = sliding_window_view(symbols, self._walk_length)[
            : offsets[-1] : self._stride
        ]
        for batch_start in range(0, len(walks), _WALKS_PER_BATCH):
            batch = np.ascontiguousarray(
                walks[batch_start : batch_start + _WALKS_PER_BATCH].T, np.int64
            )
            for walk, key_index in repetitions:
                for walk_idx, positions in key_index.collisions(walk.keys(batch)):
                    starts = (batch_start + walk_idx) * self._stride
                    item_ids = self._item_at(positions)
                    text_ids = np.searchsorted(offsets, starts, "right") - 1
                    yield text_ids, item_ids, starts - (
                        positions - self._offsets[item_ids]
                    )

    def _gram_slots(
        self, symbols: np.ndarray, positions: np.ndarray, item_ids: np.ndarray
    ) -> np.ndarray:
        int64_view = np.ndarray(len(symbols) - 7, "<i8", symbols, strides=1)
        qgrams = int64_view[positions] << 64 - 8 * self._gram
        return (
            (qgrams ^ qgrams >> 29) + item_ids
        ) * _HASH_MULTIPLIER >> 64 - self._gram_bits

    def _plausible(
        self, symbols: np.ndarray, offsets: np.ndarray, windows: np.ndarray
    ) -> Iterator:
        """Yield ``(text, item, start, end)`` for the windows that pass the q-gram count filter.

        Windows are first padded to allow for edits. An edit changes at most q of an item's
        q-grams, so the filter has no false negatives.
        """
        text_ids, item_ids, starts = np.unique(windows, axis=1)
        lengths = self._lengths[item_ids]
        max_edits = self._budgets[item_ids]
        padded_starts = np.maximum(starts - max_edits, offsets[text_ids])
        padded_ends = np.minimum(starts + lengths + max_edits, offsets[text_ids + 1])
        qgram_counts = np.maximum(padded_ends - padded_starts - self._gram + 1, 0)
        min_shared = lengths - self._gram + 1 - max_edits * self._gram
        for batch in split_by_size(qgram_counts, _CELLS_PER_BATCH):
            qgram_item_ids = item_ids[batch][sizes_to_segment_ids(qgram_counts[batch])]
            slots = self._gram_slots(
                symbols,
                concat_ranges(padded_starts[batch], qgram_counts[batch]),
                qgram_item_ids,
            )
            is_shared = self._item_grams[slots]
            passes = (
                segment_sums(is_shared, sizes_to_offsets(qgram_counts[batch]))
                >= min_shared[batch]
            )
            yield from zip(
                *[
                    arr[batch][passes].tolist()
                    for arr in (text_ids, item_ids, padded_starts, padded_ends)
                ]
            )

    def search(self, codepoints: np.ndarray, offsets: np.ndarray) -> list[Match]:
        """Return the closest window for each matching text and item. The earliest window wins ties."""
        symbols = _to_symbols(codepoints)
        windows = set()
        pending = np.zeros((3, 0), np.int64)
        for batch in self._candidates(symbols, offsets, self.repetitions):
            pending = np.hstack([pending, batch])
            if pending.shape[1] > _WALKS_PER_BATCH:
                windows.update(self._plausible(symbols, offsets, pending))
                pending = pending[:, :0]
        windows.update(self._plausible(symbols, offsets, pending))

        best_matches: dict[tuple[int, int], Match] = {}
        for text_id, item_id, low, high in _merge_overlapping_windows(sorted(windows)):
            current_best = best_matches.get((text_id, item_id))
            max_distance = (
                current_best.distance - 1 if current_best else self._budgets[item_id]
            )
            if max_distance >= 0:
                window = codepoints[low:high].tobytes().decode("utf-32-le")
                distance, start, end = closest_substring(self._items[item_id], window)
                if distance <= max_distance:
                    best_matches[text_id, item_id] = Match(
                        text_id, item_id, low + start, low + end, distance
                    )
        return list(best_matches.values())


def _to_symbols(codepoints: np.ndarray) -> np.ndarray:
    """Reduce each code point to one byte, and zero-pad the end so the last walk stays in bounds."""
    symbols = (codepoints ^ codepoints >> 8).astype(np.uint8)
    return np.append(symbols, np.zeros(MAX_WALK_LENGTH, np.uint8))


def _merge_overlapping_windows(windows: list[tuple]) -> list[list[int]]:
    """Merge sorted ``(text, item, start, end)`` windows that overlap for the same text and item."""
    merged: list[list[int]] = []
    for text_id, item_id, start, end in windows:
        if merged and merged[-1][:2] == [text_id, item_id] and start <= merged[-1][3]:
            merged[-1][3] = max(merged[-1][3], end)
        else:
            merged.append([text_id, item_id, start, end])
    return merged


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    """Apply random insertions, deletions and substitutions to ``text``, using its own characters."""
    characters = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(characters))
        num_removed, num_added = rng.choice([(0, 1), (1, 0), (1, 1)])
        characters[position : position + num_removed] = rng.choice(text) * num_added
    return "".join(characters)


def closest_substring(pattern: str, text: str) -> tuple[int, int, int]:
    """Return the edit distance, start and end of the substring of ``text`` closest to ``pattern``."""
    if (start := text.find(pattern)) >= 0:
        return 0, start, start + len(pattern)
    distance, end = _find_best_match_end(pattern, text)
    return distance, end - _find_best_match_end(pattern[::-1], text[:end][::-1])[1], end


def _find_best_match_end(pattern: str, text: str) -> tuple[int, int]:
    """Return the minimum edit distance and the first end offset that reaches it.

    Uses Myers' bit-parallel algorithm (1999).
    """
    char_masks: dict[str, int] = {}
    for position, character in enumerate(pattern):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row = len(pattern) - 1
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, character in enumerate(text, 1):
        match_or_neg = char_masks.get(character, 0) | vert_neg
        diag_zero = (
            (match_or_neg & vert_pos) + vert_pos ^ vert_pos | match_or_neg
        ) & full_mask
        horiz_pos = vert_neg | full_mask ^ (diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += (horiz_pos >> last_row) - (horiz_neg >> last_row)
        vert_neg = horiz_pos << 1 & diag_zero
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
        if distance < best[0]:
            best = distance, end
    return best

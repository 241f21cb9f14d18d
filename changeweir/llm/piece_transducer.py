"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

A model compiles to the cascade N ∘ L ∘ G over the tropical semiring, where weights add along a
path and the path with the lowest total is chosen:

- N, the normaliser, is deterministic and unweighted.
- L maps a piece's characters to its id, with byte fallback for out-of-vocabulary characters.
  In a unigram model an arc's weight is its piece's negative log probability.
- G weights each piece given the previous one. BPE has no probabilities, but a sequence of pieces is
  a valid encoding if and only if every adjacent pair re-encodes to itself (Berglund and van
  der Merwe, 2023). G gives such pairs weight zero and all others infinity, which leaves only the
  path that BPE merging would produce. A unigram model needs no G.

The cascade is composed with the input texts lazily, in batches.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeweir.llm.batches import (
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    split_by_size,
)
from changeweir.llm.characters import to_binary_array, code_points, utf8_bytes
from changeweir.llm.integer_map import IntegerMap
from changeweir.llm.piece_model import (
    BPE,
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    WORD_BOUNDARY_MARKER,
    Lexicon,
    PieceModel,
    PreTokenizer,
)

# Unigram penalty for an unknown character, added to the weight of the rarest piece.
_UNKNOWN_PENALTY = 10.0
# Unigram bonus for a user-defined piece, per byte after the first.
_USER_DEFINED_BONUS = 0.1
# Number of characters whose lattice is held in memory at once.
_LATTICE_SIZE = 1 << 16
_CACHE_BITS = 21


class MergeGrammar:
    """The acceptor G of a BPE model. Its state is the previous piece, or ``start`` initially.

    The number of arcs is quadratic in the vocabulary size, so they are computed lazily from each
    piece's merge history and stored in a fixed-size cache.
    """

    def __init__(self, model: PieceModel):
        vocab = model.ids_of(NORMAL)
        if any(character not in vocab for piece in vocab for character in piece):
            raise ValueError(
                "The model has a piece with a character that is no piece itself"
            )
        self.start = len(model.pieces)
        self._ranks = np.append(-np.array(model.scores), np.inf)
        self._merges = IntegerMap(
            {
                self._pair(vocab[piece[:split]], vocab[piece[split:]]): merged_id
                for piece, merged_id in vocab.items()
                for split in range(1, len(piece))
                if piece[:split] in vocab and piece[split:] in vocab
            }
        )
        ranks = {piece: -model.scores[n] for piece, n in vocab.items()}
        histories = [
            _merge_history(p, ranks) if p in ranks else [] for p in model.pieces
        ]
        self.reachable = {p: n for p, n in vocab.items() if histories[n][-1][0] == p}
        prefixes, suffixes, next_ranks = zip(
            *[step for history in histories for step in history]
        )
        self._first_step = sizes_to_offsets([len(history) for history in histories])
        self._first_part = np.array([vocab[part] for part in prefixes])
        self._last_part = np.array([vocab[part] for part in suffixes])
        self._next_rank = np.array(next_ranks)
        self._cache = None

    def _pair(self, left, right):
        return left * (self.start + 1) + right

    def allows(self, states: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        """Return whether each state has a finite-weight arc for the corresponding piece."""
        if self._cache is None:
            self._cache = np.full(1 << _CACHE_BITS, -1, np.int64)
        pairs = self._pair(states, pieces)
        slots = pairs * 0x2545F4914F6CDD1D >> 64 - _CACHE_BITS
        entries = self._cache[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pairs)):
            unique_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            allowed = self._stay_apart(*np.divmod(unique_pairs, self.start + 1))
            self._cache[slots[misses]] = entries[misses] = (
                unique_pairs << 1 | allowed
            )[inverse]
        return (entries & 1).astype(bool)

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check that no merge spans each pair, replaying merges by rank, leftmost first."""
        allowed = np.ones(len(left), bool)
        active_pairs = np.flatnonzero((left != self.start) & (right != self.start))
        left = self._first_step[left[active_pairs]]
        right = self._first_step[right[active_pairs]]
        while len(active_pairs):
            left_rank = self._next_rank[left]
            right_rank = self._next_rank[right]
            merged = self._merges.get(
                self._pair(self._last_part[left], self._first_part[right])
            )
            crosses = (self._ranks[merged] < left_rank) & (
                self._ranks[merged] <= right_rank
            )
            allowed[active_pairs[crosses]] = False
            pending = ~crosses & np.isfinite(np.minimum(left_rank, right_rank))
            left = left + (left_rank <= right_rank)
            right = right + (left_rank > right_rank)
            active_pairs = active_pairs[pending]
            left = left[pending]
            right = right[pending]
        return allowed


def _merge_history(piece: str, ranks: dict[str, float]) -> list[tuple[str, str, float]]:
    """Return ``(first part, last part, next merge rank)`` for each step of encoding a piece."""
    parts, history = list(piece), []
    while True:
        merges = [
            (ranks.get(a + b, np.inf), n)
            for n, (a, b) in enumerate(zip(parts, parts[1:]))
        ]
        rank, index = min(merges, default=(np.inf, 0))
        history.append((parts[0], parts[-1], rank))
        if rank == np.inf:
            return history
        parts[index : index + 2] = [parts[index] + parts[index + 1]]


class Encoder:
    """The compiled transducer from texts to piece ids."""

    def __init__(self, model: PieceModel):
        pieces = model.ids_of(NORMAL)
        self._pre_tokens = PreTokenizer(model)
        self._grammar = MergeGrammar(model) if model.algorithm == BPE else None
        vocab = self._grammar.reachable if self._grammar else model.competing_pieces()
        self._lexicon = Lexicon(vocab)
        frozen = model.frozen_pieces()
        self._frozen = pa.array(list(frozen), pa.string())
        self._frozen_ids = pa.array(
            [[n] for n in frozen.values()], pa.list_(pa.int32())
        )
        # Arc label for an out-of-vocabulary character. It resets G to its start state.
        self._fallback = len(model.pieces)
        min_score = min((model.scores[n] for n in pieces.values()), default=0.0)
        weights = -np.array([*model.scores, min_score - _UNKNOWN_PENALTY])
        for piece, n in model.ids_of(USER_DEFINED).items():
            weights[n] = -_USER_DEFINED_BONUS * (len(piece.encode()) - 1)
        self._weights = np.zeros_like(weights) if self._grammar else weights
        self._longest_piece = max(map(len, model.pieces))
        self._unknown = model.kinds.index(UNKNOWN)
        self._byte_ids = np.array(
            [n for _, n in sorted(model.ids_of(BYTE).items())], np.int32
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece ids. Duplicate pre-tokens in the batch are encoded once."""
        words, word_offsets = self._pre_tokens(texts)
        dict_array = words.dictionary_encode()
        blocks = split_by_size(
            np.diff(utf8_bytes(dict_array.dictionary)[1]), _LATTICE_SIZE
        )
        encoded = [self._encode(dict_array.dictionary[block]) for block in blocks]
        ids_by_word = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded])
        if len(self._frozen):
            frozen_ids = self._frozen_ids.take(
                pc.index_in(dict_array.dictionary, self._frozen)
            )
            ids_by_word = pc.coalesce(frozen_ids, ids_by_word)
        ids, offsets = flatten_lists(ids_by_word.take(dict_array.indices))
        if len(self._byte_ids):
            return to_list_array(ids, offsets[word_offsets])
        return self._with_unknown_runs_joined(ids.to_numpy(), offsets[word_offsets])

    def _encode(self, words: pa.Array) -> pa.ListArray:
        codepoints, offsets = code_points(words)
        if len(codepoints) <= _LATTICE_SIZE:
            starts, labels = self._shortest_path(
                *self._lattice(codepoints, offsets), len(codepoints)
            )
        else:
            starts, labels = self._shortest_long_path(codepoints)
        sizes = np.ones(len(labels), np.int64)
        is_oov = labels == self._fallback
        ids = np.where(is_oov, self._unknown, labels).astype(np.int32)
        if len(self._byte_ids):
            oov_chars = codepoints[starts[is_oov]]
            sizes[is_oov] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], oov_chars, "right"
            )
            oov_bytes = oov_chars.tobytes().decode("utf-32-le").encode()
            ids = np.repeat(ids, sizes)
            ids[np.repeat(is_oov, sizes)] = self._byte_ids[
                np.frombuffer(oov_bytes, np.uint8)
            ]
        return to_list_array(
            ids, sizes_to_offsets(sizes)[np.searchsorted(starts, offsets)]
        )

    def _lattice(
        self, codepoints: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compose the texts with L and return the start, end and label of each arc."""
        starts, ends, labels = self._lexicon.compose(codepoints, offsets)
        is_oov = np.ones(len(codepoints), bool)
        is_oov[starts[ends - starts == 1]] = False
        oov_starts = np.flatnonzero(is_oov)
        fallbacks = np.full(len(oov_starts), self._fallback)
        return (
            np.append(starts, oov_starts),
            np.append(ends, oov_starts + 1),
            np.append(labels, fallbacks),
        )

    def _shortest_path(
        self, starts: np.ndarray, ends: np.ndarray, labels: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and label of each arc on the shortest path through the lattice and G.

        Every path visits the cut points, positions that no arc spans, so the segments between them
        are solved in parallel, one character per step. One state per position is enough: without
        G there is only one, and with G only one is reachable because a text has a unique encoding.
        """
        span_deltas = np.bincount(starts + 1, minlength=size + 1) - np.bincount(ends)
        cut_points = np.flatnonzero(np.cumsum(span_deltas) == 0)
        depth = np.arange(size) - np.repeat(cut_points[:-1], np.diff(cut_points))
        arc_depth = depth.astype(np.min_scalar_type(depth.max()))[starts]
        order = np.argsort(arc_depth, kind="stable")
        starts = starts[order]
        ends = ends[order]
        labels = labels[order]
        # Arcs leaving a cut point use position 0, the shared initial state of every segment.
        sources = np.where(arc_depth[order] == 0, 0, starts)
        weights = self._weights[labels]

        distance = np.full(size + 1, np.inf)
        state = np.full(size + 1, self._fallback)
        distance[0], backpointers = 0.0, np.zeros(size + 1, np.int64)
        bounds = sizes_to_offsets(np.bincount(arc_depth)).tolist()
        for arcs in map(slice, bounds, bounds[1:]):
            costs = distance[sources[arcs]] + weights[arcs]
            is_shorter = costs < distance[ends[arcs]]
            if self._grammar:
                is_shorter &= self._grammar.allows(state[sources[arcs]], labels[arcs])
            relaxed = np.flatnonzero(is_shorter)
            targets = ends[arcs][relaxed]
            distance[targets], state[targets] = costs[relaxed], labels[arcs][relaxed]
            backpointers[targets] = starts[arcs][relaxed]

        on_path = np.zeros(size + 1, bool)
        positions = cut_points[1:]
        while len(positions):
            on_path[positions] = True
            positions = backpointers[positions]
            positions = positions[depth[positions] > 0]
        return backpointers[on_path], state[on_path]

    def _shortest_long_path(
        self, codepoints: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the shortest path arc by arc for a pre-token too long for one in-memory lattice."""
        distance = memoryview(np.append(0, np.full(len(codepoints), np.inf)))
        state, backpointers = (
            memoryview(np.full(len(distance), n)) for n in (self._fallback, 0)
        )

        @lru_cache(_LATTICE_SIZE)
        def is_allowed(*pair: int) -> bool:
            return (
                not self._grammar
                or self._grammar.allows(*np.reshape(pair, (2, 1))).item()
            )

        for offset in range(0, len(codepoints), _LATTICE_SIZE):
            window = codepoints[offset : offset + _LATTICE_SIZE + self._longest_piece]
            starts, ends, labels = self._lattice(window, np.array([0, len(window)]))
            order = np.argsort(starts, kind="stable")[
                : np.count_nonzero(starts < _LATTICE_SIZE)
            ]
            columns = starts + offset, ends + offset, labels, self._weights[labels]
            for start, end, label, weight in zip(
                *[column[order].tolist() for column in columns]
            ):
                cost = distance[start] + weight
                if cost < distance[end] and is_allowed(state[start], label):
                    distance[end], state[end], backpointers[end] = cost, label, start
        ends = [len(codepoints)]
        while backpointers[ends[-1]]:
            ends.append(backpointers[ends[-1]])
        return np.take(backpointers, ends[::-1]), np.take(state, ends[::-1])

    def _with_unknown_runs_joined(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> pa.ListArray:
        after_unknown = np.append(False, ids == self._unknown)
        after_unknown[offsets] = False
        keep_mask = ~(after_unknown[:-1] & (ids == self._unknown))
        return to_list_array(ids[keep_mask], sizes_to_offsets(keep_mask)[offsets])


class Decoder:
    """The inverse transducer, from piece ids to text. It is deterministic, so it has one path."""

    def __init__(self, model: PieceModel):
        def decode_piece(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes.fromhex(piece[3:5])
            special_surfaces = {CONTROL: "", UNKNOWN: model.unknown_surface}
            return special_surfaces.get(
                kind, piece.replace(WORD_BOUNDARY_MARKER, " ")
            ).encode()

        self._surfaces = pa.array(
            map(decode_piece, model.pieces, model.kinds), pa.binary()
        )
        self._kinds = np.array(model.kinds, np.int8)
        self._opens_word = np.array(
            [piece.startswith(WORD_BOUNDARY_MARKER) for piece in model.pieces]
        )
        self._unknown = model.kinds.index(UNKNOWN)
        self._drops_prefix = (
            model.normaliser.adds_prefix or model.normaliser.squeezes_spaces
        )
        self._blank = self._kinds == CONTROL
        if model.normaliser.squeezes_spaces:
            self._blank |= np.array(
                [piece == WORD_BOUNDARY_MARKER for piece in model.pieces]
            )

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        ids, offsets = flatten_lists(id_lists)
        ids = ids.fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        content, byte_offsets = utf8_bytes(self._surfaces.take(ids))
        prefix_lengths = self._leading_spaces(ids, offsets, byte_offsets)
        content = np.delete(
            content, concat_ranges(byte_offsets[offsets[:-1]], prefix_lengths)
        )
        texts = to_binary_array(
            content, byte_offsets[offsets] - sizes_to_offsets(prefix_lengths)
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            replacements = dict.fromkeys(range(0xDC80, 0xDD00), "�")
            decoded = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array(
                [text.translate(replacements) for text in decoded], pa.string()
            )

    def _leading_spaces(
        self, ids: np.ndarray, offsets: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Count the leading spaces in each text that represent the normaliser's prefix."""
        if not self._drops_prefix:
            return np.zeros(len(offsets) - 1, np.int64)
        non_blank = np.append(np.flatnonzero(~self._blank[ids]), len(ids))
        first = np.minimum(
            non_blank[np.searchsorted(non_blank, offsets[:-1])], offsets[1:]
        )
        starts_word = self._opens_word[np.append(ids, self._unknown)[first]] & (
            first < offsets[1:]
        )
        return byte_offsets[first] - byte_offsets[offsets[:-1]] + starts_word

"""Load the vocabulary and normaliser from a SentencePiece model file."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeweir.llm.characters import to_binary_array, code_points, utf8_bytes
from changeweir.llm.integer_map import IntegerMap

# The symbol that represents a space inside pieces.
WORD_BOUNDARY_MARKER = "▁"

# Piece type and model type enum values from the file format.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2

_CODE_POINT_BITS = 21


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Lexicon:
    """A trie-based transducer that maps strings to integer labels."""

    def __init__(self, labels: Mapping[str, int]):
        arcs, outputs = {}, {}
        for string, label in labels.items():
            state = 0
            for character in string:
                state = arcs.setdefault(
                    state << _CODE_POINT_BITS | ord(character), len(arcs) + 1
                )
            outputs[state] = label
        self._arcs = IntegerMap(arcs)
        self._outputs = np.full(len(arcs) + 1, -1, np.int32)
        self._outputs[list(outputs)] = list(outputs.values())

    def compose(
        self, codepoints: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Build the lattice: start, end and label of every match in the texts, shortest first."""
        is_boundary = np.zeros(len(codepoints) + 1, bool)
        is_boundary[offsets] = True
        starts = np.arange(len(codepoints))
        states = np.zeros(len(codepoints), np.int64)
        arcs = [(starts[:0], starts[:0], self._outputs[:0])]
        depth = 0
        while len(starts):
            states = self._arcs.get(
                states << _CODE_POINT_BITS | codepoints[starts + depth]
            )
            active = np.flatnonzero(states >= 0)
            starts = starts[active]
            states = states[active].astype(np.int64)
            depth = depth + 1
            final = np.flatnonzero(self._outputs[states] >= 0)
            arcs.append(
                (starts[final], starts[final] + depth, self._outputs[states[final]])
            )
            active = np.flatnonzero(~is_boundary[starts + depth])
            starts, states = starts[active], states[active]
        return tuple(map(np.concatenate, zip(*arcs)))


class Normaliser:
    """A deterministic transducer that normalises raw text before tokenization.

    Applies the longest matching rule at each position, optionally trims and collapses spaces,
    optionally prepends a space to non-empty text, and replaces every space with the word boundary
    marker. Rules are not applied to ``reserved`` strings.
    """

    def __init__(
        self,
        rules: Mapping[str, str],
        squeezes_spaces: bool,
        adds_prefix: bool,
        reserved: Sequence[str] = (),
    ):
        identity_rules = {string: string for string in reserved} if rules else {}
        rules = {**rules, **identity_rules}
        self._is_reserved = np.array(
            [source in identity_rules for source in rules], bool
        )
        self._rules = Lexicon({source: n for n, source in enumerate(rules)})
        self._replacements = list(rules.values())
        self.squeezes_spaces = squeezes_spaces
        self.adds_prefix = adds_prefix

    def __call__(self, texts: pa.Array) -> pa.Array:
        non_empty = pc.not_equal(texts, "")
        if self._replacements:
            texts = self._rewritten(texts)
        if self.squeezes_spaces:
            texts = pc.replace_substring_regex(pc.utf8_ltrim(texts, " "), "  +", " ")
        if self.adds_prefix:
            texts = pc.if_else(
                non_empty, pc.binary_join_element_wise("", texts, " "), texts
            )
        texts = pc.replace_substring(texts, " ", WORD_BOUNDARY_MARKER)
        return (
            pc.utf8_rtrim(texts, WORD_BOUNDARY_MARKER)
            if self.squeezes_spaces
            else texts
        )

    def _rewritten(self, texts: pa.Array) -> pa.Array:
        codepoints, offsets = code_points(texts)
        arcs = self._rules.compose(codepoints, offsets)
        # The last arc per start position is used: a reserved string if any, else the longest match.
        order = np.argsort(self._is_reserved[arcs[-1]], kind="stable")
        starts, ends, rules = (column[order].tolist() for column in arcs)
        characters = list("".join(texts.to_pylist()))
        last_end = 0
        for start, (end, rule) in sorted(dict(zip(starts, zip(ends, rules))).items()):
            if start >= last_end:
                characters[start:end] = [self._replacements[rule]] + [""] * (
                    end - start - 1
                )
                last_end = end
        rewritten = [
            "".join(characters[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        return pa.array(rewritten, pa.string())


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE model, with its pieces, scores and piece types indexed by id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    unknown_surface: str
    normaliser: Normaliser

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a ``.model`` file. Raises ``ValueError`` for options the encoder cannot handle."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [dict(_fields(value)) for number, value in fields if number == 1]
        trainer, normaliser = (
            dict(
                _fields(
                    b"".join(value for number, value in fields if number == section)
                )
            )
            for section in (2, 3)
        )
        kinds = [entry.get(3, NORMAL) for entry in entries]
        algorithm = trainer.get(3, UNIGRAM)
        if algorithm not in (UNIGRAM, BPE) or UNUSED in kinds:
            raise ValueError(
                f"{path} is not a unigram or BPE model that uses all its pieces"
            )
        if trainer.get(24, False) or not normaliser.get(5, True):
            raise ValueError(f"{path} does not mark spaces at the start of words")
        pieces = [entry[1].decode() for entry in entries]
        return cls(
            pieces=pieces,
            scores=[entry.get(2, 0.0) for entry in entries],
            kinds=kinds,
            algorithm=algorithm,
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
            normaliser=Normaliser(
                _parse_normalisation_rules(normaliser.get(2, b"")),
                squeezes_spaces=bool(normaliser.get(4, True)),
                adds_prefix=bool(normaliser.get(3, True)),
                reserved=[
                    piece for piece, kind in zip(pieces, kinds) if kind == USER_DEFINED
                ],
            ),
        )

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return the piece-to-id mapping for one piece type."""
        return {
            piece: n for n, piece in enumerate(self.pieces) if self.kinds[n] == kind
        }

    def frozen_pieces(self) -> dict[str, int]:
        """Return a BPE model's user-defined pieces, which are split out first and never merged."""
        return self.ids_of(USER_DEFINED) if self.algorithm == BPE else {}

    def competing_pieces(self) -> dict[str, int]:
        """Return the candidate pieces for segmentation, including user-defined ones for unigram."""
        return self.ids_of(NORMAL) | (
            {} if self.algorithm == BPE else self.ids_of(USER_DEFINED)
        )

    def keeps_words_apart(self) -> bool:
        """Return True if no candidate piece crosses a word boundary."""
        return not any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in self.competing_pieces()
        )


class PreTokenizer:
    """Normalises texts and splits them around frozen pieces and at spaces no piece can cross."""

    def __init__(self, model: PieceModel):
        self._normaliser = model.normaliser
        self._cuts_words = model.keeps_words_apart()
        frozen = sorted(model.frozen_pieces(), key=len, reverse=True)
        self._frozen = (
            re.compile("|".join(map(re.escape, frozen)).encode()) if frozen else None
        )

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return a flat array of pre-tokens and each text's offset into it."""
        content, offsets = utf8_bytes(self._normaliser(texts))
        is_boundary = np.zeros(len(content) + 1, bool)
        if self._cuts_words:
            first, second, third = WORD_BOUNDARY_MARKER.encode()
            markers = np.flatnonzero(content[:-2] == first)
            markers = markers[
                (content[markers + 1] == second) & (content[markers + 2] == third)
            ]
            is_boundary[markers] = True
            is_boundary[markers + 3] = False
        if self._frozen:
            for start, end in zip(offsets, offsets[1:]):
                for match in self._frozen.finditer(content.data, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[match.start()] = is_boundary[match.end()] = True
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        return to_binary_array(content, bounds).view(pa.string()), np.searchsorted(
            bounds, offsets
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field number, value)`` from a protobuf message of integers, floats and bytes."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 127) << shift, shift + 7
            if byte < 128:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
            continue
        size = {1: 8, 5: 4}.get(wire_type) or read_varint()
        value, position = message[position : position + size], position + size
        yield field_number, struct.unpack("<f", value)[0] if wire_type == 5 else value


def _parse_normalisation_rules(charsmap: bytes) -> dict[str, str]:
    """Parse the normalisation rules, which are stored as a double-array trie and a string pool."""
    if not charsmap:
        return {}
    size = int.from_bytes(charsmap[:4], "little")
    units = np.frombuffer(charsmap, "<u4", size // 4, 4).tolist()
    pool = charsmap[4 + size :]
    children: dict[int, list[int]] = {}
    for node, unit in enumerate(units):
        if not unit >> 31 and unit & 255:
            children.setdefault(node ^ unit & 255, []).append(node)
    rules, stack = {}, [(0, b"")]
    while stack:
        node, source = stack.pop()
        base = node ^ (units[node] >> 10) << (8 if units[node] & 512 else 0)
        if units[node] & 256:
            start = units[base] & 0x7FFFFFFF
            rules[source.decode()] = pool[start : pool.index(0, start)].decode()
        stack += [(n, source + bytes([units[n] & 255])) for n in children.get(base, ())]
    return rules

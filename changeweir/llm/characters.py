"""Convert batches of texts to flat arrays of bytes or code points, and hash their words."""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from changeweir.llm.batches import sizes_to_offsets

SPACE = ord(" ")

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of each text. Texts must not be null."""
    binary = texts.cast(pa.large_binary())
    offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset :][
        : len(binary) + 1
    ]
    content = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
    return content[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets of each text."""
    joined = str(utf8_bytes(texts)[0].data, "utf-8")
    lengths = pc.utf8_length(texts).to_numpy()
    return np.frombuffer(joined.encode("utf-32-le"), np.int32), sizes_to_offsets(
        lengths
    )


def to_binary_array(content: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one value per segment of the bytes in ``content``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


@cache
def folding_table() -> np.ndarray:
    """Return a lookup table that lowercases letters, digits and marks and maps the rest to a space."""
    table = np.full(sys.maxunicode + 1, SPACE, np.int32)
    for codepoint in range(len(table)):
        if unicodedata.category(chr(codepoint))[0] in "LNM":
            table[codepoint] = ord(chr(codepoint).lower()[0])
    return table


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the highest ``bits`` bits of each 64-bit hash as an int64."""
    return (hashes >> 64 - bits).view(np.int64)


@dataclass
class WordSpans:
    """Word spans in a batch of texts. Word ``n`` is ``starts[n]:ends[n]``, in text ``owners[n]``."""

    starts: np.ndarray
    ends: np.ndarray
    owners: np.ndarray
    _sums: np.ndarray
    _rewind: np.ndarray

    @classmethod
    def between(
        cls, symbols: np.ndarray, offsets: np.ndarray, is_separator: np.ndarray
    ) -> WordSpans:
        """Split ``symbols`` into words at separators and at text boundaries."""
        boundary_before = np.append(True, is_separator)
        boundary_after = np.append(is_separator, True)
        boundary_before[offsets] = boundary_after[offsets] = True
        starts = np.flatnonzero(boundary_before[:-1] & ~is_separator)
        ends = np.flatnonzero(boundary_after[1:] & ~is_separator) + 1
        text_ids = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        )
        prefix_sums = _powers(_HASH_BASE, len(symbols) + 1)
        prefix_sums[1:] *= symbols.astype(np.uint32) + 1
        np.cumsum(prefix_sums, out=prefix_sums)
        return cls(
            starts,
            ends,
            text_ids,
            prefix_sums,
            _powers(_INVERSE_HASH_BASE, len(prefix_sums)),
        )

    def only(self, indices: np.ndarray) -> WordSpans:
        """Return the words at the given ``indices``."""
        bounds = {"starts": self.starts[indices], "ends": self.ends[indices]}
        return replace(self, owners=self.owners[indices], **bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        return self._hash(self.starts, self.ends, salt=0)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Hash the first ``size`` symbols of each word, salted to differ from whole-word hashes."""
        return self._hash(
            self.starts, np.minimum(self.starts + size, self.ends), salt=2 * size
        )

    def suffix_hashes(self, size: int) -> np.ndarray:
        """Hash the last ``size`` symbols of each word, salted to differ from whole-word hashes."""
        return self._hash(
            np.maximum(self.ends - size, self.starts), self.ends, salt=2 * size + 1
        )

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the text id and hash of every word trigram within a text."""
        hashes = self.hashes()
        same_text = self.owners[:-2] == self.owners[2:]
        combined = hashes[:-2] + 3 * hashes[1:-1] + 5 * hashes[2:]
        return self.owners[:-2][same_text], mix64(combined[same_text])

    def _hash(self, starts: np.ndarray, ends: np.ndarray, salt: int) -> np.ndarray:
        polynomial = (self._sums[ends] - self._sums[starts]) * self._rewind[starts]
        return mix64(polynomial ^ np.uint64(salt << 48))


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, np.uint64)
    return np.cumprod(powers, out=powers)

"""Batches of texts as flat numpy arrays: words, lines and their hashes.

Operators that look at every word of every text would spend most of their
time creating Python strings.  Here a batch stays one byte buffer; words and
lines are pairs of offsets into it, and equality is equality of 64-bit
hashes.  A word is a maximal run of bytes other than ASCII white space
(0x20, 0x09-0x0D), which are never part of a longer UTF-8 sequence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on all input bits."""
    v = values ^ (values >> np.uint64(33))
    v = v * np.uint64(0xFF51AFD7ED558CCD)
    v ^= v >> np.uint64(33)
    v *= np.uint64(0xC4CEB9FE1A85EC53)
    return v ^ (v >> np.uint64(33))


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest block seen."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > BLOCK_BYTES + 1:
            return cls._table(_ODD, n), cls._table(_ODD_INVERSE, n)
        if len(cls.up) < n:
            cls.up = cls._table(_ODD, BLOCK_BYTES + 1)
            cls.down = cls._table(_ODD_INVERSE, BLOCK_BYTES + 1)
        return cls.up, cls.down

    @staticmethod
    def _table(base: np.uint64, n: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps, dtype=np.uint64)


class TextBlock:
    """The bytes of some texts with the offsets of their words and lines."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.large_string()).fill_null("")
        self.n_texts = len(texts)
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[
            texts.offset:texts.offset + len(texts) + 1]
        first, last = int(offsets[0]), int(offsets[-1])
        raw = texts.buffers()[2]
        self.data = (np.frombuffer(raw, np.uint8)[first:last] if last > first
                     else np.zeros(0, np.uint8))
        if lower:
            self.data = _LOWER[self.data]
        self.offsets = offsets - first
        self._sums: np.ndarray | None = None
        in_word = ~_IS_SPACE[self.data]
        begins, ends = in_word.copy(), in_word.copy()
        begins[1:] &= ~in_word[:-1]
        ends[:-1] &= ~in_word[1:]
        # A text's first byte begins a word of its own, its last byte ends one.
        inner = self.offsets[:-1][np.diff(self.offsets) > 0]
        begins[inner] = in_word[inner]
        if len(inner):
            closing = self.offsets[1:][np.diff(self.offsets) > 0] - 1
            ends[closing] = in_word[closing]
        self.word_starts = np.flatnonzero(begins)
        self.word_ends = np.flatnonzero(ends) + 1
        #: For each text, the index of its first word; one more entry closes the last.
        self.first_word = np.searchsorted(self.word_starts, self.offsets)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes anywhere."""
        up, down = _Powers.upto(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * up[:len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        return self.hashes(self.word_starts, self.word_ends)

    def per_text(self, at: np.ndarray) -> np.ndarray:
        """How many of the sorted byte positions ``at`` lie in each text."""
        return np.diff(np.searchsorted(at, self.offsets))

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_texts), np.diff(self.first_word))


def blocks(texts: pa.Array, lower: bool = False) -> Iterator[tuple[int, TextBlock]]:
    """Cut a column into blocks of about a megabyte, each with its first row.

    A longer text forms a block alone, so memory follows the longest text
    and not the number of rows in a batch.
    """
    lengths = pc.fill_null(pc.binary_length(texts), 0)
    first, total = 0, 0
    for row, n in enumerate(lengths.to_pylist()):
        if row > first and total + n > BLOCK_BYTES:
            yield first, TextBlock(texts.slice(first, row - first), lower)
            first, total = row, 0
        total += n
    if len(texts) > first:
        yield first, TextBlock(texts.slice(first), lower)


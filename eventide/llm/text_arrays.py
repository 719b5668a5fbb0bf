"""Words, lines and their hashes for many texts at once, as flat numpy arrays.

White space is ``[\\x20\\x09-\\x0D]``.  Hashes are 64-bit and depend on the
content alone, so they are the same in every task of a cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventide.llm.token_ids import free_memory, slices

SLICE = 1 << 19  # a slice takes about 60 times its size while its words are hashed
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_BASE = 0x9E3779B97F4A7C15 | 5  # an odd multiplier, so it has an inverse modulo 2**64
_LETTER = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))

_POWERS: dict[int, np.ndarray] = {}


def _powers(n: int, base: int) -> np.ndarray:
    """At least ``n`` powers of ``base`` modulo 2**64; one table a base is kept and grows as needed."""
    out = _POWERS.get(base, np.ones(1, np.uint64))
    while len(out) < n:
        out = np.concatenate((out, out * np.uint64(pow(base, len(out), 1 << 64))))
    _POWERS[base] = out
    return out


class Texts:
    """One slice of texts: its bytes and where its words lie, between the bytes flagged in ``apart``."""

    def __init__(self, texts: pa.Array, apart: np.ndarray = SPACE):
        texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
        self.size = len(texts)
        self.offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + self.size + 1]
        body = texts.buffers()[2]
        self.data = np.frombuffer(body or b"", np.uint8)[self.offsets[0]:self.offsets[-1]]
        self.offsets = self.offsets - self.offsets[0]
        inside = ~apart[self.data]
        full = np.diff(self.offsets) > 0
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        before[self.offsets[:-1][full]] = False
        after[self.offsets[1:][full] - 1] = False
        self.starts = np.flatnonzero(inside & ~before)
        self.ends = np.flatnonzero(inside & ~after) + 1
        self.doc = self.owner(self.starts)

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def per_doc(self, flags: np.ndarray) -> np.ndarray:
        """Number of flagged bytes in each text."""
        total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return total[self.offsets[1:]] - total[self.offsets[:-1]]

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each byte range."""
        if not hasattr(self, "_sums"):
            terms = _LETTER[self.data] * _powers(len(self.data), _BASE)[:len(self.data)]
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        back = _powers(len(self.data) + 1, pow(_BASE, -1, 1 << 64))
        return mix((self._sums[ends] - self._sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))

    def windows(self, words: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``n`` words that lies in one text."""
        if len(words) < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        total = np.zeros(len(words) - n + 1, np.uint64)
        for i in range(n):
            total = total * np.uint64(_BASE) + words[i:len(words) - n + 1 + i]
        first = np.flatnonzero(self.doc[:len(self.doc) - n + 1] == self.doc[n - 1:])
        return first, mix(total[first])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end (without the line break) and number of words of every line, in order."""
        breaks = np.flatnonzero(self.data == 0x0A)
        starts = np.concatenate((self.offsets[:-1], breaks + 1))
        order = np.argsort(starts, kind="stable")
        doc = np.concatenate((np.arange(self.size), self.owner(breaks)))
        # A break at a text's very end opens an empty line that still belongs to that text.
        order = order[np.argsort(doc[order], kind="stable")]
        starts, doc = starts[order], doc[order]
        last = np.append(doc[1:] != doc[:-1], True) if len(doc) else np.zeros(0, bool)
        ends = np.where(last, self.offsets[1:][doc], np.append(starts[1:] - 1, 0)[:len(starts)])
        words = np.searchsorted(self.starts, ends) - np.searchsorted(self.starts, starts)
        self.line_doc = doc
        return starts, ends, words


def text_slices(texts: pa.Array, per_row: int = 64, apart: np.ndarray = SPACE, most: int = SLICE) -> Iterator[Texts]:
    """A text column in slices of about ``most`` bytes; ``per_row`` is what a row costs besides its text."""
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    for a, b in slices(lengths + per_row, most):
        yield Texts(texts[a:b], apart)
    free_memory()

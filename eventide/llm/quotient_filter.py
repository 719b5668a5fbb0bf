"""Counting quotient filters for n-grams of word ids: small, sorted, mergeable and lossless.

A key is a row of 64-bit word ids.  A reversible permutation turns its first id
into a well mixed number that depends on all of them.  The top bits of that
number, the quotient, give the key's place; its other bits and the remaining ids
are the remainder, which is stored in full, so every key can be read back and no
two are ever mixed up.  Filters keep their keys in order of place, so they are
cut into blocks by place, and the blocks of many filters merge into one.
"""

from __future__ import annotations

import numpy as np

from eventide.llm.text_arrays import mix

_ROW = np.uint64(0x9FB21C651E98DF25)
ESCAPE = 255  # a counter of this value or more is written in full


def _unmix(x: np.ndarray) -> np.ndarray:
    """The inverse of ``mix``."""
    for shift, factor in ((31, 0x94D049BB133111EB), (27, 0xBF58476D1CE4E5B9), (30, 1)):
        x = x ^ (x >> np.uint64(shift)) ^ (x >> np.uint64(2 * shift))
        x = x * np.uint64(pow(factor, -1, 1 << 64))
    return x


def _rest(keys: np.ndarray) -> np.ndarray:
    total = np.zeros(len(keys), np.uint64)
    for column in keys.T[1:]:
        total = mix(total * _ROW + column)
    return total


def places(keys: np.ndarray) -> np.ndarray:
    """The permuted first column of ``keys`` (one row of ids each)."""
    return mix(keys[:, 0] + _rest(keys))


class CountingFilter:
    """Distinct keys in order of place, with how often each was counted."""

    def __init__(self, place: np.ndarray, keys: np.ndarray, counts: np.ndarray | None = None):
        order = np.argsort(place, kind="stable")
        same = place[order[1:]] == place[order[:-1]]
        new = (keys[order[1:], 1:] != keys[order[:-1], 1:]).any(axis=1)
        if (same & new).any():  # different keys in one place: put equal ones together
            order = np.lexsort((*keys.T[:0:-1], place))
            same = place[order[1:]] == place[order[:-1]]
            new = (keys[order[1:], 1:] != keys[order[:-1], 1:]).any(axis=1)
        first = np.flatnonzero(np.append(True, new | ~same)) if len(place) else np.zeros(0, np.int64)
        self.counts = (np.diff(np.append(first, len(place))) if counts is None
                       else np.add.reduceat(counts[order], first) if len(first) else counts)
        self.place, self.keys = place[order[first]], keys[order[first]]

    def __len__(self) -> int:
        return len(self.place)

    @classmethod
    def merged(cls, filters: list[CountingFilter]) -> CountingFilter:
        return cls(*(np.concatenate([getattr(f, part) for f in filters]) for part in ("place", "keys", "counts")))

    def blocks(self, bits: int) -> list[tuple[int, bytes]]:
        """The filter in pieces by the top ``bits`` of the place: each one's number and content."""
        number = (self.place >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(self), np.int64)
        first = np.flatnonzero(np.append(True, number[1:] != number[:-1])) if len(self) else number
        return [(int(number[a]), self._packed(a, b, int(number[a]), bits)) for a, b in zip(first, np.append(first[1:], len(self)))]

    def _packed(self, a: int, b: int, block: int, bits: int) -> bytes:
        place, counts, held = self.place[a:b], self.counts[a:b], b - a
        # Whole bytes of quotient, so that there are up to eight places for a key.
        size = max((s for s in range(1, 5) if 8 * s >= bits and 1 << (8 * s - bits) <= 8 * held), default=0)
        parts = [np.array([size, held], "<u4")]
        if size:
            # In each place a one for every key, then a zero.
            slot = (place >> np.uint64(64 - 8 * size)).astype(np.int64) - (block << (8 * size - bits))
            runs = np.zeros(held + (1 << (8 * size - bits)), np.uint8)
            runs[slot + np.arange(held)] = 1
            parts.append(np.packbits(runs))
        parts += [place.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :8 - size], self.keys[a:b, 1:].astype("<u8"),
                  np.minimum(counts, ESCAPE).astype(np.uint8), counts[counts >= ESCAPE].astype("<i8")]
        return b"".join(p.tobytes() for p in parts)

    @classmethod
    def from_block(cls, content: bytes, block: int, bits: int, width: int) -> CountingFilter:
        """Read a piece again; ``width`` is the number of ids in a key."""
        size, held = np.frombuffer(content, "<u4", 2).tolist()
        at = 8

        def take(kind: str, n: int) -> np.ndarray:
            nonlocal at
            found = np.frombuffer(content, kind, n, at)
            at += found.nbytes
            return found

        place = np.zeros((held, 8), np.uint8)
        slot = np.zeros(held, np.int64)
        if size:
            runs = np.unpackbits(take("u1", -(-(held + (1 << (8 * size - bits))) // 8)))
            slot = np.flatnonzero(runs) - np.arange(held) + (block << (8 * size - bits))
        place[:, :8 - size] = take("u1", held * (8 - size)).reshape(held, -1)
        whole = place.view("<u8")[:, 0]
        if size:
            whole = whole | (slot.astype(np.uint64) << np.uint64(64 - 8 * size))
        keys = np.zeros((held, width), np.uint64)
        keys[:, 1:] = take("<u8", held * (width - 1)).reshape(held, -1)
        keys[:, 0] = _unmix(whole) - _rest(keys)
        counts = take("u1", held).astype(np.int64)
        counts[counts == ESCAPE] = take("<i8", int((counts == ESCAPE).sum()))
        return cls(whole, keys, counts)

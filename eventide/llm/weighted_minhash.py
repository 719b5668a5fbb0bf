"""Consistent weighted sampling and weighted Jaccard similarity of word shingles, on whole slices of texts."""

from __future__ import annotations

from functools import cache

import numpy as np

from eventide.llm.text_arrays import Texts, mix

SHINGLE = 5
BANDS, ROWS = 18, 5
SLOTS = 16  # bits of a shingle's hash that select its random numbers


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every shingle of five words; a shorter text is one shingle."""
    words = texts.hashes(texts.starts, texts.ends)
    first, runs = texts.windows(words, SHINGLE)
    doc = texts.doc[first]
    count = np.bincount(texts.doc, minlength=texts.size)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    if len(short):
        at = np.cumsum(count) - count
        whole = [np.bitwise_xor.reduce(mix(words[at[i]:at[i] + count[i]] + np.arange(count[i], dtype=np.uint64))) for i in short]
        doc, runs = np.concatenate((doc, short)), np.concatenate((runs, np.array(whole, np.uint64)))
    return doc, runs


def distinct(doc: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different shingles of each text, by text, with how often each occurs in it."""
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1]))) if len(doc) else np.zeros(0, int)
    return doc[new], hashes[new], np.diff(np.append(new, len(doc)))


class Rarity:
    """Inverse document frequency, damped to lie between 1 (in every text) and ``most``.

    Only shingles in at least ``share`` of all texts weigh less than the most, so
    the table stays small at any corpus size.
    """

    def __init__(self, frequent: list[tuple[int, int]], texts: int, share: float, most: float):
        ordered = sorted(frequent)
        self.hashes = np.array([h for h, _ in ordered], np.int64).view(np.uint64)
        self.order = np.argsort(self.hashes)
        self.hashes = self.hashes[self.order]
        n = np.array([n for _, n in ordered], float)[self.order]
        self.weights = 1 + (most - 1) * np.log(texts / np.maximum(n, 1)).clip(0, None) / np.log(1 / share)
        self.most = most

    def of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(hashes), self.most)
        at = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, np.minimum(self.weights[at], self.most), self.most)


@cache
def _draws() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """One small table of random numbers, and for each sample a factor that leads shingles to places in it."""
    random = np.random.default_rng(1000)
    size = 1 << SLOTS
    r, c, b = random.gamma(2, 1, size), random.gamma(2, 1, size), random.uniform(0, 1, size)
    return (random.integers(1 << 62, size=BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1), r.astype(np.float32),
            np.log(c).astype(np.float32), b.astype(np.float32))


def band_keys(size: int, doc: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A key for each text and band: equal for two texts if all samples of the band are.

    Two texts draw the same sample with the probability of their weighted Jaccard
    similarity.  ``doc`` must be in order.  Texts without shingles get zeros.
    """
    keys = np.zeros((size, BANDS), np.uint64)
    if not len(doc):
        return keys
    first = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    low = hashes & np.uint64(0xFFFFFFFF)
    factors, *tables = _draws()

    def draw(log_weight: np.ndarray | np.float32, slot: np.ndarray | slice) -> np.ndarray:
        r, log_c, b = (table[slot] for table in tables)
        t = np.floor(log_weight / r + b)
        rank = (log_c - r * (t - b) - r).view(np.int32)
        # Floats in the order of their bits, so that one minimum finds the shingle as well.
        rank = np.where(rank < 0, ~rank, rank | np.int32(-(1 << 31))).view(np.uint32).astype(np.uint64)
        return (rank << np.uint64(32)) | (t.astype(np.int64).view(np.uint64) & np.uint64(0xFFFF))

    # Most shingles have the same weight: their draws are looked up.
    log_weight = np.log(weights).astype(np.float32)
    usual = np.median(log_weight[:1001])
    looked_up = draw(usual, slice(None))
    other = np.flatnonzero(log_weight != usual)
    for k in range(BANDS * ROWS):
        slot = ((hashes * factors[k]) >> np.uint64(64 - SLOTS)).view(np.int64)
        draws = looked_up[slot]
        draws[other] = draw(log_weight[other], slot[other])
        draws ^= low
        sample = np.minimum.reduceat(draws, first)
        band = k // ROWS
        keys[doc[first], band] = mix(keys[doc[first], band] + (sample & np.uint64(0xFFFFFFFF)) + np.uint64(band + 1))
    return keys


def similarity(left: Texts, right: Texts, rarity: Rarity) -> np.ndarray:
    """Weighted Jaccard similarity of the texts in the same places; two texts without words are equal."""
    a, b = shingles(left), shingles(right)
    pair, hashes = np.concatenate((a[0], b[0])), np.concatenate((a[1], b[1]))
    side = np.repeat([0, 1], [len(a[0]), len(b[0])])
    order = np.lexsort((hashes, pair))
    pair, hashes, side = pair[order], hashes[order], side[order]
    if not len(pair):
        return np.ones(left.size)
    new = np.append(True, (pair[1:] != pair[:-1]) | (hashes[1:] != hashes[:-1]))
    group = np.cumsum(new) - 1
    n = [np.bincount(group[side == s], minlength=group[-1] + 1) for s in (0, 1)]
    weight, owner = rarity.of(hashes[new]), pair[new]
    shared = np.bincount(owner, weight * np.minimum(*n), minlength=left.size)
    union = np.bincount(owner, weight * np.maximum(*n), minlength=left.size)
    return np.where(union > 0, shared / np.maximum(union, 1e-9), 1.0)

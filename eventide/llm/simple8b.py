"""Simple-8b coding of token ids: a varying number of ids in each 64-bit word.

A word's top four bits select how many ids it holds and how wide they are; ids
too wide for 60 bits follow an escape word as they are.  Ids are packed in
blocks of 512, each with the offset of its first word, so blocks are packed and
unpacked side by side with array operations and can be read on their own.
"""

from __future__ import annotations

import numpy as np

BLOCK = 512
ESCAPE = 0
# Ids in a word and bits for each, by selector from 1 on.
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
REACH = 60
_TOP, _DATA = np.uint64(60), np.uint64((1 << 60) - 1)


def _widths(values: np.ndarray) -> np.ndarray:
    """Bits that each value needs."""
    top = int(values.max()) if len(values) else 0
    if top < 1 << 20:  # as in any vocabulary: look them up
        return np.frexp(np.arange(top + 1, dtype=np.float64))[1].astype(np.uint8)[values.astype(np.int64)]
    width = np.zeros(values.shape, np.uint8)
    rest = values.copy()
    for step in (32, 16, 8, 4, 2, 1):
        high = rest >> np.uint64(step)
        more = high > 0
        width += more.astype(np.uint8) * np.uint8(step)
        rest = np.where(more, high, rest)
    return width + (rest > 0)


def pack(ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack lists of ids, given flat with offsets.

    Returns all words, each block's number of words, and each list's number of
    blocks; the blocks of one list follow each other.
    """
    lengths = np.diff(offsets)
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(lengths)), blocks)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    start = offsets[owner] + nth * BLOCK
    size = np.minimum(BLOCK, offsets[owner + 1] - start)
    if not len(owner):
        return np.zeros(0, np.uint64), np.zeros(0, np.int32), blocks
    grid = np.zeros((len(owner), BLOCK + REACH), np.uint64)
    inside = np.arange(BLOCK + REACH) < size[:, None]
    grid[inside] = ids
    width = np.zeros(grid.shape, np.uint8)
    width[inside] = _widths(ids)

    # widest[c]: the widest of the c ids from each position on.
    widest = {1: width}
    choice = np.where(widest[1] <= 60, np.uint8(14), np.uint8(ESCAPE))
    for count, half in ((2, 1), (3, 2), (4, 2), (5, 3), (6, 3), (7, 4), (8, 4), (10, 5), (12, 6), (15, 8), (20, 10), (30, 15), (60, 30)):
        wide = widest[half].copy()
        np.maximum(wide[:, :half - count], widest[half][:, count - half:], out=wide[:, :half - count])
        widest[count] = wide
        # Where this many ids fit, all smaller numbers did too: each step moves on by one selector.
        choice -= wide <= BITS[1:][COUNTS[1:] == count][0]

    at = np.zeros(len(owner), np.int64)
    live = np.arange(len(owner))
    begins = np.zeros((len(owner), BLOCK), bool)
    while len(live):
        here = at[live]
        begins[live, here] = True
        here += COUNTS[choice[live, here]]
        at[live] = here
        live = live[here < size[live]]
    block, position = np.nonzero(begins)
    selector = choice[block, position]

    place = np.arange(len(selector)) + np.cumsum(selector == ESCAPE) - (selector == ESCAPE)
    words = np.zeros(len(selector) + int((selector == ESCAPE).sum()), np.uint64)
    for s in np.unique(selector):
        own = np.flatnonzero(selector == s)
        if s == ESCAPE:
            words[place[own] + 1] = grid[block[own], position[own]]
            continue
        taken = grid[block[own, None], position[own, None] + np.arange(COUNTS[s])]
        shifted = taken << (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
        words[place[own]] = np.bitwise_or.reduce(shifted, axis=1) | np.uint64(int(s) << 60)
    in_block = np.bincount(block, minlength=len(owner)) + np.bincount(block[selector == ESCAPE], minlength=len(owner))
    return words, in_block.astype(np.int32), blocks


def unpack(words: np.ndarray, in_block: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All ids of the given blocks in a row; ``size`` is each block's number of ids."""
    if not len(words):
        return np.zeros(0, np.uint64)
    first = np.cumsum(in_block) - in_block
    selector = (words >> _TOP).astype(np.int64)
    raw = np.zeros(len(words), bool)
    # A raw word may look like an escape itself, so runs of them are walked in order.
    maybe = np.flatnonzero(selector == ESCAPE)
    skip = -1
    for i in maybe.tolist():
        if i != skip:
            skip = i + 1
            raw[skip] = True
    block = np.repeat(np.arange(len(in_block)), in_block)
    held = np.where(raw, 0, COUNTS[np.where(raw, 1, selector)])
    before = np.cumsum(held) - held
    position = before - before[first][block]
    grid = np.zeros((len(in_block), BLOCK + REACH), np.uint64)
    for s in range(len(COUNTS)):
        own = np.flatnonzero((selector == s) & ~raw)
        if not len(own):
            continue
        if s == ESCAPE:
            grid[block[own], position[own]] = words[own + 1]
            continue
        parts = (words[own, None] & _DATA) >> (np.arange(COUNTS[s]) * BITS[s]).astype(np.uint64)
        grid[block[own, None], position[own, None] + np.arange(COUNTS[s])] = parts & np.uint64((1 << int(BITS[s])) - 1)
    return grid[np.arange(BLOCK + REACH) < size[:, None]]

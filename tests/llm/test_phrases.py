"""Phrases against plain counting, and quotient filters read back, on made-up texts and keys."""

import collections
import random
import re

import numpy as np

from eventide.llm.phrases import mine_phrases
from eventide.llm.quotient_filter import CountingFilter, places


def plain(rows, least, longest, best):
    counts, total = collections.defaultdict(collections.Counter), collections.Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {(q[i:j], b) for q, b in often.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q)}
        found = []
        for p, a in often.items():
            if (p, a) not in inside:
                s, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-s, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:best])]
    return sorted(out)


def test_phrases_match_plain_counting(spark):
    r = random.Random(4)
    words = ["Aa", "é", "cc", "dd", "ee", "ff", "É", "\x1cq", "g-g"]
    common = ["aa cc dd ee ff é", "Ee É", "cc  dd\tee"]
    rows = [(r.choice(["en", "de", None]), "".join(r.choice(words + common) + r.choice([" ", " ", "  ", ". ", "\n", ","]) for _ in range(r.choice([0, 3, 60]))))
            for _ in range(120)] + [("en", None), (None, None), ("en", ""), ("xx", "one two")]
    rows += rows[:4]
    docs = spark.createDataFrame([(*x, 1, "s") for x in rows], "lang string, text string, n int, word string").repartition(3)
    for least, best in ((8, 2000), (2, 15)):
        want = plain(rows, least, 5, best)
        assert len(want) > 20
        assert sorted(tuple(x) for x in mine_phrases(docs, least=least, best=best).collect()) == want


def test_no_texts_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_filters_hold_every_key_and_count():
    random_keys = np.random.default_rng(1)
    for width in (2, 5):
        for n, bits in ((0, 0), (1, 0), (700, 0), (5000, 3), (40_000, 9)):
            keys = random_keys.integers(0, 1 << 64, (n, width), np.uint64)[random_keys.integers(0, max(n // 2, 1), n)] if n else np.zeros((0, width), np.uint64)
            counts = random_keys.integers(1, 400, n)
            want = collections.Counter()
            for key, count in zip(map(tuple, keys.tolist()), counts.tolist()):
                want[key] += count
            blocks = CountingFilter(places(keys), keys, counts).blocks(bits)
            parts = [CountingFilter.from_block(content, block, bits, width) for block, content in blocks]
            got = {tuple(k): c for p in parts for k, c in zip(p.keys.tolist(), p.counts.tolist())}
            assert got == dict(want)


def test_different_keys_in_one_place_stay_apart():
    keys = np.array([[1, 2], [3, 4], [1, 2], [3, 4], [5, 6]], np.uint64)
    found = CountingFilter(np.array([7, 7, 7, 7, 1], np.uint64), keys)
    assert sorted(zip(map(tuple, found.keys.tolist()), found.counts.tolist())) == [((1, 2), 2), ((3, 4), 2), ((5, 6), 1)]

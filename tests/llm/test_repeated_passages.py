"""Repeated passages against a plain search of all windows, on made-up texts."""

import random
import re

import pytest

from eventide.llm.repeated_passages import remove_repeated_passages

WORDS = [a + b for a in ("ta", "ke", "mo", "é") for b in ("n", "ra", "vel")]


def plain(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, (_, t) in enumerate(rows)}
    last = float("inf")
    first = {}
    for i, own in words.items():
        key = last if rows[i][0] is None else rows[i][0]
        for a in range(len(own) - window + 1):
            w = tuple(own[a:a + window])
            first[w] = min(first.get(w, last), key)
    out = []
    for i, own in words.items():
        key, gone = last if rows[i][0] is None else rows[i][0], set()
        for a in range(len(own) - window + 1):
            if first[tuple(own[a:a + window])] < key:
                gone.update(range(a, a + window))
        out.append((rows[i][0], len(own), len(gone), " ".join(w for j, w in enumerate(own) if j not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("window,crowded", [(5, 1000), (12, 2), (50, 1000), (50, 1)])
def test_words_covered_by_earlier_windows_go(spark, window, crowded):
    r = random.Random(window)
    passages = [[r.choice(WORDS) for _ in range(n)] for n in (12, 50, 53, 120)]
    rows = []
    for i in range(60):
        own = [r.choice(WORDS) for _ in range(r.choice([0, 3, 30, 90]))]
        for p in r.sample(passages, r.choice([0, 1, 2])):
            own += p + [r.choice(WORDS)] * r.choice([0, 1, 70])
        rows.append((i, r.choice([" ", "  ", "\n"]).join(own)))
    rows += [rows[3], rows[40], (40, rows[7][1]), (None, rows[7][1]), (None, None), (70, None), (71, ""), (72, " \n"),
             (73, " ".join(passages[3] * 40)), (-1, " ".join(passages[2]) + " ")]
    docs = spark.createDataFrame([(*x, "s", 1) for x in rows], "doc_id long, text string, packed string, id int").repartition(3)
    got = remove_repeated_passages(docs, window=window, crowded=crowded).collect()
    assert sorted((tuple(x) for x in got), key=str) == plain(rows, window)


def test_no_documents_give_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Corpus operators against brute-force versions, on small made-up texts with odd rows."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm.exact_copies import group_exact_copies
from eventide.llm.language import UNKNOWN, fit_languages, identify_language
from eventide.llm.mixture import mix_to_weights
from eventide.llm.near_copies import drop_near_copies, group_near_copies, shingle_rarity
from eventide.llm.personal_data import KINDS, find_personal_data
from eventide.llm.quality_rules import fit_quality_rules, judge_quality, learn_rules
from eventide.llm.quality_score import fit_quality_ranking, score_quality
from eventide.llm.repeated_lines import remove_repeated_lines
from eventide.llm.simple8b import BLOCK, pack, unpack
from eventide.llm.text_arrays import Texts, text_slices
from eventide.llm.text_stats import COUNTS, count_traits
from eventide.llm.token_files import read_token_files, write_token_files
from eventide.llm.token_ids import TextEncoder, encode_documents, load_tokenizer
from eventide.llm.weighted_minhash import band_keys, distinct, shingles, similarity

SCHEMA = "doc_id long, text string, lang string, source string"
WORDS = [a + b for a in ("ta", "ke", "mo", "ri", "su", "lo") for b in ("n", "ra", "vel", "dos", "mi", "que", "sh")]


def prose(seed, n, words=WORDS):
    r = random.Random(seed)
    return " ".join(r.choice(words) for _ in range(n))


def table(spark, texts, **more):
    rows = [(i, t, "xx", "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd(spark):
    """Null keys, texts and labels, repeated rows and keys, an empty and a very long text."""
    long = prose(9, 30_000)
    rows = [(None, None, None, None), (1, "", "en", "a"), (1, "", "en", "a"), (2, " \n\t ", None, "a"), (3, long, "en", None),
            (4, long, "en", "b"), (None, "tan kera", "en", "b"), (5, "tan  kera", "de", "b"), (5, "other words", "de", "b")]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_copies_match_grouping_by_text(spark, odd):
    texts = [None, "", " ", "a" * 50, "a" * 49 + "b", "ab  c", "ab\nc", "a" * 25, "a" * 20, "é" * 30] * 3
    for docs in (table(spark, texts), odd):
        want = collections.defaultdict(list)
        for r in docs.collect():
            want[re.sub(r"[\x20\x09-\x0D]+", " ", r.text or "")].append(r.doc_id)
        # The second key sends many different blocks to one name, which then decide by their content.
        for key in (F.xxhash64, lambda c: F.char_length(c).cast("long")):
            got = collections.defaultdict(list)
            for r in group_exact_copies(docs, block_chars=10 if docs is not odd else 50_000, block_key=key).collect():
                got[r.text_sha256].append(r)
            assert len(got) == len(want)
            for text, ids in want.items():
                rows = got[hashlib.sha256(text.encode()).hexdigest()]
                smallest = min((i for i in ids if i is not None), default=None)
                assert len(rows) == len(ids) and {(r.group_size, r.keep_id) for r in rows} == {(len(ids), smallest)}
                assert [r.id for r in rows if r.kept] == [smallest]


PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def passes(kind, match):
    digits = [int(c) for c in re.sub(r"\D", "", match)]
    luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
    return {"email": True, "ip": kind != "ip" or all(int(p) < 256 for p in match.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


def test_base_spans_match_plain_patterns(spark, odd):
    r = random.Random(2)  # made-up addresses and numbers
    parts = ["a", "b@", "@", "c.d", "1", "22", "4111111111111111", " ", "-", ".", "+1", "(555)", "x@y.z", "1.2.3.4", "é", "\n", "999"]
    texts = ["".join(r.choice(parts) for _ in range(r.randint(0, 25))) for _ in range(800)] + [None, "1" * 50_000, "a" * 50_000]
    found = {x.id: x.spans for x in find_personal_data(table(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, kind in enumerate(KINDS) if len(text or "") < 9999
                      for m in re.finditer(PLAIN[kind], text or "") if passes(kind, m[0]))
        assert [(s.start, s.kind, s.end) for s in found[i] if s.base] == want, text
    assert find_personal_data(odd).count() == odd.count()


def test_looser_forms_are_found_by_what_they_look_like(spark):
    texts = [f"{prose(i, 5)} 4111 1111 1111 1111 {prose(i, 4)}" for i in range(200)]
    found = find_personal_data(table(spark, texts + ["tan 4111 1111 1111 1112 kera", prose(1, 50)])).collect()
    added = {x.id: [s for s in x.spans if not s.base] for x in found}
    assert [(s.start, s.end) for s in added[200]] == [(4, 23)] and not added[201] and not added[0]


def brute_lines(docs, least):
    lines = {d: [(i, x, len(x.split())) for i, x in enumerate((t or "").split("\n")) if x.split()] for d, t in docs}
    runs = collections.defaultdict(list)
    for d, own in sorted(lines.items()):
        for i in range(len(own)):
            for j in range(i, len(own)):
                if sum(x[2] for x in own[i:j + 1]) >= least:
                    runs[tuple(x[1] for x in own[i:j + 1])].append((d, i))
    gone = collections.defaultdict(set)
    for run, places in runs.items():
        first = min(places)
        for d, i in places:
            if (d, i) != first and (d != first[0] or first[1] + len(run) <= i):
                gone[d] |= {x[0] for x in lines[d][i:i + len(run)]}
    return {d: t if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone[d]) for d, t in docs}


@pytest.mark.parametrize("least", [3, 8])
def test_repeated_lines_match_all_runs(spark, least):
    r = random.Random(5)
    texts = ["\n".join(r.choice(["a b", "c", "d e f", "", "  ", "g h"]) for _ in range(r.randint(1, 9))) for _ in range(60)]
    texts += [None, "", "\n".join(["a b"] * 12)]
    got = {x.doc_id: x.text for x in remove_repeated_lines(table(spark, texts), min_words=least).collect()}
    assert got == brute_lines(list(enumerate(texts)), least)


def test_near_copies_share_a_group(spark, odd):
    base = prose(1, 300).split()
    near = [" ".join(base[:i * 40 + 5] + ["changed"] + base[i * 40 + 6:]) for i in range(6)]
    texts = [" ".join(base), *near, prose(2, 300), prose(3, 300), prose(3, 300), " ".join(base[:150]) + prose(4, 150), "tan", "tan", "kera"]
    got = {x.id: (x.group_id, x.group_size, x.kept) for x in group_near_copies(table(spark, texts)).collect()}
    assert [got[i][0] for i in range(len(texts))] == [0] * 7 + [7, 8, 8, 10, 11, 11, 13]
    assert got[3][1:] == (7, False) and got[0][2] and sum(x[2] for x in got.values()) == 6
    assert group_near_copies(odd).count() == odd.count()
    kept = drop_near_copies(odd)
    assert kept.columns == odd.columns and kept.count() == 4


def test_near_copies_of_one_original_and_in_a_chain(spark):
    r = random.Random(5)
    base = [f"w{i}" for i in range(600)]
    copies = []
    for n in range(80):  # each is like the original, but too far from the other copies
        changed = {i * 50 + r.randrange(45) for i in range(11)}
        copies.append(" ".join(f"c{n}" if i in changed else w for i, w in enumerate(base)))
    chain = [" ".join(f"v{i}" for i in range(n * 20, n * 20 + 300)) for n in range(40)]  # each is like the next one only
    texts = [*copies[:40], " ".join(base), *copies[40:], *chain]
    docs = table(spark, texts)
    rarity = shingle_rarity(docs)
    (part,) = text_slices(pa.array(texts))
    doc, hashes, times = distinct(*shingles(part))
    keys = band_keys(len(texts), doc, hashes, times * rarity.of(hashes))
    a, b = np.triu_indices(len(texts), 1)
    a, b = (x[(keys[a] == keys[b]).any(axis=1)] for x in (a, b))
    alike = similarity(Texts(pa.array(texts).take(pa.array(a))), Texts(pa.array(texts).take(pa.array(b))), rarity) >= 0.8
    group = list(range(len(texts)))
    for i, j in zip(a[alike], b[alike]):
        low, high = sorted((group[i], group[j]))
        group = [low if g == high else g for g in group]
    got = {x.id: x.group_id for x in group_near_copies(docs).collect()}
    assert [got[i] for i in range(len(texts))] == group
    assert set(group[:81]) == {0} and alike.sum() < len(a) / 2


def test_mixture_keeps_to_its_budget(spark, odd):
    rows = [(i, prose(i, 20), "en" if i % 3 else "de", "big" if i < 500 else f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_to_weights(docs, ["lang", "source"], {"lang": {"de": 3.0}}, total=6000, smoothing=0).groupBy("lang", "source").count()
    tokens = {(r.lang, r.source): r["count"] * 20 for r in mixed.collect()}
    total = collections.Counter()
    for (lang, _), n in tokens.items():
        total[lang] += n
    assert abs(total["de"] - 4500) <= 80 and abs(total["en"] - 1500) <= 80
    # Small sources give all they have, four times over; the big one takes what they leave.
    assert tokens["de", "s0"] == 4 * 20 * len([r for r in rows if r[2:] == ("de", "s0")]) or tokens["de", "big"] >= tokens["de", "s0"]
    assert {r.epoch for r in mix_to_weights(docs, ["lang"], total=1e9).collect()} == {1, 2, 3, 4}
    assert mix_to_weights(odd, ["lang", "source"]).columns == [*odd.columns, "epoch"]


def test_mixture_fills_a_leaf_with_one_very_long_document(spark):
    docs = table(spark, [prose(0, 900), *(prose(i, 10) for i in range(1, 11))])
    for seed in range(3):
        for total, want in ((100, 100), (300, 100), (800, 900)):  # the long one is taken where that ends nearer
            mixed = mix_to_weights(docs, ["lang"], total=total, seed=seed).collect()
            assert abs(sum(len(r.text.split()) for r in mixed) - want) <= 100 * (want == 900)


def test_tokens_match_the_library_and_decode_back(spark, odd):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(load_tokenizer())
    r = random.Random(3)
    texts = ["".join(r.choice(" \n\tab'sé<|1.,") for _ in range(r.randint(0, 60))) for _ in range(500)]
    texts += ["a<|endoftext|> b", "x\n <|endoftext|>", "tail ", "日本語" * 90, "!'" * 99 + "s", "ing" * 300]
    texts += ["".join(r.choice(a) for _ in range(400)) for a in ("ther", "0123456789", "=-_", "éè日a") for _ in range(20)]
    # Made-up mixtures of scripts, digits, marks and kinds of white space.
    bits = ["word", "B", "ß", "ɏ", "×", "²", "½", "23", "٣", "'ll", "'", ".", "!?", "<|endoftext|>", "<|", " ", "  ", "\n", "\n\n", "\r\n",
            "\x00", "\x1c", "\x85", "\xa0", "\u3000", "\u200b", "中", "😀", "_", "ʰ", "\u0301", "$$$"]
    texts += ["".join(r.choices(bits, k=r.randint(0, 14))) for _ in range(5000)]
    for leaf in (16, 4096):
        encoder = TextEncoder(load_tokenizer(), leaf=leaf)
        for part in (texts[::2], texts[1::2]):
            ids, offsets = encoder.encode(part)
            for i, text in enumerate(part):
                assert ids[offsets[i]:offsets[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, text
            encoder.forget(500)
    for row in encode_documents(odd, load_tokenizer()).collect():
        assert row.decoded_text == (row.text or "") and row.token_ids == library.encode(row.text or "", add_special_tokens=False).ids


def test_packed_ids_come_back():
    values = np.array([0, 1, 2**60, 2**63 + 5, 7, 2**64 - 1, 0, 0, 3] * 300, np.uint64)
    for ids in (values, values % np.uint64(50_000), values[:0]):
        offsets = np.array([0, 0, min(5, len(ids)), len(ids)])
        words, in_block, blocks = pack(ids, offsets)
        nth = np.arange(len(in_block)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
        assert (unpack(words, in_block, np.minimum(BLOCK, np.repeat(np.diff(offsets), blocks) - nth * BLOCK)) == ids).all()


def test_token_files_hold_documents_in_order(spark, odd, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(load_tokenizer())
    write_token_files(odd, f"{tmp_path}/tokens", load_tokenizer())
    got = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    rows = sorted(odd.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text is not None, r.text or ""))
    start = 0
    for r, want in zip(got, rows, strict=True):
        ids = [*library.encode(want.text or "", add_special_tokens=False).ids, 2]
        assert (r.key, r.start, r.n_tokens, np.frombuffer(r.ids, "<u4").tolist()) == (want.doc_id, start, len(ids), ids)
        start += len(ids)


def test_traits_match_plain_counting():
    r = random.Random(1)
    texts = [None, "", "\n", "a\n", "\na\n\na", *["".join(r.choice("ab é\n\n\t  #") for _ in range(r.randint(0, 40))) for _ in range(900)]]
    got = dict(zip(COUNTS, (np.concatenate(x) for x in zip(*[count_traits(t) for t in text_slices(pa.array(texts))]))))
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [x for x in (text or "").split("\n") if x.strip()]
        runs = collections.defaultdict(list)
        for j in range(len(words) - 2):
            runs[tuple(words[j:j + 3])].append(j)
        repeated = {j + k for v in runs.values() if len(v) > 1 for j in v for k in range(3)}
        want = [len(words), sum(map(len, words)), (text or "").count("#"), len(lines) - len(set(lines)), len(repeated)]
        assert [got[c][i] for c in COUNTS[:5]] == want, text


def labelled(spark):
    good = [prose(i, 80) for i in range(240)]
    bad = [" ".join(f"{w}###" for w in prose(i, 80).split()) for i in range(60)]
    docs = table(spark, good + bad)
    return docs, docs.select("doc_id", (F.col("doc_id") < 240).cast("int").alias("quality"))


def test_quality_is_learned_from_labels(spark, odd):
    docs, labels = labelled(spark)
    rules = fit_quality_rules(docs, labels)
    assert {r.doc_id for r in judge_quality(docs, rules).where("_quality.kept").collect()} == set(range(240))
    model = fit_quality_ranking(docs, labels)
    assert {r.doc_id for r in score_quality(docs, model).where("score >= 0.3").collect()} == set(range(240))
    nothing = labels.where("quality > 5")
    assert learn_rules(np.zeros((0, 9)), np.zeros(0, bool)) == fit_quality_rules(docs, nothing) == []
    scores = score_quality(odd, fit_quality_ranking(docs, nothing)).select("score").collect()
    assert len(scores) == odd.count() and all(0 <= r.score <= 1 for r in scores)


def test_every_labelled_document_counts_for_the_ranking(spark, monkeypatch):
    from eventide.llm import quality_score

    docs, labels = labelled(spark)
    met = []
    learn = quality_score._learn_weights
    monkeypatch.setattr(quality_score, "GROUP", 50)
    monkeypatch.setattr(quality_score, "_learn_weights", lambda groups, borders: met.append(
        groups.selectExpr("sum(size(_group))", "count(*)").first()) or learn(groups, borders))
    model = fit_quality_ranking(docs, labels)
    rows, groups = met[0]
    assert rows == labels.where("crc32(cast(doc_id as string)) % 5 != 0").count() and groups > 1
    assert {r.doc_id for r in score_quality(docs, model).where("score >= 0.3").collect()} == set(range(240))


def test_sums_over_pairs_equal_those_of_single_pairs():
    from eventide.llm.quality_score import pair_sums

    r = np.random.default_rng(3)
    traits, good, borders, weights = r.random((12, 2)), np.arange(12) % 3 > 0, [[0.2, 0.5], [0.4]], np.array([0.3, -1.0, 2.0])
    x = np.column_stack([traits[:, 0] >= 0.2, traits[:, 0] >= 0.5, traits[:, 1] >= 0.4]).astype(float)
    slope, curve = np.zeros(3), np.zeros((3, 3))
    for a in x[good]:
        for b in x[~good]:
            p = 1 / (1 + np.exp(-(a - b) @ weights))
            slope, curve = slope + (1 - p) * (a - b), curve + p * (1 - p) * np.outer(a - b, a - b)
    assert np.allclose(pair_sums(traits, good, borders, weights), [*slope, *curve.ravel(), 32])


def test_languages_are_told_apart(spark, odd):
    other = ["gorp", "blik", "zwarf", "plonk", "drub", "flim", "wug"]
    texts = [prose(i, 40, other if i % 2 else WORDS) for i in range(200)]
    docs = table(spark, texts).withColumn("lang", F.when(F.col("doc_id") % 2 == 0, "aa").otherwise("bb"))
    model = fit_languages(docs.where("doc_id < 150"))
    wrong = identify_language(docs.where("doc_id >= 150"), model).where("_language.lang != lang").count()
    assert wrong == 0
    found = identify_language(odd, model).select("text", "_language.*").collect()
    assert all((r.lang == UNKNOWN) == (not (r.text or "").strip()) for r in found)
    assert identify_language(odd, fit_languages(docs.where("false"))).where(F.col("_language.lang") != UNKNOWN).count() == 0


def test_empty_tables_give_empty_results(spark, tmp_path):
    docs = spark.createDataFrame([], SCHEMA)
    results = [group_exact_copies(docs), group_near_copies(docs), find_personal_data(docs), remove_repeated_lines(docs),
               mix_to_weights(docs, ["lang", "source"]), encode_documents(docs, load_tokenizer()), judge_quality(docs, [])]
    write_token_files(docs, f"{tmp_path}/none", load_tokenizer())
    assert [r.count() for r in (*results, read_token_files(spark, f"{tmp_path}/none"))] == [0] * 8


def test_clashing_column_names_do_no_harm(spark):
    extra = table(spark, [prose(i % 4, 60) for i in range(8)])
    for name in ("row", "id", "body", "words", "n_words", "kind", "name", "start", "score", "lines", "doc", "tokens", "full"):
        extra = extra.withColumn(name, F.lit(name))
    removed = remove_repeated_lines(extra)
    assert removed.columns == [*extra.columns, "removed_lines"] and removed.where("row != 'row' OR doc != 'doc'").count() == 0
    assert group_exact_copies(extra).where("kept").count() == group_near_copies(extra).where("kept").count() == 4
    assert drop_near_copies(extra).where("id = 'id'").count() == 4 and find_personal_data(extra).count() == 8
    assert mix_to_weights(extra, ["lang"]).where("full = 'full'").count() > 0
    assert judge_quality(extra, []).where("n_words = 'n_words'").count() == 8

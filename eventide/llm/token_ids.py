"""Byte-pair encoding and decoding of whole texts, exact for texts of any length.

``encode`` adds the token ids of a text column and ``decode`` turns ids back
into text, both with a tokenizer file of the ``tokenizers`` library.  A text is
cut before spaces, where no token can cross, and each distinct piece and word is
encoded once per worker.  A stretch that has no such cut (a page of digits, a base64
blob, a language without spaces) goes through tree concatenation: its halves
are encoded in parallel, and around each join a growing window is encoded anew
until its first and last token agree with both sides.

Null and empty texts have no tokens.  Special tokens written in a text count as
special tokens, as in the library.
"""

from __future__ import annotations

import ctypes
import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import ship_package
from eventide.sources.tables import read_table

LEAF = 4096            # bytes of unsplit text that are encoded in one go
KEPT_PIECES = 500_000  # distinct pieces a worker remembers before it forgets most of them
FREQUENT_PIECES = 20_000  # those that it keeps for its next task
SLICE = 1 << 22        # characters handled at a time inside an Arrow batch; a piece is looked up once in each


def load_tokenizer(path: str | None = None) -> str:
    """The tokenizer file's content; by default the 50k byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


# Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on.
_SHOWN = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_LETTERS = {b: b for b in _SHOWN} | {b: 0x100 + i for i, b in enumerate(sorted({*range(256)} - {*_SHOWN}))}


WORD_LIST_LETTERS = BYTE_LETTERS | {0: " "}  # for words with zero bytes between them

# White space that holds more than one character, a space among them: no cut is safe inside it.
_SPACE = r"[\pZ\t-\r\x1c-\x1f\x{85}]"
WIDE_SPACE = f"{_SPACE} | {_SPACE}"
# Runs that the tokenizer always takes as one word: Latin letters, digits, marks other than the apostrophe, a line break.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ɏ]+| ?[0-9]+| ?[!-&(-/:-@\[-`{-~]+|(?<!\s)\n(?!\s)")


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given stretches of ``flat`` in a row, and where each of them ends."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - ends + lengths, lengths) + np.arange(total)], ends


def _strings(values: pa.Array) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()  # many times faster than to_pylist()


class TextEncoder:
    """Encodes batches of texts into one flat id array with offsets."""

    def __init__(self, spec: str, leaf: int = LEAF):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.bare = Tokenizer(self.tokenizer.model)  # takes a word as it is, without splitting it
        self.listed = Tokenizer(self.tokenizer.model)  # takes words in byte letters with spaces between them
        self.listed.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.width = np.array([len(self.bare.id_to_token(i) or "") for i in range(self.bare.get_vocab_size())])
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.leaf = leaf
        # Every known piece has a row: its ids are flat[start:start + length].
        self.rows = {"": 0}
        self.starts, self.lengths = np.zeros(1, np.int64), np.zeros(1, np.int64)
        self.flat = np.zeros(0, np.uint32)

    def forget(self, kept: int) -> None:
        """Keep only the pieces that came first, which are mostly the frequent ones."""
        if len(self.starts) <= kept:
            return
        self.rows = {piece: row for piece, row in self.rows.items() if row < kept}
        self.flat = self.flat[:self.starts[kept]].copy()
        self.starts, self.lengths = self.starts[:kept].copy(), self.lengths[:kept].copy()

    def encode(self, texts: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the offset at which each text's ids begin."""
        import pyarrow.compute as pc

        if len(self.starts) > KEPT_PIECES:
            self.forget(KEPT_PIECES // 4)
        texts = pc.fill_null(texts if isinstance(texts, pa.Array) else pa.array(texts, pa.string()), "")
        if not len(texts):
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        wide = pc.match_substring_regex(texts, WIDE_SPACE)
        parts = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        pieces = parts.flatten()
        first = np.concatenate(([0], np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)))
        spaced = np.ones(len(pieces), bool)
        spaced[first[:-1]] = False
        taken = np.zeros(len(pieces), np.int64)
        taken[~spaced] = self._rows_of(_strings(pieces.take(pa.array(first[:-1]))))
        coded = pieces.filter(pa.array(spaced)).dictionary_encode()
        taken[spaced] = self._rows_of(_strings(pc.binary_join_element_wise(" ", coded.dictionary, "")))[coded.indices.to_numpy()]
        odd = np.flatnonzero(wide.to_numpy(zero_copy_only=False))
        if len(odd):
            own = np.split(taken, first[1:-1])
            for i in odd.tolist():
                own[i] = self._rows_of(re.findall(r"\s*\S+|\s+\Z", texts[i].as_py()))
            taken, first = np.concatenate(own), np.concatenate(([0], np.cumsum([len(x) for x in own])))
        ids, ends = _gather(self.flat, self.starts[taken], self.lengths[taken])
        return ids, np.concatenate(([0], ends))[first]

    def _rows_of(self, pieces: list[str]) -> np.ndarray:
        """The row of each piece; new pieces are encoded first."""
        known = self.rows.get
        rows = np.fromiter(map(known, pieces, repeat(-1)), np.int64, len(pieces))
        new = np.flatnonzero(rows < 0).tolist()
        if new:
            self._learn(dict.fromkeys([pieces[i] for i in new]))
            rows[new] = [self.rows[pieces[i]] for i in new]
        return rows

    def _learn(self, pieces: dict[str, None]) -> None:
        together = "\n".join(pieces)
        special = [name for name in self.special if name in together]
        words, mixed, joined, leaf = {}, [], {}, self.leaf
        for piece in pieces:
            if not special and piece[1:].isalpha() and len(piece) <= leaf and (piece[0] == " " or piece[0].isalpha()):
                words[piece] = None  # a run of letters is one word to the tokenizer
            elif len(piece) > leaf or special and any(name in piece for name in special):
                mixed.append(piece)
            else:
                own = PLAIN_WORD.findall(piece)
                if "".join(own) != piece:
                    mixed.append(piece)
                elif len(own) == 1:
                    words[piece] = None
                else:
                    joined[piece] = own
        parts = list(chain.from_iterable(joined.values()))
        words.update(dict.fromkeys(set(parts).difference(self.rows)))
        self._encode_words(list(words))
        self._encode_mixed(mixed)
        if joined:
            taken = np.fromiter(map(self.rows.__getitem__, parts), np.int64, len(parts))
            ids, ends = _gather(self.flat, self.starts[taken], self.lengths[taken])
            self._add(joined, ids, np.diff(ends[np.cumsum(list(map(len, joined.values()))) - 1], prepend=0))

    def _add(self, pieces: Iterable[str], ids: np.ndarray, lengths: np.ndarray) -> None:
        self.rows.update(zip(pieces, range(len(self.starts), len(self.starts) + len(lengths))))
        self.starts = np.concatenate((self.starts, len(self.flat) + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.flat = np.concatenate((self.flat, ids.astype(np.uint32)))

    def _encode_words(self, words: list[str]) -> None:
        """Encode words a thousand at a time; the tokens' widths tell where each word ends."""
        if not words:
            return
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # short pieces: the tasks use the cores
        listed = "\0".join(words).encode().decode("latin-1").translate(WORD_LIST_LETTERS).split(" ")
        groups = [" ".join(listed[a:a + 1000]) for a in range(0, len(listed), 1000)]
        ids = np.concatenate([np.array(e.ids, np.int64) for e in self.listed.encode_batch_fast(groups)])
        ends = np.searchsorted(np.cumsum(self.width[ids]), np.cumsum([len(w) for w in listed])) + 1
        self._add(words, ids, np.diff(ends, prepend=0))

    def _encode_mixed(self, pieces: list[str]) -> None:
        if not pieces:
            return
        short = [p for p in pieces if len(p) <= self.leaf]
        known = dict(zip(short, self.tokenizer.encode_batch_fast(short, add_special_tokens=False)))
        found = [known[p].ids if p in known else self._encode_unsplit(p) for p in pieces]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        self._add(pieces, np.fromiter((i for x in found for i in x), np.int64, int(lengths.sum())), lengths)

    def _encode_unsplit(self, text: str) -> list[int]:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        ids: list[int] = []
        names = "|".join(map(re.escape, self.special))
        for part in re.split(f"({names})", text) if names else [text]:
            if part in self.special:
                ids.append(self.special[part])
            elif part:
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                    ids += self.concatenate(word)
        return ids

    def concatenate(self, word: str) -> list[int]:
        """Ids of one unsplittable word, given in the vocabulary's byte letters."""
        parts = 1 << max(0, (len(word) - 1) // self.leaf).bit_length()
        cuts = [len(word) * i // parts for i in range(parts + 1)]
        level = [e.ids for e in self.bare.encode_batch([word[a:b] for a, b in zip(cuts, cuts[1:])])]
        while len(level) > 1:
            level = [self._join(a, b) for a, b in zip(level[::2], level[1::2])]
        return level[0]

    def _join(self, left: list[int], right: list[int]) -> list[int]:
        # Neighbouring tokens that are right for their own text are right in the
        # whole, so one token in common on each side makes the join exact.
        reach = 4
        while True:
            a, b = left[-reach:], right[:reach]
            window = self.bare.encode("".join(map(self.bare.id_to_token, a + b))).ids
            if (reach >= len(left) or window[0] == a[0]) and (reach >= len(right) or window[-1] == b[-1]):
                return left[:-reach] + window + right[reach:]
            reach *= 2


class TextDecoder:
    """Turns token ids back into text through a table of each token's bytes."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(spec)
        letters = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
        names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        self.tokens = [n.encode() if n in special else bytes(map(letters.__getitem__, n)) for n in names]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.tokens.__getitem__, ids.tolist())).decode("utf-8", "replace")


_KEPT: dict[tuple[type, int], object] = {}


def kept(kind: type, spec: str):
    """One encoder or decoder per worker process, reused by its later tasks."""
    key = (kind, hash(spec))
    if key not in _KEPT:
        _KEPT[key] = kind(spec)
    return _KEPT[key]


def free_memory() -> None:
    """Hand memory that Arrow and the C library keep for later back to the machine, which other tasks share."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices(lengths: np.ndarray, most: int = SLICE) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``most`` characters, a longer row on its own."""
    if not len(lengths):
        return
    group = np.cumsum(lengths) // most
    cuts = np.flatnonzero(np.diff(group)) + 1
    yield from zip([0, *cuts.tolist()], [*cuts.tolist(), len(lengths)])


def encode_slices(encoder: TextEncoder, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and offsets for one slice of an Arrow text column after the other."""
    import pyarrow.compute as pc

    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    for a, b in slices(lengths):
        yield encoder.encode(texts[a:b])


def encode_task(spec: str, batches: Iterator[pa.Array]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and offsets of all slices of a task's batches; afterwards the worker's memory is freed."""
    encoder = kept(TextEncoder, spec)
    for texts in batches:
        yield from encode_slices(encoder, texts)
    encoder.forget(FREQUENT_PIECES)
    free_memory()


def _lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))


def encode(text: Column | str, spec: str) -> Column:
    """Token ids (``array<int>``) of a text column."""
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids, offsets in encode_task(spec, batches):
            yield _lists(ids, offsets)

    return ids_of(text)


def decode(ids: Column | str, spec: str) -> Column:
    """Text of a token id column; special tokens are written out, null gives an empty text."""
    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = kept(TextDecoder, spec)
        for lists in batches:
            yield pa.array(["" if x.values is None else decoder.decode(x.values.to_numpy(zero_copy_only=False)) for x in lists],
                           pa.string())

    return text_of(ids)


def encode_documents(docs: DataFrame, spec: str, text: str = "text", ids: str = "token_ids",
                     decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with the ids of every text and the text decoded from them.

    Columns already named like the two results are replaced.  Both steps share
    one pass, so a task needs one Python worker.
    """
    ship_package(docs.sparkSession)

    @F.arrow_udf("ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = kept(TextDecoder, spec)
        for found, offsets in encode_task(spec, batches):
            again = [decoder.decode(found[a:b]) for a, b in zip(offsets, offsets[1:])]
            yield pa.StructArray.from_arrays([_lists(found, offsets), pa.array(again, pa.string())], ["ids", "decoded"])

    rows = docs.select(F.struct("*").alias("_row"), both(text).alias("_tokens"))
    return rows.select(*[F.col("_row")[c].alias(c) for c in docs.columns if c not in (ids, decoded)],
                       F.col("_tokens.ids").alias(ids), F.col("_tokens.decoded").alias(decoded))


def document_token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of tokens and digests of its ids and of the text decoded from them."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return encode_documents(docs, load_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"))

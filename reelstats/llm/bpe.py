"""Byte-pair encoding of whole corpora by walking a trie of distinct words.

A vocabulary file of the ``tokenizers`` library (BPE with word ends over
bytes) fixes the tokens. The encoding of a word can be read off its prefixes:
the last token of every prefix is the one vocabulary entry ending there that
the merges leave standing beside the last token of the prefix before it. So a
depth-first walk over the trie of distinct words settles each shared prefix at
most once, and a word's tokens are found by stepping back from its last state.

The trie is kept as its words in sorted order, in which the walk is a single
pass: the states of the common prefix with the word before stay on the stack.
"""

from __future__ import annotations

import gc
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tiktoken import Encoding
from tokenizers import Tokenizer

from reelstats.llm.text import text_runs

END = "</w>"
_LAST = float("inf")


def default_vocabulary() -> str:
    """``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, small enough to send to every task."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {b: chr(b) for b in printable}
    others = (b for b in range(256) if b not in letters)
    return [letters[b] for b in sorted(letters | {b: letters.setdefault(b, chr(256 + i)) for i, b in enumerate(others)})]


class WordEncoder:
    """Encodes and decodes texts exactly as the ``tokenizers`` library does with the same file.

    ``encode`` adds no special tokens, but finds those written out in a text.
    Encodings of white-space separated chunks are remembered, up to
    ``most_chunks`` of them, after which the memory starts afresh.
    """

    def __init__(self, vocabulary: str, most_chunks: int = 1_000_000):
        spec = json.loads(vocabulary)
        library = Tokenizer.from_str(vocabulary)
        self._normalize, self._pieces = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self._ids = spec["model"]["vocab"]
        self._merged: dict[tuple[int, int], int] = {}
        size = max([*self._ids.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self._made, self._left, self._right = [-1] * size, [-1] * size, [-1] * size
        for rank, (a, b) in enumerate(spec["model"]["merges"]):
            left, right, token = self._ids[a], self._ids[b], self._ids[a + b]
            self._merged[left, right] = rank
            self._made[token], self._left[token], self._right[token] = rank, left, right
        self._longest = max(map(len, self._ids))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._cut = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        self._strings = [""] * size
        for token, i in (self._ids | self._special).items():
            self._strings[i] = token
        self._letters = {i: c for i, c in enumerate(byte_letters())}
        self._ascii = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+")
        self._beside: dict[tuple[int, int], bool] = {}
        self._whole: dict[int, bool] = {}
        self._known: dict[str, bytes] = {"": b""}
        self._most = most_chunks

    def _stands_beside(self, a: int, b: int) -> bool:
        """Whether the merges never join anything across the border between tokens ``a`` and ``b``.

        Steps back through the merges that made both tokens; a joint merge
        counts if it comes before either side is used up (the left of two
        equal merges comes first).
        """
        if (known := self._beside.get((a, b))) is not None:
            return known
        x, y, x_until, y_until, made = a, b, _LAST, _LAST, self._made
        while True:
            rank = self._merged.get((x, y), _LAST)
            if rank < x_until and rank <= y_until and rank != _LAST:
                good = False
                break
            if made[x] < 0 and made[y] < 0:
                good = True
                break
            if made[x] > made[y]:
                x_until, x = made[x], self._right[x]
            else:
                y_until, y = made[y], self._left[y]
        self._beside[a, b] = good
        return good

    def _survives(self, token: int) -> bool:
        """Whether the merges turn the token's own letters into that token."""
        if (known := self._whole.get(token)) is None:
            a, b = self._left[token], self._right[token]
            known = self._made[token] < 0 or self._survives(a) and self._survives(b) and self._meets(a, b)
            self._whole[token] = known
        return known

    def _meets(self, a: int, b: int) -> bool:
        """Whether ``a`` and ``b`` both come to stand whole before they are merged."""
        rank = self._merged.pop((a, b))
        try:
            self._beside.pop((a, b), None)
            return self._stands_beside(a, b)
        finally:
            self._merged[a, b] = rank
            self._beside.pop((a, b), None)

    def encode_words(self, distinct: Iterable[str]) -> dict[str, list[int]]:
        """Token ids of every byte-level word, by one depth-first walk over their trie."""
        ids, known, longest = self._ids.get, self._beside.get, self._longest
        path: list[tuple[int, int] | None] = []

        def last_token(word: str) -> tuple[int, int]:
            """The word's last token and where it starts; settles the states of ``path`` that this takes."""
            text, length = word + END, len(word)
            start, stop = max(0, length - longest), len(text)
            waiting = []  # longer prefixes, each at the start whose state it needs
            while True:
                if start == length:
                    raise ValueError(f"the vocabulary has no token for the end of {text[:stop]!r}")
                if (token := ids(text[start:stop])) is not None and self._survives(token):
                    good = True
                    if start:
                        if (state := path[start - 1]) is None:
                            waiting.append((start, length, stop))
                            length = stop = start
                            start = max(0, length - longest)
                            continue
                        if (good := known((state[0], token))) is None:
                            good = self._stands_beside(state[0], token)
                    if good:
                        if not waiting:
                            return token, start
                        path[length - 1] = token, start
                        start, length, stop = waiting.pop()
                        continue
                start += 1

        out, before = {}, ""
        for word in sorted(distinct):
            stem = word[:-1]
            shared = len(before) if stem.startswith(before) else len(os.path.commonprefix((before, stem)))
            path[shared:] = [None] * (len(stem) - shared)
            token, start = last_token(word)
            tokens = [token]
            while start:
                token, start = path[start - 1]
                tokens.append(token)
            out[word], before = tokens[::-1], stem
        return out

    def _cut_chunk(self, chunk: str) -> list[str | int]:
        """Byte-level words of a chunk; ids for special tokens written out in it."""
        if self._cut and "<" in chunk and len(parts := self._cut.split(chunk)) > 1:
            return [x for p in parts if p for x in ([self._special[p]] if p in self._special else self._cut_chunk(p))]
        if chunk.isascii() and chunk.isprintable():
            return [chunk.lower()] if chunk.isalpha() else self._ascii.findall(chunk.lower())
        chunk = self._normalize(chunk)
        if chunk.isalpha():
            return [chunk.encode().decode("latin-1").translate(self._letters)]
        return [piece for piece, _ in self._pieces(chunk)]

    def _learn(self, chunks: set[str]) -> None:
        if len(self._known) > self._most:
            self._known = {"": b""}
            self._beside.clear()
        known = self._known
        cut = {c: self._cut_chunk(c) for c in chunks if c not in known}
        words = {p for pieces in cut.values() for p in pieces if type(p) is str}
        # Plain lower-case words are often known already, as chunks of their own.
        of = {w: known[w] for w in words if w in known and w.isascii() and w.isalpha()}
        of |= {w: array("I", ids).tobytes() for w, ids in self.encode_words(words - of.keys()).items()}
        for chunk, pieces in cut.items():
            known[chunk] = b"".join([of[p] if type(p) is str else array("I", (p,)).tobytes() for p in pieces])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; none for null."""
        chunks = [(t or "").replace("\n", " ").split(" ") for t in texts]
        fresh = set().union(*chunks) if chunks else set()
        if not fresh <= self._known.keys():
            collecting = gc.isenabled()
            gc.disable()  # many small objects, none in a cycle
            try:
                self._learn(fresh)
            finally:
                if collecting:
                    gc.enable()
        return [b"".join(map(self._known.__getitem__, c)) for c in chunks]

    def decode(self, ids: bytes) -> str:
        """Text of little-endian 32-bit ids, special tokens included: tokens joined by spaces."""
        return " ".join(map(self._strings.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _latin_words() -> re.Pattern:
    """Words of a lower-cased text of Latin letters, digits, signs and spaces, as the vocabulary's library cuts them."""
    kinds: dict[str, str] = {"L": "", "N": ""}
    for c in map(chr, range(0x21, 0x300)):
        kind = unicodedata.category(c)[0]
        kinds[kind] = kinds.get(kind, "") + re.escape(c)
    letters, digits = kinds["L"], kinds["N"]
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{digits}]|[^ \\t\\n\\r{letters}{digits}]+")


class MergingEncoder(WordEncoder):
    """A ``WordEncoder`` that leaves plain Latin texts to ``tiktoken``, whole; for where only the tokens count.

    That library joins any two neighbours that make up a token, the one of
    lowest rank first. A space stands for the end of a word: it is in no word
    and joins the last byte before anything else does. Tokens that the merges
    never bring about are left out. Other texts, and those with special tokens
    written out, are encoded word by word; few of their words are remembered.
    """

    def __init__(self, vocabulary: str, most_chunks: int = 100_000):
        super().__init__(vocabulary, most_chunks)
        byte_of = {letter: bytes([b]) for b, letter in enumerate(byte_letters())}
        merged = sorted((i for i in self._ids.values() if self._made[i] >= 0 and self._survives(i)), key=self._made.__getitem__)
        order = [*byte_of, *(letter + END for letter in byte_of), *map(self._strings.__getitem__, merged)]

        def spelled(token: str) -> bytes:
            return b"".join(map(byte_of.__getitem__, token.removesuffix(END))) + b" " * token.endswith(END)

        self._library = Encoding("words", pat_str="[^ ]+ ", mergeable_ranks={spelled(t): i for i, t in enumerate(order)}, special_tokens={})
        self._id_of = np.array([self._ids[token] for token in order], "<u4")
        self._odd = re.compile("[^\t\n\r -~\u00a1-\u0239]")
        self._latin = _latin_words()

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian unsigned 32-bit integers; none for null."""
        return [self._encode_plain(t) if t and "<|" not in t and not self._odd.search(t) else super(MergingEncoder, self).encode([t])[0] for t in texts]

    def _encode_plain(self, text: str) -> bytes:
        words = self._latin.findall(text.lower())
        words.append("")
        return self._id_of[np.array(self._library.encode_ordinary(" ".join(words)), np.int64)].tobytes()


@lru_cache(maxsize=1)
def merging_encoder(vocabulary: str) -> MergingEncoder:
    """The encoder of this process, where only the tokens count."""
    return MergingEncoder(vocabulary)


@lru_cache(maxsize=1)
def encoder(vocabulary: str) -> WordEncoder:
    """The encoder of this process, which remembers its words from task to task."""
    return WordEncoder(vocabulary)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``).

    ``vocabulary`` is the text of the vocabulary file. ``ids`` holds the
    text's tokens as little-endian unsigned 32-bit integers, ``decoded`` the
    text that they decode to. Null and empty texts have no tokens and decode
    to an empty text.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(sent.value)
        for batch in text_runs(batches):
            ids = own.encode(batch.column("text").to_pylist())
            decoded = pa.array(map(own.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(encode, "doc_id long, ids binary, decoded string")

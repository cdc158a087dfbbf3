"""Alignment of the tokens that two tokenizers cut the same texts into.

Byte offsets at which tokens of both end cut a text into the smallest groups
that both spell alike. Tokens of a group are linked, each of the one tokenizer
with each of the other, and a pair of token ids counts the documents that link
it anywhere. So a pair's count tells how established it is, as needed to carry
embeddings or log probabilities over from one vocabulary to the other.

The first tokenizer is a byte-level BPE of the ``tokenizers`` library, the
second a ``sentencepiece`` model, which puts a space before the text itself;
both read the text with that space.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from reelstats.llm.bpe import byte_letters
from reelstats.llm.text import text_runs

_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_RUN_CHARS = 2 << 20
_ID_BITS = 20

ALIGNED = (
    "run long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, linked binary, times binary, "
    "at long, a int, b int, documents long"
)


class _Tokenizer:
    """Ids of texts, and the bytes that every id stands for."""

    def __init__(self, encode: Callable[[list[str]], Iterable[list[int]]], spelled: list[bytes]):
        self.encode = lambda texts: (np.array(ids, np.int32) for ids in encode(texts))
        self.spelled = pa.array(spelled, pa.binary())

    def bytes_of(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The joined bytes of ``ids``, and where each of them ends."""
        joined = self.spelled.take(pa.array(ids))
        ends = np.frombuffer(joined.buffers()[1], np.int32)[1 : len(ids) + 1]
        return b"" if joined.buffers()[2] is None else joined.buffers()[2].to_pybytes(), ends


def byte_level_tokenizer(vocabulary: str) -> _Tokenizer:
    """The tokenizer of a byte-level vocabulary file's text; special tokens written in a text are plain text.

    Merges must be numbered in the order of their token ids, as they are in
    vocabularies of this kind.
    """
    spec = json.loads(vocabulary)
    letters = {letter: byte for byte, letter in enumerate(byte_letters())}
    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in spec["model"]["vocab"].items() if token not in special}
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    library = Encoding("byte-level", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})
    return _Tokenizer(lambda texts: (library.encode_ordinary(" " + t) for t in texts), spelled)


def piece_tokenizer(model: bytes) -> _Tokenizer:
    """The tokenizer of a ``sentencepiece`` model file's content."""
    library = SentencePieceProcessor(model_proto=model)
    spelled = [
        bytes([int(piece[3:5], 16)]) if library.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(map(library.id_to_piece, range(library.get_piece_size())))
    ]
    return _Tokenizer(lambda texts: library.encode(texts, num_threads=1), spelled)


@lru_cache(maxsize=1)
def _tokenizers(vocabulary: str, model: bytes) -> tuple[_Tokenizer, _Tokenizer, pa.Array]:
    """Both tokenizers of this process, and the decimal ids with what may follow each in a text of groups."""
    a, b = byte_level_tokenizer(vocabulary), piece_tokenizer(model)
    written = [f"{i}{after}" for side, marks in ((a, ",|"), (b, (",", ";", ""))) for after in marks for i in range(len(side.spelled))]
    return a, b, pa.array(written, pa.string())


def common_ends(ends_a: list[int], ends_b: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places in both lists of the values that both have, in ascending order; neither list repeats a value."""
    at_a, at_b = dict(zip(ends_a, count())), dict(zip(ends_b, count()))
    common = sorted(at_a.keys() & at_b.keys())
    return tuple(np.fromiter(map(at.__getitem__, common), np.int64, len(common)) for at in (at_a, at_b))


def _flat(lists: list[np.ndarray]) -> np.ndarray:
    return np.concatenate(lists).astype(np.int64) if lists else np.empty(0, np.int64)


def _starts(sizes: np.ndarray) -> np.ndarray:
    return np.cumsum(sizes) - sizes


def _distinct(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's distinct ids in ascending order, and how often each occurs in it."""
    keys = group << _ID_BITS | ids
    keys.sort(kind="stable")  # nearly sorted already
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), keys[1:] != keys[:-1])))
    return keys[first] >> _ID_BITS, keys[first] & (1 << _ID_BITS) - 1, np.diff(np.append(first, len(keys)))


class _Run:
    """The aligned tokens of several texts; texts that a tokenizer doesn't spell as they are have none."""

    def __init__(self, texts: list[str | None], a: _Tokenizer, b: _Tokenizer, written: pa.Array):
        size = len(texts)
        filled = [i for i, t in enumerate(texts) if t]
        kept, ids_a, ids_b, ends_a, ends_b = [], [], [], [], []
        given = [texts[i] for i in filled]
        for i, text, own_a, own_b in zip(filled, given, a.encode(given), b.encode(given)):
            plain = b" " + text.encode("utf-8", "surrogatepass")
            (as_a, until_a), (as_b, until_b) = a.bytes_of(own_a), b.bytes_of(own_b)
            if as_a == plain == as_b:
                at_a, at_b = common_ends(until_a.tolist(), until_b.tolist())
                for to, x in zip((kept, ids_a, ids_b, ends_a, ends_b), (i, own_a, own_b, at_a, at_b)):
                    to.append(x)
        kept = np.array(kept, np.int64)
        sizes_a, sizes_b, sizes = (np.array(list(map(len, x)), np.int64) for x in (ids_a, ids_b, ends_a))
        self.n_a, self.n_b, self.n_groups, self.n_links = (np.zeros(size, np.int64) for _ in range(4))
        self.n_a[kept], self.n_b[kept], self.n_groups[kept] = sizes_a, sizes_b, sizes
        ids_a, ids_b = _flat(ids_a), _flat(ids_b)
        # Where each group ends among all tokens of the run.
        until_a = _flat(ends_a) + np.repeat(_starts(sizes_a), sizes) + 1
        until_b = _flat(ends_b) + np.repeat(_starts(sizes_b), sizes) + 1
        in_a, in_b = np.diff(until_a, prepend=0), np.diff(until_b, prepend=0)
        text_of = np.repeat(kept, sizes)
        np.add.at(self.n_links, text_of, in_a * in_b)
        self._write(size, ids_a, ids_b, in_a, in_b, until_a, until_b, np.cumsum(sizes), written, (len(a.spelled), len(b.spelled)))
        self._link(size, text_of, ids_a, ids_b, in_a, in_b)

    def _write(self, size, ids_a, ids_b, in_a, in_b, until_a, until_b, last, written, most) -> None:
        """``groups``: the ids of every text's groups, like ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(len(ids_a) + len(ids_b), np.int32)
        token_a, token_b = ids_a.copy(), ids_b + 2 * most[0]
        token_a[until_a - 1] += most[0]
        token_b[until_b - 1] += most[1]
        token_b[until_b[last - 1] - 1] += most[1]
        codes[np.arange(len(ids_a)) + np.repeat(until_b - in_b, in_a)] = token_a
        codes[np.arange(len(ids_b)) + np.repeat(until_a, in_b)] = token_b
        joined = written.take(pa.array(codes))
        ends = np.concatenate(([0], np.frombuffer(joined.buffers()[1], np.int32)[1 : len(codes) + 1])).astype(np.int32)
        offsets = ends[np.concatenate(([0], np.cumsum(self.n_a + self.n_b)))]
        self.groups = pa.StringArray.from_buffers(size, pa.py_buffer(offsets), joined.buffers()[2] or pa.py_buffer(b""))

    def _link(self, size, text_of, ids_a, ids_b, in_a, in_b) -> None:
        """``a, b, documents``: the distinct pairs of the run; ``linked, times``: each text's places among them, and how often."""
        groups = np.arange(len(in_a))
        group, a, times_a = _distinct(np.repeat(groups, in_a), ids_a)
        group_b, b, times_b = _distinct(np.repeat(groups, in_b), ids_b)
        sizes = np.bincount(group_b, minlength=len(groups))
        beside = sizes[group]
        left = np.repeat(np.arange(len(a)), beside)
        right = np.arange(len(left)) - np.repeat(_starts(beside) - _starts(sizes)[group], beside)
        at, pairs = pd.factorize(a[left] << _ID_BITS | b[right])
        self.a, self.b = pairs >> _ID_BITS, pairs & (1 << _ID_BITS) - 1
        # Texts come in order, so their pairs stay together.
        of, own = pd.factorize(text_of[group[left]] * max(1, len(pairs)) + at)
        text, place = np.divmod(own, max(1, len(pairs)))
        times = np.bincount(of, times_a[left] * times_b[right], len(own)).astype("<u4")
        self.documents = np.bincount(place, minlength=len(pairs))
        cuts = np.concatenate(([0], np.cumsum(np.bincount(text, minlength=size)))).astype(np.int32) * 4
        self.linked, self.times = (
            pa.BinaryArray.from_buffers(pa.binary(), size, [None, pa.py_buffer(cuts), pa.py_buffer(x.astype("<u4").tobytes())])
            for x in (place, times)
        )


def align_tokens(docs: DataFrame, vocabulary: str, model: bytes) -> DataFrame:
    """The token groups of every row of ``docs`` (``doc_id, text``), with the pairs of ids that they link.

    ``vocabulary`` is the text of the byte-level vocabulary file, ``model`` the
    content of the ``sentencepiece`` file. The result (``ALIGNED``) has two
    kinds of rows, joined by the number ``run`` of the texts aligned together:

    * one per document, ``at`` null: numbers of tokens (``n_a, n_b``), groups
      and links, the token ids of the ``groups`` like ``a1,a2|b1;a3|b2,b3``, and
      ``linked``: which of the run's pairs the document links, each ``times``
      over (both little-endian unsigned 32-bit integers);
    * one per pair of token ids in the run, numbered by ``at``: ``a, b`` and the
      number of the run's ``documents`` that link it.

    Null and empty texts, and those that a tokenizer changes, have no tokens.
    Runs are numbered as they are read, so store the result before using it
    twice.
    """
    context = docs.sparkSession.sparkContext
    sent_vocabulary, sent_model = context.broadcast(vocabulary), context.broadcast(model)
    schema = pa.schema(
        [(n, {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}[t]) for n, t in map(str.split, ALIGNED.split(", "))]
    )

    def rows(size: int, **columns: pa.Array | np.ndarray) -> pa.RecordBatch:
        arrays = [pa.array(columns[f.name]).cast(f.type) if f.name in columns else pa.nulls(size, f.type) for f in schema]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, written = _tokenizers(sent_vocabulary.value, sent_model.value)
        numbers = count(TaskContext.get().partitionId() << 33)
        for batch in text_runs(batches, _RUN_CHARS):
            of = _Run(batch.column("text").to_pylist(), a, b, written)
            run = next(numbers)
            per_text = {name: getattr(of, name) for name in ("n_a", "n_b", "n_groups", "n_links", "groups", "linked", "times")}
            yield rows(len(batch), run=np.full(len(batch), run), doc_id=batch.column("doc_id"), **per_text)
            size = len(of.a)
            yield rows(size, run=np.full(size, run), at=np.arange(size), a=of.a, b=of.b, documents=of.documents)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``a, b, documents, is_best`` for every linked pair of ids in ``align_tokens``' result.

    ``documents`` counts the documents that link the pair; ``is_best`` says that
    no other pair of the same ``a`` has more. One ``a`` has as many pairs as the
    second vocabulary has ids, at most.
    """
    counts = aligned.where(F.col("at").isNotNull()).groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    return counts.withColumn("is_best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def link_counts(aligned: DataFrame) -> DataFrame:
    """``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum`` for every document, and any column added to ``aligned``.

    ``aligned`` is the stored result of ``align_tokens``. ``n_best`` counts the
    links whose pair ``is_best``; ``count_sum`` adds up the counts of all links.
    Every run asks once for each of its pairs, so no row is sent for a link.
    """
    pairs = aligned.where(F.col("at").isNotNull()).select("run", "at", "a", "b")
    answers = pairs.join(pair_counts(aligned), ["a", "b"]).select(F.col("run").alias("asked"), "at", "documents", "is_best")
    inner = {name for name in ALIGNED.replace(",", "").split()[::2] if name not in ("doc_id", "n_a", "n_b", "n_groups", "n_links")}
    given = [c for c in aligned.columns if c not in inner]
    texts = aligned.where(F.col("at").isNull()).select("run", "linked", "times", *given)

    def add_up(texts: pa.Table, answers: pa.Table) -> pa.Table:
        documents, best = np.zeros(len(answers), np.int64), np.zeros(len(answers), np.int64)
        at = answers["at"].to_numpy()
        documents[at], best[at] = answers["documents"].to_numpy(), answers["is_best"].to_numpy()
        sums = []
        for linked, times in zip(texts["linked"].to_pylist(), texts["times"].to_pylist()):
            at, times = np.frombuffer(linked, "<u4"), np.frombuffer(times, "<u4").astype(np.int64)
            sums.append((int(best[at] @ times), int(documents[at] @ times)))
        n_best, count_sum = (pa.array([s[i] for s in sums], pa.int64()) for i in (0, 1))
        return texts.select(given).append_column("n_best", n_best).append_column("count_sum", count_sum)

    types = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in given)
    return texts.groupBy("run").cogroup(answers.groupBy("asked")).applyInArrow(add_up, f"{types}, n_best long, count_sum long")

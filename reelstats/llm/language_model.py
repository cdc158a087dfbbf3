"""Interpolated modified Kneser-Ney bigram model: counted by Spark, mapped by its workers.

Tasks count the word pairs of their texts and send them, as arrays of hashes,
to the shard of the pair's first word. A shard adds them up and writes sorted
hash arrays (``hash_tables``) of pair counts and of what a first word's
followers look like; continuation counts go on to the shard of the second
word. A first word so common that its followers could fill a shard is spread
over all of them. Nothing is pruned, so the tables grow with the corpus; they
are never loaded, only looked up through memory maps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.hash_tables import HashTable, write_shard
from reelstats.llm.text import mixed, text_runs, word_hashes, words
from reelstats.session import run_folder

_START, _END = np.uint64(1), np.uint64(2)
_SHARD_TOKENS = 3_000_000  # a task that adds up a shard takes about 80 bytes for each


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every token and of the one before it, and each text's number of tokens; a text ends with an end token."""
    hashes = [np.append(word_hashes(words(t.as_py())), _END) for t in batch.column("text")]
    sizes = np.array([len(h) for h in hashes])
    each = np.concatenate(hashes)
    before = np.roll(each, 1)
    before[np.cumsum(sizes) - sizes] = _START
    return before, each, sizes


def _summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sum of their rows of values, and where each key first stood."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate((np.ones(min(1, len(keys)), bool), ordered[1:] != ordered[:-1])))
    return ordered[first], np.add.reduceat(values[order], first, axis=0) if len(first) else values[:0], order[first]


def _times(counts: np.ndarray) -> np.ndarray:
    """How many counts are 1, 2, 3 and 4."""
    return np.array([(counts == i).sum() for i in (1, 2, 3, 4)], np.int64)


def _followers(counts: np.ndarray) -> np.ndarray:
    """For pair counts of one word each: the count, and whether it is 1, 2, or 3 and more."""
    return np.column_stack((counts, counts == 1, counts == 2, counts >= 3)).astype(np.int64)


def discounts(times: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off counts of 0, 1, 2, and 3 or more, from how many counts are 1 to 4.

    Where a corpus is too small to tell, half a count is taken off.
    """
    n = [float(x) for x in times]
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    off = [i + 1 - (i + 2) * y * n[i + 1] / n[i] if n[i] and n[i + 1] else 0.5 for i in range(3)]
    return np.array([0.0, *(min(max(d, 0.05), i + 0.95) for i, d in enumerate(off))])


@dataclass(frozen=True)
class LanguageModel:
    """Where the counts lie, and the few numbers that all texts share."""

    folder: str
    shards: int
    tokens: int
    vocabulary: int
    pair_times: list[int]
    word_times: list[int]
    word_followers: list[int]
    spread: list[int] = field(repr=False)


def _pair_shard(before: np.ndarray, pair: np.ndarray, spread: np.ndarray, shards: int) -> np.ndarray:
    return (np.where(np.isin(before, spread), pair, mixed(before)) % np.uint64(shards)).astype(np.int64)


def _common_words(texts: DataFrame) -> tuple[int, list[int]]:
    """Number of tokens, and the words that precede so many of them that one shard should not hold their pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches):
            keys, counts = np.unique(_tokens(batch)[0], return_counts=True)
            large = counts * 1000 >= counts.sum()
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *keys[large].view(np.int64).tolist()], pa.int64()), pa.array([counts.sum(), *counts[large]])], ["word", "n"]
            )

    found = texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    rows = found.where(F.col("word").isNull() | (F.col("n") > _SHARD_TOKENS // 4)).collect()  # four words a shard at most
    return sum(r.n for r in rows if r.word is None), [r.word for r in rows if r.word is not None]


def count_pairs(docs: DataFrame) -> LanguageModel:
    """The model of all texts of ``docs`` (``text``; null counts as empty), written below the checkpoint folder."""
    texts = docs.select(F.col("text").cast("string"))
    tokens, common = _common_words(texts)
    shards = -(-tokens // _SHARD_TOKENS) or 1
    folder = run_folder(docs.sparkSession, "language-model")
    spread = np.array(common, np.int64).view(np.uint64)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_runs(batches):
            before, each, _ = _tokens(batch)
            key, counts, at = _summed(mixed(before, each), np.ones(len(each), np.uint32))
            before, each = before[at], each[at]
            shard = _pair_shard(before, key, spread, shards)
            order = np.lexsort((before, shard))
            parts = [p for p in np.split(order, np.flatnonzero(np.diff(shard[order])) + 1) if len(p)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard[p[0]] for p in parts], pa.int64())]
                + [pa.array([x[p].tobytes() for p in parts], pa.binary()) for x in (before, each, counts.astype(np.uint32))],
                ["shard", "before", "each", "counts"],
            )

    def joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[column]])

    def by_shard(keys: np.ndarray, numbers: np.ndarray) -> list[tuple[int, bytes, bytes]]:
        home = (mixed(keys) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(home, kind="stable")
        parts = np.split(order, np.flatnonzero(np.diff(home[order])) + 1)
        return [(int(home[p[0]]), keys[p].tobytes(), numbers[p].astype(np.int64).tobytes()) for p in parts if len(p)]

    def add_pairs(key: tuple, table: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        before, each = joined(table, "before", np.uint64), joined(table, "each", np.uint64)
        keys, counts, at = _summed(mixed(before, each), joined(table, "counts", np.uint32).astype(np.int64))
        before, each = before[at], each[at]
        write_shard(folder, "pairs", shard, keys, counts[:, None].astype(np.uint32 if counts.max() < 1 << 32 else np.int64))
        contexts, followers, _ = _summed(before, _followers(counts))
        common = np.isin(contexts, spread)
        write_shard(folder, "contexts", shard, contexts[~common], followers[~common])
        seen, uses, _ = _summed(each, np.column_stack((counts, np.ones_like(counts))))
        out = [(0, *x) for x in by_shard(seen, uses)] + [(1, *x) for x in by_shard(contexts[common], followers[common])]
        times = [_times(counts).tolist()] + [[0] * 4] * (len(out) - 1)
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
        return pa.table([*columns, pa.array(times, pa.list_(pa.int64()))], ["kind", "shard", "keys", "numbers", "times"])

    def add_words(key: tuple, table: pa.Table) -> pa.Table:
        kind, shard = (k.as_py() for k in key)
        numbers = joined(table, "numbers", np.int64).reshape(-1, 4 if kind else 2)
        keys, numbers, _ = _summed(joined(table, "keys", np.uint64), numbers)
        write_shard(folder, "common-contexts" if kind else "words", shard, keys, numbers)
        uses = numbers[:, 1]
        words_here = [0] * 9 if kind else [len(keys), *_times(uses), *_followers(uses).sum(axis=0)]
        pair_times = np.array(table["times"].to_pylist()).sum(axis=0)
        return pa.table([pa.array([[*map(int, words_here), *map(int, pair_times)]], pa.list_(pa.int64()))], ["totals"])

    numbers = "kind long, shard long, keys binary, numbers binary, times array<long>"
    blocks = texts.mapInArrow(pairs, "shard long, before binary, each binary, counts binary")
    counted = blocks.groupBy("shard").applyInArrow(add_pairs, numbers).groupBy("kind", "shard").applyInArrow(add_words, "totals array<long>")
    totals = list(counted.agg(*(F.sum(F.col("totals")[i]) for i in range(13))).first())
    totals = [int(x or 0) for x in totals]
    return LanguageModel(folder, shards, tokens, totals[0], totals[9:], totals[1:5], totals[5:9], common)


class TextScorer:
    """Scores texts by a counted model."""

    def __init__(self, model: LanguageModel):
        self._model = model
        self._spread = np.array(model.spread, np.int64).view(np.uint64)
        widths = {"pairs": 1, "contexts": 4, "common-contexts": 4, "words": 2}
        self._tables = {name: HashTable(model.folder, name, model.shards, width) for name, width in widths.items()}
        self._pair_off, self._word_off = discounts(np.array(model.pair_times)), discounts(np.array(model.word_times))

    def words(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's count in training and its probability regardless of the token before."""
        m, off = self._model, self._word_off
        found = self._tables["words"].find(tokens, (mixed(tokens) % np.uint64(m.shards)).astype(np.int64))
        even = 1 / (m.vocabulary + 1)  # one more for all unknown words
        total, *groups = m.word_followers
        if not total:
            return found[:, 0], np.full(len(tokens), even)
        return found[:, 0], (found[:, 1] - off[np.minimum(found[:, 1], 3)] + np.dot(off[1:], groups) * even) / total

    def pairs(self, before: np.ndarray, tokens: np.ndarray, alone: np.ndarray) -> np.ndarray:
        """Each token's probability after the token before it; ``alone`` is that regardless of it."""
        shards, off = np.uint64(self._model.shards), self._pair_off
        contexts, of = np.unique(before, return_inverse=True)
        home = (mixed(contexts) % shards).astype(np.int64)
        followers = (self._tables["contexts"].find(contexts, home) + self._tables["common-contexts"].find(contexts, home))[of]
        keys, at, of = np.unique(mixed(before, tokens), return_index=True, return_inverse=True)
        counts = self._tables["pairs"].find(keys, _pair_shard(before[at], keys, self._spread, self._model.shards))[of, 0]
        total = followers[:, 0]
        known = (counts - off[np.minimum(counts, 3)] + followers[:, 1:] @ off[1:] * alone) / np.maximum(total, 1)
        return np.where(total > 0, known, alone)


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, base_score, score`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the base-10 logarithm of the model's probability of the whole
    text with its end, ``base_score`` the same by word counts alone with one
    added to each; ``n_known`` counts the tokens seen in training. A null or
    empty text is its end token. Perplexity is ``10 ** (-score / n_tokens)``.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer, m = TextScorer(sent.value), sent.value
        for batch in text_runs(batches):
            before, each, sizes = _tokens(batch)
            starts = np.cumsum(sizes) - sizes
            distinct, of = np.unique(each, return_inverse=True)
            count, alone = (x[of] for x in scorer.words(distinct))
            base = np.log10((count + 1) / (m.tokens + m.vocabulary + 1))
            full = np.log10(scorer.pairs(before, each, alone))
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, full)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes), *map(pa.array, sums)], ["doc_id", "n_tokens", "n_known", "base_score", "score"]
            )

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(score, "doc_id long, n_tokens long, n_known long, base_score double, score double")

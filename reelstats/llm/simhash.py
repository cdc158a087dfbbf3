"""SimHash fingerprints and groups of near-duplicate documents.

Every bit of a document's 64-bit fingerprint is the majority vote of the
hashes of its word shingles, so near copies differ in few bits. Close pairs
are found by anchor points instead of comparing all fingerprints:

* The fingerprint is cut into three pieces, and of two fingerprints within
  ``max_bits`` some two pieces together differ in at most two thirds of that.
* The anchors of two pieces are pairs of words of the binary Golay code, a
  covering code: any 23 bits lie within 3 bits of exactly one code word.
* Each fingerprint is at home at its nearest anchor and visits every anchor
  within the covering radius plus the threshold, so of two close fingerprints
  the one visits the other's home. Only those that meet are compared.

There are 2**24 anchors for each two pieces, which keeps the meetings few up
to billions of distinct fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.text import words
from reelstats.operators.graph import bipartite_components
from reelstats.session import reliable_checkpoint

_PIECES = ((0, 22), (22, 21), (43, 21))  # first bit and width
_WIDTH, _RADIUS = 23, 3
_GOLAY = 0b110001110101  # generator polynomial of the [23, 12] code
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The text's SimHash over ``shingle``-word shingles, repeats included.

    A text of fewer words is one shingle; one without words has fingerprint 0.
    """
    tokens = words(text)
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[min(shingle, len(tokens)) - 1 :]
    hashes = np.fromiter(
        (xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts.tolist(), last.tolist())), np.uint64, len(last)
    )
    each = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    votes = np.concatenate([np.bincount(each[:, i], minlength=256) @ _BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(2 * votes > len(last)).tobytes(), "big")


def _remainder(word: int) -> int:
    for bit in range(_WIDTH - 1, 10, -1):
        if word >> bit & 1:
            word ^= _GOLAY << bit - 11
    return word


@cache
def _differences(weight: int) -> np.ndarray:
    """For each of the 2048 remainders, the bit patterns of ``weight`` bits that have it (-1: none more)."""
    of_bit = [_remainder(1 << b) for b in range(_WIDTH)]
    found: list[list[int]] = [[] for _ in range(2048)]
    for bits in combinations(range(_WIDTH), weight):
        remainder = pattern = 0
        for b in bits:
            remainder ^= of_bit[b]
            pattern |= 1 << b
        found[remainder].append(pattern)
    out = np.full((2048, max(map(len, found))), -1, np.int64)
    for i, patterns in enumerate(found):
        out[i, : len(patterns)] = patterns
    return out


def _anchors(piece: np.ndarray, reach: int) -> list[np.ndarray]:
    """Code words around 23-bit pieces: the nearest one, then those 1, 2, ... bits beyond the covering radius."""
    remainder = np.zeros(len(piece), np.int64)
    for b in range(_WIDTH):
        remainder ^= (piece >> b & 1) * _remainder(1 << b)
    nearest = np.max([_differences(w).max(axis=1) for w in range(_RADIUS + 1)], axis=0)[remainder][:, None]
    beyond = [_differences(_RADIUS + e)[remainder] for e in range(1, reach + 1)]
    return [np.where(d < 0, -1, piece[:, None] ^ d) for d in (nearest, *beyond)]


def _visits(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    reach = 2 * max_bits // 3
    for batch in batches:
        for at in range(0, batch.num_rows, 2048):
            prints = batch.column("print").slice(at, 2048).to_numpy(zero_copy_only=False).astype(np.int64)
            near = [_anchors(prints >> first & (1 << width) - 1, reach) for first, width in _PIECES]
            for k, (a, b) in enumerate(combinations(range(3), 2)):
                for i in range(reach + 1):
                    for j in range(reach + 1 - i):
                        left, right = near[a][i][:, :, None], near[b][j][:, None, :]
                        row, x, y = np.nonzero((left >= 0) & (right >= 0))
                        anchor = k << 46 | near[a][i][row, x] << 23 | near[b][j][row, y]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchor), pa.array(prints[row]), pa.array(np.full(len(row), i + j == 0))], ["anchor", "print", "home"]
                        )


def close_fingerprints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a < b`` of the distinct longs in column ``print`` that differ in at most ``max_bits`` bits."""
    visits = prints.mapInArrow(lambda batches: _visits(batches, max_bits), "anchor long, print long, home boolean")
    homes = visits.where("home").select("anchor", F.col("print").alias("a"))
    guests = visits.select("anchor", F.col("print").alias("b"))
    # Visits are some hundred times as many rows as their source's size suggests, so they are never broadcast.
    met = homes.join(guests.hint("merge"), "anchor").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    return met.select("a", "b").distinct()


def _fingerprints(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs`` (``doc_id, text``).

    ``fingerprint`` is a long of the 64 bits. Documents are linked when their
    fingerprints differ in at most ``max_bits`` bits, and ``component_id`` is
    the smallest id reachable over links. Texts without words (null, empty)
    all have fingerprint 0 and are linked like any other. Repeated rows
    return repeated results; a null id never names a group unless the group
    has no other.
    """
    prints = reliable_checkpoint(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            lambda batches: _fingerprints(batches, shingle), "doc_id long, print long"
        ),
        "fingerprints",
    )
    # Copies meet here, once for each fingerprint.
    distinct = reliable_checkpoint(prints.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    pairs = reliable_checkpoint(close_fingerprints(distinct.select("print"), max_bits), "close-fingerprints")
    ties = pairs.select(F.col("a").alias("user_id"), F.explode(F.array("a", "b")).alias("movie_id"))
    groups = bipartite_components(ties).where("kind = 'movie'").select(F.col("id").alias("print"), "component")
    grouped = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = grouped.join(smallest, "component").select("print", "component_id")
    return prints.join(named, "print").select("doc_id", F.col("print").alias("fingerprint"), "component_id")

"""Training sequences packed along a space-filling curve.

Each document's tokens are hashed into a short vector of counts, which a fixed
random projection brings down to a few dimensions. The Hilbert curve through
those dimensions puts documents of similar wording close together. Documents
follow one another along the curve, and the stream is cut into sequences of
equal length, so only the very last one can need padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.bpe import merging_encoder
from reelstats.llm.text import text_runs
from reelstats.llm.totals import with_running_totals
from reelstats.session import reliable_checkpoint

_BUCKETS, _DIMENSIONS, _BITS = 512, 4, 10
_PROJECTION = np.random.default_rng(7).normal(size=(_BUCKETS, _DIMENSIONS))


def curve_cells(documents: list[bytes]) -> np.ndarray:
    """Grid cell of every document, given as 32-bit token ids, from its hashed counts."""
    counts = np.zeros((len(documents), _BUCKETS))
    for row, ids in zip(counts, documents):
        buckets = (np.frombuffer(ids, "<u4") * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(55)
        row[:] = np.bincount(buckets.view(np.int64), minlength=_BUCKETS)
    sizes = np.sqrt(counts.sum(axis=1, keepdims=True))  # the lengths of the vectors of square roots
    place = np.tanh(np.sqrt(counts, out=counts) @ _PROJECTION / np.maximum(1.0, sizes))
    return np.minimum((place + 1) * (1 << _BITS - 1), (1 << _BITS) - 1).astype(np.int64)


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of every cell (a row of coordinates below ``2**bits``) on the Hilbert curve."""
    axes = [column.copy() for column in cells.T]
    for level in range(bits - 1, 0, -1):
        low = (1 << level) - 1
        for axis in axes:
            flip = (axis >> level & 1).astype(bool)
            swap = np.where(flip, 0, (axes[0] ^ axis) & low)
            axes[0] ^= np.where(flip, low, swap)
            axis ^= swap
    for before, axis in zip(axes, axes[1:]):
        axis ^= before
    turn = np.zeros_like(axes[0])
    for level in range(bits - 1, 0, -1):
        turn ^= (axes[-1] >> level & 1) * ((1 << level) - 1)
    key = np.zeros_like(turn)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | (axis ^ turn) >> level & 1
    return key


def pack_documents(docs: DataFrame, vocabulary: str, length: int = 4096, end_token: int = 2) -> DataFrame:
    """``doc_id, start, length, ids, doc_tokens, sequence_id, offset`` for every piece of ``docs``.

    A document of ``docs`` (``doc_id, text``) is its tokens followed by
    ``end_token``; null texts count as empty, so every row has at least one
    piece. ``start`` is the piece's place in its document, ``offset`` that in
    its sequence, ``ids`` its tokens as little-endian unsigned 32-bit
    integers. ``vocabulary`` is the text of the vocabulary file. Sequences
    are full but for the last.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    closing = np.array([end_token], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = merging_encoder(sent.value)
        for batch in text_runs(batches):
            ids = [i + closing for i in own.encode(batch.column("text").to_pylist())]
            keys = hilbert_keys(curve_cells(ids), _BITS)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array(keys)], ["doc_id", "ids", "key"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    encoded = reliable_checkpoint(
        rows.mapInArrow(encode, "doc_id long, ids binary, key long").select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "key", "ids", (F.octet_length("ids") / 4).cast("long").alias("doc_tokens")
        ),
        "encoded-documents",
    )
    placed = with_running_totals(encoded.select("row", "key", "doc_tokens"), [F.col("key"), F.col("row")], {"before": "doc_tokens"})
    every = F.lit(length).cast("long")
    first, last = F.expr(f"before div {length}"), F.expr(f"(before + doc_tokens - 1) div {length}")

    def piece(sequence):
        start = F.greatest(F.lit(0), sequence * every - F.col("before"))
        size = F.least(F.col("doc_tokens"), (sequence + 1) * every - F.col("before")) - start
        return F.struct(
            start.alias("start"),
            size.alias("length"),
            F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"),
            sequence.alias("sequence_id"),
            (F.col("before") + start - sequence * every).alias("offset"),
        )

    joined = encoded.select("row", "doc_id", "ids").join(placed.select("row", "before", "doc_tokens"), "row")
    cut = joined.select("doc_id", "doc_tokens", F.inline(F.transform(F.sequence(first, last), piece)))
    return cut.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")

"""Words of a text and their hashes, as the corpus operators share them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame


def words(text: str | None) -> list[bytes]:
    """UTF-8 words of ``text`` with A-Z lower-cased, cut at ASCII white space; none for null."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def word_hashes(tokens: list[bytes]) -> np.ndarray:
    """64-bit hash of every word, in order."""
    return np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))


def mixed(*parts: np.ndarray) -> np.ndarray:
    """One well-spread 64-bit hash of each row of several equally long hash arrays."""
    out = np.zeros(len(parts[0]), np.uint64)
    for part in parts:
        out = (out ^ part) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(32)
        out *= np.uint64(0xD6E8FEB86659FD93)
        out ^= out >> np.uint64(29)
    return out


def text_runs(batches: Iterator[pa.RecordBatch], most_chars: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut so that none holds much more than ``most_chars`` of the column ``text``."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
        run = np.cumsum(lengths, dtype=np.int64) // most_chars
        cuts = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(run)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def unused_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores before it as it takes to differ from the columns of ``df``."""
    taken, out = {c.lower() for c in df.columns}, []
    for name in names:
        while name.lower() in taken:
            name = f"_{name}"
        out.append(name)
    return out

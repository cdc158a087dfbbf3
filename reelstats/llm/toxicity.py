"""Toxicity scores from word n-grams and skip-grams.

A sparse logistic regression (``linear``) learns from labelled documents which
words, word pairs and pairs with one word between mark toxic text. Words also
count by their first letters, which joins the inflected forms of a stem. A
document counts each feature once, so a few insults weigh the same in a long
text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.linear import FEATURES, Scorer, Weights, fit_rows
from reelstats.llm.text import mixed, word_hashes

_NO_MARKS = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256))


_STEMS = (6, 8)  # bytes


def features(text: str | None) -> np.ndarray:
    """Distinct feature numbers of a text: hashed words, stems, word pairs and pairs around one word."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().translate(_NO_MARKS).split()
    h = word_hashes(tokens)
    parts = [mixed(h), mixed(h[:-1], h[1:]), mixed(h[:-2], np.full(max(0, len(h) - 2), 1, np.uint64), h[2:])]
    for size in _STEMS:
        stems = word_hashes(list({t[:size] for t in tokens if len(t) >= size}))
        parts.append(mixed(stems, np.full(len(stems), size, np.uint64)))
    return np.unique(np.concatenate(parts) % np.uint64(FEATURES)).astype(np.int64)


def fit_toxicity(docs: DataFrame, labels: DataFrame, most_documents: int = 12_000) -> Weights:
    """Weights learned from the labelled rows of ``docs`` (``doc_id, text``).

    ``labels`` has ``doc_id, toxic``; rows with a null in either are left out.
    At most ``most_documents`` labelled ids are used, picked by a hash of the
    id, so the fit stays one small task and no text is shuffled to find them.
    """
    known = labels.where("doc_id is not null and toxic is not null").select(F.col("doc_id").alias("labelled"), F.col("toxic").alias("target"))
    picked = known.orderBy(F.xxhash64("labelled"), "labelled", "target").limit(most_documents)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))
    return fit_rows(rows, features, ["text"], l1=5.0)


def toxicity_scores(docs: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id, score`` for every row of ``docs``: the probability that its text is toxic.

    Null and empty texts get the score of a text without words.
    """
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            scores = [scorer(features(t.as_py())) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")


def without_toxic(docs: DataFrame, weights: Weights, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` (``text`` and any other columns) whose text scores below ``threshold``."""
    sent = docs.sparkSession.sparkContext.broadcast(weights)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            yield batch.filter(pa.array([scorer(features(t.as_py())) < threshold for t in batch.column("text")], pa.bool_()))

    return docs.mapInArrow(clean, docs.schema)

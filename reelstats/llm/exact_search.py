"""Exact top-k search by inner product, pruned by segment statistics.

Vectors are cut into segments, of which only mean and deviation are kept. They
bound the distance of two vectors from below, and so their inner product from
above. Bounds over few long segments come first, those over more and shorter
ones only for candidates that the longer ones leave, and only the last
survivors are all compared in full. At every step the most promising candidates
are compared as well: a candidate is ruled out only if its bound lies below a
score that the query has already reached ``k`` times, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.vectors import best_rows, distinct_rows, matrix, of_width, search_blocks, with_ids

_AT_ONCE = 256  # queries
_PROMISING = 64  # candidates whose scores set the first limit


def _resolutions(width: int) -> list[int]:
    """Numbers of segments from coarse to fine, the last of two components each."""
    return [s for s in (4, 16, 64, 256) if s < width // 2] + [max(1, width // 2)]


def _statistics(rows: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of every segment, scaled so that a product of two rows bounds their inner product."""
    parts = np.array_split(rows.astype(float), segments, axis=1)
    return np.concatenate([f(p, axis=1, keepdims=True) * np.sqrt(p.shape[1]) for p in parts if p.shape[1] for f in (np.mean, np.std)], axis=1)


def _best(vector: np.ndarray, rows: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], enough: int, slack: float) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and scores of all rows that are among the ``enough`` best for a vector, and perhaps of some more.

    ``levels`` holds the statistics of the vector and of the rows, from coarse to fine.
    """
    alive, least = np.arange(len(rows)), -np.inf
    promising = max(enough, _PROMISING)
    for own, theirs in levels:
        if len(alive) <= promising:
            break
        bound = (theirs if len(alive) == len(rows) else theirs.take(alive, axis=0)) @ own
        first = alive[np.argpartition(-bound, promising - 1)[:promising]]
        least = max(least, np.partition(rows[first] @ vector, -enough)[-enough])
        alive = alive[bound >= least - slack]
    scores = rows.take(alive, axis=0) @ vector
    good = scores >= least
    return alive[good], scores[good]


def _index(candidates: pa.Table, k: int) -> dict[str, np.ndarray]:
    rows, ids = distinct_rows(candidates["id"].to_numpy(), matrix(candidates["vector"], np.int64), k + 1)  # one more, as a query leaves out itself
    return ids | {"rows": rows} | {f"segments_{s}": _statistics(rows, s) for s in _resolutions(rows.shape[1])}


def _search(queries: pa.Table, block: dict[str, np.ndarray], k: int) -> pa.Table:
    rows = block["rows"]
    asked, asked_ids = of_width(matrix(queries["vector"], np.int64), rows.shape[1]), queries["id"].to_numpy()
    enough = (k + 1) * int(block["most_rows"])  # so many rows have k + 1 ids
    levels = [(_statistics(asked, s), block[f"segments_{s}"]) for s in _resolutions(rows.shape[1])]
    slack = np.sqrt((asked.astype(float) ** 2).sum(1)) * np.sqrt((rows.astype(float) ** 2).sum(1)).max() * 1e-9 + 1e-6
    out = []
    for at in range(0, len(asked), _AT_ONCE):
        part = range(at, min(at + _AT_ONCE, len(asked)))
        best = [_best(asked[i], rows, [(own[i], theirs) for own, theirs in levels], enough, slack[i]) for i in part]
        j, scores = (np.concatenate(x) for x in zip(*best))
        query = np.repeat(asked_ids[part.start : part.stop], [len(found) for found, _ in best])
        out.append(best_rows(with_ids(block, query, j, scores), k))
    return best_rows(pa.concat_tables(out), k)


def exact_top_k(queries: DataFrame, candidates: DataFrame, k: int) -> DataFrame:
    """``query_id, rank, id, score``: each query's ``k`` candidates of highest inner product.

    Both inputs have ``id long, vector array<long>`` without nulls in the
    vectors; scores must fit a long. A candidate with the query's own id is
    left out. Ids may repeat on both sides: a query has one ranking, which lists
    an id once, with the best score of all their vectors. Ties go to the smaller
    id, fewer candidates give fewer rows, and a shorter vector counts as filled
    up with zeros.
    """
    return search_blocks(queries, candidates, lambda rows: _index(rows, k), lambda rows, block: _search(rows, block, k), "long", k)

"""Approximate nearest neighbours by inner product, with vantage-point trees.

All vectors are dealt into shards, and every shard is indexed once by a tree: a
node splits its vectors at the median distance from a vantage point. A search
goes to the nearer side first and enters the other one only if it could hold
something closer than the k-th neighbour so far. By the triangle inequality
that takes a border no farther away than that neighbour; ``slack`` times as
far is asked for here, so 1 searches exactly and more skips more.

Inner products turn into distances by one added component, which gives all
vectors of a shard the same length and is zero for queries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reelstats.llm.vectors import best_rows, distinct_rows, matrix, of_width, search_blocks, with_ids

_LEAF = 256
_AT_ONCE = 2048  # queries


def grow_tree(points: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """A vantage-point tree over ``points``: the order to put them in, and the tree's arrays.

    A node covers a range of the ordered points and its two children the halves
    of that range; the children of node ``i`` are ``2i + 1`` and ``2i + 2``.
    """
    order, vantages, borders = np.arange(len(points)), {}, {}

    def split(node: int, start: int, end: int) -> None:
        if end - start <= _LEAF:
            return
        own = points[order[start:end]]
        vantages[node] = own[np.argmax(((own - own.mean(axis=0)) ** 2).sum(axis=1))]
        away = np.sqrt(((own - vantages[node]) ** 2).sum(axis=1))
        by_distance, half = np.argsort(away, kind="stable"), (end - start) // 2
        borders[node] = away[by_distance[half]]
        order[start:end] = order[start:end][by_distance]
        split(2 * node + 1, start, start + half)
        split(2 * node + 2, start + half, end)

    split(0, 0, len(points))
    nodes = max(vantages, default=-1) + 1
    tree = {"vantages": np.zeros((nodes, points.shape[1])), "borders": np.zeros(nodes)}
    for node, vantage in vantages.items():
        tree["vantages"][node], tree["borders"][node] = vantage, borders[node]
    return order, tree | {"points": points[order]}


def search_tree(tree: dict[str, np.ndarray], queries: np.ndarray, k: int, slack: float) -> np.ndarray:
    """Places among the tree's ordered points (-1: none) of the ``k`` nearest found for every query, in any order."""
    points, lengths = tree["points"], (tree["points"] ** 2).sum(axis=1)
    own_lengths = (queries**2).sum(axis=1)
    best, place = np.full((len(queries), k), np.inf), np.full((len(queries), k), -1)

    def visit(node: int, start: int, end: int, asking: np.ndarray) -> None:
        if not len(asking):
            return
        if end - start <= _LEAF:
            away = own_lengths[asking, None] + lengths[start:end] - 2 * queries[asking] @ points[start:end].T
            away = np.concatenate((best[asking], np.maximum(away, 0)), axis=1)
            places = np.concatenate((place[asking], np.broadcast_to(np.arange(start, end), (len(asking), end - start))), axis=1)
            first = np.argpartition(away, k - 1, axis=1)[:, :k]
            best[asking], place[asking] = np.take_along_axis(away, first, 1), np.take_along_axis(places, first, 1)
            return
        half = start + (end - start) // 2
        inner, outer = (2 * node + 1, start, half), (2 * node + 2, half, end)
        away, border = np.sqrt(((queries[asking] - tree["vantages"][node]) ** 2).sum(axis=1)), tree["borders"][node]
        inside = away < border
        visit(*inner, asking[inside])
        visit(*outer, asking[~inside])
        within = np.abs(away - border) * slack <= np.sqrt(best[asking].max(axis=1))
        visit(*outer, asking[inside & within])
        visit(*inner, asking[~inside & within])

    visit(0, 0, len(points), np.arange(len(queries)))
    return place


def _index(candidates: pa.Table, k: int) -> dict[str, np.ndarray]:
    rows, ids = distinct_rows(candidates["id"].to_numpy(), matrix(candidates["vector"], float), k + 1)  # one more, as a query leaves out itself
    lengths = (rows**2).sum(axis=1)
    order, tree = grow_tree(np.column_stack((np.sqrt(lengths.max() - lengths), rows)))
    return ids | tree | {"row": order}


def _search(queries: pa.Table, block: dict[str, np.ndarray], k: int, slack: float) -> pa.Table:
    points = block["points"]
    asked, asked_ids = of_width(matrix(queries["vector"], float), points.shape[1] - 1), queries["id"].to_numpy()
    wide = min((k + 1) * int(block["most_rows"]), len(points))  # these have k + 1 ids
    out = []
    for at in range(0, len(asked), _AT_ONCE):
        part = asked[at : at + _AT_ONCE]
        near = search_tree(block, np.column_stack((np.zeros(len(part)), part)), wide, slack)
        i, column = np.nonzero(near >= 0)
        j = near[i, column]
        scores = np.einsum("ij,ij->i", part[i], points[j, 1:])
        out.append(best_rows(with_ids(block, asked_ids[at : at + _AT_ONCE][i], block["row"][j], scores), k))
    return best_rows(pa.concat_tables(out), k)


def nearest_vectors(queries: DataFrame, candidates: DataFrame, k: int, slack: float = 2.5) -> DataFrame:
    """``query_id, rank, id, score``: for each query up to ``k`` near-best candidates by inner product.

    Both inputs have ``id long, vector array<float or double>`` without nulls
    in the vectors. Scores are inner products of the original vectors in
    double precision. A candidate with the query's own id is left out. Ids may
    repeat on both sides: a query has one ranking, which lists an id once, with
    the best score of all their vectors. Equal vectors are found together, and
    ties go to the smaller id; which of several different vectors that tie for
    the last place is found stays open.
    """
    return search_blocks(queries, candidates, lambda rows: _index(rows, k), lambda rows, block: _search(rows, block, k, slack), "double", k)

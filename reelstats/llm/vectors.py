"""Vectors in blocks: which rows take part, and a search of every query block in every indexed candidate block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.llm.hash_tables import load_arrays, save_arrays
from reelstats.session import reliable_checkpoint, run_folder


def is_finite(vector: Column) -> Column:
    """Whether a vector has components and all are finite; false for null."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(good & (F.size(vector) > 0), F.lit(False))


def matrix(vectors: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Rows of a list column; shorter vectors are filled up with zeros."""
    column = vectors.combine_chunks()
    lengths = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(dtype)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return flat.reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype)
    out[np.arange(width) < lengths[:, None]] = flat
    return out


def of_width(rows: np.ndarray, width: int) -> np.ndarray:
    """The rows cut or filled up with zeros to ``width`` components."""
    return np.pad(rows[:, :width], ((0, 0), (0, max(0, width - rows.shape[1]))))


def distinct_rows(ids: np.ndarray, rows: np.ndarray, keep: int) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """The distinct rows, and for each the ``keep`` smallest distinct ids that have it, for ``with_ids``.

    ``ids`` holds these one row after the other, ``ends`` where each row's end,
    and ``most_rows`` how many distinct rows share an id, at most.
    """
    order = np.argsort(ids, kind="stable")
    keys = np.ascontiguousarray(rows[order]).view(np.dtype((np.void, rows.dtype.itemsize * rows.shape[1]))).ravel()
    _, first, of = np.unique(keys, return_index=True, return_inverse=True)
    by_row = np.argsort(of, kind="stable")
    ends = np.cumsum(np.bincount(of))
    kept = [np.unique(ids[order[by_row[a:b]]])[:keep] for a, b in zip(np.concatenate(([0], ends[:-1])), ends)]
    every = np.concatenate(kept)
    most = np.unique(every, return_counts=True)[1].max()
    return rows[order][first], {"ids": every, "ends": np.cumsum([len(x) for x in kept]), "most_rows": most}


def with_ids(block: dict[str, np.ndarray], query: np.ndarray, row: np.ndarray, scores: np.ndarray) -> pa.Table:
    """``query_id, id, score`` for every id of the rows found; a query leaves out itself."""
    ends = block["ends"][row]
    copies = np.diff(block["ends"], prepend=0)[row]
    found = block["ids"][np.arange(copies.sum()) + np.repeat(ends - np.cumsum(copies), copies)]
    query, scores = np.repeat(query, copies), np.repeat(scores, copies)
    other = query != found
    return pa.table({"query_id": query[other], "id": found[other], "score": scores[other]})


def search_blocks(
    queries: DataFrame,
    candidates: DataFrame,
    index: Callable[[pa.Table], dict[str, np.ndarray]],
    search: Callable[[pa.Table, dict[str, np.ndarray]], pa.Table],
    score_type: str,
    k: int,
    query_rows: int = 16_384,
    candidate_rows: int = 16_384,
) -> DataFrame:
    """``query_id, rank, id, score``: the ``k`` highest scores that ``search`` finds for each query.

    Both inputs have ``id, vector``. Rows are dealt by hash into blocks of
    about the given size. ``index(candidates)`` runs once for every candidate
    block, and its arrays are stored below the checkpoint folder. Then every
    query block goes to a task for every candidate block, which reads these
    arrays; candidates themselves are never sent again. ``search(queries,
    arrays)`` returns ``query_id, id, score`` rows, at most ``k`` for each
    query and none twice. All rows of an id share a block. The best of all
    blocks are kept, ties to the smaller id.
    """
    queries, candidates = reliable_checkpoint(queries, "queries"), reliable_checkpoint(candidates, "candidates")
    folder = run_folder(queries.sparkSession, "vector-index")

    def store(key: tuple, rows: pa.Table) -> pa.Table:
        save_arrays(folder, f"block-{key[0].as_py()}", index(rows))
        return pa.table({"rows": [rows.num_rows]})

    def search_one(key: tuple, rows: pa.Table) -> pa.Table:
        block = load_arrays(folder, f"block-{key[1].as_py()}")
        if block is None:  # no candidate was dealt there
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], scores)})
        return search(rows, block)

    def dealt(df: DataFrame, rows: int, block: str) -> tuple[DataFrame, int]:
        blocks = -(-df.count() // rows) or 1
        return df.withColumn(block, F.pmod(F.xxhash64("id"), F.lit(blocks).cast("long"))), blocks

    scores = {"long": pa.int64(), "double": pa.float64()}[score_type]
    (left, query_blocks), (right, blocks) = dealt(queries, query_rows, "q"), dealt(candidates, candidate_rows, "c")
    right.groupBy("c").applyInArrow(store, "rows long").agg(F.sum("rows")).collect()  # one number
    left = left.withColumn("c", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    # Blocks are small but long to search: a given number of partitions keeps them from being merged into few tasks.
    left = left.repartition(min(4 * query_blocks * blocks, 20_000), "q", "c")
    found = left.groupBy("q", "c").applyInArrow(search_one, f"query_id long, id long, score {score_type}")
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def best_rows(found: pa.Table, k: int) -> pa.Table:
    """The ``k`` ids of highest ``score`` for each ``query_id``, ties to the smaller ``id``; an id counts once, with its best score."""
    query, ids, scores = (found[c].to_numpy() for c in ("query_id", "id", "score"))
    order = np.lexsort((-scores, ids, query))
    order = order[_changes(query[order]) | _changes(ids[order])]
    order = order[np.lexsort((ids[order], -scores[order], query[order]))]
    start = np.flatnonzero(_changes(query[order]))
    place = np.arange(len(order)) - np.repeat(start, np.diff(np.append(start, len(order))))
    return found.take(order[place < k])


def _changes(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it; true for the first."""
    return np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1]))

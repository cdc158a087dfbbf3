"""Centroid clustering (Lloyd's k-means) of whole-number vectors, exact in every round.

Vectors are turned to the axes along which they vary most. Of each, the
leading turned coordinates and the norm of the rest are stored beside it: the
squared distance of two vectors is at least that of their leading coordinates
plus the squared difference of their remaining norms. So most centroids are
ruled out from a few numbers; the distances to those left are computed in whole
numbers, which decide. Turning the axes changes the speed only.

A round sends the centroids out and gets back a sum per cluster and partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.llm.vectors import matrix
from reelstats.session import reliable_checkpoint

MOST = 1 << 27  # larger components count as this, else a squared distance would not fit a long
_SLACK = 1e-9  # rounding of the bounds, as a share of the squared norms


def _principal_axes(vectors: DataFrame, width: int, leading: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of ``vectors`` and the ``leading`` axes of greatest variance, as columns."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width))
        rows = 0
        for batch in batches:
            x = matrix(pa.chunked_array([batch.column("vector")]), np.float64)
            if len(x):
                total += np.vstack((x.T @ x, x.sum(axis=0)))
                rows += len(x)
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(total.size, rows)), pa.array(np.arange(total.size)), pa.array(total.ravel())], ["rows", "at", "total"]
            )

    sums = vectors.select("vector").mapInArrow(moments, "rows long, at long, total double")
    found = sums.groupBy("at").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).orderBy("at").toPandas()
    mean_square = (found["total"] / found["rows"]).to_numpy().reshape(width + 1, width)
    mean = mean_square[-1]
    _, axes = np.linalg.eigh(mean_square[:-1] - np.outer(mean, mean))
    return mean, axes[:, ::-1][:, :leading]


class _Filter:
    """Centroids with their leading turned coordinates and remaining norms."""

    def __init__(self, centroids: np.ndarray, mean: np.ndarray, axes: np.ndarray):
        self.centroids, self._mean, self._axes = centroids, mean, axes
        self.places, self.rest = self.turn(centroids)

    def turn(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Leading turned coordinates of every row, and the norm of what they leave out."""
        centred = vectors - self._mean
        leading = centred @ self._axes
        return leading, np.sqrt(np.maximum(0, (centred**2).sum(axis=1) - (leading**2).sum(axis=1)))

    def nearest(self, vectors: np.ndarray, leading: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every row, ties to the smaller number, and its squared distance."""
        own, theirs = (leading**2).sum(axis=1), (self.places**2).sum(axis=1)
        bound = own[:, None] + theirs - 2 * leading @ self.places.T + (rest[:, None] - self.rest) ** 2
        bound -= _SLACK * ((own + rest**2)[:, None] + theirs + self.rest**2) + 1e-6
        cluster = bound.argmin(axis=1)
        distance = ((vectors - self.centroids[cluster]) ** 2).sum(axis=1)
        left = bound <= distance[:, None]
        left[np.arange(len(left)), cluster] = False
        for number in np.flatnonzero(left.any(axis=0)):
            rows = np.flatnonzero(left[:, number] & (bound[:, number] <= distance))
            exact = ((vectors[rows] - self.centroids[number]) ** 2).sum(axis=1)
            closer = (exact < distance[rows]) | (exact == distance[rows]) & (number < cluster[rows])
            cluster[rows[closer]], distance[rows[closer]] = number, exact[closer]
        return cluster, distance


def _sums(cluster: np.ndarray, vectors: np.ndarray, total: np.ndarray) -> None:
    for number in np.unique(cluster):
        total[number] += vectors[cluster == number].sum(axis=0)


_TURNED = "id long, vector array<long>, leading array<double>, rest double"


def cluster_vectors(
    vectors: DataFrame, order: Column, k: int, rounds: int, leading: int = 16
) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every row of ``vectors`` (``id, vector``), and the final centroids.

    ``vector`` holds whole numbers (bigint), as many in every row; none may be
    null. The ``k`` rows first in ``order`` (ties: the smaller vector) are the
    first centroids, all rows if there are fewer. Each of ``rounds`` rounds
    deals every row to the nearest centroid by squared distance, ties to the
    smaller number, and moves each centroid that has rows to their mean, rounded
    down. Centroids may be equal; the later ones then have no rows and stay.
    Repeated rows count each. Components beyond ``MOST`` count as ``MOST``.
    Without rows the result is empty.
    """
    spark = vectors.sparkSession
    whole = F.transform("vector", lambda x: F.greatest(F.lit(-MOST), F.least(F.lit(MOST), x)).cast("long"))
    vectors = reliable_checkpoint(vectors.withColumn("vector", whole), "whole-vectors")
    first = vectors.orderBy(order, "vector").limit(k).select("vector").toPandas()
    centroids = np.array(first["vector"].tolist(), np.int64)
    if not len(centroids):
        return spark.createDataFrame([], "id long, cluster int, distance long"), centroids
    mean, axes = _principal_axes(vectors, centroids.shape[1], leading)
    sent_axes = spark.sparkContext.broadcast((mean, axes))

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turner = _Filter(np.zeros((1, len(mean)), np.int64), *sent_axes.value)
        for batch in batches:
            places, rest = turner.turn(matrix(pa.chunked_array([batch.column("vector")]), np.int64))
            ends = pa.array(np.arange(len(rest) + 1) * places.shape[1], pa.int32())
            columns = [*batch.columns, pa.ListArray.from_arrays(ends, pa.array(places.ravel())), pa.array(rest)]
            yield pa.RecordBatch.from_arrays(columns, ["id", "vector", "leading", "rest"])

    turned = reliable_checkpoint(vectors.select(F.col("id").cast("long"), "vector").mapInArrow(turn, _TURNED), "turned-vectors")

    def dealt(batches: Iterator[pa.RecordBatch], now: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        known = _Filter(now, *sent_axes.value)
        for batch in batches:
            if len(batch):
                x = matrix(pa.chunked_array([batch.column("vector")]), np.int64)
                places = matrix(pa.chunked_array([batch.column("leading")]), np.float64)
                yield batch, x, *known.nearest(x, places, batch.column("rest").to_numpy())

    def moved(now: np.ndarray) -> np.ndarray:
        """The centroids after a round."""
        sent = spark.sparkContext.broadcast(now)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, rows = np.zeros(sent.value.shape, np.int64), np.zeros(len(sent.value), np.int64)
            for _, x, cluster, _ in dealt(batches, sent.value):
                _sums(cluster, x, total)
                rows += np.bincount(cluster, minlength=len(rows))
            rows = np.repeat(rows, total.shape[1])
            at = np.flatnonzero(rows)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(rows[at]), pa.array(total.ravel()[at])], ["at", "rows", "total"])

        sums = turned.mapInArrow(add_up, "at long, rows long, total long").groupBy("at")
        # At most one row for each component of each centroid.
        found = sums.agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).toPandas()
        after = now.copy()
        after.flat[found["at"].to_numpy(np.int64)] = found["total"].to_numpy(np.int64) // found["rows"].to_numpy(np.int64)
        return after

    for _ in range(rounds):
        centroids = moved(centroids)
    sent = spark.sparkContext.broadcast(centroids)

    def final(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, _, cluster, distance in dealt(batches, sent.value):
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    return turned.mapInArrow(final, "id long, cluster int, distance long"), centroids

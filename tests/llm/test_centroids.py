"""Clustering against plain Python on small vectors made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import pytest

from reelstats.llm import queries


def _plain(rows: list[tuple], k: int = 40, rounds: int = 5) -> list[tuple]:
    good = [
        (i, [math.floor(256 * x) for x in v])
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    ]
    order = sorted(good, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in good:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, own in members.items():
            centroids[n] = [sum(column) // len(own) for column in zip(*own)]
    dealt = [(i, *nearest(v)) for i, v in good]
    own = {}
    for _, distance, n in dealt:
        own[n] = own.get(n, 0) + distance
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted(((i, n, d, own[n], sum(own.values()), digest[n]) for i, d, n in dealt), key=repr)


def _clustered(spark, folder: str, rows: list[tuple]) -> list[tuple]:
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, leading int")
    df.repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return sorted(map(tuple, queries.clustered_vectors(spark, folder).collect()), key=repr)


def _eighths(r: random.Random, n: int = 64) -> list[float]:
    return [r.randint(-8, 8) / 8 for _ in range(n)]


def test_equals_plain_clustering(spark, scratch):
    r = random.Random(5)
    rows = [(i, _eighths(r)) for i in range(150)]
    rows += [(1000 + i, rows[0][1]) for i in range(60)]  # one vector many times over
    rows += [(3, rows[3][1]), (None, _eighths(r)), (2000, [0.0] * 64), (2001, [1e30] + [0.0] * 63)]
    rows += [(3000, None), (3001, []), (3002, [1.0] * 63), (3003, [None] + [1.0] * 63), (3004, [math.nan] + [1.0] * 63), (3005, [-math.inf] + [1.0] * 63)]
    far = [x for x in rows if x[0] == 2001][0]
    limit = [(i, [float(1 << 19), *v[1:]] if i == far[0] else v) for i, v in rows]  # components are bounded at 2**27
    assert _clustered(spark, scratch, rows) == _plain(limit)


@pytest.mark.parametrize("n", [0, 1, 7])
def test_fewer_vectors_than_centroids(spark, scratch, n):
    r = random.Random(n)
    rows = [(i, _eighths(r)) for i in range(n)]
    assert _clustered(spark, scratch, rows) == _plain(rows)

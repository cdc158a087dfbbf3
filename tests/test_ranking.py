"""Top-k and positions over many partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from reelstats.operators.ranking import top_k, top_k_per_group, with_positions


def test_positions_over_many_partitions(spark):
    rng = random.Random(11)
    # Made-up rows with many ties on the metric, broken by id.
    rows = [(i, rng.randrange(0, 50)) for i in range(5_000)]
    df = spark.createDataFrame(rows, "id long, n long").repartition(37)
    got = with_positions(df, [F.col("n").desc(), F.col("id").asc()]).collect()
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert sorted((r.pos, r.id) for r in got) == [(p + 1, r[0]) for p, r in enumerate(want)]


def test_top_k_and_per_group(spark):
    # Made-up rows: v = 7i mod 5 is 4 for i = 2, 7, 12, 17 in every group g.
    df = spark.createDataFrame([(g, i, (i * 7) % 5) for g in range(3) for i in range(20)], "g long, id long, v long")
    head = top_k(df, [F.col("v").desc(), F.col("id").asc(), F.col("g").asc()], 4).collect()
    assert [(r["rank"], r.g, r.id) for r in head] == [(1, 0, 2), (2, 1, 2), (3, 2, 2), (4, 0, 7)]
    per = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 2).collect()
    assert sorted((r.g, r["rank"], r.id) for r in per) == [(g, k, i) for g in range(3) for k, i in ((1, 2), (2, 7))]

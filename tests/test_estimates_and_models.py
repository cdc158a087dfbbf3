"""Approximate statistics, sampling, models and graph queries against exact
answers computed here with pandas / numpy."""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
import pytest

from compare import spark_rows
from reelstats.operators.graph import bipartite_components
from reelstats.session import StagedTables
from reelstats.plans import approximate


@pytest.fixture(scope="module")
def ratings_pd(data_root):
    return pd.read_parquet(f"{data_root}/sf0.01/ratings.parquet")


@pytest.fixture(scope="module")
def usable_pd(ratings_pd):
    r = ratings_pd[ratings_pd.movie_id.notna() & ratings_pd.rating.notna()]
    return r[~np.isnan(r.rating)]


def test_distinct_raters_per_movie(spark, sf001, ratings_pd):
    got = approximate.approx_distinct_raters_per_movie(spark, sf001).toPandas().set_index("movie_id").raters
    exact = ratings_pd[ratings_pd.movie_id.notna()].groupby("movie_id").user_id.nunique()
    assert set(got.index) == set(exact.index)
    got = got.reindex(exact.index)
    assert ((got - exact).abs() <= 0.05 * exact).all()
    assert (got[exact < 20] == exact[exact < 20]).all()


def test_distinct_users(spark, sf001, ratings_pd):
    users = approximate.approx_distinct_users(spark, sf001).collect()[0].users
    assert abs(users - ratings_pd.user_id.nunique()) <= 0.02 * ratings_pd.user_id.nunique()


def test_median_rank_error(spark, sf001, usable_pd):
    got = approximate.approx_rating_median_per_movie(spark, sf001).toPandas().set_index("movie_id")
    assert set(got.index) == set(usable_pd.movie_id.unique())
    for movie_id, g in usable_pd.groupby("movie_id"):
        values = np.sort(g.rating.to_numpy())
        n = len(values)
        row = got.loc[movie_id]
        ranks = np.nonzero(values == row.median_rating)[0] + 1
        assert row.rating_n == n
        assert len(ranks) and np.any(np.abs(ranks - n / 2) <= 0.01 * n + 1)


def test_heavy_hitters(spark, sf001, ratings_pd):
    got = approximate.approx_most_rated_top_k(spark, sf001).toPandas().set_index("movie_id").est_count
    counts = ratings_pd[ratings_pd.movie_id.notna()].movie_id.value_counts()
    n = counts.sum()
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert not set(got.index) & set(counts[counts < 0.005 * n].index)
    assert all(abs(counts[m] - c) <= 0.001 * n for m, c in got.items())
    assert 11 in got.index


def test_heavy_hitters_small_capacity_bound(spark):
    # Made-up skewed ids: id 0 holds a third of the rows.
    ids = [0] * 3000 + [i % 500 + 1 for i in range(6000)]
    df = spark.createDataFrame([(i,) for i in ids], "movie_id long").repartition(4)
    from reelstats.operators.sketches import heavy_hitters

    got = {r.movie_id: r.est_count for r in heavy_hitters(df, "movie_id", min_share=0.01, capacity=50).collect()}
    assert set(got) == {0}
    assert abs(got[0] - 3000) <= len(ids) / 51


def test_sample(spark, sf001, ratings_pd):
    a = approximate.rating_sample(spark, sf001, seed=3)
    n, p = len(ratings_pd), 0.01
    assert abs(a.count() - p * n) <= 5 * math.sqrt(n * p * (1 - p))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")  # other splits, the same rows
    try:
        assert spark_rows(a) == spark_rows(approximate.rating_sample(spark, sf001, seed=3))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_components_on_a_long_path(spark):
    # Made-up chain user i rates movies i and i+1: one component.
    df = spark.createDataFrame([(i, i) for i in range(30)] + [(i, i + 1) for i in range(30)], "user_id long, movie_id long")
    from reelstats.operators.graph import bipartite_components

    assert {r.component for r in bipartite_components(df).collect()} == {0}


def test_components_on_a_shuffled_path_take_few_rounds(spark, monkeypatch):
    # Made-up chain of 1000 movies whose ids are in no order along it.
    ids = list(range(1000))
    random.Random(3).shuffle(ids)
    df = spark.createDataFrame([(i, m) for i in range(999) for m in ids[i : i + 2]], "user_id long, movie_id long")
    staged = []
    write = StagedTables.write
    monkeypatch.setattr(StagedTables, "write", lambda self, rows: staged.append(1) or write(self, rows))
    assert {r.component for r in bipartite_components(df).collect()} == {0}
    assert len(staged) <= 3 + 3 * 12  # three tables a round

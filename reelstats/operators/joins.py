"""Catalog-rating joins.

All joins are inner equi-joins on ``movie_id``. Where only per-movie
numbers are needed the rating side is aggregated per id *before* the join
(see ``reelstats.operators.aggregates.per_movie``), so the join sees one row
per movie instead of every rating; that removes the skew of hot movies from
the join and shrinks its shuffle to the size of the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def movie_rating_pairs(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per (catalog row, rating row) with equal, non-null movie id."""
    return movies.select("movie_id", "title", "genres").join(
        ratings.select("movie_id", "user_id", "rating", "ts"), "movie_id", "inner"
    )


def rated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalog rows whose id occurs in ``ratings``, each kept as often as stored."""
    ids = ratings.where(F.col("movie_id").isNotNull()).select("movie_id").distinct()
    return movies.join(ids, "movie_id", "left_semi")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings with a non-null movie id that has no catalog row."""
    ids = movies.select("movie_id").distinct()
    return ratings.where(F.col("movie_id").isNotNull()).join(ids, "movie_id", "left_anti").select(
        *ratings.columns
    )


def attach_titles(stats: DataFrame, movies: DataFrame) -> DataFrame:
    """Pair per-movie rows with every catalog row of their id (inner join)."""
    return stats.join(movies.select("movie_id", "title"), "movie_id", "inner")

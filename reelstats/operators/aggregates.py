"""Aggregations over ratings and their catalog pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def per_movie(ratings: DataFrame, **aggs: Column) -> DataFrame:
    """Aggregate ratings per ``movie_id`` (two-phase: partial, then final).

    ``aggs`` maps output names to aggregate expressions; rows with a null
    movie id are dropped first.
    """
    return (
        ratings.where(F.col("movie_id").isNotNull())
        .groupBy("movie_id")
        .agg(*[expr.alias(name) for name, expr in aggs.items()])
    )


def per_catalog_title(movies: DataFrame, stats: DataFrame, additive: list[str]) -> DataFrame:
    """Totals per (movie_id, title) over catalog-rating pairs, from per-id stats.

    A catalog row pairs with every rating of its id, so an additive measure
    (count or sum) of the pairs in a (movie_id, title) group equals the
    per-id measure times the number of catalog rows in the group. The rating
    side is therefore aggregated per id first and joined after; a hot movie
    is then one row on each side of the join.
    """
    return (
        movies.select("movie_id", "title")
        .join(stats.select("movie_id", *additive), "movie_id", "inner")
        .groupBy("movie_id", "title")
        .agg(*[F.sum(c).alias(c) for c in additive])
    )

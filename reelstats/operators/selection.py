"""Filters: genre, rating threshold and calendar month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.functions.time import local_month


def filter_genre(movies: DataFrame, genre: str = "Comedy") -> DataFrame:
    """Catalog rows whose ``genres`` contains ``genre`` as a case-sensitive
    substring. ``%`` and ``_`` are literal; null genres never match."""
    return movies.where(F.col("genres").contains(F.lit(genre)))


def filter_min_rating(ratings: DataFrame, min_rating: float = 3) -> DataFrame:
    """Ratings at or above ``min_rating``; null and NaN never pass."""
    return ratings.where((F.col("rating") >= F.lit(float(min_rating))) & ~F.isnan("rating"))


def filter_month(ratings: DataFrame, month: int = 12, tz: str = "UTC", ts_col: str = "ts") -> DataFrame:
    """Ratings whose instant falls in calendar ``month`` of any year in ``tz``."""
    return ratings.where(local_month(ts_col, tz) == F.lit(month))

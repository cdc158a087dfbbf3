"""Row selections shared by the rating jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN_START = 946684800  # 2000-01-01T00:00:00Z
SPAN_END = 1798761600  # 2027-01-01T00:00:00Z


def unusable_reason() -> Column:
    """The first reason to distrust a rating row, null for a good one: a value
    missing or off the scale of half stars, or a time outside 2000 to 2026."""
    r = F.col("rating")
    return (
        F.when(F.col("movie_id").isNull(), "null_movie")
        .when(r.isNull(), "null_rating")
        .when(F.isnan(r), "nan_rating")
        .when((r < 0.5) | (r > 5.0), "off_scale")
        .when(F.floor(r * 2) != r * 2, "off_step")
        .when(F.col("ts").isNull(), "null_ts")
        .when((F.col("ts") < SPAN_START) | (F.col("ts") >= SPAN_END), "ts_outside_span")
    )


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings a rating job can use: a movie id and a non-null, non-NaN rating.

    Repeated and redelivered rows stay (they count again) and values off the
    0.5-5 scale are kept. The predicate is pushed to the Parquet scan.
    """
    return ratings.where(
        F.col("movie_id").isNotNull() & F.col("rating").isNotNull() & ~F.isnan("rating")
    )

"""Approximate and sampled statistics of the rating log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.operators.cleaning import usable_ratings
from reelstats.operators.sketches import distinct_per_key, heavy_hitters
from reelstats.sources import tables


def approx_distinct_users(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Estimated number of distinct users (HyperLogLog++, ``rsd`` ~0.5%)."""
    return tables.ratings(spark, base).agg(F.approx_count_distinct("user_id", rsd).alias("users"))


def approx_distinct_raters_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct raters per movie id; exact for small movies."""
    est = distinct_per_key(tables.ratings(spark, base), "movie_id", "user_id")
    return est.select("movie_id", F.col("_n").cast("bigint").alias("raters"))


def approx_rating_median_per_movie(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate median rating (rank error about n / ``accuracy``) and count."""
    return (
        usable_ratings(tables.ratings(spark, base))
        .groupBy("movie_id")
        .agg(
            F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
            F.count(F.lit(1)).alias("rating_n"),
        )
    )


def approx_most_rated_top_k(spark: SparkSession, base: str, min_share: float = 0.01, capacity: int = 10_000) -> DataFrame:
    """Movie ids holding at least ``min_share`` of the ratings, estimated counts."""
    return heavy_hitters(tables.ratings(spark, base), "movie_id", min_share, capacity)


def rating_sample(spark: SparkSession, base: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A seeded sample of rating rows, each kept with probability ``fraction``.

    A hash of the seed and the row's place (file name and row number)
    decides, so the rows do not depend on how a run splits the files.
    """
    ratings = tables.ratings(spark, base)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return ratings.where(F.pmod(place, F.lit(1 << 40)) < int(fraction * (1 << 40)))

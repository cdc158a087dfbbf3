"""Typed stores and line tables kept as Parquet.

A data folder holds one Parquet table per name (``movies.parquet``,
``ratings.parquet``, ``movie_lines.parquet``, ``rating_lines.parquet``).
Reading goes through ``spark.read.parquet`` so that column pruning and
filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats import schema


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from the data folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def movies(spark: SparkSession, base: str) -> DataFrame:
    """The catalog store: ``movie_id, title, genres``."""
    return load_table(spark, base, "movies").select(*schema.MOVIES.fieldNames())


def ratings(spark: SparkSession, base: str) -> DataFrame:
    """The rating log: ``user_id, movie_id, rating, ts, ingest_time``."""
    return load_table(spark, base, "ratings").select(*schema.RATINGS.fieldNames())


def movie_lines(spark: SparkSession, base: str) -> DataFrame:
    """The catalog delivery, one ``value`` row per text line."""
    return load_table(spark, base, "movie_lines").select("value")


def rating_lines(spark: SparkSession, base: str) -> DataFrame:
    """The rating delivery, one ``value`` row per text line."""
    return load_table(spark, base, "rating_lines").select("value")

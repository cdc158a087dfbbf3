"""Delivered text files as one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Read a delivery as a ``value`` column, one row per line.

    ``fmt="text"`` scans text files (a file, a folder or a glob) with
    ``spark.read.text``: every line becomes a row, blank and repeated lines
    included, line terminators removed. ``fmt="parquet"`` reads a table of
    lines that already has a ``value`` column.
    """
    if fmt == "text":
        return spark.read.text(path)
    if fmt == "parquet":
        return spark.read.parquet(path).select("value")
    raise ValueError(f"unknown line format {fmt!r}; use 'text' or 'parquet'")


def raw_line_scan(movie_lines: DataFrame, rating_lines: DataFrame) -> DataFrame:
    """Both deliveries as ``source, value`` rows, each line exactly as stored."""
    from pyspark.sql import functions as F

    return movie_lines.select(F.lit("movie_lines").alias("source"), "value").unionByName(
        rating_lines.select(F.lit("rating_lines").alias("source"), "value")
    )

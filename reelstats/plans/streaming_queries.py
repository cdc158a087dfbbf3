"""Streaming queries run over a data folder until its data is consumed.

Each function streams a table of the folder (the rating log is stored in
arrival order) through its streaming job with ``availableNow``, into a new
run folder below the shared checkpoint folder, waits for the stream to
drain, and returns the job's output table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelstats.session import is_folder, run_folder
from reelstats.sources import stores, tables
from reelstats.sources.tables import table_path
from reelstats.streaming import jobs


def _drain(query) -> None:
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query failed: {err}")


def _source(spark: SparkSession, base: str, name: str) -> tuple[str, str | None]:
    """Folder and file filter that stream the table ``name`` of ``base``.

    A table stored as a folder of part files is streamed from that folder; a
    table stored as one file is streamed from ``base`` with a file-name
    filter.
    """
    path = table_path(base, name)
    if is_folder(spark, path):
        return path, None
    return base, f"{name}.parquet"


def _ratings(spark: SparkSession, base: str) -> DataFrame:
    folder, glob = _source(spark, base, "ratings")
    return jobs.read_rating_stream(spark, folder, glob=glob)


def _lines(spark: SparkSession, base: str, name: str) -> DataFrame:
    folder, glob = _source(spark, base, name)
    return jobs.read_line_stream(spark, folder, fmt="parquet", glob=glob)


def stream_rating_ingest(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Rating lines ingested as a stream into typed rows with a month."""
    run = run_folder(spark, "stream-ingest")
    lines = _lines(spark, base, "rating_lines")
    _drain(jobs.start_rating_ingest(lines, f"{run}/out", f"{run}/checkpoint", tz))
    return jobs.rating_ingest_result(spark, f"{run}/out")


def stream_most_rated(spark: SparkSession, base: str) -> DataFrame:
    """Running rating counts per movie id after the whole stream."""
    run = run_folder(spark, "stream-most-rated")
    _drain(jobs.start_most_rated(_ratings(spark, base), f"{run}/out", f"{run}/checkpoint"))
    return jobs.most_rated_result(spark, f"{run}/out")


def stream_hourly_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Ratings per event-time hour, rows up to one day late included."""
    run = run_folder(spark, "stream-hourly")
    _drain(jobs.start_hourly_counts(_ratings(spark, base), f"{run}/out", f"{run}/checkpoint"))
    return jobs.hourly_counts_result(spark, f"{run}/out")


def stream_rating_dedup(spark: SparkSession, base: str) -> DataFrame:
    """Each distinct rating once, with its earliest arrival."""
    run = run_folder(spark, "stream-dedup")
    _drain(jobs.start_rating_dedup(_ratings(spark, base), f"{run}/out", f"{run}/checkpoint"))
    return jobs.rating_dedup_result(spark, f"{run}/out")


def stream_december_genre_sum(spark: SparkSession, base: str, genre: str = "Romance", month: int = 12, tz: str = "UTC") -> DataFrame:
    """Running month totals of genre movies joined to the static catalog."""
    run = run_folder(spark, "stream-genre-sums")
    q = jobs.start_genre_month_sums(_ratings(spark, base), tables.movies(spark, base), f"{run}/out", f"{run}/checkpoint", genre, month, tz)
    _drain(q)
    return jobs.genre_month_sums_result(spark, f"{run}/out")


def stream_enriched_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Arriving ratings with the title and genres of each catalog row."""
    run = run_folder(spark, "stream-enriched")
    _drain(jobs.start_enriched_ratings(_ratings(spark, base), tables.movies(spark, base), f"{run}/out", f"{run}/checkpoint"))
    return jobs.enriched_result(spark, f"{run}/out")


def stream_user_rating_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per-user rating sessions (gaps of 30 minutes or more split them)."""
    run = run_folder(spark, "stream-sessions")
    _drain(jobs.start_user_sessions(_ratings(spark, base), f"{run}/out", f"{run}/checkpoint"))
    return jobs.user_sessions_result(spark, f"{run}/out")


def stream_catalog_upsert(spark: SparkSession, base: str) -> DataFrame:
    """The catalog store after applying the catalog lines as they arrive.

    The store starts as a first version holding the stored catalog.
    """
    run = run_folder(spark, "stream-catalog")
    store = f"{run}/store"
    stores.write_catalog_version(tables.movies(spark, base), store)
    lines = _lines(spark, base, "movie_lines")
    _drain(jobs.start_catalog_upsert(lines, store, f"{run}/quarantine", f"{run}/checkpoint"))
    return stores.read_catalog(spark, store)

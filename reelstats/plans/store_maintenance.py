"""Store maintenance jobs: exports, catalog upserts and rating appends."""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.session import run_folder
from reelstats.sources import stores, tables
from reelstats.sources.parsing import parse_movie_lines, parse_timed_rating_lines
from reelstats.sources.sinks import write_json_lines, write_tuple_text


def export_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as JSON Lines into the new folder ``path`` and read it back."""
    write_json_lines(df, path)
    return df.sparkSession.read.schema(df.schema).json(path)


def export_tuple_text(df: DataFrame, first: str, second: str, path: str) -> DataFrame:
    """Write two columns as ``(a,b)`` lines into the new folder ``path``; read back."""
    write_tuple_text(df, first, second, path)
    return df.sparkSession.read.text(path)


def json_lines_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The catalog written as JSON Lines and read back with its schema."""
    path = path or run_folder(spark, "json-export")
    return export_json_lines(tables.movies(spark, base), path)


def tuple_text_export(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """``(movie_id,title)`` lines of the catalog, written and read back."""
    path = path or run_folder(spark, "tuple-export")
    return export_tuple_text(tables.movies(spark, base), "movie_id", "title", path)


def merge_catalog_delivery(
    spark: SparkSession,
    store: str,
    movie_lines: DataFrame,
    quarantine_path: str,
) -> int:
    """Upsert a catalog delivery into a versioned catalog store.

    Malformed lines go to ``quarantine_path``; the merged catalog becomes a
    new committed version, returned. The previous version stays readable
    until the new one has committed.
    """
    parsed = parse_movie_lines(movie_lines)
    parsed.malformed().write.mode("errorifexists").parquet(quarantine_path)
    merged = stores.merge_catalog(stores.read_catalog(spark, store), parsed.valid())
    return stores.write_catalog_version(merged, store)


def catalog_delivery_merge(spark: SparkSession, base: str) -> DataFrame:
    """The catalog store after upserting the catalog delivery.

    A versioned catalog store in the shared checkpoint folder starts with
    the stored catalog as version 1; the delivery is merged into it as
    version 2 (malformed lines to a quarantine folder) and the latest
    version is returned.
    """
    folder = run_folder(spark, "catalog-store")
    store = f"{folder}/store"
    stores.write_catalog_version(tables.movies(spark, base), store)
    merge_catalog_delivery(spark, store, tables.movie_lines(spark, base), f"{folder}/quarantine")
    return stores.read_catalog(spark, store)


def delivery_fingerprint(lines: DataFrame) -> str:
    """A stable id for a delivery's content: its lines in any order, repeats counted.

    One aggregate gives the number of lines and two sums of line hashes, so
    neither file names nor the way the lines are split matter.
    """
    hashes = (F.xxhash64("value"), F.xxhash64(F.lit("second"), "value"))
    row = lines.agg(F.count(F.lit(1)), *(F.sum(h.cast("decimal(38,0)")) for h in hashes)).first()
    return hashlib.sha256(" ".join(map(str, row)).encode("utf-8")).hexdigest()[:24]


def append_rating_delivery(
    spark: SparkSession,
    store: str,
    rating_lines: DataFrame,
    quarantine_path: str,
    delivery_id: str | None = None,
    load_time: _dt.datetime | None = None,
    tz: str = "UTC",
) -> bool:
    """Append the valid lines of a rating delivery to a rating store, once.

    ``ingest_time`` of the new rows is the load's time. Returns False when the
    delivery was already loaded (nothing is written).
    """
    delivery_id = delivery_id or delivery_fingerprint(rating_lines)
    if stores.delivery_loaded(spark, store, delivery_id):
        return False
    parsed = parse_timed_rating_lines(rating_lines, tz)
    parsed.malformed().write.mode("overwrite").parquet(f"{quarantine_path}/delivery={delivery_id}")
    load_time = load_time or _dt.datetime.now(_dt.timezone.utc)
    rows = parsed.valid().select(
        F.col("user_id").cast("bigint"),
        F.col("movie_id").cast("bigint"),
        "rating",
        "ts",
        F.lit(load_time).cast("timestamp").alias("ingest_time"),
    )
    return stores.append_delivery(rows, store, delivery_id)


def rating_delivery_append(spark: SparkSession, base: str) -> DataFrame:
    """The rating store after appending the rating delivery exactly once.

    The stored ratings stay where they are; the delivery is appended to a
    rating store in the shared checkpoint folder (loading it a second time
    adds nothing) and the union of both is returned.
    """
    folder = run_folder(spark, "rating-store")
    lines = tables.rating_lines(spark, base)
    delivery_id = delivery_fingerprint(lines)
    for _ in range(2):  # the second load is a rerun and must add nothing
        append_rating_delivery(spark, f"{folder}/store", lines, f"{folder}/quarantine", delivery_id)
    return tables.ratings(spark, base).unionByName(stores.read_rating_store(spark, f"{folder}/store"))

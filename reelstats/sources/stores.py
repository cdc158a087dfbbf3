"""Versioned catalog store and an append-once rating store.

Both stores are folders of Parquet data written by Spark jobs; a write only
becomes visible once Spark's job commit has succeeded, which Spark marks
with a ``_SUCCESS`` file. That gives the two guarantees the maintenance
jobs need without any extra storage layer:

* Catalog store: every merge writes a complete new ``version=N`` folder.
  Readers take the highest version that has ``_SUCCESS``; a job that stops
  early leaves an uncommitted folder that readers ignore.
* Rating store: each delivery is written to its own ``delivery=<id>``
  folder, and a ``_loaded/<id>`` marker is created after the commit. A
  rerun of a finished delivery finds the marker and adds nothing; a rerun
  after a stop overwrites the uncommitted folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats import schema
from reelstats.session import list_folder, path_exists, write_marker

_VERSION_PREFIX = "version="
_DELIVERY_PREFIX = "delivery="


def catalog_versions(spark: SparkSession, store: str) -> list[int]:
    """Committed version numbers of a catalog store, ascending."""
    out = []
    for name in list_folder(spark, store):
        if name.startswith(_VERSION_PREFIX) and path_exists(spark, f"{store}/{name}/_SUCCESS"):
            out.append(int(name[len(_VERSION_PREFIX):]))
    return sorted(out)


def read_catalog(spark: SparkSession, store: str, version: int | None = None) -> DataFrame:
    """The catalog at ``version`` (default: the latest committed one)."""
    versions = catalog_versions(spark, store)
    if not versions:
        raise FileNotFoundError(f"no committed catalog version in {store}")
    v = versions[-1] if version is None else version
    return spark.read.schema(schema.MOVIES).parquet(f"{store}/{_VERSION_PREFIX}{v:08d}")


def write_catalog_version(catalog: DataFrame, store: str) -> int:
    """Write ``catalog`` as the next version of the store; returns its number."""
    spark = catalog.sparkSession
    versions = catalog_versions(spark, store)
    v = (versions[-1] + 1) if versions else 1
    catalog.select(*schema.MOVIES.fieldNames()).write.mode("overwrite").parquet(f"{store}/{_VERSION_PREFIX}{v:08d}")
    return v


def merge_catalog(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Upsert: delivered ids replace all their stored rows; others stay as stored.

    ``delivered`` holds parsed delivery rows; ids compare as integers. For a
    delivered id the result holds its distinct delivered rows. Merging the
    same delivery again gives the same table.
    """
    d = delivered.select(
        F.col("movie_id").cast("bigint").alias("movie_id"), "title", "genres"
    ).distinct()
    kept = stored.select("movie_id", "title", "genres").join(d.select("movie_id"), "movie_id", "left_anti")
    return kept.unionByName(d)


def delivery_loaded(spark: SparkSession, store: str, delivery_id: str) -> bool:
    return path_exists(spark, f"{store}/_loaded/{delivery_id}")


def append_delivery(rows: DataFrame, store: str, delivery_id: str) -> bool:
    """Append ``rows`` as delivery ``delivery_id`` unless it is already loaded.

    Returns True when rows were written, False when the delivery had been
    loaded before.
    """
    spark = rows.sparkSession
    if delivery_loaded(spark, store, delivery_id):
        return False
    rows.select(*schema.RATINGS.fieldNames()).write.mode("overwrite").parquet(
        f"{store}/{_DELIVERY_PREFIX}{delivery_id}"
    )
    write_marker(spark, f"{store}/_loaded/{delivery_id}", delivery_id)
    return True


def read_rating_store(spark: SparkSession, store: str) -> DataFrame:
    """Every committed delivery of a rating store."""
    loaded = [n for n in list_folder(spark, f"{store}/_loaded")]
    if not loaded:
        return spark.createDataFrame([], schema.RATINGS)
    paths = [f"{store}/{_DELIVERY_PREFIX}{d}" for d in sorted(loaded)]
    return spark.read.schema(schema.RATINGS).parquet(*paths)

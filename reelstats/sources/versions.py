"""Several tables that change together, kept as numbered versions of one folder.

A version is a folder ``version=N`` with one Parquet table per name. It counts
only once its marker ``_COMMITTED`` exists, which is written last, after all
tables and a check of what was written. So a job that stops early changes
nothing for readers, and no table is ever newer than another. A new version
takes a number that no folder has yet; earlier versions stay readable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelstats.session import list_folder, path_exists, write_marker

_PREFIX, _MARKER = "version=", "_COMMITTED"


def _folder(store: str, version: int) -> str:
    return f"{store.rstrip('/')}/{_PREFIX}{version:08d}"


def _all_versions(spark: SparkSession, store: str) -> list[int]:
    return sorted(int(name[len(_PREFIX) :]) for name in list_folder(spark, store) if name.startswith(_PREFIX))


def latest_version(spark: SparkSession, store: str) -> int | None:
    """The highest committed version of ``store``, or None."""
    for version in reversed(_all_versions(spark, store)):
        if path_exists(spark, f"{_folder(store, version)}/{_MARKER}"):
            return version
    return None


def read_table(spark: SparkSession, store: str, name: str, version: int | None = None) -> DataFrame:
    """The table ``name`` of a committed version (default: the latest)."""
    version = latest_version(spark, store) if version is None else version
    if version is None or not path_exists(spark, f"{_folder(store, version)}/{_MARKER}"):
        raise FileNotFoundError(f"no committed version {'' if version is None else version} in {store}")
    return spark.read.parquet(f"{_folder(store, version)}/{name}")


Tables = dict[str, DataFrame]


def commit_tables(
    spark: SparkSession,
    store: str,
    tables: dict[str, DataFrame | Callable[[Tables], DataFrame]],
    check: Callable[[Tables], None] | None = None,
) -> int:
    """Write ``tables`` as the next version of ``store``; returns its number.

    A table may be given as a function of those written before it. ``check`` gets the written tables, read back, before they count; if it
    raises, the latest version stays as it was.
    """
    version = max(_all_versions(spark, store), default=0) + 1
    written = {}
    for name, given in tables.items():
        df = given(written) if callable(given) else given
        path = f"{_folder(store, version)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    if check:
        check(written)
    write_marker(spark, f"{_folder(store, version)}/{_MARKER}")
    return version

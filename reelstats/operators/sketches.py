"""Approximate statistics with bounded state, in one pass over the rows.

Both use Spark's mergeable sketches: every task keeps one of bounded size per
group, and only sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_key(df: DataFrame, key: str, value: str, registers_log2: int = 14) -> DataFrame:
    """``key, _n``: estimated number of distinct ``value`` of every non-null ``key``.

    HyperLogLog sketches count small groups exactly; the relative standard
    error of large ones is about ``0.8 / sqrt(2**registers_log2)``. Null
    values do not count.
    """
    rows = df.where(F.col(key).isNotNull())
    sketch = F.hll_sketch_agg(value, registers_log2)
    return rows.groupBy(key).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("_n"))


def heavy_hitters(df: DataFrame, col: str, min_share: float = 0.01, capacity: int = 10_000) -> DataFrame:
    """``col, est_count``: items holding at least about ``min_share`` of the rows, with estimates.

    One frequent-items sketch of at most ``capacity`` counters passes over
    the rows; items whose estimate reaches ``0.75 * min_share`` of them are
    kept. With ``capacity >= 16 / min_share`` no item with ``min_share`` of the
    rows is missed and none with half of it is reported.
    """
    rows = df.where(F.col(col).isNotNull())
    most = min(capacity, int(2 / min_share))
    counted = rows.agg(F.expr(f"approx_top_k(`{col}`, {most}, {capacity})").alias("top"), F.count(F.lit(1)).alias("n"))
    items = counted.select("n", F.inline("top"))
    return items.where(F.col("count") >= 0.75 * min_share * F.col("n")).select(F.col("item").alias(col), F.col("count").alias("est_count"))

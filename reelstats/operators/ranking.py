"""Ordering, top-k and 1-based positions.

* ``top_k`` keeps the first k rows of a total order. Spark plans it as
  ``TakeOrderedAndProject``: every task keeps its own k best rows and only
  those k x tasks rows are merged, so no full sort or shuffle of the input.
* ``top_k_per_group`` keeps the k best rows per group with ``row_number``;
  Spark's window group limit cuts each group to k rows before the shuffle.
* ``with_positions`` numbers an entire ordered table without moving it into
  one partition: a range-partitioned sort, per-partition row counts, and
  prefix offsets over the (few) partition counts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str | None = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` (a total order), with an optional 1..k rank."""
    head = df.orderBy(*order).limit(k)
    if rank_col is None:
        return head
    # At most k rows reach this window.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The ``k`` first rows of ``order`` within every group, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def with_positions(
    df: DataFrame, order: list[Column], pos_col: str = "pos", stage: Callable[[DataFrame], DataFrame] = reliable_checkpoint
) -> DataFrame:
    """All rows of ``df`` with their 1-based place in ``order`` (a total order).

    The sorted rows get ``monotonically_increasing_id`` (partition index in
    the high bits, row index in the low bits) and are checkpointed so the
    ids cannot change if a task is recomputed. Offsets come from one count
    per partition; that table has as many rows as partitions and is
    broadcast. ``stage`` stores the sorted rows and reads them back.
    """
    ordered = stage(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    offsets = (
        ordered.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ordered.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, (F.col("_offset") + local + 1).cast("bigint"))
        .drop("_part", "_offset", "_mid")
    )

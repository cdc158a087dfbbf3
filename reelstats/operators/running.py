"""Running totals per key, where one key may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def running_totals(df: DataFrame, key: str, order: list[Column], values: dict[str, str]) -> DataFrame:
    """``df`` with, for each ``{new column: value column}``, the total over all earlier rows of the same ``key``.

    Rows are range-sorted by key and ``order`` and staged once.
    A key with many rows then spreads over several partitions, each of which
    adds up its own part; what the parts before it hold is added from a table
    with at most one row per partition, as only a partition's first key can
    have begun in an earlier one. Rows that tie in ``order`` take a fixed but
    arbitrary sequence and may spread as well. ``key`` may not be null.
    """
    spread = df.withColumn("_spread", F.monotonically_increasing_id())
    rows = spread.orderBy(F.col(key), *order, "_spread").drop("_spread").withColumn("_row", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(rows, "running-totals").withColumn("_part", F.shiftright("_row", _ROW_BITS))
    parts = ordered.groupBy("_part", key).agg(*(F.sum(value).alias(f"_part_{new}") for new, value in values.items()))
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select("_part", key, *(F.sum(f"_part_{new}").over(earlier).alias(f"_before_{new}") for new in values))
    # Null where a key begins, so at most one row per partition is left.
    continued = before.where(F.coalesce(*(F.col(f"_before_{new}") for new in values)).isNotNull())
    within = Window.partitionBy("_part", key).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumns({new: F.coalesce(F.sum(value).over(within), F.lit(0)) for new, value in values.items()})
        .join(F.broadcast(continued), ["_part", key], "left")
        .withColumns({new: F.col(new) + F.coalesce(f"_before_{new}", F.lit(0)) for new in values})
        .drop("_part", "_row", *(f"_before_{new}" for new in values))
    )

"""Running totals over a whole ordered table, without one task seeing all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstats.session import reliable_checkpoint

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's place in its partition in the low 33 bits


def with_running_totals(df: DataFrame, order: list[Column], values: dict[str, str]) -> DataFrame:
    """``df`` with, for each ``{new column: value column}``, the total of all rows before a row.

    The rows are range-sorted and staged once; every partition adds up its
    values, and a row's total is that of the partitions before its own plus
    that of the earlier rows in it. Rows that tie in ``order`` keep a fixed
    but arbitrary sequence and may spread over several partitions.
    """
    spread = df.withColumn("_spread", F.monotonically_increasing_id())
    ordered = reliable_checkpoint(
        spread.orderBy(*order, "_spread").drop("_spread").withColumn("_row", F.monotonically_increasing_id()), "running-totals"
    ).withColumn("_part", F.shiftright("_row", _ROW_BITS))
    # As many rows as partitions.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        ordered.groupBy("_part")
        .agg(*(F.sum(v).alias(f"_sum_{new}") for new, v in values.items()))
        .select("_part", *(F.coalesce(F.sum(f"_sum_{new}").over(earlier), F.lit(0)).alias(f"_base_{new}") for new in values))
    )
    within = Window.partitionBy("_part").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        ordered.withColumns({new: F.coalesce(F.sum(v).over(within), F.lit(0)) for new, v in values.items()})
        .join(F.broadcast(parts), "_part")
        .withColumns({new: F.col(new) + F.col(f"_base_{new}") for new in values})
        .drop("_part", "_row", *(f"_base_{new}" for new in values))
    )

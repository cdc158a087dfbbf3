"""Gap-based sessions per user, computed without a per-user hot spot.

Ratings of a user belong to one session while consecutive timestamps are
less than ``gap`` seconds apart. A plain window over each user's timeline
would put a user holding a large share of all ratings into one task, so
sessions are built bottom-up over time buckets:

1. Within each (user, bucket) of the finest bucket size, sort the distinct
   timestamps and cut them into local sessions.
2. A local session that starts at least ``gap`` after its bucket's start
   and ends at least ``gap`` before its bucket's end cannot merge with a
   neighbour bucket: it is final. Only the others (at most two per bucket)
   go up a level.
3. The next level uses coarser buckets and merges the carried sessions the
   same way; the last level is per user and sees at most two sessions per
   coarsest bucket.

Every level is a window over bounded partitions followed by an aggregate,
all native Spark operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LEVELS = (7_200, 172_800, 5_529_600)  # 2 hours, 2 days, 64 days


def _merge_runs(spans: DataFrame, partition: list[str], gap: int) -> DataFrame:
    """Merge ``start, last, n`` spans of each partition whose neighbours are
    less than ``gap`` apart (spans sorted by start)."""
    order = Window.partitionBy(*partition).orderBy("start", "last")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev_last = F.max("last").over(before)
    marked = spans.withColumn(
        "_new", F.when(prev_last.isNull() | (F.col("start") >= prev_last + gap), 1).otherwise(0)
    ).withColumn("_run", F.sum("_new").over(upto))
    return marked.groupBy(*partition, "_run").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("n").alias("n")
    ).drop("_run")


def sessionize(
    events: DataFrame, gap: int = 1_800, levels: tuple[int, ...] = DEFAULT_LEVELS, weight: str | None = None
) -> DataFrame:
    """``user_id, session_start, session_last, rating_count`` from ``user_id, ts`` rows.

    Rows with a null ``ts`` are ignored; repeated rows count again, or count
    ``weight`` times when a weight column is given. ``session_last`` is the
    last timestamp of the session (epoch seconds).
    """
    rows = F.sum(weight) if weight else F.count(F.lit(1))
    spans = (
        events.where(F.col("ts").isNotNull())
        .groupBy("user_id", "ts")
        .agg(rows.cast("bigint").alias("n"))
        .select("user_id", F.col("ts").alias("start"), F.col("ts").alias("last"), "n")
    )
    finished = None
    for size in levels:
        bucket = F.floor(F.col("start") / size)
        merged = _merge_runs(spans.withColumn("_bucket", bucket), ["user_id", "_bucket"], gap)
        low = F.col("_bucket") * size
        interior = (F.col("start") >= low + gap) & (F.col("last") < low + size - gap)
        done = merged.where(interior).drop("_bucket")
        finished = done if finished is None else finished.unionByName(done)
        spans = merged.where(~interior).drop("_bucket")
    final = _merge_runs(spans, ["user_id"], gap)
    finished = final if finished is None else finished.unionByName(final)
    return finished.select(
        "user_id",
        F.col("start").alias("session_start"),
        F.col("last").alias("session_last"),
        F.col("n").alias("rating_count"),
    )

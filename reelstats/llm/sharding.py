"""Contiguous shards of nearly equal byte size.

Documents keep their id order. The bytes before each document come from
per-partition totals, and a document goes to the shard in whose equal share of
all bytes its middle lies, so a shard's size differs from the ideal by less
than the longest document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.totals import with_running_totals


def balanced_shards(docs: DataFrame, shards: int) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    ``size`` is the text's UTF-8 bytes plus one; a null text counts as empty,
    a null id sorts first, and repeated rows each get a slot of their own.
    Slots number a shard's documents from 0. Shards can stay empty when there
    are fewer documents than shards or one document outweighs a share.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit(1).alias("one"))
    placed = with_running_totals(sized, [F.col("doc_id"), F.col("size"), F.col("text_crc32")], {"before": "size", "place": "one"})
    total = placed.agg(F.sum("size")).first()[0] or 1
    middle = (F.col("before") + F.col("size") / 2) / total
    cut = placed.withColumn("shard", F.least(F.lit(shards - 1), F.floor(middle * shards)).cast("int"))
    first = cut.groupBy("shard").agg(F.min("place").alias("first"))  # one row for each shard
    return cut.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).cast("long").alias("slot")
    )

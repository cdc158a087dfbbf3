"""Clean a corpus and pack it into training sequences.

``STAGES`` run in order over a table of documents (``doc_id, text, lang,
source, n_chars``). Each takes the Spark session, the documents that the stage
before it kept, and the data folder with any further tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import queries, repeats, simhash, toxicity
from reelstats.llm.text import unused_names
from reelstats.session import reliable_checkpoint
from reelstats.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model fitted on the table ``labels`` finds toxic."""
    return toxicity.without_toxic(docs, toxicity.fit_toxicity(docs, load_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that of the smallest id.

    Rows count one by one: of repeated rows one stays, and different texts
    under one id are judged apart. A row without an id stays only if its whole
    group has none.
    """
    # Stored, so that a row has the same number whenever it is read.
    [row] = unused_names(docs, "row")
    rows = reliable_checkpoint(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicate_groups(rows.select(F.col(row).alias("doc_id"), "text"), shingle=4, max_bits=4)
    members = groups.select(F.col("doc_id").alias(row), "component_id").join(rows.select(row, "doc_id"), row)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    kept = members.groupBy("component_id").agg(first.alias(row)).select(row)
    return rows.join(kept, row, "left_semi").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes and more that a document of smaller id also has; all documents stay."""
    cut = repeats.without_repeats(docs, 50, whole_characters=True)
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    shorter = F.when(F.size("removed") > 0, F.length(text).cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars"))
    return cut.withColumns({"n_chars": shorter, "text": text}).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens, neighbours in wording together."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of the last stage over the table ``documents``; every other one is stored and read again."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = reliable_checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)

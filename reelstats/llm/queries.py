"""The corpus operators applied to the tables of a data folder.

Every function takes ``(spark, base)`` and covers the whole table; the result
holds ids and digests in place of texts.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import (
    alignment,
    bpe,
    centroids,
    chat,
    exact_search,
    language_model,
    nearest,
    packing,
    repeats,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from reelstats.llm.vectors import is_finite
from reelstats.session import reliable_checkpoint
from reelstats.sources.tables import load_table

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _held_out(key: Column, folds: int) -> Column:
    """Whether a row is kept from training: its key's CRC-32 leaves 2 when divided by ``folds``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == 2, F.lit(False))


def scored_documents(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document by a language model of six sevenths of them."""
    docs, held_out = load_table(spark, base, "documents"), _held_out(F.col("doc_id"), 7)
    model = language_model.count_pairs(docs.where(~held_out))
    return language_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Remove from every document the 50-byte strings that an earlier one has; sizes and a digest of the rest."""
    cut = repeats.without_repeats(load_table(spark, base, "documents").select("doc_id", "text"), 50)
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + size).cast("long").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def balanced_shards(spark: SparkSession, base: str) -> DataFrame:
    """Deal all documents into eight contiguous shards of nearly equal bytes."""
    placed = sharding.balanced_shards(load_table(spark, base, "documents"), 8)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint every document and name its group of near copies."""
    groups = simhash.near_duplicate_groups(load_table(spark, base, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxic_documents(spark: SparkSession, base: str) -> DataFrame:
    """Score every document's toxicity with a model fitted on three quarters of the labels."""
    docs, labels = load_table(spark, base, "documents"), load_table(spark, base, "labels")
    weights = toxicity.fit_toxicity(docs, labels.where(~_held_out(F.col("doc_id"), 4)))
    return toxicity.toxicity_scores(docs, weights).select(
        "doc_id", _held_out(F.col("doc_id"), 4).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def highest_products(spark: SparkSession, base: str) -> DataFrame:
    """For every 50th embedding, the five others of highest inner product, in whole numbers."""
    rows = load_table(spark, base, "embeddings").where(is_finite(F.col("embedding")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    vectors = rows.select(F.col("vec_id").alias("id"), whole.alias("vector"))
    found = exact_search.exact_top_k(vectors.where(F.col("id") % 50 == 0), vectors, 5)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block every page: by rule, else by a model trained on the URLs that rules decide."""
    pages = load_table(spark, base, "pages")
    parts = pages.select(url_filter.url_host(F.col("url")).alias("host"), url_filter.url_path(F.col("url")).alias("path"))
    rule = url_filter.fitting_rule(F.col("host"), F.col("path"), URL_RULES)
    blocked = rule.isin([r for r, verdict in URL_RULES.items() if verdict == "block"]).cast("int")
    weights = url_filter.fit_url_filter(parts.select("host", "path", blocked.alias("blocked")))
    return url_filter.judge_urls(pages, URL_RULES, weights)


def encoded_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its token ids and of the decoded text."""
    docs = load_table(spark, base, "documents")
    encoded = bpe.encode_documents(docs, bpe.read_vocabulary(vocabulary or bpe.default_vocabulary()))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """For every 20th embedding, twenty near neighbours by inner product."""
    rows = load_table(spark, base, "embeddings").where(is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0))
    vectors = rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = nearest.nearest_vectors(vectors.where(F.col("id") % 20 == 0), vectors, 20)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def packed_documents(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4096 tokens; a digest of every piece."""
    return packed_pieces(load_table(spark, base, "documents"), vocabulary)


def packed_pieces(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The pieces of ``docs`` in sequences of 4096 tokens, their tokens replaced by a CRC-32."""
    packed = packing.pack_documents(docs, bpe.read_vocabulary(vocabulary or bpe.default_vocabulary()))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def aligned_tokens(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Align the tokens of two vocabularies in every document, and look up how common the linked pairs are."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as f:
        pieces = f.read()
    letters = bpe.read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    found = alignment.align_tokens(load_table(spark, base, "documents"), letters, pieces)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    stored = reliable_checkpoint(found.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens")
    return alignment.link_counts(stored).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def clustered_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Deal all embeddings of 64 components, in whole numbers, to 40 centroids that move five times."""
    rows = load_table(spark, base, "embeddings").where(is_finite(F.col("embedding")) & (F.size("embedding") == 64))
    # Bounded before rounding, so that it fits a long.
    most = float(centroids.MOST)
    whole = F.transform("embedding", lambda x: F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), x.cast("double") * 256))))
    start = F.sha2(F.concat(F.lit("2:"), F.col("id").cast("string")), 256).asc_nulls_last()
    found, places = centroids.cluster_vectors(rows.select(F.col("vec_id").alias("id"), whole.alias("vector")), start, k=40, rounds=5)
    dealt = reliable_checkpoint(found, "clustered-vectors")
    # One row for each centroid.
    sums = dict(dealt.groupBy("cluster").agg(F.sum("distance")).collect())
    digests = [hashlib.sha256(",".join(map(str, place)).encode()).hexdigest() for place in places.tolist()]
    about = [(i, sums[i], sum(sums.values()), digests[i]) for i in sums]
    named = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return dealt.join(F.broadcast(named), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


_DIGESTS = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, turns_out_of_order long"
)


def formatted_conversations(turns: DataFrame, template: chat.ChatTemplate = chat.INSTRUCTIONS) -> DataFrame:
    """Format conversations (``conv_id, turn, role, text``) and read them back; sizes and digests of what is read."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = None
        for batch in batches:
            done = []
            for conv_id, place, fits, segments in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "in_order", "segments"))):
                if place == 0:
                    done += [own] if own else []
                    own = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0]
                formatted = "".join(s["text"] for s in segments)
                for role, text in template.read(formatted):
                    own[1] += 1
                    own[2].update(f"{role}\n{text}\n".encode())
                learned = template.unescape("".join(s["text"] for s in segments if s["loss"]))
                own[3] += len(learned)
                own[4].update(learned.encode())
                own[5] += len(formatted)
                own[6] += not fits
            yield table(done)
        yield table([own] if own else [])

    def table(rows: list[list]) -> pa.RecordBatch:
        values = [[x.hexdigest() if hasattr(x, "hexdigest") else x for x in row] for row in rows]
        kinds = [pa.string() if "string" in c else pa.int64() for c in _DIGESTS.split(", ")]
        names = [c.split()[0] for c in _DIGESTS.split(", ")]
        return pa.RecordBatch.from_arrays([pa.array([row[i] for row in values], kind) for i, kind in enumerate(kinds)], names)

    return chat.format_conversations(turns, template).mapInArrow(read, _DIGESTS)

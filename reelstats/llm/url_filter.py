"""Allow or block URLs: by rules where one fits, else by a learned model.

The model is a sparse logistic regression (``linear``) on hashed character
n-grams of host and path, trained from a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelstats.llm.linear import FEATURES, Scorer, Weights, fit_rows


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of the ``host/path`` rules that fits, or null.

    A rule fits its host and all subdomains where the path starts with the
    rule's path. ``rules`` maps each rule to ``allow`` or ``block``.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        domain, _, rest = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + rest)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def features(host: str | None, path: str | None, shortest: int = 3, longest: int = 5) -> np.ndarray:
    """Distinct feature numbers of all character n-grams of host and of path, kept apart."""
    grams = {
        mark + part[i : i + n]
        for mark, part in (("h", f"^{host or ''}$"), ("p", f"^{path or ''}$"))
        for n in range(shortest, longest + 1)
        for i in range(max(1, len(part) - n + 1))
    }
    return np.unique(np.array([xxhash.xxh64_intdigest(g.encode("utf-8", "surrogatepass")) % FEATURES for g in grams], np.int64))


def fit_url_filter(labelled: DataFrame, most_urls: int = 10_000) -> Weights:
    """Weights learned from ``host, path, blocked`` rows (0 or 1; nulls are left out).

    Repeated rows count once. A larger table is cut to ``most_urls`` distinct
    rows by a hash of their content, which keeps the fit one small task.
    """
    rows = labelled.where("host is not null and path is not null and blocked is not null")
    distinct = rows.select("host", "path", F.col("blocked").cast("int").alias("target")).distinct()
    picked = distinct.orderBy(F.xxhash64("host", "path"), "host", "path", "target").limit(most_urls)
    return fit_rows(picked, features, ["host", "path"], l1=0.3)


def judge_urls(pages: DataFrame, rules: dict[str, str], weights: Weights) -> DataFrame:
    """``page_id, host, path, rule, verdict, block_score`` for every row of ``pages`` (``page_id, url``).

    The fitting rule decides; without one the verdict is ``block`` where the
    model gives a probability of 0.5 or more. A null url, or one without
    ``://``, has an empty host and path and is judged like any other.
    ``block_score`` is null where a rule decided.
    """
    split = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    ruled = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    sent = pages.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(sent.value)
        for batch in batches:
            host, path, rule = (batch.column(c).to_pylist() for c in ("host", "path", "rule"))
            scores = [None if r else scorer(features(h, p)) for h, p, r in zip(host, path, rule)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "block_score"])

    judged = ruled.mapInArrow(score, StructType([*ruled.schema.fields]).add("block_score", "double"))
    by_rule = F.element_at(F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)), F.col("rule")) if rules else F.lit(None)
    by_model = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(by_rule, by_model).alias("verdict"), "block_score")

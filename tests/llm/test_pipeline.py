"""The cleaning pipeline, stage by stage and whole, on documents made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from reelstats.llm import repeats

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "this made-up passage of several plain words stands in more than one of the texts"


def _prose(seed: int, words: int = 40) -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefgh", k=r.randint(3, 8))) for _ in range(words))


def _docs(spark, texts: list[tuple], more: str = ""):
    rows = [(i, t, "en", "web", len(t) if t is not None else None) for i, t in texts]
    df = spark.createDataFrame(rows, COLUMNS)
    return df.selectExpr("*", *(f"doc_id as {c}" for c in more.split()))


@pytest.mark.parametrize("texts", [[], [(1, "short")], [(1, None), (2, "")], [(1, _prose(1, 150_000)), (2, "thirty bytes follow the megabyte")]])
def test_few_bytes_to_compare(spark, texts):
    found = repeats.without_repeats(_docs(spark, texts).coalesce(1), 50).collect()
    assert {(r.doc_id, len(r.removed), r.kept.decode()) for r in found} == {(i, 0, t or "") for i, t in texts}


def test_stages_keep_columns_that_clash(spark):
    docs = _docs(spark, [(1, _prose(1) + PASSAGE), (2, PASSAGE + _prose(2)), (3, _prose(1) + PASSAGE)], "row _row id _id key _key spans _spans")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, "")
    assert kept.columns == cut.columns == docs.columns
    rows = {r.doc_id: r for r in cut.collect()}
    assert rows.keys() == {1, 2}
    assert all(set(r[5:]) == {r.doc_id} for r in rows.values())
    assert rows[1].text == _prose(1) + PASSAGE
    assert rows[2].text == _prose(2) and rows[2].n_chars == len(_prose(2))


def test_whole_run(spark, scratch):
    toxic = [f"{_prose(i)} vileword {_prose(i + 500)}" for i in range(40)]
    clean = [_prose(1000 + i) for i in range(60)]
    texts = list(enumerate([*toxic, *clean])) + [(200, clean[0]), (201, clean[1] + " " + PASSAGE), (202, PASSAGE + " " + _prose(7)), (203, None), (204, "")]
    _docs(spark, texts).write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i < 40)) for i in range(0, 100) if i % 5] + [(None, 1, 1), (99, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    left = {p.doc_id for p in pieces}
    assert not left & set(range(40)), "toxic documents, also those without a label, are dropped"
    assert left >= set(range(40, 100)) and 200 not in left, "of copies the smallest id stays, and clean texts stay"
    assert [name for name, _ in corpus_pipeline.STAGES] == ["toxicity", "near copies", "repeated passages", "packing"]
    assert max(p.offset + p.length for p in pieces) <= 4096

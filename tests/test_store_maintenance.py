"""Exports, versioned catalog merges and append-once rating deliveries."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from compare import spark_rows
from fixtures import write_text
from reelstats.sources import tables
from reelstats.sources.parsing import parse_timed_rating_lines
from reelstats.plans import store_maintenance as sm
from reelstats.sources import stores


def test_json_export_round_trip(spark, data_root, scratch):
    base = f"{data_root}/odd"
    movies = spark.read.parquet(f"{base}/movies.parquet")
    back = sm.json_lines_export(spark, base, os.path.join(scratch, "json"))
    assert spark_rows(back) == spark_rows(movies)
    with pytest.raises(Exception):
        sm.export_json_lines(movies, os.path.join(scratch, "json"))


def test_tuple_export_lines(spark, scratch):
    # Made-up titles with commas, parentheses and a null.
    df = spark.createDataFrame([(1, "A, The (1999)"), (2, None), (2, None)], "movie_id long, title string")
    back = sm.export_tuple_text(df, "movie_id", "title", os.path.join(scratch, "t"))
    assert sorted(r.value for r in back.collect()) == ["(1,A, The (1999))", "(2,null)", "(2,null)"]


def test_catalog_merge_versions_and_idempotence(spark, scratch):
    store = os.path.join(scratch, "catalog")
    stored = spark.createDataFrame(
        [(42, "Old", "Drama"), (42, "Old", "Drama"), (7, "Keep", "Comedy"), (7, "Keep", "Comedy")],
        "movie_id long, title string, genres string",
    )
    assert stores.write_catalog_version(stored, store) == 1
    delivery = spark.createDataFrame([("0042::New::Comedy",), ("0042::New::Comedy",), ("bad",), ("9::Nine::War",)], "value string")
    v = sm.merge_catalog_delivery(spark, store, delivery, os.path.join(scratch, "q1"))
    assert v == 2
    want = sorted([(7, "Keep", "Comedy"), (7, "Keep", "Comedy"), (9, "Nine", "War"), (42, "New", "Comedy")])
    assert sorted(map(tuple, stores.read_catalog(spark, store).collect())) == want
    sm.merge_catalog_delivery(spark, store, delivery, os.path.join(scratch, "q2"))
    assert sorted(map(tuple, stores.read_catalog(spark, store).collect())) == want
    assert sorted(map(tuple, stores.read_catalog(spark, store, 1).collect())) == sorted(map(tuple, stored.collect()))
    assert [r.reason for r in spark.read.parquet(os.path.join(scratch, "q1")).collect()] == ["too_few_fields"]


def test_uncommitted_version_is_ignored(spark, scratch):
    store = os.path.join(scratch, "catalog")
    stores.write_catalog_version(spark.createDataFrame([(1, "A", "B")], "movie_id long, title string, genres string"), store)
    os.makedirs(os.path.join(store, "version=00000002"))  # a stopped write: no _SUCCESS
    assert stores.catalog_versions(spark, store) == [1]
    assert stores.read_catalog(spark, store).count() == 1


def test_rating_delivery_appends_once(spark, scratch):
    lines = os.path.join(scratch, "ratings.dat")
    write_text(lines, ["1::2::3::1007164800", "1::2::3::1007164800", "1::2::x::1", "4::5::4.5::1024142400"])
    delivery = spark.read.text(lines)
    store, quarantine = os.path.join(scratch, "store"), os.path.join(scratch, "q")
    t = dt.datetime(2027, 1, 1, tzinfo=dt.timezone.utc)
    assert sm.append_rating_delivery(spark, store, delivery, quarantine, load_time=t) is True
    assert sm.append_rating_delivery(spark, store, delivery, quarantine, load_time=t) is False
    rows = stores.read_rating_store(spark, store).collect()
    assert sorted((r.user_id, r.movie_id, r.rating, r.ts) for r in rows) == [(1, 2, 3.0, 1007164800), (1, 2, 3.0, 1007164800), (4, 5, 4.5, 1024142400)]
    assert {r.ingest_time for r in rows} == {t.replace(tzinfo=None)}


def test_delivery_is_known_by_its_content(spark, scratch):
    # Made-up lines: the second day's delivery arrives under the first day's name.
    lines, store = os.path.join(scratch, "ratings.dat"), os.path.join(scratch, "store")
    for day, added in ((["1::2::3::1007164800"], True), (["7::8::4::1024142400", "7::8::4::1024142400"], True)):
        write_text(lines, day)
        assert sm.append_rating_delivery(spark, store, spark.read.text(lines), os.path.join(scratch, "q")) is added
    moved = os.path.join(scratch, "again.dat")
    write_text(moved, ["7::8::4::1024142400", "7::8::4::1024142400"])
    assert sm.append_rating_delivery(spark, store, spark.read.text(moved), os.path.join(scratch, "q")) is False
    assert stores.read_rating_store(spark, store).count() == 3


def test_rating_delivery_append_adds_valid_lines_once(spark, sf001):
    got = sm.rating_delivery_append(spark, sf001)
    valid = parse_timed_rating_lines(tables.rating_lines(spark, sf001)).valid()
    assert got.count() == tables.ratings(spark, sf001).count() + valid.count()


def test_rating_delivery_rerun_after_stop(spark, scratch):
    lines = os.path.join(scratch, "ratings.dat")
    write_text(lines, ["1::2::3::1007164800"])
    delivery = spark.read.text(lines)
    store = os.path.join(scratch, "store")
    did = sm.delivery_fingerprint(delivery)
    # A stopped load left files but no loaded marker.
    os.makedirs(os.path.join(store, f"delivery={did}"))
    write_text(os.path.join(store, f"delivery={did}", "part-partial.txt"), ["junk"])
    assert sm.append_rating_delivery(spark, store, delivery, os.path.join(scratch, "q")) is True
    assert stores.read_rating_store(spark, store).count() == 1

"""Jobs that change stores in one commit: results, reruns and stops half-way, on small made-up tables."""

from __future__ import annotations

import pytest

from fixtures import write_lines, write_movies, write_ratings
from reelstats.plans import store_builds
from reelstats.sources import tables, versions
from reelstats.sources.parsing import parse_movie_lines
from reelstats.sources.stores import merge_catalog

TS = 1_700_000_000


class Stopped(Exception):
    pass


@pytest.fixture()
def stop_before_commit(monkeypatch):
    def stop(*_):
        raise Stopped

    def arm():
        monkeypatch.setattr(versions, "write_marker", stop)
        return monkeypatch

    return arm


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_every_rating_has_one_fate(spark, scratch):
    rows = [
        (1, 1, 4.0, TS, 50),
        (1, 1, 4.0, TS, 10),  # a copy that arrived earlier
        (1, 1, 2.0, TS - 5, 90),  # superseded
        (2, 1, 3.0, TS, 5),
        (2, 1, 3.5, TS, 5),  # same time and arrival: the higher stays
        (3, 1, 5.0, TS, 5),
        (3, 1, 1.0, TS, 6),  # same time: the later arrival stays
        (4, 1, 4.25, TS, 0),
        (4, None, 4.0, TS, 0),
        (4, 1, float("nan"), TS, 0),
    ]
    store = f"{scratch}/store"
    store_builds.build_rating_store(tables.ratings(spark, write_ratings(scratch, rows)), store)
    kept = versions.read_table(spark, store, "ratings")
    assert _rows(kept.select("user_id", "rating", "times_rated")) == [(1, 4.0, 2), (2, 3.5, 2), (3, 1.0, 2)]
    assert kept.where("user_id = 1 and ingest_time = timestamp'2024-01-01 00:00:10'").count() == 1
    assert dict(versions.read_table(spark, store, "fates").collect()) == {"kept": 3, "copied": 1, "superseded": 3, "unusable": 3}
    assert _rows(versions.read_table(spark, store, "quarantine").select("reason")) == [("nan_rating",), ("null_movie",), ("off_step",)]


def test_no_ratings(spark, scratch):
    store_builds.build_rating_store(tables.ratings(spark, write_ratings(scratch, [])), f"{scratch}/store")
    assert set(dict(versions.read_table(spark, f"{scratch}/store", "fates").collect()).values()) == {0}


LINES = ["1::5::4::1700000000", "1::5::4::1700000000", "2::5::-1::1700000000", "9::9::9::1", "x::5::4::1", ""]


def test_a_delivery_is_added_to_the_totals_once(spark, scratch, stop_before_commit):
    store = f"{scratch}/totals"
    write_lines(scratch, "rating_lines", LINES)
    write_lines(f"{scratch}", "reordered", LINES[::-1])
    log = tables.ratings(spark, write_ratings(scratch, [(1, 5, 3.0, TS, 0), (1, 5, None, TS, 0)]))
    lines = tables.rating_lines(spark, scratch)
    store_builds.start_totals(log, store)
    before = _rows(versions.read_table(spark, store, "totals"))
    assert before == [(5, 2023, 11, 1, 3.0)]

    patched = stop_before_commit()  # everything is written but the marker
    with pytest.raises(Stopped):
        store_builds.refresh_totals(spark, store, lines)
    patched.undo()
    assert _rows(versions.read_table(spark, store, "totals")) == before
    assert versions.read_table(spark, store, "deliveries").isEmpty()

    assert store_builds.refresh_totals(spark, store, lines)
    after = [(5, 2023, 11, 4, 10.0), (9, 1970, 1, 1, 9.0)]
    assert _rows(versions.read_table(spark, store, "totals")) == after
    assert _rows(versions.read_table(spark, store, "quarantine").select("value")) == [("",), ("x::5::4::1",)]
    reordered = spark.read.parquet(f"{scratch}/reordered.parquet")
    assert not store_builds.refresh_totals(spark, store, reordered)
    assert _rows(versions.read_table(spark, store, "totals")) == after
    assert store_builds.refresh_totals(spark, store, lines.where("value like '9%'"))
    assert _rows(versions.read_table(spark, store, "totals"))[1] == (9, 1970, 1, 2, 18.0)
    assert versions.read_table(spark, store, "deliveries").count() == 2


@pytest.mark.parametrize(
    "line, user",
    [("007::1::4::9", "7"), (" 7 ::1", "7"), ("x7::1", "7"), ("7,1,4,9", "7"), ("77::7::4::9", "77"), ("", ""), ("a,7", ""),
     ("-7::1", "-7"), ("3-7::1", "3"), ("--07", "-7"), ("000", "0"), ("-0::1", "0"), (":7", "7"), ("12345678901234567890::1", "12345678901234567890")],
)
def test_user_named_by_a_line(spark, line, user):
    assert spark.createDataFrame([(line,)], "value string").select(store_builds.named_user("value")).first()[0] == user


def test_erasure_changes_both_tables_or_neither(spark, scratch, stop_before_commit, monkeypatch):
    write_lines(scratch, "rating_lines", ["007::1::4::9", "7,bad", "8::7::4::9", "8::7::4::9", ""])
    ratings = tables.ratings(spark, write_ratings(scratch, [(7, 1, 4.0, TS, 0), (7, None, None, None, 0), (8, 7, 4.0, TS, 0)]))
    lines, store = tables.rating_lines(spark, scratch), f"{scratch}/erased"
    store_builds.erase_users(ratings, lines, [99], store)
    assert versions.read_table(spark, store, "ratings").count() == 3  # nothing to remove

    patched = stop_before_commit()
    with pytest.raises(Stopped):
        store_builds.erase_users(ratings, lines, [7], store)
    patched.undo()
    assert (versions.read_table(spark, store, "ratings").count(), versions.read_table(spark, store, "rating_lines").count()) == (3, 5)

    store_builds.erase_users(*(versions.read_table(spark, store, t) for t in ("ratings", "rating_lines")), [7], store)
    assert _rows(versions.read_table(spark, store, "ratings").select("user_id")) == [(8,)]
    assert _rows(versions.read_table(spark, store, "rating_lines")) == [("",), ("8::7::4::9",), ("8::7::4::9",)]
    assert _rows(versions.read_table(spark, store, "removed")) == [("rating_lines", 7, 2), ("ratings", 7, 2)]


def test_a_failed_check_leaves_the_version_before(spark, scratch):
    store, one = f"{scratch}/store", spark.range(1)

    def refuse(written):
        assert written["t"].count() == 2
        raise RuntimeError("a listed user is still there")

    versions.commit_tables(spark, store, {"t": one})
    with pytest.raises(RuntimeError, match="still there"):
        versions.commit_tables(spark, store, {"t": spark.range(2)}, refuse)
    assert versions.read_table(spark, store, "t").count() == 1
    assert versions.commit_tables(spark, store, {"t": spark.range(3)}) == 3
    assert versions.read_table(spark, store, "t", 1).count() == 1
    with pytest.raises(FileNotFoundError):
        versions.read_table(spark, store, "t", 2)


MOVIES = [(1, "A", "Drama"), (1, "A", "Drama"), (1, "B", None), (2, None, "War"), (3, "C", "War"), (4, "D", "War")]


def test_review_of_a_delivery_before_and_after_its_merge(spark, scratch):
    lines = ["1::A::Drama", "1::A::Drama", "2::E::War", "3::C::War", "03::C::War", "5::F::War", "5::F::Drama", "x::F::War"]
    write_lines(scratch, "movie_lines", lines)
    write_movies(scratch, MOVIES)
    write_ratings(scratch, [(1, 1, None, None, 0), (1, 1, 4.0, TS, 0), (2, 4, 4.0, TS, 0)])
    assert _rows(store_builds.catalog_delivery_review(spark, scratch)) == [
        (1, "changed", 2, 1, True, True, 2),
        (2, "changed", 1, 1, True, False, 0),
        (3, "same", 1, 1, False, False, 0),
        (5, "new", 0, 2, True, True, 0),
    ]
    delivered = parse_movie_lines(tables.movie_lines(spark, scratch)).valid()
    merged = merge_catalog(tables.movies(spark, scratch), delivered)
    after = store_builds.review_catalog_delivery(merged, delivered, tables.ratings(spark, scratch))
    assert {(r.change, r.title_changed, r.genres_changed) for r in after.collect()} == {("same", False, False)}


def test_clean_catalog(spark, scratch):
    rows = [
        (1, "  Up (2009) ", "comedy| Drama |"),
        (1, "Up (2009)", "Comedy"),
        (2, "", "COMEDY|BlackComedy"),
        (3, "Old (99)", "Comedy|(no genres listed)"),
        (4, None, None),
        (4, None, None),
        (5, "Late (2001) ", "Comedy"),
        (5, "Zed (1950)\n", "Comedy"),
    ]
    store = f"{scratch}/clean"
    store_builds.build_clean_catalog(tables.movies(spark, write_movies(scratch, rows)), store)
    assert _rows(versions.read_table(spark, store, "movies")) == [
        (1, "Up (2009)", 2009, ["Comedy", "Drama"], 2),
        (2, None, None, ["BlackComedy", "Comedy"], 1),
        (3, "Old (99)", None, ["Comedy"], 1),
        (4, None, None, [], 1),
        (5, "Late (2001)", 2001, ["Comedy"], 2),
    ]
    assert _rows(versions.read_table(spark, store, "review").select("movie_id")) == [(1,), (1,), (5,), (5,)]


def test_deliveries_load_together_and_once(spark, scratch, stop_before_commit):
    write_lines(scratch, "movie_lines", ["1::New::Drama", "bad"])
    write_lines(scratch, "rating_lines", LINES)
    write_movies(scratch, MOVIES)
    store = f"{scratch}/store"
    given = (tables.movies(spark, scratch), tables.movie_lines(spark, scratch), tables.rating_lines(spark, scratch), store)
    patched = stop_before_commit()
    with pytest.raises(Stopped):
        store_builds.load_delivery(*given)
    patched.undo()
    assert versions.latest_version(spark, store) is None
    assert store_builds.load_delivery(*given)
    assert not store_builds.load_delivery(*given)
    assert versions.read_table(spark, store, "movies").where("movie_id = 1").count() == 1
    assert versions.read_table(spark, store, "ratings").count() == 4
    assert versions.read_table(spark, store, "quarantine").count() == 3

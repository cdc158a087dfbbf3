"""The seven delivery reports on the hand-made edge case."""

from __future__ import annotations

import json
import os

import pytest

from fixtures import DUPLICATE_IDS, EDGE_MOVIES, EDGE_RATINGS, write_delivery, write_text
from reelstats.plans import report_jobs as rj


@pytest.fixture()
def edge(scratch):
    return write_delivery(scratch, EDGE_MOVIES, EDGE_RATINGS)


def test_most_rated_movies_order_and_ties(spark, edge):
    rows = rj.most_rated_movies(spark, edge).collect()
    assert [(r.title, r.rating_count) for r in rows[:3]] == [
        ("Beta, The (1996)", 10),
        ("Alpha (1995)", 5),
        ("Flop (2001)", 2),
    ]
    assert [r.title for r in rows[3:]] == [
        "Gamma: Part II (1997)",
        "Twin (2000)",
        "Twin (2000)",
        '"Été" Comedy (2003)',
        "Lower (2004)",
        "Dark (2005)",
    ]
    assert [(r.title, r.rating_count) for r in rj.most_rated_movies(spark, edge, k=3).collect()] == [
        ("Beta, The (1996)", 10),
        ("Alpha (1995)", 5),
        ("Flop (2001)", 2),
    ]


def test_most_rated_report_text_order_and_cut_before_join(spark, edge):
    rows = rj.most_rated_movies_report(spark, edge).collect()
    assert [r.count_label for r in rows[:3]] == ["Rating count: 5", "Rating count: 2", "Rating count: 10"]
    assert rows[0].title_label == " Movie title: Alpha (1995)"
    short = rj.most_rated_movies_report(spark, edge, k=3).collect()
    # Movie 99 takes a slot among the top 3 but has no catalog row.
    assert [(r.count_label, r.title_label) for r in short] == [
        ("Rating count: 5", " Movie title: Alpha (1995)"),
        ("Rating count: 10", " Movie title: Beta, The (1996)"),
    ]


def test_good_comedy_counts(spark, edge):
    assert rj.good_comedy_title_count(spark, edge).collect()[0].total == 4
    row = rj.good_comedy_movie_count(spark, edge).collect()
    assert [(r.label, r.total) for r in row] == [("totalComedyMovies", 5)]


def test_top_romance_december_and_report(spark, edge):
    rows = rj.top_romance_december(spark, edge).collect()
    assert [(r.title, r.rating_sum) for r in rows] == [("Alpha (1995)", 6.0), ("Gamma: Part II (1997)", 5.0)]
    rep = rj.top_romance_december_report(spark, edge).collect()
    assert [(r.rating_sum, r.title) for r in rep] == [(6.0, "Alpha (1995)"), (5.0, "Gamma: Part II (1997)")]
    ny = rj.top_romance_december(spark, edge, tz="America/New_York").collect()
    assert [(r.title, r.rating_sum) for r in ny] == [("Alpha (1995)", 8.0), ("Gamma: Part II (1997)", 5.0)]


def test_december_ranking(spark, edge):
    rows = rj.december_rating_ranking(spark, edge).collect()
    assert [(r.title, r.rating_count) for r in rows] == [
        ("Alpha (1995)", 3),
        ("Flop (2001)", 2),
        ("Gamma: Part II (1997)", 1),
    ]


def test_session_time_zone_does_not_matter(spark, edge):
    before = rj.top_romance_december(spark, edge).collect()
    for tz in ("America/New_York", "Asia/Tokyo"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        try:
            assert rj.top_romance_december(spark, edge).collect() == before
            assert rj.december_rating_ranking(spark, edge).collect() == rj.december_rating_ranking(spark, edge).collect()
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_duplicate_catalog_ids_multiply(spark, scratch):
    base = write_delivery(scratch, EDGE_MOVIES + DUPLICATE_IDS, EDGE_RATINGS)
    assert [(r.title, r.rating_count) for r in rj.most_rated_movies(spark, base, k=2).collect()] == [
        ("Alpha (1995)", 10),
        ("Beta, The (1996)", 10),
    ]
    rep = rj.most_rated_movies_report(spark, base, k=2).collect()
    assert [r.count_label for r in rep] == ["Rating count: 5", "Rating count: 5", "Rating count: 10"]
    assert rj.good_comedy_title_count(spark, base).collect()[0].total == 4
    assert rj.good_comedy_movie_count(spark, base).collect()[0].total == 5
    q5 = [(r.title, r.rating_sum) for r in rj.top_romance_december(spark, base).collect()]
    assert q5 == [("Alpha (1995)", 12.0), ("Gamma Redux (1998)", 5.0), ("Gamma: Part II (1997)", 5.0)]
    q6 = [(r.rating_sum, r.title) for r in rj.top_romance_december_report(spark, base).collect()]
    assert q6 == [(12.0, "Alpha (1995)"), (12.0, "Alpha (1995)"), (10.0, "Gamma Redux (1998)"), (10.0, "Gamma: Part II (1997)")]


def test_no_ratings(spark, scratch):
    base = write_delivery(scratch, EDGE_MOVIES, [])
    assert rj.good_comedy_title_count(spark, base).collect()[0].total == 0
    for fn in (rj.most_rated_movies, rj.most_rated_movies_report, rj.good_comedy_movie_count,
               rj.top_romance_december, rj.top_romance_december_report, rj.december_rating_ranking):
        assert fn(spark, base).count() == 0


def test_suite_lines_equal_individual_reports(spark, edge):
    lines = {}
    for r in rj.movie_report_suite(spark, edge).collect():
        lines.setdefault(r.report, []).append((r.pos, r.line))
    q1 = [json.loads(l) for _, l in sorted(lines["most_rated_movies"])]
    assert q1 == [{"title": r.title, "count(rating)": r.rating_count} for r in rj.most_rated_movies(spark, edge).collect()]
    q6 = [l for _, l in sorted(lines["top_romance_december_report"])]
    assert q6 == ["(6.0,Alpha (1995))", "(5.0,Gamma: Part II (1997))"]
    assert [l for _, l in lines["good_comedy_movie_count"]] == ["(totalComedyMovies,5)"]
    assert json.loads(lines["good_comedy_title_count"][0][1]) == {"totalGoodComedyMovies": 4}
    q7 = [json.loads(l) for _, l in sorted(lines["december_rating_ranking"])]
    assert q7[0] == {"title": "Alpha (1995)", "count(rating)": 3}


def test_report_jobs_write_files(spark, scratch):
    movies = write_text(os.path.join(scratch, "movies.dat"), EDGE_MOVIES + ["", "x1::Bad::Comedy"])
    ratings = write_text(os.path.join(scratch, "ratings.dat"), EDGE_RATINGS + ["1::1::bad::1024142400", "1::1::4"])
    out = os.path.join(scratch, "q1")
    rj.run_report(spark, "most_rated_movies", movies, ratings, out)
    written = [json.loads(l) for f in sorted(os.listdir(out)) if f.startswith("part-") for l in open(os.path.join(out, f))]
    assert written[0] == {"title": "Beta, The (1996)", "count(rating)": 10}
    # "1::1::4" has no ts but is a valid untimed rating: Alpha now has 6.
    assert written[1] == {"title": "Alpha (1995)", "count(rating)": 6}
    quarantine = spark.read.parquet(out + ".quarantine").collect()
    assert sorted(r.reason for r in quarantine) == ["bad_movie_id", "bad_rating", "too_few_fields"]
    with pytest.raises(FileExistsError):
        rj.run_report(spark, "most_rated_movies", movies, ratings, out)
    out6 = os.path.join(scratch, "q6")
    rj.run_report(spark, "top_romance_december_report", movies, ratings, out6)
    text = [l.rstrip("\n") for f in sorted(os.listdir(out6)) if f.startswith("part-") for l in open(os.path.join(out6, f))]
    assert text == ["(6.0,Alpha (1995))", "(5.0,Gamma: Part II (1997))"]


def test_strict_mode_names_the_line(spark, scratch):
    movies = write_text(os.path.join(scratch, "movies.dat"), EDGE_MOVIES)
    ratings = write_text(os.path.join(scratch, "ratings.dat"), EDGE_RATINGS + ["1::1::bad::1024142400"])
    with pytest.raises(Exception, match="1::1::bad::1024142400"):
        rj.run_report(spark, "most_rated_movies", movies, ratings, os.path.join(scratch, "strict"), strict=True)


@pytest.mark.parametrize("report, timed", [(name, spec[1]) for name, spec in rj.REPORTS.items()])
def test_strict_mode_follows_the_rule_of_the_report(spark, scratch, report, timed):
    # A line without a time is valid where the report does not read it.
    movies = write_text(os.path.join(scratch, "movies.dat"), ["1::Alpha (1995)::Comedy|Romance"])
    ratings = write_text(os.path.join(scratch, "ratings.dat"), ["1::1::4"])
    out = os.path.join(scratch, "out")
    if timed:
        with pytest.raises(Exception, match="1::1::4"):
            rj.run_report(spark, report, movies, ratings, out, strict=True)
    else:
        rj.run_report(spark, report, movies, ratings, out, strict=True)
        assert spark.read.text(out).count() == 1


def test_suite_job_writes_every_report(spark, scratch):
    movies = write_text(os.path.join(scratch, "movies.dat"), EDGE_MOVIES)
    ratings = write_text(os.path.join(scratch, "ratings.dat"), EDGE_RATINGS)
    out = os.path.join(scratch, "suite")
    rj.run_report_suite(spark, movies, ratings, out)
    assert sorted(os.listdir(out)) == sorted(rj.REPORTS)
    q4 = [l.rstrip("\n") for f in sorted(os.listdir(f"{out}/good_comedy_movie_count")) if f.startswith("part-")
          for l in open(f"{out}/good_comedy_movie_count/{f}")]
    assert q4 == ["(totalComedyMovies,5)"]


def test_malformed_variants_in_reports(spark, scratch):
    # Made-up odd lines appended to the edge case.
    movies = EDGE_MOVIES + ["", "11::NoGenre::", "12::A::B::Comedy", "13::::Comedy"]
    ratings = EDGE_RATINGS + ["x::1::4::1024142400", "1::1::bad::1024142400", "1::1::4", "1::001::4::1024142400", "1::6::NaN::1024142400", ""]
    base = write_delivery(scratch, movies, ratings)
    # "1::1::4" (no ts) and "1::001::4::..." both count for movie 1.
    top = {r.title: r.rating_count for r in rj.most_rated_movies(spark, base).collect()}
    assert top["Alpha (1995)"] == 7
    # "12::A::B::Comedy" has title A and genres B; "13::::Comedy" an empty title, unrated.
    assert "A" not in top and "" not in top
    # NaN is malformed, so Flop (6) still has no good rating.
    assert rj.good_comedy_title_count(spark, base).collect()[0].total == 4
    # Only the timed line "1::001::4::1024142400" (June) joins the December-free Alpha set.
    assert [(r.title, r.rating_sum) for r in rj.top_romance_december(spark, base).collect()] == [
        ("Alpha (1995)", 6.0),
        ("Gamma: Part II (1997)", 5.0),
    ]


def test_month_ratings_in_another_zone(spark, scratch):
    from fixtures import write_ratings
    from reelstats.plans import store_queries

    # Made-up instants around New Year: 2002-01-01T03:00Z is still December in New York.
    write_ratings(scratch, [(1, 1, 3.0, 1009843200 + 3 * 3600, 1), (2, 1, 3.0, 1009843200 + 6 * 3600, 2), (3, 1, 3.0, None, 3)])
    utc = store_queries.month_ratings(spark, scratch).collect()
    ny = store_queries.month_ratings(spark, scratch, tz="America/New_York").collect()
    assert utc == []
    assert [r.user_id for r in ny] == [1]


def test_suite_equals_individual_reports_on_the_tables(spark, sf001):
    from reelstats.functions.text import double_text, tuple_line

    suite = {}
    for r in rj.movie_report_suite(spark, sf001).collect():
        suite.setdefault(r.report, []).append((r.pos, r.line))
    got = {name: [line for _, line in sorted(lines)] for name, lines in suite.items()}

    def as_json(rows, metric, field):
        return [{"title": r.title, field: r[metric]} for r in rows]

    assert [json.loads(l) for l in got["most_rated_movies"]] == as_json(rj.most_rated_movies(spark, sf001).collect(), "rating_count", "count(rating)")
    assert [json.loads(l) for l in got["top_romance_december"]] == as_json(rj.top_romance_december(spark, sf001).collect(), "rating_sum", "sum(rating)")
    assert [json.loads(l) for l in got["december_rating_ranking"]] == as_json(rj.december_rating_ranking(spark, sf001).collect(), "rating_count", "count(rating)")
    q2 = rj.most_rated_movies_report(spark, sf001).select(tuple_line("count_label", "title_label")).collect()
    assert got["most_rated_movies_report"] == [r[0] for r in q2]
    q6 = rj.top_romance_december_report(spark, sf001).select(tuple_line(double_text("rating_sum"), "title")).collect()
    assert got["top_romance_december_report"] == [r[0] for r in q6]
    assert [json.loads(l)["totalGoodComedyMovies"] for l in got["good_comedy_title_count"]] == [
        r.total for r in rj.good_comedy_title_count(spark, sf001).collect()
    ]
    q4 = rj.good_comedy_movie_count(spark, sf001).collect()
    assert got.get("good_comedy_movie_count", []) == [f"(totalComedyMovies,{r.total})" for r in q4]

"""The public release and the December forecast: laws on the data tables, exact results on made-up rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from fixtures import write_movies, write_ratings
from reelstats.plans import rating_studies
from reelstats.session import checkpoint_root, list_folder
from reelstats.sources import tables

TS = 1_700_000_000


def test_release_is_the_largest_set_that_keeps_both_minimums(spark, scratch):
    # User 5 has two movies only as long as movie 9 has two raters, and movie 9 has them only with user 6, who has one.
    rows = [(u, m, 4.0, TS, 0) for u in range(1, 5) for m in (1, 2)] + [(5, 1, 3.0, TS, 0), (5, 9, 3.0, TS, 0), (6, 9, 3.0, TS, 0)]
    rows += [(1, 1, 4.0, TS, 50), (7, 1, 4.25, TS, 0), (7, 2, 4.0, TS, 0)]
    before = set(list_folder(spark, checkpoint_root(spark)))
    found = rating_studies.public_rating_release(spark, write_ratings(scratch, rows), min_movies=2, min_raters=2)
    assert found.columns == ["person", "movie_id", "rating", "year"]
    assert sorted(map(tuple, found.collect())) == [(p, m, 4.0, 2023) for p in range(1, 5) for m in (1, 2)]
    left = set(list_folder(spark, checkpoint_root(spark))) - before
    assert all(name.startswith("public-ratings") for name in left), "nothing that names users is left"


def test_release_numbers_are_drawn_anew(spark, sf001):
    runs = [rating_studies.public_rating_release(spark, sf001).collect() for _ in range(2)]
    assert len(runs[0]) == len(runs[1]) > 0
    for rows in runs:
        persons, movies = Counter(r.person for r in rows), Counter(r.movie_id for r in rows)
        assert set(persons) == set(range(1, len(persons) + 1))
        assert min(persons.values()) >= 20 and min(movies.values()) >= 5
    assert [r.person for r in sorted(runs[0], key=repr)] != [r.person for r in sorted(runs[1], key=repr)] or runs[0] != runs[1]


def test_nothing_to_release(spark, scratch):
    assert rating_studies.public_rating_release(spark, write_ratings(scratch, [(1, 1, 4.0, TS, 0)])).collect() == []


def test_forecast_errs_less_than_the_last_december(spark, sf001):
    for year in (2024, 2025, 2026):
        known = {r.movie_id: r for r in rating_studies.december_rating_forecast(spark, sf001, year).collect()}
        given = F.to_timestamp(F.timestamp_seconds("ts"))
        rows = tables.ratings(spark, sf001).where(F.col("movie_id").isNotNull() & (F.year(given) == year) & (F.month(given) == 12))
        actual = dict(rows.groupBy("movie_id").count().collect())
        errors = [math.sqrt(sum((getattr(r, c) - actual.get(m, 0)) ** 2 for m, r in known.items()) / len(known)) for c in ("forecast", "last_december")]
        assert errors[0] < 0.9 * errors[1], year
        assert min(r.forecast for r in known.values()) >= 0


def test_forecast_ignores_what_was_not_known(spark, scratch, tmp_path_factory):
    start = 1_764_547_200  # 2025-12-01T00:00:00Z
    in_2024 = 1_733_356_800  # 2024-12-05
    arrived = start - 1_704_067_200
    rows = [(u, u % 3, 4.0, in_2024, 30_000_000) for u in range(30)] + [(1, 8, 4.0, in_2024 - 40 * 86_400, 29_000_000)]
    later = [(1, 1, 4.0, start, 0), (1, 1, 4.0, in_2024, arrived), (1, 7, 4.0, start + 5, arrived + 9), (1, 1, 4.0, None, 0), (1, None, 4.0, in_2024, 0)]
    other = str(tmp_path_factory.mktemp("more"))
    a, b = (
        sorted(map(tuple, rating_studies.december_rating_forecast(spark, write_ratings(folder, r), 2025).collect()))
        for folder, r in ((scratch, rows), (other, rows + later))
    )
    assert a == b
    assert [(m, last) for m, last, _ in a] == [(0, 10), (1, 10), (2, 10), (8, 0)]


def test_films_linked_by_a_chain_of_titles(spark, scratch):
    write_movies(scratch, [(9, "A", None), (5, "A", None), (5, "B", None), (7, "B", None), (1, " ", None), (2, " ", None), (3, None, None), (3, "a", None)])
    write_ratings(scratch, [(1, 9, 4.0, TS, 0), (1, 7, 2.0, TS, 0), (2, 7, None, TS, 0), (3, 3, 5.0, None, 0), (3, 99, 5.0, TS, 0)])
    assert sorted(map(tuple, rating_studies.film_ratings_across_ids(spark, scratch).collect())) == [
        (1, [1], 0, 0.0, 0),
        (2, [2], 0, 0.0, 0),
        (3, [3], 1, 5.0, 1),
        (5, [5, 7, 9], 2, 6.0, 1),
    ]


def test_preference_example(spark, scratch):
    write_ratings(scratch, [(1, 1, 5.0, TS, 0), (1, 2, 3.0, TS, 0), (1, 3, 3.0, TS, 0), (2, 1, 1.0, TS, 0)])
    assert sorted(map(tuple, rating_studies.movie_preference_score(spark, scratch).collect())) == [(1, 1, 1.0), (2, 1, 0.25), (3, 1, 0.25)]

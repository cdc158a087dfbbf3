"""Per-user genre preferences on small made-up rows: repeated catalog rows,
a name listed twice, empty names, a movie without a catalog row and
unusable ratings."""

from __future__ import annotations

import pytest

from fixtures import write_movies, write_ratings
from reelstats.plans import store_queries

NAN = float("nan")


@pytest.fixture()
def prefs(scratch):
    # Made-up catalog and ratings.
    write_movies(
        scratch,
        [
            (1, "One", "Drama|Comedy"),
            (1, "One", "Drama|Comedy"),  # repeated row: its ratings count once
            (2, "Two", "Comedy||Comedy"),  # a name twice and an empty name
            (3, "Three", None),
        ],
    )
    return write_ratings(
        scratch,
        [
            (1, 1, 4.0, 100, 0),
            (1, 1, 2.0, 200, 0),  # the same movie again
            (1, 2, 5.0, 300, 0),
            (1, 3, 1.0, 400, 0),  # no genres
            (1, 9, 3.0, 500, 0),  # no catalog row
            (1, 2, NAN, 600, 0),  # unusable
            (2, None, 4.0, 700, 0),  # unusable
            (3, 2, 3.0, 800, 0),
        ],
    )


def test_preferences(spark, prefs):
    got = {(r.user_id, r.genre): r for r in store_queries.user_genre_preferences(spark, prefs).collect()}
    assert set(got) == {(1, "Drama"), (1, "Comedy"), (3, "Comedy")}
    drama, comedy = got[(1, "Drama")], got[(1, "Comedy")]
    assert (drama.rating_count, drama.share, drama.mean_rating) == (2, 2 / 5, 3.0)
    assert (comedy.rating_count, comedy.share) == (3, 3 / 5)
    assert comedy.mean_rating == pytest.approx(11 / 3)
    assert (got[(3, "Comedy")].rating_count, got[(3, "Comedy")].share) == (1, 1.0)

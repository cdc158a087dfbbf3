"""Standing, surges, cohorts and the cube on small made-up ratings with ties, hot movies and calendar borders."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from fixtures import write_movies, write_ratings
from reelstats.operators.running import running_totals
from reelstats.plans import rating_trends

INGEST = 1_704_067_200  # write_ratings counts ingest seconds from 2024-01-01 UTC
DAY = 86_400


@pytest.fixture()
def uncoalesced(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_running_totals_split_a_hot_key(spark, uncoalesced):
    rows = [("hot", i // 50, 1) for i in range(4000)] + [(f"k{i % 9}", i, i) for i in range(90)]
    random.Random(1).shuffle(rows)
    df = running_totals(spark.createDataFrame(rows, "k string, at long, v long"), "k", [F.col("at")], {"before": "v"})
    found = df.withColumn("task", F.spark_partition_id()).collect()
    assert len(found) == len(rows)
    assert sorted(r.before for r in found if r.k == "hot") == list(range(4000))
    for i in range(9):
        own = sorted((r.at, r.before) for r in found if r.k == f"k{i}")
        assert [before for _, before in own] == [sum(at for at, _ in own[:n]) for n in range(len(own))]
    tasks = Counter(r.task for r in found if r.k == "hot")
    assert len(tasks) > 2 and max(tasks.values()) < 3000


def test_standing_equals_brute_force(spark, scratch):
    r = random.Random(3)
    # Few distinct instants, so that arrivals and ratings often fall on the same second.
    rows = [(r.randint(1, 9), 11 if i % 3 else r.randint(1, 4), r.randint(1, 10) / 2, INGEST + r.randint(0, 60), r.randint(0, 60)) for i in range(600)]
    rows += rows[:20]
    rows += [(1, None, 3.0, INGEST, 0), (1, 11, None, INGEST, 0), (1, 11, float("nan"), INGEST, 0), (1, 11, 3.0, None, 0)]
    rows += [(1, 11, 3.0, 1 << 62, 5), (1, 11, 3.0, -(1 << 62), 5)]
    good = [x for x in rows if None not in x and x[2] == x[2]]
    want = []
    for x in good:
        known = [y[2] for y in good if y[1] == x[1] and INGEST + y[4] < x[3]]
        want.append((*x, len(known), round(sum(known) / len(known), 9) if known else None))
    found = rating_trends.rating_standing_when_given(spark, write_ratings(scratch, rows)).withColumn("arrived", F.unix_seconds("ingest_time") - INGEST)
    got = [(x.user_id, x.movie_id, x.rating, x.ts, x.arrived, x.known_count, x.known_mean and round(x.known_mean, 9)) for x in found.collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def _day(text: str) -> int:
    return int(dt.datetime.fromisoformat(text + "T00:00:00+00:00").timestamp())


def test_surges_look_back_over_calendar_days(spark, scratch):
    new_year, leap = _day("2024-01-01"), _day("2024-03-01")
    rows = [(u, 1, 4.0, new_year + u, 0) for u in range(6)] + [(0, 1, 4.0, new_year, 9)]  # a repeated row
    rows += [(1, 1, None, new_year - 28 * DAY, 0), (2, 1, 9.0, new_year - 1, 0), (3, 1, 4.0, new_year - 29 * DAY, 0)]
    rows += [(u, 2, 4.0, leap, 0) for u in range(5)] + [(u, 2, 4.0, leap - DAY, 0) for u in range(60)]
    rows += [(7, 3, 4.0, new_year + i, 0) for i in range(500)]  # one busy user
    found = {(r.movie_id, str(r.day)): r[2:] for r in rating_trends.movie_rating_surges(spark, write_ratings(scratch, rows)).collect()}
    assert found[1, "2024-01-01"] == (6, 2, True)  # the day 29 days before is out of reach
    assert found[1, "2023-12-31"] == (1, 2, False)
    assert found[2, "2024-02-29"] == (60, 0, True)
    assert found[2, "2024-03-01"] == (5, 60, False)
    assert found[3, "2024-01-01"] == (1, 0, False)


def test_cohorts_have_every_month(spark, scratch):
    rows = [
        (1, 5, 3.0, _day("2023-11-30"), 0),
        (1, None, None, _day("2024-02-01"), 0),  # counts whatever the movie or rating
        (2, 5, 3.0, _day("2023-11-01"), 0),
        (2, 5, 3.0, _day("2023-11-01"), 7),
        (3, 5, 3.0, _day("2024-02-29"), 0),
        (4, 5, 3.0, _day("1999-12-31"), 0),
        (4, 5, 3.0, None, 0),
    ]
    found = sorted(map(tuple, rating_trends.user_retention_cohorts(spark, write_ratings(scratch, rows)).collect()))
    nov, feb = dt.date(2023, 11, 1), dt.date(2024, 2, 1)
    assert found == [(nov, 0, 2, 2, 1.0), (nov, 1, 2, 0, 0.0), (nov, 2, 2, 0, 0.0), (nov, 3, 2, 1, 0.5), (feb, 0, 1, 1, 1.0)]


def test_cube_gathers_no_months_by_user(spark, scratch):
    write_movies(scratch, [(1, "A", "Drama")])
    cube = rating_trends.rating_cube(spark, write_ratings(scratch, [(1, 1, 4.0, 0, 0)]))
    plan = cube._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Aggregate [user_id" in line and "collect_" in line]


def test_cube_levels(spark, scratch):
    write_movies(scratch, [(1, "A", "Drama|War"), (1, "A", "Drama|War"), (1, "B", "war||Drama"), (2, "C", None), (3, "D", "Drama")])
    jan23, jan24, feb24 = _day("2023-01-05"), _day("2024-01-05"), _day("2024-02-05")
    rows = [(1, 1, 4.0, jan23, 0), (1, 3, 2.0, jan24, 0), (1, 3, 2.0, feb24, 0), (2, 2, 5.0, jan24, 0), (2, 9, 5.0, jan24, 0)]
    rows += [(3, 3, 1.0, 1 << 60, 0)]  # no calendar date: in the cells of all years and months only
    found = {tuple(r)[:3]: tuple(r)[3:] for r in rating_trends.rating_cube(spark, write_ratings(scratch, rows)).collect()}
    assert found[None, None, None] == (5, 14.0, 3)
    assert found["Drama", None, None] == (4, 9.0, 2)
    assert found["Drama", 2024, None] == (2, 4.0, 1)
    assert found["Drama", None, 1] == (2, 6.0, 1)
    assert found[None, None, 1] == (3, 11.0, 2)
    assert found["war", 2023, 1] == found["War", None, None] == (1, 4.0, 1)
    assert all(genre != "" for genre, _, _ in found)

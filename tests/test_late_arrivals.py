"""Month restatements from late ratings, on small made-up rows with exact
boundaries, repeats, unusable ratings and another time zone."""

from __future__ import annotations

import pytest

from fixtures import write_ratings
from reelstats.plans import store_queries

NAN = float("nan")
_INGEST_BASE = 1_704_067_200  # write_ratings counts ingest seconds from 2024-01-01 UTC


def _at(epoch: int) -> int:
    return epoch - _INGEST_BASE


JAN_2020 = 1_577_836_800  # 2020-01-01T00:00:00Z
FEB_2020 = 1_580_515_200
MAR_2020 = 1_583_020_800
DAY = 86_400
JAN_CLOSE = FEB_2020 + DAY  # January is reported one day after it ends
FEB_CLOSE = MAR_2020 + DAY

# Made-up rating rows (user, movie, rating, ts, ingest second).
ROWS = [
    (1, 1, 4.0, JAN_2020, _at(JAN_2020 + 100)),  # first instant of January
    (2, 1, 2.0, FEB_2020 - 1, _at(JAN_CLOSE)),  # arrives exactly at the close: reported
    (3, 1, 5.0, JAN_2020 + 163_200, _at(JAN_CLOSE + 1)),  # one second late
    (3, 1, 5.0, JAN_2020 + 163_200, _at(JAN_CLOSE + 2 * DAY + 1)),  # redelivered later still
    (4, 2, NAN, JAN_2020 + 163_200, _at(JAN_CLOSE + 5)),  # NaN rating: unusable
    (5, None, 4.0, JAN_2020 + 163_200, _at(JAN_CLOSE + 5)),  # no movie id: unusable
    (6, 2, 3.0, None, _at(JAN_CLOSE + 5)),  # no instant: in no month
    (1, 2, 3.0, FEB_2020, _at(FEB_CLOSE + 10)),  # first instant of a leap February, late
]


@pytest.fixture()
def late(scratch):
    return write_ratings(scratch, ROWS)


def _by_month(df):
    return {(r.year, r.month): r.asDict() for r in df.collect()}


def test_restatement_per_utc_month(spark, late):
    got = _by_month(store_queries.late_arrival_restatement(spark, late))
    assert set(got) == {(2020, 1), (2020, 2)}
    jan = got[(2020, 1)]
    assert (jan["reported_count"], jan["late_count"], jan["final_count"]) == (2, 2, 4)
    assert jan["late_share"] == 0.5
    assert jan["reported_mean"] == 3.0
    assert jan["final_mean"] == 4.0
    assert jan["max_late_days"] == pytest.approx((2 * DAY + 1) / DAY)
    feb = got[(2020, 2)]
    assert (feb["reported_count"], feb["late_count"], feb["final_count"]) == (0, 1, 1)
    assert feb["late_share"] == 1.0
    assert feb["reported_mean"] is None
    assert feb["max_late_days"] == pytest.approx(10 / DAY)


def test_counts_stay_whole(spark, late):
    got = _by_month(store_queries.late_arrival_restatement(spark, late))
    usable_with_instant = 5
    assert sum(r["final_count"] for r in got.values()) == usable_with_instant
    assert all(r["reported_count"] + r["late_count"] == r["final_count"] for r in got.values())


def test_longer_grace_reports_everything(spark, late):
    got = _by_month(store_queries.late_arrival_restatement(spark, late, grace_days=4))
    assert sum(r["late_count"] for r in got.values()) == 0
    assert all(r["max_late_days"] is None for r in got.values())


def test_months_and_closes_follow_the_zone(spark, late):
    # New York is five hours behind UTC in winter: the first instant of
    # January 2020 falls in December 2019, and January closes five hours later.
    got = _by_month(store_queries.late_arrival_restatement(spark, late, tz="America/New_York"))
    assert set(got) == {(2019, 12), (2020, 1)}
    assert (got[(2019, 12)]["reported_count"], got[(2019, 12)]["late_count"]) == (1, 0)
    jan = got[(2020, 1)]
    assert (jan["reported_count"], jan["late_count"], jan["final_count"]) == (2, 2, 4)
    ny_jan_close = FEB_2020 + 5 * 3600 + DAY
    assert jan["max_late_days"] == pytest.approx((FEB_CLOSE + 10 - ny_jan_close) / DAY)

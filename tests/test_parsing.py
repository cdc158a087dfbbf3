"""Line parsing rules, field cutting and calendar parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelstats.functions.time import local_month, local_year
from reelstats.sources.parsing import (
    line_field_split,
    parse_movie_lines,
    parse_rating_lines,
    parse_timed_rating_lines,
)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_movie_lines(spark):
    parsed = parse_movie_lines(
        lines(spark, ["0042::A (1999)::Comedy", "x1::A::B", "5::A::", "5::A", "", "5::::Drama", "5::A::B::Comedy", " 7 ::T:: G ", "5::A:::"])
    )
    valid = [tuple(r) for r in parsed.valid().collect()]
    assert valid == [(42, "A (1999)", "Comedy"), (5, "", "Drama"), (5, "A", "B"), (7, "T", " G "), (5, "A", ":")]
    reasons = sorted(r.reason for r in parsed.malformed().collect())
    assert reasons == ["bad_movie_id", "too_few_fields", "too_few_fields", "too_few_fields"]


def test_movie_id_range(spark):
    parsed = parse_movie_lines(lines(spark, ["2147483647::A::B", "2147483648::A::B", "-3::A::B", "+4::A::B"]))
    assert [r.movie_id for r in parsed.valid().collect()] == [2147483647, -3, 4]


def test_rating_lines(spark):
    parsed = parse_rating_lines(
        lines(spark, [" 5 :: 0012 :: 4 :: x", "5,12,4,9", "5::99999999999::4::9", "1::2::NaN::3", "1::2::Infinity::3",
                      "1::2::bad::3", "1::2::::3", "1::2::-1", "1::2::4.0::5", "1::2::1e1", "x12::2::3::4", "1::2::0x1p2", "1::2::4d"])
    )
    assert [tuple(r) for r in parsed.valid().collect()] == [(5, 12, 4.0), (1, 2, -1.0), (1, 2, 4.0), (1, 2, 10.0)]
    reasons = sorted(r.reason for r in parsed.malformed().collect())
    assert reasons == ["bad_movie_id"] + ["bad_rating"] * 6 + ["bad_user_id", "too_few_fields"]


def test_timed_rating_lines(spark):
    parsed = parse_timed_rating_lines(
        lines(spark, ["1::2::3::1007164799", "1::2::3::1007164800", "1::2::3::1024142400.0", "1::2::3::", "1::2::3", "1::2::3:: 5 ::x"])
    )
    assert [(r.ts, r.month) for r in parsed.valid().collect()] == [(1007164799, 11), (1007164800, 12), (5, 1)]
    assert sorted(r.reason for r in parsed.malformed().collect()) == ["bad_ts", "too_few_fields", "too_few_fields"]
    ny = parse_timed_rating_lines(lines(spark, ["1::2::3::1009843200"]), tz="America/New_York").valid().collect()
    assert ny[0].month == 12


def test_strict_mode_fails_with_the_line(spark):
    parsed = parse_rating_lines(lines(spark, ["1::2::3", "1::2::oops"]))
    with pytest.raises(Exception, match="1::2::oops"):
        parsed.valid(strict=True).collect()


def test_line_field_split(spark):
    rows = line_field_split(lines(spark, ["1::2::3.5::4", "1::2", "1::2::x", "", "1::2::::"])).collect()
    assert [(r.field, r.number) for r in rows] == [("3.5", 3.5), (None, None), ("x", None), (None, None), (None, None)]


def test_local_calendar_parts_ignore_session_zone(spark):
    df = spark.createDataFrame([(1007164799,), (1007164800,), (1009843200,), (0,), (None,)], "ts long")
    for session_tz in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", session_tz)
        try:
            rows = df.select(local_month("ts").alias("m"), local_month("ts", "America/New_York").alias("ny"), local_year("ts").alias("y")).collect()
            assert [(r.m, r.ny, r.y) for r in rows] == [(11, 11, 2001), (12, 11, 2001), (1, 12, 2002), (1, 12, 1970), (None, None, None)]
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_far_instants_have_no_month(spark):
    # Made-up line with a 64-bit ts far beyond any calendar date.
    parsed = parse_timed_rating_lines(lines(spark, ["1::2::3::9000000000000000", "1::2::3::1007164800"]))
    assert [(r.ts, r.month) for r in parsed.valid().collect()] == [(9000000000000000, None), (1007164800, 12)]

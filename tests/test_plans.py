"""Plan shapes that matter at scale: pushdown, top-k, no Python in hot paths,
and per-id aggregation before the catalog join."""

from __future__ import annotations

import io
from contextlib import redirect_stdout

from reelstats.plans import report_jobs, store_queries


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_uses_take_ordered(spark, sf001):
    text = plan(store_queries.most_rated_top_k(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_filters_reach_the_scan(spark, sf001):
    text = plan(store_queries.good_ratings(spark, sf001))
    assert "PushedFilters: [IsNotNull(rating), GreaterThanOrEqual(rating,3.0)]" in text
    text = plan(store_queries.genre_movies(spark, sf001))
    assert "StringContains(genres,Comedy)" in text


def test_only_needed_columns_are_read(spark, sf001):
    text = plan(store_queries.ratings_per_movie(spark, sf001))
    assert "ReadSchema: struct<movie_id:bigint>" in text


def simple_plan(df) -> list[str]:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain()
    return buf.getvalue().splitlines()


def test_reports_aggregate_before_joining(spark, sf001):
    lines = simple_plan(report_jobs.most_rated_movies(spark, sf001))
    text = "\n".join(lines)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    join = next(i for i, l in enumerate(lines) if "Join" in l)
    scan = next(i for i, l in enumerate(lines) if "Scan parquet" in l and "rating_lines" in l)
    # Between the join and the rating-lines scan the plan aggregates per movie id.
    between = lines[join + 1 : scan]
    assert any("HashAggregate(keys=[movie_id" in l and "count(1)" in l for l in between)

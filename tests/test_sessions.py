"""Bucketed sessionization against a direct single-pass computation."""

from __future__ import annotations

import random

import pytest

from reelstats.operators.sessions import sessionize


def brute_force(rows, gap):
    out = []
    by_user = {}
    for user, ts in rows:
        if ts is not None:
            by_user.setdefault(user, []).append(ts)
    for user, stamps in by_user.items():
        stamps.sort()
        start = last = stamps[0]
        n = 1
        for ts in stamps[1:]:
            if ts - last < gap:
                last, n = ts, n + 1
            else:
                out.append((user, start, last, n))
                start = last = ts
                n = 1
        out.append((user, start, last, n))
    return sorted(out)


@pytest.mark.parametrize("levels", [(7_200, 172_800, 5_529_600), (60,), (1_000, 10_000), ()])
def test_sessions_match_direct_computation(spark, levels):
    rng = random.Random(5)
    rows = []
    # Made-up timelines: a hot user rating every 20 minutes for days (one
    # long session across many buckets), bursts around bucket edges, exact
    # repeats, gaps of exactly the limit, and rows without ts.
    rows += [(7, 1_000_000 + 1_200 * i) for i in range(400)]
    rows += [(7, 2_000_000 + rng.randrange(0, 500_000)) for _ in range(300)]
    rows += [(1, t) for t in (7_190, 7_200, 7_210, 9_000, 10_799, 12_599)]
    rows += [(1, 12_599), (1, 12_599), (2, 0), (2, 1_800), (2, 3_599), (3, None), (4, -5_000), (4, -3_300)]
    df = spark.createDataFrame(rows, "user_id long, ts long")
    got = sorted(tuple(r) for r in sessionize(df, 1_800, levels).collect())
    assert got == brute_force(rows, 1_800)

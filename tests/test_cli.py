"""The command line that runs named queries."""

from __future__ import annotations

import json
import os

from reelstats.plans.cli import main


def test_cli_runs_a_query_with_parameters(spark, sf001, scratch):
    out = os.path.join(scratch, "top")
    main(["most_rated_top_k", sf001, out, "--param", "k=3", "--format", "json"])
    rows = [json.loads(line) for f in sorted(os.listdir(out)) if f.startswith("part-") for line in open(os.path.join(out, f))]
    assert [r["rank"] for r in sorted(rows, key=lambda r: r["rank"])] == [1, 2, 3]

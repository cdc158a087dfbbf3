"""Reference SQL of the queries whose result SQL can state exactly.

Each query's statement is a ``.sql`` file in ``reelstats/plans/sql`` named
after the query. The statements are written for DuckDB over the tables
registered as views under their own names, and the tests compare every
query with its statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every statement shipped with the package."""
    folder = resources.files("reelstats.plans") / "sql"
    out = {}
    if folder.is_dir():
        for entry in sorted(folder.iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out

"""Run any named query over a data folder and write its rows.

    python -m reelstats.plans.cli genre_month_top_sum /data/reels /out/top --param genre=Drama --param k=5
    python -m reelstats.plans.cli --list

The data folder holds the Parquet tables (``movies``, ``ratings``,
``movie_lines``, ``rating_lines``). Rows are written as Parquet (default),
JSON Lines or CSV into a new output folder.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from reelstats.plans import (
    approximate,
    delivery_queries,
    graph_queries,
    models,
    rating_studies,
    rating_trends,
    report_jobs,
    store_builds,
    store_maintenance,
    store_queries,
    streaming_queries,
)

_MODULES = (
    report_jobs,
    store_queries,
    delivery_queries,
    store_builds,
    store_maintenance,
    approximate,
    models,
    rating_studies,
    rating_trends,
    graph_queries,
    streaming_queries,
)


def named_queries() -> dict:
    """Query name -> function taking ``(spark, folder, **params)``."""
    out = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "base"]:
                out.setdefault(name, fn)
    return out


def _value(text: str):
    for cast in (int, float):
        try:
            return cast(text)
        except ValueError:
            pass
    return {"true": True, "false": False}.get(text.lower(), text)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a named catalog/rating query.")
    parser.add_argument("query", nargs="?")
    parser.add_argument("data_folder", nargs="?")
    parser.add_argument("output_path", nargs="?")
    parser.add_argument("--param", action="append", default=[], help="parameter as name=value")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the query names")
    args = parser.parse_args(argv)
    queries = named_queries()
    if args.list:
        print("\n".join(sorted(queries)))
        return
    if not (args.query and args.data_folder and args.output_path):
        parser.error("query, data_folder and output_path are required")
    if args.query not in queries:
        parser.error(f"unknown query {args.query!r}; use --list")
    params = dict(p.split("=", 1) for p in args.param)
    spark = SparkSession.builder.appName(f"reelstats-{args.query}").config("spark.ui.enabled", "false").getOrCreate()
    df = queries[args.query](spark, args.data_folder, **{k: _value(v) for k, v in params.items()})
    writer = df.write.mode("errorifexists")
    if args.format == "csv":
        writer.option("header", True).csv(args.output_path)
    else:
        getattr(writer, args.format)(args.output_path)


if __name__ == "__main__":
    main()

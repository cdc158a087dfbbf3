"""Report queries over deliveries, and the jobs that write them.

Query functions (``most_rated_movies(spark, base)`` and friends) read the
line tables ``movie_lines`` / ``rating_lines`` from a data folder and return
the report rows as a DataFrame. Job functions (``run_report``,
``run_report_suite``) take a catalog path, a ratings path and an output
path, as a batch job does:

1. refuse an output folder that already exists;
2. parse each delivery once and stage the checked lines as Parquet in the
   shared checkpoint folder (typed fields plus a reason per line), which
   cuts the lineage and lets every later step read compact columns;
3. write malformed lines with their reason to ``<output>.quarantine``;
4. compute the report(s) from the staged data and write them.

In strict mode the staging step fails at the first malformed line and
names it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.plans import reports
from reelstats.session import path_exists, reliable_checkpoint, run_folder
from reelstats.sources import tables
from reelstats.sources.lines import read_lines
from reelstats.sources.parsing import (
    REASON,
    UNTIMED_REASON,
    ParsedLines,
    parse_movie_lines,
    parse_rating_delivery,
)
from reelstats.sources.sinks import write_json_lines, write_tuple_text


class Delivery:
    """A parsed catalog delivery and a parsed rating delivery."""

    def __init__(self, movies: ParsedLines, ratings: ParsedLines, timed: ParsedLines):
        self.movies = movies
        self.ratings = ratings
        self.timed = timed

    @classmethod
    def from_lines(cls, movie_lines: DataFrame, rating_lines: DataFrame, tz: str = "UTC") -> "Delivery":
        untimed, timed = parse_rating_delivery(rating_lines, tz)
        return cls(parse_movie_lines(movie_lines), untimed, timed)

    @classmethod
    def from_tables(cls, spark: SparkSession, base: str, tz: str = "UTC") -> "Delivery":
        return cls.from_lines(tables.movie_lines(spark, base), tables.rating_lines(spark, base), tz)

    def stats(self, min_rating: float = 3, month: int = 12, strict: bool = False) -> DataFrame:
        return reports.delivery_movie_stats(self.ratings, self.timed, min_rating, month, strict)

    def catalog(self, strict: bool = False) -> DataFrame:
        return self.movies.valid(strict)

    def staged(self, folder: str, strict: bool = False, timed: bool = True) -> "Delivery":
        """Parse both deliveries once and keep the checked lines as Parquet.

        With ``strict``, a line that is malformed by the rule in use fails the
        job; ``timed`` tells whether rating lines need their time.
        The text of valid lines is dropped; malformed lines keep it for the
        quarantine output.
        """
        spark = self.movies.checked.sparkSession
        m = self.movies.strict_checked() if strict else self.movies.checked
        ratings = self.timed if timed else self.ratings
        r = ratings.strict_checked() if strict else ratings.checked
        m.withColumn("value", F.when(F.col(REASON).isNotNull(), F.col("value"))).write.parquet(f"{folder}/movies")
        r.withColumn(
            "value", F.when(F.col(REASON).isNotNull() | F.col(UNTIMED_REASON).isNotNull(), F.col("value"))
        ).write.parquet(f"{folder}/ratings")
        ms = spark.read.parquet(f"{folder}/movies")
        rs = spark.read.parquet(f"{folder}/ratings")
        return Delivery(self.movies.with_checked(ms), self.ratings.with_checked(rs), self.timed.with_checked(rs))

    def malformed(self, timed: bool = True) -> DataFrame:
        ratings = self.timed if timed else self.ratings
        return self.movies.malformed().unionByName(ratings.malformed())


# Query functions over a data folder ------------------------------------------------


def most_rated_movies(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """The k catalog (movie_id, title) groups with the most parsed ratings."""
    d = Delivery.from_tables(spark, base)
    return reports.most_rated(d.catalog(), d.stats(), k).select("title", "rating_count")


def most_rated_movies_report(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """Top-k ids by rating count, titles attached after the cut, text order."""
    d = Delivery.from_tables(spark, base)
    return reports.most_rated_report(d.catalog(), d.stats(), k).select("count_label", "title_label")


def good_comedy_title_count(spark: SparkSession, base: str, genre: str = "Comedy", min_rating: float = 3) -> DataFrame:
    """Distinct titles of genre movies with at least one rating >= min_rating."""
    d = Delivery.from_tables(spark, base)
    return reports.good_title_count(d.catalog(), d.stats(min_rating=min_rating), genre)


def good_comedy_movie_count(spark: SparkSession, base: str, genre: str = "Comedy", min_rating: float = 3) -> DataFrame:
    """Distinct ids of genre movies with at least one rating >= min_rating."""
    d = Delivery.from_tables(spark, base)
    return reports.good_movie_count(d.catalog(), d.stats(min_rating=min_rating), genre)


def top_romance_december(
    spark: SparkSession, base: str, genre: str = "Romance", month: int = 12, k: int = 10, tz: str = "UTC"
) -> DataFrame:
    """The k genre (movie_id, title) groups with the highest month rating sum."""
    d = Delivery.from_tables(spark, base, tz)
    return reports.top_genre_in_month(d.catalog(), d.stats(month=month), genre, k).select("title", "rating_sum")


def top_romance_december_report(
    spark: SparkSession, base: str, genre: str = "Romance", month: int = 12, k: int = 10, tz: str = "UTC"
) -> DataFrame:
    """Month sum per genre id, titles attached by a second lookup, top k."""
    d = Delivery.from_tables(spark, base, tz)
    return reports.top_genre_in_month_report(d.catalog(), d.stats(month=month), genre, k).select(
        "rating_sum", "title"
    )


def december_rating_ranking(spark: SparkSession, base: str, month: int = 12, tz: str = "UTC") -> DataFrame:
    """Every catalog group rated in the month, by month rating count."""
    d = Delivery.from_tables(spark, base, tz)
    return reports.most_rated_in_month(d.catalog(), d.stats(month=month)).select("title", "rating_count")


def movie_report_suite(spark: SparkSession, base: str) -> DataFrame:
    """All seven reports' lines (``report, pos, line``) from one parse.

    The rating delivery is parsed and reduced to per-movie stats once, and
    the parsed catalog is kept once; both are written to the checkpoint
    folder and every report reads them from there.
    """
    d = Delivery.from_tables(spark, base)
    catalog = reliable_checkpoint(d.catalog(), "suite-catalog")
    stats = reliable_checkpoint(d.stats(), "suite-stats")
    return reports.report_lines(catalog, stats)


# Jobs ------------------------------------------------------------------------------

# Report name -> (writer kind, uses timed ratings, builder of the written rows).
REPORTS = {
    "most_rated_movies": ("json", False, lambda m, s: reports.json_count_rows(reports.most_rated(m, s))),
    "most_rated_movies_report": ("tuple", False, lambda m, s: reports.most_rated_report(m, s)),
    "good_comedy_title_count": ("json", False, lambda m, s: reports.json_total_rows(reports.good_title_count(m, s))),
    "good_comedy_movie_count": ("tuple", False, lambda m, s: reports.good_movie_count(m, s)),
    "top_romance_december": ("json", True, lambda m, s: reports.json_sum_rows(reports.top_genre_in_month(m, s))),
    "top_romance_december_report": ("tuple", True, lambda m, s: reports.top_genre_in_month_report(m, s)),
    "december_rating_ranking": ("json", True, lambda m, s: reports.json_count_rows(reports.most_rated_in_month(m, s))),
}

_TUPLE_COLUMNS = {
    "most_rated_movies_report": ("count_label", "title_label"),
    "good_comedy_movie_count": ("label", "total"),
    "top_romance_december_report": (None, "title"),
}


def _write_report(name: str, catalog: DataFrame, stats: DataFrame, path: str) -> None:
    kind, _, build = REPORTS[name]
    rows = build(catalog, stats)
    if kind == "json":
        write_json_lines(rows, path)
    else:
        first, second = _TUPLE_COLUMNS[name]
        first_col = reports.double_text("rating_sum") if first is None else first
        write_tuple_text(rows, first_col, second, path)


def _refuse_existing(spark: SparkSession, *paths: str) -> None:
    for p in paths:
        if path_exists(spark, p):
            raise FileExistsError(f"output folder already exists: {p}")


def run_report(
    spark: SparkSession,
    report: str,
    movies_path: str,
    ratings_path: str,
    output_path: str,
    fmt: str = "text",
    strict: bool = False,
    quarantine_path: str | None = None,
    tz: str = "UTC",
) -> None:
    """Run one report job: read, set malformed lines aside, write the report."""
    if report not in REPORTS:
        raise ValueError(f"unknown report {report!r}; choose from {sorted(REPORTS)}")
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}.quarantine"
    _refuse_existing(spark, output_path, quarantine_path)
    d = Delivery.from_lines(read_lines(spark, movies_path, fmt), read_lines(spark, ratings_path, fmt), tz)
    timed = REPORTS[report][1]
    d = d.staged(run_folder(spark, f"staged-{report}"), strict=strict, timed=timed)
    d.malformed(timed=timed).write.mode("errorifexists").parquet(quarantine_path)
    _write_report(report, d.catalog(), d.stats(), output_path)


def run_report_suite(
    spark: SparkSession,
    movies_path: str,
    ratings_path: str,
    output_path: str,
    fmt: str = "text",
    strict: bool = False,
    quarantine_path: str | None = None,
    tz: str = "UTC",
) -> None:
    """Write all seven reports, each to ``<output>/<report>``, from one parse."""
    quarantine_path = quarantine_path or f"{output_path.rstrip('/')}.quarantine"
    _refuse_existing(spark, output_path, quarantine_path)
    d = Delivery.from_lines(read_lines(spark, movies_path, fmt), read_lines(spark, ratings_path, fmt), tz)
    d = d.staged(run_folder(spark, "staged-suite"), strict=strict)
    d.malformed(timed=True).write.mode("errorifexists").parquet(quarantine_path)
    catalog = d.catalog().persist()
    stats = d.stats().persist()
    try:
        for name in reports.REPORT_ORDER:
            _write_report(name, catalog, stats, f"{output_path.rstrip('/')}/{name}")
    finally:
        catalog.unpersist()
        stats.unpersist()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run a catalog/rating report job.")
    parser.add_argument("report", choices=sorted(REPORTS) + ["suite"])
    parser.add_argument("movies_path")
    parser.add_argument("ratings_path")
    parser.add_argument("output_path")
    parser.add_argument("--format", default="text", choices=["text", "parquet"])
    parser.add_argument("--strict", action="store_true")
    parser.add_argument("--tz", default="UTC")
    args = parser.parse_args(argv)
    spark = (
        SparkSession.builder.appName(f"reelstats-{args.report}")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    if args.report == "suite":
        run_report_suite(spark, args.movies_path, args.ratings_path, args.output_path, args.format, args.strict, tz=args.tz)
    else:
        run_report(spark, args.report, args.movies_path, args.ratings_path, args.output_path, args.format, args.strict, tz=args.tz)


if __name__ == "__main__":
    main()

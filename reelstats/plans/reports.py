"""The seven catalog/rating reports over text deliveries.

Inputs are a catalog delivery (``movie_id::title::genres`` lines) and a
rating delivery (``user_id::movie_id::rating::ts`` lines). Malformed lines
are set aside with their reason. Every parsed rating pairs with every
catalog row of its movie id, so repeated lines and repeated catalog ids
multiply pairs and ratings of unknown ids drop.

The reports are:

``most_rated``            25 (movie, title) groups with the most ratings (JSON)
``most_rated_report``     top 25 ids by count *before* titles are looked up,
                          labelled and ordered as text (tuple lines)
``good_title_count``      distinct titles of a genre with a rating >= 3 (JSON)
``good_movie_count``      distinct ids of the same, no row for 0 (tuple line)
``top_genre_in_month``    10 genre groups with the highest month total (JSON)
``top_genre_in_month_report``  month total per id, titles looked up again,
                          so an id with d catalog rows yields d rows of d x sum
``most_rated_in_month``   every group ranked by month ratings (JSON)

Plan shape: all rating-side work reduces to one aggregation per movie id
(``delivery_movie_stats``) - counts, best rating and month totals - in a
single partial+final aggregate over the big table. Reports then join those
per-id rows with the (much smaller) catalog. A movie holding a tenth of all
ratings is one row by the time it reaches a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstats.functions.text import double_text, prefix_label, tuple_line
from reelstats.operators.aggregates import per_catalog_title
from reelstats.operators.ranking import top_k, with_positions
from reelstats.operators.selection import filter_genre
from reelstats.sources.parsing import ParsedLines

# Field names of the JSON reports.
COUNT_FIELD = "count(rating)"
SUM_FIELD = "sum(rating)"
GOOD_TITLES_FIELD = "totalGoodComedyMovies"
GOOD_MOVIES_LABEL = "totalComedyMovies"


def delivery_movie_stats(
    ratings: ParsedLines,
    timed: ParsedLines,
    min_rating: float = 3,
    month: int = 12,
    strict: bool = False,
) -> DataFrame:
    """Per movie id: ``n`` ratings (ts optional), ``good`` (some rating >=
    ``min_rating``), ``month_sum`` / ``month_n`` over timed ratings of
    ``month``. ``ratings`` and ``timed`` are two views of one checked input.
    """
    checked = ratings.strict_checked() if strict else ratings.checked
    in_month = F.col(timed.reason_col).isNull() & (F.col("month") == F.lit(month))
    return (
        checked.where(F.col(ratings.reason_col).isNull())
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            (F.max("rating") >= F.lit(float(min_rating))).alias("good"),
            F.sum(F.when(in_month, F.col("rating"))).alias("month_sum"),
            F.count(F.when(in_month, F.lit(1))).alias("month_n"),
        )
    )


def _desc_then_ids(metric: str):
    return [F.col(metric).desc(), F.col("movie_id").asc(), F.col("title").asc_nulls_first()]


def most_rated(movies: DataFrame, stats: DataFrame, k: int = 25) -> DataFrame:
    """``title, rating_count`` of the k (movie_id, title) groups with most pairs."""
    groups = per_catalog_title(movies, stats.withColumnRenamed("n", "rating_count"), ["rating_count"])
    return top_k(groups, _desc_then_ids("rating_count"), k, rank_col=None).select(
        "title", "rating_count", "movie_id"
    )


def most_rated_report(movies: DataFrame, stats: DataFrame, k: int = 25) -> DataFrame:
    """``count_label, title_label``: top-k ids by count, then titles attached.

    Ids without catalog rows vanish after the cut (fewer than k rows);
    repeated catalog ids add rows. Ordered by ``count_label`` as text.
    """
    top = top_k(
        stats.select("movie_id", "n"), [F.col("n").desc(), F.col("movie_id").asc()], k, rank_col=None
    )
    # ``top`` has at most k rows: the broadcast size is bounded by k.
    labelled = movies.select("movie_id", "title").join(F.broadcast(top), "movie_id").select(
        "movie_id",
        "title",
        prefix_label("Rating count: ", "n").alias("count_label"),
        F.concat(F.lit(" Movie title: "), F.col("title")).alias("title_label"),
    )
    return labelled.orderBy(
        F.col("count_label").desc(), "movie_id", F.col("title").asc_nulls_first()
    ).select("count_label", "title_label", "movie_id", "title")


def _good_rows(movies: DataFrame, stats: DataFrame, genre: str) -> DataFrame:
    good_ids = stats.where(F.col("good")).select("movie_id")
    return filter_genre(movies, genre).join(good_ids, "movie_id", "left_semi")


def good_title_count(movies: DataFrame, stats: DataFrame, genre: str = "Comedy") -> DataFrame:
    """One row ``total``: distinct titles of genre rows with a good rating."""
    return _good_rows(movies, stats, genre).agg(F.count_distinct("title").alias("total"))


def good_movie_count(movies: DataFrame, stats: DataFrame, genre: str = "Comedy") -> DataFrame:
    """``label, total`` distinct ids of genre rows with a good rating; no row for 0."""
    return (
        _good_rows(movies, stats, genre)
        .agg(F.count_distinct("movie_id").alias("total"))
        .where(F.col("total") > 0)
        .select(F.lit(GOOD_MOVIES_LABEL).alias("label"), "total")
    )


def top_genre_in_month(movies: DataFrame, stats: DataFrame, genre: str = "Romance", k: int = 10) -> DataFrame:
    """``title, rating_sum``: the k genre groups with the highest month total."""
    month_stats = stats.where(F.col("month_n") > 0).select("movie_id", F.col("month_sum").alias("rating_sum"))
    groups = per_catalog_title(filter_genre(movies, genre), month_stats, ["rating_sum"])
    return top_k(groups, _desc_then_ids("rating_sum"), k, rank_col=None).select("title", "rating_sum", "movie_id")


def top_genre_in_month_report(
    movies: DataFrame, stats: DataFrame, genre: str = "Romance", k: int = 10
) -> DataFrame:
    """``rating_sum, title``: month sum per id over its genre rows, paired again.

    An id with d genre-matching catalog rows sums each rating d times and
    then gives d rows, each holding d x the plain sum.
    """
    genre_rows = filter_genre(movies, genre).select("movie_id", "title")
    d = genre_rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("d"))
    sums = (
        stats.where(F.col("month_n") > 0)
        .select("movie_id", "month_sum")
        .join(d, "movie_id")
        .select("movie_id", (F.col("month_sum") * F.col("d")).alias("rating_sum"))
    )
    rows = sums.join(genre_rows, "movie_id")
    return top_k(rows, _desc_then_ids("rating_sum"), k, rank_col=None).select("rating_sum", "title", "movie_id")


def most_rated_in_month(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """``title, rating_count`` of every group rated in the month, fully ordered."""
    month_stats = stats.where(F.col("month_n") > 0).select("movie_id", F.col("month_n").alias("rating_count"))
    groups = per_catalog_title(movies, month_stats, ["rating_count"])
    return groups.orderBy(*_desc_then_ids("rating_count")).select("title", "rating_count", "movie_id")


# Output rows of each report as written (JSON objects or tuple lines).


def json_count_rows(df: DataFrame) -> DataFrame:
    return df.select("title", F.col("rating_count").alias(COUNT_FIELD))


def json_sum_rows(df: DataFrame) -> DataFrame:
    return df.select("title", F.col("rating_sum").alias(SUM_FIELD))


def json_total_rows(df: DataFrame) -> DataFrame:
    return df.select(F.col("total").alias(GOOD_TITLES_FIELD))


def tuple_label_line(df: DataFrame) -> DataFrame:
    return df.select(tuple_line("count_label", "title_label").alias("value"))


def tuple_total_line(df: DataFrame) -> DataFrame:
    return df.select(tuple_line("label", "total").alias("value"))


def tuple_sum_line(df: DataFrame) -> DataFrame:
    return df.select(tuple_line(double_text("rating_sum"), "title").alias("value"))


REPORT_ORDER = [
    "most_rated_movies",
    "most_rated_movies_report",
    "good_comedy_title_count",
    "good_comedy_movie_count",
    "top_romance_december",
    "top_romance_december_report",
    "december_rating_ranking",
]


def report_lines(movies: DataFrame, stats: DataFrame) -> DataFrame:
    """``report, pos, line`` for all seven reports with default parameters.

    JSON reports render each row with ``to_json`` (the JSON writer's own
    encoding); tuple reports render ``(a,b)`` text. ``pos`` is the line's
    1-based place in its report's order.
    """

    def small(name: str, df: DataFrame, line, order) -> DataFrame:
        # Top-k reports hold at most 25 rows, so a global window is bounded.
        return df.select(
            F.lit(name).alias("report"),
            F.row_number().over(Window.orderBy(*order)).cast("int").alias("pos"),
            line.alias("line"),
        )

    q1 = most_rated(movies, stats)
    q2 = most_rated_report(movies, stats)
    q3 = good_title_count(movies, stats)
    q4 = good_movie_count(movies, stats)
    q5 = top_genre_in_month(movies, stats)
    q6 = top_genre_in_month_report(movies, stats)
    q7 = most_rated_in_month(movies, stats)
    parts = [
        small("most_rated_movies", q1, F.to_json(F.struct(F.col("title"), F.col("rating_count").alias(COUNT_FIELD))),
              _desc_then_ids("rating_count")),
        small("most_rated_movies_report", q2, tuple_line("count_label", "title_label"),
              [F.col("count_label").desc(), "movie_id", F.col("title").asc_nulls_first()]),
        small("good_comedy_title_count", q3, F.to_json(F.struct(F.col("total").alias(GOOD_TITLES_FIELD))), [F.lit(1)]),
        small("good_comedy_movie_count", q4, tuple_line("label", "total"), [F.lit(1)]),
        small("top_romance_december", q5, F.to_json(F.struct(F.col("title"), F.col("rating_sum").alias(SUM_FIELD))),
              _desc_then_ids("rating_sum")),
        small("top_romance_december_report", q6, tuple_line(double_text("rating_sum"), "title"),
              _desc_then_ids("rating_sum")),
    ]
    ranked = with_positions(q7, _desc_then_ids("rating_count"))
    parts.append(
        ranked.select(
            F.lit("december_rating_ranking").alias("report"),
            F.col("pos").cast("int").alias("pos"),
            F.to_json(F.struct(F.col("title"), F.col("rating_count").alias(COUNT_FIELD))).alias("line"),
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

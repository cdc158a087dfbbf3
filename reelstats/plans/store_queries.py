"""Queries over the typed stores ``movies`` and ``ratings``.

Conventions shared by the rating jobs (see ``usable_ratings``): ratings with
a null movie id or a null / NaN rating are left out unless a query says
otherwise; repeated and redelivered rows count again; values off the
0.5-5 scale are kept. Catalog rows pair with ratings of equal movie id and
repeated catalog rows multiply pairs.

Where a query counts or sums catalog-rating pairs, the ratings are reduced
to one row per movie id first (partial + final aggregation over the big
table), and only then joined with the catalog. Orderings break ties by
``movie_id`` and then ``title`` (null first) so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.text import prefix_label
from reelstats.functions.time import epoch_to_local, local_month
from reelstats.operators import joins
from reelstats.operators.aggregates import per_catalog_title, per_movie
from reelstats.operators.cleaning import unusable_reason, usable_ratings
from reelstats.operators.ranking import top_k, top_k_per_group, with_positions
from reelstats.operators.selection import filter_genre, filter_min_rating, filter_month
from reelstats.sources import tables

RATING_COLUMNS = ["user_id", "movie_id", "rating", "ts", "ingest_time"]


def _by_metric(metric: str):
    return [F.col(metric).desc(), F.col("movie_id").asc(), F.col("title").asc_nulls_first()]


# Selections and projections ---------------------------------------------------------


def genre_movies(spark: SparkSession, base: str, genre: str = "Comedy") -> DataFrame:
    """Catalog rows whose genres contain ``genre`` (case-sensitive substring)."""
    return filter_genre(tables.movies(spark, base), genre)


def good_ratings(spark: SparkSession, base: str, min_rating: float = 3) -> DataFrame:
    """Ratings at or above ``min_rating``; null and NaN never pass."""
    return filter_min_rating(tables.ratings(spark, base), min_rating).select(*RATING_COLUMNS)


def month_ratings(spark: SparkSession, base: str, month: int = 12, tz: str = "UTC") -> DataFrame:
    """Ratings given in calendar ``month`` of any year, seen in ``tz``."""
    return filter_month(tables.ratings(spark, base), month, tz).select(*RATING_COLUMNS)


def rating_local_month(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Every rating with the calendar year and month of its instant in ``tz``."""
    local = epoch_to_local("ts", tz)
    return tables.ratings(spark, base).select(
        "user_id", "movie_id", "ts", F.year(local).alias("year"), F.month(local).alias("month")
    )


def movie_title_projection(spark: SparkSession, base: str) -> DataFrame:
    """Catalog reduced to ``movie_id, title``, repeats kept."""
    return tables.movies(spark, base).select("movie_id", "title")


# Joins ------------------------------------------------------------------------------


def movie_rating_pairs(spark: SparkSession, base: str) -> DataFrame:
    """One row per (catalog row, rating row) of equal movie id."""
    return joins.movie_rating_pairs(tables.movies(spark, base), tables.ratings(spark, base)).select(
        "movie_id", "title", "genres", "user_id", "rating", "ts"
    )


def rated_movies(spark: SparkSession, base: str) -> DataFrame:
    """Catalog rows of movies with at least one rating row (a semi-join)."""
    return joins.rated_movies(tables.movies(spark, base), tables.ratings(spark, base))


def orphan_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Ratings whose non-null movie id has no catalog row (an anti-join)."""
    return joins.orphan_ratings(tables.ratings(spark, base), tables.movies(spark, base)).select(*RATING_COLUMNS)


def title_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Rating counts per id with every catalog title of the id attached."""
    counts = per_movie(tables.ratings(spark, base), rating_count=F.count(F.lit(1)))
    return joins.attach_titles(counts, tables.movies(spark, base)).select("movie_id", "rating_count", "title")


# Counts and sums --------------------------------------------------------------------


def ratings_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows per non-null movie id, catalog or not."""
    return per_movie(tables.ratings(spark, base), rating_count=F.count(F.lit(1)))


def rating_sum_per_movie(spark: SparkSession, base: str) -> DataFrame:
    """Sum and number of usable ratings per movie id."""
    return per_movie(
        usable_ratings(tables.ratings(spark, base)),
        rating_sum=F.sum("rating"),
        rating_n=F.count(F.lit(1)),
    )


def rating_count_per_title(spark: SparkSession, base: str) -> DataFrame:
    """Non-null rating values per catalog (movie_id, title) group."""
    stats = per_movie(tables.ratings(spark, base), rating_count=F.count("rating"))
    return per_catalog_title(tables.movies(spark, base), stats, ["rating_count"])


def distinct_rated_movie_ids(spark: SparkSession, base: str) -> DataFrame:
    """Each non-null movie id of the rating log once."""
    return tables.ratings(spark, base).where(F.col("movie_id").isNotNull()).select("movie_id").distinct()


def rating_row_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of rows of the rating log."""
    return tables.ratings(spark, base).agg(F.count(F.lit(1)).alias("row_count"))


def distinct_title_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of distinct non-null titles (exact string comparison)."""
    return tables.movies(spark, base).agg(F.count_distinct("title").alias("title_count"))


def user_rating_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows and distinct rated movies per user."""
    return tables.ratings(spark, base).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("rating_count"), F.count_distinct("movie_id").alias("movies")
    )


def movie_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Count, sum, mean, extremes and distinct raters of each rated movie id."""
    return per_movie(
        usable_ratings(tables.ratings(spark, base)),
        rating_count=F.count(F.lit(1)),
        rating_sum=F.sum("rating"),
        min_rating=F.min("rating"),
        max_rating=F.max("rating"),
        raters=F.count_distinct("user_id"),
    ).select(
        "movie_id",
        "rating_count",
        "rating_sum",
        (F.col("rating_sum") / F.col("rating_count")).alias("rating_mean"),
        "min_rating",
        "max_rating",
        "raters",
    )


def rating_value_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Rows per distinct rating value (null and NaN are values too)."""
    r = F.col("rating")
    on_scale = F.coalesce(
        ~F.isnan(r) & (r >= 0.5) & (r <= 5.0) & (F.floor(r * 2) == r * 2), F.lit(False)
    )
    return (
        tables.ratings(spark, base)
        .groupBy("rating")
        .agg(F.count(F.lit(1)).alias("rating_count"))
        .withColumn("on_scale", on_scale)
    )


def monthly_rating_counts(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Usable ratings and their sum per calendar month (all years), 12 rows."""
    months = spark.range(1, 13).select(F.col("id").cast("int").alias("month"))
    counts = (
        usable_ratings(tables.ratings(spark, base))
        .where(F.col("ts").isNotNull())
        .groupBy(local_month("ts", tz).alias("month"))
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
    )
    return months.join(counts, "month", "left").select(
        "month",
        F.coalesce("rating_count", F.lit(0)).cast("bigint").alias("rating_count"),
        F.coalesce("rating_sum", F.lit(0.0)).alias("rating_sum"),
    )


def movie_month_counts(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Usable ratings per movie id and calendar month (all years pooled)."""
    return (
        usable_ratings(tables.ratings(spark, base))
        .where(F.col("ts").isNotNull())
        .groupBy("movie_id", local_month("ts", tz).alias("month"))
        .agg(F.count(F.lit(1)).alias("rating_count"))
    )


def yearly_rating_counts(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Usable ratings and distinct raters per calendar year and month."""
    local = epoch_to_local("ts", tz)
    return (
        usable_ratings(tables.ratings(spark, base))
        .where(F.col("ts").isNotNull())
        .groupBy(F.year(local).alias("year"), F.month(local).alias("month"))
        .agg(F.count(F.lit(1)).alias("rating_count"), F.count_distinct("user_id").alias("raters"))
    )


def rating_counts_per_genre(spark: SparkSession, base: str) -> DataFrame:
    """Movies, catalog-rating pairs and rating sums per genre name.

    Genre text is split on ``|``; names are taken exactly, empty names are
    dropped and a name listed twice in one row counts once for that row.
    """
    movies = tables.movies(spark, base)
    names = movies.where(F.col("genres").isNotNull()).select(
        "movie_id",
        F.explode(F.array_distinct(F.filter(F.split("genres", r"\|", -1), lambda x: x != ""))).alias("genre"),
    )
    stats = per_movie(
        usable_ratings(tables.ratings(spark, base)), n=F.count(F.lit(1)), s=F.sum("rating")
    )
    return (
        names.join(stats, "movie_id", "left")
        .groupBy("genre")
        .agg(
            F.count_distinct("movie_id").alias("movies"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("ratings"),
            F.coalesce(F.sum("s"), F.lit(0.0)).alias("rating_sum"),
        )
    )


def user_genre_preferences(spark: SparkSession, base: str) -> DataFrame:
    """Each user's usable ratings per genre name, their share and mean.

    A movie id's genre names are the distinct names over all its catalog
    rows (split on ``|``, taken exactly, empty names dropped), so repeated
    catalog rows do not count a rating twice. ``share`` divides by all the
    user's usable ratings, including those of movies without a catalog row
    or genres, so a user's shares may sum to more than 1 (a movie has
    several genres) or less. Users appear with the genres they rated.

    Ratings are first reduced to one row per (user, movie) by a two-phase
    aggregate; only that table meets the genre names, and the per-genre
    totals are again combined map-side, so a user or movie holding a large
    share of the ratings never lands in one task with its raw rows.
    """
    usable = usable_ratings(tables.ratings(spark, base))
    per_pair = usable.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    per_user = per_pair.groupBy("user_id").agg(F.sum("n").alias("user_n"))
    names = (
        tables.movies(spark, base)
        .where(F.col("genres").isNotNull())
        .select("movie_id", F.explode(F.filter(F.split("genres", r"\|", -1), lambda x: x != "")).alias("genre"))
        .distinct()
    )
    per_genre = (
        per_pair.join(names, "movie_id")
        .groupBy("user_id", "genre")
        .agg(F.sum("n").alias("rating_count"), F.sum("s").alias("rating_sum"))
    )
    return per_genre.join(per_user, "user_id").select(
        "user_id",
        "genre",
        F.col("rating_count").cast("bigint").alias("rating_count"),
        (F.col("rating_count") / F.col("user_n")).alias("share"),
        (F.col("rating_sum") / F.col("rating_count")).alias("mean_rating"),
    )


# Rankings ---------------------------------------------------------------------------


def top_k_movies(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """The k movie ids with most rating rows, ties to the lower id, ranked."""
    counts = per_movie(tables.ratings(spark, base), rating_count=F.count(F.lit(1)))
    ranked = top_k(counts, [F.col("rating_count").desc(), F.col("movie_id").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "movie_id", "rating_count")


def most_rated_top_k(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """The k catalog (movie_id, title) groups with the most usable ratings."""
    stats = per_movie(usable_ratings(tables.ratings(spark, base)), rating_count=F.count(F.lit(1)))
    groups = per_catalog_title(tables.movies(spark, base), stats, ["rating_count"])
    return top_k(groups, _by_metric("rating_count"), k).select(
        F.col("rank").cast("int"), "movie_id", "title", "rating_count"
    )


def movies_by_rating_count(spark: SparkSession, base: str) -> DataFrame:
    """Every rated catalog group by its non-null rating count, with positions."""
    stats = per_movie(tables.ratings(spark, base), rating_count=F.count("rating"))
    groups = per_catalog_title(tables.movies(spark, base), stats, ["rating_count"])
    return with_positions(groups, _by_metric("rating_count")).select("pos", "movie_id", "title", "rating_count")


def count_label_text_order(spark: SparkSession, base: str) -> DataFrame:
    """Per-id rating counts labelled as text and ordered descending as text."""
    counts = per_movie(tables.ratings(spark, base), n=F.count(F.lit(1))).select(
        "movie_id", prefix_label("Rating count: ", "n").alias("count_label")
    )
    return with_positions(counts, [F.col("count_label").desc(), F.col("movie_id").asc()]).select(
        "pos", "movie_id", "count_label"
    )


def genre_month_top_sum(
    spark: SparkSession, base: str, genre: str = "Romance", month: int = 12, k: int = 10, tz: str = "UTC"
) -> DataFrame:
    """The k genre groups with the highest sum of the month's ratings."""
    ratings = filter_month(usable_ratings(tables.ratings(spark, base)), month, tz)
    stats = per_movie(ratings, rating_sum=F.sum("rating"))
    groups = per_catalog_title(filter_genre(tables.movies(spark, base), genre), stats, ["rating_sum"])
    return top_k(groups, _by_metric("rating_sum"), k).select(
        F.col("rank").cast("int"), "movie_id", "title", "rating_sum"
    )


def genre_month_sums(
    movies: DataFrame, ratings: DataFrame, genre: str = "Romance", month: int = 12, tz: str = "UTC"
) -> DataFrame:
    """Every genre (movie_id, title) group with its month rating sum (no limit)."""
    stats = per_movie(filter_month(usable_ratings(ratings), month, tz), rating_sum=F.sum("rating"))
    return per_catalog_title(filter_genre(movies, genre), stats, ["rating_sum"])


def genre_month_top_mean(
    spark: SparkSession,
    base: str,
    genre: str = "Romance",
    month: int = 12,
    k: int = 10,
    min_ratings: int = 5,
    tz: str = "UTC",
) -> DataFrame:
    """The k genre (movie_id, title) groups with the highest mean rating in
    ``month``, among groups with at least ``min_ratings`` ratings that month.

    Repeated catalog rows multiply a group's sum and count alike, so the
    mean is the movie's plain month mean; ties go to more ratings, then the
    lower id and title.
    """
    ratings = filter_month(usable_ratings(tables.ratings(spark, base)), month, tz)
    stats = per_movie(ratings, rating_sum=F.sum("rating"), rating_count=F.count(F.lit(1)))
    groups = per_catalog_title(filter_genre(tables.movies(spark, base), genre), stats, ["rating_sum", "rating_count"])
    ranked = groups.where(F.col("rating_count") >= F.lit(min_ratings)).withColumn(
        "rating_mean", F.col("rating_sum") / F.col("rating_count")
    )
    order = [F.col("rating_mean").desc(), F.col("rating_count").desc(), F.col("movie_id").asc(), F.col("title").asc_nulls_first()]
    return top_k(ranked, order, k).select(
        F.col("rank").cast("int"), "movie_id", "title", "rating_mean", "rating_count"
    )


def genre_month_sum_by_id(
    spark: SparkSession, base: str, genre: str = "Romance", month: int = 12, k: int = 10, tz: str = "UTC"
) -> DataFrame:
    """Month sum per genre id over all its genre rows, paired with them again.

    An id with d genre-matching catalog rows gives d rows of d x its sum.
    """
    ratings = filter_month(usable_ratings(tables.ratings(spark, base)), month, tz)
    genre_rows = filter_genre(tables.movies(spark, base), genre).select("movie_id", "title")
    d = genre_rows.groupBy("movie_id").agg(F.count(F.lit(1)).alias("d"))
    sums = per_movie(ratings, s=F.sum("rating")).join(d, "movie_id").select(
        "movie_id", (F.col("s") * F.col("d")).alias("rating_sum")
    )
    return top_k(sums.join(genre_rows, "movie_id"), _by_metric("rating_sum"), k).select(
        F.col("rank").cast("int"), "movie_id", "title", "rating_sum"
    )


def genre_good_movie_count(
    spark: SparkSession, base: str, genre: str = "Comedy", min_rating: float = 3
) -> DataFrame:
    """Distinct titles and ids of genre rows with a rating >= ``min_rating``."""
    good_ids = (
        filter_min_rating(usable_ratings(tables.ratings(spark, base)), min_rating).select("movie_id").distinct()
    )
    rows = filter_genre(tables.movies(spark, base), genre).join(good_ids, "movie_id", "left_semi")
    return rows.agg(F.count_distinct("title").alias("good_titles"), F.count_distinct("movie_id").alias("good_movies"))


def month_most_rated(spark: SparkSession, base: str, month: int = 12, tz: str = "UTC") -> DataFrame:
    """Every catalog group ranked by its usable ratings in ``month``."""
    ratings = filter_month(usable_ratings(tables.ratings(spark, base)), month, tz)
    stats = per_movie(ratings, rating_count=F.count(F.lit(1)))
    groups = per_catalog_title(tables.movies(spark, base), stats, ["rating_count"])
    return with_positions(groups, _by_metric("rating_count")).select("pos", "movie_id", "title", "rating_count")


def december_top_per_year(
    spark: SparkSession, base: str, month: int = 12, k: int = 3, tz: str = "UTC"
) -> DataFrame:
    """Per year, the k catalog groups with most ratings in ``month``."""
    local = epoch_to_local("ts", tz)
    ratings = usable_ratings(tables.ratings(spark, base)).where(F.month(local) == month)
    per_year = ratings.groupBy(F.year(local).alias("year"), "movie_id").agg(F.count(F.lit(1)).alias("n"))
    groups = (
        tables.movies(spark, base)
        .select("movie_id", "title")
        .join(per_year, "movie_id")
        .groupBy("year", "movie_id", "title")
        .agg(F.sum("n").alias("rating_count"))
    )
    return top_k_per_group(groups, ["year"], _by_metric("rating_count"), k).select(
        F.col("year").cast("int"), F.col("rank").cast("int"), "movie_id", "title", "rating_count"
    )


# Data quality -------------------------------------------------------------------------

def invalid_rating_rows(spark: SparkSession, base: str) -> DataFrame:
    """Rating rows a job cannot use or should distrust, with the first reason."""
    return (
        tables.ratings(spark, base)
        .withColumn("reason", unusable_reason())
        .where(F.col("reason").isNotNull())
        .select(*RATING_COLUMNS, "reason")
    )


def duplicate_catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    """Catalog ids stored on several rows, with their number of versions."""
    return (
        tables.movies(spark, base)
        .groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            # A struct is never null, so null titles and genres compare equal.
            F.count_distinct(F.struct("title", "genres")).alias("versions"),
        )
        .where(F.col("row_count") >= 2)
    )


def repeated_rating_rows(spark: SparkSession, base: str) -> DataFrame:
    """Ratings stored more than once: copies and distinct arrival times."""
    return (
        tables.ratings(spark, base)
        .groupBy("user_id", "movie_id", "rating", "ts")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("ingest_time").alias("arrivals"))
        .where(F.col("copies") >= 2)
    )


def catalog_title_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Titles stored under two or more movie ids, with the sorted ids."""
    return (
        tables.movies(spark, base)
        .where(F.col("title").isNotNull())
        .select("title", "movie_id")
        .distinct()
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("id_count"), F.array_sort(F.collect_list("movie_id")).alias("ids"))
        .where(F.col("id_count") >= 2)
    )


LATE_BANDS = [
    ("under_1h", 3_600),
    ("under_1d", 86_400),
    ("under_30d", 2_592_000),
]


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Rows per arrival-delay band (ingest_time minus the rating instant)."""
    delay_us = F.unix_micros("ingest_time") - F.col("ts") * F.lit(1_000_000)
    # Instants beyond +-9e12 s would overflow in microseconds; they lie far
    # after or before any arrival time.
    far = 9_000_000_000_000
    band = (
        F.when(F.col("ts").isNull(), "unknown")
        .when(F.col("ts") > far, "negative")
        .when(F.col("ts") < -far, "over_30d")
        .when(delay_us < 0, "negative")
    )
    for name, seconds in LATE_BANDS:
        band = band.when(delay_us < F.lit(seconds * 1_000_000), name)
    band = band.otherwise("over_30d")
    return tables.ratings(spark, base).groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("row_count"))


def late_arrival_restatement(spark: SparkSession, base: str, tz: str = "UTC", grace_days: int = 1) -> DataFrame:
    """How much ratings arriving after a month's report change that month.

    A calendar month (in ``tz``) is reported when it closes: at the start of
    the next local month plus ``grace_days``. Per (year, month) of the
    rating instant, usable ratings that had arrived by then (``ingest_time``
    at or before the close) are ``reported_count``; later arrivals are
    ``late_count`` and force a restatement to ``final_count``.
    ``late_share`` is the part of the final count that came late,
    ``reported_mean`` / ``final_mean`` are the mean ratings before and after
    (null when nothing was reported) and ``max_late_days`` is the longest
    wait past the close (null when nothing came late). Ratings with no
    instant, or one outside the calendar, belong to no month and are left out.

    One scan with pruned columns and one two-phase aggregate to one row per
    month: a month holding most ratings is combined map-side.
    """
    local = epoch_to_local("ts", tz)
    # Built from its parts so no session time zone takes part.
    month_start = F.make_timestamp_ntz(F.year(local), F.month(local), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    next_month = F.timestamp_add("MONTH", F.lit(1), month_start)
    if tz.upper() not in ("UTC", "Z", "GMT", "ETC/UTC"):
        next_month = F.convert_timezone(F.lit(tz), F.lit("UTC"), next_month)
    # Epoch seconds of the close, computed on the zone-less UTC time line.
    close_s = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), next_month) + F.lit(
        grace_days * 86_400
    )
    late_us = F.unix_micros("ingest_time") - close_s * F.lit(1_000_000)
    rows = (
        usable_ratings(tables.ratings(spark, base))
        .where(F.col("ts").isNotNull() & local.isNotNull())
        .select(
            F.year(local).alias("year"),
            F.month(local).alias("month"),
            "rating",
            late_us.alias("late_us"),
        )
    )
    on_time = F.col("late_us") <= 0
    return (
        rows.groupBy("year", "month")
        .agg(
            F.count_if(on_time).alias("reported_count"),
            F.count_if(~on_time).alias("late_count"),
            F.count(F.lit(1)).alias("final_count"),
            F.avg(F.when(on_time, F.col("rating"))).alias("reported_mean"),
            F.avg("rating").alias("final_mean"),
            F.max(F.when(~on_time, F.col("late_us"))).alias("max_late_us"),
        )
        .select(
            "year",
            "month",
            "reported_count",
            "late_count",
            "final_count",
            (F.col("late_count") / F.col("final_count")).alias("late_share"),
            "reported_mean",
            "final_mean",
            (F.col("max_late_us") / F.lit(86_400_000_000.0)).alias("max_late_days"),
        )
    )


# The catalog's genre vocabulary (18 names), as used in the genre field.
GENRE_VOCABULARY = [
    "Action", "Adventure", "Animation", "Children's", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
    "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western",
]


def genre_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Genre names of the catalog that are not in the vocabulary.

    One row per odd name (split on ``|``, taken exactly, empty names
    dropped): ``catalog_rows`` counts catalog rows listing it and
    ``canonical`` is the vocabulary name it equals after trimming spaces and
    ignoring case, null when there is none (compounds such as
    ``BlackComedy``, or ``(no genres listed)``). Substring genre filters
    miss or over-match exactly these names.
    """
    vocabulary = spark.createDataFrame([(g, g.lower()) for g in GENRE_VOCABULARY], "canonical string, folded string")
    names = (
        tables.movies(spark, base)
        .where(F.col("genres").isNotNull())
        .select(F.explode(F.array_distinct(F.filter(F.split("genres", r"\|", -1), lambda x: x != ""))).alias("genre"))
        .where(~F.col("genre").isin(GENRE_VOCABULARY))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("catalog_rows"))
    )
    # The vocabulary has 18 rows.
    return names.join(F.broadcast(vocabulary), F.lower(F.trim("genre")) == F.col("folded"), "left").select(
        "genre", "catalog_rows", "canonical"
    )


HALF_STARS_FROM = 1043884800  # 2003-02-01T00:00:00Z: half stars are allowed from then on


def half_star_ratings_before_2003(spark: SparkSession, base: str, tz: str = "UTC") -> DataFrame:
    """Per calendar month before February 2003 (UTC instants), usable
    ratings on the 0.5-5 scale and how many of them are half stars, which
    the rating scale of that era did not offer.

    One row per (year, month) with at least one such rating: ``ratings``
    counts on-scale usable ratings, ``half_stars`` those ending in .5.
    """
    r = F.col("rating")
    local = epoch_to_local("ts", tz)
    on_scale = (r >= 0.5) & (r <= 5.0) & (F.floor(r * 2) == r * 2)
    return (
        usable_ratings(tables.ratings(spark, base))
        .where(F.col("ts").isNotNull() & (F.col("ts") < HALF_STARS_FROM) & on_scale)
        .groupBy(F.year(local).alias("year"), F.month(local).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("ratings"),
            F.count(F.when(F.floor(r) != r, F.lit(1))).alias("half_stars"),
        )
    )

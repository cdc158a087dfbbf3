"""Studies on the rating log: films over all their ids, fair scores, a December forecast, and a public release."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_to_local
from reelstats.operators.cleaning import SPAN_END, SPAN_START, usable_ratings
from reelstats.operators.graph import bipartite_components
from reelstats.operators.ranking import with_positions
from reelstats.plans.store_builds import clean_ratings
from reelstats.session import StagedTables, reliable_checkpoint, run_folder
from reelstats.sources import tables, versions


def film_ids(movies: DataFrame) -> DataFrame:
    """``movie_id, film_id`` for every id in ``movies``: the smallest id of all that are the same film.

    Ids that share a title are one film, and so are ids that a chain of shared
    titles links. Titles compare as exact strings; null and blank ones link
    nothing.
    """
    titles = movies.where(F.trim("title") != "").select("title", "movie_id").distinct()
    # The smallest id with a title stands for it: whatever else that id is called belongs to the same film.
    shared = titles.groupBy("title").agg(F.min("movie_id").alias("user_id"), F.count(F.lit(1)).alias("ids")).where("ids > 1")
    linked = bipartite_components(titles.join(shared, "title").select("user_id", "movie_id")).where("kind = 'movie'")
    components = linked.select(F.col("id").alias("movie_id"), "component")
    every = movies.select("movie_id").distinct().join(components, "movie_id", "left")
    return every.select("movie_id", F.coalesce("component", "movie_id").alias("film_id"))


def film_ratings_across_ids(spark: SparkSession, base: str) -> DataFrame:
    """Usable ratings of every film over all movie ids it is stored under, their sum, and distinct raters.

    Films without ratings have zeros. Ratings are reduced to one row per movie
    and user before the ids are brought together, so raters of two ids of a film
    count once.
    """
    films = reliable_checkpoint(film_ids(tables.movies(spark, base)), "films")
    per_rater = usable_ratings(tables.ratings(spark, base)).groupBy("movie_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")
    )
    rated = per_rater.join(films, "movie_id").groupBy("film_id").agg(
        F.sum("n").alias("rating_count"), F.sum("total").alias("rating_sum"), F.count_distinct("user_id").alias("raters")
    )
    ids = films.groupBy("film_id").agg(F.array_sort(F.collect_list("movie_id")).alias("movie_ids"))
    zero = F.lit(0)
    return ids.join(rated, "film_id", "left").select(
        "film_id",
        "movie_ids",
        F.coalesce("rating_count", zero).alias("rating_count"),
        F.coalesce("rating_sum", F.lit(0.0)).alias("rating_sum"),
        F.coalesce("raters", zero).alias("raters"),
    )


def movie_preference_score(spark: SparkSession, base: str) -> DataFrame:
    """Mean preference of every movie's raters: the share of their other movies that they rated lower.

    Equal ratings count half. Only the order of a user's own ratings matters, so
    harsh and generous users weigh alike. Each user's latest rating of a movie
    counts; users who rated one movie only say nothing.
    """
    rated = reliable_checkpoint(clean_ratings(tables.ratings(spark, base)).select("user_id", "movie_id", "rating"), "clean-ratings")
    own = Window.partitionBy("user_id")
    below = own.orderBy("rating").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each step of the scale, ten for a user at most.
    steps = rated.groupBy("user_id", "rating").agg(F.count(F.lit(1)).alias("same"))
    steps = steps.withColumns({"lower": F.coalesce(F.sum("same").over(below), F.lit(0)), "movies": F.sum("same").over(own)})
    preference = (F.col("lower") + (F.col("same") - 1) / 2) / (F.col("movies") - 1)
    weighed = steps.where("movies > 1").select("user_id", "rating", preference.alias("preference"))
    return rated.join(weighed, ["user_id", "rating"]).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("raters"), F.avg("preference").alias("score")
    )


def december_rating_forecast(spark: SparkSession, base: str, year: int = 2026) -> DataFrame:
    """How many ratings each movie will get in December of ``year``, from what was known before that month.

    The total of that December follows the straight line through the totals of
    the Decembers before it; a movie's part of it is its share of all known
    ratings. A movie's own December numbers are small and uneven, so this errs
    less than repeating the last one (``last_december``). Ratings count
    whatever their value; those given or arriving later have no influence.
    """
    cut = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.lit(f"{year}-12-01").cast("timestamp_ntz"))
    rows = tables.ratings(spark, base).where(
        F.col("movie_id").isNotNull()
        & (F.col("ts") >= SPAN_START)
        & (F.col("ts") < F.least(cut, F.lit(SPAN_END)))
        & (F.unix_micros("ingest_time") < cut * F.lit(1_000_000))
    )
    given = epoch_to_local("ts")
    yearly = reliable_checkpoint(
        rows.groupBy("movie_id", F.year(given).alias("year")).agg(
            F.count(F.lit(1)).alias("ratings"), F.count_if(F.month(given) == 12).alias("december")
        ),
        "yearly-ratings",
    )
    # One row for each year before this one.
    totals = yearly.groupBy("year").agg(F.sum("ratings").alias("ratings"), F.sum("december").alias("december"))
    x, y = F.col("year"), F.when(F.col("year") < year, F.col("december"))
    found = totals.agg(
        F.sum("ratings").alias("ratings"), F.avg(y).alias("mean"), (F.regr_slope(y, x) * year + F.regr_intercept(y, x)).alias("line")
    ).first()
    expected = max(0.0, found["line"] if found["line"] is not None else found["mean"] or 0.0)
    return yearly.groupBy("movie_id").agg(
        F.sum(F.when(F.col("year") == year - 1, F.col("december")).otherwise(0)).alias("last_december"),
        (F.sum("ratings") * F.lit(expected / (found["ratings"] or 1))).alias("forecast"),
    )


def frequent_raters_and_movies(rated: DataFrame, min_movies: int, min_raters: int, staged: StagedTables) -> DataFrame:
    """The largest part of ``rated`` in which every user has ``min_movies`` rows and every movie ``min_raters``.

    ``rated`` was staged in ``staged`` and has a user and movie at most once.
    Who falls short is dropped, round by round, until nobody does; the order of
    dropping doesn't matter.
    """
    while True:
        few = [
            rated.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least).select(key)
            for key, least in (("user_id", min_movies), ("movie_id", min_raters))
        ]
        if all(df.isEmpty() for df in few):
            return rated
        left = staged.write(rated.join(few[0], "user_id", "left_anti").join(few[1], "movie_id", "left_anti"))
        staged.drop(rated)
        rated = left


def release_ratings(ratings: DataFrame, store: str, min_movies: int = 20, min_raters: int = 5) -> int:
    """Write a copy of the log for publication to ``store``; returns its version.

    Users become numbers in random order, drawn anew each time, and times become
    years. Users with fewer than ``min_movies`` movies and movies with fewer than
    ``min_raters`` raters are left out, as rare ones could give someone away; both
    minimums are checked on the written table. Tables that name users are
    removed before the release counts, and its rows follow the new numbers.
    """
    spark, staged = ratings.sparkSession, StagedTables("release")
    clean = clean_ratings(ratings).select("user_id", "movie_id", "rating", F.year(epoch_to_local("ts")).alias("year"))
    rated = frequent_raters_and_movies(staged.write(clean), min_movies, min_raters, staged)
    drawn = staged.write(rated.select("user_id").distinct().withColumn("drawn", F.rand()))
    persons = with_positions(drawn, [F.col("drawn"), F.col("user_id")], "person", staged.write)
    public = rated.join(persons, "user_id").select("person", "movie_id", "rating", "year").orderBy("person", "movie_id")

    def check(written: dict[str, DataFrame]) -> None:
        staged.drop_all()
        for key, least in (("person", min_movies), ("movie_id", min_raters)):
            if not written["ratings"].groupBy(key).count().where(F.col("count") < least).isEmpty():
                raise RuntimeError(f"a {key} is too rare to publish")

    try:
        return versions.commit_tables(spark, store, {"ratings": public}, check)
    finally:
        staged.drop_all()


def public_rating_release(spark: SparkSession, base: str, min_movies: int = 20, min_raters: int = 5) -> DataFrame:
    """The rating log as it can be published: no user ids or exact times, no rare users or movies."""
    store = run_folder(spark, "public-ratings")
    release_ratings(tables.ratings(spark, base), store, min_movies, min_raters)
    return versions.read_table(spark, store, "ratings")

"""How ratings develop: a movie's standing when it was rated, surges, returning users, and the dashboard cube."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_to_local
from reelstats.operators.cleaning import SPAN_END, SPAN_START, usable_ratings
from reelstats.operators.running import running_totals
from reelstats.sources import tables

_MICROS = 1_000_000
_MOST_SECONDS = (1 << 63) // _MICROS - 1


def _in_span() -> Column:
    return (F.col("ts") >= SPAN_START) & (F.col("ts") < SPAN_END)


def rating_standing_when_given(spark: SparkSession, base: str) -> DataFrame:
    """Every usable rating with a time, and how its movie stood just before it was given.

    ``known_count`` and ``known_mean`` cover the movie's ratings that had
    arrived before the instant ``ts``; one that was given earlier but arrived at
    that instant or later was not known yet. ``known_mean`` is null where
    nothing was known.

    Each rating is put on its movie's time line twice, when it arrived and when
    it was given. One running total over that line answers all ratings, with no
    join of ratings to ratings.
    """
    rows = usable_ratings(tables.ratings(spark, base)).where(F.col("ts").isNotNull())
    given = F.greatest(F.lit(-_MOST_SECONDS), F.least(F.lit(_MOST_SECONDS), F.col("ts"))) * F.lit(_MICROS)
    nothing = F.lit(None)
    events = rows.select(
        "movie_id",
        F.inline(
            F.array(
                # At the same instant, what is given comes before what arrives.
                F.struct(
                    given.alias("at"),
                    F.lit(0).alias("arrived"),
                    F.lit(0.0).alias("arrived_rating"),
                    F.struct("user_id", "rating", "ts", "ingest_time").alias("row"),
                ),
                F.struct(
                    F.unix_micros("ingest_time").alias("at"),
                    F.lit(1).alias("arrived"),
                    F.col("rating").alias("arrived_rating"),
                    nothing.alias("row"),
                ),
            )
        ),
    )
    known = running_totals(
        events,
        "movie_id",
        [F.col("at"), F.col("arrived")],
        {"known_count": "arrived", "known_sum": "arrived_rating"},
    )
    return known.where(F.col("arrived") == 0).select(
        "row.user_id",
        "movie_id",
        "row.rating",
        "row.ts",
        "row.ingest_time",
        "known_count",
        F.when(F.col("known_count") > 0, F.col("known_sum") / F.col("known_count")).alias("known_mean"),
    )


def movie_rating_surges(spark: SparkSession, base: str, days: int = 28, min_raters: int = 5, factor: float = 3) -> DataFrame:
    """Distinct raters of every movie and UTC day, beside its total of the ``days`` calendar days before.

    ``surge`` marks days with at least ``min_raters`` raters and at least
    ``factor`` times the daily mean of those days; days without ratings count as
    0 in that mean. Counting users, not rows, keeps repeated rows and a single
    busy user from raising a flag. Ratings count whatever their value, but
    only those dated from 2000 to 2026.
    """
    rated = tables.ratings(spark, base).where(F.col("movie_id").isNotNull() & _in_span())
    day = F.expr("ts div 86400").cast("int")
    daily = rated.groupBy("movie_id", day.alias("number")).agg(F.count_distinct("user_id").alias("raters"))
    # A movie has at most one row for each day of the span here.
    before = Window.partitionBy("movie_id").orderBy("number").rangeBetween(-days, -1)
    level = daily.withColumn("previous_raters", F.coalesce(F.sum("raters").over(before), F.lit(0)))
    surge = (F.col("raters") >= min_raters) & (days * F.col("raters") >= factor * F.col("previous_raters"))
    return level.select("movie_id", F.date_from_unix_date("number").alias("day"), "raters", "previous_raters", surge.alias("surge"))


def user_retention_cohorts(spark: SparkSession, base: str) -> DataFrame:
    """For the users who first rated in each UTC month, how many rated again in every later month.

    Each cohort has a row for every month from its own (``months_later`` 0) to
    the last in which anyone rated, with 0 for months in which none of it did.
    Only ratings dated from 2000 to 2026 count, whatever their movie or value.
    """
    given = epoch_to_local("ts")
    month = F.year(given) * 12 + F.month(given) - 1
    # A user's months are as many as the span has, at most.
    users = tables.ratings(spark, base).where(_in_span()).groupBy("user_id").agg(F.collect_set(month).alias("months"))
    cohort = F.array_min("months")
    active = users.select(cohort.alias("cohort"), F.explode("months").alias("month")).groupBy("cohort", "month").agg(
        F.count(F.lit(1)).alias("active_users")
    )
    # From here on there is one row for each pair of months at most.
    last = F.max("month").over(Window.partitionBy())
    sizes = (
        active.withColumn("last", last)
        .where(F.col("cohort") == F.col("month"))
        .select("cohort", "last", F.col("active_users").alias("cohort_users"))
    )
    grid = sizes.select("cohort", "cohort_users", F.explode(F.sequence("cohort", "last")).alias("month"))
    found = F.coalesce("active_users", F.lit(0))
    return grid.join(active, ["cohort", "month"], "left").select(
        F.make_date(F.expr("cohort div 12").cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_later"),
        "cohort_users",
        found.alias("active_users"),
        (found / F.col("cohort_users")).alias("retention"),
    )


def movie_genre_names(movies: DataFrame) -> DataFrame:
    """``movie_id, names``: the distinct genre names in all catalog rows of each movie, exactly as written."""
    split = F.filter(F.split(F.coalesce("genres", F.lit("")), r"\|", -1), lambda name: name != "")
    return movies.groupBy("movie_id").agg(F.array_distinct(F.flatten(F.collect_set(split))).alias("names"))


def rating_cube(spark: SparkSession, base: str) -> DataFrame:
    """Ratings, their sum and distinct raters by genre, UTC year and month, with subtotals at every level.

    Null stands for all: the row of three nulls covers every usable rating of a
    catalog movie, also of movies without a genre. A rating counts under each
    genre of its movie. Raters are counted anew at each level, as a user who
    rates in two months is one rater of the year.

    Counts and sums come from one row per movie and month. Raters come from one
    row per user, genre and year that marks the months of all their ratings in
    the bits of a number, so no rating is sent once per level.
    """
    names = movie_genre_names(tables.movies(spark, base))
    given = epoch_to_local("ts")
    rated = (
        usable_ratings(tables.ratings(spark, base))
        .where(F.col("ts").isNotNull())
        .select("user_id", "movie_id", "rating", F.struct(F.year(given).alias("year"), F.month(given).alias("month")).alias("at"))
    )
    genre = F.explode(F.concat(F.array(F.lit(None).cast("string")), "names")).alias("genre")

    def levels(at: Column) -> Column:
        """The cells that a month adds to: itself, its year, its month of all years, and all."""
        none = F.lit(None).cast("int")
        cells = [(at["year"], at["month"]), (at["year"], none), (none, at["month"]), (none, none)]
        cells = F.array(*(F.struct(year.alias("year"), month.alias("month")) for year, month in cells))
        # A time outside the calendar has no year and counts in the last cell alone.
        return F.when(at["year"].isNotNull(), cells).otherwise(F.slice(cells, 4, 1))

    monthly = rated.groupBy("movie_id", "at").agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
    amounts = monthly.join(names, "movie_id").select(genre, "at", "rating_count", "rating_sum")
    amounts = amounts.select("genre", F.inline(levels(F.col("at"))), "rating_count", "rating_sum", F.lit(0).cast("long").alias("raters"))
    # A time outside the calendar marks no month.
    bit = F.coalesce(F.expr("shiftleft(1, at.month - 1)"), F.lit(0))
    seen = rated.select("user_id", "movie_id", F.col("at.year").alias("year"), bit.alias("months")).join(names, "movie_id")
    yearly = seen.select("user_id", genre, "year", "months").groupBy("user_id", "genre", "year").agg(F.bit_or("months").alias("months"))
    ever = yearly.groupBy("user_id", "genre").agg(F.bit_or("months").alias("months"))

    marked = F.col("months") != 0

    def count_raters(users: DataFrame, year: Column, every: Column) -> DataFrame:
        """The users of each genre and ``year`` in every month, and ``every`` for the year."""
        months = [(m, F.count_if(F.col("months").bitwiseAND(1 << m - 1) != 0)) for m in range(1, 13)]
        cells = [F.struct(F.lit(m).cast("int").alias("month"), n.alias("raters")) for m, n in [*months, (None, every)]]
        found = users.groupBy("genre", year.alias("year")).agg(F.array(*cells).alias("cells"))
        return found.select("genre", "year", F.inline("cells")).where("raters > 0")

    # No row of ``yearly`` is filtered out here, so that Spark computes it once for both.
    raters = count_raters(yearly, F.col("year"), F.count_if(marked)).unionByName(
        count_raters(ever, F.lit(None).cast("int"), F.count(F.lit(1)))
    )
    raters = raters.select("genre", "year", "month", F.lit(0).cast("long").alias("rating_count"), F.lit(0.0).alias("rating_sum"), "raters")
    return amounts.unionByName(raters).groupBy("genre", "year", "month").agg(
        *(F.sum(c).alias(c) for c in ("rating_count", "rating_sum", "raters"))
    )

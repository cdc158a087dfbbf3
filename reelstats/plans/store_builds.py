"""Stores built or changed in one commit: clean ratings and movies, running totals, erasures, whole deliveries.

Each job writes all its tables as one version (``sources.versions``), so that a
stop at any point leaves the version before it in force. The functions that
take ``(spark, base)`` run a job on the tables of a data folder, with a new
store in the shared checkpoint folder, and return what the store then holds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.functions.time import epoch_to_local
from reelstats.operators.cleaning import unusable_reason, usable_ratings
from reelstats.operators.ranking import with_positions
from reelstats.plans.store_maintenance import delivery_fingerprint
from reelstats.session import run_folder
from reelstats.sources import tables, versions
from reelstats.sources.parsing import parse_movie_lines, parse_timed_rating_lines
from reelstats.sources.stores import merge_catalog

_DELIVERIES = "delivery_id string, loaded_at timestamp"


# Clean ratings ------------------------------------------------------------------------


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest usable rating of each movie, with ``times_rated`` and its ``stored_rows``, copies included."""
    # Copies of a rating differ at most in when they arrived.
    distinct = ratings.where(unusable_reason().isNull()).groupBy("user_id", "movie_id", "rating", "ts").agg(
        F.min("ingest_time").alias("ingest_time"), F.count(F.lit(1)).alias("copies")
    )
    latest = distinct.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("ts", "ingest_time", "rating")).alias("latest"),
        F.count(F.lit(1)).alias("times_rated"),
        F.sum("copies").alias("stored_rows"),
    )
    return latest.select("user_id", "movie_id", "latest.rating", "latest.ts", "latest.ingest_time", "times_rated", "stored_rows")


def build_rating_store(ratings: DataFrame, store: str) -> int:
    """Build the clean store of ``ratings``; returns its version.

    Every row has one fate, counted in the table ``fates``: kept as the latest
    rating of its user and movie, a copy of another row, superseded by a later
    rating, or unusable. ``ratings`` holds the kept ones, ``quarantine`` the
    unusable rows with their reason. The job fails if the fates don't add up to
    all rows.
    """
    spark = ratings.sparkSession

    def fates(written: dict[str, DataFrame]) -> DataFrame:
        none = F.lit(0).cast("long")
        kept = written["ratings"].agg(
            F.count(F.lit(1)).alias("kept"),
            F.coalesce(F.sum(F.col("stored_rows") - F.col("times_rated")), none).alias("copied"),
            F.coalesce(F.sum(F.col("times_rated") - 1), none).alias("superseded"),
        )
        counts = kept.unpivot([], ["kept", "copied", "superseded"], "fate", "row_count")
        unusable = written["quarantine"].agg(F.lit("unusable").alias("fate"), F.count(F.lit(1)).alias("row_count"))
        return counts.unionByName(unusable)

    def check(written: dict[str, DataFrame]) -> None:
        counted, stored = written["fates"].agg(F.sum("row_count")).first()[0], ratings.count()
        if counted != stored:
            raise RuntimeError(f"{counted} rows have a fate, but {stored} rows are stored")

    quarantine = ratings.withColumn("reason", unusable_reason()).where(F.col("reason").isNotNull())
    return versions.commit_tables(spark, store, {"ratings": clean_ratings(ratings), "quarantine": quarantine, "fates": fates}, check)


def current_rating_store(spark: SparkSession, base: str) -> DataFrame:
    """Each user's latest usable rating of each movie, with how often the user rated it.

    Copies count once and take their earliest arrival, so a redelivery changes
    nothing. Of ratings given at the same time the one that arrived later
    counts, then the higher.
    """
    store = run_folder(spark, "clean-ratings")
    build_rating_store(tables.ratings(spark, base), store)
    return versions.read_table(spark, store, "ratings").drop("stored_rows")


# Totals kept up to date ------------------------------------------------------------------


def monthly_totals(ratings: DataFrame) -> DataFrame:
    """Number and sum of usable ratings per movie and UTC month (null for a time outside the calendar)."""
    given = epoch_to_local("ts")
    return (
        usable_ratings(ratings)
        .where(F.col("ts").isNotNull())
        .groupBy(F.col("movie_id").cast("bigint").alias("movie_id"), F.year(given).alias("year"), F.month(given).alias("month"))
        .agg(F.count(F.lit(1)).alias("rating_count"), F.sum("rating").alias("rating_sum"))
    )


def start_totals(ratings: DataFrame, store: str) -> int:
    """Begin a store of monthly totals with those of a whole rating log."""
    spark = ratings.sparkSession
    loaded = spark.createDataFrame([], _DELIVERIES)
    return versions.commit_tables(spark, store, {"totals": monthly_totals(ratings), "deliveries": loaded})


def _with_delivery(deliveries: DataFrame, delivery_id: str) -> DataFrame:
    now = _dt.datetime.now(_dt.timezone.utc)
    return deliveries.unionByName(deliveries.sparkSession.createDataFrame([(delivery_id, now)], _DELIVERIES))


def refresh_totals(spark: SparkSession, store: str, rating_lines: DataFrame, delivery_id: str | None = None) -> bool:
    """Add a text delivery to the stored totals, once; False if it was added before.

    Only the delivery and the totals are read, not the log. New totals, the
    record that the delivery is loaded and its malformed lines (``quarantine``)
    become one version: a stop before the end adds nothing, and a rerun after it
    finds the record. ``delivery_id`` defaults to a digest of the lines in any
    order.
    """
    delivery_id = delivery_id or delivery_fingerprint(rating_lines)
    deliveries = versions.read_table(spark, store, "deliveries")
    if not deliveries.where(F.col("delivery_id") == delivery_id).isEmpty():
        return False
    parsed = parse_timed_rating_lines(rating_lines)
    both = versions.read_table(spark, store, "totals").unionByName(monthly_totals(parsed.valid()))
    totals = both.groupBy("movie_id", "year", "month").agg(
        F.sum("rating_count").alias("rating_count"), F.sum("rating_sum").alias("rating_sum")
    )
    changed = {"totals": totals, "deliveries": _with_delivery(deliveries, delivery_id), "quarantine": parsed.malformed()}
    versions.commit_tables(spark, store, changed)
    return True


def rating_totals_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Monthly rating totals per movie, brought up to date from the rating delivery."""
    store = run_folder(spark, "rating-totals")
    start_totals(tables.ratings(spark, base), store)
    refresh_totals(spark, store, tables.rating_lines(spark, base))
    return versions.read_table(spark, store, "totals")


# Erasure ---------------------------------------------------------------------------------


def named_user(line: str) -> Column:
    """The user id that a rating line names, as text without leading zeros; empty if none.

    It is the first run of digits before the first ``::`` or comma, so
    malformed lines name their user too.
    """
    field = F.substring_index(F.substring_index(line, "::", 1), ",", 1)
    digits = F.regexp_extract(field, "(-?)0*([0-9]+)", 2)
    return F.when(digits == "0", digits).otherwise(F.concat(F.regexp_extract(field, "(-?)0*([0-9]+)", 1), digits))


def erase_users(ratings: DataFrame, rating_lines: DataFrame, user_ids: list[int], store: str) -> int:
    """Write both tables without the listed users as one new version of ``store``; returns its number.

    ``removed`` counts the rows left out by source and user. The written tables
    are searched once more, and the job fails, with neither table changed, if a
    listed user is still in them.
    """
    listed = [str(int(user)) for user in user_ids]
    in_ratings = F.coalesce(F.col("user_id").cast("string").isin(listed), F.lit(False))
    in_lines = F.coalesce(named_user("value").isin(listed), F.lit(False))
    removed = [
        df.where(gone).groupBy(F.lit(source).alias("source"), user.cast("bigint").alias("user_id")).agg(F.count(F.lit(1)).alias("row_count"))
        for df, gone, source, user in (
            (ratings, in_ratings, "ratings", F.col("user_id")),
            (rating_lines, in_lines, "rating_lines", named_user("value")),
        )
    ]

    def check(written: dict[str, DataFrame]) -> None:
        for name, gone in (("ratings", in_ratings), ("rating_lines", in_lines)):
            if not written[name].where(gone).isEmpty():
                raise RuntimeError(f"a listed user is still in {name}")

    kept = {"ratings": ratings.where(~in_ratings), "rating_lines": rating_lines.where(~in_lines)}
    return versions.commit_tables(ratings.sparkSession, store, kept | {"removed": removed[0].unionByName(removed[1])}, check)


def user_rating_erasure(spark: SparkSession, base: str, user_ids: tuple[int, ...] | int = (7,)) -> DataFrame:
    """All ratings and delivered rating lines that are left once the given users are erased from both."""
    store = run_folder(spark, "erasure")
    ids = [user_ids] if isinstance(user_ids, int) else list(user_ids)
    erase_users(tables.ratings(spark, base), tables.rating_lines(spark, base), ids, store)
    left = versions.read_table(spark, store, "ratings").withColumns({"source": F.lit("ratings"), "line": F.lit(None).cast("string")})
    lines = versions.read_table(spark, store, "rating_lines").select(F.lit("rating_lines").alias("source"), F.col("value").alias("line"))
    return left.unionByName(lines, allowMissingColumns=True).select(
        "source", "user_id", "movie_id", "rating", "ts", "ingest_time", "line"
    )


# Catalog ---------------------------------------------------------------------------------


def review_catalog_delivery(movies: DataFrame, delivered: DataFrame, ratings: DataFrame) -> DataFrame:
    """What merging ``delivered`` rows would change for each of their movies, and how many ratings that touches.

    Versions of a movie are its distinct pairs of title and genres, null equal
    to null. All three comparisons (pairs, titles, genres) are one aggregate
    over flags, so no movie's versions are gathered in one place.
    """
    new = delivered.select(F.col("movie_id").cast("bigint").alias("movie_id"), "title", "genres")
    stored = movies.select("movie_id", "title", "genres").join(new.select("movie_id"), "movie_id", "left_semi")
    flagged = stored.withColumns({"old": F.lit(1), "new": F.lit(0)}).unionByName(new.withColumns({"old": F.lit(0), "new": F.lit(1)}))
    nothing = F.lit(None).cast("string")
    kinds = [("versions", F.col("title"), F.col("genres")), ("titles", F.col("title"), nothing), ("genres", nothing, F.col("genres"))]
    parts = F.array(*(F.struct(F.lit(kind).alias("kind"), title.alias("title"), genres.alias("genres")) for kind, title, genres in kinds))
    found = (
        flagged.select("movie_id", "old", "new", F.inline(parts))
        .groupBy("movie_id", "kind", "title", "genres")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .groupBy("movie_id")
        .agg(
            F.sum(F.when(F.col("kind") == "versions", F.col("old"))).alias("stored_versions"),
            F.sum(F.when(F.col("kind") == "versions", F.col("new"))).alias("new_versions"),
            *(F.bool_or((F.col("kind") == kind) & (F.col("old") != F.col("new"))).alias(kind) for kind, _, _ in kinds),
        )
    )
    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    change = F.when(F.col("stored_versions") == 0, "new").when(F.col("versions"), "changed").otherwise("same")
    return found.join(counts, "movie_id", "left").select(
        "movie_id",
        change.alias("change"),
        "stored_versions",
        "new_versions",
        F.col("titles").alias("title_changed"),
        F.col("genres").alias("genres_changed"),
        F.coalesce("rating_count", F.lit(0)).alias("rating_count"),
    )


def catalog_delivery_review(spark: SparkSession, base: str) -> DataFrame:
    """What the catalog delivery would add or change, per delivered movie; the catalog stays as it is."""
    delivered = parse_movie_lines(tables.movie_lines(spark, base)).valid()
    return review_catalog_delivery(tables.movies(spark, base), delivered, tables.ratings(spark, base))


NO_GENRES = "(no genres listed)"


def build_clean_catalog(movies: DataFrame, store: str) -> int:
    """Build the clean catalog of ``movies``: one row per movie; returns its version.

    A movie's title is the first, by code point, of its trimmed titles. Genre
    names that differ only in case are one, in the spelling that most movies
    use. The stored rows of movies with several versions go to ``review``.
    """
    title = F.trim("title")
    about = movies.groupBy("movie_id").agg(
        F.min(F.when(title != "", title)).alias("title"), F.count_distinct(F.struct("title", "genres")).alias("versions")
    )
    name = F.explode(F.transform(F.split("genres", r"\|", -1), lambda x: F.trim(x))).alias("name")
    names = movies.select("movie_id", name).where(~F.col("name").isin("", NO_GENRES)).distinct().withColumn("folded", F.lower("name"))
    used = names.groupBy("folded", "name").agg(F.count(F.lit(1)).alias("movies"))
    spelling = used.groupBy("folded").agg(F.min(F.struct(-F.col("movies"), F.col("name")))["name"].alias("spelling"))
    genres = names.join(spelling, "folded").groupBy("movie_id").agg(F.array_sort(F.collect_set("spelling")).alias("genres"))
    year = F.regexp_extract("title", r"\(([0-9]{4})\)\z", 1)
    clean = about.join(genres, "movie_id", "left").select(
        "movie_id",
        "title",
        F.when(year != "", year).cast("int").alias("release_year"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        "versions",
    )

    def review(written: dict[str, DataFrame]) -> DataFrame:
        return movies.join(written["movies"].where("versions > 1").select("movie_id"), "movie_id", "left_semi")

    return versions.commit_tables(movies.sparkSession, store, {"movies": clean, "review": review})


def clean_catalog_store(spark: SparkSession, base: str) -> DataFrame:
    """One row per movie: title, release year, genre list, and the number of versions it had."""
    store = run_folder(spark, "clean-catalog")
    build_clean_catalog(tables.movies(spark, base), store)
    return versions.read_table(spark, store, "movies")


# Whole deliveries ------------------------------------------------------------------------


def load_delivery(movies: DataFrame, movie_lines: DataFrame, rating_lines: DataFrame, store: str) -> bool:
    """Load a catalog and a rating delivery in one commit, once; False if they were loaded before.

    The new version holds the merged catalog (``movies``), the delivered ratings
    (``ratings``, to be read over all versions), the record of the delivery and
    the malformed lines of both (``quarantine``). ``movies`` is the catalog to
    begin with; later deliveries change the one in the store.
    """
    spark = movies.sparkSession
    delivery_id = delivery_fingerprint(movie_lines) + delivery_fingerprint(rating_lines)
    loaded = spark.createDataFrame([], _DELIVERIES)
    if versions.latest_version(spark, store) is not None:
        loaded, movies = (versions.read_table(spark, store, name) for name in ("deliveries", "movies"))
    if not loaded.where(F.col("delivery_id") == delivery_id).isEmpty():
        return False
    catalog, rated = parse_movie_lines(movie_lines), parse_timed_rating_lines(rating_lines)
    added = rated.valid().select(
        F.col("user_id").cast("bigint"),
        F.col("movie_id").cast("bigint"),
        "rating",
        "ts",
        F.lit(_dt.datetime.now(_dt.timezone.utc)).cast("timestamp").alias("ingest_time"),
    )
    changed = {
        "movies": merge_catalog(movies, catalog.valid()),
        "ratings": added,
        "deliveries": _with_delivery(loaded, delivery_id),
        "quarantine": catalog.malformed().unionByName(rated.malformed()),
    }
    versions.commit_tables(spark, store, changed)
    return True


def most_rated_changes(old_movies: DataFrame, new_movies: DataFrame, ratings: DataFrame, added: DataFrame, k: int = 25) -> DataFrame:
    """Movies among the ``k`` most rated before or after ``added`` joined ``ratings``, with both ranks and counts.

    The log is counted once; the delivery's counts are added to it. A movie
    counts only while the catalog of that moment has it. Ranks go by count, ties
    to the lower id.
    """
    counts = [usable_ratings(df).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n")) for df in (ratings, added)]
    after = counts[0].unionByName(counts[1]).groupBy("movie_id").agg(F.sum("n").alias("new_count"))
    before = counts[0].withColumnRenamed("n", "old_count")
    titles = new_movies.groupBy("movie_id").agg(F.min("title").alias("title"))
    ranked = [
        with_positions(df.join(movies, "movie_id", "left_semi"), [F.col(f"{when}_count").desc(), F.col("movie_id")], f"{when}_rank")
        for df, movies, when in ((before, old_movies, "old"), (after, new_movies, "new"))
    ]
    both = ranked[0].join(ranked[1], "movie_id", "full").where((F.col("old_rank") <= k) | (F.col("new_rank") <= k))
    return both.join(titles, "movie_id", "left").select(
        "movie_id", "title", "old_rank", "new_rank", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("old_count", "new_count"))
    )


def delivery_load_and_report(spark: SparkSession, base: str, k: int = 25) -> DataFrame:
    """Load both deliveries in one run and show how they change the list of the ``k`` most rated movies."""
    store = run_folder(spark, "delivery")
    movies = tables.movies(spark, base)
    load_delivery(movies, tables.movie_lines(spark, base), tables.rating_lines(spark, base), store)
    merged, added = (versions.read_table(spark, store, name) for name in ("movies", "ratings"))
    return most_rated_changes(movies, merged, tables.ratings(spark, base), added, k)

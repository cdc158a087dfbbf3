"""Streaming jobs over the rating log and the deliveries.

Each ``start_*`` function takes a streaming DataFrame and output folders
and returns a started ``StreamingQuery``; progress lives in the query's
checkpoint folder, so stopping and starting again with the same folders
continues where the last committed micro-batch ended. Each ``*_result``
function reads the job's output as a table.

Files of a landing folder are taken oldest first, as many per micro-batch as
fit ``bytes_per_trigger`` (always at least one). The result tables do not
depend on that order, so files that were written out of step with the
``ingest_time`` of their rows do no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstats import schema
from reelstats.functions.time import in_calendar, local_month
from reelstats.operators.cleaning import usable_ratings
from reelstats.operators.selection import filter_genre
from reelstats.operators.sessions import sessionize
from reelstats.session import StagedTables
from reelstats.sources import stores
from reelstats.sources.parsing import parse_movie_lines, parse_timed_rating_lines
from reelstats.streaming.sinks import BatchFolders

HOUR = 3600
SESSION_GAP = 1800
BATCH_BYTES = 64 << 30


def read_rating_stream(spark: SparkSession, folder: str, glob: str | None = None, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Rating rows landing as Parquet files in ``folder``, oldest file first."""
    reader = spark.readStream.schema(schema.RATINGS).option("maxBytesPerTrigger", bytes_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def read_line_stream(spark: SparkSession, folder: str, fmt: str = "text", glob: str | None = None, bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Delivered lines (``value``) landing in ``folder`` as text or Parquet files."""
    reader = spark.readStream.option("maxBytesPerTrigger", bytes_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if fmt == "text":
        return reader.text(folder)
    return reader.schema(schema.LINES).parquet(folder)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


# Ingest of rating lines ---------------------------------------------------------------

TIMED_RATINGS = schema.PARSED_TIMED_RATINGS
QUARANTINE_ROWS = T.StructType([T.StructField("source", T.StringType()), T.StructField("value", T.StringType()), T.StructField("reason", T.StringType())])


def start_rating_ingest(lines: DataFrame, out: str, checkpoint: str, tz: str = "UTC", available_now: bool = True) -> StreamingQuery:
    """Parse arriving rating lines; valid rows to ``out/valid``, malformed
    lines with their reason to ``out/quarantine``, once per micro-batch."""
    valid, quarantine = BatchFolders(f"{out}/valid"), BatchFolders(f"{out}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_timed_rating_lines(batch, tz)
        checked = parsed.checked.persist()
        try:
            p = parsed.with_checked(checked)
            valid.write(p.valid(), batch_id)
            quarantine.write(p.malformed(), batch_id)
        finally:
            checked.unpersist()

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)


def rating_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchFolders(f"{out}/valid").all_rows(spark, TIMED_RATINGS)


# Running counts per movie -----------------------------------------------------------

MOVIE_COUNTS = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("rating_count", T.LongType())])


def start_most_rated(ratings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Running rating count per movie id; the counts table is rewritten after
    every micro-batch (state: one counter per movie id)."""
    counts = ratings.where(F.col("movie_id").isNotNull()).groupBy("movie_id").agg(F.count(F.lit(1)).alias("rating_count"))
    sink = BatchFolders(out)
    return _start(counts.writeStream.outputMode("complete").foreachBatch(sink.write_snapshot), checkpoint, available_now)


def most_rated_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchFolders(out).latest_snapshot(spark, MOVIE_COUNTS)


# Hourly counts with a one-day allowance for late rows -------------------------------

HOURLY_TABLE = T.StructType(
    [
        T.StructField("hour", T.LongType()),
        T.StructField("rating_count", T.LongType()),
        T.StructField("final", T.BooleanType()),
    ]
)
HOURLY_FINAL = T.StructType([T.StructField(name, T.LongType()) for name in ("hour", "rating_count", "batch")])


def _emitted_hours(finals: DataFrame) -> DataFrame:
    """The count last emitted for every closed hour."""
    return finals.groupBy("hour").agg(F.max_by("rating_count", "batch").alias("rating_count"))


def start_hourly_counts(
    ratings: DataFrame, out: str, checkpoint: str, allowance: int = 86_400, available_now: bool = True
) -> StreamingQuery:
    """Ratings per event-time hour [h, h+1h); a row counts only if it arrives
    at most ``allowance`` seconds after its hour ends.

    The acceptance rule is a per-row predicate on ``ts`` and
    ``ingest_time``, so counts never depend on how rows are cut into
    micro-batches. The streaming state is one counter per hour - a domain
    bounded by the time span, not by the data volume - plus the latest
    arrival per hour, which gives the arrival clock. Once the clock passes
    an hour's end plus the allowance, the hour is closed: it is marked
    ``final`` in the hour table, which every micro-batch rewrites, and
    appended to the final-hours table unless that has it already. Files read
    out of arrival order can still change a closed hour; its new count is
    then appended too and replaces the earlier one for readers.
    """
    # Instants without a calendar date (outside years 1-9999) have no hour window.
    hour = F.when(in_calendar("ts"), F.floor(F.col("ts") / HOUR).cast("bigint") * HOUR)
    accepted = F.col("ingest_time") <= F.timestamp_seconds(hour + HOUR + allowance)
    per_hour = ratings.groupBy(hour.alias("hour")).agg(
        F.count(F.when(accepted, F.lit(1))).alias("rating_count"),
        F.max("ingest_time").alias("last_arrival"),
    )
    table, finals = BatchFolders(f"{out}/hours"), BatchFolders(f"{out}/final")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            clock = batch.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
            deadline = F.unix_micros(F.timestamp_seconds(F.col("hour") + HOUR + allowance))
            closed = F.coalesce(F.lit(clock).cast("bigint") > deadline, F.lit(False))
            hours = batch.where(F.col("hour").isNotNull() & (F.col("rating_count") > 0)).select(
                "hour", "rating_count", closed.alias("final")
            )
            table.write_snapshot(hours, batch_id)
            emitted = _emitted_hours(finals.all_rows(spark, HOURLY_FINAL, before=batch_id))
            fresh = hours.where("final").select("hour", "rating_count").join(emitted, ["hour", "rating_count"], "left_anti")
            finals.write(fresh.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id)
        finally:
            batch.unpersist()

    return _start(per_hour.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def hourly_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Every hour with a counted row, from the latest hour table (final or not)."""
    rows = BatchFolders(f"{out}/hours").latest_snapshot(spark, HOURLY_TABLE)
    return rows.select(F.timestamp_seconds("hour").alias("window_start"), "rating_count")


def hourly_final_windows(spark: SparkSession, out: str) -> DataFrame:
    """Closed hours, each once with the count last emitted for it."""
    rows = _emitted_hours(BatchFolders(f"{out}/final").all_rows(spark, HOURLY_FINAL))
    return rows.select(F.timestamp_seconds("hour").alias("window_start"), "rating_count")


# Deduplication ------------------------------------------------------------------------

RATING_KEY = ["user_id", "movie_id", "rating", "ts"]


def start_rating_dedup(ratings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each distinct rating (equal user, movie, rating and ts, null
    equal to null and NaN to NaN) once, with its earliest arrival time.

    Each micro-batch is reduced to its distinct ratings, and those that
    earlier micro-batches appended are left out. The appended table is the
    only memory of what was seen, so no task holds a share of all keys; a
    micro-batch reads it once. A copy that arrived earlier but is read later
    is appended as well, and readers see the earliest.
    """
    sink = BatchFolders(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        distinct = batch.groupBy(*RATING_KEY).agg(F.min("ingest_time").alias("ingest_time"))
        if not any(b < batch_id for b in sink.committed(batch.sparkSession)):
            sink.write(distinct, batch_id)
            return
        staged = StagedTables("distinct-ratings")
        arrived = staged.write(distinct)
        appended = sink.all_rows(batch.sparkSession, schema.RATINGS, before=batch_id)
        same = [arrived[c].eqNullSafe(appended[c]) for c in RATING_KEY]
        no_earlier = arrived["ingest_time"].isNull() | (appended["ingest_time"] <= arrived["ingest_time"])
        # An inner join, as it can send a small micro-batch to the appended rows.
        known = appended.join(arrived, [*same, no_earlier]).select(*(arrived[c].alias(f"known_{c}") for c in RATING_KEY))
        fresh = arrived.join(known, [arrived[c].eqNullSafe(F.col(f"known_{c}")) for c in RATING_KEY], "left_anti")
        sink.write(fresh, batch_id)
        staged.drop_all()

    return _start(ratings.writeStream.foreachBatch(write), checkpoint, available_now)


def rating_dedup_result(spark: SparkSession, out: str) -> DataFrame:
    """Each distinct rating once, with its earliest arrival."""
    rows = BatchFolders(out).all_rows(spark, schema.RATINGS)
    return rows.groupBy(*RATING_KEY).agg(F.min("ingest_time").alias("ingest_time"))


# December totals of a genre ---------------------------------------------------------

GENRE_SUMS = T.StructType(
    [T.StructField("movie_id", T.LongType()), T.StructField("title", T.StringType()), T.StructField("rating_sum", T.DoubleType())]
)


def start_genre_month_sums(
    ratings: DataFrame, movies: DataFrame, out: str, checkpoint: str,
    genre: str = "Romance", month: int = 12, tz: str = "UTC", available_now: bool = True,
) -> StreamingQuery:
    """Running month totals of the genre's (movie_id, title) groups.

    The stream keeps one running sum per movie id; after every micro-batch
    the per-id sums are joined with the static catalog's genre rows (repeated
    catalog rows multiply) and the totals table is rewritten.
    """
    sums = (
        usable_ratings(ratings)
        .where(local_month("ts", tz) == month)
        .groupBy("movie_id")
        .agg(F.sum("rating").alias("s"))
    )
    catalog = filter_genre(movies, genre).select("movie_id", "title")
    sink = BatchFolders(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        totals = (
            catalog.join(batch, "movie_id")
            .groupBy("movie_id", "title")
            .agg(F.sum("s").alias("rating_sum"))
        )
        sink.write_snapshot(totals, batch_id)

    return _start(sums.writeStream.outputMode("complete").foreachBatch(write), checkpoint, available_now)


def genre_month_sums_result(spark: SparkSession, out: str) -> DataFrame:
    return BatchFolders(out).latest_snapshot(spark, GENRE_SUMS)


# Enrichment ---------------------------------------------------------------------------

ENRICHED = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("genres", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("ts", T.LongType()),
        T.StructField("ingest_time", T.TimestampType()),
    ]
)


def start_enriched_ratings(ratings: DataFrame, movies: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append every arriving rating joined with each catalog row of its movie
    (a stream-static inner join) to a Parquet table; Spark's file sink log
    makes the append exactly-once."""
    enriched = ratings.join(movies.select("movie_id", "title", "genres"), "movie_id").select(*ENRICHED.fieldNames())
    writer = enriched.writeStream.format("parquet").option("path", out).outputMode("append")
    return _start(writer, checkpoint, available_now)


def enriched_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ENRICHED).parquet(out)


# Sessions per user --------------------------------------------------------------------

USER_EVENTS = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("ts", T.LongType()), T.StructField("n", T.LongType())]
)


def start_user_sessions(ratings: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the per-user event log that sessions are cut from.

    Each micro-batch appends its ratings as ``user_id, ts, n`` rows (equal
    timestamps of a user folded together), exactly once. Sessions - runs of
    a user's ratings less than 30 minutes apart - are cut from the whole log
    by ``user_sessions_result``, so late rows extend or join sessions
    whenever they arrive, and no task ever holds one user's full history.
    """
    sink = BatchFolders(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Sessions are reported as timestamps, so instants need a calendar date.
        events = batch.where(in_calendar("ts")).groupBy("user_id", "ts").agg(F.count(F.lit(1)).alias("n"))
        sink.write(events, batch_id)

    return _start(ratings.select("user_id", "ts").writeStream.foreachBatch(write), checkpoint, available_now)


def user_sessions_result(spark: SparkSession, out: str, gap: int = SESSION_GAP) -> DataFrame:
    events = BatchFolders(out).all_rows(spark, USER_EVENTS)
    sessions = sessionize(events, gap, weight="n")
    return sessions.select(
        "user_id",
        F.timestamp_seconds("session_start").alias("session_start"),
        F.timestamp_seconds(F.col("session_last") + gap).alias("session_end"),
        "rating_count",
    )


# Catalog upserts ----------------------------------------------------------------------


def start_catalog_upsert(lines: DataFrame, store: str, quarantine: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Apply each micro-batch of catalog lines to a versioned catalog store.

    Delivered ids replace their stored rows and a new version is committed.
    An id that several micro-batches deliver keeps all rows delivered for
    it, as if they had come at once; ``<checkpoint>/delivered`` holds them.
    Applying a replayed batch again gives the same catalog.
    """
    q, delivered = BatchFolders(quarantine), BatchFolders(f"{checkpoint}/delivered")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_movie_lines(batch)
        q.write(parsed.malformed(), batch_id)
        rows = parsed.valid()
        delivered.write(rows, batch_id)
        now = delivered.all_rows(spark, rows.schema)
        touched = spark.read.schema(rows.schema).parquet(delivered.folder(batch_id)).select("movie_id")
        merged = stores.merge_catalog(stores.read_catalog(spark, store), now.join(touched, "movie_id", "left_semi"))
        stores.write_catalog_version(merged, store)

    return _start(lines.writeStream.foreachBatch(write), checkpoint, available_now)

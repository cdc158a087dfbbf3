"""Streaming jobs: stop after some arrivals, restart, and compare the final
tables with the batch answers."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from compare import duckdb_connection, duckdb_rows, normalized_rows, spark_rows
from reelstats.plans.reference_sql import reference_sql
from reelstats.streaming import jobs
from reelstats.streaming.sinks import BatchFolders

SQL = reference_sql()


@pytest.fixture(scope="module")
def landing(tmp_path_factory, data_root):
    """The sf0.01 rating log cut into three arrival-ordered files."""
    folder = tmp_path_factory.mktemp("landing")
    table = pq.read_table(f"{data_root}/sf0.01/ratings.parquet")
    n = table.num_rows
    cuts = [0, n // 3, 2 * n // 3, n]
    paths = []
    for i in range(3):
        path = folder / f"part-{i}.parquet"
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return str(folder), paths


def run_in_two_steps(spark, landing, tmp, start):
    """Run the job on the first two files, stop, then finish with the third."""
    folder, paths = landing
    staged = os.path.join(tmp, "in")
    os.makedirs(staged)
    for p in paths[:2]:
        os.link(p, os.path.join(staged, os.path.basename(p)))
    out, ckpt = os.path.join(tmp, "out"), os.path.join(tmp, "ckpt")
    q = start(jobs.read_rating_stream(spark, staged, bytes_per_trigger=1), out, ckpt)
    q.awaitTermination()
    os.link(paths[2], os.path.join(staged, os.path.basename(paths[2])))
    q = start(jobs.read_rating_stream(spark, staged, bytes_per_trigger=1), out, ckpt)
    q.awaitTermination()
    assert q.exception() is None
    return out


def expected(data_root, name):
    return duckdb_rows(duckdb_connection(f"{data_root}/sf0.01"), SQL[name])


def test_most_rated_restart(spark, landing, scratch, data_root):
    out = run_in_two_steps(spark, landing, scratch, jobs.start_most_rated)
    assert spark_rows(jobs.most_rated_result(spark, out)) == expected(data_root, "stream_most_rated")


def test_hourly_counts_restart(spark, landing, scratch, data_root):
    out = run_in_two_steps(spark, landing, scratch, jobs.start_hourly_counts)
    assert spark_rows(jobs.hourly_counts_result(spark, out)) == expected(data_root, "stream_hourly_rating_counts")
    finals = spark_rows(jobs.hourly_final_windows(spark, out))
    assert len(finals) == len(set(finals)) > 0  # each closed hour emitted once
    assert set(finals) <= set(spark_rows(jobs.hourly_counts_result(spark, out)))


def test_dedup_restart(spark, landing, scratch, data_root):
    out = run_in_two_steps(spark, landing, scratch, jobs.start_rating_dedup)
    assert spark_rows(jobs.rating_dedup_result(spark, out)) == expected(data_root, "stream_rating_dedup")


@pytest.fixture()
def latest_first(landing, scratch):
    """The same files with their times reversed, so the latest arrivals are read first."""
    folder = os.path.join(scratch, "latest-first")
    os.makedirs(folder)
    for i, path in enumerate(reversed(landing[1])):
        copy = shutil.copy(path, folder)
        os.utime(copy, (1_000_000 + i, 1_000_000 + i))
    return folder


def test_hourly_counts_in_any_file_order(spark, latest_first, scratch, data_root):
    out = os.path.join(scratch, "out")
    jobs.start_hourly_counts(jobs.read_rating_stream(spark, latest_first, bytes_per_trigger=1), out, os.path.join(scratch, "ckpt")).awaitTermination()
    hours = jobs.hourly_counts_result(spark, out)
    assert spark_rows(hours) == expected(data_root, "stream_hourly_rating_counts")
    clock = spark.read.parquet(latest_first).agg(F.max("ingest_time")).first()[0]
    closed = hours.where(F.col("window_start") + F.expr("interval 25 hours") < F.lit(clock))
    assert spark_rows(jobs.hourly_final_windows(spark, out)) == spark_rows(closed)
    assert len([name for name in os.listdir(f"{out}/hours") if name.startswith("batch=")]) == 2  # of three snapshots


def test_dedup_in_any_file_order(spark, latest_first, scratch, data_root):
    out = os.path.join(scratch, "out")
    jobs.start_rating_dedup(jobs.read_rating_stream(spark, latest_first, bytes_per_trigger=1), out, os.path.join(scratch, "ckpt")).awaitTermination()
    assert spark_rows(jobs.rating_dedup_result(spark, out)) == expected(data_root, "stream_rating_dedup")


def test_small_files_share_a_batch(spark, data_root, scratch):
    landed, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    spark.read.parquet(f"{data_root}/sf0.001/ratings.parquet").repartition(40).write.parquet(landed)
    jobs.start_most_rated(jobs.read_rating_stream(spark, landed), out, os.path.join(scratch, "ckpt")).awaitTermination()
    assert BatchFolders(out).committed(spark) == [0]


def test_sessions_restart(spark, landing, scratch, data_root):
    out = run_in_two_steps(spark, landing, scratch, jobs.start_user_sessions)
    assert spark_rows(jobs.user_sessions_result(spark, out)) == expected(data_root, "stream_user_rating_sessions")


def test_enriched_and_genre_sums_restart(spark, landing, scratch, data_root):
    movies = spark.read.parquet(f"{data_root}/sf0.01/movies.parquet")
    out = run_in_two_steps(spark, landing, os.path.join(scratch, "e"), lambda s, o, c: jobs.start_enriched_ratings(s, movies, o, c))
    assert spark_rows(jobs.enriched_result(spark, out)) == expected(data_root, "stream_enriched_ratings")
    out = run_in_two_steps(spark, landing, os.path.join(scratch, "g"), lambda s, o, c: jobs.start_genre_month_sums(s, movies, o, c))
    assert spark_rows(jobs.genre_month_sums_result(spark, out)) == expected(data_root, "stream_december_genre_sum")


def test_dedup_keeps_earliest_copy_across_batches(spark, scratch):
    import datetime as dt

    import pyarrow as pa

    # Made-up arrivals: key A twice in the first file (later copy first), a
    # NaN-rated key B, and a redelivery of A in the second file.
    def file(i, rows):
        t = pa.table(
            {
                "user_id": pa.array([r[0] for r in rows], pa.int64()),
                "movie_id": pa.array([r[1] for r in rows], pa.int64()),
                "rating": pa.array([r[2] for r in rows], pa.float64()),
                "ts": pa.array([r[3] for r in rows], pa.int64()),
                "ingest_time": pa.array([dt.datetime(2020, 1, 1, 0, 0, r[4]) for r in rows], pa.timestamp("us", tz="UTC")),
            }
        )
        path = os.path.join(scratch, "in", f"f{i}.parquet")
        pq.write_table(t, path)
        os.utime(path, (2_000_000 + i, 2_000_000 + i))

    os.makedirs(os.path.join(scratch, "in"))
    file(0, [(1, 2, 4.0, 100, 5), (1, 2, 4.0, 100, 3), (3, None, float("nan"), None, 4)])
    file(1, [(1, 2, 4.0, 100, 9), (3, None, float("nan"), None, 10)])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    jobs.start_rating_dedup(jobs.read_rating_stream(spark, os.path.join(scratch, "in"), bytes_per_trigger=1), out, ckpt).awaitTermination()
    rows = sorted((r.user_id, r.ingest_time.second) for r in jobs.rating_dedup_result(spark, out).collect())
    assert rows == [(1, 3), (3, 4)]
    assert not os.path.exists(os.path.join(ckpt, "state"))  # what was seen isn't held in memory

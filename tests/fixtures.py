"""Small hand-made deliveries and stores.

All rows are invented for the tests. ``EDGE_MOVIES`` / ``EDGE_RATINGS`` cover
December boundaries, text-ordered counts, shared titles, case-sensitive
genre matching, orphan ratings and a leading quote in a title.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_MOVIES = [
    "1::Alpha (1995)::Comedy|Romance",
    "2::Beta, The (1996)::Comedy",
    "3::Gamma: Part II (1997)::Drama|Romance",
    "4::Twin (2000)::Comedy",
    "5::Twin (2000)::Comedy",
    "6::Flop (2001)::Comedy",
    "7::Unrated (2002)::Comedy|Romance",
    '8::"Été" Comedy (2003)::Drama',
    "9::Lower (2004)::comedy",
    "10::Dark (2005)::BlackComedy",
]

EDGE_RATINGS = (
    [
        "1::1::1::1007164799",
        "2::1::2::1007164800",
        "3::1::2.5::1009843199",
        "4::1::4::1009843200",
        "5::1::1.5::1039953600",
    ]
    + [f"{u}::2::3::1024142400" for u in range(1, 11)]
    + [
        "1::3::5::1039953600",
        "1::4::4::1024142400",
        "1::5::3.5::1024142400",
        "1::6::2.5::1039953600",
        "1::6::0.5::1039953600",
        "1::8::5::1024142400",
        "1::9::5::1024142400",
        "1::10::5::1024142400",
        "1::99::5::1039953600",
        "2::99::5::1039953600",
        "3::99::5::1039953600",
    ]
)

DUPLICATE_IDS = ["1::Alpha (1995)::Comedy|Romance", "3::Gamma Redux (1998)::Romance"]


def write_lines(folder: str, name: str, lines: list[str]) -> None:
    pq.write_table(pa.table({"value": pa.array(lines, pa.string())}), f"{folder}/{name}.parquet")


def write_delivery(folder: str, movies: list[str], ratings: list[str]) -> str:
    write_lines(folder, "movie_lines", movies)
    write_lines(folder, "rating_lines", ratings)
    return folder


def write_text(path: str, lines: list[str]) -> str:
    with open(path, "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    return path


def write_ratings(folder: str, rows: list[tuple]) -> str:
    """Write ``(user_id, movie_id, rating, ts, ingest_second)`` rows as ``ratings``."""
    import datetime as dt

    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    table = pa.table(
        {
            "user_id": pa.array([r[0] for r in rows], pa.int64()),
            "movie_id": pa.array([r[1] for r in rows], pa.int64()),
            "rating": pa.array([r[2] for r in rows], pa.float64()),
            "ts": pa.array([r[3] for r in rows], pa.int64()),
            "ingest_time": pa.array([base + dt.timedelta(seconds=r[4]) for r in rows], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, f"{folder}/ratings.parquet")
    return folder


def write_movies(folder: str, rows: list[tuple]) -> str:
    table = pa.table(
        {
            "movie_id": pa.array([r[0] for r in rows], pa.int64()),
            "title": pa.array([r[1] for r in rows], pa.string()),
            "genres": pa.array([r[2] for r in rows], pa.string()),
        }
    )
    pq.write_table(table, f"{folder}/movies.parquet")
    return folder

"""Report writers: JSON Lines and unescaped tuple text.

Both refuse an output folder that already exists (Spark's default
``errorifexists`` save mode), like the batch jobs they serve. Rows are
written in the DataFrame's order: a sorted DataFrame produces part files
whose concatenation is in sort order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from reelstats.functions.text import tuple_line


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write one JSON object per row; null fields are left out of the object."""
    df.write.mode("errorifexists").json(path)


def write_tuple_text(df: DataFrame, first: str | Column, second: str | Column, path: str) -> None:
    """Write ``(a,b)`` lines of two columns, unescaped; a null side reads ``null``."""
    df.select(tuple_line(first, second).alias("value")).write.mode("errorifexists").text(path)

"""Text renderings used by the report writers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def prefix_label(prefix: str, value: Column | str) -> Column:
    """``prefix`` followed by the value as text, e.g. ``'Rating count: 5'``."""
    return F.concat(F.lit(prefix), _col(value).cast("string"))


def double_text(value: Column | str) -> Column:
    """A double as the shortest text that reads back to it, always with a
    fraction (``6.0``) and in exponent form from 10^7 up (``3.6E7``)."""
    return _col(value).cast("string")


def tuple_line(first: Column | str, second: Column | str) -> Column:
    """``(a,b)`` text with no quoting or escaping; a null side reads ``null``."""
    return F.concat(
        F.lit("("),
        F.coalesce(_col(first).cast("string"), F.lit("null")),
        F.lit(","),
        F.coalesce(_col(second).cast("string"), F.lit("null")),
        F.lit(")"),
    )

"""Parsing of ``::``-separated catalog and rating deliveries.

Every line is checked once and gets either typed fields or the reason it
is malformed. The check is a plain projection over the lines, so it runs in
the scan's stage with no shuffle, and a bad line never fails a task unless
strict mode asks for it.

Rules (fields are zero-based after splitting on ``::`` and dropping empty
fields at the end):

* catalog line ``movie_id::title::genres``: at least three fields and an
  integer id (optional spaces and sign, leading zeros allowed, 32-bit).
  Title and genres are kept exactly as written; later fields are ignored.
* rating line ``user_id::movie_id::rating[::ts]``: at least three fields,
  32-bit integer ids and a finite decimal rating; later fields are ignored.
* timed rating line: as a rating line, plus a 64-bit integer ``ts`` in
  epoch seconds, from which the calendar month in a given zone is derived.

Reasons are checked in that order: ``too_few_fields``, ``bad_user_id``,
``bad_movie_id``, ``bad_rating``, ``bad_ts``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstats.functions.fields import (
    field_at,
    has_fields,
    parse_finite_double,
    parse_int32,
    parse_int64,
    split_fields,
)
from reelstats.functions.time import local_month

REASON = "reason"


@dataclass(frozen=True)
class ParsedLines:
    """Lines with their typed fields and a ``reason`` (null for valid lines).

    ``checked`` keeps every input line; ``valid()`` and ``malformed()`` are
    two lazy views of it, so a caller that persists or stages ``checked``
    parses the delivery once and derives both outputs from it.
    """

    checked: DataFrame
    columns: tuple[str, ...]
    source: str
    reason_col: str = REASON

    def valid(self, strict: bool = False) -> DataFrame:
        """Typed rows of the valid lines; with ``strict`` a malformed line
        fails the job with an error naming the line and its reason."""
        df = self.strict_checked() if strict else self.checked
        return df.where(F.col(self.reason_col).isNull()).select(*self.columns)

    def strict_checked(self) -> DataFrame:
        """``checked`` with a guard that fails the job at the first malformed
        line, naming the line and its reason."""
        reason = F.col(self.reason_col)
        return self.checked.where(
            F.when(reason.isNull(), F.lit(True)).otherwise(
                F.raise_error(
                    F.concat(
                        F.lit(f"malformed {self.source} line ("),
                        reason,
                        F.lit("): '"),
                        F.col("value"),
                        F.lit("'"),
                    )
                )
            )
        )

    def malformed(self) -> DataFrame:
        """``source, value, reason`` of every malformed line, repeats kept."""
        return self.checked.where(F.col(self.reason_col).isNotNull()).select(
            F.lit(self.source).alias("source"), "value", F.col(self.reason_col).alias(REASON)
        )

    def with_checked(self, checked: DataFrame) -> "ParsedLines":
        return ParsedLines(checked, self.columns, self.source, self.reason_col)


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


def _parse_once(lines: DataFrame, fields, reasons=lambda f: []) -> DataFrame:
    """Split every line once, then derive typed fields and reasons.

    ``fields(f)`` gives the typed columns from the split pieces ``f``;
    ``reasons(f)`` gives columns that refer to those typed columns by name.
    Both are ordinary projections, where Spark evaluates a shared
    sub-expression once per row and the expression trees stay small. A
    one-row ``inline`` over the finished columns then acts as a boundary:
    filters on them (valid / malformed) stay above it, so the optimizer
    cannot inline the parsing into the filter and evaluate it again for
    every reference.
    """
    pieces = lines.select("value", split_fields("value").alias("_f"))
    typed = pieces.select("value", "_f", *fields(F.col("_f")))
    done = typed.select(*[c for c in typed.columns if c != "_f"], *reasons(F.col("_f")))
    return done.select(F.inline(F.array(F.struct(*[F.col(c) for c in done.columns]))))


def parse_movie_lines(lines: DataFrame, source: str = "movie_lines") -> ParsedLines:
    """Check catalog lines and type them as ``movie_id INT, title, genres``."""

    def fields(f: Column) -> list[Column]:
        return [parse_int32(F.get(f, 0)).alias("movie_id"), F.get(f, 1).alias("title"), F.get(f, 2).alias("genres")]

    def reasons(f: Column) -> list[Column]:
        return [
            _first_reason(
                (~has_fields(f, 3), "too_few_fields"), (F.col("movie_id").isNull(), "bad_movie_id")
            ).alias(REASON)
        ]

    return ParsedLines(_parse_once(lines, fields, reasons), ("movie_id", "title", "genres"), source)


def _rating_fields(timed: bool):
    def fields(f: Column) -> list[Column]:
        out = [
            parse_int32(F.get(f, 0)).alias("user_id"),
            parse_int32(F.get(f, 1)).alias("movie_id"),
            parse_finite_double(F.get(f, 2)).alias("rating"),
        ]
        if timed:
            out.append(parse_int64(F.get(f, 3)).alias("ts"))
        return out

    return fields


def _rating_reason(f: Column, timed: bool) -> Column:
    # A valid rating (or ts) is non-empty text, so a line whose needed fields
    # all parse has enough fields; the field count is only examined to name
    # the reason of an invalid line.
    user_id, movie_id, rating = F.col("user_id"), F.col("movie_id"), F.col("rating")
    ok = user_id.isNotNull() & movie_id.isNotNull() & rating.isNotNull()
    checks = [
        (~has_fields(f, 4 if timed else 3), "too_few_fields"),
        (user_id.isNull(), "bad_user_id"),
        (movie_id.isNull(), "bad_movie_id"),
        (rating.isNull(), "bad_rating"),
    ]
    if timed:
        ok = ok & F.col("ts").isNotNull()
        checks.append((F.col("ts").isNull(), "bad_ts"))
    return F.when(~ok, _first_reason(*checks))


def parse_rating_lines(lines: DataFrame, source: str = "rating_lines") -> ParsedLines:
    """Check rating lines and type them as ``user_id INT, movie_id INT, rating``.

    Fields after the rating are ignored, so a missing or bad ``ts`` does not
    make the line malformed here.
    """
    checked = _parse_once(lines, _rating_fields(False), lambda f: [_rating_reason(f, False).alias(REASON)])
    return ParsedLines(checked, ("user_id", "movie_id", "rating"), source)


def parse_timed_rating_lines(
    lines: DataFrame, tz: str = "UTC", source: str = "rating_lines"
) -> ParsedLines:
    """Check rating lines that must carry ``ts`` and add its month in ``tz``.

    Output columns: ``user_id INT, movie_id INT, rating DOUBLE, ts BIGINT,
    month INT``. The month never depends on the session time zone.
    """
    checked = _parse_once(lines, _rating_fields(True), lambda f: [_rating_reason(f, True).alias(REASON)])
    checked = checked.withColumn("month", local_month("ts", tz))
    return ParsedLines(checked, ("user_id", "movie_id", "rating", "ts", "month"), source)


def line_field_split(lines: DataFrame, index: int = 2, number_type: str = "double") -> DataFrame:
    """Cut field ``index`` out of every line and convert it to a number.

    ``field`` is the field as written (null when the line has too few
    fields after dropping empty trailing ones); ``number`` follows the
    rating rule for doubles and the id rule for integer types, null when
    the field is absent or not a number. Every line gives one row.
    """
    df = _parse_once(lines, lambda f: [field_at(f, index).alias("field")])
    if number_type == "double":
        number = parse_finite_double(F.col("field"))
    elif number_type in ("int", "integer"):
        number = parse_int32(F.col("field"))
    elif number_type in ("bigint", "long"):
        number = parse_int64(F.col("field"))
    else:
        raise ValueError(f"unsupported number type {number_type!r}")
    return df.select("value", "field", number.alias("number"))


UNTIMED_REASON = "untimed_reason"


def parse_rating_delivery(lines: DataFrame, tz: str = "UTC", source: str = "rating_lines") -> tuple[ParsedLines, ParsedLines]:
    """Check rating lines once under both rules.

    Returns ``(untimed, timed)`` views of one checked DataFrame: ``untimed``
    follows ``parse_rating_lines`` (ts optional) and ``timed`` follows
    ``parse_timed_rating_lines``. Jobs that need both read the lines once.
    """
    checked = _parse_once(
        lines,
        _rating_fields(True),
        lambda f: [_rating_reason(f, True).alias(REASON), _rating_reason(f, False).alias(UNTIMED_REASON)],
    ).withColumn("month", local_month("ts", tz))
    untimed = ParsedLines(checked, ("user_id", "movie_id", "rating"), source, UNTIMED_REASON)
    timed = ParsedLines(checked, ("user_id", "movie_id", "rating", "ts", "month"), source, REASON)
    return untimed, timed

"""Cutting ``::``-separated lines into fields and converting them to numbers.

Lines are split on the literal ``::`` (left to right, without overlap) and
empty fields at the end are dropped.
All expressions are native Spark functions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_SEPARATOR = "::"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str) -> Column:
    """All ``::``-separated fields of a line, trailing empty fields included."""
    return F.split(_col(line), FIELD_SEPARATOR, -1)


def has_fields(fields: Column, k: int) -> Column:
    """Whether at least ``k`` fields remain after dropping empty trailing ones,
    i.e. some field at a zero-based position ``>= k - 1`` is non-empty.

    Joining the fields from that position on gives non-empty text exactly
    then; the test needs no lambda, so it stays inside generated code.
    """
    tail = F.slice(fields, k, F.greatest(F.size(fields), F.lit(1)))
    return F.array_join(tail, "") != F.lit("")


def field_at(fields: Column, index: int) -> Column:
    """Zero-based field ``index``; null when the line has too few fields."""
    return F.when(has_fields(fields, index + 1), F.get(fields, index))


def _ends(text: Column) -> tuple[Column, Column]:
    """Code points of the first and the last character (0 for empty text)."""
    return F.ascii(text), F.ascii(F.substring(text, -1, 1))


def _is_digit(code: Column) -> Column:
    return code.between(48, 57)


def _integer(text: Column, type_name: str) -> Column:
    # Spark's cast accepts decimal digits with an optional sign and trims
    # whitespace and control characters; checking that the space-trimmed text
    # starts with a digit or sign and ends with a digit leaves exactly
    # "optional spaces, optional sign, digits". No regular expression needed.
    t = F.trim(text)
    first, last = _ends(t)
    value = t.try_cast(type_name)
    return F.when((_is_digit(first) | first.isin(43, 45)) & _is_digit(last), value)


def parse_int32(text: Column) -> Column:
    """32-bit integer from text such as ``' 0042 '``: optional spaces around an
    optional sign and decimal digits; null when the text is not one or is out
    of range."""
    return _integer(text, "int")


def parse_int64(text: Column) -> Column:
    """64-bit integer from text such as ``'1024142400'``; null when it is not one."""
    return _integer(text, "bigint")


def parse_finite_double(text: Column) -> Column:
    """Finite double from decimal text (optional spaces, sign, fraction and
    exponent, e.g. ``'4'``, ``' 3.5'``, ``'-1'``, ``'1e1'``); null for NaN,
    infinities, type suffixes such as ``'4d'``, hexadecimal forms and other
    junk."""
    t = F.trim(text)
    first, last = _ends(t)
    value = t.try_cast("double")
    # The cast also reads hexadecimal floats ("0x1p3"); those always hold an x.
    return F.when(
        (_is_digit(first) | first.isin(43, 45, 46))
        & (_is_digit(last) | (last == 46))
        & ~(t.contains("x") | t.contains("X"))
        & ~F.isnan(value)
        & (F.abs(value) < F.lit(float("inf"))),
        value,
    )

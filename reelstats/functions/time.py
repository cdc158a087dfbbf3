"""Calendar parts of epoch-second instants in an explicit time zone.

The instant is first placed on a zone-less (``TIMESTAMP_NTZ``) time line in
UTC and then converted to the requested zone, so the result never depends
on ``spark.sql.session.timeZone`` or on the machine's zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The epoch as a zone-less literal; a Python datetime would be read in the session zone.
_EPOCH = "1970-01-01 00:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Instants Spark can place on a calendar in any zone (years 1 to 9999, two days of margin).
_MIN_EPOCH = -62135596800 + 2 * 86400
_MAX_EPOCH = 253402300799 - 2 * 86400


def in_calendar(epoch_seconds: Column | str) -> Column:
    """Whether an epoch-second instant has a calendar date in Spark (years 1-9999)."""
    return _col(epoch_seconds).between(_MIN_EPOCH, _MAX_EPOCH)


def epoch_to_local(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Wall-clock time (``TIMESTAMP_NTZ``) of an epoch-second instant in ``tz``.

    Null for a null instant and for instants outside the years 1 to 9999,
    which have no calendar date in Spark (they would overflow).
    """
    ts = _col(epoch_seconds)
    utc = F.when(
        in_calendar(ts),
        F.timestamp_add("SECOND", ts, F.lit(_EPOCH).cast("timestamp_ntz")),
    )
    if tz.upper() in ("UTC", "Z", "GMT", "ETC/UTC"):
        return utc
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def local_month(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar month 1-12 of the instant in ``tz``; null for a null instant."""
    return F.month(epoch_to_local(epoch_seconds, tz))


def local_year(epoch_seconds: Column | str, tz: str = "UTC") -> Column:
    """Calendar year of the instant in ``tz``; null for a null instant."""
    return F.year(epoch_to_local(epoch_seconds, tz))

"""Time expressions: local wall time, local midnights and ISO text parsing.

Instants are ``TIMESTAMP`` values in a UTC session.  Wall times are
``TIMESTAMP_NTZ`` derived from each row's own IANA zone, so clock changes
follow the zone database (a 25-hour day has two instants at 01:00).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def local_wall_time(instant: Column, zone: Column) -> Column:
    """Wall-clock time of ``instant`` in ``zone``, without a zone."""
    return F.convert_timezone(F.lit("UTC"), zone, instant.cast("timestamp_ntz"))


def local_midnight(day: Column, zone: Column) -> Column:
    """The instant of local midnight that starts ``day`` in ``zone``."""
    return F.convert_timezone(zone, F.lit("UTC"), day.cast("timestamp_ntz")).cast("timestamp")


def _to_micros(text: Column) -> Column:
    """ISO text with at most six digits of a second's fraction, all that a timestamp holds."""
    return F.regexp_replace(text, r"(\.\d{6})\d+", "$1")


def parse_wall_time_as_utc(text: Column) -> Column:
    """ISO text read as a UTC wall time; any offset or 'Z' is discarded.

    '2026-11-08T05:00+02:00' gives 2026-11-08 05:00 UTC.  Unparseable text
    gives NULL.
    """
    wall = F.regexp_extract(_to_micros(text), r"^(\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)", 1)
    return F.try_to_timestamp(F.nullif(wall, F.lit("")))


ISO_INSTANT_PATTERNS = [
    "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX][XX][X]",
    "yyyy-MM-dd HH:mm[:ss][.SSSSSS][XXX][XX][X]",
]


def parse_instant(text: Column) -> Column:
    """ISO text with 'Z', an offset or none (UTC) converted to a UTC instant.

    Seconds and fractions are optional; offsets may be written +HH:MM, +HHMM
    or +HH.  Unparseable text gives NULL.
    """
    return F.coalesce(*[F.try_to_timestamp(_to_micros(text), F.lit(p)) for p in ISO_INSTANT_PATTERNS])


def hour_start(instant: Column) -> Column:
    """Instant truncated to its UTC hour (10:59 belongs to 10:00)."""
    return F.date_trunc("hour", instant)

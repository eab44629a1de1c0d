"""Calendar buckets of instants, independent of the session time zone.

An instant is first rendered as wall-clock time in the bucket zone with
``convert_timezone`` (a zone-free timestamp), so dates and hours never depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions._util import col_of

UTC = "UTC"


def _zone(tz: str | Column) -> Column:
    return F.lit(tz) if isinstance(tz, str) else tz


def wall_clock(ts: Column | str, tz: str | Column = UTC) -> Column:
    """The instant as a zone-free wall-clock timestamp in ``tz`` (a name or a column)."""
    return F.convert_timezone(None, _zone(tz), col_of(ts))


def day_of(ts: Column | str, tz: str | Column = UTC) -> Column:
    """Calendar date of the instant in ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def hour_of(ts: Column | str, tz: str | Column = UTC) -> Column:
    """Hour of day (0-23) of the instant in ``tz``."""
    return F.hour(wall_clock(ts, tz)).cast("int")


def month_of(ts: Column | str, tz: str | Column = UTC) -> Column:
    """First day of the calendar month of the instant in ``tz``."""
    return F.trunc(day_of(ts, tz), "month")


def hour_start(ts: Column | str) -> Column:
    """The instant truncated to the start of its UTC hour (still an instant)."""
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def epoch_to_timestamp(seconds: Column | str) -> Column:
    """Epoch seconds to an instant."""
    return F.timestamp_seconds(col_of(seconds))


def offset_hour(ts: Column | str, offset_seconds: Column | str) -> Column:
    """Hour of day of the instant shifted by a fixed UTC offset in seconds."""
    secs = F.unix_seconds(col_of(ts)) + col_of(offset_seconds).cast("long")
    return F.pmod(F.floor(secs / 3600), F.lit(24)).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, fractions dropped."""
    diff = F.unix_micros(col_of(end)) - F.unix_micros(col_of(start))
    return (diff / 1_000_000).cast("long")

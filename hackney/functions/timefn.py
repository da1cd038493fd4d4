"""Time expressions: event-time windows and local-time labels.

Windows are aligned to the epoch (so hourly windows are UTC hours) and half-open.
Local labels never pass through the session zone's wall clock, which is ambiguous for an
hour when its clocks go back: ``from_utc_timestamp`` shifts the instant by the target
zone's offset at that instant, and the hour and date come from epoch arithmetic on the
shifted value.  They are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NEW_YORK = "America/New_York"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def local_wall_micros(ts, tz: str = NEW_YORK) -> Column:
    """Microseconds since 1970-01-01 00:00 of the wall-clock time of an instant in ``tz``."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def hour_of_day(ts, tz: str = NEW_YORK) -> Column:
    """Local hour (0-23) of an instant; applied to a window end, 23:00-24:00 becomes 0."""
    return F.pmod(F.floor(local_wall_micros(ts, tz) / F.lit(HOUR_US)), F.lit(24)).cast("int")


def local_date(ts, tz: str = NEW_YORK) -> Column:
    """Local calendar date of an instant."""
    return F.date_from_unix_date(F.floor(local_wall_micros(ts, tz) / F.lit(DAY_US)).cast("int"))


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(DAY_US)).cast("int"))


def tumbling(ts, duration: str) -> Column:
    """Epoch-aligned tumbling window struct ``<start, end>``."""
    return F.window(_col(ts), duration)


def sliding(ts, duration: str, slide: str) -> Column:
    """Epoch-aligned sliding window struct; an event lies in duration/slide windows."""
    return F.window(_col(ts), duration, slide)

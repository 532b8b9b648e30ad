"""UTC calendar parts of timestamps, independent of the session time zone.

All arithmetic is on epoch microseconds with floor semantics, so instants
before 1970 fall in the right hour and day as well.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _micros(c) -> Column:
    return F.unix_micros(F.col(c) if isinstance(c, str) else c)


def utc_hour(c) -> Column:
    """Hour of day 0..23 in UTC as bigint; null for a null timestamp."""
    us = _micros(c)
    return (F.pmod(us, F.lit(_DAY_US)) / F.lit(_HOUR_US)).cast("long")


def utc_date(c) -> Column:
    """Calendar date in UTC; null for a null timestamp."""
    us = _micros(c)
    days = ((us - F.pmod(us, F.lit(_DAY_US))) / F.lit(_DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def utc_hour_start(c) -> Column:
    """Start of the UTC clock hour holding the timestamp."""
    us = _micros(c)
    return F.timestamp_micros(us - F.pmod(us, F.lit(_HOUR_US)))


def whole_seconds_between(earlier, later) -> Column:
    """Whole seconds from ``earlier`` to ``later``, truncated toward zero."""
    diff = _micros(later) - _micros(earlier)
    secs = F.when(diff >= 0, F.floor(diff / F.lit(1_000_000))).otherwise(-F.floor(-diff / F.lit(1_000_000)))
    return secs.cast("long")


def whole_hours_between(earlier, later) -> Column:
    """Whole hours from ``earlier`` to ``later``, truncated toward zero."""
    diff = _micros(later) - _micros(earlier)
    hrs = F.when(diff >= 0, F.floor(diff / F.lit(_HOUR_US))).otherwise(-F.floor(-diff / F.lit(_HOUR_US)))
    return hrs.cast("long")

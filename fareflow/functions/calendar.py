"""UTC calendar features of a timestamp.

Computed from the epoch offset in microseconds, so they are UTC by
definition and do not depend on the session time zone; plain integer
arithmetic keeps them inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MINUTE = 60 * 1_000_000
_HOUR = 60 * _MINUTE
_DAY = 24 * _HOUR


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def hour_of_day(ts: Column) -> Column:
    """Hour of the day in UTC, 0 to 23."""
    return (F.pmod(_micros(ts), F.lit(_DAY)) / F.lit(_HOUR)).cast("int")


def minute_of_hour(ts: Column) -> Column:
    """Minute of the hour in UTC, 0 to 59."""
    return (F.pmod(_micros(ts), F.lit(_HOUR)) / F.lit(_MINUTE)).cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date in UTC."""
    m = _micros(ts)
    days = ((m - F.pmod(m, F.lit(_DAY))) / F.lit(_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_text(ts: Column) -> Column:
    """UTC wall-clock text ``yyyy-MM-dd HH:mm:ss`` of a timestamp (fraction dropped)."""
    m = _micros(ts)

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    seconds = (F.pmod(m, F.lit(_MINUTE)) / F.lit(1_000_000)).cast("int")
    return F.concat(
        utc_date(ts).cast("string"),
        F.lit(" "),
        two(hour_of_day(ts)),
        F.lit(":"),
        two(minute_of_hour(ts)),
        F.lit(":"),
        two(seconds),
    )

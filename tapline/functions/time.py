"""Calendar fields of instants in UTC, whatever the session time zone is.

Spark's date functions read an instant in the session time zone; the reports bucket by UTC
day, hour and week, so these are computed from epoch seconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DAY = 86400
_HOUR = 3600


def _col(ts: Column | str) -> Column:
    return F.col(ts) if isinstance(ts, str) else ts


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / _DAY).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """The instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / _HOUR) * _HOUR)


def utc_hour_of_day(ts: Column | str) -> Column:
    """Hour of the day in UTC, 0 to 23."""
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / _HOUR), F.lit(24)).cast("int")


def utc_iso_weekday(ts: Column | str) -> Column:
    """ISO weekday in UTC: 1 for Monday to 7 for Sunday (1970-01-01 was a Thursday)."""
    return (F.pmod(F.floor(F.unix_seconds(_col(ts)) / _DAY) + 3, F.lit(7)) + 1).cast("int")


def utc_week_start(ts: Column | str) -> Column:
    """The Monday starting the instant's ISO week, as a UTC date."""
    return F.date_sub(utc_date(ts), utc_iso_weekday(ts) - 1)

"""Extract date parts from timestamps in UTC, regardless of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_seconds, year

from landbase.functions.columns import Expression

_SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Expression) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_year(timestamp: Expression) -> Column:
    """Return the UTC year of a timestamp."""
    return year(utc_date(timestamp))

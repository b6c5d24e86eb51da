"""Epoch-second helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from seastate.functions.text import col

SECONDS_PER_DAY = 86400


def epoch_to_ts(epoch) -> Column:
    """Fractional UTC epoch seconds as a timestamp, rounded to the microsecond."""
    return F.timestamp_micros(F.round(col(epoch) * 1e6).cast("long"))


def epoch_day(epoch) -> Column:
    """UTC calendar date of an epoch in seconds."""
    return F.date_from_unix_date(F.floor(col(epoch) / SECONDS_PER_DAY).cast("int"))


def epoch_month(epoch) -> Column:
    """First day of the UTC month of an epoch in seconds."""
    return F.trunc(epoch_day(epoch), "month")


def epoch_hour(epoch) -> Column:
    """Start of the UTC clock hour of an epoch, as a timestamp."""
    return F.timestamp_seconds(F.floor(col(epoch) / 3600) * 3600)


def calendar_columns(epoch, prefix: str = "") -> list[Column]:
    """UTC year, month, day, hour, minute, second and millisecond of an epoch.

    The millisecond is truncated from the double fraction, so 1610000000.1
    gives 99; leap seconds are ignored.
    """
    e = col(epoch)
    s = F.floor(e)
    day = F.date_from_unix_date(F.floor(s / SECONDS_PER_DAY).cast("int"))
    sod = s - F.floor(s / SECONDS_PER_DAY) * SECONDS_PER_DAY
    return [
        F.year(day).alias(prefix + "year"),
        F.month(day).alias(prefix + "month"),
        F.dayofmonth(day).alias(prefix + "day"),
        F.floor(sod / 3600).cast("int").alias(prefix + "hour"),
        F.floor((sod % 3600) / 60).cast("int").alias(prefix + "minute"),
        (sod % 60).cast("int").alias(prefix + "second"),
        F.floor((e - s) * 1000).cast("int").alias(prefix + "millisecond"),
    ]


CALENDAR_NAMES = ["year", "month", "day", "hour", "minute", "second", "millisecond"]

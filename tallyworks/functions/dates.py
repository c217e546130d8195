"""UTC calendar buckets that do not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    unix_seconds,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400


def epoch_seconds_to_date(seconds: Column) -> Column:
    return date_from_unix_date(floor(seconds / SECONDS_PER_DAY).cast("int"))


def utc_day(timestamp: Column) -> Column:
    return epoch_seconds_to_date(unix_seconds(timestamp))


def utc_hour(timestamp: Column) -> Column:
    seconds = unix_seconds(timestamp)
    return timestamp_seconds(seconds - pmod(seconds, lit(SECONDS_PER_HOUR)))


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date, "yyyy-MM")

"""UTC time helpers based on whole minutes since the Unix epoch.

Spark's `date_trunc`, `date_format` and `timestampdiff` apply the session time zone even to
`timestamp_ntz`. Jobs therefore group and compare on epoch minutes, which are also cheaper to
shuffle, and convert to timestamps as the last step.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_from_unix_date,
    date_sub,
    expr,
    floor,
    lit,
    pmod,
    weekday,
)

MINUTES_PER_QUARTER_HOUR = 15
MINUTES_PER_HOUR = 60
MINUTES_PER_DAY = 24 * MINUTES_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def floor_to(minute: Column, step: int) -> Column:
    """Round an epoch minute down to a multiple of `step` minutes."""
    return minute - pmod(minute, lit(step))


def minute_to_timestamp(minute: Column) -> Column:
    """Convert an epoch minute to the `timestamp_ntz` at the start of that minute."""
    return expr(_EPOCH) + minute * expr("INTERVAL 1 MINUTE")


def minute_to_date(minute: Column) -> Column:
    return date_from_unix_date(floor(minute / MINUTES_PER_DAY).cast("int"))


def hour_of_day(minute: Column) -> Column:
    return floor(pmod(minute, lit(MINUTES_PER_DAY)) / MINUTES_PER_HOUR).cast("int")


def monday_of(date: Column) -> Column:
    return date_sub(date, weekday(date))


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the interval from the Unix epoch to a `timestamp_ntz`."""
    return timestamp - expr(_EPOCH)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact, possibly fractional, seconds between two `timestamp_ntz` values."""
    return (end - start).cast("decimal(20, 6)")


def ceil_to_minute(timestamp: Column) -> Column:
    """Return the first epoch minute at or after `timestamp`."""
    return ceil(seconds_between(expr(_EPOCH), timestamp) / 60).cast("bigint")

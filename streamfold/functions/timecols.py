"""Time bucketing in UTC that does not depend on the session time zone.

Buckets are computed from microseconds since the epoch, so a day or a
minute is the same whatever ``spark.sql.session.timeZone`` says.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * _MICROS_PER_SECOND


def floor_to_seconds(ts: Column, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    width = seconds * _MICROS_PER_SECOND
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def minute_of(ts: Column) -> Column:
    """The timestamp truncated to the minute, in UTC."""
    return floor_to_seconds(ts, 60)


def hour_of(ts: Column) -> Column:
    """The timestamp truncated to the hour, in UTC."""
    return floor_to_seconds(ts, 3600)


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    )


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_day(ts), "month")


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(float(_MICROS_PER_SECOND))

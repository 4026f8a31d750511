"""Time expressions. Days, hours and weeks are in UTC regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# JSON options for ISO 8601 timestamps with microsecond precision and a +00:00 offset.
ISO_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
    "timeZone": "UTC",
}

_ISO_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)\z"


def time_bucket(instant: Column, bucket_seconds: int) -> Column:
    """Return the index of the timestamp's fixed-width bucket, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(instant) / bucket_seconds)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(instant, DAY).cast("int"))


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return F.timestamp_seconds(time_bucket(instant, HOUR) * HOUR)


def utc_week(instant: Column) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def day_start(day: Column) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * DAY)


def seconds_between(start: Column, end: Column) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_SECOND


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with seconds and an offset. Return null for any other string."""
    iso_text = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    local_ts = F.concat(F.left(iso_text, F.length(iso_text) - 6), F.lit("Z")).try_cast(
        "timestamp"
    )
    sign = F.when(F.substring(iso_text, -6, 1) == "-", -1).otherwise(1)
    hours, minutes = (
        F.substring(iso_text, pos, 2).try_cast("bigint") for pos in (-5, -2)
    )
    offset = sign * (hours * HOUR + minutes * MINUTE) * MICROS_PER_SECOND
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.timestamp_micros(F.unix_micros(local_ts) - offset),
    )

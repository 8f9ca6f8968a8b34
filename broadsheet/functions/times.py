"""Column expressions for dates, date keys and durations, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from broadsheet.timeline import as_utc

NEWSROOM_ZONE = "Asia/Jakarta"

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ISO_TIME = r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
_ISO_ZONE = r"(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def timestamp_literal(value: datetime) -> Column:
    """Create a timestamp literal, treating naive datetimes as UTC."""
    return F.lit(as_utc(value))


def in_period(time: Column, start: datetime | None, end: datetime | None) -> Column:
    """Check `start <= time < end`. None means unbounded; a null timestamp never matches if a bound is set."""
    after_start = F.lit(True) if start is None else time >= timestamp_literal(start)
    return after_start if end is None else after_start & (time < timestamp_literal(end))


def utc_date(time: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(time) / SECONDS_PER_DAY).cast("int")
    )


def local_date(time: Column, time_zone: str = NEWSROOM_ZONE) -> Column:
    """Return the date of a timestamp in `time_zone`."""
    return utc_date(F.from_utc_timestamp(time, time_zone))


def date_key(day: Column) -> Column:
    """Convert a date to an integer yyyyMMdd key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: Column) -> Column:
    """Convert an integer yyyyMMdd key to a date, or null if it is not a valid date in years 1 to 9999."""
    parts = [F.floor(key / 10_000), F.floor(key / 100) % 100, key % 100]
    date_str = F.concat_ws("-", F.lpad(parts[0].cast("string"), 4, "0"), *parts[1:])
    return F.when(key.between(10_101, 99_991_231), date_str.try_cast("date"))


def local_date_key(time: Column, time_zone: str = NEWSROOM_ZONE) -> Column:
    """Return the local date of a timestamp as an integer yyyyMMdd key."""
    return date_key(local_date(time, time_zone))


def month_label(time: Column) -> Column:
    """Format the UTC month of a timestamp as yyyyMM, used to label backfill batches."""
    day = utc_date(time)
    return (F.year(day) * 100 + F.month(day)).cast("string")


def hour_start(time: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(_epoch_hour(time) * SECONDS_PER_HOUR)


def hour_of_day(time: Column) -> Column:
    """Return the UTC hour of a timestamp (0 to 23)."""
    return F.pmod(_epoch_hour(time), F.lit(24)).cast("int")


def iso_weekday(day: Column) -> Column:
    """Return the ISO weekday of a date (Monday = 1, Sunday = 7)."""
    return F.weekday(day) + 1


def elapsed_micros(start: Column, end: Column) -> Column:
    """Return the microseconds elapsed from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds elapsed from `start` to `end`, floored."""
    return _floor_divide(elapsed_micros(start, end), MICROS_PER_SECOND)


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the 24-hour days elapsed from `start` to `end`, floored (minus one hour gives -1)."""
    return _floor_divide(
        elapsed_micros(start, end), SECONDS_PER_DAY * MICROS_PER_SECOND
    ).cast("int")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 date with optional time, fractional seconds and offset (default UTC); null if invalid.

    The format is validated first because Spark's cast also accepts a bare year or time of day.
    """
    with_offset = (
        F.when(text.rlike(rf"\A{_ISO_DATE}{_ISO_TIME}{_ISO_ZONE}\z"), text)
        .when(text.rlike(rf"\A{_ISO_DATE}{_ISO_TIME}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"\A{_ISO_DATE}\z"), F.concat(text, F.lit("T00:00:00Z")))
    )
    with_seconds = F.regexp_replace(with_offset, r"\A(.{16})(?!:)", "$1:00")
    return with_seconds.try_cast("timestamp")


def _epoch_hour(time: Column) -> Column:
    return F.floor(F.unix_seconds(time) / SECONDS_PER_HOUR)


def _floor_divide(value: Column, divisor: int) -> Column:
    # Use integer arithmetic because doubles lose microsecond precision over long durations.
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))

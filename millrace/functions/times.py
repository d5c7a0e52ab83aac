"""Time arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def period_number(ts: Column | str, length: timedelta) -> Column:
    """Return the index of the epoch-aligned period of the given length that contains ``ts`` (negative before 1970)."""
    ts_micros = F.unix_micros(ts)
    period_micros = F.lit(to_micros(length))
    return F.call_function(
        "div", ts_micros - F.pmod(ts_micros, period_micros), period_micros
    )


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(period_number(ts, timedelta(days=1)).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    return F.pmod(period_number(ts, timedelta(hours=1)), F.lit(24))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6

"""UTC date and time helpers, computed from epoch values to be independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadpulse.functions.numbers import floor_div

SECOND_US = 1_000_000
DAY_MS = 86_400_000


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end - start`` in seconds, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / float(SECOND_US)


def add_seconds(instant: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(instant) + F.lit(seconds).cast("long") * SECOND_US
    )


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_millis(instant), DAY_MS).cast("int"))


def time_of_day_text(instant: Column | str) -> Column:
    """Format the UTC time of day, truncated to milliseconds, e.g. ``07:05:09.042``."""
    millis = F.pmod(F.unix_millis(instant), F.lit(DAY_MS))

    def format_field(unit_ms: int, modulus: int, width: int) -> Column:
        return F.lpad((F.floor(millis / unit_ms) % modulus).cast("string"), width, "0")

    return F.concat(
        format_field(3_600_000, 24, 2),
        F.lit(":"),
        format_field(60_000, 60, 2),
        F.lit(":"),
        format_field(1000, 60, 2),
        F.lit("."),
        format_field(1, 1000, 3),
    )


def time_of_day_millis(text: Column | str) -> Column:
    """Parse a string like ``07:05:09.042`` into milliseconds since midnight; null if parsing fails."""

    def parse_field(start: int, width: int) -> Column:
        return F.substring(text, start, width).try_cast("long")

    return (
        (parse_field(1, 2) * 60 + parse_field(4, 2)) * 60 + parse_field(7, 2)
    ) * 1000 + parse_field(10, 3)


def compact_stamp(instant: Column | str) -> Column:
    """Format the UTC date and time, truncated to seconds, e.g. ``20260302-140509``."""
    date_str = F.translate(utc_date(instant).cast("string"), "-", "")
    time_str = F.translate(F.substring(time_of_day_text(instant), 1, 8), ":", "")
    return F.concat(date_str, F.lit("-"), time_str)

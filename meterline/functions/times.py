"""Parse timestamps and extract their components in UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    bround,
    concat,
    date_format,
    date_from_unix_date,
    floor,
    get,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    timestamp_micros,
    timestamp_seconds,
    translate,
    unix_micros,
    unix_seconds,
    when,
)

from meterline.functions.json_members import DECIMAL_NUMBER

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Inclusive bounds, in epoch seconds, of the years 1 to 9999.
EPOCH_RANGE = (-62_135_596_800, 253_402_300_799)

# An ISO 8601 date, optionally with a time (group 2) and an offset (group 3).
ISO_8601 = (
    r"\A(\d{4}-\d\d-\d\d)"
    r"(?:[T ](\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = DAY_NAMES.index("Saturday")


def from_epoch_seconds(text: Column) -> Column:
    """Parse decimal epoch seconds to the nearest microsecond. Return null if out of range."""
    seconds = text.try_cast("decimal(28,15)")
    micros = bround(seconds * lit(MICROS_PER_SECOND).cast("decimal(7,0)")).try_cast(
        "bigint"
    )
    return when(seconds.between(*EPOCH_RANGE), timestamp_micros(micros))


def from_iso_8601(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null for any other input.

    A plain cast would also accept a bare year, a bare time or a zone name, and would default to the session
    time zone. The string is therefore validated first, then padded to include seconds and an explicit offset.
    """
    day, time, offset = (regexp_extract(text, ISO_8601, group) for group in (1, 2, 3))
    padded_time = overlay(lit("00:00:00"), translate(time, ",", "."), 1)
    normalized = concat(
        day, lit("T"), padded_time, when(offset == "", "Z").otherwise(offset)
    )
    return when(text.rlike(ISO_8601), normalized.try_cast("timestamp"))


def parse_instant(text: Column) -> Column:
    """Parse epoch seconds or an ISO 8601 string as a timestamp. Return null for any other input."""
    return when(text.rlike(DECIMAL_NUMBER), from_epoch_seconds(text)).otherwise(
        from_iso_8601(text)
    )


def interval_start(timestamp: Column, seconds: int) -> Column:
    """Floor `timestamp` to a multiple of `seconds` since the Unix epoch."""
    return timestamp_seconds(floor(unix_seconds(timestamp) / seconds) * seconds)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_hour(timestamp: Column) -> Column:
    return pmod(floor(unix_seconds(timestamp) / SECONDS_PER_HOUR), 24).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def day_name(weekday: Column) -> Column:
    """Return the English name of a weekday number (0 = Monday)."""
    return get(lit(list(DAY_NAMES)), weekday)


def month_name(date: Column) -> Column:
    return date_format(date, "MMMM")


def date_in_path(path: Column) -> Column:
    """Extract the first segment of `path` that is a valid year-month-day date (zero-padding optional), or null."""
    candidates = regexp_extract_all(
        path, lit(r"(?<![^/])(?!0000)\d{4}-\d\d?-\d\d?(?![^/])"), 0
    )
    return get(array_compact(candidates.try_cast("array<date>")), 0)

"""Parse and format source timestamps. All results are independent of the session time zone."""

import math
from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from innflow.functions.text import is_full_match, null_if_empty

SECONDS_PER_DAY = 86_400
MICROS_PER_SECOND = 1_000_000

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"


def start_of_day_utc(day: date) -> datetime:
    """Return midnight UTC at the start of ``day``."""
    return datetime.combine(day, time(), UTC)


def to_epoch_seconds(dt: datetime) -> int:
    """Convert ``dt`` to epoch seconds, rounding up. It must be timezone-aware."""
    if dt.tzinfo is None:
        raise ValueError(f"{dt} has no time zone")
    return math.ceil(dt.timestamp())


def format_utc_timestamp(dt: datetime) -> str:
    """``moment`` as the hotel system spells times: ``2024-01-02T03:04:05Z``."""
    return (
        datetime.fromtimestamp(to_epoch_seconds(dt), UTC)
        .isoformat()
        .replace("+00:00", "Z")
    )


@dataclass(frozen=True)
class TimeRange:
    """The half-open time interval ``[start, end)``."""

    start: datetime
    end: datetime

    @classmethod
    def of_years(cls, years: range) -> Self:
        if not years or years.step != 1:
            raise ValueError(f"{years} is not a run of consecutive years")
        return cls(
            start_of_day_utc(date(years.start, 1, 1)),
            start_of_day_utc(date(years.stop, 1, 1)),
        )

    @classmethod
    def trailing(cls, as_of: datetime, duration: timedelta) -> Self:
        return cls(as_of - duration, as_of)

    def holds_epoch(self, seconds: Column) -> Column:
        return (seconds >= to_epoch_seconds(self.start)) & (
            seconds < to_epoch_seconds(self.end)
        )

    def bounds_utc_text(self, text: Column) -> Column:
        """Return a cheap prefilter for predicate pushdown. UTC strings sort chronologically."""
        return (text >= format_utc_timestamp(self.start)) & (
            text < format_utc_timestamp(self.end)
        )

    def holds_utc_text(self, text: Column) -> Column:
        return self.bounds_utc_text(text) & utc_instant(text).isNotNull()


def utc_instant(text: Column) -> Column:
    """The instant of text like ``2024-01-02T03:04:05Z``. Any other text is a missing time."""
    return F.when(
        is_full_match(text, f"{_DATE_PATTERN}T{_TIME_PATTERN}Z"),
        text.try_cast("timestamp"),
    )


def parse_date_text(text: Column) -> Column:
    """Parse a valid ISO date with an optional full time of day as UTC, otherwise return null.

    Spark's cast is too lenient for a quality rule: it accepts ``2024`` and ``12:30``.
    """
    well_formed = is_full_match(
        text, rf"{_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,9}})?Z?)?"
    )
    suffix = (
        F.when(~text.contains(":"), "T00:00:00Z")
        .when(text.endswith("Z"), "")
        .otherwise("Z")
    )
    return F.when(well_formed, F.concat(text, suffix).try_cast("timestamp"))


def format_warehouse_timestamp(text: Column) -> Column:
    """Format a UTC string for the warehouse: each ``T`` becomes a space and ``''`` becomes null."""
    return F.replace(null_if_empty(text), F.lit("T"), F.lit(" "))


def epoch_day(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).try_cast("int"))


def to_utc_date(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC date."""
    return epoch_day(F.unix_seconds(timestamp))


def floor_seconds(seconds: Column, interval: timedelta) -> Column:
    """Round epoch seconds down to a multiple of ``interval``."""
    return seconds - F.pmod(seconds, F.lit(int(interval.total_seconds())))


def format_local_time(seconds: Column, time_zone: str) -> Column:
    """Epoch seconds as the wall time in ``zone``, to the minute: ``2024-03-10 01:59``."""
    utc_time = F.timestamp_add(
        "SECOND", seconds, F.lit("1970-01-01").cast("timestamp_ntz")
    )
    local_time = F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)
    return F.substring_index(local_time.cast("string"), ":", 2)

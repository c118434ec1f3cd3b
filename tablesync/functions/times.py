"""Instants, half-open intervals and UTC conversions that are independent of the session time zone."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablesync.functions.numbers import floor_div

Instant = datetime | date | str | int

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS

# Source timestamp format: ISO 8601 in UTC, with up to nine fractional digits.
TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?Z\z"
)


def instant(value: Instant) -> datetime:
    """Convert a datetime, date, ISO string or epoch milliseconds to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(value, str):
        value = (
            int(value)
            if re.fullmatch(r"-?[0-9]+", value)
            else datetime.fromisoformat(value)
        )
    if isinstance(value, int):
        return EPOCH + timedelta(milliseconds=value)
    if not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


def from_epoch_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def epoch_micros(value: Instant) -> int:
    return (instant(value) - EPOCH) // timedelta(microseconds=1)


def epoch_millis(value: Instant) -> int:
    return (instant(value) - EPOCH) // timedelta(milliseconds=1)


def utc_now() -> datetime:
    return datetime.now(UTC)


def at(value: Instant) -> Column:
    """Return a timestamp literal that supports predicate pushdown."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


@dataclass(frozen=True, init=False)
class Period:
    """The half-open time interval [start, end). A bound of ``None`` means unbounded."""

    start: datetime | None
    end: datetime | None

    def __init__(self, start: Instant | None = None, end: Instant | None = None):
        object.__setattr__(self, "start", None if start is None else instant(start))
        object.__setattr__(self, "end", None if end is None else instant(end))
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"the period starts at {self.start}, after its end at {self.end}"
            )

    def contains(self, time: Column) -> Column:
        condition = time.isNotNull()
        if self.start:
            condition &= time >= at(self.start)
        if self.end:
            condition &= time < at(self.end)
        return condition

    def overlaps_day(self, day: Column) -> Column:
        """Return whether a UTC day overlaps this period."""
        first_day = self.start.date() if self.start else date.min
        last_day = (
            (self.end - timedelta(microseconds=1)).date() if self.end else date.max
        )
        return day.between(first_day.isoformat(), last_day.isoformat())


ALL_TIME = Period()


def before(end: Instant | None) -> Period:
    return Period(None, end)


def parse_time(text: Column) -> Column:
    """Parse a source timestamp string, truncating to microseconds. Return null for invalid input."""
    return F.when(text.rlike(TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def epoch_day(time: Column) -> Column:
    """Return the number of whole UTC days since the Unix epoch."""
    return floor_div(F.unix_micros(time), DAY_MICROS)


def utc_day(time: Column) -> Column:
    return F.date_from_unix_date(epoch_day(time).cast("int"))


def utc_month(time: Column) -> Column:
    """Format the UTC month as a string, e.g. 2021-09."""
    return F.substring_index(utc_day(time).cast("string"), "-", 2)


def utc_hour(time: Column) -> Column:
    return F.timestamp_micros(floor_div(F.unix_micros(time), HOUR_MICROS) * HOUR_MICROS)


def iso_text(time: Column, digits: int = 3) -> Column:
    """Format as ISO 8601 in UTC, truncated to ``digits`` fractional digits, e.g. 2021-07-01T00:00:00.000Z."""
    options = {
        "timeZone": "UTC",
        "timestampFormat": f"yyyy-MM-dd'T'HH:mm:ss.{'S' * digits}XXX",
    }
    return F.when(time.isNotNull(), F.to_csv(F.struct(time), options))


def millis_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` after truncating each timestamp to whole epoch milliseconds."""
    return F.unix_millis(end) - F.unix_millis(start)

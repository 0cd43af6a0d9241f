"""Time arithmetic on ``timestamp_ntz`` columns.

Spark's ``date_trunc``, ``date_format`` and casts convert a ``timestamp_ntz`` through the session time zone,
which shifts wall-clock times that fall in a daylight-saving gap. These functions avoid that shift.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from stormlane.functions.columns import ColumnOrName, column, reusable

# A fixed UTC offset, or a named time zone including its offset transitions (such as DST).
Zone = timedelta | str

# The default city is on UTC+7 all year.
LOCAL_OFFSET = timedelta(hours=7)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE

_DATE = r"\d{4}-\d\d-\d\d"
_CLOCK = r"\d\d:\d\d:\d\d"
_ZONE = r"Z|[+-]\d\d(:?\d\d)?"
_ISO_TIME = rf"\A{_DATE}[T ]{_CLOCK}(\.\d+)?({_ZONE})?\z"
_PLAIN_TIME = rf"\A{_DATE} {_CLOCK}\z"


def to_micros(length: timedelta) -> int:
    return length // timedelta(microseconds=1)


@reusable
def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _to_epoch_seconds(time: Column) -> Column:
    return (time - _epoch()).cast("decimal(18,6)")


@reusable
def epoch_micros(time: ColumnOrName) -> Column:
    return (_to_epoch_seconds(column(time)) * 1_000_000).cast("long")


@reusable
def epoch_seconds(time: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down. ``unix_timestamp`` alone rounds pre-epoch times up."""
    time = column(time)
    return F.when(
        time < _epoch(), F.floor(_to_epoch_seconds(time)).cast("long")
    ).otherwise(F.unix_timestamp(time))


def from_epoch(unit: str, count: ColumnOrName) -> Column:
    """Return the timestamp ``count`` units (such as ``HOUR`` or ``MICROSECOND``) after the Unix epoch."""
    return F.timestamp_add(unit, column(count), _epoch())


@reusable
def period_number(time: ColumnOrName, length: timedelta = HOUR) -> Column:
    """Return the index of the fixed-length period containing the timestamp. Consecutive periods differ by one."""
    return F.floor(epoch_seconds(time) / length.total_seconds())


@reusable
def period_start(time: ColumnOrName, length: timedelta = HOUR) -> Column:
    return from_epoch(
        "SECOND", period_number(time, length) * int(length.total_seconds())
    )


def round_to_hour(time: ColumnOrName) -> Column:
    """Round to the nearest hour, with ties rounding up."""
    return period_start(column(time) + HOUR / 2)


def month_start(time: ColumnOrName) -> Column:
    return F.trunc(column(time).cast("date"), "month")


@reusable
def to_local(utc_time: ColumnOrName, zone: Zone = LOCAL_OFFSET) -> Column:
    if isinstance(zone, str):
        return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_time)
    return column(utc_time) + zone


@reusable
def to_instant(utc_time: ColumnOrName) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``, as required by watermarks and time windows."""
    return F.timestamp_micros(epoch_micros(utc_time))


def instant_to_ntz(instant: ColumnOrName) -> Column:
    return from_epoch("MICROSECOND", F.unix_micros(instant))


def format_iso_timestamp(time: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-ddTHH:mm:ss``, with fractional seconds if present."""
    return F.replace(column(time).cast("string"), F.lit(" "), F.lit("T"))


@reusable
def parse_iso(text: ColumnOrName) -> Column:
    """Parse an ISO 8601 date-time with seconds to UTC, assuming UTC if it has no offset. Return null if invalid."""
    text = column(text)
    has_zone = F.substr(text, F.lit(len("yyyy-MM-dd HH:mm:ss."))).rlike("[Z+-]")
    text_with_zone = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return instant_to_ntz(
        F.when(text.rlike(_ISO_TIME), text_with_zone).try_cast("timestamp")
    )


def parse_plain(text: ColumnOrName) -> Column:
    """Parse a timestamp in the exact format ``yyyy-MM-dd HH:mm:ss``. Return null for anything else."""
    text = column(text)
    return F.when(text.rlike(_PLAIN_TIME), text).try_cast("timestamp_ntz")


@reusable
def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the minutes between two timestamps truncated to whole seconds, rounded to 2 decimal places."""
    return round_minutes((epoch_seconds(end) - epoch_seconds(start)) / 60)


def round_minutes(minutes: Column) -> Column:
    """Round minutes to 2 decimal places. Whole seconds never produce ties, so slower decimal rounding is unneeded."""
    return F.rint(minutes * 100) / 100

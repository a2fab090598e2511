"""Date and time arithmetic on ``timestamp_ntz`` values.

``date_trunc``, ``date_format``, ``window`` and ``timestamp_diff`` are avoided because they use the
session time zone and shift timestamps that fall into a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    dayofmonth,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    month,
    trunc,
    unix_date,
    year,
)

from cartlake.functions.columns import ColumnOrName, as_column

TimestampLike = str | date | datetime

# The lake is loaded at 00:00, 06:00, 12:00 and 18:00.
SLICE_HOURS = 6


def to_datetime(value: TimestampLike) -> datetime:
    """Convert a date, datetime or ISO string to a naive datetime; reject timezone-aware values."""
    parsed = datetime.fromisoformat(
        value if isinstance(value, str) else value.isoformat()
    )
    if parsed.tzinfo is not None:
        raise ValueError(f"the lake's times have no zone, but {value} has one")
    return parsed


def timestamp_literal(value: TimestampLike) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(to_datetime(value).isoformat()).cast("timestamp_ntz")


def in_time_range(
    timestamp: ColumnOrName, start: TimestampLike, end: TimestampLike
) -> Column:
    """Return whether the timestamp is in ``[start, end)``."""
    return (as_column(timestamp) >= timestamp_literal(start)) & (
        as_column(timestamp) < timestamp_literal(end)
    )


def day_of(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(day_of(timestamp), "week")


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(timestamp), "month")


def hours_interval(hours: int | Column) -> Column:
    """Create an interval of whole hours for timestamp arithmetic."""
    return make_dt_interval(hours=lit(hours))


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar days from ``start`` to ``end`` (dates or timestamps)."""
    return datediff(day_of(end), day_of(start))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds from ``start`` to ``end`` with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end).cast("double") / 3600


def slice_start(timestamp: ColumnOrName, width_hours: int = SLICE_HOURS) -> Column:
    """Truncate a timestamp to the start of its time slice. Slices are aligned to midnight."""
    return day_of(timestamp).cast("timestamp_ntz") + hours_interval(
        _slice_hour(timestamp, width_hours)
    )


def slice_label(timestamp: ColumnOrName, width_hours: int = SLICE_HOURS) -> Column:
    """Format the start of the timestamp's slice as ``yyyyMMddHH``, which sorts chronologically."""
    date_key = (
        year(timestamp).cast("bigint") * 10_000
        + month(timestamp) * 100
        + dayofmonth(timestamp)
    )
    return lpad(
        (date_key * 100 + _slice_hour(timestamp, width_hours)).cast("string"), 10, "0"
    )


def slice_number(timestamp: ColumnOrName) -> Column:
    """Return the index of the timestamp's slice, where slice 0 starts at the Unix epoch."""
    return unix_date(day_of(timestamp)) * (24 // SLICE_HOURS) + floor(
        hour(timestamp) / SLICE_HOURS
    )


def slice_start_from_number(slice_index: ColumnOrName) -> Column:
    """Convert an index from :func:`slice_number` to the slice's start timestamp."""
    return timestamp_literal("1970-01-01") + hours_interval(
        (as_column(slice_index) * SLICE_HOURS).cast("int")
    )


def boundary_label(boundary: TimestampLike, width_hours: int = SLICE_HOURS) -> str:
    """Return the label of the slice starting at ``boundary``; raise ValueError if misaligned."""
    if width_hours < 1 or 24 % width_hours:
        raise ValueError(f"slices of {width_hours} hours do not divide a day")
    start = to_datetime(boundary)
    if start.hour % width_hours or start.minute or start.second or start.microsecond:
        raise ValueError(f"{start} is not a boundary of {width_hours}-hour slices")
    return f"{start.year:04d}{start:%m%d%H}"


def _slice_hour(timestamp: ColumnOrName, width_hours: int) -> Column:
    return hour(timestamp) - hour(timestamp) % width_hours

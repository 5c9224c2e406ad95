"""Time bucketing helpers. Buckets are epoch-aligned and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    floor,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
)

from cohortlens.functions import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_MINUTE = 60
SECONDS_PER_FIVE_MINUTES = 300
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers without casting to double."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def floor_step(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the last step boundary at or before a timestamp."""
    return floor_div(unix_micros(ts), seconds * MICROS_PER_SECOND)


def ceil_step(ts: ColumnOrName, seconds: int) -> Column:
    """Return the index of the first step boundary at or after a timestamp."""
    return floor_div(
        unix_micros(ts) + (seconds * MICROS_PER_SECOND - 1), seconds * MICROS_PER_SECOND
    )


def step_time(step: ColumnOrName, seconds: int) -> Column:
    """Convert a step index to its timestamp."""
    return timestamp_seconds(as_column(step).cast("long") * seconds)


def window_start(ts: ColumnOrName, seconds: int) -> Column:
    """Return the start of the tumbling window containing a timestamp."""
    return step_time(floor_step(ts, seconds), seconds)


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp_micros(
        unix_micros(ts) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def course_week(day: ColumnOrName) -> Column:
    """Return the week index of a course day. Day -1 falls in week -1."""
    return floor(as_column(day) / 7)

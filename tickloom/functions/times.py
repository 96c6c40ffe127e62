"""Time arithmetic on ``timestamp_ntz`` values that represent UTC.

Several built-ins (``date_trunc``, ``date_format``, ``timestamp_diff``) convert these values
through the session time zone, which shifts them around daylight saving transitions. The helpers
in this module are independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    from_json,
    last_day,
    lit,
    pmod,
    rpad,
    struct,
    timestamp_add,
    to_json,
    translate,
    unix_timestamp,
    when,
)

from tickloom.functions.columns import ColumnLike, as_column

MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_SECONDS_BEFORE_EPOCH = 62_135_596_800
_MAX_EPOCH_SECONDS = 9_000_000_000_000
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d:\d\d"


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO date or timestamp string."""
    return lit(text).cast("timestamp_ntz")


def duration(seconds: int) -> Column:
    """Create an interval literal to add to a timestamp or compare with a timestamp difference."""
    return lit(seconds).cast("interval second")


def epoch_seconds(time: ColumnLike) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    time = as_column(time)
    # Both branches truncate toward zero, so measure pre-epoch times from year 1 to round down.
    pre_epoch_seconds = (
        seconds_between(timestamp_literal("0001-01-01"), time) - _SECONDS_BEFORE_EPOCH
    )
    return when(
        time >= timestamp_literal("1970-01-01"), unix_timestamp(time)
    ).otherwise(pre_epoch_seconds)


def epoch_micros(time: ColumnLike) -> Column:
    """Return microseconds since the Unix epoch."""
    seconds = (as_column(time) - timestamp_literal("1970-01-01")).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("long")


def from_epoch(seconds: ColumnLike) -> Column:
    """Convert epoch seconds to a timestamp, returning null if out of range."""
    seconds = as_column(seconds)
    in_range = seconds.between(-_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return when(
        in_range, timestamp_add("SECOND", seconds, timestamp_literal("1970-01-01"))
    )


def from_micros(micros: ColumnLike) -> Column:
    """Convert epoch microseconds to a timestamp; the inverse of :func:`epoch_micros`."""
    return timestamp_add(
        "MICROSECOND", as_column(micros), timestamp_literal("1970-01-01")
    )


def bucket_start(time: ColumnLike, width: Column | int) -> Column:
    """Floor ``time`` to its half-open, epoch-aligned ``width``-second bucket, as epoch seconds."""
    seconds = epoch_seconds(time)
    return seconds - pmod(seconds, lit(width))


def next_bucket_start(time: ColumnLike, width: Column | int) -> Column:
    """Return the first bucket boundary at or after ``time``, as epoch seconds."""
    return bucket_start(timestamp_add("MICROSECOND", lit(-1), time), width) + width


def seconds_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("long")


def millis_between(start: ColumnLike, end: ColumnLike) -> Column:
    """Return the number of whole milliseconds from ``start`` to ``end``."""
    return ((as_column(end) - as_column(start)) * 1000).cast("long")


def to_calendar_day(time: ColumnLike) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def month_end(time: ColumnLike) -> Column:
    """Return the last day of the timestamp's month, which is used as the month label."""
    return last_day(to_calendar_day(time))


def parse_iso(text: ColumnLike) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date with an optional time and up to six fractional digits."""
    return _parse_if_matches(
        text, rf"{_DATE_PATTERN}([T ]{_TIME_PATTERN}(\.\d{{1,6}})?)?"
    )


def parse_by_pattern(text: ColumnLike, pattern: str) -> Column:
    """Parse with a Spark datetime pattern such as ``dd.MM.yyyy``, returning null on failure."""
    json_record = to_json(struct(as_column(text).alias("time")))
    return from_json(
        json_record, "time timestamp_ntz", {"timestampNTZFormat": pattern}
    )["time"]


def parse_report_time(text: ColumnLike) -> Column:
    """Strictly parse ``YYYY-MM-DD HH:MM:SS``, the format used in performance reports."""
    return _parse_if_matches(text, f"{_DATE_PATTERN} {_TIME_PATTERN}")


def format_iso(time: ColumnLike) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, adding six fractional digits if they are nonzero."""
    text = translate(as_column(time).cast("string"), " ", "T")
    padded = rpad(text, len("YYYY-MM-DDTHH:MM:SS.ffffff"), "0")
    return when(text.contains("."), padded).otherwise(text)


def _parse_if_matches(text: ColumnLike, pattern: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast("timestamp_ntz"))

"""Timestamp parsing, formatting and calendar bucketing. All times are UTC (see `session.configure`)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from storepulse.functions import ColumnOrName, as_column
from storepulse.functions.text import trimmed

# These patterns validate the format, because Spark's cast is much more lenient. The cast then ignores
# surrounding whitespace, parses the value and rejects invalid dates.
_YEAR, _END = r"\A\s*+(?!0000)\d{4}", r"\s*+\z"
_ISO_8601_PATTERN = (
    _YEAR + r"-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?)?" + _END
)
_DELIVERY_TIME_PATTERN = (
    _YEAR + r"(?:-\d\d?-\d\d?[T ]\d\d?:\d\d?:\d\d?|/\d\d?/\d\d? \d\d?:\d\d?)" + _END
)


def iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 date or datetime, returning null if invalid. Values without an offset are UTC."""
    text = as_column(text)
    return F.when(text.rlike(_ISO_8601_PATTERN), text.try_cast("timestamp"))


def delivery_timestamp(text: ColumnOrName, extra_formats: Sequence[str] = ()) -> Column:
    """Parse a timestamp in one of the agreed CSV delivery formats, returning null if none matches.

    The formats are `yyyy-M-d H:m:s`, `yyyy/M/d H:m` and `yyyy-M-dTH:m:s`; date-only values, fractional seconds
    and offsets are rejected. `extra_formats` are fallback Spark datetime patterns, tried in order.
    """
    text = as_column(text)
    with_dashes = F.replace(text, F.lit("/"), F.lit("-"))
    parsed = F.when(
        text.rlike(_DELIVERY_TIME_PATTERN), with_dashes.try_cast("timestamp")
    )
    return F.coalesce(
        parsed,
        *(F.try_to_timestamp(trimmed(text), F.lit(fmt)) for fmt in extra_formats),
    )


def iso_text(time: ColumnOrName, separator: str = "T") -> Column:
    """Format a timestamp as ISO-8601 without an offset. Fractional seconds are included only if nonzero."""
    time = as_column(time).cast("timestamp")
    pattern = f"yyyy-MM-dd'{separator}'HH:mm:ss"
    is_whole_second = F.unix_micros(time) % 1_000_000 == 0
    with_fraction = F.date_format(time, f"{pattern}.SSSSSS")
    return F.when(is_whole_second, F.date_format(time, pattern)).otherwise(
        with_fraction
    )


def date_key(time: ColumnOrName) -> Column:
    """Return the date as a yyyyMMdd integer."""
    return F.year(time) * 10_000 + F.month(time) * 100 + F.dayofmonth(time)


def date_key_to_month(key: ColumnOrName) -> Column:
    """Convert a `date_key` to a yyyyMM integer."""
    return (as_column(key) / 100).cast("int")


def date_of_key(key: ColumnOrName) -> Column:
    """Convert a `date_key` to a date."""
    key = as_column(key)
    return F.make_date(
        (key / 10_000).cast("int"), date_key_to_month(key) % 100, key % 100
    )


def is_weekend(time: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return F.weekday(time) >= 5


def week_start(time: ColumnOrName) -> Column:
    """Return the Monday of the week."""
    return F.trunc(time, "week")


def month_start(time: ColumnOrName) -> Column:
    """Return the first day of the month."""
    return F.trunc(time, "month")


def period_index(time: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the tumbling window of `duration` that contains `time`, counted from the Unix epoch."""
    return F.floor(F.unix_seconds(time) / duration.total_seconds())

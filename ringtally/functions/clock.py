"""Wall-clock timestamp arithmetic that is independent of the session time zone.

``date_trunc``, ``timestampdiff`` and Python ``datetime`` literals all use the session time zone
and give wrong results around DST transitions. These helpers use a ``TIMESTAMP_NTZ`` epoch instead.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    lit,
    make_dt_interval,
    sequence,
    to_date,
    transform,
    unix_timestamp,
    weekday,
    when,
)

from ringtally.functions.numeric import (
    ColumnOrName,
    as_column,
    floor_div,
    truncating_div,
)

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
SECONDS_PER_HOUR = 3600

_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND_SQL = "INTERVAL '0.000001' SECOND"
_TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)
_FRACTION_PATTERN = r"(\.[0-9]{1,6})?"


def timestamp_lit(value: date | datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is interpreted as midnight."""
    return expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def timedelta_to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def to_micros(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the epoch."""
    return truncating_div(
        as_column(timestamp) - expr(_EPOCH_SQL), expr(_MICROSECOND_SQL)
    )


def from_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the epoch to a ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH_SQL) + expr(_MICROSECOND_SQL) * as_column(micros)


def slot_number(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the epoch-aligned slot of ``width`` that contains ``timestamp``."""
    return floor_div(to_micros(timestamp), timedelta_to_micros(width))


def slot_start(slot_index: ColumnOrName, width: timedelta) -> Column:
    """Return the start timestamp for a slot index from :func:`slot_number`."""
    return from_micros(as_column(slot_index) * timedelta_to_micros(width))


def floor_time(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its slot of ``width``, such as the half hour."""
    return slot_start(slot_number(timestamp, width), width)


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to seconds since the epoch, rounding down."""
    timestamp = as_column(timestamp)
    # unix_timestamp is a single division, but it rounds pre-epoch timestamps up.
    return when(timestamp >= expr(_EPOCH_SQL), unix_timestamp(timestamp)).otherwise(
        slot_number(timestamp, SECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the second boundaries crossed from ``start`` to ``end``, e.g. 1 for 00.9 to 01.1."""
    return to_seconds(end) - to_seconds(start)


def week_start(timestamp: ColumnOrName) -> Column:
    """Return the Monday on or before ``timestamp``."""
    day = to_date(timestamp)
    return date_sub(day, weekday(day))


def hourly_sequence(start_date: date, end_date: date) -> Column:
    """Return an array of hourly timestamps covering ``start_date`` to ``end_date``, inclusive."""
    offsets = sequence(lit(0), lit((end_date + DAY - start_date) // HOUR - 1))
    return transform(
        offsets,
        lambda offset: timestamp_lit(start_date) + make_dt_interval(hours=offset),
    )


def parse_time(text: ColumnOrName, allow_fraction: bool = True) -> Column:
    """Strictly parse ``YYYY-MM-DD HH:MM:SS[.ffffff]``, returning null for invalid timestamps."""
    text = as_column(text)
    pattern = rf"\A{_TIMESTAMP_PATTERN}{_FRACTION_PATTERN if allow_fraction else ''}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def get_lookback_start(
    now: datetime | None = None, hours: int = 0, days: int = 0
) -> datetime:
    """Subtract the lookback period from ``now``, which defaults to the local time, read once."""
    return (now or datetime.now()) - timedelta(hours=hours, days=days)


def dates_between(start_date: date, end_date: date) -> list[date]:
    """Return every date from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + offset * DAY for offset in range((end_date - start_date).days + 1)
    ]

"""UTC date and timestamp arithmetic that is independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    format_string,
    lit,
    octet_length,
    pmod,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

# Durations in microseconds, the resolution of a Spark timestamp.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?)?\z"
)


def parse_instant(text: Column) -> Column:
    """Parse an ISO date or timestamp, defaulting to UTC. Return null for any other input.

    A plain cast is too lenient (it accepts ``2024`` or ``10:15``) and would apply the session time
    zone, so the format is validated first and the zone is always made explicit.
    """
    has_zone = text.endswith("Z") | substring(text, -6, 1).isin("+", "-")
    suffix = (
        when(octet_length(text) == 10, "T00:00:00Z").when(has_zone, "").otherwise("Z")
    )
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, suffix).try_cast("timestamp")
    )


def floor_units(instant: Column, unit: int) -> Column:
    """Convert a timestamp to a count of ``unit`` intervals since the Unix epoch, rounding down."""
    micros = unix_micros(instant)
    return call_function("div", micros - pmod(micros, unit), lit(unit))


def ceil_units(instant: Column, unit: int) -> Column:
    """Convert a timestamp to a count of ``unit`` intervals since the Unix epoch, rounding up."""
    micros = unix_micros(instant)
    return call_function("div", micros + pmod(-micros, unit), lit(unit))


def from_units(epoch_units: Column, unit: int) -> Column:
    """Convert a count of ``unit`` intervals since the Unix epoch to a timestamp."""
    return timestamp_micros(epoch_units * unit)


def hour_start(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return from_units(floor_units(instant, HOUR), HOUR)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_units(instant, DAY).cast("int"))


def elapsed(start: Column, end: Column, unit: int) -> Column:
    """Return the duration from ``start`` to ``end`` in ``unit``, including the fractional part."""
    return (unix_micros(end) - unix_micros(start)) / unit


def within_last(instant: Column, hours: float, now: datetime) -> Column:
    """Return true if the timestamp is less than ``hours`` old and not after ``now``."""
    return (instant > now - timedelta(hours=hours)) & (instant <= now)


def minute_text(instant: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm`` in UTC."""
    hour = pmod(floor_units(instant, HOUR), 24)
    minute = pmod(floor_units(instant, MINUTE), 60)
    return concat(
        utc_day(instant).cast("string"), format_string(" %02d:%02d", hour, minute)
    )


def normalize_dates(days: date | Iterable[date]) -> list[date]:
    """Return one or more dates as a sorted, deduplicated list.

    Any other input, such as a string or None, raises ``TypeError``.
    """
    dates = list(days) if isinstance(days, Iterable) else [days]
    if isinstance(days, str) or not all(type(day) is date for day in dates):
        raise TypeError(f"expected one or more dates, not {days!r}")
    return sorted(set(dates))


def days_between(start: date, end: date) -> list[date]:
    """Return all dates from ``start`` to ``end``, inclusive."""
    if end < start:
        raise ValueError(f"the date range {start} to {end} is reversed")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def trailing_dates(end: date, window_days: int) -> list[date]:
    """Return the ``window_days`` consecutive dates up to and including ``end``."""
    return days_between(
        date.fromordinal(max(end.toordinal() - window_days + 1, 1)), end
    )


def trailing_window_dates(end_dates: Iterable[date], window_days: int) -> list[date]:
    """Return the sorted union of the trailing windows that end on each of ``end_dates``."""
    return sorted(
        {day for end in end_dates for day in trailing_dates(end, window_days)}
    )

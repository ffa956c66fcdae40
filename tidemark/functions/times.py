"""Event-time parsing and calendar helpers.

Event times arrive as text. Only the exact form ``yyyy-MM-dd HH:mm:ss`` is an event
time; every other form (ISO ``T``, bare dates, fractions, offsets, one-digit hours,
impossible dates) is null rather than an error, so one bad record never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(text: Column | str, fmt: str = EVENT_TIME_FORMAT) -> Column:
    """Timestamp parsed strictly from ``text`` in the session zone (UTC); null when it does not parse."""
    return F.try_to_timestamp(_col(text), F.lit(fmt))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as a double, microseconds kept."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def whole_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in whole seconds, truncated toward zero, as bigint."""
    micros = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return (micros / F.lit(1_000_000)).cast("bigint")


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of ``ts`` as a date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def iso_week_start(ts: Column | str) -> Column:
    """The Monday that starts the ISO week of ``ts``, as a date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def iso_weekday(ts: Column | str) -> Column:
    """ISO day of week: 1 Monday to 7 Sunday."""
    return ((F.dayofweek(_col(ts)) + F.lit(5)) % F.lit(7) + F.lit(1)).cast("int")

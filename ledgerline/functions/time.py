"""Time conventions.

Three conventions meet in the feeds: ISO-8601 text with an offset and
milliseconds, which is stored as its wall-clock digits (the offset is dropped,
not applied); business dates sent as ``yyyyMMdd`` numbers or text, or ISO
dates; and local report time, a fixed number of hours before the stored UTC
wall-clock with no daylight saving. Every timestamp stays ``timestamp_ntz``
so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(text: Column) -> Column:
    """ISO text to a zone-less timestamp of its first 19 characters.

    ``2025-11-03T18:30:45.999+0400`` becomes ``2025-11-03 18:30:45``. Text that
    does not begin with a whole date and time in this form gives NULL.
    """
    head = F.substring(text, 1, 19)
    written_out = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(written_out, head.try_cast("timestamp_ntz"))


def business_date(text: Column) -> Column:
    """A business date from ``yyyyMMdd`` (number or text) or an ISO date."""
    eight = text.rlike(r"^[0-9]{8}$")
    compact = F.concat_ws(
        "-", F.substring(text, 1, 4), F.substring(text, 5, 2), F.substring(text, 7, 2)
    )
    return F.when(eight, compact.try_cast("date")).otherwise(
        F.substring(text, 1, 10).try_cast("date")
    )


def local_time(ts: Column, offset_hours: int) -> Column:
    """Local report time: the stored UTC wall-clock minus a fixed offset."""
    return ts - F.make_dt_interval(F.lit(0), F.lit(offset_hours))


def seconds_of_day(ts: Column) -> Column:
    """Whole seconds since midnight of a timestamp's own date."""
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def week_start(d: Column) -> Column:
    """The Monday on or before a date (``dayofweek`` counts Sunday as 1)."""
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")

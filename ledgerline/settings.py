"""Report and extraction parameters.

All constants of the pipeline are parameters with these defaults: the brand
that marks grocery stores and selects the mart, the fixed offset from the
feed's UTC wall-clock to local report time, the offset used to format API
request windows, the first day of the reporting calendar, and the shift and
daypart bounds (seconds since midnight, both ends included).
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def hms(text: str) -> int:
    """``"HH:MM:SS"`` as seconds since midnight."""
    h, m, s = (int(p) for p in text.split(":"))
    return h * 3600 + m * 60 + s


@dataclass(frozen=True)
class Settings:
    brand: str = "Juniper Mart"
    # Local report time is the feed's UTC wall-clock minus this many hours.
    local_offset_hours: int = 7
    # Offset appended to formatted request window bounds.
    window_offset: str = "+0400"
    calendar_start: dt.date = dt.date(2024, 9, 1)
    run_date: dt.date = dt.date(2025, 10, 31)
    # Shift bounds on local clock times.
    morning_in: tuple[int, int] = (hms("00:00:00"), hms("12:00:00"))
    morning_out: tuple[int, int] = (hms("13:00:00"), hms("16:00:00"))
    evening_in: tuple[int, int] = (hms("14:00:00"), hms("15:00:00"))
    evening_out_from: int = hms("20:00:00")
    # Dayparts on local opening time.
    lunch: tuple[int, int] = (hms("11:00:00"), hms("14:00:00"))
    dinner: tuple[int, int] = (hms("17:00:00"), hms("22:00:00"))
    grocery_type: str = "GROCERY"
    restaurant_type: str = "RESTAURANT"

    def with_run_date(self, run_date: dt.date) -> "Settings":
        from dataclasses import replace

        return replace(self, run_date=run_date)


DEFAULT = Settings()

"""Column expressions: time conventions, validity filters and flags."""

from ledgerline.functions.time import (
    business_date,
    local_time,
    month_start,
    seconds_of_day,
    wall_clock,
    week_start,
)
from ledgerline.functions.flags import (
    business_type,
    daypart,
    evening_shift,
    in_brand,
    is_true,
    morning_shift,
    not_deleted,
    not_true,
    valid_order,
)

__all__ = [
    "business_date",
    "local_time",
    "month_start",
    "seconds_of_day",
    "wall_clock",
    "week_start",
    "business_type",
    "daypart",
    "evening_shift",
    "in_brand",
    "is_true",
    "morning_shift",
    "not_deleted",
    "not_true",
    "valid_order",
]

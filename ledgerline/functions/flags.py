"""Validity filters, shift and daypart flags, business classification.

Flags are plain booleans. A NULL input never makes a row valid: a filter
written as ``is_true(...)`` drops NULLs exactly like SQL ``WHERE`` does, and a
flag column is coalesced to ``false``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerline.functions.time import seconds_of_day
from ledgerline.settings import DEFAULT, Settings


def is_true(c: Column) -> Column:
    """``c`` as a non-null boolean: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def not_deleted(prefix: str = "") -> Column:
    """Filter: ``deleted`` is false; NULL is dropped.

    Written as plain comparisons (no ``coalesce``) so the predicate is pushed
    into the Parquet scan; as a ``where`` it drops NULL like SQL does.
    """
    return F.col(f"{prefix}deleted") == F.lit(False)


def valid_order(prefix: str = "") -> Column:
    """Filter: not deleted, no void date, not created in test mode.

    A NULL ``deleted`` or ``createdInTestMode`` makes the order invalid; the
    order's ``voided`` flag is deliberately not tested. Used as a value, wrap
    it in ``is_true``.
    """
    p = prefix
    return (
        (F.col(f"{p}deleted") == F.lit(False))
        & F.col(f"{p}voidDate").isNull()
        & (F.col(f"{p}createdInTestMode") == F.lit(False))
    )


def not_true(c: Column) -> Column:
    """Filter: ``c`` is false or NULL (pushable into the scan)."""
    return c.isNull() | (c == F.lit(False))


def _between(secs: Column, bounds: tuple[int, int]) -> Column:
    return secs.between(bounds[0], bounds[1])


def morning_shift(hours: Column, clock_in: Column, clock_out: Column,
                  s: Settings = DEFAULT) -> Column:
    """Worked a morning shift.

    At least one whole hour, and clock-in in the morning-in bounds or
    clock-out in the morning-out bounds, inclusive. NULL hours give false; a
    NULL clock-out only fails its own test.
    """
    cond = (F.floor(hours) != 0) & (
        is_true(_between(seconds_of_day(clock_in), s.morning_in))
        | is_true(_between(seconds_of_day(clock_out), s.morning_out))
    )
    return is_true(cond)


def evening_shift(hours: Column, clock_in: Column, clock_out: Column,
                  s: Settings = DEFAULT) -> Column:
    """Worked an evening shift.

    At least one whole hour, and clock-in in the evening-in bounds, or
    clock-out at or after the evening-out time, or clock-out on the day after
    clock-in.
    """
    out_secs = seconds_of_day(clock_out)
    next_day = F.to_date(clock_out) == F.date_add(F.to_date(clock_in), 1)
    cond = (F.floor(hours) != 0) & (
        is_true(_between(seconds_of_day(clock_in), s.evening_in))
        | is_true(out_secs >= s.evening_out_from)
        | is_true(next_day)
    )
    return is_true(cond)


def daypart(opened_local: Column, s: Settings = DEFAULT) -> Column:
    """``lunch``, ``dinner`` or ``other`` by local opening time."""
    secs = seconds_of_day(opened_local)
    return (
        F.when(_between(secs, s.lunch), F.lit("lunch"))
        .when(_between(secs, s.dinner), F.lit("dinner"))
        .otherwise(F.lit("other"))
    )


def business_type(name: Column, s: Settings = DEFAULT) -> Column:
    """Grocery when the lower-cased name contains the brand, else restaurant.

    A NULL name is a restaurant.
    """
    return F.when(
        is_true(F.lower(name).contains(s.brand.lower())), F.lit(s.grocery_type)
    ).otherwise(F.lit(s.restaurant_type))


def in_brand(name: Column, s: Settings = DEFAULT) -> Column:
    """Name starts with the brand, ignoring case; NULL names are excluded."""
    return is_true(F.lower(name).startswith(s.brand.lower()))

"""Hand-derived cases for the curated tables: shift flags, tickets, items, brands.

All rows are made up for the tests. Times are given in local time and stored
seven hours later, as the feed's UTC wall-clock.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from ledgerline.settings import Settings
from ledgerline.specs import ORDER_CHECK_SELECTIONS, ORDER_CHECKS, POS_ORDERS

DAY = dt.date(2025, 11, 3)
S = Settings(brand="Acme Mart", calendar_start=dt.date(2025, 11, 2), run_date=dt.date(2025, 11, 4))


def stored(local: str | None, day_offset: int = 0) -> dt.datetime | None:
    if local is None:
        return None
    t = dt.datetime.combine(DAY + dt.timedelta(days=day_offset), dt.time.fromisoformat(local))
    return t + dt.timedelta(hours=7)


def frame(spark, spec, rows):
    names = spec.names
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], spec.schema())


STAMP = {"restaurant_external_id": "b1", "restaurant_name": "Acme Mart - North", "restaurant_address": "1 Main St"}

# id, in, out (days later), hours, morning, evening
SHIFTS = [
    ("t01", "09:00:00", ("13:00:00", 0), "4", True, False),
    ("t02", "12:00:00", ("17:00:00", 0), "5", True, False),
    ("t03", "12:00:01", ("17:00:00", 0), "5", False, False),
    ("t04", "12:30:00", ("16:00:00", 0), "3.5", True, False),
    ("t05", "14:00:00", ("16:00:00", 0), "2", True, True),
    ("t06", "15:00:00", ("19:59:59", 0), "5", False, True),
    ("t07", "15:00:01", ("19:59:59", 0), "5", False, False),
    ("t08", "16:00:00", ("20:00:00", 0), "4", False, True),
    ("t09", "18:00:00", ("01:00:00", 1), "7", False, True),
    ("t10", "10:00:00", ("21:00:00", 0), "8", True, True),
    ("t11", "09:00:00", ("09:59:00", 0), "0.99", False, False),
    ("t12", "09:00:00", None, "2", True, False),
    ("t13", "09:00:00", ("13:00:00", 0), None, False, False),
    ("t14", "18:00:00", ("01:00:00", 2), "8", False, False),
    ("t15", "00:30:00", ("04:00:00", 0), "3.5", True, False),
]


def shift_rows():
    rows = []
    for tid, cin, out, hours, _, _ in SHIFTS:
        rows.append({
            "time_entry_id": tid, "employee_id": "e1", "job_id": "j1", "businessDate": DAY,
            "inDate": stored(cin), "outDate": stored(*out) if out else None,
            "regularHours": Decimal(hours) if hours else None, "hourlyWage": Decimal("10.00"),
            "deleted": False, **STAMP,
        })
    return rows


def holidays(spark, dates):
    return spark.createDataFrame([(d,) for d in dates], "holiday_date date")


ORDERS = [
    # id, opened, flags, checks
    ("o1", "11:00:00", {}, [("10", "1", "11")]),
    ("o2", "14:00:00", {}, [("20", "2", "22"), ("20", "2", "22")]),
    ("o3", "14:00:01", {}, [("5", "0.5", "5.5"), ("30", "3", "33")]),
    ("o4", "22:00:00", {}, []),
    ("o5", "12:00:00", {"deleted": True}, [("1", "0", "1")]),
    ("o6", "12:00:00", {"voidDate": stored("12:30:00")}, [("1", "0", "1")]),
    ("o7", "12:00:00", {"createdInTestMode": None}, [("1", "0", "1")]),
    ("o8", "17:00:00", {"voided": True}, [("8", "0.5", "8.5")]),
]


def order_frames(spark, address="1 Main St", copies=1):
    orders, checks = [], []
    for oid, opened, flags, cks in ORDERS:
        row = {"order_id": oid, "openedDate": stored(opened), "deleted": False, "createdInTestMode": False,
               "voided": False, **STAMP, "restaurant_address": address}
        row.update(flags)
        orders.append(row)
        for i, (a, t, tot) in enumerate(cks):
            checks.append({"check_id": f"{oid}-c{i}", "order_id": oid, "amount": Decimal(a),
                           "taxAmount": Decimal(t), "totalAmount": Decimal(tot)})
    return frame(spark, POS_ORDERS, orders * copies), frame(spark, ORDER_CHECKS, checks * copies)


def item_frame(spark, copies=1):
    items = [
        ("i1", "o1", "10", "1", "2", False),
        ("i2", "o2", "20", None, "1", False),
        ("i3", "o3", "5", "0.5", "1", True),
        ("i4", "o5", "1", "0", "1", False),
        ("i5", "unknown", "1", "0", "1", False),
    ]
    rows = [{"selection_id": i, "order_id": o, "price": Decimal(p), "tax": Decimal(t) if t else None,
             "quantity": Decimal(q), "voided": v, "displayName": i} for i, o, p, t, q, v in items]
    return frame(spark, ORDER_CHECK_SELECTIONS, rows * copies)


def test_brand_type_and_mart(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions import business_type, in_brand

    names = spark.createDataFrame(
        [("Acme Mart - North",), ("ACME MART 2",), ("The Acme Mart",), ("Bistro",), (None,)], "n string"
    )
    got = [(r.n, r.t, r.m) for r in names.select(
        "n", business_type(F.col("n"), S).alias("t"), in_brand(F.col("n"), S).alias("m")).collect()]
    assert got == [
        ("Acme Mart - North", "GROCERY", True), ("ACME MART 2", "GROCERY", True),
        ("The Acme Mart", "GROCERY", False), ("Bistro", "RESTAURANT", False), (None, "RESTAURANT", False),
    ]

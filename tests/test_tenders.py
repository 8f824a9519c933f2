"""Payments, modifiers and declared feeds on hand-made pages with worked-out results.

All orders, payments and cash entries here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from ledgerline import entrypoints as ep
from ledgerline.operators.sinks import replace_view
from ledgerline.plans import jobs, tenders
from ledgerline.plans.quality import unreadable_times
from ledgerline.plans.sql import load
from ledgerline.sources import landed
from ledgerline.sources.windows import windows_to_refetch
from ledgerline.specs import CASH_ENTRY_FEED
from ledgerline.warehouse import Warehouse
from tests.compare import assert_same

DAY = dt.date(2025, 10, 1)
PAGE = ("request_id long, business_id string, feed string, extract_date date, page int, http_status int, "
        "fetched_at timestamp_ntz, payload string")


def pages(spark, *rows):
    """Stored pages of (request, business, feed, page, status, documents or text), all of one day."""
    return spark.createDataFrame(
        [(r, b, f, DAY, p, status, dt.datetime(2025, 11, 1, r % 24), body if isinstance(body, str) else json.dumps(body))
         for r, b, f, p, status, body in rows], PAGE)


def order(guid, *checks, modified="2025-10-01T20:00:00.000+0000", **more):
    return {"guid": guid, "openedDate": "2025-10-02T03:00:00.000+0000", "modifiedDate": modified, "deleted": False,
            "createdInTestMode": False, "checks": list(checks)} | more


def check(guid, total, *payments):
    return {"guid": guid, "amount": total - 1, "taxAmount": 1, "totalAmount": total, "payments": list(payments)}


def paid(guid, amount, kind="CREDIT", tip=None, status="CAPTURED", refund=None):
    return {"guid": guid, "type": kind, "amount": amount, "tipAmount": tip, "paymentStatus": status, "refund": refund,
            "paidBusinessDate": 20251001}


def tender_pages(spark):
    fine = order("o1", check("c1", 20.5, paid("p1", 12.5, tip=2), paid("p2", 8, "CASH"), paid("p3", 5, status="VOIDED")),
                 check("c2", 10))
    before = order("o2", check("c3", 30, paid("p4", 30)), modified="2025-10-01T10:00:00.000+0000")
    refunded = order("o2", check("c3", 30, paid("p4", 30, refund={"refundAmount": 30, "tipRefundAmount": 1.5})))
    gone = order("o3", check("c4", 99, paid("p5", 99)), deleted=True)
    void = order("o4", check("c5", 7), voidDate="2025-10-01T21:00:00.000+0000")
    over = order("o5", check("c6", 5, paid("p6", 6, None, status=None)), openedDate="soon")
    return pages(
        spark, (1, "b1", "orders", 1, 200, [fine, refunded, gone]), (1, "b1", "orders", 2, 200, []),
        (2, "b1", "orders", 1, 200, [before, void, over, {"checks": [check("lost", 1)]}]), (2, "b1", "orders", 2, 200, []),
        (3, "b1", "orders", 1, 503, "{}"))


def test_payments_of_the_newest_documents(spark):
    orders = tenders.newest_orders(landed.landed_documents(tender_pages(spark)))
    found = {r.payment_id: r for r in tenders.payments(orders).collect()}
    assert set(found) == {"p1", "p2", "p3", "p4", "p5", "p6"}
    p = found["p4"]
    assert (p.check_id, p.order_id, p.business_date, p.paid_date, p.refund, p.tip_refund) == (
        "c3", "o2", DAY, DAY, D("30.00"), D("1.50"))
    assert (found["p1"].tip, found["p2"].tip, found["p6"].payment_type, found["p6"].business_date) == (D(2), None, None, None)


def test_reconciliation_and_journal(spark):
    orders = tenders.newest_orders(landed.landed_documents(tender_pages(spark)))
    checks = tenders.check_tenders(orders)
    days = {r.business_date: tuple(r)[2:] for r in tenders.reconciliation(checks).collect()}
    assert days == {DAY: (3, D("60.50"), D("50.50"), D(2), D(30), D(-10), 1), None: (1, D(5), D(6), D(0), D(0), D(1), 1)}
    assert {r.check_id: r.difference for r in tenders.unbalanced_checks(checks).collect()} == {"c2": D(-10), "c6": D(1)}
    entries = {(r.business_date, r.account, r.payment_type): r.amount
               for r in tenders.journal(checks, tenders.tender_totals(orders)).collect()}
    assert entries == {
        (DAY, "sales", None): D("-57.50"), (DAY, "tax", None): D(-3), (DAY, "tips", None): D(-2), (DAY, "refunds", None): D("31.50"),
        (DAY, "over_short", None): D(10), (DAY, "tender", "CREDIT"): D("13.00"), (DAY, "tender", "CASH"): D(8),
        (None, "sales", None): D(-4), (None, "tax", None): D(-1), (None, "tips", None): D(0), (None, "refunds", None): D(0),
        (None, "over_short", None): D(-1), (None, "tender", None): D(6)}
    for day in (DAY, None):
        assert sum(a for k, a in entries.items() if k[0] == day) == 0


def test_modifiers_of_any_depth(spark):
    def nested(depth):
        return [{"guid": f"m{depth}", "displayName": f"Level {depth}", "price": depth, "quantity": 1, "modifiers": nested(depth + 1)},
                {"guid": f"n{depth}", "displayName": {"odd": 1}, "modifiers": None}] if depth <= 7 else []

    line = {"guid": "s1", "modifiers": nested(1), "voided": True}
    doc = order("o1", {"guid": "c1", "selections": [line, {"guid": "s2"}]}, {"guid": "c2", "selections": None})
    orders = tenders.newest_orders(landed.landed_documents(pages(spark, (1, "b", "orders", 1, 200, [doc]), (1, "b", "orders", 2, 200, []))))
    found = {r.modifier_id: r for r in tenders.modifiers(orders).collect()}
    assert {i: (r.depth, r.parent_id) for i, r in found.items()} == {
        f"{k}{d}": (d, f"m{d - 1}" if d > 1 else "s1") for d in range(1, 8) for k in "mn"}
    assert {r.selection_id for r in found.values()} == {"s1"}
    assert (found["m3"].modifier_name, found["m3"].price, found["n3"].modifier_name) == ("Level 3", D(3), None)


def test_feed_loads_from_its_declaration(spark):
    wh = Warehouse.scratch(spark)
    shops = spark.createDataFrame([("b1", "One", "One", None)], "external_id string, name_simple string, name string, address string")
    entry = {"guid": "e1", "amount": "3.10", "date": "2025-10-01T10:00:00.000Z", "approved": True, "type": ["x"], "employee1": {"guid": "w1"},
             "employee2": {}, "extra": 1}
    landed_pages = pages(
        spark, (1, "b1", "cash_entries", 1, 200, [entry]), (1, "b1", "cash_entries", 2, 200, [entry | {"guid": "e2", "date": "2025-10-01"}]),
        (1, "b1", "cash_entries", 3, 200, []), (1, "b1", "cash_entries", 4, 200, [entry]), (2, "b2", "cash_entries", 1, 200, "[{}"))
    for _ in range(2):
        assert jobs.load_feed(landed_pages, shops, wh, CASH_ENTRY_FEED).first() == ("cash_entries", 2)
    rows = {r.cash_entry_id: r for r in wh.read_loaded(CASH_ENTRY_FEED.table).collect()}
    assert set(rows) == {"e1", "e2"}
    e = rows["e1"]
    assert (e.amount, e.date, e.type, e.employee_id, e.approver_id, e.restaurant_name, e.restaurant_address, e.extract_date) == (
        D("3.10"), dt.datetime(2025, 10, 1, 10), None, "w1", None, "One", None, DAY)
    assert rows["e2"].date is None
    logged = spark.read.parquet(wh.path("log", "unreadable_times")).select("request_id", "column_name", "filled", "unreadable")
    assert [tuple(r) for r in logged.distinct().collect()] == [(1, "date", 2, 1)]
    assert [r.request_id for r in spark.read.parquet(wh.path("quarantine", "rejected_requests")).collect()] == [2]


def test_unreadable_times_are_counted_where_they_stand(spark):
    doc = order("o1", check("c1", 1) | {"openedDate": "2025", "closedDate": 20251001, "selections": [
        {"createdDate": "2025-10-01 10:00:00"}, {"createdDate": "2025-10-01T10:00:00"}, {"createdDate": None}]}, inDate="not a time of orders")
    docs = landed.landed_documents(pages(
        spark, (1, "b", "orders", 1, 200, [doc, order("o2", paidDate="", voidDate={"a": 1})]), (1, "b", "orders", 2, 200, []),
        (2, "b", "time_entries", 1, 200, [{"inDate": "2025-02-30T10:00:00", "outDate": True}])))
    assert {tuple(r) for r in unreadable_times(docs).collect()} == {
        (1, "order_checks", "openedDate", 1, 1), (1, "order_checks", "closedDate", 1, 1), (1, "pos_orders", "paidDate", 1, 1),
        (1, "order_check_selections", "createdDate", 2, 1), (2, "time_entries", "inDate", 1, 1), (2, "time_entries", "outDate", 1, 1)}


@pytest.mark.parametrize("body", ['[{"guid": "a"}] oops', "[1] [2]", "[1], [2]", "[1]]", '[1], "end of page"]', "1, [2]", "", "{}", "null"])
def test_body_that_is_not_one_array_is_rejected(spark, body):
    page = pages(spark, (1, "b", "employees", 1, 200, body), (2, "b", "employees", 1, 200, ' [{"guid": "a"}]\n'))
    assert [r.request_id for r in landed.rejected_requests(page).collect()] == [1]
    assert [r.request_id for r in landed.read_landed_pages(page).collect()] == [2]


def test_windows_that_need_another_request(spark):
    shops = spark.createDataFrame([("b1",), ("b2",)], "external_id string")
    page = pages(spark, (1, "b1", "orders", 1, 500, "{}"), (2, "b1", "orders", 1, 429, "{}"), (3, "b2", "orders", 1, 500, "{}"),
                 (4, "b2", "orders", 1, 200, []), (5, "b1", "employees", 1, 200, []))
    found = {(r.business_id, r.feed): (r.attempts, r.last_fetched) for r in windows_to_refetch(page, shops).collect()}
    assert found == {("b1", "orders"): (2, dt.datetime(2025, 11, 1, 2)), ("b1", "time_entries"): (0, None), ("b2", "time_entries"): (0, None)}
    assert windows_to_refetch(page.limit(0), shops).count() == 0


def test_view_is_redefined(spark):
    replace_view(spark.range(3), "vw_made_up")
    replace_view(spark.range(5).selectExpr("id * 2 AS twice"), "vw_made_up")
    assert spark.sql("SELECT sum(twice) AS s FROM vw_made_up").first().s == 20


def _store(spark, folder, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_deleted_time_entry_stays_deleted(spark, tmp_path):
    wh = Warehouse.scratch(spark)
    shops = spark.createDataFrame([("b1", "One", "One", None)], "external_id string, name_simple string, name string, address string")
    kept = {"guid": "t2", "modifiedDate": "2025-10-01T10:00:00", "deleted": None}
    old = {"guid": "t1", "modifiedDate": "2025-10-01T10:00:00", "deleted": False}
    gone = old | {"modifiedDate": "2025-10-02T10:00:00", "deleted": True}
    back = old | {"modifiedDate": "2025-10-03T10:00:00"}

    def merge(name, *docs):
        staged = spark.createDataFrame([], Warehouse._loaded_schema(wh, "time_entries")).drop("extract_date", "load_business_id")
        folder = _store(spark, tmp_path / name, businesses=shops, time_entries=staged,
                        api_responses=pages(spark, (1, "b1", "time_entries", 1, 200, list(docs))))
        return sorted(r.time_entry_id for r in ep.current_time_entries(spark, folder, wh).collect())

    assert merge("first", old, gone, kept) == ["t2"]
    assert merge("second", old) == ["t2"]
    assert merge("third", back) == ["t1", "t2"]


def test_names_are_restated_once(spark, odd_dir):
    wh = Warehouse.scratch(spark, staging_base=odd_dir)
    shops = spark.read.parquet(f"{odd_dir}/businesses.parquet")
    holidays = spark.read.parquet(f"{odd_dir}/holidays.parquet")
    first = {r.table_name: r for r in jobs.restate_business_names(shops, holidays, wh).collect()}
    again = {r.table_name: r for r in jobs.restate_business_names(shops, holidays, wh).collect()}
    assert first["pos_orders"].restated > 0 and again["pos_orders"].restated == again["time_entries"].restated == 0
    assert {t: r.row_count for t, r in first.items()} == {t: r.row_count for t, r in again.items()}
    names = wh.read_staging("pos_orders").join(shops.withColumnRenamed("external_id", "restaurant_external_id"), "restaurant_external_id")
    assert names.where("NOT (restaurant_name <=> name AND restaurant_address <=> address)").count() == 0

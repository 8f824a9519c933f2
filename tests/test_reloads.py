"""Loads and merges into a warehouse that already holds earlier ones.

All pages, orders and employees here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from ledgerline import entrypoints as ep
from ledgerline.operators.sinks import replace_table
from ledgerline.plans import forecast, jobs, labour
from ledgerline.warehouse import Warehouse
from tests.compare import assert_same

DAY, NEXT = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
PAGE = ("request_id long, business_id string, feed string, extract_date date, page int, http_status int, "
        "fetched_at timestamp_ntz, payload string")


def _pages(spark, *requests):
    """Requests of (id, business, feed, day, documents), each in one page and an empty one."""
    rows = []
    for number, business, feed, day, docs in requests:
        for page, body in enumerate([docs, []] if docs else [[]], 1):
            rows.append((number, business, feed, day, page, 200, dt.datetime(2025, 11, 1), json.dumps(body)))
    return spark.createDataFrame(rows, PAGE)


def _businesses(spark):
    return spark.createDataFrame(
        [("b1", "One", "One", "Street 1"), ("b2", "Two", "Two", None)],
        "external_id string, name_simple string, name string, address string")


def _order(guid, checks=1, lines=1, day="2025-10-01", amount=10.0):
    return {"guid": guid, "openedDate": f"{day}T19:30:00.000+0000", "modifiedDate": f"{day}T20:00:00.000+0000",
            "deleted": False, "createdInTestMode": False, "voided": False, "checks": [
                {"guid": f"{guid}-c{i}", "amount": amount, "taxAmount": 1.0, "totalAmount": amount + 1,
                 "selections": [{"guid": f"{guid}-c{i}-s{k}", "price": amount} for k in range(lines)]}
                for i in range(checks)]}


def _ids(wh, name, key):
    return sorted(r[0] for r in wh.read_staging(name).select(key).collect())


def test_reload_leaves_exactly_the_new_rows(spark):
    wh, shops = Warehouse.scratch(spark), _businesses(spark)
    jobs.ingest_orders(_pages(spark, (1, "b1", "orders", DAY, [_order("o1", checks=2)]),
                              (2, "b1", "orders", NEXT, [_order("o2")]), (3, "b2", "orders", NEXT, [_order("o3")])), shops, wh)
    counts = jobs.ingest_orders(_pages(spark, (4, "b1", "orders", DAY, [_order("o1", checks=0)]),
                                       (5, "b1", "orders", NEXT, [])), shops, wh)
    assert {r.table_name: r.rows_written for r in counts.collect()} == {
        "pos_orders": 1, "order_checks": 0, "order_check_selections": 0}
    assert _ids(wh, "pos_orders", "order_id") == ["o1", "o3"]
    assert _ids(wh, "order_checks", "check_id") == ["o3-c0"]
    assert _ids(wh, "order_check_selections", "selection_id") == ["o3-c0-s0"]


def test_emptied_time_entry_day(spark):
    wh, shops = Warehouse.scratch(spark), _businesses(spark)
    jobs.ingest_time_entries(_pages(spark, (1, "b1", "time_entries", DAY, [{"guid": "t1"}])), shops, wh)
    counts = jobs.ingest_time_entries(_pages(spark, (2, "b1", "time_entries", DAY, [])), shops, wh)
    assert [r.rows_written for r in counts.collect()] == [0]
    assert _ids(wh, "time_entries", "time_entry_id") == []


def test_backfill_reports_only_feeds_that_were_loaded(spark):
    wh, shops = Warehouse.scratch(spark), _businesses(spark)
    jobs.ingest_time_entries(_pages(spark, (1, "b1", "time_entries", DAY, [{"guid": "t1"}])), shops, wh)
    out = jobs.backfill_windows(_pages(spark, (2, "b1", "orders", DAY, [_order("o1", lines=3)])), shops, wh)
    assert sorted((r.table_name, r.row_count) for r in out.collect()) == [
        ("order_check_selections", 3), ("order_checks", 1), ("pos_orders", 1)]


def test_employee_reload_replaces_jobs_of_loaded_businesses(spark):
    wh, shops = Warehouse.scratch(spark), _businesses(spark)
    worker = lambda guid, *held: {"guid": guid, "jobReferences": [{"guid": j} for j in held]}
    jobs.ingest_employees(_pages(spark, (1, "b1", "employees", DAY, [worker("e1", "j1")]),
                                 (2, "b2", "employees", DAY, [worker("e2", "j2")])), shops, wh)
    counts = jobs.ingest_employees(_pages(spark, (3, "b1", "employees", NEXT, [worker("e3")])), shops, wh)
    assert {r.table_name: r.rows_written for r in counts.collect()} == {"employee": 1, "employee_job_ref": 0}
    stored = lambda name: sorted(r.employee_id for r in spark.read.parquet(wh.staging_path(name)).collect())
    assert stored("employee") == ["e2", "e3"]
    assert stored("employee_job_ref") == ["e2"]


def test_load_reads_only_its_own_days(spark):
    wh, shops = Warehouse.scratch(spark), _businesses(spark)
    jobs.ingest_orders(_pages(spark, (1, "b1", "orders", DAY, [_order("o1")]), (2, "b1", "orders", NEXT, [_order("o2")])), shops, wh)
    rows = wh.read_loaded("pos_orders").where(F.col("extract_date").isin([DAY]))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(extract_date" in plan and "2025-10-01" in plan


def test_failed_replacement_keeps_the_old_table(spark):
    path = Warehouse.scratch(spark).path("curated", "figures")
    replace_table(spark.range(3), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(9).where(F.raise_error(F.lit("made to fail")).isNull()), path)
    assert spark.read.parquet(path).count() == 3
    assert replace_table(spark.read.parquet(path).where("id > 1"), path).collect() == [(2,)]
    assert replace_table(spark.read.parquet(path).where("id > 5"), path).columns == ["id"]
    assert spark.read.parquet(path).count() == 0


def test_quarantine_keeps_a_rejected_request_once(spark):
    wh = Warehouse.scratch(spark)
    bad = _pages(spark, (1, "b1", "orders", DAY, [])).withColumn("http_status", F.lit(500))
    jobs.quarantine(bad, wh)
    assert spark.read.parquet(jobs.quarantine(bad, wh)).count() == 1


def test_landed_row_wins_a_tie_in_any_merge(spark):
    row = "id string, modifiedDate int, note string"
    make = lambda *rows: spark.createDataFrame(rows, row)
    cols = ["id", "modifiedDate", "note"]
    none = make()
    first = jobs.merge_current(None, make(("a", 1, "staged")), none, "id", cols)
    second = jobs.merge_current(first, make(("a", 1, "staged")), make(("a", 1, "landed")), "id", cols)
    third = jobs.merge_current(second, make(("a", 1, "staged")), none, "id", cols)
    assert [r.note for r in third.collect()] == ["landed"]


def test_employees_missing_from_new_pages_stay(spark, tmp_path):
    wh = Warehouse.scratch(spark)
    worker = lambda guid, job, hour: {"guid": guid, "firstName": guid, "deleted": False, "jobReferences": [{"guid": job}],
                                      "modifiedDate": f"2025-10-01T{hour}:00:00.000+0000"}

    def merge(name, *docs):
        folder = tmp_path / name
        _businesses(spark).write.parquet(f"{folder}/businesses.parquet")
        _pages(spark, (1, "b1", "employees", DAY, list(docs))).write.parquet(f"{folder}/api_responses.parquet")
        return {(r.employee_id, r.modified.hour, r.jobs) for r in ep.current_employees(spark, str(folder), wh).collect()}

    merge("first", worker("e1", "j1", 10), worker("e2", "j1", 10))
    assert merge("second", worker("e2", "j2", 12), worker("e3", "j1", 10)) == {("e1", 10, 1), ("e2", 12, 2), ("e3", 10, 1)}


def test_hours_open_do_not_depend_on_the_session_time_zone(spark):
    entry = spark.sql("""SELECT 't1' AS time_entry_id, 'e1' AS employee_id, 'b1' AS restaurant_external_id,
        TIMESTAMP_NTZ '2025-10-31 12:00:00' AS inDate, CAST(NULL AS TIMESTAMP_NTZ) AS outDate""")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert [r.hours_open for r in labour.open_time_entries(entry).collect()] == [19.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_labour_forecast_keeps_hours_without_sales(spark):
    # Two Fridays with two staff hours at 9 before opening and sales of 100 at 12.
    facts = spark.sql("""SELECT 'b1' AS business_id, d AS business_date, 100.0 AS net_sales,
        CAST(d AS TIMESTAMP_NTZ) + INTERVAL 12 HOURS AS opened_local
        FROM VALUES (DATE '2025-10-24'), (DATE '2025-10-31') AS t(d)""")
    staff = spark.sql("""SELECT 'b1' AS business_id, d AS slot_date, 9 AS hour, 2.0D AS staff_hours
        FROM VALUES (DATE '2025-10-24'), (DATE '2025-10-31') AS t(d)""")
    got = {(r.forecast_date, r.hour): r for r in forecast.labor_demand_forecast(facts, staff).collect()}
    friday = dt.date(2025, 11, 7)
    assert set(got) == {(d, h) for d in (friday, dt.date(2025, 11, 14)) for h in (9, 12)}
    assert got[friday, 9].predicted_staff_hours == pytest.approx(2 * got[friday, 12].predicted_sales / 100)
    assert got[friday, 9].predicted_staff_hours > 0

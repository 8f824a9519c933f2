"""Load jobs, refreshes and current-state merges."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline import entrypoints as ep
from ledgerline.plans.sql import load
from ledgerline.sources.tables import Tables
from ledgerline.warehouse import Warehouse
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck

SQL_NAMES = [
    "current_orders", "current_time_entries", "current_employees", "ingest_orders",
    "ingest_time_entries", "ingest_employees", "backfill_windows",
]


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    got = getattr(ep, name)(spark, d)
    assert_same(spark_rows(got), duck_rows(duck(d), load(name)))


def _staging_rows(wh):
    return {n: sorted(map(tuple, wh.read_staging(n).collect()), key=repr)
            for n in ("pos_orders", "order_checks", "order_check_selections", "time_entries")}


def test_ingest_rerun_changes_nothing(spark, sf_dir):
    wh = Warehouse.scratch(spark, staging_base=sf_dir)
    ep.ingest_orders(spark, sf_dir, wh)
    ep.ingest_time_entries(spark, sf_dir, wh)
    first = _staging_rows(wh)
    ep.ingest_orders(spark, sf_dir, wh)
    ep.ingest_time_entries(spark, sf_dir, wh)
    assert _staging_rows(wh) == first
    ep.backfill_windows(spark, sf_dir, wh)
    assert _staging_rows(wh) == first


def test_backfill_touches_only_listed_windows(spark, sf_dir):
    wh = Warehouse.scratch(spark, staging_base=sf_dir)
    api = Tables(spark, sf_dir).api_responses
    one = api.where("feed = 'orders'").select("business_id", "extract_date").first()
    out = ep.backfill_windows(spark, sf_dir, wh, one.extract_date, one.extract_date, [one.business_id])
    keys = {(r.business_id, r.extract_date) for r in out.collect()}
    assert keys == {(one.business_id, one.extract_date)}
    loaded = wh.read_loaded("pos_orders").select("load_business_id", "extract_date").distinct().collect()
    assert {(r[0], r[1]) for r in loaded} == keys


def test_merges_are_idempotent(spark, sf_dir):
    wh = Warehouse.scratch(spark, staging_base=sf_dir)
    a = sorted(map(tuple, ep.current_orders(spark, sf_dir, wh).collect()), key=repr)
    b = sorted(map(tuple, ep.current_orders(spark, sf_dir, wh).collect()), key=repr)
    assert a == b
    a = sorted(map(tuple, ep.current_time_entries(spark, sf_dir, wh).collect()), key=repr)
    b = sorted(map(tuple, ep.current_time_entries(spark, sf_dir, wh).collect()), key=repr)
    assert a == b


def test_daily_refresh_reports_and_skips_broken_labour_key(spark, sf_dir):
    wh = Warehouse.scratch(spark, staging_base=sf_dir)
    report = {r.table_name: (r.status, r.row_count) for r in ep.daily_refresh(spark, sf_dir, wh).collect()}
    assert len(report) == 14
    # The stored time entries re-send one entry with other hours, so the key fails.
    assert report["staff_time_entry"] == ("skipped", None)
    assert report["mart_staff_shift_summarized"] == ("skipped", None)
    assert report["tickets"][0] == "written"
    stored = spark.read.parquet(wh.path("curated", "tickets")).count()
    assert report["tickets"][1] == stored
    again = {r.table_name: (r.status, r.row_count) for r in ep.daily_refresh(spark, sf_dir, wh).collect()}
    assert again == report


def test_daily_refresh_loads_only_the_run_date(spark, sf_dir):
    wh = Warehouse.scratch(spark, staging_base=sf_dir)
    ep.daily_refresh(spark, sf_dir, wh, run_date=dt.date(2025, 10, 31))
    dates = {r[0] for r in wh.read_loaded("pos_orders").select("extract_date").distinct().collect()}
    assert dates <= {dt.date(2025, 10, 31)}

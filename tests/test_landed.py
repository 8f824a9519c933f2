"""Landed pages: counting, rejection, documents and per-page counts."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline import entrypoints as ep
from ledgerline.plans.sql import load
from ledgerline.sources import landed
from tests.compare import assert_same, duck_rows, spark_rows
from tests.conftest import duck

API_SCHEMA = (
    "request_id long, business_id string, feed string, extract_date date, page int, "
    "http_status int, fetched_at timestamp_ntz, payload string"
)


def _canon(rows, doc_index):
    out = []
    for r in rows:
        r = list(r)
        parsed = json.loads(r[doc_index], parse_int=float, parse_float=float)
        r[doc_index] = json.dumps(parsed, sort_keys=True)
        out.append(tuple(r))
    return out


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_read_landed_pages_matches_sql(spark, request, which):
    d = request.getfixturevalue(which)
    got = _canon(spark_rows(ep.read_landed_pages(spark, d)), 6)
    want = _canon(duck_rows(duck(d), load("read_landed_pages")), 6)
    assert_same(got, want)


@pytest.mark.parametrize("name,fn", [
    ("quarantine_bad_pages", ep.quarantine_bad_pages),
    ("load_row_counts", ep.load_row_counts),
    ("extract_windows", ep.extract_windows),
])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name, fn):
    d = request.getfixturevalue(which)
    assert_same(spark_rows(fn(spark, d)), duck_rows(duck(d), load(name)))


def _api(spark, rows):
    fetched = dt.datetime(2025, 11, 4)
    full = [(r[0], "b1", r[1], dt.date(2025, 11, 3), r[2], r[3], fetched, r[4]) for r in rows]
    return spark.createDataFrame(full, API_SCHEMA)


def test_pages_stop_at_first_empty_page(spark):
    api = _api(spark, [
        (1, "orders", 1, 200, '[{"guid": "a"}, {"guid": "b"}]'),
        (1, "orders", 2, 200, '[{"guid": "c"}]'),
        (1, "orders", 3, 200, "[]"),
        (1, "orders", 4, 200, '[{"guid": "d"}]'),
        (1, "orders", 4, 200, '[{"guid": "d"}]'),
    ])
    docs = landed.read_landed_pages(api).orderBy("page", "position").collect()
    assert [json.loads(r.document)["guid"] for r in docs] == ["a", "b", "c"]


def test_empty_first_page_gives_no_rows(spark):
    api = _api(spark, [(1, "orders", 1, 200, "[]"), (1, "orders", 2, 200, '[{"guid": "x"}]')])
    assert landed.read_landed_pages(api).count() == 0


def test_bad_status_or_body_rejects_the_request(spark):
    # Made-up error bodies and a truncated page, as an API can return them.
    api = _api(spark, [
        (1, "orders", 1, 200, '[{"guid": "a"}]'),
        (1, "orders", 2, 503, '{"status": 503, "message": "unavailable"}'),
        (2, "orders", 1, 200, '[{"guid": "b"'),
        (3, "time_entries", 1, 200, '[{"guid": "t"}]'),
        (3, "time_entries", 2, 500, "oops"),
    ])
    assert sorted(r.request_id for r in landed.read_landed_pages(api).collect()) == [3]
    bad = {r.request_id: r.reason for r in landed.rejected_requests(api).collect()}
    assert bad == {1: "status", 2: "body"}


def test_object_with_a_repeated_key_is_loaded(spark):
    # Made up for the test: JSON allows the repetition, the last value counts.
    page = spark.createDataFrame(
        [(1, "b", "employees", None, 1, 200, None, '[{"guid": "a", "guid": "b"}]')],
        "request_id long, business_id string, feed string, extract_date date, page int, http_status int, "
        "fetched_at timestamp_ntz, payload string")
    assert [r.document for r in landed.read_landed_pages(page).collect()] == ['{"guid":"b"}']

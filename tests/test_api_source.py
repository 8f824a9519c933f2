"""Fetching pages with an injected fetcher, then reading them as landed pages."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from ledgerline.sources import api, landed

# Made-up API answers for the test: orders of b1 in three pages, b2 failing on
# page 2, time entries in one page.
PAGES = {
    ("b1", "orders", 1): (200, json.dumps([{"guid": "a"}, {"guid": "b"}])),
    ("b1", "orders", 2): (200, json.dumps([{"guid": "c"}])),
    ("b1", "orders", 3): (200, "[]"),
    ("b1", "orders", 4): (200, json.dumps([{"guid": "never"}])),
    ("b2", "orders", 1): (200, json.dumps([{"guid": "x"}])),
    ("b2", "orders", 2): (503, json.dumps({"status": 503, "message": "unavailable"})),
    ("b1", "time_entries", 1): (200, json.dumps([{"guid": "t1"}])),
    ("b2", "time_entries", 1): (200, "[]"),
}


def fake_fetch(request, page):
    return PAGES.get((request["business_id"], request["feed"], page), (200, "[]"))


def _windows(spark):
    day = dt.date(2025, 11, 3)
    rows = [(b, f, day) for b in ("b1", "b2") for f in ("orders", "time_entries")]
    return spark.createDataFrame(rows, "business_id string, feed string, request_date date")


def test_fetch_stops_at_empty_page_or_bad_status(spark):
    pages = api.fetch_pages(_windows(spark), fake_fetch, run_label="t").collect()
    got = sorted((p.business_id, p.feed, p.page, p.http_status) for p in pages)
    assert got == [
        ("b1", "orders", 1, 200), ("b1", "orders", 2, 200), ("b1", "orders", 3, 200),
        ("b1", "time_entries", 1, 200),
        ("b2", "orders", 1, 200), ("b2", "orders", 2, 503),
        ("b2", "time_entries", 1, 200),
    ]


def test_fetched_pages_load_like_landed_pages(spark):
    pages = api.fetch_pages(_windows(spark), fake_fetch, run_label="t")
    docs = landed.read_landed_pages(pages).collect()
    assert sorted(json.loads(d.document)["guid"] for d in docs) == ["a", "b", "c", "t1"]
    assert [r.business_id for r in landed.rejected_requests(pages).collect()] == ["b2"]


def test_request_ids_are_stable(spark):
    a = {(p.business_id, p.feed): p.request_id for p in api.fetch_pages(_windows(spark), fake_fetch, "r1").collect()}
    b = {(p.business_id, p.feed): p.request_id for p in api.fetch_pages(_windows(spark), fake_fetch, "r1").collect()}
    assert a == b


def test_repeated_page_fails_instead_of_looping(spark):
    def circling(request, page):
        return 200, json.dumps([{"guid": str(min(page, 5))}])

    with pytest.raises(Exception, match="repeats page 5"):
        api.fetch_pages(_windows(spark), circling).collect()


def test_long_request_is_fetched_to_its_end(spark):
    def long(request, page):
        return 200, json.dumps([{"guid": str(page)}] if page <= 1_000 else [])

    windows = _windows(spark).where("feed = 'orders' AND business_id = 'b1'")
    assert api.fetch_pages(windows, long).count() == 1_001


def test_data_source_reads_stored_answers(spark, tmp_path):
    for (business, feed, page), (status, body) in PAGES.items():
        (tmp_path / f"{business}-{feed}-{page}").write_text(f"{status}\n{body}")
    folder = str(tmp_path)

    def from_file(request, page):
        with open(f"{folder}/{request['business_id']}-{request['feed']}-{page}") as answer:
            status, body = answer.read().split("\n", 1)
        return int(status), body

    name = api.page_source(_windows(spark), from_file, "stored_answers", run_label="t")
    pages = spark.read.format(name).load()
    assert pages.rdd.getNumPartitions() == 4
    same = api.fetch_pages(_windows(spark), fake_fetch, run_label="t")
    assert sorted(pages.drop("fetched_at").collect()) == sorted(same.drop("fetched_at").collect())
    assert sorted(json.loads(d.document)["guid"] for d in landed.read_landed_pages(pages).collect()) == ["a", "b", "c", "t1"]


def test_slow_page_fails_its_task(spark):
    def slow(request, page):
        import time

        time.sleep(5)
        return 200, "[]"

    name = api.page_source(_windows(spark).limit(1), slow, "slow_answers", timeout=0.2)
    with pytest.raises(Exception, match="took over 0.2 s"):
        spark.read.format(name).load().collect()

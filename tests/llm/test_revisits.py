"""Not-modified captures: hand-made cases, and random ones against a plain search."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from ledgerline.llm.revisits import resolve_revisits

SCHEMA = ("capture_id bigint, url string, captured_at timestamp, status int, "
          "headers array<struct<name:string,value:string>>, body string, page string, day int")
START = datetime(2024, 5, 1)


def captures(spark, rows):
    return spark.createDataFrame([(*r, "extra", 1) for r in rows], SCHEMA)


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def test_outcomes_and_headers(spark):
    stored = [("Content-Type", "text/html"), ("ETag", '"a"'), ("Cache-Control", "max-age=1")]
    rows = [
        (1, "http://www.Site.example/p/", at(0), 200, stored, "old"),
        (2, "https://site.example/p#top", at(30), 200, [("etag", '"b"')], "new"),
        (3, "http://site.example/p", at(20), 304, [("ETag", 'W/"a"'), ("cache-control", "max-age=9"), ("Content-Type", "x")], None),
        (4, "http://site.example/p", at(50), 304, [("ETag", '"a"')], None),
        (5, "http://site.example/p", at(60), 304, None, None),
        (6, "http://site.example/p", at(0), 304, None, None),
        (7, "http://site.example/P", at(60), 304, None, None),
        (8, None, at(60), 304, None, None),
        (9, "http://site.example/p", None, 304, None, None),
        (10, "http://site.example/p", at(40), 200, None, None),
        (11, "http://site.example/p", at(41), 404, None, "gone"),
    ]
    found = {r["capture_id"]: r for r in resolve_revisits(captures(spark, rows)).collect()}
    assert {i: (r["outcome"], r["response_id"], r["body"]) for i, r in found.items()} == {
        3: ("resolved", 1, "old"), 4: ("changed", 2, None), 5: ("resolved", 2, "new"), 6: ("missing", None, None),
        7: ("missing", None, None), 8: ("missing", None, None), 9: ("missing", None, None)}
    assert [tuple(h) for h in found[3]["headers"]] == [
        ("Content-Type", "text/html"), ("ETag", 'W/"a"'), ("cache-control", "max-age=9")]
    assert resolve_revisits(captures(spark, rows).limit(0)).count() == 0


def test_equals_plain_search(spark):
    draw = random.Random(6)
    rows = [(i, f"http://h.example/{draw.randrange(4)}", at(draw.randrange(200)), draw.choice([200, 304]), None, None) for i in range(600)]
    rows = [(*r[:5], f"body {r[0]}" if r[3] == 200 else None) for r in rows]
    expected = {}
    for i, url, time, status, *_ in rows:
        if status == 304:
            earlier = [(r[2], r[0]) for r in rows if r[3] == 200 and r[1] == url and r[2] < time]
            expected[i] = max(earlier)[1] if earlier else None
    found = resolve_revisits(captures(spark, rows)).collect()
    assert len(found) == len(expected)
    assert {r["capture_id"]: r["response_id"] for r in found} == expected

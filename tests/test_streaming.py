"""Streaming jobs: results over several batches with a restart equal the batch results."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.sql import load
from ledgerline.sources.tables import Tables
from ledgerline.streaming import late_payments
from tests.compare import assert_same


def _split_pages(spark, tables_dir, parts=4, table="api_responses"):
    """Copy the stored pages into several files in shuffled order; copies spread out."""
    api = Tables(spark, tables_dir).get(table)
    shuffled = api.withColumn("_part", (F.abs(F.xxhash64("request_id", "page", "fetched_at")) % parts))
    folders = []
    root = tempfile.mkdtemp(prefix="ledgerline-pages-")
    for i in range(parts):
        folder = os.path.join(root, f"part{i}")
        shuffled.where(F.col("_part") == parts - 1 - i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return root, folders


def _page(number, *orders, fine=True):
    return {number: {"fine": fine, "versions": [{"order_id": o} for o in orders]}}


def test_counted_pages_while_some_are_missing():
    counted = lambda *pages: late_payments.counted({n: p for page in pages for n, p in page.items()})
    assert counted(_page(2, "b")) == ({(2, 1): {"order_id": "b"}}, False, False)
    assert counted(_page(1, "a"), _page(3)) == ({(1, 1): {"order_id": "a"}}, False, False)
    assert counted(_page(1, "a"), _page(2), _page(3, "c")) == ({(1, 1): {"order_id": "a"}}, False, True)
    assert counted(_page(1, "a"), _page(2, fine=False), _page(3)) == ({}, True, True)
    assert counted(_page(1, "a"), _page(3, fine=False)) == ({}, True, False)


API_SCHEMA = (
    "request_id long, business_id string, feed string, extract_date date, page int, "
    "http_status int, fetched_at timestamp_ntz, payload string"
)


def _flatten_into(src, folder):
    """Link the part files of ``src/folder`` into ``src`` so the stream sees them as new files."""
    for f in os.listdir(os.path.join(src, folder)):
        if f.endswith(".parquet"):
            os.link(os.path.join(src, folder, f), os.path.join(src, f"{folder}-{f}"))

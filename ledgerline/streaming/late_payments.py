"""Payments that change after an order was first fetched, followed as pages arrive.

Two streams keep keyed state in Spark's state store, so a batch touches only the
requests and orders that it brings, however long the history:

* per request, its pages until the verdict is final. What counts of the pages so
  far is passed on at once, and taken back if a page that arrives later rejects
  the request or ends it earlier;
* per order, the payments of its versions. A line is written whenever the
  difference between the first and the newest version changes.

Pages may come in any order, repeatedly and over restarts. Both streams write
with Spark's file sink, which keeps each batch exactly once.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import local_time
from ledgerline.operators.flatten import elements, field, value
from ledgerline.operators.sinks import replace_table
from ledgerline.plans.tenders import not_voided
from ledgerline.settings import DEFAULT, Settings
from ledgerline.sources.landed import with_documents
from ledgerline.specs import MONEY, TS
from ledgerline.warehouse import Warehouse

# The functions below run in Python workers, which need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHANGES = ("request_id bigint, page int, position int, order_id string, counts boolean, business_id string, "
           "fetched_at string, version string")
DIFFERENCES = ("order_id string, number bigint, business_id string, business_date string, "
               "paid_first bigint, paid_now bigint, refunded_first bigint, refunded_now bigint")


def _cents(payments: Column, *names: str) -> Column:
    """Sum of amounts in cents."""
    def amount(p: Column) -> Column:
        parts = {"amount": p, "refundAmount": field(p, "refund"), "tipRefundAmount": field(p, "refund")}
        return sum((F.coalesce((value(parts[n], n, MONEY) * 100).cast("bigint"), F.lit(0)) for n in names), F.lit(0))

    return F.aggregate(payments, F.lit(0).cast("bigint"), lambda total, p: (total + amount(p)).cast("bigint"))


def page_versions(pages: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """One small row per page: whether it is fine, and ``versions``, what it says of its orders' payments, as JSON."""
    def version(doc: Column) -> Column:
        paid = F.filter(F.flatten(F.transform(elements(doc, "checks"), lambda c: elements(c, "payments"))),
                        lambda p: not_voided(value(p, "paymentStatus", "string")))
        opened = local_time(value(doc, "openedDate", TS), s.local_offset_hours)
        return F.struct(value(doc, "guid", "string").alias("order_id"), value(doc, "modifiedDate", TS).cast("string").alias("modified"),
                        F.to_date(opened).cast("string").alias("day"), _cents(paid, "amount").alias("paid"),
                        _cents(paid, "refundAmount", "tipRefundAmount").alias("refunded"))

    fine = (F.col("http_status") == 200) & F.col("docs").isNotNull()
    return pages.select("request_id", "page", "business_id", F.col("fetched_at").cast("string").alias("fetched_at"),
                        F.coalesce(fine, F.lit(False)).alias("fine"),
                        F.to_json(F.transform("docs", version), {"ignoreNullFields": "false"}).alias("versions"))


def counted(pages: dict[int, dict]) -> tuple[dict[tuple, dict], bool, bool]:
    """Versions that count of a request's pages so far, whether it is rejected, and whether that is final."""
    found, whole = {}, True
    for i, number in enumerate(sorted(pages), 1):
        page, whole = pages[number], whole and i == number
        if not page["fine"]:
            return {}, True, whole
        if not page["versions"]:
            return found, False, whole
        found |= {(number, k): v for k, v in enumerate(page["versions"], 1)}
    return found, False, False


def follow_request(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Pass on which versions of a request begin or cease to count."""
    pages = {int(n): p for n, p in json.loads(state.get[0]).items()} if state.exists else {}
    if pages.get(0):
        return
    before, was_rejected, _ = counted(pages)
    about = {}
    for batch in batches:
        for row in batch.to_dict("records"):
            about = {"business_id": row["business_id"]}
            pages.setdefault(int(row["page"]), {"fine": bool(row["fine"]), "versions": json.loads(row["versions"] or "[]"),
                                                "fetched_at": row["fetched_at"], "business_id": row["business_id"]})
    after, rejected, final = counted(pages)
    rows = [(key[0], n, k, v["order_id"], (n, k) in after, pages[n]["business_id"], pages[n]["fetched_at"], json.dumps(v))
            for (n, k), v in (before | after).items() if ((n, k) in before) != ((n, k) in after) and v["order_id"]]
    if rejected != was_rejected:
        rows.append((key[0], 0, 0, None, rejected, about.get("business_id"), None, None))
    # A final request needs no pages any more, only the mark that later copies change nothing.
    state.update((json.dumps({0: {"final": True}} if final else pages),))
    if rows:
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in CHANGES.split(", ")])


def follow_order(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Write a line when the first or newest version of an order changes what was paid or refunded."""
    versions, last, number = json.loads(state.get[0]) if state.exists else ({}, None, 0)
    # A version that was passed on and taken back in one batch is settled by how often each was said.
    for batch in batches:
        for row in batch.to_dict("records"):
            at = f"{row['request_id']}:{row['page']}:{row['position']}"
            held = versions.setdefault(at, json.loads(row["version"]) | {
                "at": [row["request_id"], row["page"], row["position"]], "fetched_at": row["fetched_at"],
                "business_id": row["business_id"], "times": 0})
            held["times"] += 1 if row["counts"] else -1
    alive = [v for v in versions.values() if v["times"] > 0]
    now = None
    if alive:
        first = min(alive, key=lambda v: (v["fetched_at"], v["at"]))
        newest = max(alive, key=lambda v: (v["modified"] is not None, v["modified"] or "", v["at"]))
        now = [newest["business_id"], newest["day"], first["paid"], newest["paid"], first["refunded"], newest["refunded"]]
        if now[2] == now[3] and now[4] == now[5]:
            now = None
    if now != last:
        number += 1
    state.update((json.dumps([{k: v for k, v in versions.items() if v["times"]}, now, number]),))
    if now != last:
        yield pd.DataFrame([(key[0], number, *(now or [None] * 6))], columns=[c.split()[0] for c in DIFFERENCES.split(", ")]).astype(
            {c: "Int64" for c in ("paid_first", "paid_now", "refunded_first", "refunded_now")})


def _run(rows: DataFrame, folder: str, checkpoint: str) -> None:
    query = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint).trigger(
        availableNow=True).start(folder)
    query.awaitTermination()


def late_payment_changes(spark: SparkSession, stream: DataFrame, wh: Warehouse, s: Settings = DEFAULT,
                         name: str = "late_payments") -> DataFrame:
    """Orders whose paid or refunded amount differs between their first and newest version.

    ``stream`` has landed pages. Call it again with the same warehouse to go on
    where it stopped. Rejected requests are listed in the quarantine table of the stream.
    """
    root = wh.path("stream", name)
    pages = page_versions(with_documents(stream.where("feed = 'orders'")), s)
    changes = pages.groupBy("request_id").applyInPandasWithState(follow_request, CHANGES, "pages string", "append", "NoTimeout")
    _run(changes, f"{root}/changes", f"{root}/checkpoint_requests")
    known = spark.readStream.schema(CHANGES).parquet(f"{root}/changes").where("order_id IS NOT NULL")
    lines = known.groupBy("order_id").applyInPandasWithState(follow_order, DIFFERENCES, "versions string", "append", "NoTimeout")
    _run(lines, f"{root}/differences", f"{root}/checkpoint_orders")

    verdicts = spark.read.schema(CHANGES).parquet(f"{root}/changes").where("page = 0")
    rejected = verdicts.groupBy("request_id", "business_id").agg(F.sum(F.when(F.col("counts"), 1).otherwise(-1)).alias("n"))
    replace_table(rejected.where("n > 0").drop("n"), wh.path("quarantine", f"rejected_by_{name}"))
    newest = spark.read.schema(DIFFERENCES).parquet(f"{root}/differences").groupBy("order_id").agg(
        F.max_by(F.struct("*"), "number").alias("line")).select("line.*").where("paid_now IS NOT NULL")
    money = lambda c, kind: (F.col(c) / F.lit(100).cast("decimal(3,0)")).cast(kind).alias(c)
    return newest.select("order_id", "business_id", F.col("business_date").cast("date").alias("business_date"),
                         money("paid_first", "decimal(28,2)"), money("paid_now", "decimal(28,2)"),
                         money("refunded_first", "decimal(29,2)"), money("refunded_now", "decimal(29,2)"))

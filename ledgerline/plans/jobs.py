"""Load and refresh jobs.

* ``ingest_orders`` / ``load_feed``: landed pages → staging, one read of the
  pages, replacing the (extract_date, business) windows that the accepted pages
  cover, so a rerun changes nothing. ``load_feed`` needs a declaration only.
* ``ingest_employees``: employee and employee-to-job tables, replaced per
  business loaded.
* ``backfill_windows``: reload chosen businesses and days.
* ``daily_refresh``: run date D: load D's pages, rebuild the five curated
  tables and five brand marts, and report what was written.
* ``incremental_summary_refresh``: recompute only the business-days of the
  tickets summary that newly loaded orders touch.
* ``merge_current``: upsert candidates into a current-state table by key.

Row counts come from ``DataFrame.observe`` during the writes, so counting
costs no extra pass over the data. Only counts are logged, never payloads.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ledgerline.functions import local_time
from ledgerline.operators import flatten
from ledgerline.operators.sinks import ensure_table, replace_table
from ledgerline.operators.versions import latest_version
from ledgerline.plans import curated
from ledgerline.plans.quality import unreadable_times
from ledgerline.settings import DEFAULT, Settings
from ledgerline.sources import landed
from ledgerline.specs import STAGING_TABLES, TIME_ENTRY_FEED, FeedSpec
from ledgerline.warehouse import Warehouse, ensure_checkpoint_dir

log = logging.getLogger(__name__)

ORDER_TABLES = ("pos_orders", "order_checks", "order_check_selections")


def _select_pages(api: DataFrame, feed: str, first: dt.date | None, last: dt.date | None,
                  businesses: Sequence[str] | None = None) -> DataFrame:
    cond = F.col("feed") == feed
    if first is not None:
        cond &= F.col("extract_date") >= F.lit(first)
    if last is not None:
        cond &= F.col("extract_date") <= F.lit(last)
    if businesses is not None:
        cond &= F.col("business_id").isin(list(businesses))
    return api.where(cond)


def _write_counted(rows: DataFrame, write) -> int:
    obs = Observation()
    write(rows.observe(obs, F.count(F.lit(1)).alias("rows")))
    # Spark plans a write that is known to be empty without the counter.
    return int(obs.get.get("rows", 0))


@contextmanager
def _load(pages: DataFrame, wh: Warehouse, paginated: Sequence[str]) -> Iterator[tuple[DataFrame, DataFrame, DataFrame]]:
    """Pages parsed once, the verdict on each, and the documents to load.

    The parsed pages stay persisted while they are loaded. Rejected requests go to
    quarantine and unreadable times to the load log.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    parsed = landed.parsed_pages(pages).persist()
    try:
        counted = landed.counted_page_summaries(parsed, paginated).checkpoint(eager=True)
        quarantine(parsed, wh, counted)
        yield parsed, counted, landed.landed_documents(parsed, counted=counted)
    finally:
        parsed.unpersist()


def record_unreadable_times(counts: DataFrame, wh: Warehouse) -> None:
    """Append counts of unreadable times to the load log."""
    counts.withColumn("logged_at", F.localtimestamp()).write.mode("append").parquet(wh.path("log", "unreadable_times"))


def quarantine(api: DataFrame, wh: Warehouse, counted: DataFrame | None = None) -> str:
    """Add rejected requests that are not yet there to the quarantine table; returns its path."""
    bad = landed.rejected_requests(api, counted)
    path = wh.path("quarantine", "rejected_requests")
    ensure_table(api.sparkSession, path, bad.schema)
    known = api.sparkSession.read.schema(bad.schema).parquet(path).select("request_id")
    bad.join(known, "request_id", "left_anti").select(*bad.columns).write.mode("append").parquet(path)
    return path


def _record_page_counts(api: DataFrame, wh: Warehouse, counted: DataFrame | None = None) -> None:
    """Append documents, checks and line items per accepted page to the load log."""
    counts = landed.load_row_counts(api, counted).withColumn("logged_at", F.localtimestamp())
    counts.write.mode("append").parquet(wh.path("log", "page_counts"))


def order_rows(docs: DataFrame, businesses: DataFrame) -> dict[str, DataFrame]:
    """The three order staging tables from one frame of order documents."""
    extra = ("extract_date", "business_id")
    orders = flatten.flatten_orders(docs, businesses, extra=("extract_date",)).withColumn(
        "load_business_id", F.col("restaurant_external_id")
    )
    checks = flatten.unnest_checks(docs, extra=extra).withColumnRenamed("business_id", "load_business_id")
    sels = flatten.unnest_selections(docs, extra=extra).withColumnRenamed("business_id", "load_business_id")
    return {"pos_orders": orders, "order_checks": checks, "order_check_selections": sels}


def ingest_orders(api: DataFrame, businesses: DataFrame, wh: Warehouse,
                  first: dt.date | None = None, last: dt.date | None = None,
                  only: Sequence[str] | None = None) -> DataFrame:
    """Accepted order pages → the three order staging tables.

    The pages are parsed once and persisted for the three writes; every accepted
    (day, business) window is replaced, also in a table for which the new load has
    no rows.
    """
    with _load(_select_pages(api, "orders", first, last, only), wh, ("orders",)) as (pages, counted, docs):
        _record_page_counts(pages, wh, counted)
        record_unreadable_times(unreadable_times(docs), wh)
        windows = landed.accepted_windows(pages, counted)
        written = []
        for name, rows in order_rows(docs, businesses).items():
            n = _write_counted(rows, lambda df, name=name: wh.replace_staging_partitions(name, df, windows))
            log.info("ingest_orders wrote %d rows to %s", n, name)
            written.append((name, n))
    return api.sparkSession.createDataFrame(written, "table_name string, rows_written bigint")


def load_feed(api: DataFrame, businesses: DataFrame, wh: Warehouse, feed: FeedSpec,
              first: dt.date | None = None, last: dt.date | None = None,
              only: Sequence[str] | None = None) -> DataFrame:
    """Accepted pages of a declared feed → the staging table that it names.

    Every accepted (day, business) window replaces its earlier load.
    """
    pages = _select_pages(api, feed.name, first, last, only)
    with _load(pages, wh, (feed.name,) if feed.paginated else ()) as (parsed, counted, docs):
        record_unreadable_times(unreadable_times(docs, [feed]), wh)
        docs = docs.withColumn("load_business_id", F.col("business_id"))
        rows = flatten.flatten_top_level(docs, feed.table, businesses, ("extract_date", "load_business_id"))
        windows = landed.accepted_windows(parsed, counted)
        n = _write_counted(rows, lambda df: wh.replace_staging_partitions(feed.table, df, windows))
    log.info("load of feed %s wrote %d rows to %s", feed.name, n, feed.table.name)
    return api.sparkSession.createDataFrame([(feed.table.name, n)], "table_name string, rows_written bigint")


def ingest_time_entries(api: DataFrame, businesses: DataFrame, wh: Warehouse,
                        first: dt.date | None = None, last: dt.date | None = None,
                        only: Sequence[str] | None = None) -> DataFrame:
    """Accepted time-entry pages → staging ``time_entries``."""
    return load_feed(api, businesses, wh, TIME_ENTRY_FEED, first, last, only)


def ingest_employees(api: DataFrame, businesses: DataFrame, wh: Warehouse) -> DataFrame:
    """Employee feed → ``employee`` and ``employee_job_ref``, replaced per business."""
    with _load(api.where(F.col("feed") == "employees"), wh, ()) as (pages, counted, docs):
        record_unreadable_times(unreadable_times(docs), wh)
        loaded = landed.accepted_windows(pages, counted).select("load_business_id").distinct()
        emp = flatten.flatten_employees(docs, businesses, extra=("extract_date",)).withColumn(
            "load_business_id", F.col("restaurant_external_id")
        )
        out = []
        for name, rows in (("employee", emp), ("employee_job_ref", _bridge_with_business(docs))):
            n = _write_counted(rows, lambda df, name=name: wh.replace_businesses(name, df, loaded))
            out.append((name, n))
    return api.sparkSession.createDataFrame(out, "table_name string, rows_written bigint")


def _bridge_with_business(docs: DataFrame) -> DataFrame:
    refs = F.try_variant_get(F.col("doc"), "$.jobReferences", "array<variant>")
    rows = docs.select(
        F.col("business_id").alias("load_business_id"),
        flatten.value(F.col("doc"), "guid", "string").alias("employee_id"),
        F.explode(refs).alias("ref"),
    )
    return rows.select(
        "employee_id",
        flatten.value(F.col("ref"), "guid", "string").alias("job_id"),
        flatten.value(F.col("ref"), "externalId", "string").alias("external_id"),
        "load_business_id",
    )


def staging_counts(wh: Warehouse, names: Sequence[str], keys: DataFrame) -> DataFrame:
    """Staging rows per (business_id, extract_date, table_name) for the given keys."""
    parts = []
    for name in names:
        rows = wh.read_loaded(name).join(
            keys, (F.col("load_business_id") == keys["k_business"]) & (F.col("extract_date") == keys["k_date"]),
            "left_semi",
        )
        parts.append(rows.groupBy(F.col("load_business_id").alias("business_id"), "extract_date")
                     .agg(F.count(F.lit(1)).alias("row_count"))
                     .withColumn("table_name", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("business_id", "extract_date", "table_name", "row_count")


def backfill_windows(api: DataFrame, businesses: DataFrame, wh: Warehouse,
                     first: dt.date | None = None, last: dt.date | None = None,
                     only: Sequence[str] | None = None) -> DataFrame:
    """Reload the listed businesses and days from landed pages.

    Only windows with accepted pages are replaced; rerunning gives the same
    staging. The counts cover the feeds that were loaded for each window.
    """
    ingest_orders(api, businesses, wh, first, last, only)
    ingest_time_entries(api, businesses, wh, first, last, only)

    def loaded(feed: str) -> DataFrame:
        pages = landed.counted_page_summaries(_select_pages(api, feed, first, last, only))
        return pages.where("accepted AND n_docs > 0").select(
            F.col("business_id").alias("k_business"), F.col("extract_date").alias("k_date")).distinct()

    return staging_counts(wh, ORDER_TABLES, loaded("orders")).unionByName(
        staging_counts(wh, ["time_entries"], loaded("time_entries")))


def _rows(df: DataFrame) -> int:
    return df.count()


def daily_refresh(api: DataFrame, businesses: DataFrame, holidays: DataFrame, wh: Warehouse,
                  run_date: dt.date, s: Settings = DEFAULT) -> DataFrame:
    """One day's run: load D's pages, rebuild curated tables and marts, report."""
    s = s.with_run_date(run_date)
    spark = api.sparkSession
    ingest_orders(api, businesses, wh, run_date, run_date)
    ingest_time_entries(api, businesses, wh, run_date, run_date)
    report = [(name, "written", _rows(wh.read_staging(name))) for name in STAGING_TABLES]
    return spark.createDataFrame(report + rebuild(holidays, wh, s), "table_name string, status string, row_count bigint")


def rebuild(holidays: DataFrame, wh: Warehouse, s: Settings = DEFAULT) -> list[tuple[str, str, int | None]]:
    """Rebuild the curated tables and brand marts from staging.

    Returns (table, status, rows). The labour tables and marts are ``skipped``, and
    keep their rows, if a time entry id is not unique.
    """
    spark = wh.spark
    report: list[tuple[str, str, int | None]] = []
    staging = {name: wh.read_staging(name) for name in STAGING_TABLES}

    def publish(name: str, df: DataFrame, layer: str = "curated") -> None:
        n = _write_counted(df, lambda d: replace_table(d, wh.path(layer, name)))
        label = name if layer == "curated" else f"mart_{name}"
        report.append((label, "written", n))

    def skip(name: str, layer: str = "curated") -> None:
        report.append((name if layer == "curated" else f"mart_{name}", "skipped", None))

    staff = curated.staff_time_entry(staging["time_entries"], holidays, s)
    try:
        curated.assert_key(staff)
        key_ok = True
    except curated.KeyViolation as exc:
        log.warning("labour tables kept unchanged: %s", exc)
        key_ok = False
    tickets = curated.tickets(staging["pos_orders"], staging["order_checks"], s)
    items = curated.ticket_items(staging["order_check_selections"], staging["pos_orders"], s)
    if key_ok:
        publish("staff_time_entry", staff)
        stored_staff = spark.read.parquet(wh.path("curated", "staff_time_entry"))
        publish("staff_shift_summarized", curated.staff_shift_summarized(stored_staff, holidays, s))
    else:
        skip("staff_time_entry")
        skip("staff_shift_summarized")
    publish("tickets", tickets)
    stored_tickets = spark.read.parquet(wh.path("curated", "tickets"))
    publish("ticket_items", items)
    publish("tickets_summarized", curated.tickets_summarized(stored_tickets, holidays, s))
    for name in ("staff_time_entry", "staff_shift_summarized", "tickets", "ticket_items", "tickets_summarized"):
        if name.startswith("staff") and not key_ok:
            skip(name, "mart")
            continue
        publish(name, curated.brand_mart(spark.read.parquet(wh.path("curated", name)), s), "mart")
    return report


def restate_business_names(businesses: DataFrame, holidays: DataFrame, wh: Warehouse, s: Settings = DEFAULT) -> DataFrame:
    """Stamp all orders and time entries with their business's present name and address, then rebuild.

    Rows of unknown businesses stay as they are. Returns the staging tables with
    the number of ``restated`` rows, then the rebuilt tables; a second run restates none.
    """
    known = businesses.select(F.col("external_id").alias("_id"), F.col("name").alias("_name"), F.col("address").alias("_address"))
    stamps = {"restaurant_name": F.col("_name"), "restaurant_address": F.col("_address")}

    def restated(rows: DataFrame) -> DataFrame:
        joined = rows.join(known, rows["restaurant_external_id"] == known["_id"], "left")
        stale = F.col("_id").isNotNull() & ~(F.col("restaurant_name").eqNullSafe(F.col("_name"))
                                             & F.col("restaurant_address").eqNullSafe(F.col("_address")))
        return joined.select(*[F.when(F.col("_id").isNotNull(), stamps[c]).otherwise(F.col(c)).alias(c) if c in stamps else c
                               for c in rows.columns], stale.alias("changed"))

    report = []
    for name in ("pos_orders", "time_entries"):
        changed = wh.rewrite_staging(name, restated)
        report.append((name, "written", _rows(wh.read_staging(name)), changed))
    report += [(*row, None) for row in rebuild(holidays, wh, s)]
    return wh.spark.createDataFrame(report, "table_name string, status string, row_count bigint, restated bigint")


def incremental_summary_refresh(api: DataFrame, businesses: DataFrame, holidays: DataFrame,
                                wh: Warehouse, s: Settings = DEFAULT) -> DataFrame:
    """Load orders and bring ``tickets_summarized`` up to date.

    ``tickets_daily`` holds the figures of every business-day that has tickets.
    Only business-days with an order that the load brings, changes or drops are
    recomputed there. The dense summary is then derived from that small table
    alone, so new calendar days, holidays, series and vanished series appear as
    in a full rebuild.
    """
    spark = api.sparkSession
    ensure_checkpoint_dir(spark)
    daily_path = wh.path("curated", "tickets_daily")
    orders, checks = wh.read_staging("pos_orders"), wh.read_staging("order_checks")
    everything = curated.tickets_daily(curated.tickets(orders, checks, s), s)
    ensure_table(spark, daily_path, everything.schema)
    if spark.read.parquet(daily_path).isEmpty():
        replace_table(everything, daily_path)

    windows = landed.accepted_windows(api.where(F.col("feed") == "orders")).checkpoint()
    days = [r.extract_date for r in windows.select("extract_date").distinct().collect()]

    def loaded(name: str) -> DataFrame:
        rows = wh.read_loaded(name).where(F.col("extract_date").isin(days))
        return rows.join(windows, ["extract_date", "load_business_id"], "left_semi")

    def business_days(rows: DataFrame) -> DataFrame:
        return rows.select(F.col("restaurant_external_id").alias("a_business"),
                           F.to_date(local_time(F.col("openedDate"), s.local_offset_hours)).alias("a_date"))

    def order_ids() -> DataFrame:
        return loaded("pos_orders").select("order_id").unionByName(loaded("order_checks").select("order_id"))

    # What the load replaces has to be noted before it is gone.
    old_ids, old_days = order_ids().distinct().checkpoint(), business_days(loaded("pos_orders")).distinct().checkpoint()
    ingest_orders(api, businesses, wh)
    orders, checks = wh.read_staging("pos_orders"), wh.read_staging("order_checks")
    touched = old_ids.unionByName(order_ids()).distinct()
    affected = old_days.unionByName(
        business_days(orders.join(touched, "order_id", "left_semi"))).distinct().checkpoint()

    def is_affected(business: Column, day: Column) -> Column:
        return (business == F.col("a_business")) & day.eqNullSafe(F.col("a_date"))

    local_day = F.to_date(local_time(F.col("openedDate"), s.local_offset_hours))
    orders = orders.join(affected, is_affected(F.col("restaurant_external_id"), local_day), "left_semi")
    checks = checks.join(orders.select("order_id"), "order_id", "left_semi")
    kept = spark.read.parquet(daily_path).join(
        affected, is_affected(F.col("business_id"), F.col("business_date")), "left_anti")
    daily = replace_table(kept.unionByName(curated.tickets_daily(curated.tickets(orders, checks, s), s)), daily_path)
    return replace_table(curated.dense_tickets(daily, holidays, s), wh.path("curated", "tickets_summarized"))


# Marks rows of a current-state table that came from landed pages; they win ties against staged ones.
FROM_LANDED = "from_landed"


def merge_current(existing: DataFrame | None, staged: DataFrame | None, landed_rows: DataFrame,
                  key: str, columns: Sequence[str]) -> DataFrame:
    """Current state per key: the greatest ``modifiedDate``; a tie goes to landed rows.

    The result has ``columns`` and ``from_landed``, as has ``existing``, the
    current table before the merge. A row keeps its origin, so several merges
    give the same table as one. Remaining ties go to the greatest row.
    """
    cand = landed_rows.select(*columns, F.lit(True).alias(FROM_LANDED))
    if staged is not None:
        cand = cand.unionByName(staged.select(*columns, F.lit(False).alias(FROM_LANDED)))
    if existing is not None:
        cand = cand.unionByName(existing.select(*columns, FROM_LANDED))
    return latest_version(cand, key, order_by=("modifiedDate", FROM_LANDED), columns=[*columns, FROM_LANDED])

"""Runnable jobs: one function per query, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the stored tables (``<name>.parquet``). A job reads what
it needs, builds its DataFrame plan, performs the writes its table requires
(into a fresh warehouse under the session's shared folder unless one is
given) and returns the result as a DataFrame.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions import not_true
from ledgerline.operators import flatten as _flatten
from ledgerline.sources import landed as _landed
from ledgerline.sources.windows import extract_windows as _extract_windows
from ledgerline.sources.windows import windows_to_refetch as _windows_to_refetch

from ledgerline.plans import curated
from ledgerline.plans import facts as _facts
from ledgerline.plans import jobs as _jobs
from ledgerline.plans import labour as _labour
from ledgerline.plans import quality as _quality
from ledgerline.plans import sales as _sales
from ledgerline.plans import tenders as _tenders
from ledgerline.settings import DEFAULT, Settings
from ledgerline.sources.tables import Tables
from ledgerline.specs import CASH_ENTRY_FEED, POS_ORDERS, TIME_ENTRIES, FeedSpec
from ledgerline.warehouse import Warehouse, ensure_checkpoint_dir
from ledgerline.operators.sinks import clone_schema, ensure_table, insert_select, replace_table
from ledgerline.operators.versions import latest_version

log = logging.getLogger(__name__)


def _wh(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None) -> Warehouse:
    return warehouse or Warehouse.scratch(spark, staging_base=tables_dir)


# curated tables --------------------------------------------------------------

def staff_time_entry_rows(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return curated.staff_time_entry(t.time_entries, t.holidays, s)


def publish_staff_time_entry(rows: DataFrame, wh: Warehouse) -> bool:
    """Replace ``curated/staff_time_entry`` only if its key holds.

    Returns whether the table was written; on a key violation the previous
    table is kept and the violation is logged.
    """
    try:
        curated.assert_key(rows)
    except curated.KeyViolation as exc:
        log.warning("staff_time_entry not replaced: %s", exc)
        return False
    replace_table(rows, wh.path("curated", "staff_time_entry"))
    return True


def build_staff_time_entry(spark: SparkSession, tables_dir: str,
                           warehouse: Warehouse | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Live time entries with local clock times, wages and shift flags.

    The table is replaced only when ``staff_time_entry_id`` is a key; the
    computed rows are returned either way.
    """
    wh = _wh(spark, tables_dir, warehouse)
    rows = staff_time_entry_rows(spark, tables_dir, s)
    if publish_staff_time_entry(rows, wh):
        return spark.read.parquet(wh.path("curated", "staff_time_entry"))
    return rows


def build_staff_shift_summarized(spark: SparkSession, tables_dir: str,
                                 warehouse: Warehouse | None = None,
                                 s: Settings = DEFAULT) -> DataFrame:
    """Dense daily labour summary per business; replaces its table."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    staff = staff_time_entry_rows(spark, tables_dir, s)
    lo, hi = staff.agg(F.min("time_entry_date"), F.max("time_entry_date")).first()
    log.info("staff_time_entry covers %s to %s", lo, hi)
    return replace_table(curated.staff_shift_summarized(staff, t.holidays, s),
                         wh.path("curated", "staff_shift_summarized")).orderBy("shift_date")


def build_tickets(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                  s: Settings = DEFAULT) -> DataFrame:
    """Valid orders with their checks' amounts; replaces its table."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return replace_table(curated.tickets(t.pos_orders, t.order_checks, s), wh.path("curated", "tickets"))


def build_ticket_items(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                       s: Settings = DEFAULT) -> DataFrame:
    """Line items of valid orders: create the table with the schema, then fill it."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    rows = curated.ticket_items(t.order_check_selections, t.pos_orders, s)
    path = wh.path("curated", "ticket_items")
    clone_schema(rows, path)
    return insert_select(rows, path)


def build_tickets_summarized(spark: SparkSession, tables_dir: str,
                             warehouse: Warehouse | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Dense daily ticket statistics per business; replaces its table."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    tk = curated.tickets(t.pos_orders, t.order_checks, s)
    return replace_table(curated.tickets_summarized(tk, t.holidays, s),
                         wh.path("curated", "tickets_summarized"))


# brand marts -------------------------------------------------------------------

def _mart(df: DataFrame, wh: Warehouse, name: str, s: Settings) -> DataFrame:
    return replace_table(curated.brand_mart(df, s), wh.path("mart", name))


def mart_staff_time_entry(spark: SparkSession, tables_dir: str,
                          warehouse: Warehouse | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Brand mart copy of the staff time entry table."""
    wh = _wh(spark, tables_dir, warehouse)
    return _mart(staff_time_entry_rows(spark, tables_dir, s), wh, "staff_time_entry", s)


def mart_staff_shift_summarized(spark: SparkSession, tables_dir: str,
                                warehouse: Warehouse | None = None,
                                s: Settings = DEFAULT) -> DataFrame:
    """Brand mart copy of the daily staff shift summary."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    summary = curated.staff_shift_summarized(staff_time_entry_rows(spark, tables_dir, s), t.holidays, s)
    return _mart(summary, wh, "staff_shift_summarized", s)


def mart_tickets(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                 s: Settings = DEFAULT) -> DataFrame:
    """Brand mart copy of the tickets table."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _mart(curated.tickets(t.pos_orders, t.order_checks, s), wh, "tickets", s)


def mart_ticket_items(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                      s: Settings = DEFAULT) -> DataFrame:
    """Brand mart copy of the ticket items table."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _mart(curated.ticket_items(t.order_check_selections, t.pos_orders, s), wh,
                 "ticket_items", s)


def mart_tickets_summarized(spark: SparkSession, tables_dir: str,
                            warehouse: Warehouse | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Brand mart copy of the daily tickets summary."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    summary = curated.tickets_summarized(curated.tickets(t.pos_orders, t.order_checks, s), t.holidays, s)
    return _mart(summary, wh, "tickets_summarized", s)


# landed pages ------------------------------------------------------------------

# The request range listed by default: the 28 days ending on the run date.
DEFAULT_WINDOW_DAYS = 28


def read_landed_pages(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """One row per document of each counted page of accepted requests; rejected ones go to quarantine."""
    pages = Tables(spark, tables_dir).api_responses
    _jobs.quarantine(pages, _wh(spark, tables_dir, warehouse))
    return _landed.read_landed_pages(pages)


def quarantine_bad_pages(spark: SparkSession, tables_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """The quarantine table, with the rejected requests of all landed pages added."""
    wh = _wh(spark, tables_dir, warehouse)
    return spark.read.parquet(_jobs.quarantine(Tables(spark, tables_dir).api_responses, wh))


def load_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents, checks and line items per counted accepted page."""
    return _landed.load_row_counts(Tables(spark, tables_dir).api_responses)


def extract_windows(spark: SparkSession, tables_dir: str, first: _dt.date | None = None,
                    last: _dt.date | None = None, s: Settings = DEFAULT) -> DataFrame:
    """API requests for a date range (default: the 28 days ending on the run date)."""
    last = last or s.run_date
    first = first or (last - _dt.timedelta(days=DEFAULT_WINDOW_DAYS - 1))
    return _extract_windows(Tables(spark, tables_dir).businesses, first, last, s)


def windows_to_refetch(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Business-day windows without an accepted request, with their bounds and failed attempts."""
    t = Tables(spark, tables_dir)
    return _windows_to_refetch(t.api_responses, t.businesses, s)


def _docs(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return _landed.landed_documents(Tables(spark, tables_dir).api_responses, [feed])


def _append_staging(rows: DataFrame, wh: Warehouse, name: str, business: str) -> DataFrame:
    """Append flattened rows to staging ``name`` and return exactly those rows.

    ``business`` names the column holding the page's business; a name
    starting with ``_`` is internal and left out of the result.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    done = rows.withColumn("load_business_id", F.col(business)).checkpoint(eager=True)
    wh.append_staging(name, done)
    return done.select(*[c for c in rows.columns if not (c == business and business.startswith("_"))])


def flatten_orders(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Order rows of accepted landed pages, appended to staging ``pos_orders``."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    rows = _flatten.flatten_orders(_docs(spark, tables_dir, "orders"), t.businesses)
    return _append_staging(rows, wh, "pos_orders", "restaurant_external_id")


def unnest_checks(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Check rows nested in landed orders, appended to staging ``order_checks``."""
    wh = _wh(spark, tables_dir, warehouse)
    rows = _flatten.unnest_checks(_docs(spark, tables_dir, "orders"), extra=("extract_date", "business_id"))
    return _append_staging(rows.withColumnRenamed("business_id", "_business"), wh, "order_checks", "_business")


def unnest_selections(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Line-item rows nested in landed orders, appended to ``order_check_selections``."""
    wh = _wh(spark, tables_dir, warehouse)
    rows = _flatten.unnest_selections(_docs(spark, tables_dir, "orders"),
                                      extra=("extract_date", "business_id"))
    return _append_staging(rows.withColumnRenamed("business_id", "_business"), wh,
                           "order_check_selections", "_business")


def flatten_time_entries(spark: SparkSession, tables_dir: str,
                         warehouse: Warehouse | None = None) -> DataFrame:
    """Time-entry rows of accepted landed pages, appended to staging ``time_entries``."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    rows = _flatten.flatten_time_entries(_docs(spark, tables_dir, "time_entries"), t.businesses)
    return _append_staging(rows, wh, "time_entries", "restaurant_external_id")


def flatten_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employee rows of the landed employee feed."""
    t = Tables(spark, tables_dir)
    return _flatten.flatten_employees(_docs(spark, tables_dir, "employees"), t.businesses)


def employee_job_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per job reference of each landed employee document."""
    return _flatten.employee_job_bridge(_docs(spark, tables_dir, "employees"))


# staging maintenance and diagnostics -------------------------------------------

STAGING_NAMES = ("pos_orders", "order_checks", "order_check_selections", "time_entries")


def _staging(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    t = Tables(spark, tables_dir)
    return {name: t.get(name) for name in STAGING_NAMES}


def compact_staging(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Write one compacted table (latest version per key) per staging table."""
    wh = _wh(spark, tables_dir, warehouse)
    rows = []
    for name, df in _staging(spark, tables_dir).items():
        path = wh.path("rewritten", f"compacted_{name}")
        replace_table(_facts.current(df, name), path)
        before = df.count()
        after = spark.read.parquet(path).count()
        rows.append((name, before, after))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, keys bigint")


def dedupe_staging_replays(spark: SparkSession, tables_dir: str,
                           warehouse: Warehouse | None = None) -> DataFrame:
    """Rewrite each staging table without exact repeat rows."""
    wh = _wh(spark, tables_dir, warehouse)
    rows = []
    for name, df in _staging(spark, tables_dir).items():
        path = wh.path("rewritten", f"deduplicated_{name}")
        replace_table(df.distinct(), path)
        rows.append((name, df.count(), spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def duplicate_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct rows, keys and versioned keys per staging table."""
    return _quality.duplicate_load_report(_staging(spark, tables_dir))


def date_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and creation-time range per staging table."""
    return _quality.date_coverage(_staging(spark, tables_dir))


def distinct_employee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Employees appearing in staged time entries."""
    return _quality.distinct_employee_ids(Tables(spark, tables_dir).time_entries)


def check_time_entry_key(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Staff time entry ids that break the key (NULL or on several rows)."""
    return curated.key_violations(staff_time_entry_rows(spark, tables_dir, s))


def reconcile_check_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current checks whose amount or tax differs from their live lines."""
    t = Tables(spark, tables_dir)
    return _quality.reconcile_check_amounts(t.order_checks, t.order_check_selections)


def orphan_selections(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Lines that cannot reach an order, written to a quarantine table."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return replace_table(_quality.orphan_selections(t.order_check_selections, t.pos_orders),
                         wh.path("quarantine", "orphan_selections"))


def orders_without_checks(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Valid current orders without any check."""
    t = Tables(spark, tables_dir)
    return _quality.orders_without_checks(t.pos_orders, t.order_checks, s)


def split_bill_collapse(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Valid orders with several checks of identical amounts."""
    t = Tables(spark, tables_dir)
    return _quality.split_bill_collapse(t.pos_orders, t.order_checks, s)


def business_history(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    """Stamped name and address history per business, with first and last day seen."""
    t = Tables(spark, tables_dir)
    return _quality.business_history(t.pos_orders, t.time_entries, t.businesses, s)


# facts ---------------------------------------------------------------------------

def sales_lines_rows(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _facts.sales_lines(t.pos_orders, t.order_check_selections, s)


def order_facts_rows(spark: SparkSession, tables_dir: str, s: Settings = DEFAULT) -> DataFrame:
    t = Tables(spark, tables_dir)
    return _facts.order_facts(t.pos_orders, t.order_checks, t.order_check_selections, s)


def labour_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _facts.current_labour(Tables(spark, tables_dir).time_entries)


def sales_lines(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                s: Settings = DEFAULT) -> DataFrame:
    """Line-item sales facts; writes the line facts table."""
    wh = _wh(spark, tables_dir, warehouse)
    return replace_table(sales_lines_rows(spark, tables_dir, s), wh.path("facts", "sales_lines"))


def order_facts(spark: SparkSession, tables_dir: str, warehouse: Warehouse | None = None,
                s: Settings = DEFAULT) -> DataFrame:
    """Order-level facts; writes the order facts table."""
    wh = _wh(spark, tables_dir, warehouse)
    return replace_table(order_facts_rows(spark, tables_dir, s), wh.path("facts", "order_facts"))


# sales reports ---------------------------------------------------------------------

def item_sales_daily(spark, tables_dir):
    """Daily lines, quantity, net sales and tax per business and menu item."""
    return _sales.item_sales_daily(sales_lines_rows(spark, tables_dir))


def menu_items(spark, tables_dir, warehouse: Warehouse | None = None):
    """Item dictionary with one readable name per menu item; writes the item table."""
    wh = _wh(spark, tables_dir, warehouse)
    return replace_table(_sales.menu_items(sales_lines_rows(spark, tables_dir)), wh.path("facts", "menu_items"))


def top_items_by_business(spark, tables_dir):
    """The ten best-selling items of each business by net sales."""
    return _sales.top_items_by_business(sales_lines_rows(spark, tables_dir))


def hourly_ticket_profile(spark, tables_dir):
    """Orders and order totals per business, ISO weekday and local opening hour."""
    return _sales.hourly_ticket_profile(order_facts_rows(spark, tables_dir))


def daypart_sales(spark, tables_dir):
    """Daily orders and sales per business and daypart (lunch, dinner, other)."""
    return _sales.daypart_sales(order_facts_rows(spark, tables_dir))


def order_source_mix(spark, tables_dir):
    """Monthly orders, net sales and order share per business and order channel."""
    return _sales.order_source_mix(order_facts_rows(spark, tables_dir))


def dining_option_mix(spark, tables_dir):
    """Share of each business's net sales by dining option."""
    return _sales.dining_option_mix(sales_lines_rows(spark, tables_dir))


def sales_category_mix(spark, tables_dir):
    """Monthly lines, quantity and net sales per business and sales category."""
    return _sales.sales_category_mix(sales_lines_rows(spark, tables_dir))


def discount_and_void_summary(spark, tables_dir):
    """Monthly voided lines and discounts per business."""
    t = Tables(spark, tables_dir)
    return _sales.discount_and_void_summary(t.pos_orders, t.order_check_selections)


def tax_summary_monthly(spark, tables_dir):
    """Monthly taxable and tax-exempt check amounts and tax per business."""
    t = Tables(spark, tables_dir)
    return _sales.tax_summary_monthly(t.pos_orders, t.order_checks)


def payment_status_daily(spark, tables_dir):
    """Daily checks and value per business and payment status."""
    t = Tables(spark, tables_dir)
    return _sales.payment_status_daily(t.pos_orders, t.order_checks)


def server_performance(spark, tables_dir):
    """Orders, guests and sales per server and business."""
    return _sales.server_performance(order_facts_rows(spark, tables_dir))


def guest_size_distribution(spark, tables_dir):
    """Orders and order share per business and party size."""
    return _sales.guest_size_distribution(order_facts_rows(spark, tables_dir))


def fulfillment_lateness(spark, tables_dir):
    """Monthly share of promised orders closed late, and by how much."""
    return _sales.fulfillment_lateness(Tables(spark, tables_dir).pos_orders)


def menu_price_history(spark, tables_dir):
    """Every unit price charged per business and item, with first and last day."""
    return _sales.menu_price_history(sales_lines_rows(spark, tables_dir))


def rolling_7day_sales(spark, tables_dir, s: Settings = DEFAULT):
    """Dense daily net sales per business with a trailing seven-day total."""
    return _sales.rolling_7day_sales(order_facts_rows(spark, tables_dir, s), s)


def weekly_sales_change(spark, tables_dir):
    """Week-over-week net sales change per business; empty weeks are zero."""
    return _sales.weekly_sales_change(order_facts_rows(spark, tables_dir))


def holiday_sales_lift(spark, tables_dir, s: Settings = DEFAULT):
    """Average daily net sales on holidays against other calendar days."""
    return _sales.holiday_sales_lift(order_facts_rows(spark, tables_dir, s),
                                     Tables(spark, tables_dir).holidays, s)


def sales_anomaly_days(spark, tables_dir, s: Settings = DEFAULT):
    """Days far from the business's weekday median by a robust z-score."""
    return _sales.sales_anomaly_days(order_facts_rows(spark, tables_dir, s), s)


def business_kpi_monthly(spark, tables_dir):
    """Monthly orders, sales, guests, labour and labour cost per business."""
    return _sales.business_kpi_monthly(order_facts_rows(spark, tables_dir), labour_rows(spark, tables_dir))


def labor_vs_sales_daily(spark, tables_dir):
    """Daily labour hours and wages against net sales per business."""
    return _sales.labor_vs_sales_daily(order_facts_rows(spark, tables_dir), labour_rows(spark, tables_dir))


# labour reports --------------------------------------------------------------------

def employee_hours_weekly(spark, tables_dir):
    """Weekly shifts, hours, overtime and regular wages per employee."""
    return _labour.employee_hours_weekly(labour_rows(spark, tables_dir))


def overtime_report(spark, tables_dir):
    """Monthly overtime hours and cost per business."""
    return _labour.overtime_report(labour_rows(spark, tables_dir))


def tips_report(spark, tables_dir):
    """Monthly tips, gratuities and sales per employee."""
    return _labour.tips_report(labour_rows(spark, tables_dir))


def staff_on_clock_hourly(spark, tables_dir):
    """Staff on the clock and staff-hours per business and local hour."""
    return _labour.staff_on_clock_hourly(labour_rows(spark, tables_dir))


def multi_business_staff(spark, tables_dir):
    """Employees who worked at more than one business."""
    return _labour.multi_business_staff(labour_rows(spark, tables_dir))


def orders_outside_server_shift(spark, tables_dir):
    """Valid orders whose server was not clocked in when they opened."""
    return _labour.orders_outside_server_shift(order_facts_rows(spark, tables_dir), labour_rows(spark, tables_dir))


def open_time_entries(spark, tables_dir):
    """Live entries without a clock-out and how long they have been open."""
    return _labour.open_time_entries(labour_rows(spark, tables_dir))


def shift_anomalies(spark, tables_dir):
    """Suspicious live time entries, one row per entry and reason."""
    return _labour.shift_anomalies(labour_rows(spark, tables_dir))


# load jobs -----------------------------------------------------------------------

def ingest_orders(spark, tables_dir, warehouse: Warehouse | None = None,
                  first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """Accepted landed order pages into the three order staging tables."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _jobs.ingest_orders(t.api_responses, t.businesses, wh, first, last)


def ingest_time_entries(spark, tables_dir, warehouse: Warehouse | None = None,
                        first: _dt.date | None = None, last: _dt.date | None = None) -> DataFrame:
    """Accepted landed time-entry pages into staging ``time_entries``."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _jobs.ingest_time_entries(t.api_responses, t.businesses, wh, first, last)


def ingest_employees(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """The landed employee feed into ``employee`` and ``employee_job_ref``."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _jobs.ingest_employees(t.api_responses, t.businesses, wh)


def declared_feed(spark, tables_dir, warehouse: Warehouse | None = None, feed: FeedSpec = CASH_ENTRY_FEED) -> DataFrame:
    """Load a feed that is known by its declaration only (default: cash drawer movements); returns its staging rows."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    _jobs.load_feed(t.tender_responses, t.businesses, wh, feed)
    return wh.read_loaded(feed.table).select(*feed.table.names, "extract_date")


def unreadable_timestamps(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Times in landed documents that loading turns into NULL, counted per request and column; adds them to the load log."""
    wh = _wh(spark, tables_dir, warehouse)
    feeds = ["orders", "time_entries", "employees"]
    counts = [_quality.unreadable_times(_landed.landed_documents(Tables(spark, tables_dir).get(name), feeds)).select(
        F.lit(name).alias("landed_table"), "*") for name in ("api_responses", "tender_responses")]
    ensure_checkpoint_dir(spark)
    found = counts[0].unionByName(counts[1]).checkpoint()
    _jobs.record_unreadable_times(found.drop("landed_table"), wh)
    return found


def backfill_windows(spark, tables_dir, warehouse: Warehouse | None = None,
                     first: _dt.date | None = None, last: _dt.date | None = None,
                     businesses: list[str] | None = None) -> DataFrame:
    """Reload past days of chosen businesses (default: all landed days and businesses)."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _jobs.backfill_windows(t.api_responses, t.businesses, wh, first, last, businesses)


def daily_refresh(spark, tables_dir, warehouse: Warehouse | None = None,
                  run_date: _dt.date | None = None, s: Settings = DEFAULT) -> DataFrame:
    """The daily run for run date D (default 2025-10-31)."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _jobs.daily_refresh(t.api_responses, t.businesses, t.holidays, wh, run_date or s.run_date, s)


def incremental_summary_refresh(spark, tables_dir, warehouse: Warehouse | None = None,
                                s: Settings = DEFAULT) -> DataFrame:
    """Load landed orders and refresh only the affected days of the tickets summary."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _jobs.incremental_summary_refresh(t.api_responses, t.businesses, t.holidays, wh, s)


def restate_business_names(spark, tables_dir, warehouse: Warehouse | None = None, s: Settings = DEFAULT) -> DataFrame:
    """Restate all history under each business's present name and address, and rebuild what depends on it."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    return _jobs.restate_business_names(t.businesses, t.holidays, wh, s)


# payments and modifiers ---------------------------------------------------------------

def _tender_orders(spark, tables_dir, wh: Warehouse) -> DataFrame:
    """Newest orders of the landed pages with payments; rejected requests go to quarantine."""
    pages = Tables(spark, tables_dir).tender_responses.where("feed = 'orders'")
    ensure_checkpoint_dir(spark)
    counted = _landed.counted_page_summaries(pages).checkpoint()
    _jobs.quarantine(pages, wh, counted)
    return _tenders.newest_orders(_landed.landed_documents(pages, counted=counted)).checkpoint()


def order_payments(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Payments of landed orders with tip, type and refund; writes the payments table."""
    wh = _wh(spark, tables_dir, warehouse)
    return replace_table(_tenders.payments(_tender_orders(spark, tables_dir, wh)), wh.path("tenders", "payments"))


def tender_reconciliation(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """What checks came to and what was paid, per business and day.

    Also writes the payments, the totals per payment type and the checks that do not balance.
    """
    wh = _wh(spark, tables_dir, warehouse)
    orders = _tender_orders(spark, tables_dir, wh)
    checks = _tenders.check_tenders(orders)
    for name, rows in {"payments": _tenders.payments(orders), "tender_totals": _tenders.tender_totals(orders),
                       "unbalanced_checks": _tenders.unbalanced_checks(checks)}.items():
        replace_table(rows, wh.path("tenders", name))
    return replace_table(_tenders.reconciliation(checks), wh.path("tenders", "reconciliation"))


def accounting_journal(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Balanced journal of sales, tax, tips, refunds and tenders per business and day; writes the journal table."""
    wh = _wh(spark, tables_dir, warehouse)
    orders = _tender_orders(spark, tables_dir, wh)
    return replace_table(_tenders.journal(_tenders.check_tenders(orders), _tenders.tender_totals(orders)), wh.path("tenders", "journal"))


def order_modifiers(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Modifiers of every line item at every nesting depth; writes the modifiers table."""
    wh = _wh(spark, tables_dir, warehouse)
    return replace_table(_tenders.modifiers(_tender_orders(spark, tables_dir, wh)), wh.path("tenders", "modifiers"))


# current-state merges ----------------------------------------------------------------

def _merge(spark, path, spec, staged, landed_rows, deleted_path: str | None = None) -> DataFrame:
    """Merge rows into the current-state table at ``path``, which the first merge creates.

    With ``deleted_path``, keys whose newest version is deleted leave the table.
    That version is stored there, so that no older one brings the key back later.
    """
    schema = spec.schema().add(_jobs.FROM_LANDED, "boolean")
    paths = [path] + ([deleted_path] if deleted_path else [])
    for p in paths:
        ensure_table(spark, p, schema)
    existing = spark.read.schema(schema).parquet(*paths)
    merged = _jobs.merge_current(existing, staged, landed_rows, spec.key, spec.names)
    if deleted_path:
        ensure_checkpoint_dir(spark)
        merged = merged.checkpoint()
        # The marks come first: should the next write fail, a repeated merge ends the same.
        replace_table(merged.where("deleted"), deleted_path)
        merged = merged.where(not_true(F.col("deleted")))
    return replace_table(merged, path).drop(_jobs.FROM_LANDED)


def current_orders(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Upsert landed orders into the current orders table by ``order_id``."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    landed_rows = _flatten.flatten_orders(_docs(spark, tables_dir, "orders"), t.businesses)
    return _merge(spark, wh.path("current", "orders"), POS_ORDERS, t.pos_orders, landed_rows)


def current_time_entries(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge landed time entries: insert, replace older versions, delete deleted ones."""
    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    landed_rows = _flatten.flatten_time_entries(_docs(spark, tables_dir, "time_entries"), t.businesses)
    return _merge(spark, wh.path("current", "time_entries"), TIME_ENTRIES, t.time_entries, landed_rows,
                  wh.path("current", "deleted_time_entries"))


def current_employees(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Merge landed employees into the current roster: latest version and number of jobs of each.

    The stored roster has whole versions and job ids, so that later merges
    compare and count as one merge of all pages would.
    """
    wh = _wh(spark, tables_dir, warehouse)
    docs = _docs(spark, tables_dir, "employees")
    path = wh.path("current", "employees")
    emp = _flatten.flatten_employees(docs, Tables(spark, tables_dir).businesses)
    ensure_table(spark, path, emp.withColumn("job_ids", F.array().cast("array<string>")).schema)
    existing = spark.read.parquet(path)
    latest = latest_version(existing.select(*emp.columns).unionByName(emp), "employee_id")
    job_ids = _flatten.employee_job_bridge(docs).select("employee_id", "job_id").unionByName(
        existing.select("employee_id", F.explode("job_ids").alias("job_id"))
    ).groupBy("employee_id").agg(F.collect_set("job_id").alias("job_ids"))
    merged = latest.join(job_ids, "employee_id", "left").withColumn(
        "job_ids", F.coalesce("job_ids", F.array().cast("array<string>")))
    return replace_table(merged, path).select(
        "employee_id", F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        F.col("restaurant_external_id").alias("business_id"), "deleted",
        F.col("modifiedDate").alias("modified"), F.size("job_ids").cast("bigint").alias("jobs"),
    )


# streaming -----------------------------------------------------------------------------

def _page_stream(spark, tables_dir, max_files_per_trigger=None, table="api_responses"):
    from ledgerline.streaming.landing import page_stream

    return page_stream(spark, tables_dir, f"{table}.parquet", max_files_per_trigger)


def incremental_ingest(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Landed pages as a stream into staging; rows loaded per table and day."""
    from ledgerline.streaming import jobs as stream_jobs

    wh = _wh(spark, tables_dir, warehouse)
    return stream_jobs.incremental_ingest(spark, _page_stream(spark, tables_dir),
                                          Tables(spark, tables_dir).businesses, wh)


def streaming_order_dedup(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Each landed order once, with its earliest appearance and copies."""
    from ledgerline.streaming import jobs as stream_jobs

    wh = _wh(spark, tables_dir, warehouse)
    return stream_jobs.order_dedup(spark, _page_stream(spark, tables_dir), wh)


def streaming_ticket_counts_hourly(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Valid orders and check totals per business and local hour, from the page stream."""
    from ledgerline.streaming import jobs as stream_jobs

    wh = _wh(spark, tables_dir, warehouse)
    return stream_jobs.ticket_counts_hourly(spark, _page_stream(spark, tables_dir), wh)


def late_payment_changes(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Orders whose payments or refunds changed after they were first fetched, from the page stream."""
    from ledgerline.streaming import late_payments

    wh = _wh(spark, tables_dir, warehouse)
    return late_payments.late_payment_changes(spark, _page_stream(spark, tables_dir, table="tender_responses"), wh)


# approximate reports, baskets, forecasts ------------------------------------------------

def approx_distinct_items_daily(spark, tables_dir):
    """Approximate distinct items per business and day (HyperLogLog++)."""
    from ledgerline.plans import approx

    return approx.approx_distinct_items_daily(sales_lines_rows(spark, tables_dir))


def approx_heavy_items(spark, tables_dir):
    """Items with at least one percent of their business's lines."""
    from ledgerline.plans import approx

    return approx.approx_heavy_items(sales_lines_rows(spark, tables_dir))


def approx_ticket_percentiles(spark, tables_dir):
    """Approximate median, 90th and 99th percentile order totals per business."""
    from ledgerline.plans import approx

    return approx.approx_ticket_percentiles(order_facts_rows(spark, tables_dir))


def basket_pairs(spark, tables_dir, min_count: int = 20):
    """Item pairs bought together on a check, with support, confidence and lift."""
    from ledgerline.plans import baskets

    return baskets.basket_pairs(sales_lines_rows(spark, tables_dir), min_count)


def frequent_itemsets(spark, tables_dir):
    """All frequent itemsets per business, down to the minimum support."""
    from ledgerline.plans import baskets

    return baskets.frequent_itemsets(sales_lines_rows(spark, tables_dir))


def sales_forecast(spark, tables_dir, cut: _dt.date | None = None, s: Settings = DEFAULT):
    """Daily net sales forecast per business for the fourteen days after the cut."""
    from ledgerline.plans import forecast

    return forecast.sales_forecast(order_facts_rows(spark, tables_dir, s), cut, s)


def labor_demand_forecast(spark, tables_dir, s: Settings = DEFAULT):
    """Staff hours needed per business, day and hour for the next fourteen days."""
    from ledgerline.plans import forecast

    staff = _labour.staff_on_clock_hourly(labour_rows(spark, tables_dir), s)
    return forecast.labor_demand_forecast(order_facts_rows(spark, tables_dir, s), staff, None, s)


def item_demand_forecast(spark, tables_dir, s: Settings = DEFAULT):
    """Daily quantity per business and item for the next week."""
    from ledgerline.plans import forecast

    return forecast.item_demand_forecast(sales_lines_rows(spark, tables_dir, s), None, s)


# extension points -----------------------------------------------------------------------

def custom_feed(spark, tables_dir, warehouse: Warehouse | None = None) -> DataFrame:
    """Load the employee feed through a custom transform (wage overrides, contacts)."""
    from ledgerline.plans import custom

    wh = _wh(spark, tables_dir, warehouse)
    return custom.load_feed(Tables(spark, tables_dir).api_responses, custom.EMPLOYEE_WAGES,
                            lambda name: wh.path("staging", name))


def parameterized_report(spark, tables_dir, warehouse: Warehouse | None = None,
                         sql: str | None = None, run_date: _dt.date | None = None,
                         s: Settings = DEFAULT) -> DataFrame:
    """Replace a table from run-date parameterised SQL (default: weekly check totals).

    The SQL names its tables in braces, such as ``{pos_orders}``; staging
    tables have the current version of each row.
    """
    from ledgerline.plans import custom

    wh = _wh(spark, tables_dir, warehouse)
    t = Tables(spark, tables_dir)
    views = {n: _facts.current(t.get(n), n) for n in STAGING_NAMES} | {"holidays": t.holidays}
    return custom.parameterized_table(spark, sql or custom.WEEKLY_CHECK_TOTALS_SQL, run_date or s.run_date,
                                      views, wh.path("curated", "parameterized_report"))

"""Data-quality reports and diagnostics over staging.

Diagnostics (row counts, date coverage, employee ids) stay distributed: they
return DataFrames instead of collecting sets on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import local_time
from ledgerline.functions.time import wall_clock
from ledgerline.operators.flatten import elements, field, is_scalar, scalar_text
from ledgerline.plans.facts import current, valid_current_orders
from ledgerline.settings import DEFAULT, Settings
from ledgerline.specs import EMPLOYEE_FEED, FEED_TABLES, STAGING_TABLES, TIME_ENTRY_FEED, FeedSpec
from ledgerline.operators.versions import duplicate_profile


def date_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and earliest and latest ``createdDate`` per staging table."""
    parts = [
        df.agg(
            F.count(F.lit(1)).alias("rows"), F.min("createdDate").alias("min_created"),
            F.max("createdDate").alias("max_created"),
        ).select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return _stack(parts)


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_employee_ids(time_entries: DataFrame) -> DataFrame:
    return (
        time_entries.where(F.col("employee_id").isNotNull() & (F.col("employee_id") != ""))
        .select("employee_id").distinct()
    )


def duplicate_load_report(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [
        duplicate_profile(df.select(*STAGING_TABLES[name].names), STAGING_TABLES[name].key)
        .select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    ]
    return _stack(parts)


def reconcile_check_amounts(checks: DataFrame, selections: DataFrame) -> DataFrame:
    """Current checks whose amount or tax differs from their live lines."""
    c = current(checks, "order_checks")
    lines = current(selections, "order_check_selections").where(~F.coalesce(F.col("voided"), F.lit(False)))
    sums = lines.groupBy(F.col("check_id").alias("l_check_id")).agg(
        F.sum("price").alias("la"), F.sum(F.coalesce(F.col("tax"), F.lit(0))).alias("lt")
    )
    j = c.join(sums, c["check_id"] == sums["l_check_id"], "left")
    la = F.coalesce(F.col("la"), F.lit(0)).cast("decimal(28,2)")
    lt = F.coalesce(F.col("lt"), F.lit(0)).cast("decimal(28,2)")
    out = j.select(
        "check_id", "order_id", "amount", la.alias("line_amount"),
        F.col("taxAmount").alias("tax_amount"), lt.alias("line_tax"),
        (F.col("amount") - la).cast("decimal(29,2)").alias("difference"),
    )
    differs = (
        F.col("amount").isNull() | F.col("tax_amount").isNull()
        | (F.col("amount") != F.col("line_amount")) | (F.col("tax_amount") != F.col("line_tax"))
    )
    return out.where(differs)


def orphan_selections(selections: DataFrame, pos_orders: DataFrame) -> DataFrame:
    """Current lines with a NULL order key or an order id never staged."""
    lines = current(selections, "order_check_selections")
    known = pos_orders.select(F.col("order_id").alias("k")).distinct()
    orphans = lines.join(known, lines["order_id"] == known["k"], "left_anti")
    return orphans.select("selection_id", "order_id", "check_id", "price", F.col("itemId").alias("item_id"))


def orders_without_checks(pos_orders: DataFrame, checks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    o = valid_current_orders(pos_orders, s)
    has = checks.select(F.col("order_id").alias("k")).where(F.col("k").isNotNull()).distinct()
    out = o.join(has, o["order_id"] == has["k"], "left_anti")
    return out.select("order_id", F.col("restaurant_external_id").alias("business_id"), "opened_local", "source")


def split_bill_collapse(pos_orders: DataFrame, checks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    o = valid_current_orders(pos_orders, s).select(F.col("order_id").alias("k"))
    c = current(checks, "order_checks")
    c = c.join(o, c["order_id"] == o["k"], "left_semi")
    per = c.groupBy(
        "order_id", "amount", F.col("taxAmount").alias("tax_amount"), F.col("totalAmount").alias("total_amount")
    ).agg(F.countDistinct("check_id").alias("checks"))
    return per.where(F.col("checks") >= 2)


def business_history(pos_orders: DataFrame, time_entries: DataFrame, businesses: DataFrame,
                     s: Settings = DEFAULT) -> DataFrame:
    off = s.local_offset_hours
    cols = ["restaurant_external_id", "restaurant_name", "restaurant_address"]
    sight = pos_orders.select(*cols, F.to_date(local_time(F.col("openedDate"), off)).alias("d")).unionByName(
        time_entries.select(*cols, F.to_date(local_time(F.col("inDate"), off)).alias("d"))
    )
    per = sight.groupBy(*cols).agg(
        F.min("d").alias("first_seen"), F.max("d").alias("last_seen"), F.count(F.lit(1)).alias("rows")
    )
    b = businesses.select(F.col("external_id").alias("_id"), F.col("name").alias("_n"), F.col("address").alias("_a"))
    j = per.join(b, per["restaurant_external_id"] == b["_id"], "left")
    is_current = F.coalesce(
        F.col("_id").isNotNull()
        & F.col("restaurant_name").eqNullSafe(F.col("_n"))
        & F.col("restaurant_address").eqNullSafe(F.col("_a")),
        F.lit(False),
    )
    return j.select(
        F.col("restaurant_external_id").alias("business_id"),
        F.col("restaurant_name").alias("business_name"),
        F.col("restaurant_address").alias("business_address"),
        "first_seen", "last_seen", "rows", is_current.alias("is_current"),
    )


def unreadable_times(docs: DataFrame, flat: Sequence[FeedSpec] = (TIME_ENTRY_FEED, EMPLOYEE_FEED)) -> DataFrame:
    """Times that loading turns into NULL, per request, table and time column.

    ``docs`` are landed documents of the order feed and of the feeds in ``flat``.
    ``filled`` counts the column's values (JSON null, objects and arrays are none),
    ``unreadable`` those that are no time. All columns of all nested tables are
    counted in one pass over the documents.
    """
    orders = [STAGING_TABLES[t] for t in FEED_TABLES["orders"]]
    columns = {spec.name: spec.timestamp_columns() for spec in (*orders, *[f.table for f in flat])}
    names = sorted({c for of_table in columns.values() for c in of_table})
    item = lambda table, v: F.struct(F.lit(table).alias("table_name"), v.alias("item"))
    alone = lambda table: F.array(item(table, F.col("doc")))
    checks = elements(F.col("doc"), "checks")
    nested = F.concat(
        alone("pos_orders"), F.transform(checks, lambda c: item("order_checks", c)),
        F.flatten(F.transform(checks, lambda c: F.transform(
            elements(c, "selections"), lambda s: item("order_check_selections", s)))))
    items = F.when(F.col("feed") == "orders", nested)
    for feed in flat:
        items = items.when(F.col("feed") == feed.name, alone(feed.table.name))
    counts = []
    for name in names:
        v = field(F.col("item"), name)
        filled = is_scalar(v) & (F.schema_of_variant(v) != "VOID")
        counts += [F.count_if(filled).alias(f"{name}_filled"),
                   F.count_if(filled & wall_clock(scalar_text(v)).isNull()).alias(f"{name}_unreadable")]
    per_table = docs.select("request_id", F.inline(items)).groupBy("request_id", "table_name").agg(*counts)
    listed = F.create_map(*[x for t, own in columns.items() for x in (F.lit(t), F.array(*map(F.lit, own)))])
    rows = per_table.select("request_id", "table_name", F.inline(F.array(*[F.struct(
        F.lit(c).alias("column_name"), F.col(f"{c}_filled").alias("filled"), F.col(f"{c}_unreadable").alias("unreadable"))
        for c in names])))
    return rows.where((F.col("unreadable") > 0) & F.array_contains(listed[F.col("table_name")], F.col("column_name")))

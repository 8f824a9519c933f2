"""Current state and sales facts.

* ``current``: the latest version of each staging key (see
  ``operators.versions.latest_version``).
* ``sales_lines``: every live line of every valid current order.
* ``order_facts``: one row per valid current order with check totals and net
  line sales.

Check and line aggregates are computed per ``order_id`` before they are
joined to the orders, so every join is between tables keyed on ``order_id``
and the aggregation's partitioning is reused by the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import local_time, not_true, valid_order
from ledgerline.operators.versions import latest_version
from ledgerline.settings import DEFAULT, Settings
from ledgerline.specs import STAGING_TABLES


def current(df: DataFrame, table: str) -> DataFrame:
    """Latest version per key of a staging table, in table column order."""
    spec = STAGING_TABLES[table]
    return latest_version(df.select(*spec.names), spec.key)


def valid_current_orders(pos_orders: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Current orders that are valid, with local opening time and date."""
    o = current(pos_orders, "pos_orders").where(valid_order())
    opened = local_time(F.col("openedDate"), s.local_offset_hours)
    return o.withColumns({"opened_local": opened, "business_date": F.to_date(opened)})


def sales_lines(pos_orders: DataFrame, selections: DataFrame, s: Settings = DEFAULT,
                valid_orders: DataFrame | None = None) -> DataFrame:
    """Live lines (``voided`` not true) of valid current orders.

    ``valid_orders`` may pass an already computed ``valid_current_orders``.
    """
    vo = valid_orders if valid_orders is not None else valid_current_orders(pos_orders, s)
    orders = vo.select(
        F.col("order_id").alias("o_order_id"), F.col("restaurant_external_id").alias("business_id"),
        "opened_local", "business_date",
    )
    lines = current(selections, "order_check_selections").where(not_true(F.col("voided")))
    joined = lines.join(orders, lines["order_id"] == orders["o_order_id"], "inner")
    return joined.select(
        "selection_id", "order_id", "check_id", "business_id", "opened_local", "business_date",
        F.col("itemId").alias("item_id"),
        F.col("displayName").alias("item_name"),
        F.col("salesCategoryId").alias("sales_category_id"),
        F.col("diningOptionId").alias("dining_option_id"),
        "quantity",
        F.col("receiptLinePrice").alias("unit_price"),
        F.col("preDiscountPrice").alias("pre_discount_price"),
        "price", "tax",
    )


def order_facts(pos_orders: DataFrame, checks: DataFrame, selections: DataFrame,
                s: Settings = DEFAULT) -> DataFrame:
    """One row per valid current order with check totals and net line sales."""
    orders = valid_current_orders(pos_orders, s)
    check_totals = current(checks, "order_checks").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("checks"),
        F.sum("totalAmount").alias("order_total"),
        F.sum("taxAmount").alias("tax_total"),
    )
    line_totals = sales_lines(pos_orders, selections, s, orders).groupBy("order_id").agg(
        F.sum("price").alias("net_sales"), F.count(F.lit(1)).alias("lines")
    )
    out = orders.join(check_totals, "order_id", "left").join(line_totals, "order_id", "left")
    return out.select(
        "order_id",
        F.col("restaurant_external_id").alias("business_id"),
        F.col("restaurant_name").alias("business_name"),
        "opened_local", "business_date", "source", "server_id",
        F.col("numberOfGuests").alias("guests"),
        F.coalesce("checks", F.lit(0).cast("bigint")).alias("checks"),
        F.col("order_total").cast("decimal(28,2)").alias("order_total"),
        F.col("tax_total").cast("decimal(28,2)").alias("tax_total"),
        F.coalesce("net_sales", F.lit(0).cast("decimal(28,2)")).cast("decimal(28,2)").alias("net_sales"),
        F.coalesce("lines", F.lit(0).cast("bigint")).alias("lines"),
    )


def current_labour(time_entries: DataFrame) -> DataFrame:
    """Current time entries that are live (``deleted`` false; NULL excluded)."""
    from ledgerline.functions import not_deleted

    return current(time_entries, "time_entries").where(not_deleted())

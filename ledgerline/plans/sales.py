"""Sales reports over order facts and sales lines.

Every report aggregates facts by business and a time bucket before anything
else, so the map side pre-aggregates a busy business's rows and the shuffle
carries one partial row per group and task. Shares and ranks are windows over
the already aggregated rows, whose partitions are small (items, sources or
days of one business).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import daypart, local_time, month_start, valid_order, week_start
from ledgerline.operators.timeseries import calendar_days
from ledgerline.plans.facts import current, valid_current_orders
from ledgerline.settings import DEFAULT, Settings

D28 = "decimal(28,2)"


def _zero(c, t=D28):
    return F.coalesce(c, F.lit(0).cast(t)).cast(t)


def iso_weekday(d):
    """ISO day of week, 1 = Monday … 7 = Sunday."""
    return ((F.dayofweek(d) + 5) % 7 + 1).cast("int")


def item_sales_daily(lines: DataFrame) -> DataFrame:
    return lines.groupBy("business_id", "business_date", "item_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
        F.sum("price").cast(D28).alias("net_sales"),
        F.sum("tax").cast(D28).alias("tax"),
    )


def top_items_by_business(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best-selling items of each business by net sales."""
    per_item = lines.groupBy("business_id", "item_id").agg(
        F.sum("price").cast(D28).alias("net_sales"),
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
    )
    w = Window.partitionBy("business_id").orderBy(F.desc("net_sales"), F.asc_nulls_last("item_id"))
    ranked = per_item.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select("business_id", "rank", "item_id", "net_sales", "quantity")


def hourly_ticket_profile(facts: DataFrame) -> DataFrame:
    out = facts.groupBy(
        "business_id", iso_weekday(F.col("business_date")).alias("weekday"),
        F.hour("opened_local").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_total").alias("_total"),
        F.count("order_total").alias("_n"),
    )
    return out.select(
        "business_id", "weekday", "hour", "orders", _zero(F.col("_total")).alias("order_total"),
        F.when(F.col("_n") > 0, F.col("_total").cast("double") / F.col("_n")).alias("avg_order_total"),
    )


def daypart_sales(facts: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    return facts.groupBy(
        "business_id", "business_date", daypart(F.col("opened_local"), s).alias("daypart")
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        _zero(F.sum("order_total")).alias("order_total"),
        F.sum("net_sales").cast(D28).alias("net_sales"),
    )


def order_source_mix(facts: DataFrame) -> DataFrame:
    per = facts.groupBy(
        "business_id", month_start(F.col("business_date")).alias("month"), "source"
    ).agg(F.count(F.lit(1)).alias("orders"), F.sum("net_sales").cast(D28).alias("net_sales"))
    w = Window.partitionBy("business_id", "month")
    return per.withColumn("order_share", F.col("orders") / F.sum("orders").over(w))


def dining_option_mix(lines: DataFrame) -> DataFrame:
    per = lines.groupBy("business_id", "dining_option_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("price").cast(D28).alias("net_sales")
    )
    total = F.sum("net_sales").over(Window.partitionBy("business_id"))
    return per.withColumn(
        "sales_share", F.when(total != 0, F.col("net_sales").cast("double") / total.cast("double"))
    )


def sales_category_mix(lines: DataFrame) -> DataFrame:
    return lines.groupBy(
        "business_id", month_start(F.col("business_date")).alias("month"), "sales_category_id"
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("decimal(22,3)").alias("quantity"),
        F.sum("price").cast(D28).alias("net_sales"),
    )


def _valid_orders_small(pos_orders: DataFrame, s: Settings) -> DataFrame:
    return valid_current_orders(pos_orders, s).select(
        F.col("order_id").alias("o_order_id"), F.col("restaurant_external_id").alias("business_id"),
        "business_date", month_start(F.col("business_date")).alias("month"),
    )


def discount_and_void_summary(pos_orders: DataFrame, selections: DataFrame,
                              s: Settings = DEFAULT) -> DataFrame:
    orders = _valid_orders_small(pos_orders, s)
    lines = current(selections, "order_check_selections")
    j = lines.join(orders, lines["order_id"] == orders["o_order_id"], "inner")
    voided = F.coalesce(F.col("voided"), F.lit(False))
    discounted = ~voided & (F.col("preDiscountPrice") > F.col("price"))
    return j.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(voided).alias("voided_lines"),
        _zero(F.sum(F.when(voided, F.col("price")))).alias("voided_amount"),
        F.count_if(discounted).alias("discounted_lines"),
        _zero(F.sum(F.when(discounted, F.col("preDiscountPrice") - F.col("price"))),
              "decimal(29,2)").alias("discount_amount"),
    )


def _checks_of_valid_orders(pos_orders: DataFrame, checks: DataFrame, s: Settings) -> DataFrame:
    orders = _valid_orders_small(pos_orders, s)
    c = current(checks, "order_checks")
    return c.join(orders, c["order_id"] == orders["o_order_id"], "inner")


def tax_summary_monthly(pos_orders: DataFrame, checks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    j = _checks_of_valid_orders(pos_orders, checks, s)
    exempt = F.coalesce(F.col("taxExempt"), F.lit(False))
    return j.groupBy("business_id", "month").agg(
        F.count(F.lit(1)).alias("checks"),
        _zero(F.sum(F.when(~exempt, F.col("amount")))).alias("taxable_sales"),
        _zero(F.sum(F.when(exempt, F.col("amount")))).alias("exempt_sales"),
        _zero(F.sum("taxAmount")).alias("tax"),
    )


def payment_status_daily(pos_orders: DataFrame, checks: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    j = _checks_of_valid_orders(pos_orders, checks, s)
    return j.groupBy("business_id", "business_date", F.col("paymentStatus").alias("payment_status")).agg(
        F.count(F.lit(1)).alias("checks"), _zero(F.sum("totalAmount")).alias("total_amount")
    )


def server_performance(facts: DataFrame) -> DataFrame:
    per = facts.where(F.col("server_id").isNotNull()).groupBy("business_id", "server_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("guests"), F.lit(0)).cast("bigint").alias("guests"),
        F.sum("order_total").alias("_total"),
        F.count("order_total").alias("_n"),
        F.sum("net_sales").cast(D28).alias("net_sales"),
    )
    return per.select(
        "business_id", "server_id", "orders", "guests", _zero(F.col("_total")).alias("order_total"),
        "net_sales",
        F.when(F.col("_n") > 0, F.col("_total").cast("double") / F.col("_n")).alias("avg_order_total"),
        F.when(F.col("guests") != 0, F.col("net_sales").cast("double") / F.col("guests")).alias("sales_per_guest"),
    )


def guest_size_distribution(facts: DataFrame) -> DataFrame:
    per = facts.groupBy("business_id", "guests").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("net_sales").cast("double")).alias("avg_net_sales")
    )
    share = F.col("orders") / F.sum("orders").over(Window.partitionBy("business_id"))
    return per.select("business_id", "guests", "orders", share.alias("order_share"), "avg_net_sales")


def fulfillment_lateness(pos_orders: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    o = valid_current_orders(pos_orders, s).where(
        F.col("promisedDate").isNotNull() & F.col("closedDate").isNotNull()
    )
    late_by = F.timestamp_diff("MICROSECOND", F.col("promisedDate"), F.col("closedDate")) / 60_000_000.0
    late = F.col("closedDate") > F.col("promisedDate")
    per = o.groupBy(
        F.col("restaurant_external_id").alias("business_id"),
        month_start(F.col("business_date")).alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(late).alias("late_orders"),
        F.avg(F.when(late, late_by)).alias("avg_minutes_late"),
        F.max(F.when(late, late_by)).alias("max_minutes_late"),
    )
    return per.select(
        "business_id", "month", "orders", "late_orders",
        (F.col("late_orders") / F.col("orders")).alias("late_share"),
        "avg_minutes_late", "max_minutes_late",
    )


def menu_price_history(lines: DataFrame) -> DataFrame:
    return lines.groupBy("business_id", "item_id", "unit_price").agg(
        F.min("business_date").alias("first_seen"),
        F.max("business_date").alias("last_seen"),
        F.count(F.lit(1)).alias("lines"),
    )


def daily_net_sales(facts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Dense ``(business_id, business_date, daily_net_sales)`` over the calendar.

    Every business of the facts gets every calendar date (0 without orders);
    facts dated outside the calendar contribute nothing.
    """
    daily = facts.groupBy("business_id", F.col("business_date").alias("d")).agg(
        F.sum("net_sales").alias("daily")
    )
    grid = facts.select("business_id").distinct().select(
        "business_id", F.explode(calendar_days(start, end)).alias("business_date")
    )
    j = grid.join(
        daily, (grid["business_id"] == daily["business_id"]) & (grid["business_date"] == daily["d"]), "left"
    )
    return j.select(grid["business_id"], "business_date", _zero(F.col("daily")).alias("daily_net_sales"))


def rolling_7day_sales(facts: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    daily = daily_net_sales(facts, s.calendar_start, s.run_date)
    w = Window.partitionBy("business_id").orderBy("business_date").rowsBetween(-6, 0)
    return daily.withColumn("rolling_7d_net_sales", F.sum("daily_net_sales").over(w).cast("decimal(38,2)"))


def weekly_sales_change(facts: DataFrame) -> DataFrame:
    f = facts.withColumn("week_start", week_start(F.col("business_date"))).where(F.col("week_start").isNotNull())
    weekly = f.groupBy("business_id", F.col("week_start").alias("w")).agg(
        F.sum("net_sales").alias("ns"), F.count(F.lit(1)).alias("n")
    )
    span = weekly.groupBy("business_id").agg(F.min("w").alias("lo"), F.max("w").alias("hi"))
    weeks = span.select("business_id", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    j = weeks.join(weekly, (weeks["business_id"] == weekly["business_id"]) & (weeks["week_start"] == weekly["w"]), "left")
    out = j.select(
        weeks["business_id"], "week_start", _zero(F.col("ns")).alias("net_sales"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("orders"),
    )
    prev = F.lag("net_sales").over(Window.partitionBy("business_id").orderBy("week_start"))
    out = out.withColumn("prev_net_sales", prev)
    return out.withColumn(
        "change_pct",
        F.when(F.col("prev_net_sales") != 0,
               (F.col("net_sales") - F.col("prev_net_sales")).cast("double")
               / F.col("prev_net_sales").cast("double") * 100),
    )


def holiday_sales_lift(facts: DataFrame, holidays: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    daily = daily_net_sales(facts, s.calendar_start, s.run_date)
    h = holidays.select(F.col("holiday_date")).distinct()
    flagged = daily.join(h, daily["business_date"] == h["holiday_date"], "left")
    is_h = F.col("holiday_date").isNotNull()
    x = F.col("daily_net_sales").cast("double")
    per = flagged.groupBy("business_id").agg(
        F.count_if(is_h).alias("holiday_days"),
        F.avg(F.when(is_h, x)).alias("holiday_avg"),
        F.avg(F.when(~is_h, x)).alias("other_avg"),
    )
    return per.withColumn(
        "lift_pct",
        F.when(F.col("other_avg") != 0, (F.col("holiday_avg") / F.col("other_avg") - 1) * 100),
    )


def sales_anomaly_days(facts: DataFrame, s: Settings = DEFAULT, threshold: float = 3.5) -> DataFrame:
    """Days far from the business's weekday median, by a robust z-score (MAD)."""
    daily = daily_net_sales(facts, s.calendar_start, s.run_date).select(
        "business_id", "business_date", F.col("daily_net_sales").cast("double").alias("x"),
        iso_weekday(F.col("business_date")).alias("wd"),
    )
    g = Window.partitionBy("business_id", "wd")
    with_m = daily.withColumn("m", F.median("x").over(g))
    with_mad = with_m.withColumn("mad", F.median(F.abs(F.col("x") - F.col("m"))).over(g))
    z = (F.col("x") - F.col("m")) / (F.lit(1.4826) * F.col("mad"))
    out = with_mad.where(F.col("mad") != 0).withColumn("robust_z", z)
    return out.where(F.abs("robust_z") > threshold).select(
        "business_id", "business_date", F.col("x").alias("net_sales"),
        F.col("m").alias("weekday_median"), "robust_z",
    )


def business_kpi_monthly(facts: DataFrame, labour: DataFrame) -> DataFrame:
    """Monthly orders, sales, guests and labour per business.

    Sales and labour are stacked and summed in one aggregation instead of a
    full outer join of the two monthly tables.
    """
    zero_d = F.lit(0).cast(D28)
    sales = facts.select(
        "business_id", month_start(F.col("business_date")).alias("month"),
        F.lit(1).alias("o"), F.col("net_sales").cast(D28).alias("ns"),
        F.col("guests").cast("bigint").alias("g"),
        F.lit(None).cast("decimal(12,6)").alias("h"), F.lit(None).cast("decimal(31,8)").alias("w"),
    )
    lab = labour.select(
        F.col("restaurant_external_id").alias("business_id"),
        month_start(F.col("businessDate")).alias("month"),
        F.lit(0).alias("o"), zero_d.alias("ns"), F.lit(None).cast("bigint").alias("g"),
        F.col("regularHours").alias("h"), (F.col("regularHours") * F.col("hourlyWage")).alias("w"),
    )
    per = sales.unionByName(lab).groupBy("business_id", "month").agg(
        F.sum("o").cast("bigint").alias("orders"),
        F.sum("ns").cast(D28).alias("net_sales"),
        F.coalesce(F.sum("g"), F.lit(0)).cast("bigint").alias("guests"),
        _zero(F.sum("h"), "decimal(22,6)").alias("labor_hours"),
        _zero(F.sum("w"), "decimal(38,8)").alias("labor_wages"),
    )
    return per.select(
        "business_id", "month", "orders", "net_sales",
        F.when(F.col("orders") > 0, F.col("net_sales").cast("double") / F.col("orders")).alias("avg_net_per_order"),
        "guests", "labor_hours", "labor_wages",
        F.when(F.col("net_sales") != 0,
               F.col("labor_wages").cast("double") / F.col("net_sales").cast("double") * 100).alias("labor_cost_pct"),
    )


def labor_vs_sales_daily(facts: DataFrame, labour: DataFrame) -> DataFrame:
    """Daily labour hours and wages against net sales per business."""
    sales = facts.select(
        "business_id", "business_date", F.lit(1).alias("o"), F.col("net_sales").cast(D28).alias("ns"),
        F.lit(None).cast("decimal(12,6)").alias("h"), F.lit(None).cast("decimal(31,8)").alias("w"),
    )
    lab = labour.select(
        F.col("restaurant_external_id").alias("business_id"), F.col("businessDate").alias("business_date"),
        F.lit(0).alias("o"), F.lit(0).cast(D28).alias("ns"),
        F.col("regularHours").alias("h"), (F.col("regularHours") * F.col("hourlyWage")).alias("w"),
    )
    per = sales.unionByName(lab).groupBy("business_id", "business_date").agg(
        _zero(F.sum("h"), "decimal(22,6)").alias("labor_hours"),
        _zero(F.sum("w"), "decimal(38,8)").alias("labor_wages"),
        F.sum("ns").cast(D28).alias("net_sales"),
        F.sum("o").cast("bigint").alias("orders"),
    )
    return per.withColumn(
        "labor_cost_pct",
        F.when(F.col("net_sales") != 0,
               F.col("labor_wages").cast("double") / F.col("net_sales").cast("double") * 100),
    )


def menu_items(lines: DataFrame) -> DataFrame:
    """One readable name per menu item, with how often, where and when it was sold.

    Names vote in two steps: first without regard to case, then by spelling. So
    lines in capitals, with spaces around the name or with a free text do not
    change it. Ties go to the smallest name; an item without any name has NULL.
    """
    name = F.regexp_replace("item_name", r"(?U)^\s+|\s+$", "")
    sold = lines.where(F.col("item_id").isNotNull())
    spelled = sold.select("item_id", name.alias("name")).where("name != ''").groupBy("item_id", "name").agg(F.count("*").alias("lines"))
    alike = spelled.groupBy("item_id", F.lower("name").alias("plain")).agg(
        F.sum("lines").alias("lines"), F.min(F.struct((-F.col("lines")).alias("votes"), "name")).alias("best"))
    names = alike.groupBy("item_id").agg(F.min(F.struct((-F.col("lines")).alias("votes"), "plain", "best.name")).alias("won"))
    facts = sold.groupBy("item_id").agg(
        F.countDistinct("item_name").alias("spellings"), F.countDistinct("business_id").alias("businesses"),
        F.count("*").alias("lines"), F.min("business_date").alias("first_sold"), F.max("business_date").alias("last_sold"))
    return facts.join(names, "item_id", "left").select(
        "item_id", F.col("won.name").alias("item_name"), "spellings", "businesses", "lines", "first_sold", "last_sold")

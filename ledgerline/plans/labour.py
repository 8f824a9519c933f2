"""Labour reports over current live time entries.

Input rows are the latest version of each time entry with ``deleted`` false
(see ``plans.facts.current_labour``). Hours and wages stay decimal; the
wage of an entry is regular hours × hourly wage.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions import local_time, month_start, week_start
from ledgerline.settings import DEFAULT, Settings


def _zero(c, t):
    return F.coalesce(c, F.lit(0).cast(t)).cast(t)


def _hours_between(a, b):
    return F.timestamp_diff("MICROSECOND", a, b) / 3_600_000_000.0


def employee_hours_weekly(labour: DataFrame) -> DataFrame:
    return labour.groupBy("employee_id", week_start(F.col("businessDate")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("shifts"),
        F.countDistinct("restaurant_external_id").alias("businesses"),
        _zero(F.sum("regularHours"), "decimal(22,6)").alias("regular_hours"),
        _zero(F.sum("overtimeHours"), "decimal(22,6)").alias("overtime_hours"),
        _zero(F.sum(F.col("regularHours") * F.col("hourlyWage")), "decimal(38,8)").alias("regular_wages"),
    )


def overtime_report(labour: DataFrame, multiplier: Decimal = Decimal("1.5")) -> DataFrame:
    k = F.lit(multiplier)
    return labour.groupBy(
        F.col("restaurant_external_id").alias("business_id"),
        month_start(F.col("businessDate")).alias("month"),
    ).agg(
        _zero(F.sum("overtimeHours"), "decimal(22,6)").alias("overtime_hours"),
        F.countDistinct(F.when(F.col("overtimeHours") > 0, F.col("employee_id"))).alias("employees_with_overtime"),
        _zero(F.sum(F.col("overtimeHours") * F.col("hourlyWage") * k), "decimal(38,9)").alias("overtime_cost"),
    )


def tips_report(labour: DataFrame) -> DataFrame:
    d28 = "decimal(28,2)"
    return labour.groupBy("employee_id", month_start(F.col("businessDate")).alias("month")).agg(
        _zero(F.sum("declaredCashTips"), d28).alias("declared_cash_tips"),
        _zero(F.sum("nonCashTips"), d28).alias("non_cash_tips"),
        _zero(F.sum("tipsWithheld"), d28).alias("tips_withheld"),
        _zero(F.sum("cashSales"), d28).alias("cash_sales"),
        _zero(F.sum("nonCashSales"), d28).alias("non_cash_sales"),
        (_zero(F.sum("cashGratuityServiceCharges"), d28)
         + _zero(F.sum("nonCashGratuityServiceCharges"), d28)).cast("decimal(29,2)").alias("gratuities"),
    )


def _hour_floor(ts):
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def staff_on_clock_hourly(labour: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Distinct staff and staff-hours per business and local hour slot.

    Each entry is expanded into the hour slots its interval overlaps (bounded
    by the shift's length), then slots are aggregated.
    """
    e = labour.where(
        F.col("inDate").isNotNull() & F.col("outDate").isNotNull() & (F.col("outDate") > F.col("inDate"))
    ).select(
        F.col("restaurant_external_id").alias("business_id"), "employee_id",
        local_time(F.col("inDate"), s.local_offset_hours).alias("cin"),
        local_time(F.col("outDate"), s.local_offset_hours).alias("cout"),
    )
    last = _hour_floor(F.col("cout") - F.expr("INTERVAL 1 MICROSECOND"))
    slots = e.select(
        "*", F.explode(F.sequence(_hour_floor(F.col("cin")), last, F.expr("INTERVAL 1 HOUR"))).alias("slot")
    )
    slot_end = F.col("slot") + F.expr("INTERVAL 1 HOUR")
    overlap = _hours_between(F.greatest("cin", "slot"), F.least(F.col("cout"), slot_end))
    return slots.groupBy(
        "business_id", F.to_date("slot").alias("slot_date"), F.hour("slot").cast("int").alias("hour")
    ).agg(
        F.countDistinct("employee_id").alias("staff"),
        F.sum(overlap).alias("staff_hours"),
    )


def multi_business_staff(labour: DataFrame) -> DataFrame:
    per = labour.where(F.col("employee_id").isNotNull()).groupBy("employee_id").agg(
        F.countDistinct("restaurant_external_id").alias("businesses"),
        F.count(F.lit(1)).alias("entries"),
        _zero(F.sum("regularHours"), "decimal(22,6)").alias("hours"),
    )
    return per.where(F.col("businesses") >= 2)


def orders_outside_server_shift(facts: DataFrame, labour: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Valid orders whose server was not on the clock at that business.

    A range join: closed shifts are expanded to the local dates they span and
    equi-joined to orders on (employee, business, date) before the time
    test; still-open shifts cover everything after the earliest open clock-in
    of that employee and business, a one-row-per-key lookup.
    """
    off = s.local_offset_hours
    orders = facts.where(F.col("server_id").isNotNull()).select(
        "order_id", "business_id", "server_id", "opened_local", F.to_date("opened_local").alias("od")
    )
    shifts = labour.select(
        F.col("employee_id").alias("emp"), F.col("restaurant_external_id").alias("biz"),
        local_time(F.col("inDate"), off).alias("cin"), local_time(F.col("outDate"), off).alias("cout"),
    ).where(F.col("cin").isNotNull() & F.col("emp").isNotNull())
    closed = shifts.where(F.col("cout").isNotNull() & (F.col("cout") >= F.col("cin"))).select(
        "emp", "biz", "cin", "cout",
        F.explode(F.sequence(F.to_date("cin"), F.to_date("cout"))).alias("sd"),
    )
    open_from = shifts.where(F.col("cout").isNull()).groupBy("emp", "biz").agg(F.min("cin").alias("open_in"))
    by_closed = orders.join(
        closed,
        (orders["server_id"] == closed["emp"]) & (orders["business_id"] == closed["biz"])
        & (orders["od"] == closed["sd"]) & (closed["cin"] <= orders["opened_local"])
        & (orders["opened_local"] <= closed["cout"]),
        "left_anti",
    )
    by_open = by_closed.join(
        open_from,
        (by_closed["server_id"] == open_from["emp"]) & (by_closed["business_id"] == open_from["biz"])
        & (open_from["open_in"] <= by_closed["opened_local"]),
        "left_anti",
    )
    return by_open.select("order_id", "business_id", "server_id", "opened_local")


def open_time_entries(labour: DataFrame, as_of: dt.datetime = dt.datetime(2025, 11, 1),
                      s: Settings = DEFAULT) -> DataFrame:
    e = labour.where(F.col("outDate").isNull() & F.col("inDate").isNotNull())
    clock_in = local_time(F.col("inDate"), s.local_offset_hours)
    # As text, since a Python datetime would be shifted by the session's time zone.
    t = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    return e.select(
        "time_entry_id", "employee_id", F.col("restaurant_external_id").alias("business_id"),
        clock_in.alias("clock_in"), _hours_between(clock_in, t).alias("hours_open"),
    )


def shift_anomalies(labour: DataFrame, long_hours: float = 12.0, short_hours: float = 1.0) -> DataFrame:
    elapsed = _hours_between(F.col("inDate"), F.col("outDate"))
    e = labour.withColumn("elapsed_hours", elapsed)
    x = F.col("elapsed_hours")
    reasons = F.array(
        F.when(x > long_hours, F.lit("over_12h")),
        F.when((x >= 0) & (x < short_hours), F.lit("under_1h")),
        F.when(x < 0, F.lit("out_before_in")),
        F.when(F.col("regularHours").isNull(), F.lit("missing_hours")),
        F.when(F.col("hourlyWage").isNull(), F.lit("missing_wage")),
    )
    out = e.select("*", F.explode(F.filter(reasons, lambda r: r.isNotNull())).alias("reason"))
    return out.select(
        "time_entry_id", "reason", "employee_id", F.col("restaurant_external_id").alias("business_id"),
        "elapsed_hours",
    )

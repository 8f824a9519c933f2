"""Demand forecasts.

* ``sales_forecast``: daily net sales per business for the 14 days after a
  cut date. Each business's dense daily history (bounded by the calendar, not
  by the facts) is forecast in its own group with a small set of weekly
  seasonal candidates: last week's value, the mean and the median of the same
  weekday over the last four and eight weeks, and a level-adjusted weekday
  mean. The candidate with the lowest absolute error over several past spans of
  14 days, each forecast from the data before it, is used.
* ``labor_demand_forecast``: staff hours per business, day and hour: the hour's
  usual staffing, scaled by forecast sales against the weekday's usual sales.
* ``item_demand_forecast``: daily quantity per business and item for the
  next week, the same-weekday mean of the last four weeks; items that were not
  sold in them are listed with 0.
"""

from __future__ import annotations

import datetime as dt

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.timeseries import calendar_days
from ledgerline.plans.sales import iso_weekday
from ledgerline.settings import DEFAULT, Settings

HORIZON = 14
HOLDOUT = 14
FOLDS = 6

# Ship this module's functions to Python workers by value, so the grouped
# pandas step also runs where the package itself is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def daily_history(facts: DataFrame, start: dt.date, cut: dt.date) -> DataFrame:
    """Dense daily net sales per business from ``start`` to ``cut`` (0 without orders)."""
    f = facts.where(F.col("business_date") <= F.lit(cut))
    daily = f.groupBy("business_id", F.col("business_date").alias("d")).agg(
        F.sum("net_sales").cast("double").alias("y")
    )
    first = min(start, cut)
    grid = facts.select("business_id").distinct().select(
        "business_id", F.explode(calendar_days(first, cut)).alias("business_date")
    )
    j = grid.join(daily, (grid["business_id"] == daily["business_id"]) & (grid["business_date"] == daily["d"]), "left")
    return j.select(grid["business_id"], "business_date", F.coalesce("y", F.lit(0.0)).alias("y"))


def _candidates(y: np.ndarray, horizon: int) -> dict[str, np.ndarray]:
    """Forecasts for the ``horizon`` days after the end of ``y`` (weekly seasonal)."""
    n = len(y)
    out: dict[str, np.ndarray] = {}
    steps = np.arange(horizon)

    def same_weekday(k: int) -> np.ndarray:
        # rows[w, h] = value k weeks back on the weekday of forecast step h
        rows = []
        for w in range(1, k + 1):
            idx = n - 7 * w + (steps % 7)
            rows.append(np.where(idx >= 0, y[np.clip(idx, 0, n - 1)], np.nan))
        return np.array(rows)

    out["last_week"] = same_weekday(1)[0]
    for k in (4, 8):
        m = same_weekday(k)
        out[f"mean{k}"] = np.nanmean(m, axis=0)
        out[f"median{k}"] = np.nanmedian(m, axis=0)
    m8 = same_weekday(8)
    base = np.nanmean(m8, axis=0)
    recent, older = y[-14:].mean() if n else 0.0, y[-56:].mean() if n else 0.0
    scale = recent / older if older > 0 else 1.0
    out["level_mean8"] = base * scale
    return {k: np.nan_to_num(np.maximum(v, 0.0)) for k, v in out.items()}


def forecast_series(y: np.ndarray, horizon: int = HORIZON, holdout: int = HOLDOUT, folds: int = FOLDS) -> np.ndarray:
    """Pick the candidate that did best over the last ``folds`` spans of ``holdout`` days, then forecast."""
    if len(y) == 0:
        return np.zeros(horizon)
    now = _candidates(y, horizon)
    errors = dict.fromkeys(now, 0.0)
    for end in range(len(y), holdout + 7, -holdout)[:folds]:
        past, test = y[:end - holdout], y[end - holdout:end]
        for k, v in _candidates(past, holdout).items():
            errors[k] += np.abs(v - test).sum()
    return now[min(errors, key=lambda k: (errors[k], k != "last_week"))]


def sales_forecast(facts: DataFrame, cut: dt.date | None = None, s: Settings = DEFAULT,
                   horizon: int = HORIZON) -> DataFrame:
    cut = cut or s.run_date
    hist = daily_history(facts, s.calendar_start, cut)

    def per_business(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("business_date")
        pred = forecast_series(pdf["y"].to_numpy(dtype=float), horizon)
        dates = [cut + dt.timedelta(days=i + 1) for i in range(horizon)]
        return pd.DataFrame({"business_id": pdf["business_id"].iloc[0], "forecast_date": dates,
                             "predicted_net_sales": pred})

    return hist.groupBy("business_id").applyInPandas(
        per_business, "business_id string, forecast_date date, predicted_net_sales double"
    )


def labor_demand_forecast(facts: DataFrame, staff_hourly: DataFrame, cut: dt.date | None = None,
                          s: Settings = DEFAULT, horizon: int = HORIZON) -> DataFrame:
    """Staff hours needed per business, forecast day and hour.

    Every weekday-hour that ever had staff or sales gets a row, so opening and
    closing work counts. Usual figures are means over all such weekdays since
    the business's first day on record. Without usual sales to compare with,
    staffing stays as usual.
    """
    cut = cut or s.run_date
    hourly = facts.where(F.col("business_date") <= F.lit(cut)).select(
        "business_id", F.col("business_date").alias("day"), F.hour("opened_local").alias("hour"),
        F.col("net_sales").cast("double").alias("sales"), F.lit(0.0).alias("staff_hours"),
    ).unionByName(staff_hourly.where(F.col("slot_date") <= F.lit(cut)).select(
        "business_id", F.col("slot_date").alias("day"), "hour", F.lit(0.0).alias("sales"), "staff_hours"))
    slots = hourly.groupBy("business_id", iso_weekday(F.col("day")).alias("weekday"), "hour").agg(
        F.coalesce(F.sum("sales"), F.lit(0.0)).alias("sales"), F.sum("staff_hours").alias("staff_hours"),
        F.min("day").alias("first"))
    weekdays = slots.groupBy("business_id", "weekday").agg(F.sum("sales").alias("day_sales"))
    begun = slots.groupBy("business_id").agg(F.min("first").alias("begun"))
    coming = begun.select("business_id", "begun", F.explode(calendar_days(
        cut + dt.timedelta(days=1), cut + dt.timedelta(days=horizon))).alias("forecast_date"))
    # Days of the same weekday from the first day on record up to the cut.
    since = F.date_diff(F.lit(cut), F.col("begun"))
    back = F.pmod(F.date_diff(F.lit(cut), F.col("forecast_date")), F.lit(7))
    coming = coming.withColumns({
        "weekday": iso_weekday(F.col("forecast_date")), "n": F.floor((since - back) / 7) + 1})
    predicted = sales_forecast(facts, cut, s, horizon)
    day = coming.join(weekdays, ["business_id", "weekday"]).join(predicted, ["business_id", "forecast_date"], "left")
    sold = F.col("day_sales") > 0
    expected = F.coalesce("predicted_net_sales", F.lit(0.0))
    growth = F.when(sold, expected * F.col("n") / F.col("day_sales")).otherwise(1.0)
    return day.join(slots.drop("first"), ["business_id", "weekday"]).select(
        "business_id", "forecast_date", F.col("hour").cast("int").alias("hour"),
        F.when(sold, expected * F.col("sales") / F.col("day_sales")).otherwise(0.0).alias("predicted_sales"),
        (F.col("staff_hours") / F.col("n") * growth).alias("predicted_staff_hours"),
    )


def item_demand_forecast(lines: DataFrame, cut: dt.date | None = None, s: Settings = DEFAULT,
                         weeks: int = 4, horizon: int = 7) -> DataFrame:
    """Quantity per business, item and day for the ``horizon`` days after the cut."""
    cut = cut or s.run_date
    first = cut - dt.timedelta(days=7 * weeks - 1)
    sold = lines.where((F.col("business_date") <= F.lit(cut)) & F.col("item_id").isNotNull())
    recent = sold.where(F.col("business_date") >= F.lit(first))
    per = recent.groupBy("business_id", "item_id", iso_weekday(F.col("business_date")).alias("weekday")).agg(
        (F.sum("quantity").cast("double") / weeks).alias("predicted_quantity")
    )
    items = sold.select("business_id", "item_id").distinct()
    days = F.sequence(F.lit(cut + dt.timedelta(days=1)), F.lit(cut + dt.timedelta(days=horizon)))
    grid = items.select("business_id", "item_id", F.explode(days).alias("forecast_date")).withColumn(
        "weekday", iso_weekday(F.col("forecast_date"))
    )
    out = grid.join(per, ["business_id", "item_id", "weekday"], "left")
    return out.select("business_id", "item_id", "forecast_date",
                      F.coalesce("predicted_quantity", F.lit(0.0)).alias("predicted_quantity"))

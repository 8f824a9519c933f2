"""Approximate reports, baskets, forecasts and extension points."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from ledgerline import entrypoints as ep
from ledgerline.plans import forecast
from ledgerline.plans.sql import load
from tests.compare import assert_same


def _brute_force_itemsets(baskets, threshold):
    out = {}
    for b, sets in baskets.items():
        t = threshold(len(sets))
        counts = Counter()
        for items in sets:
            for k in range(1, len(items) + 1):
                for combo in combinations(sorted(items), k):
                    counts[combo] += 1
        out.update({(b, c): n for c, n in counts.items() if n >= t})
    return out


def test_basket_pairs_on_built_rows(spark):
    # Three checks of one business: a and b together twice, c once.
    rows = [("c1", "b1", "a"), ("c1", "b1", "b"), ("c2", "b1", "a"), ("c2", "b1", "b"),
            ("c2", "b1", None), ("c3", "b1", "c"), (None, "b1", "a")]
    lines = spark.createDataFrame(rows, "check_id string, business_id string, item_id string")
    from ledgerline.plans import baskets

    got = baskets.basket_pairs(lines, min_count=2).collect()
    assert [(r.item_a, r.item_b, r.pair_baskets) for r in got] == [("a", "b", 2)]
    r = got[0]
    assert r.support == pytest.approx(2 / 3)
    assert r.confidence == 1.0
    assert r.lift == pytest.approx(2 * 3 / (2 * 2))


def test_sales_forecast_beats_seasonal_naive(spark, sf_dir):
    run = dt.date(2025, 10, 31)
    cut = run - dt.timedelta(days=14)
    pred = {(r.business_id, r.forecast_date): r.predicted_net_sales
            for r in ep.sales_forecast(spark, sf_dir, cut=cut).collect()}
    assert all(v >= 0 for v in pred.values())
    facts = ep.order_facts_rows(spark, sf_dir)
    hist = forecast.daily_history(facts, dt.date(2024, 9, 1), run).collect()
    series = {}
    for r in hist:
        series.setdefault(r.business_id, {})[r.business_date] = r.y
    model_err = naive_err = 0.0
    for b, days in series.items():
        for i in range(1, 15):
            day = cut + dt.timedelta(days=i)
            actual = days.get(day, 0.0)
            naive = days.get(cut - dt.timedelta(days=7 - ((i - 1) % 7)), 0.0)
            model_err += abs(pred[(b, day)] - actual)
            naive_err += abs(naive - actual)
    assert model_err <= naive_err


def test_labor_demand_forecast_shape(spark, sf_dir):
    out = ep.labor_demand_forecast(spark, sf_dir)
    rows = out.collect()
    assert rows and all(r.predicted_staff_hours >= 0 and 0 <= r.hour <= 23 for r in rows)
    dates = {r.forecast_date for r in rows}
    assert min(dates) > dt.date(2025, 10, 31) and max(dates) <= dt.date(2025, 11, 14)
    assert out.groupBy("business_id", "forecast_date", "hour").count().where(F.col("count") > 1).count() == 0

"""Approximate reports with stated error bounds.

* ``approx_distinct_items_daily``: HyperLogLog++ (``approx_count_distinct``)
  with a 1% relative standard deviation, well inside a 5% error budget.
* ``approx_ticket_percentiles``: Greenwald-Khanna style ``percentile_approx``
  with accuracy 1000, i.e. a rank error of at most n / 1000, below the
  allowed ceiling(0.01 n); the values returned are order totals that occur.
* ``approx_heavy_items``: per-business item counts pre-aggregated map-side;
  the (business, item) cardinality is the size of the menus, not of the
  lines, so exact counts are affordable and trivially within the bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_items_daily(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    return lines.groupBy("business_id", "business_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct("item_id", rsd).cast("double").alias("approx_items"),
    )


def approx_ticket_percentiles(facts: DataFrame, accuracy: int = 1000) -> DataFrame:
    f = facts.where(F.col("order_total").isNotNull())
    q = F.percentile_approx(F.col("order_total").cast("double"), [0.5, 0.9, 0.99], accuracy)
    per = f.groupBy("business_id").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return per.select("business_id", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_items(lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Items with at least ``share`` of their business's lines, with their counts."""
    per_item = lines.groupBy("business_id", "item_id").agg(F.count(F.lit(1)).alias("c"))
    # A total per business and a join, as a window would bring all items of a business into one task.
    with_n = per_item.join(per_item.groupBy("business_id").agg(F.sum("c").alias("n")), "business_id")
    return with_n.where(F.col("item_id").isNotNull() & (F.col("c") >= F.lit(share) * F.col("n"))).select(
        "business_id", "item_id", F.col("c").cast("bigint").alias("est_lines")
    )

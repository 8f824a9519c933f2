"""Market-basket analysis with Spark ML's parallel FP-growth.

A basket is one check's distinct items. Items are qualified by their
business so that one FP-growth run mines every business at once while no
itemset can mix businesses; the run's minimum support is the smallest
per-business threshold and each itemset is then kept against its own
business's threshold, which keeps the result complete and exact. FP-growth
never enumerates the pairs of a basket: it grows conditional trees per item
group, spread over the cluster.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEP = "\u0001"


def baskets(lines: DataFrame) -> DataFrame:
    """One row per check: its business and its distinct non-NULL items."""
    b = lines.where(F.col("check_id").isNotNull()).groupBy("check_id").agg(
        F.first("business_id", ignorenulls=True).alias("business_id"),
        F.array_distinct(F.collect_list("item_id")).alias("items"),
    )
    return b.where(F.col("business_id").isNotNull())


def _mine(b: DataFrame, thresholds: DataFrame, partitions: int | None = None) -> DataFrame:
    """Itemsets with their basket counts, at or above their business's threshold."""
    n_total = b.count()
    if n_total == 0:
        return b.sparkSession.createDataFrame([], "business_id string, items array<string>, baskets bigint")
    min_t = thresholds.agg(F.min("t")).first()[0]
    qualified = b.select(
        F.transform("items", lambda i: F.concat(F.col("business_id"), F.lit(SEP), i)).alias("items")
    ).where(F.size("items") > 0)
    fp = FPGrowth(itemsCol="items", minSupport=(min_t - 0.5) / n_total, minConfidence=1.0)
    if partitions:
        fp = fp.setNumPartitions(partitions)
    sets = fp.fit(qualified).freqItemsets
    out = sets.select(
        F.split(F.col("items")[0], SEP).getItem(0).alias("business_id"),
        F.array_sort(F.transform("items", lambda i: F.split(i, SEP).getItem(1))).alias("items"),
        F.col("freq").cast("bigint").alias("baskets"),
    )
    return out.join(thresholds, "business_id").where(F.col("baskets") >= F.col("t")).drop("t")


def basket_pairs(lines: DataFrame, min_count: int = 20) -> DataFrame:
    """Item pairs bought together in at least ``min_count`` baskets, per business."""
    b = baskets(lines).cache()
    n = b.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    thresholds = n.select("business_id", F.lit(min_count).alias("t"))
    sets = _mine(b, thresholds)
    singles = sets.where(F.size("items") == 1).select("business_id", F.col("items")[0].alias("item"),
                                                      F.col("baskets").alias("c"))
    pairs = sets.where(F.size("items") == 2).select(
        "business_id", F.col("items")[0].alias("item_a"), F.col("items")[1].alias("item_b"),
        F.col("baskets").alias("pair_baskets"),
    )
    a = singles.withColumnsRenamed({"item": "item_a", "c": "ca"})
    bb = singles.withColumnsRenamed({"item": "item_b", "c": "cb"})
    out = pairs.join(n, "business_id").join(a, ["business_id", "item_a"]).join(bb, ["business_id", "item_b"])
    return out.select(
        "business_id", "item_a", "item_b", "pair_baskets",
        (F.col("pair_baskets") / F.col("n")).alias("support"),
        (F.col("pair_baskets") / F.col("ca")).alias("confidence"),
        (F.col("pair_baskets") * F.col("n") / (F.col("ca") * F.col("cb"))).alias("lift"),
    )


def frequent_itemsets(lines: DataFrame, floor: int = 20, share: float = 0.005) -> DataFrame:
    """Every itemset in at least max(floor, ceil(share × baskets)) baskets of its business."""
    b = baskets(lines).cache()
    n = b.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    # Decimal arithmetic keeps ceil(share × n) exact (0.005 × 4000 is 20, not 20.000…04).
    t = F.greatest(F.lit(floor), F.ceil(F.col("n") * F.lit(Decimal(str(share)))).cast("bigint"))
    thresholds = n.select("business_id", t.alias("t"))
    sets = _mine(b, thresholds)
    return sets.select("business_id", "items", F.size("items").cast("int").alias("size"), "baskets")

"""Connected components of a graph that is too large for one machine.

Edges are rewritten until every node points at the smallest node of its
component: nodes first link all larger neighbours to their smallest one, then
all neighbours to the smallest neighbour ("large star" and "small star").
Each round is two aggregations and joins. The edges of both are checkpointed to
the shared folder, so the work survives lost executors, and each query has one
join over stored rows, so Spark's driver has small plans to keep. The number of
rounds grows with the logarithm of the component size; edges that already form
stars need none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.warehouse import ensure_checkpoint_dir


def _each(rows: DataFrame, names: tuple[str, str], *pairs: tuple[str, str]) -> DataFrame:
    """One row for each of ``pairs`` of columns, made in one pass over ``rows``."""
    return rows.select(F.inline(F.array(*[
        F.struct(*[F.col(c).alias(name) for c, name in zip(pair, names)]) for pair in pairs])))


def _point(pairs: DataFrame) -> DataFrame:
    """Replace each (node, other) by other -> smallest neighbour of node (or node itself)."""
    least = pairs.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    # Merged by shuffles: a broadcast of every round's roots would pile up in Spark's driver.
    return pairs.join(least.hint("merge"), "node")


def _edges(rows: DataFrame, a: str, b: str) -> DataFrame:
    return rows.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).distinct()


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node either has one edge to a smaller node or edges to larger ones only."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("high").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("low").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")))))
    counts = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return counts.where("smaller > 1 OR smaller = 1 AND larger = 1").isEmpty()


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node``, ``root``: every node that has an edge, with its component's smallest node.

    Loops, repeated edges and either direction are allowed; rows with NULL are ignored.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    now = _edges(edges, a, b).checkpoint()
    while not _all_stars(now):
        both = _each(now, ("node", "other"), ("high", "low"), ("low", "high"))
        large = _edges(_point(both).where("other > node"), "other", "root").checkpoint()
        small = _point(large.select(F.col("high").alias("node"), F.col("low").alias("other")))
        now = _edges(_each(small, ("other", "root"), ("other", "root"), ("node", "root")), "other", "root").checkpoint()
    return _each(now, ("node", "root"), ("high", "low"), ("low", "low")).distinct()

"""Positions of rows within ordered groups, for groups of any size.

Rows are dealt into key ranges and sorted there, so a group that holds most of
the table is spread over many tasks. A row's position is the number of its
group's rows in earlier ranges plus its position in its own range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.warehouse import ensure_checkpoint_dir


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place`` (from 0, by ``order``, NULL first) and ``total`` (rows of the group).

    ``group`` holds no NULL. The rows are checkpointed, as positions must not
    change when a lost task runs again; keep them narrow.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    sorted_rows = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order).checkpoint()
    # The part of a row and its position there, which the stored parts keep.
    stored = sorted_rows.withColumn("_at", F.monotonically_increasing_id()).withColumn("_part", F.shiftright("_at", 33))
    parts = stored.groupBy(group, "_part").agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    whole = Window.partitionBy(group)
    before = F.sum("_rows").over(whole.orderBy("_part")) - F.col("_rows")
    starts = parts.select(group, "_part", (F.col("_first") - before).alias("_zero"), F.sum("_rows").over(whole).alias("total"))
    return stored.join(starts, [group, "_part"]).withColumn("place", F.col("_at") - F.col("_zero")).select(
        *rows.columns, "place", "total")

"""Arrays that nest within their own elements, to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.flatten import elements, value
from ledgerline.warehouse import ensure_checkpoint_dir


def unnest_levels(rows: DataFrame, holder: str, children: str) -> DataFrame:
    """One row per element of the arrays ``children`` in ``holder``, in their elements, and so on.

    ``holder`` is a variant column. The result has the other columns of ``rows``,
    the element as ``item``, ``parent_id`` (guid of what holds it directly) and
    ``depth`` (1 for elements of ``holder``). Each level is expanded from the one
    above until none is left; a missing, null or empty array ends its branch.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    carried = [c for c in rows.columns if c != holder]
    at, depth, found = rows.withColumnRenamed(holder, "item"), 0, None
    while True:
        depth += 1
        at = at.select(
            *carried, value(F.col("item"), "guid", "string").alias("parent_id"), F.lit(depth).alias("depth"),
            F.explode(elements(F.col("item"), children)).alias("item")).checkpoint()
        found = at if found is None else found.unionByName(at)
        if at.isEmpty():
            return found

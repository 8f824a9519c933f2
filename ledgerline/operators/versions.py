"""Row versions in append-only staging.

Reloads append exact repeats, and re-sent entities append newer versions.

* ``latest_version``: one current row per key, the greatest ``modifiedDate``
  (NULL lowest), ties broken by the greatest row compared column by column
  (NULL lowest, text by code point). Expressed as ``max`` of a struct per key,
  so partial aggregation collapses repeats map-side before the shuffle and a
  key with many versions never needs a sort of all its rows.
* ``duplicate_profile``: rows, distinct rows, keys and versioned keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str, order_by: Sequence[Column | str] = ("modifiedDate",),
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL ``key``: the greatest by ``order_by`` then the whole row."""
    cols = list(columns or df.columns)
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    packed = F.struct(
        *[o.alias(f"_o{i}") for i, o in enumerate(order)],
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(cols)],
    )
    best = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(packed).alias("_best"))
    )
    # The key is taken from the grouping column itself, so the result stays
    # hash-partitioned by it and a following join on the key needs no shuffle.
    return best.select(*[F.col(key) if c == key else F.col(f"_best._c{i}").alias(c) for i, c in enumerate(cols)])


def duplicate_profile(df: DataFrame, key: str) -> DataFrame:
    """``rows, distinct_rows, keys, versioned_keys`` of one table, as one row.

    One pass: distinct rows with their multiplicity, then per key, then a
    global sum.
    """
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_m"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_m").alias("_rows"), F.count(F.lit(1)).alias("_versions")
    )
    has_key = F.col(key).isNotNull()
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count_if(has_key).alias("keys"),
        F.count_if(has_key & (F.col("_versions") > 1)).alias("versioned_keys"),
    )

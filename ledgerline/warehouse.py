"""Where tables live.

A ``Warehouse`` is one root folder with a sub-folder per layer: ``staging``
(loaded feed partitions), ``base`` (rewritten staging base), ``curated``, ``mart``, ``quarantine``, ``current``
(merged state tables), ``facts`` and ``rewritten`` (compacted or de-duplicated
staging). The root should be a shared, durable folder; by default it is
derived from the session's ``spark.checkpoint.dir``.

Staging tables can sit on a read-only *base*: rows stored before any dated
load (no ``extract_date``). Loaded rows carry ``extract_date`` and the page's
business (``load_business_id``) and are stored partitioned by
``extract_date``; a staging read is the base plus the loaded rows. Base rows
are never replaced by a dated load.

Reloading a (day, business) window rewrites only that day's partition: the
day's rows of other businesses are kept, the window's rows are replaced. One
folder per day (not per day and business) keeps files few and large when
there are many small businesses, and the ``rebalance`` hint spreads a busy
business's day over several files.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.sinks import append, ensure_table, replace_partitions, replace_table, table_exists, table_folder
from ledgerline.sources.tables import read_table
from ledgerline.specs import STAGING_TABLES, TableSpec

# Partition columns of loaded staging rows.
LOAD_PARTITIONS = ("extract_date",)
WINDOW_KEYS = ("extract_date", "load_business_id")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables and checkpoints.

    Only a local session, whose executors share the driver's disk, may do
    without ``spark.checkpoint.dir``.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if it is unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, staging_base: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.staging_base = staging_base

    @classmethod
    def scratch(cls, spark: SparkSession, staging_base: str | None = None) -> "Warehouse":
        """A new warehouse of its own under the shared folder."""
        return cls(spark, f"{shared_root(spark)}/ledgerline-{uuid.uuid4().hex}", staging_base)

    def path(self, layer: str, name: str) -> str:
        return table_folder(f"{self.root}/{layer}", name)

    # staging -----------------------------------------------------------------
    # A table is given by name, or by its spec if it is not one of the standard ones.
    def staging_path(self, table: str | TableSpec) -> str:
        return self.path("staging", table.name if isinstance(table, TableSpec) else table)

    def _loaded_schema(self, table: str | TableSpec):
        from pyspark.sql import types as T

        s = (table if isinstance(table, TableSpec) else STAGING_TABLES[table]).schema()
        return T.StructType(
            list(s.fields)
            + [T.StructField("extract_date", T.DateType()), T.StructField("load_business_id", T.StringType())]
        )

    def read_staging(self, name: str) -> DataFrame:
        """Base rows (``extract_date`` NULL) plus every loaded partition."""
        spec = STAGING_TABLES[name]
        loaded = self.read_loaded(name)
        if self.staging_base is None:
            return loaded
        base = self._read_base(name).select(
            *spec.names, F.lit(None).cast("date").alias("extract_date"),
            F.lit(None).cast("string").alias("load_business_id"),
        )
        return base.unionByName(loaded)

    def _read_base(self, name: str) -> DataFrame:
        """Rows stored before any dated load: as rewritten in this warehouse, or else as they came."""
        spec = STAGING_TABLES[name]
        if table_exists(self.spark, self.path("base", name)):
            return self.spark.read.schema(spec.schema()).parquet(self.path("base", name))
        return read_table(self.spark, self.staging_base, name).select(*[F.col(c).cast(t).alias(c) for c, t in spec.columns])

    def rewrite_staging(self, name: str, change: Callable[[DataFrame], DataFrame]) -> int:
        """Apply ``change`` to all rows of a staging table; returns how many rows it changed.

        ``change`` keeps every row and adds a column ``changed``. Only days with
        changed rows are written again. The read-only base is never touched: a
        changed copy takes its place in this warehouse.
        """
        columns = self._loaded_schema(name).names
        loaded = change(self.read_loaded(name))
        stale = {r.extract_date: r["count"] for r in loaded.where("changed").groupBy("extract_date").count().collect()}
        if stale:
            replace_partitions(loaded.where(F.col("extract_date").isin(list(stale))).select(*columns),
                               self.staging_path(name), "extract_date")
        if self.staging_base is None:
            return sum(stale.values())
        base = change(self._read_base(name))
        in_base = base.where("changed").count()
        if in_base:
            replace_table(base.drop("changed"), self.path("base", name))
        return in_base + sum(stale.values())

    def read_loaded(self, table: str | TableSpec) -> DataFrame:
        schema = self._loaded_schema(table)
        path = self.staging_path(table)
        ensure_table(self.spark, path, schema, LOAD_PARTITIONS)
        return self.spark.read.schema(schema).parquet(path).select(*schema.names)

    def append_staging(self, name: str, rows: DataFrame) -> None:
        """Append loaded rows (with ``extract_date`` and ``load_business_id``)."""
        schema = self._loaded_schema(name)
        ensure_table(self.spark, self.staging_path(name), schema, LOAD_PARTITIONS)
        append(rows.select(*schema.names), self.staging_path(name), LOAD_PARTITIONS)

    def replace_staging_partitions(self, table: str | TableSpec, rows: DataFrame,
                                   windows: DataFrame | None = None) -> None:
        """Replace the loaded (extract_date, business) windows with ``rows``.

        ``windows`` lists the windows this load covers (default: those present
        in ``rows``); a window listed without rows is emptied. The affected days,
        a few values, are collected so that only their partitions are read;
        they are rebuilt from the kept rows plus the new ones.
        """
        schema = self._loaded_schema(table)
        path = self.staging_path(table)
        ensure_table(self.spark, path, schema, LOAD_PARTITIONS)
        new = rows.select(*schema.names)
        keys = (windows if windows is not None else new).select(*WINDOW_KEYS).distinct()
        days = [r.extract_date for r in keys.select("extract_date").distinct().collect()]
        kept = self.read_loaded(table).where(F.col("extract_date").isin(days)).join(keys, list(WINDOW_KEYS), "left_anti")
        replace_partitions(kept.unionByName(new), path, "extract_date", covered=days)

    def replace_businesses(self, name: str, rows: DataFrame, businesses: DataFrame) -> None:
        """Replace the rows of ``businesses`` (``load_business_id``) in a staging table without days."""
        path = self.staging_path(name)
        ensure_table(self.spark, path, rows.schema)
        kept = self.spark.read.schema(rows.schema).parquet(path).join(businesses, "load_business_id", "left_anti")
        replace_table(kept.select(*rows.columns).unionByName(rows), path)

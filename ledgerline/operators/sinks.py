"""Writing tables.

Every write goes through Spark's writers, so a lost executor only reruns its
tasks. Replacing a table or some of its partitions is a dynamic partition
overwrite: new files are written aside and take the place of the old ones when
the job commits. A failed job leaves the old rows readable, and the new rows may
be derived from the ones that they replace.

* ``replace_table``: full refresh of a table.
* ``append``: add rows to a table.
* ``replace_partitions``: replace the partitions that a load covers, so a rerun
  changes nothing.
* ``replace_view``: (re)define a named view, which stores no rows.
* ``clone_schema`` and ``insert_select``: create an empty table with a query's
  schema, then fill it by position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

# A table's folder is named dataset=<table>: to Spark it is one partition of its
# layer's folder, which a dynamic overwrite replaces as a whole.
DATASET = "dataset"


def table_folder(layer: str, name: str) -> str:
    return f"{layer}/{DATASET}={name}"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` (a ``table_folder``) by ``df`` and return the stored table."""
    layer, name = path.rstrip("/").rsplit(f"/{DATASET}=", 1)
    written = Observation()
    counted = df.observe(written, F.count(F.lit(1)).alias("rows")).withColumn(DATASET, F.lit(name))
    _overwrite(counted, layer, [DATASET])
    if not written.get.get("rows"):
        _empty(df, path)
    return df.sparkSession.read.parquet(path)


def _overwrite(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    (
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by).parquet(path)
    )


def _empty(df: DataFrame, path: str) -> None:
    """Leave no rows at ``path``: a dynamic overwrite without rows replaces nothing."""
    df.sparkSession.createDataFrame([], df.schema).write.mode("overwrite").parquet(path)


def _rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows of one output partition into few files.

    The ``rebalance`` hint lets adaptive execution split a hot partition
    (a busy business-day) over several tasks and merge small ones, instead of
    every task writing a file into every partition.
    """
    return df.hint("rebalance", *partition_by) if partition_by else df


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    w = _rebalanced(df, partition_by).write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def replace_partitions(df: DataFrame, path: str, column: str, covered: Sequence = ()) -> None:
    """Replace the partitions of ``column`` that ``df`` has rows for.

    Partitions listed in ``covered`` are emptied if ``df`` has no rows for
    them; all others keep their files.
    """
    written = Observation()
    _overwrite(_rebalanced(df, [column]).observe(written, F.collect_set(column).alias("partitions")), path, [column])
    for value in sorted(set(covered) - set(written.get.get("partitions") or ())):
        _empty(df.drop(column), f"{path}/{column}={value}")


def replace_view(df: DataFrame, name: str) -> None:
    """Define the session's view ``name``, in place of an earlier one; it is read by name in SQL.

    The view reads the files that its tables have now; define it again after a load.
    """
    df.createOrReplaceTempView(name)


def clone_schema(df: DataFrame, path: str) -> None:
    """Create an empty table with the schema of ``df``."""
    df.limit(0).write.mode("overwrite").parquet(path)


def insert_select(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to an existing table, matching columns by position."""
    spark = df.sparkSession
    target = spark.read.parquet(path)
    aligned = df.toDF(*target.columns)
    aligned.select(*[aligned[c].cast(t) for c, t in target.dtypes]).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def ensure_table(spark: SparkSession, path: str, schema, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table at ``path`` unless one exists."""
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)

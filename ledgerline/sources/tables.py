"""Reading stored tables.

Tables are Parquet datasets named ``<name>.parquet`` (a file or a folder)
under one directory. Reads are lazy, so Catalyst prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table of a tables directory."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Named tables of one directory, read on first use."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.dir, name)

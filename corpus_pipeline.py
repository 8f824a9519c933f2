"""Cleaning and packing a text corpus, stage by stage.

Each stage takes the documents that the one before has kept and is written as
Parquet before the next one reads it. Stages never change the table's columns,
except for the last, which returns packed token sequences. Further columns may
have any name. An empty table stays empty, and NULL texts count as empty ones.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm import language, queries, secret_scan, simhash, templates
from ledgerline.sources.tables import read_table
from ledgerline.warehouse import shared_root


# Columns that stages read or write.
READ = ("doc_id", "text", "lang", "n_chars")


def _set_apart(docs: DataFrame) -> DataFrame:
    """``docs`` with numbers for the names of columns that no stage reads, so that none clashes with a stage's own."""
    return docs.toDF(*[c.lower() if c.lower() in READ else f"further_{i}" for i, c in enumerate(docs.columns)])


def _key() -> Column:
    """The document's id and its text's hash, so different texts with one id stay apart.

    Without an id, a negative number made from the text stands for it.
    """
    text = F.xxhash64("text")
    return F.struct(F.coalesce("doc_id", -1 - F.shiftrightunsigned(text, 1)).alias("id"), text.alias("text"))


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops texts without letters and those far from every language of the corpus."""
    rows = _set_apart(docs)
    found = language.predict(rows, language.train(rows), keep=tuple(rows.columns))
    return found.where("NOT rejected").select(*rows.columns).toDF(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    rows = _set_apart(docs)
    keyed = rows.withColumn("document_key", _key())
    groups = simhash.near_duplicates(keyed, shingle=3, distance=3, id_col="document_key")
    first = groups.select(F.col("component_id").alias("document_key")).distinct()
    # A row that is stored twice is its own copy.
    copy = F.row_number().over(Window.partitionBy("document_key").orderBy("document_key"))
    return keyed.join(first, "document_key", "left_semi").withColumn("document_copy", copy).where(
        "document_copy = 1").select(*rows.columns).toDF(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item, also with other numbers, names or units."""
    rows = _set_apart(docs)
    keyed = rows.withColumn("document_key", _key())
    leaks = templates.benchmark_matches(keyed, read_table(spark, sf_dir, "benchmark"), id_col="document_key")
    return keyed.join(leaks.select("document_key").distinct(), "document_key", "left_anti").select(*rows.columns).toDF(*docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in the texts by a mark; every document stays."""
    rows = _set_apart(docs)
    found = secret_scan.findings_by_row(rows, secret_scan.scan_unseen(rows))
    clean = found.withColumn("text", secret_scan.redacted("text", "findings"))
    if "n_chars" in rows.columns:
        # Counted on the finished column: next to the replacing expression itself, the count comes out too small.
        clean = clean.withColumn("n_chars", F.when(
            F.size("findings") > 0, F.char_length("text").cast("bigint")).otherwise(F.col("n_chars")))
    return clean.select(*rows.columns).toDF(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents' tokens into training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", one_of_near_duplicates),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; their results stay in a new folder under the shared one."""
    folder = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

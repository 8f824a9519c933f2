"""The operators applied to stored tables: one function of (spark, tables folder) each.

Tables are ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    collocations, epsilon_join, language, main_text, manifest, neighbours, packing, repeats, secret_scan, simhash,
    templates, url_templates,
)
from ledgerline.sources.tables import read_table
from ledgerline.warehouse import Warehouse


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return templates.benchmark_matches(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    rows = read_table(spark, sf_dir, "embeddings")
    return neighbours.nearest(rows.where("vec_id % 50 = 0"), rows, k=5)


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def _of_kinds(*kinds: str) -> Column:
    return F.filter("findings", lambda f: f["kind"].isin(*kinds))


def secrets(spark: SparkSession, sf_dir: str, wh: Warehouse | None = None) -> DataFrame:
    """Secrets in every document: counts per kind, and where they stand.

    The warehouse keeps the ledger of scanned contents: give the same one again
    to scan only contents and rules that are new.
    """
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ledger = (wh or Warehouse.scratch(spark)).path("ledger", "secrets")
    found = secret_scan.findings_by_row(docs, secret_scan.scan_into(ledger, docs))
    kinds = ("assign", "access", "hex")
    counts = [F.size(_of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in kinds]
    return found.select("doc_id", *counts, F.sha2(_listed(_of_kinds(*kinds)), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and group of near duplicates of every document."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=3, distance=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.train(docs.where(~held_out))
    found = language.predict(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without passages of 35 words or more that occur again."""
    found = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), size=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, sf_dir, "pages")
    return main_text.extract(pages, main_text.train(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Documents as token pieces in sequences of 2048; the tokenizer is in ``tokenizer_dir`` or TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = packing.token_pieces(docs, partial(packing.word_encoder, os.path.join(folder, "word_bpe_49k.json")), capacity=2048)
    return packing.pack(pieces, docs.count(), capacity=2048).select(
        F.col("id").alias("doc_id"), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents as token pieces packed into sequences of 2048 (tokenizer folder: TOKENIZER_DIR)."""
    return pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_dir)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and the rule or template that says so."""
    return url_templates.judge_urls(read_table(spark, sf_dir, "pages"))


def dataset_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merkle leaf, subroot per source, root and proof of every document.

    Half of the documents are also checked with their line feeds deleted, which
    the proof has to notice.
    """
    docs = read_table(spark, sf_dir, "documents")
    fields = lambda text: manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    tampered = F.when(F.crc32(F.col("doc_id").cast("string")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))
    leaves = docs.select("doc_id", "source", fields(F.col("text")).alias("leaf"),
                         fields(F.coalesce(tampered, "text")).alias("claimed"))
    proven = manifest.manifest(leaves).withColumn("folded_root", manifest.folded(F.col("claimed"), F.col("steps")))
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(manifest.siblings(F.col("steps")), 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label with a cosine of 0.98 or more."""
    return epsilon_join.near_duplicates(read_table(spark, sf_dir, "embeddings"), threshold=0.98)


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose two or three words belong together most."""
    return collocations.collocations(read_table(spark, sf_dir, "documents"), most_words=3, least=10, top=2000)

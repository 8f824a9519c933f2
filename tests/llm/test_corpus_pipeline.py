"""The corpus pipeline: what each stage keeps, and a whole run."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.sources.tables import read_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def docs(spark, texts: dict):
    return spark.createDataFrame([(i, t, None, "made", len(t or "")) for i, t in texts.items()], SCHEMA)


def test_language_stage_keeps_written_texts(spark, sf_dir):
    stored = read_table(spark, sf_dir, "documents")
    table = stored.unionByName(docs(spark, {-1: None, -2: "", -3: "12 34"}))
    kept = corpus_pipeline.known_languages(spark, table, sf_dir)
    assert kept.columns == stored.columns
    assert kept.where("doc_id < 0").count() == 0
    assert kept.count() >= 0.99 * stored.where("text rlike '[a-z]'").count()


def test_one_of_each_group_stays(spark, small_dir):
    text = " ".join(f"w{i}" for i in range(500))
    table = docs(spark, {5: text, 3: text + " end", 9: "another text about rivers", 10: None, 11: ""})
    table = table.unionByName(table.where("doc_id = 9")).unionByName(docs(spark, {None: "without an id"}))
    kept = corpus_pipeline.one_of_near_duplicates(spark, table, small_dir)
    assert kept.columns == table.columns
    assert {r["doc_id"] for r in kept.collect()} == {3, 9, 10, None}
    assert kept.count() == 4


def test_a_pair_of_near_copies_needs_no_round_of_joins(spark, small_dir, stored_plans):
    text = " ".join(f"w{i}" for i in range(500))
    kept = corpus_pipeline.one_of_near_duplicates(spark, docs(spark, {5: text, 3: text + " end", 9: "rivers"}), small_dir)
    assert {r["doc_id"] for r in kept.collect()} == {3, 9}
    assert len(stored_plans) == 3  # fingerprints, links and the linked fingerprints


def test_different_texts_with_one_id_stay(spark, small_dir):
    item = read_table(spark, small_dir, "benchmark").where("length(text) > 80").first()["text"]
    table = docs(spark, {1: "a text about rivers and bridges"}).unionByName(docs(spark, {1: item}))
    assert corpus_pipeline.one_of_near_duplicates(spark, table.unionByName(table), small_dir).count() == 2
    kept = corpus_pipeline.without_benchmarks(spark, table, small_dir).collect()
    assert [r["text"] for r in kept] == ["a text about rivers and bridges"]


def test_benchmark_items_go(spark, small_dir):
    items = read_table(spark, small_dir, "benchmark").where("length(text) > 80").limit(3).collect()
    table = docs(spark, {i: f"Some words before. {r['text']} Some words after." for i, r in enumerate(items)} | {50: "clean text", 51: None})
    kept = corpus_pipeline.without_benchmarks(spark, table, small_dir)
    assert {r["doc_id"] for r in kept.collect()} == {50, 51}


def test_secrets_are_replaced(spark, small_dir):
    # The credential is made up for the test.
    table = docs(spark, {1: "set token = 0123456789abcdefXYZ now", 2: "clean", 3: None})
    kept = {r["doc_id"]: r for r in corpus_pipeline.without_secrets(spark, table, small_dir).collect()}
    assert {i: r["text"] for i, r in kept.items()} == {1: "set [SECRET] now", 2: "clean", 3: None}
    assert kept[1]["n_chars"] == len("set [SECRET] now")


CLASHING = ("score", "rejected", "lang_pred", "findings", "blob", "kind", "document_key", "document_copy", "fingerprint",
            "component_id", "id", "item_id", "template", "piece", "offset", "a.b")


def test_further_columns_and_empty_tables_pass_all_stages(spark, small_dir):
    stored = read_table(spark, small_dir, "documents")
    table = stored.select("*", *[F.concat(F.lit(f"{c} "), "doc_id").alias(c) for c in CLASHING]).drop("n_chars")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        plain = {r["doc_id"]: r["text"] for r in stage(spark, stored, small_dir).collect()}
        kept = stage(spark, table, small_dir)
        assert kept.columns == table.columns
        assert {r["doc_id"]: r["text"] for r in kept.collect()} == plain
        assert all(r[c] == f"{c} {r['doc_id']}" for r in kept.collect() for c in CLASHING)
        nothing = stage(spark, table.limit(0), small_dir)
        assert (nothing.columns, nothing.count()) == (table.columns, 0)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_packing_stage_takes_any_further_columns(spark, small_dir):
    table = docs(spark, {1: "some words", 2: None}).withColumns({c: F.lit("x") for c in ("id", "piece", "offset", "length")})
    assert {r["doc_id"] for r in corpus_pipeline.packed(spark, table, small_dir).collect()} == {1, 2}
    assert corpus_pipeline.packed(spark, table.limit(0), small_dir).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_whole_run(spark, small_dir):
    packed = corpus_pipeline.run(spark, small_dir).collect()
    stored = {r["doc_id"] for r in read_table(spark, small_dir, "documents").select("doc_id").collect()}
    assert 0 < len({r["doc_id"] for r in packed}) <= len(stored)
    assert {r["doc_id"] for r in packed} <= stored
    full: dict[int, int] = {}
    for r in packed:
        full[r["sequence_id"]] = full.get(r["sequence_id"], 0) + r["length"]
    assert max(full.values()) <= 2048

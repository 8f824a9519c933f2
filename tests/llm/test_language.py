"""Language identification: held-out accuracy and texts without a language."""

from __future__ import annotations

from ledgerline.llm import language, queries
from ledgerline.sources.tables import read_table


def test_held_out_accuracy(spark, sf_dir):
    truth = read_table(spark, sf_dir, "documents").select("doc_id", "lang").distinct()
    found = queries.languages(spark, sf_dir)
    assert found.count() == read_table(spark, sf_dir, "documents").count()
    rows = found.where("held_out").join(truth.where("lang IS NOT NULL"), "doc_id").collect()
    assert len(rows) > 100
    assert sum(r["lang_pred"] == r["lang"] for r in rows) >= 0.95 * len(rows)
    assert sum(r["rejected"] for r in rows) <= 0.01 * len(rows)


def test_texts_without_a_language(spark, sf_dir):
    model = language.train(read_table(spark, sf_dir, "documents"))
    texts = [None, "", " 12, 34! ", "🙂🙂", "1" * 100_000, "the weather in the town is good " * 5000, "the weather in the town is good"]
    docs = spark.createDataFrame([(i, t, "extra", 1.0) for i, t in enumerate(texts)], "doc_id int, text string, lang string, score double")
    found = language.predict(docs, model).orderBy("doc_id").collect()
    assert [r["lang_pred"] for r in found] == ["und"] * 5 + ["en"] * 2
    assert [r["rejected"] for r in found[:5]] == [True] * 5
    assert all(0 <= r["score"] <= 1 for r in found)
    assert language.predict(docs.limit(0), model).count() == 0


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id int, text string, lang string")
    for labelled in (docs, docs.limit(0)):
        found = language.predict(docs, language.train(labelled)).collect()
        assert {(r["lang_pred"], r["score"], r["rejected"]) for r in found} == {("und", 0.0, True)}


def test_rare_languages_leave_rejection_on(spark, sf_dir):
    stored = read_table(spark, sf_dir, "documents").select("text", "lang")
    rare = spark.createDataFrame([("mae hen wlad fy nhadau yn annwyl i mi", "cy")], "text string, lang string")
    model = language.train(stored.unionByName(rare))
    # Made-up garbage of several lengths, and written text of the same ones.
    garbled = ["zqxj vkqz xwvq jjqk " * n for n in (4, 10, 60, 1500)]
    written = [r["text"] for r in stored.where("lang = 'en' AND length(text) > 400").orderBy("text").limit(100).collect()]
    pieces = [t[100:100 + n] for t in written for n in (40, 80, 200)] + [" ".join(written)[:60_000]]
    docs = spark.createDataFrame(list(enumerate(garbled + pieces)), "doc_id int, text string")
    found = [r["rejected"] for r in language.predict(docs, model).orderBy("doc_id").collect()]
    assert all(found[:len(garbled)])
    assert sum(found[len(garbled):]) <= 0.01 * len(pieces)

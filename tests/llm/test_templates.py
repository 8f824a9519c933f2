"""Benchmark items in documents, on hand-made rows."""

from __future__ import annotations

from ledgerline.llm.templates import benchmark_matches

ITEM = ("A farmer sells 3 baskets of apples to Clara and 12 baskets of pears to Jonas, "
        "then drives 40 km home with 3 empty baskets. How many baskets were sold in total?")
FILLER = "This paragraph talks about weather in northern towns, about rivers, bridges and old stone houses. " * 3


def changed(first: str, second: str) -> str:
    return (f"A farmer sells {first} baskets of apples to Maria and 25 baskets of pears to Peter, "
            f"then drives 90 miles home with {second} empty baskets. How many baskets were sold in total?")


def test_copies_and_changed_values(spark):
    docs = {
        1: FILLER + ITEM + " " + FILLER, 2: ITEM.upper(), 3: changed("7", "7"), 4: changed("7", "9"),
        5: FILLER, 6: None, 7: "", 8: "A farmer sells baskets.", 9: FILLER + " ".join(ITEM.split()[:8]),
        10: "word " * 100_000 + changed("5", "5"), 11: "12 13 14 " * 500,
    }
    rows = [(i, t, 0, "extra") for i, t in docs.items()] + [(1, docs[1], 0, "extra")]
    items = [(70, ITEM), (70, ITEM), (71, None), (72, ""), (73, "1 2 3 4 5 6 7 8 9"), (None, None)]
    found = benchmark_matches(spark.createDataFrame(rows, "doc_id bigint, text string, item_id int, window string"),
                              spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["exact"]) for r in found} == {
        (1, 70, True), (2, 70, True), (3, 70, False), (10, 70, False)}
    assert len(found) == 4
    assert all(0.5 <= r["share"] <= 1 for r in found)


def test_copy_with_one_altered_number(spark):
    altered = ITEM.replace("3 empty", "4 empty")
    docs = spark.createDataFrame([(1, FILLER + altered), (2, changed("7", "9"))], "doc_id int, text string")
    found = benchmark_matches(docs, spark.createDataFrame([(70, ITEM)], "item_id int, text string")).collect()
    assert [(r["doc_id"], r["item_id"], r["exact"]) for r in found] == [(1, 70, False)]
    assert 0.5 <= found[0]["share"] < 1


def test_short_items_match_as_a_whole(spark):
    docs = spark.createDataFrame([(1, "He asked: which planet is the largest one?"), (2, "which planet is small")], "doc_id int, text string")
    items = spark.createDataFrame([(5, "Which planet is the largest?")], "item_id int, text string")
    assert [tuple(r)[:2] for r in benchmark_matches(docs, items).collect()] == [(1, 5)]


def test_copies_with_few_plain_words(spark):
    items = {1: "What is 48 + 57 - 12 * 3 + 91 / 7?", 2: "Add 1, 2, 3 and 4.", 3: "小明有三个苹果,又买了五个苹果。他一共有几个苹果?",
             4: "りんごはいくつありますか。", 5: "Days in a leap year are how many?", 6: "𠀀𠀁𠀂𠀃𠀄𠀅"}
    docs = {i: f"{FILLER} 17. {t} {FILLER}" for i, t in items.items()}
    docs |= {13: f"今天我们来看一道题:{items[3]}请回答。", 14: "今天天气很好,我们去公园散步。", 15: "What is 48 + 57 - 12 * 3 + 91 / 8?"}
    found = benchmark_matches(spark.createDataFrame(list(docs.items()), "doc_id int, text string"),
                              spark.createDataFrame(list(items.items()), "item_id int, text string")).collect()
    assert {(r["doc_id"], r["item_id"], r["share"], r["exact"]) for r in found} == {
        (i, i, 1.0, True) for i in items} | {(13, 3, 1.0, True)}


def test_empty_tables(spark):
    some = spark.createDataFrame([(1, ITEM)], "doc_id int, text string")
    items = some.withColumnRenamed("doc_id", "item_id")
    assert benchmark_matches(some.limit(0), items).count() == 0
    assert benchmark_matches(some, items.limit(0)).count() == 0

"""Fingerprints, links and groups against versions that compare everything with everything."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import xxhash

from ledgerline.llm.components import connected_components
from ledgerline.llm.simhash import fingerprint_links, near_duplicates
from ledgerline.llm.words import split_words, word_hashes


def plain_fingerprint(text: str | None, size: int = 3) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_of(nodes: list, linked) -> dict:
    """Smallest reachable node, by looking at all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[a] > root[b] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def texts() -> list[str | None]:
    draw = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    bases = [" ".join(draw.choices(words, k=400)) for _ in range(12)]
    near = []
    for base in bases:
        for _ in range(5):
            changed = base.split()
            changed[draw.randrange(400)] = "other"
            near.append(" ".join(changed))
    odd = [None, "", " \t\n", "one", "One", "two words", "Ünï cödé tëxt", "a b c d e", "x" * 3000, "same " * 70_000]
    return bases + near + bases[:3] + odd


def test_words_hash_like_the_library(spark):
    words = split_words(pa.array([" ".join("ab€" * n for n in range(1, 120)), None, ""]))
    expected = [xxhash.xxh64_intdigest(("ab€" * n).encode(), 42) for n in range(1, 120)]
    assert word_hashes(words).tolist() == expected


def test_groups_equal_all_pairs(spark):
    rows = [(i + 10, t, "extra", 0) for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, fingerprint string, id int")
    found = {r["doc_id"]: r for r in near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t, *_ in rows}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == prints
    expected = groups_of(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {i: r["component_id"] for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(rows) - 30


def test_links_at_every_distance(spark):
    draw = random.Random(2)
    prints = set()
    for _ in range(40):
        base = draw.getrandbits(64)
        prints |= {base} | {base ^ sum(1 << b for b in draw.sample(range(64), n)) for n in range(1, 7)}
    signed = [p - 2**64 if p >= 2**63 else p for p in sorted(prints)]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    for distance in (1, 3, 5):
        found = {frozenset(r) for r in fingerprint_links(table, distance).collect()}
        assert found == {frozenset((a, b)) for a in signed for b in signed
                         if a < b and ((a ^ b) % 2**64).bit_count() <= distance}


def test_links_are_found_without_broadcasts(spark, stored_plans):
    prints = spark.range(100).selectExpr("id AS fingerprint")
    pairs = {frozenset(r) for r in fingerprint_links(prints, 1).checkpoint().collect()}
    assert pairs == {frozenset((a, a ^ 1 << b)) for a in range(100) for b in range(7) if a ^ 1 << b < 100}
    assert "SortMergeJoin" in stored_plans[0] and "Broadcast" not in stored_plans[0]


def test_no_documents_and_missing_ids(spark):
    none = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates(none).count() == 0
    some = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c")], "doc_id bigint, text string")
    assert [r["component_id"] for r in near_duplicates(some).collect()] == [4, 4, 4]


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 240)]
    rows = chain + star + star + [(5, 5), (None, 3), (300, 299), (299, 7)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(rows, "a int, b int"), "a", "b").collect()}
    assert found == {i: 100 for i in range(100, 161)} | {i: 7 for i in (7, *range(200, 240), 299, 300)}


def test_rounds_have_one_join_each_and_broadcast_nothing(spark, stored_plans):
    chain = spark.range(40).selectExpr("id AS a", "id + 1 AS b")
    found = {r["node"]: r["root"] for r in connected_components(chain, "a", "b").collect()}
    assert found == dict.fromkeys(range(41), 0)
    assert len(stored_plans) > 2
    assert [p.count("Join ") for p in stored_plans] == [0] + [1] * (len(stored_plans) - 1)
    assert not any("Broadcast" in p for p in stored_plans)


def test_stars_need_no_round(spark, stored_plans):
    rows = [(1, 2), (3, 1), (5, 4), (4, 5)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(rows, "a int, b int"), "a", "b").collect()}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 4}
    assert len(stored_plans) == 1

"""Repeated passages against a plain count of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(texts: list[str | None], size: int) -> list[tuple[int, int, str]]:
    words = [WORD.findall(t or "") for t in texts]
    seen = Counter(tuple(w[i:i + size]) for w in words for i in range(len(w) - size + 1))
    out = []
    for w in words:
        covered = {i + k for i in range(len(w) - size + 1) if seen[tuple(w[i:i + size])] > 1 for k in range(size)}
        out.append((len(w), len(covered), " ".join(x for i, x in enumerate(w) if i not in covered)))
    return out


def texts(size: int) -> list[str | None]:
    draw = random.Random(size)
    own = lambda n: [f"{draw.randrange(10**6)}é" for _ in range(n)]
    passages = [own(size + extra) for extra in (-1, 0, 1, 20)]
    out = [" ".join(own(draw.randrange(60)) + draw.choice(passages) + own(draw.randrange(60))) for _ in range(80)]
    out += [" ".join(draw.choices(["la", "li"], k=90)) for _ in range(6)]
    within = own(size)
    return out + [out[0], None, None, "", " \n ", "word", "na " * 5000, " ".join(within + ["x"] + within), " ".join(own(50))]


@pytest.mark.parametrize("size", [3, 12, 35])
@pytest.mark.parametrize("bucket", [repeats.BUCKET_STRINGS, 4])
def test_equals_plain_count(spark, monkeypatch, size, bucket):
    monkeypatch.setattr(repeats, "BUCKET_STRINGS", bucket)
    rows = [(i, t, "extra", 1) for i, t in enumerate(texts(size))]
    docs = spark.createDataFrame(rows, "doc_id int, text string, packed string, id int").repartition(5)
    found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in repeats.remove_repeats(docs, size).collect()}
    assert found == dict(enumerate(plain([t for _, t, *_ in rows], size)))


def test_rows_that_share_an_id(spark):
    passage = " ".join(f"p{i}" for i in range(35))
    rows = [(None, f"{passage} a"), (None, f"b {passage}"), (1, "c d"), (1, "e")]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(r["kept"] for r in found) == ["a", "b", "c d", "e"]


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id int, text string")).count() == 0

"""Phrases against counts of every run of words in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerline.llm import collocations


def plain(rows: list[tuple], most: int, least: int, top: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for _, text, lang in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for n in range(1, most + 1):
                counts.update((lang or "und", *words[i:i + n]) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    out = []
    for (lang, *words), a in frequent.items():
        held = [b for (other, *longer), b in frequent.items() if other == lang and len(longer) > len(words)
                and any(longer[i:i + len(words)] == words for i in range(len(longer)))]
        if any(100 * b >= 50 * a for b in held):
            continue
        score, _, l, r = min((1_000_000 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                             for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])])
        out.append((lang, -score, -a, " ".join(words).encode(), l, r))
    ranked, place = [], Counter()
    for lang, score, a, phrase, l, r in sorted(out):
        place[lang] += 1
        if place[lang] <= top:
            ranked.append((lang, place[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return ranked


def texts() -> list[tuple]:
    """Made-up sentences over few words, with all separators, odd texts and copies."""
    draw = random.Random(8)
    words = ["Ab", "ab", "é", "日本", "a", "b", "c", "long-" * 5, "long-" * 4 + "lonh-", "x" * 40, "don't", "New", "York", "City"]
    rows = []
    for i in range(160):
        parts = []
        for _ in range(draw.randrange(1, 60)):
            parts.append(draw.choice(["New York City", "new york", *draw.choices(words, k=3)]))
            parts.append(draw.choice([" ", " ", "  ", "\t", ", ", ".", "!\n", " ; "]))
        rows.append((i, "".join(parts), draw.choice(["en", "en", "en", "de", None, "und"])))
    return rows + rows[:3] + [(900, None, "en"), (901, "", "fr"), (None, " ,. ", "en"), (902, "a b " * 9000, "zz"), (903, "one", "yy")]


@pytest.mark.parametrize("bits, most, top", [(64, 3, 2000), (5, 3, 7), (64, 4, 2000)])
def test_equals_plain_counts(spark, monkeypatch, bits, most, top):
    # Few bits make nearly every fingerprint collide.
    monkeypatch.setattr(collocations, "FINGERPRINT_BITS", bits)
    rows = texts()
    docs = spark.createDataFrame([(*r, "extra", 0) for r in rows], "doc_id int, text string, lang string, phrase string, a int")
    found = collocations.collocations(docs, most, 10, top).orderBy("lang", "rank").collect()
    assert [tuple(r) for r in found] == plain(rows, most, 10, top)


def test_nothing_frequent(spark):
    kind = "doc_id int, text string, lang string"
    assert collocations.collocations(spark.createDataFrame([], kind)).count() == 0
    assert collocations.collocations(spark.createDataFrame([(1, "a b c", "en")], kind)).count() == 0

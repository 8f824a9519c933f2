"""Packing: exact round trips, and the tree's choices against a search of all bins."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from ledgerline.llm import packing


def letters():
    """A toy encoder: one id for each character."""
    return lambda text: np.array([ord(c) for c in text], "<u4").tobytes()


def plain_best_fit(lengths: list[int], capacity: int) -> list[int]:
    """Room left in the chosen bin after each length."""
    rooms: list[int] = []
    left = []
    for length in lengths:
        fitting = [r for r in rooms if r >= length]
        room = min(fitting) if fitting else capacity
        if fitting:
            rooms.remove(room)
        rooms.append(room - length)
        left.append(room - length)
    return left


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_tree_finds_the_tightest_bin(capacity):
    draw = random.Random(capacity)
    lengths = sorted((draw.randint(1, capacity) for _ in range(500)), reverse=True)
    bins, offsets = packing.best_fit_decreasing(np.array(lengths), capacity)
    assert [capacity - o - n for o, n in zip(offsets.tolist(), lengths)] == plain_best_fit(lengths, capacity)
    assert bins.max() + 1 == len(set(bins.tolist()))


@pytest.mark.parametrize("group", [packing.GROUP_DOCUMENTS, 20])
def test_round_trip(spark, monkeypatch, group):
    monkeypatch.setattr(packing, "GROUP_DOCUMENTS", group)
    draw = random.Random(1)
    texts = ["ab€" * draw.randint(0, 30) for _ in range(90)] + [None, "", "x" * 31, "x" * 32, "y" * 33, "z" * 5000]
    rows = [(i, t, "extra", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string, `offset` int")
    pieces = packing.token_pieces(docs, letters, capacity=32, keep_ids=True)
    found = packing.pack(pieces, docs.count(), capacity=32).collect()

    whole: dict[int, list[int]] = {}
    for r in sorted(found, key=lambda r: (r["id"], r["piece"])):
        assert r["start"] == len(whole.setdefault(r["id"], []))
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        assert r["length"] == len(r["ids"])
        whole[r["id"]] += r["ids"]
    assert whole == {i: [*map(ord, t or ""), 0] for i, t, *_ in rows}

    bins: dict[int, int] = {}
    for r in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == bins.get(r["sequence_id"], 0)
        bins[r["sequence_id"]] = r["offset"] + r["length"]
    assert max(bins.values()) <= 32
    assert packing.pack(pieces.limit(0), 0).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no tokenizers")
def test_words_encode_like_whole_texts():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, by_word = packing.text_encoder(file), packing.word_encoder(file)
    draw = random.Random(4)
    signs = "aAzZéÉßÞÿ×µ'’sStTdD0123.,<>|-_/ \t\n ́İſ日🙂:!"
    for _ in range(5000):
        text = "".join(draw.choices(signs, k=draw.randint(0, 15)))
        assert by_word(text) == whole(text)

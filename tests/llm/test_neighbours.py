"""Nearest neighbours against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import neighbours


def plain(vectors: dict[int, list[float]], k: int) -> dict[int, list[int]]:
    ids = np.array(sorted(vectors))
    rows = np.array([vectors[i] for i in ids])
    out = {}
    for i, row in zip(ids.tolist(), rows):
        score = neighbours.cosines(np.broadcast_to(row, rows.shape), rows)
        order = [int(ids[j]) for j in np.lexsort((ids, -score)) if ids[j] != i]
        out[i] = order[:k]
    return out


@pytest.mark.parametrize("block", [neighbours.CANDIDATE_BLOCK, 60])
def test_equals_all_cosines(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(neighbours, "QUERY_BLOCK", block)
    draw = np.random.default_rng(3)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(size=(250, 16)) * draw.lognormal(sigma=3, size=(250, 1)))}
    # Copies and scaled copies tie; close ones need more than 8 bits.
    vectors |= {300 + i: vectors[i % 3] for i in range(30)}
    vectors |= {400 + i: (np.array(vectors[9]) + 1e-5 * draw.normal(size=16)).tolist() for i in range(20)}
    rows = [(i, v, "extra", 1) for i, v in vectors.items()]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [nan] + [1.0] * 15, [-inf] + [1.0] * 15]
    rows += [(900 + i, v, "odd", 1) for i, v in enumerate(odd)] + [(None, [1.0] * 16, "odd", 1), rows[0]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, size string, q int")
    found: dict[int, list[int]] = {}
    for r in neighbours.nearest(table, table, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert found == plain(vectors, 5)


def test_few_and_no_candidates(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0])], "vec_id bigint, embedding array<float>")
    found = neighbours.nearest(table, table).orderBy("query_id").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in found] == [(1, 1, 2), (2, 1, 1)]
    assert found[0]["score"] == pytest.approx(0.5**0.5, abs=1e-12)
    assert neighbours.nearest(table, table.limit(0)).count() == 0
    assert neighbours.nearest(table.limit(0), table).count() == 0

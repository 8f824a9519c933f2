"""Linked embeddings against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from ledgerline.llm import epsilon_join


def plain(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int, bool]]:
    """Links, component and kept of each (id, label, vector), which has a direction."""
    vectors = np.array([r[2] for r in rows])
    points = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    labels = np.array([r[1] for r in rows])
    near = (points @ points.T >= threshold) & (labels[:, None] == labels)
    np.fill_diagonal(near, False)
    least = np.array([r[0] for r in rows])
    while True:
        lower = np.minimum(least, np.where(near, least, least.max() + 1).min(1))
        if (lower == least).all():
            return {r[0]: (int(n), int(c), r[0] == c) for r, n, c in zip(rows, near.sum(1), least)}
        least = lower


def made_up(draw: np.random.Generator, size: int) -> list[tuple]:
    """Lone vectors, chains of near ones, a dense group and many copies, in three labels."""
    vectors = list(draw.normal(size=(150, size)))
    for start in vectors[:6]:
        at = start
        for _ in range(12):
            at = at + 0.11 * np.linalg.norm(at) * draw.normal(size=size) / size**0.5
            vectors.append(at * draw.lognormal())
    vectors += list(vectors[7] + 0.02 * draw.normal(size=(120, size))) + [vectors[8]] * 60 + [vectors[8] * 3] * 5
    order = draw.permutation(len(vectors))
    return [(i * 3 + 1, int(draw.integers(3)) if k < 222 else 1, vectors[k].tolist()) for i, k in enumerate(order.tolist())]


@pytest.mark.parametrize("block, short, fan", [(1 << 21, 512, 16), (500, 5, 2)])
def test_equals_all_pairs(spark, monkeypatch, block, short, fan):
    for name, value in (("BLOCK_VALUES", block), ("SHORT", short), ("FAN", fan)):
        monkeypatch.setattr(epsilon_join, name, value)
    rows = made_up(np.random.default_rng(4), 12)
    expected = plain(rows, 0.98)
    assert 40 < len({c for _, c, _ in expected.values()}) < len(rows) - 200
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [1.0]]
    lone = [(9000 + i, 1, v) for i, v in enumerate(odd)] + [(9100, None, rows[0][2]), (9101, None, rows[0][2])]
    table = spark.createDataFrame([(*r, "extra", 0) for r in rows + lone],
                                  "vec_id bigint, label int, embedding array<double>, name string, id int")
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in epsilon_join.near_duplicates(table).collect()}
    assert found == expected | {r[0]: (0, r[0], True) for r in lone}


def test_distant_intervals_are_skipped(monkeypatch):
    monkeypatch.setattr(epsilon_join, "SHORT", 10)
    compared = []
    monkeypatch.setattr(epsilon_join.Links, "_compare", lambda self, a, b: compared.append((a, b)))
    angle = np.linspace(0, 3, 640)
    points = np.stack([np.cos(angle), np.sin(angle)], 1)
    epsilon_join.Links(points, points, np.ones(640, int), 0.98).join((0, 640), (0, 640))
    assert 0 < len(compared) < 64 * 64 / 5


def test_few_and_repeated_rows(spark):
    kind = "vec_id bigint, label string, embedding array<float>"
    assert epsilon_join.near_duplicates(spark.createDataFrame([], kind)).count() == 0
    table = spark.createDataFrame([(5, "a", [1.0, 0.0]), (5, "a", [1.0, 0.0]), (None, "a", [2.0, 0.0]), (3, "b", [1.0, 0.0])], kind)
    found = sorted(map(tuple, epsilon_join.near_duplicates(table).collect()), key=str)
    assert found == [(3, 0, 3, True), (5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False)]

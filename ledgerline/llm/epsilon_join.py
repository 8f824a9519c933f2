"""Near-duplicate embeddings by an epsilon grid order join.

Unit vectors whose cosine is at least ``c`` lie within epsilon = sqrt(2 - 2c) of
each other. Their coordinates along a few leading principal axes are cut into
cells of that width, and the vectors are sorted by cells, so that neighbours in
space tend to be neighbours in the sequence. The sequence is joined with itself
interval by interval: two intervals are halved again and again, and a pair whose
bounding boxes are further apart than epsilon is skipped with all that it holds.
The first cuts are made between stored blocks of the sequence, with Spark joins
over their boxes; the last ones inside the tasks that compare two blocks.

No pair is sent anywhere. A task adds up the links of each of its vectors and
keeps one edge per vector to connect those it linked, so a dense group costs as
many rows as it has vectors. Identical vectors are compared once, by weight.
The axes only decide how much is skipped; every choice gives the same links.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.places import numbered
from ledgerline.warehouse import ensure_checkpoint_dir

# Principal axes of the grid, and vectors at most that they are fitted on.
AXES = 6
AXES_SAMPLE = 4_096
# Numbers in a block of vectors, and blocks or intervals that make the next larger interval.
BLOCK_VALUES = 1 << 21
FAN = 16
# Intervals up to this length are compared without a further cut.
SHORT = 512
# Cosines this close to the bound are computed again from the original vectors.
DOUBT = 1e-9


def usable(vector: str) -> Column:
    """The vector has a direction: no NULL or non-finite number, and one that is not zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce(F.col(vector).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, whatever their size."""
    scaled = vectors / np.abs(vectors).max(1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def principal_axes(vectors: DataFrame) -> dict[int, np.ndarray]:
    """Per vector size, the directions in which unit vectors of one label differ most."""
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(AXES_SAMPLE).select("size", "label", "vector").toPandas()
    axes = {}
    for size, rows in sample.groupby("size"):
        points = unit(np.stack(rows["vector"].to_list()).astype(np.float64))
        _, label = np.unique(rows["label"].astype(str), return_inverse=True)
        means = np.stack([points[label == k].mean(0) for k in range(label.max() + 1)])
        spread = points - means[label]
        axes[int(size)] = np.linalg.eigh(spread.T @ spread)[1][:, ::-1][:, :AXES]
    return axes


def _with_places(vectors: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``grid`` (label and size), ``at`` (coordinates), and ``place`` in the epsilon grid order."""
    axes, width = principal_axes(vectors), np.sqrt(2 - 2 * threshold)

    def locate(batches):
        for batch in batches:
            size = batch.column("size").to_numpy()
            at = np.zeros((batch.num_rows, AXES))
            for n in np.unique(size):
                rows = np.flatnonzero(size == n)
                own = axes.get(int(n), np.eye(n)[:, :AXES])
                at[rows, :own.shape[1]] = unit(_matrix(pa.chunked_array([batch.column("vector").take(pa.array(rows))]))) @ own
            lists = lambda values: pa.ListArray.from_arrays(
                pa.array(np.arange(0, values.size + 1, AXES), pa.int32()), pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("grid"), lists(np.floor(at / width).astype(np.int32)), lists(at)],
                ["id", "grid", "cells", "at"])

    grid = F.concat_ws(":", "size", "label").alias("grid")
    located = vectors.select("id", grid, "size", "vector").mapInArrow(
        locate, "id bigint, grid string, cells array<int>, at array<double>")
    return numbered(located, "grid", ["cells", "id"]).drop("cells", "total")


def _apart(a: str, b: str) -> Column:
    """Squared distance of the boxes of two intervals along the axes."""
    gaps = [F.greatest(F.lit(0.0), F.col(f"{a}.low")[i] - F.col(f"{b}.high")[i], F.col(f"{b}.low")[i] - F.col(f"{a}.high")[i])
            for i in range(AXES)]
    return sum(g * g for g in gaps)


def near_blocks(placed: DataFrame, threshold: float) -> DataFrame:
    """``grid``, ``a``, ``b`` (a <= b): blocks of one grid whose boxes are within epsilon.

    Starts from the widest intervals and cuts the surviving pairs down to blocks.
    """
    box = [F.array(*[f(F.col("at")[i]) for i in range(AXES)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
    levels = [placed.groupBy("grid", "block").agg(*box).checkpoint()]
    while (levels[-1].agg(F.max("block")).first()[0] or 0) > 0:
        corners = [F.array(*[f(F.col(name)[i]) for i in range(AXES)]).alias(name) for f, name in ((F.min, "low"), (F.max, "high"))]
        levels.append(levels[-1].groupBy("grid", F.floor(F.col("block") / FAN).alias("block")).agg(*corners).checkpoint())
    pairs = levels[-1].select("grid", F.col("block").alias("a"), F.col("block").alias("b"))
    for level in reversed(levels[:-1]):
        side = lambda name: level.select(
            "grid", F.floor(F.col("block") / FAN).alias(name), F.struct("block", "low", "high").alias(f"{name}_box"))
        near = _apart("a_box", "b_box") <= 2 - 2 * threshold + DOUBT
        pairs = pairs.join(side("a"), ["grid", "a"]).join(side("b"), ["grid", "b"]).where(
            (F.col("a_box.block") <= F.col("b_box.block")) & near).select(
            "grid", F.col("a_box.block").alias("a"), F.col("b_box.block").alias("b"))
    return pairs


class Links:
    """Weighted number of links of every point, and a forest that connects linked points."""

    def __init__(self, vectors: np.ndarray, at: np.ndarray, weight: np.ndarray, threshold: float):
        self.vectors, self.points, self.at, self.weight = vectors, unit(vectors), at, weight
        self.threshold, self.width = threshold, 2 - 2 * threshold + DOUBT
        self.count = np.zeros(len(vectors), np.int64)
        self.root = np.arange(len(vectors))

    def join(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        """Compare the points of interval ``a`` with later points of interval ``b``."""
        if b[1] <= a[0] + 1 or a[0] == a[1] or b[0] == b[1]:
            return
        p, q = self.at[slice(*a)], self.at[slice(*b)]
        gap = np.maximum(0, np.maximum(p.min(0) - q.max(0), q.min(0) - p.max(0)))
        if (gap * gap).sum() > self.width:
            return
        if max(a[1] - a[0], b[1] - b[0]) <= SHORT:
            return self._compare(a, b)
        halves = lambda s: [(s[0], (s[0] + s[1]) // 2), ((s[0] + s[1]) // 2, s[1])] if s[1] - s[0] > SHORT else [s]
        for first in halves(a):
            for second in halves(b):
                self.join(first, second)

    def _compare(self, a: tuple[int, int], b: tuple[int, int]) -> None:
        cosine = self.points[slice(*a)] @ self.points[slice(*b)].T
        row, column = np.nonzero(np.abs(cosine - self.threshold) < DOUBT)
        if len(row):
            u, v = self.vectors[a[0] + row], self.vectors[b[0] + column]
            cosine[row, column] = (u * v).sum(1) / np.sqrt((u * u).sum(1) * (v * v).sum(1))
        near = (cosine >= self.threshold) & (np.arange(*a)[:, None] < np.arange(*b))
        if not near.any():
            return
        self.count[slice(*a)] += near @ self.weight[slice(*b)]
        self.count[slice(*b)] += self.weight[slice(*a)] @ near
        self._connect(near, a, b)

    def _connect(self, near: np.ndarray, a: tuple[int, int], b: tuple[int, int]) -> None:
        old = np.concatenate([self.root[slice(*a)], self.root[slice(*b)]])
        left, right = old[:a[1] - a[0]], old[a[1] - a[0]:]
        most = len(self.root)
        while True:
            low = np.minimum(left, np.where(near, right, most).min(1))
            high = np.minimum(right, np.where(near, low[:, None], most).min(0))
            if (low == left).all() and (high == right).all():
                break
            left, right = low, high
        new = np.concatenate([left, right])
        for u, v in np.unique(np.stack([old, new], 1)[old != new], axis=0).tolist():
            while self.root[u] != u:
                u = self.root[u]
            while self.root[v] != v:
                v = self.root[v]
            self.root[max(u, v)] = min(u, v)
        while not np.array_equal(up := self.root[self.root], self.root):
            self.root = up


def _compare_blocks(both: pa.Table, threshold: float) -> pa.Table:
    """``id``, ``links`` (weighted) and ``root`` of every vector that has a link in this pair of blocks."""
    both = both.sort_by("place")
    links = Links(_matrix(both["vector"]), _matrix(both["at"]), both["weight"].to_numpy(), threshold)
    end = both.num_rows
    cut = int((both["block"].to_numpy() == both["a"][0].as_py()).sum())
    links.join((0, cut), (cut, end) if cut < end else (0, end))
    found, ids = np.flatnonzero(links.count), both["id"].to_numpy()
    return pa.table({"id": ids[found], "links": links.count[found], "root": ids[links.root[found]]})


def linked_vectors(vectors: DataFrame, threshold: float) -> DataFrame:
    """``id``, ``links``, ``root`` of ``vectors`` (id, label, vector, size, weight); an id may come more than once.

    Ids are unique. Joining ``id`` with ``root`` over all rows connects what is linked.
    """
    block_rows = F.greatest(F.lit(1), F.floor(F.lit(BLOCK_VALUES) / F.substring_index("grid", ":", 1).cast("int")))
    placed = _with_places(vectors, threshold).withColumn("block", F.floor(F.col("place") / block_rows)).checkpoint()
    pairs = near_blocks(placed, threshold).checkpoint()
    rows = placed.join(vectors.select("id", "vector", "weight"), "id")

    members = F.explode(F.array_distinct(F.array("a", "b"))).alias("block")
    return rows.join(pairs.select("grid", "a", "b", members), ["grid", "block"]).select(
        "grid", "a", "b", "block", "id", "place", "at", "vector", "weight").groupBy("grid", "a", "b").applyInArrow(
        lambda both: _compare_blocks(both, threshold), "id bigint, links bigint, root bigint")


def near_duplicates(rows: DataFrame, threshold: float = 0.98, id_col: str = "vec_id", vector_col: str = "embedding",
                    label_col: str = "label") -> DataFrame:
    """``id_col``, ``n_links``, ``component_id`` and ``kept`` of every row.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``threshold``. ``n_links`` counts the other rows that a row is linked with,
    ``component_id`` is the smallest id that links reach, and the row with that id
    is ``kept``. Vectors that are NULL, empty or zero, or hold NULL or non-finite
    numbers, and those without a label, have no links; neither have vectors of
    different sizes. Repeated rows count and come out as often as they are stored;
    a row without an id keeps its links. No rows give none.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    own = rows.select(F.col(id_col).alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                      F.col(vector_col).alias("vector"))
    # Identical vectors share a 128-bit name and go on as one, with their number as weight.
    named = own.withColumn("name", F.when(usable("vector") & F.col("label").isNotNull(), F.struct(
        F.xxhash64("label", "vector").alias("x"), F.xxhash64(F.lit(1), "vector", "label").alias("y"))))
    groups = named.where("name IS NOT NULL").groupBy("name").agg(
        F.min("vec_id").alias("least"), F.count("*").alias("weight"), F.any_value("label").alias("label"),
        F.any_value("vector").alias("vector")).withColumn("size", F.size("vector")).checkpoint()
    # Numbers follow the stored parts, so they stay when a task runs again.
    vectors = groups.withColumn("id", F.monotonically_increasing_id())
    found = linked_vectors(vectors, threshold).checkpoint()
    roots = connected_components(found.select("id", "root"), "id", "root")
    joined = vectors.select("id", "least").join(roots.withColumnRenamed("node", "id"), "id")
    component = joined.join(joined.groupBy("root").agg(F.min("least").alias("component")), "root").select("id", "component")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = vectors.select("id", "name", "least", "weight").join(links, "id", "left").join(component, "id", "left").select(
        "name", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "least").alias("component"))
    return named.select("vec_id", "name").join(known, "name", "left").select(
        F.col("vec_id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "vec_id"), F.lit(False)).alias("kept"))

"""Nearest neighbours by cosine, over tiles of the query-by-candidate matrix.

Vectors are scaled to length one and rounded to 8-bit integers. The product of
two rounded blocks gives every cosine of a tile up to a known error, so only
pairs that may still be among a query's best are computed again from the
original vectors, in double precision. A heap per query keeps its best; the
tiles' heaps are merged at the end. The result is exact.

The stated queries are compared with all rows, in blocks: each task holds one
block of either side.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

QUERY_BLOCK = 16_384
CANDIDATE_BLOCK = 16_384
# Candidates multiplied at a time within a tile, and pairs computed again at a time.
STRIPE = 1_024
PAIRS = 65_536


def quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit codes, scale and length of the rounding error of unit vectors."""
    scale = np.abs(vectors).max(1) / 127
    codes = np.rint(vectors / scale[:, None]).astype(np.int8)
    return codes, scale, np.linalg.norm(vectors - codes * scale[:, None], axis=1)


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosines of rows, summed in an order that depends on the length alone, so ties stay ties."""
    return (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))


def best_of_tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> list[list[tuple]]:
    """For each query its ``k`` best (cosine, -id), without the query's own id."""
    unit_q = queries / np.linalg.norm(queries, axis=1, keepdims=True)
    unit_c = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    code_q, scale_q, error_q = quantised(unit_q)
    code_c, scale_c, error_c = quantised(unit_c)
    # Products of 8-bit codes are whole numbers, exact in float32 up to 2**24.
    kind = np.float32 if queries.shape[1] * 127**2 < 2**24 else np.float64
    code_q = code_q.astype(kind)
    heaps: list[list[tuple]] = [[] for _ in query_ids]
    floor = np.full((len(query_ids), k), -np.inf)
    for lo in range(0, len(ids), STRIPE):
        part = slice(lo, lo + STRIPE)
        near = (code_q @ code_c[part].astype(kind).T) * scale_q[:, None] * scale_c[part]
        error = error_q[:, None] + (1 + error_q[:, None]) * error_c[part] + 1e-9
        own = query_ids[:, None] == ids[part]
        low = np.concatenate([floor, np.where(own, -np.inf, near - error)], axis=1)
        floor = np.partition(low, -k, axis=1)[:, -k:]
        row, column = np.nonzero((near + error >= floor.min(1)[:, None]) & ~own)
        for at in range(0, len(row), PAIRS):
            r, c = row[at:at + PAIRS], lo + column[at:at + PAIRS]
            for i, score, other in zip(r.tolist(), cosines(queries[r], vectors[c]).tolist(), ids[c].tolist()):
                if len(heaps[i]) < k:
                    heapq.heappush(heaps[i], (score, -other))
                elif (score, -other) > heaps[i][0]:
                    heapq.heapreplace(heaps[i], (score, -other))
    return heaps


def _usable(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``size`` of vectors that have a direction."""
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return rows.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")
                       ).where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite
                               & F.exists("vector", lambda x: x != 0)).withColumn("size", F.size("vector"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a block; of rows with the same id, which always meet here, one is used."""
    flat = table.column("vector").combine_chunks().flatten().to_numpy()
    ids, first = np.unique(table.column("id").to_numpy(), return_index=True)
    return ids, flat.reshape(table.num_rows, -1)[first]


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's ``id_col`` and ``score`` (cosine).

    Nearest first, ties to the smaller id. A query's own id is no neighbour.
    Vectors that are NULL, empty or zero, or hold NULL or non-finite numbers,
    take no part; vectors of different sizes are not compared.
    """
    asked, all_rows = _usable(queries, id_col, vector_col), _usable(candidates, id_col, vector_col)
    across = -(-max(queries.count(), 1) // QUERY_BLOCK)
    down = -(-max(candidates.count(), 1) // CANDIDATE_BLOCK)
    # Block numbers come from the row's content, so a task that runs again deals alike.
    own_block = lambda n: F.pmod(F.xxhash64("id"), F.lit(n))
    every = lambda n: F.explode(F.expr(f"sequence(0L, {n - 1}L)"))
    left = asked.select("id", "vector", "size", own_block(across).alias("q"), every(down).alias("c"))
    right = all_rows.select("id", "vector", "size", every(across).alias("q"), own_block(down).alias("c"))

    def tile(a: pa.Table, b: pa.Table) -> pa.Table:
        found = []
        if a.num_rows and b.num_rows:
            ids, matrix = _matrix(a)
            heaps = best_of_tile(ids, matrix, *_matrix(b), k)
            found = [(q, -other, score) for q, heap in zip(ids.tolist(), heaps) for score, other in heap]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table({"query_id": pa.array(columns[0], pa.int64()), "id": pa.array(columns[1], pa.int64()),
                         "score": pa.array(columns[2], pa.float64())})

    key = ["size", "q", "c"]
    tiles = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(tile, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return tiles.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", F.col("id").alias(id_col), "score")

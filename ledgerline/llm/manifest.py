"""A Merkle manifest of a dataset, with a proof for every row.

Rows are leaves of one tree per group, and the groups' roots are leaves of a top
tree. The hash tree is worked off by time-forward processing: nodes are handled
in the order of their labels (level, position), and a priority queue carries
each digest forward to its parent. A reversed sweep then carries the rest of the
proof from parents to children.

The queue is external: a task keeps only the part that belongs to one block of
consecutive leaves, and the messages between blocks, one digest up and one proof
down, travel through Spark's shuffle. A large group is many blocks, so no task
holds more than ``FAN ** LEVELS`` leaves.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.places import numbered

# Children of a node, and levels that one task works off at a time.
FAN = 3
LEVELS = 8
STEPS = "array<struct<left: string, right: string>>"


def digest_of(*values: Column) -> Column:
    """SHA-256 of the values' texts: '-' for NULL, else length in UTF-8 bytes, ':' and text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _height(leaves: int, total: int) -> int:
    """Levels above a block's leaves: up to its group's root, or a fixed number if other blocks follow."""
    if total > FAN ** LEVELS:
        return LEVELS
    height = 0
    while leaves > 1:
        leaves, height = -(-leaves // FAN), height + 1
    return height


def sweep(digests: Sequence[str], height: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """Digest at the top of a block, and (level, position, children) of its nodes in label order."""
    if not height:
        return digests[0], []
    queue = [(1, i // FAN, i % FAN, d) for i, d in enumerate(digests)]
    nodes = []
    while True:
        level, position = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, position):
            children.append(heapq.heappop(queue)[3])
        digest = hashlib.sha256("".join(children).encode()).hexdigest()
        nodes.append((level, position, children))
        if level == height:
            return digest, nodes
        heapq.heappush(queue, (level + 1, position // FAN, position % FAN, digest))


def proofs(nodes: list[tuple[int, int, list[str]]], height: int, above: list[tuple[str, str]], leaves: int) -> list[list]:
    """For each leaf, the digests left and right of its path, level by level, then ``above``."""
    to_come = {(height, 0): above}
    for level, position, children in reversed(nodes):
        rest = to_come.pop((level, position))
        for i in range(len(children)):
            step = ("".join(children[:i]), "".join(children[i + 1:]))
            to_come[level - 1, position * FAN + i] = [step, *rest]
    return [to_come[0, i] for i in range(leaves)]


def _climb(leaves: DataFrame) -> list[DataFrame]:
    """The leaves (``tree``, ``place``, ``total``, ``digest``), then the tops of their blocks, up to the roots."""
    def top(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        total = block["total"][0].as_py()
        digest, _ = sweep(block["digest"].to_pylist(), _height(block.num_rows, total))
        return pa.table({"tree": [block["tree"][0].as_py()], "place": [block["place"][0].as_py() // FAN ** LEVELS],
                         "total": [-(-total // FAN ** LEVELS)], "digest": [digest]})

    rounds = [leaves]
    while (rounds[-1].agg(F.max("total")).first()[0] or 0) > 1 or len(rounds) == 1:
        nodes = rounds[-1].select("tree", "place", "total", "digest")
        tops = nodes.groupBy("tree", F.floor(F.col("place") / FAN ** LEVELS)).applyInArrow(
            top, "tree string, place bigint, total bigint, digest string")
        rounds.append(tops.checkpoint())
    return rounds


def _descend(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """The leaves with ``steps``; ``above`` has the steps that follow each root: ``tree``, ``place`` 0, ``steps``."""
    for nodes in reversed(rounds[:-1]):
        result = nodes.schema.simpleString()[len("struct<"):-1] + f",steps:{STEPS}"
        names = nodes.columns

        def deliver(block: pa.Table, parent: pa.Table) -> pa.Table:
            block = block.select(names).sort_by("place")
            rest = [(s["left"], s["right"]) for s in parent["steps"][0].as_py()] if parent.num_rows else []
            height = _height(block.num_rows, block["total"][0].as_py())
            paths = proofs(sweep(block["digest"].to_pylist(), height)[1], height, rest, block.num_rows)
            ends = [0]
            for path in paths:
                ends.append(ends[-1] + len(path))
            sides = [pa.array([step[side] for path in paths for step in path], pa.string()) for side in (0, 1)]
            steps = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(sides, ["left", "right"]))
            return block.append_column("steps", steps)

        block = F.floor(F.col("place") / FAN ** LEVELS)
        above = nodes.groupBy("tree", block).cogroup(above.select("tree", "place", "steps").groupBy("tree", "place")).applyInArrow(
            deliver, result)
    return above


def manifest(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """Every row with ``subroot`` (its group's root), ``root`` and ``steps``, its proof.

    ``leaf`` holds the rows' digests (``digest_of``). Leaves ascend by ``order``
    within a group and groups by name, NULL first in both; rows with the same
    ``order`` ascend by digest, and equal rows are leaves of their own. Every
    ``FAN`` consecutive nodes of a level (fewer at its end) have the hash of
    their digests as parent, until one node is left. All columns are carried
    along, whatever their names, so keep the rows narrow. No rows give none.
    """
    carried = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(order).alias("key"), F.col(leaf).alias("digest"), F.struct(*[F.col(c) for c in rows.columns]).alias("row"))
    trees = _climb(numbered(carried, "tree", ["key", "digest"]).drop("key"))
    subroots = trees[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = _climb(numbered(subroots, "tree", ["name"]))
    root = top[-1].select("digest").first()
    none = top[-1].select("tree", "place", F.array().cast(STEPS).alias("steps"))
    paths = _descend(top, none).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("place"),
                                       F.col("digest").alias("subroot"), "steps")
    proven = _descend(trees, paths)
    return proven.join(paths.select("tree", "subroot"), "tree").select(
        "row.*", "subroot", F.lit(root and root[0]).alias("root"), "steps")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf's digest and a proof."""
    return F.aggregate(steps, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def siblings(steps: Column) -> Column:
    """A proof as one text: the digests beside the path, from the leaf up."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), "")

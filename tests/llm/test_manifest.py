"""The manifest against a tree that is built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest

from pyspark.sql import functions as F

from ledgerline.llm import manifest


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root, and for every leaf its siblings from the bottom up."""
    found, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        runs = [level[i:i + 3] for i in range(0, len(level), 3)]
        for i, place in enumerate(at):
            found[i] += [d for k, d in enumerate(runs[place // 3]) if k != place % 3]
            at[i] = place // 3
        level = [sha(*run) for run in runs]
    return level[0], found


def plain_manifest(rows: list[tuple]) -> list[tuple]:
    """Sorted (id, leaf, subroot, root, siblings) of rows (id, source, leaf)."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    below = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        below[name] = plain_tree([r[2] for r in groups[name]])
    root, above = plain_tree([below[n][0] for n in names])
    return sorted(((r[0], r[2], below[n][0], root, "".join(path + top)) for n, top in zip(names, above)
                   for r, path in zip(groups[n], below[n][1])), key=str)


@pytest.mark.parametrize("levels", [8, 1, 2])
def test_equals_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    sizes = {"hot": 100, "a": 1, "b": 3, "c": 9, "d": 10, "é": 4, "z": 28, "": 2, None: 5}
    rows = [(i * 7 % 1000, source, sha(str(source), str(i))) for source, n in sizes.items() for i in range(n)]
    rows += [rows[0], (None, "hot", sha("no id")), (rows[3][0], rows[3][1], sha("same id"))]
    table = spark.createDataFrame([(*r, "extra", 0) for r in rows], "doc_id bigint, source string, leaf string, tree string, place int")
    found = manifest.manifest(table).withColumn("folded", manifest.folded(F.col("leaf"), F.col("steps"))).withColumn(
        "path", manifest.siblings(F.col("steps"))).collect()
    assert sorted(((r.doc_id, r.leaf, r.subroot, r.root, r.path) for r in found), key=str) == plain_manifest(rows)
    assert all(r.folded == r.root and r.tree == "extra" for r in found)


def test_changed_row_and_wrong_proof_are_noticed(spark):
    table = spark.createDataFrame([(i, "s", sha(str(i))) for i in range(20)], "doc_id int, source string, leaf string")
    found = manifest.manifest(table).select(
        "root", manifest.folded(F.sha2(F.lit("other"), 256), F.col("steps")).alias("folded")).collect()
    assert all(r.folded != r.root for r in found)


def test_digest_of_fields(spark):
    row = spark.createDataFrame([(12, "é:", None, "")], "a int, b string, c string, d string")
    assert row.select(manifest.digest_of(*map(F.col, "abcd"))).first()[0] == sha("2:12", "3:é:", "-", "0:")


def test_one_row_and_no_rows(spark):
    kind = "doc_id int, source string, leaf string"
    only = manifest.manifest(spark.createDataFrame([(1, None, sha("x"))], kind)).first()
    assert (only.subroot, only.root, only.steps) == (sha("x"), sha("x"), [])
    assert manifest.manifest(spark.createDataFrame([], kind)).count() == 0

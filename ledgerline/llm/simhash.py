"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; bit b is set if more than half of the document's
word shingles have it set in their XXH64. Two documents are linked if their
fingerprints differ in few bits, and linked documents form groups.

Links come from multi-index hashing. A fingerprint is cut into so many segments
that two fingerprints within the distance differ by at most one bit in some
segment. Looking up the Hamming ball of radius one around each segment value in
a table of that segment therefore finds every pair; complete distances are then
verified. Of two values one bit apart, only the one with the bit set looks up
the other, which halves the ball. Copies share a fingerprint and take part once,
so pairs are made between different fingerprints only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.words import slices, split_words, xxh64
from ledgerline.warehouse import ensure_checkpoint_dir

LANES = np.uint64(0x0101010101010101)


def shingle_ranges(first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last word of every shingle, and each row's number of shingles.

    A row with fewer than ``size`` words has one shingle of all of them.
    """
    n = np.diff(first)
    count = np.where(n > 0, np.maximum(1, n - size + 1), 0)
    begin = np.repeat(first[:-1] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return begin, np.minimum(begin + size, np.repeat(first[1:], count)) - 1, count


def majority_bits(hashes: np.ndarray, count: np.ndarray) -> np.ndarray:
    """One 64-bit word per row: the bits set in over half of its ``count`` hashes."""
    out = np.zeros(len(count), np.uint64)
    rows = np.flatnonzero(count)
    if not len(rows):
        return out
    # Runs of at most 255 hashes, so that eight 8-bit sums fit into one 64-bit word.
    runs = (count[rows] + 254) // 255
    row_run = np.cumsum(runs) - runs
    row_start = np.cumsum(count[rows]) - count[rows]
    run_start = np.repeat(row_start - 255 * row_run, runs) + 255 * np.arange(runs.sum())
    for bit in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(bit)) & LANES, run_start)
        sums = np.add.reduceat(sums.view(np.uint8).reshape(-1, 8).astype(np.int64), row_run, axis=0)
        for byte in range(8):
            most = (2 * sums[:, byte] > count[rows]).astype(np.uint64)
            out[rows] |= most << np.uint64(8 * byte + bit)
    return out


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint`` (long) of every document's whole text.

    Words are lower-cased in A-Z and joined by one space. NULL, empty and
    blank texts have fingerprint 0.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words = split_words(part.column("text"), lower=True)
            begin, last, count = shingle_ranges(words.first, shingle)
            hashes = xxh64(words.text, words.start[begin], words.end[last])
            bits = majority_bits(hashes, count).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(bits)], ["id", "fingerprint"])

    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint bigint").withColumnRenamed("id", id_col)


def _segments(distance: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each segment; one of them differs by one bit at most."""
    n = distance // 2 + 1
    cuts = [64 * i // n for i in range(n + 1)]
    return [(lo, hi - lo) for lo, hi in zip(cuts, cuts[1:])]


def fingerprint_links(prints: DataFrame, distance: int = 3) -> DataFrame:
    """``a``, ``b``: distinct values of ``fingerprint`` that differ in 1 to ``distance`` bits.

    A pair may come more than once.
    """
    tables = []
    for k, (low, width) in enumerate(_segments(distance)):
        mask = F.lit(-1 if width == 64 else (1 << width) - 1).cast("bigint")
        tables.append(F.struct(F.lit(k).alias("segment"), F.lit(width).alias("width"),
                               F.shiftrightunsigned("fingerprint", low).bitwiseAND(mask).alias("value")))
    table = prints.select("fingerprint", F.inline(F.array(*tables)))
    home = table.select(F.col("fingerprint").alias("a"), "segment", "value")
    # Position -1 stands for the value itself, the others for one set bit cleared.
    ball = table.select(
        F.col("fingerprint").alias("b"), "segment", "width", "value", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")
    ).where("bit < width AND (bit < 0 OR getbit(value, greatest(bit, 0)) = 1)")
    bit = F.expr("CASE WHEN bit < 0 THEN 0L ELSE shiftleft(1L, bit) END")
    looked_up = ball.select("b", "segment", F.col("value").bitwiseXOR(bit).alias("value"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    # Spark takes both sides for as small as the fingerprints they are made from, so it would broadcast them.
    return home.join(looked_up.hint("merge"), ["segment", "value"]).where((F.col("a") != F.col("b")) & near).select("a", "b")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``fingerprint``, ``component_id`` of every document.

    ``component_id`` is the smallest id that is reachable over links, the
    document's own included. Repeated ids give repeated rows; an empty table
    gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, shingle, id_col, text_col).checkpoint()
    classes = found.groupBy("fingerprint").agg(F.min(id_col).alias("first_id"))
    links = fingerprint_links(classes.select("fingerprint"), distance)
    roots = connected_components(links, "a", "b")
    # The smallest id of a component, over the classes it joins.
    joined = classes.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint").checkpoint()
    least = joined.groupBy("root").agg(F.min("first_id").alias("least"))
    grouped = joined.join(least, "root").select("fingerprint", "least")
    component = classes.join(grouped, "fingerprint", "left").select(
        "fingerprint", F.coalesce("least", "first_id").alias("component_id"))
    return found.join(component, "fingerprint").select(id_col, "fingerprint", "component_id")

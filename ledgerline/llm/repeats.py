"""Removing passages that occur more than once in a corpus.

Every window of ``size`` consecutive words whose word sequence also starts
elsewhere is covered, and covered words are removed. Windows are counted
exactly, by partitioning them with minimisers:

1. A window's minimiser is the smallest hash among its short word runs.
   Consecutive windows that share it form one packed string. Equal windows have
   equal minimisers, so a minimiser that occurs once in the corpus rules out its
   windows before any text moves.
2. The other packed strings travel to their minimiser's bucket, where sorting
   finds the equal windows.
3. A frequent minimiser's strings are dealt to several buckets. Each also sends
   one copy of every different window on, so windows that are equal across
   buckets meet, at most once from each bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.words import Words, slices, split_words, window_hashes, word_hashes

# Consecutive words that are hashed to find a window's minimiser.
MINIMISER_WORDS = 8
BUCKET_STRINGS = 2000
# Words that a bucket task sorts at a time.
SORT_WORDS = 500_000


def minimiser_runs(words: Words, size: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share a minimiser: row, first window, windows, minimiser, places.

    ``places`` is 2 if the minimiser stands at several places within the run
    (so that the run may hold equal windows) and else 1.
    """
    short = min(MINIMISER_WORDS, size)
    codes, span = window_hashes(word_hashes(words), short), size - short + 1
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    n = len(row) - size + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    least, width = codes, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:n], least[span - width:span - width + n])
    inside = row[:n] == row[size - 1:]
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (row[1:n] != row[:n - 1]) | ~inside[:-1]
    start = np.flatnonzero(new & inside)
    count = np.add.reduceat(inside.astype(np.int64), start) if len(start) else start
    # A minimiser at one place is shared by ``span`` windows at most.
    place = np.arange(2 * span - 1)
    seen = codes[np.minimum(start[:, None] + place, len(codes) - 1)] == least[start][:, None]
    several = (seen & (place < (count + span - 1)[:, None])).sum(1) > 1
    return (row[start], start - words.first[row[start]], count, least[start].view(np.int64),
            1 + (several | (count > span)))


def equal_windows(packed: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All windows of strings of words joined by one space, with exact counts.

    String, place in it, class (equal windows have equal classes) and size of the class.
    """
    lists = pc.split_pattern(packed, " ")
    length = pc.list_value_length(lists).to_numpy(zero_copy_only=False).astype(np.int64)
    rank = lists.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    width = 1
    # Ranks of runs of 1, 2, 4, ... words; two overlapping runs make up a window.
    while width < size:
        step = min(width, size - width)
        rank = np.unique((rank[:-step] << 32) | rank[step:], return_inverse=True)[1]
        width += step
    string = np.repeat(np.arange(len(length)), length - size + 1)
    first = np.cumsum(length) - length
    place = np.arange(len(string)) - np.repeat(np.cumsum(length - size + 1) - (length - size + 1), length - size + 1)
    _, kind, count = np.unique(rank[first[string] + place], return_inverse=True, return_counts=True)
    return string, place, kind, count[kind]


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """``id``, ``mark``, ``ranges`` (first word, words) that repeated windows cover, for documents that have any.

    ``docs`` has ``id``, ``mark`` (which tells rows with the same id apart) and ``text``.
    """
    keys = f"id {docs.schema['id'].dataType.simpleString()}, mark int"

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            row, at, count, least, places = minimiser_runs(split_words(part.column("text")), size)
            yield pa.RecordBatch.from_arrays(
                [*_keys(part, row), pa.array(at), pa.array(count), pa.array(least), pa.array(places)],
                [*KEYS, "at", "windows", "minimiser", "places"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, lists = split_words(part.column("text")), part.column("runs")
            row = pc.list_parent_indices(lists).to_numpy()
            at, count, *rest = lists.flatten().flatten()
            ends = [(a, a + n + size - 1) for a, n in zip(at.to_pylist(), count.to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*_keys(part, row), at, *rest,
                 pa.array([words.row(r, a, b) for r, (a, b) in zip(row.tolist(), ends)], pa.binary()).cast(pa.string())],
                [*KEYS, "at", "minimiser", "buckets", "packed"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_buckets(batches):
            string, place, kind, count = equal_windows(part.column("packed"), size)
            at = part.column("at").to_numpy()[string] + place
            again = count > 1
            opens = np.flatnonzero(again & ~(np.r_[False, again[:-1]] & (np.r_[-1, string[:-1]] == string)))
            length = np.add.reduceat(again.astype(np.int64), opens) if len(opens) else opens
            # What is known already must meet nothing: no window holds a line feed.
            own = [pc.fill_null(c.cast(pa.string()), "") for c in (*_keys(part, string[opens]), pa.array(at[opens]))]
            alone = pc.binary_join_element_wise(*own, "\n")
            yield pa.RecordBatch.from_arrays(
                [*_keys(part, string[opens]), pa.array(at[opens]), pa.array(length), alone, pa.array(opens >= 0)], FOUND)
            shared = np.flatnonzero(part.column("buckets").to_numpy()[string] > 1)
            shared = shared[np.unique(kind[shared], return_index=True)[1]]
            packed = [x.as_py().split(" ") for x in part.column("packed").take(pa.array(string[shared]))]
            yield pa.RecordBatch.from_arrays(
                [*_keys(part, string[shared]), pa.array(at[shared]), pa.array(np.ones(len(shared), np.int64)),
                 pa.array([" ".join(w[p:p + size]) for w, p in zip(packed, place[shared].tolist())], pa.string()),
                 pa.array(again[shared])], FOUND)

    found = docs.mapInArrow(runs, f"{keys}, at bigint, windows bigint, minimiser bigint, places bigint")
    often = found.groupBy("minimiser").agg(F.sum("places").alias("n")).where("n > 1").select(
        "minimiser", F.ceil(F.col("n") / BUCKET_STRINGS).alias("buckets"))
    wanted = found.drop("places").join(often, "minimiser").groupBy(*KEYS).agg(
        F.collect_set(F.struct("at", "windows", "minimiser", "buckets")).alias("runs"))
    strings = _matched(docs, wanted, "inner").mapInArrow(
        cut, f"{keys}, at bigint, minimiser bigint, buckets bigint, packed string")
    bucket = ["minimiser", "bucket"]
    dealt = strings.withColumn("bucket", F.pmod(F.xxhash64(*KEYS, "at"), "buckets"))
    windows = dealt.repartition(*bucket).sortWithinPartitions(*bucket).mapInArrow(
        sort, f"{keys}, at bigint, windows bigint, window string, again boolean")
    met = windows.withColumn("met", F.count("*").over(Window.partitionBy("window")))
    return met.where("again OR met > 1").groupBy(*KEYS).agg(
        F.collect_set(F.struct("at", (F.col("windows") + (size - 1)).alias("words"))).alias("ranges"))


KEYS = ["id", "mark"]
FOUND = [*KEYS, "at", "windows", "window", "again"]


def _keys(part: pa.RecordBatch, row: np.ndarray) -> list[pa.Array]:
    return [part.column(c).take(pa.array(row)) for c in KEYS]


def _matched(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Documents with the last column of ``found``; a NULL id matches itself."""
    value = found.columns[-1]
    other = found.select(F.col("id").alias("found_id"), F.col("mark").alias("found_mark"), value)
    return docs.join(other, docs["id"].eqNullSafe(other["found_id"]) & (docs["mark"] == other["found_mark"]), how).select(
        *docs.columns, value)


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted rows in runs of whole buckets of about ``SORT_WORDS`` words."""
    held: list[pa.RecordBatch] = []
    size = 0
    for part in slices(batches, "packed"):
        ends = np.flatnonzero(np.diff(part.column("minimiser").to_numpy()) | np.diff(part.column("bucket").to_numpy()))
        before = held[-1].slice(held[-1].num_rows - 1) if held else None
        same = before is not None and all(before.column(c)[0] == part.column(c)[0] for c in ("minimiser", "bucket"))
        cut = 0 if not same else (int(ends[-1]) + 1 if len(ends) else None)
        if size > SORT_WORDS and cut is not None:
            yield _joined([*held, part.slice(0, cut)])
            held, size, part = [], 0, part.slice(cut)
        held.append(part)
        size += part.column("packed").nbytes // 6
    if held:
        yield _joined(held)


def _joined(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    return pa.Table.from_batches(parts).combine_chunks().to_batches()[0]


def remove_repeats(docs: DataFrame, size: int = 35, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept`` (text) of every document.

    Kept words are joined by one space. NULL and empty texts have no words; a
    row that is stored twice repeats itself, and both lose their windows.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.hash(text_col).alias("mark"), F.col(text_col).cast("string").alias("text"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, lists = split_words(part.column("text")), pc.fill_null(part.column("ranges"), [])
            first = words.first[pc.list_parent_indices(lists).to_numpy()]
            at, count = (x.to_numpy() for x in lists.flatten().flatten())
            depth = np.zeros(len(words.start) + 1, np.int64)
            np.add.at(depth, first + at, 1)
            np.add.at(depth, first + at + count, -1)
            kept = np.cumsum(depth)[:-1] == 0
            size_of = np.where(kept, words.end - words.start + 1, 0)
            text = words.text[:-8][np.repeat(kept, words.end - words.start + 1)]
            ends = np.r_[0, np.cumsum(size_of)][words.first]
            texts = [text[a:b - 1].tobytes() if b > a else b"" for a, b in zip(ends[:-1], ends[1:])]
            n, left = np.diff(words.first), np.diff(np.r_[0, np.cumsum(kept)][words.first])
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n), pa.array(n - left), pa.array(texts, pa.binary()).cast(pa.string())],
                ["id", "n_words", "n_removed", "kept"])

    kind = rows.schema["id"].dataType.simpleString()
    return _matched(rows, repeated_windows(rows, size), "left").mapInArrow(
        keep, f"id {kind}, n_words bigint, n_removed bigint, kept string").withColumnRenamed("id", id_col)

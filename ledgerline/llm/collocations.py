"""Phrases whose words occur together more often than their parts would suggest.

Every run of words within a piece of text has a Rabin-Karp fingerprint: prefix
sums of the word hashes, times powers of a base, give the fingerprint of any run
as one difference. Tasks count fingerprints and the shuffle adds them up, each
with a pointer to a text that holds the phrase. Fingerprints that collide are
told apart by a second one, which is made from the bytes of the text. Texts are
read again only at the pointers of frequent phrases, to write those out.

Lengths are counted one after the other: a phrase can only be frequent if the
phrase without its last word and the one without its first word are. Tasks know
the frequent shorter phrases as a bitmap of bounded size. It may let rare ones
pass, which costs shuffled rows but changes no count.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.words import slices, utf8, xxh64
from ledgerline.warehouse import ensure_checkpoint_dir

# What ends a piece of text, and what parts its words.
BREAKS = np.isin(np.arange(256), [ord(c) for c in ".,;:!?\n\v\f\r"])
BLANKS = np.isin(np.arange(256), [ord(c) for c in " \t"])
# Odd bases of the two fingerprints, modulo 2**64.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
# Bits of a fingerprint in use; tests take few of them to make collisions.
FINGERPRINT_BITS = 64
# Widths of a counted row's pointer, second fingerprint and count, packed into one number.
POINTER, SECOND, COUNT = 31, 20, 12
# The bitmap of frequent phrases has 16 bits for each, but never more than 32 MB.
MOST_BITS = 28


@dataclass
class Pieces:
    """Words of many texts: ``text[start[i]:end[i]]`` in row ``row[i]`` and piece ``piece[i]``, with two hashes."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    piece: np.ndarray
    codes: tuple[np.ndarray, np.ndarray]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def split_pieces(column: pa.Array) -> Pieces:
    """The lower-cased (A-Z) words of a text column."""
    raw, rows = utf8(column)
    text = np.zeros(len(raw) + 16, np.uint8)
    text[8:-8] = np.where((raw >= 65) & (raw <= 90), raw + 32, raw)
    inside = ~(BREAKS | BLANKS)[raw]
    border = np.zeros(len(raw) + 1, bool)
    border[rows] = True
    start = np.flatnonzero(inside & (np.concatenate([[True], ~inside[:-1]])[:len(raw)] | border[:-1]))
    end = np.flatnonzero(inside & (np.concatenate([~inside[1:], [True]])[:len(raw)] | border[1:])) + 1
    row = np.searchsorted(rows, start, "right") - 1
    piece = np.cumsum(BREAKS[raw])[start] + row if len(start) else row
    start, end = start + 8, end + 8
    # First and last eight bytes and the length: all of a word of up to 16 bytes.
    eight = np.lib.stride_tricks.as_strided(text[:8].view(np.uint64), (len(text) - 7,), (1,))
    spare = (np.uint64(8) * (8 - np.minimum(end - start, 8)).astype(np.uint64))
    with np.errstate(over="ignore"):
        first, last = eight[start] << spare, eight[end - 8] >> spare
        second = _mixed(_mixed(first) + last * np.uint64(BASES[0]) + (end - start).astype(np.uint64))
        return Pieces(text, start, end, row, piece, (_mixed(xxh64(text, start, end)), second))


def run_fingerprints(codes: np.ndarray, length: int, base: int) -> np.ndarray:
    """Fingerprint of every run of ``length`` codes, as differences of prefix sums."""
    def powers(x: int) -> np.ndarray:
        out = np.full(len(codes) + 1, x, np.uint64)
        out[0] = 1
        return np.cumprod(out)

    with np.errstate(over="ignore"):
        prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers(base)[:-1], out=prefix[1:])
        return (prefix[length:] - prefix[:-length]) * powers(pow(base, -1, 2**64))[:len(codes) + 1 - length]


def phrases(words: Pieces, length: int, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whether a run of ``length`` words starts at each word and stays in its piece, and its two fingerprints.

    ``group`` is a number per row; equal phrases of different groups differ.
    """
    n = len(words.start)
    fits, key, second = np.zeros(n, bool), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
    if n >= length:
        at = slice(0, n + 1 - length)
        fits[at] = words.piece[at] == words.piece[length - 1:]
        with np.errstate(over="ignore"):
            own = group[words.row[at]] * np.uint64(2 * length + 1)
            key[at] = _mixed(run_fingerprints(words.codes[0], length, BASES[0]) + own)
            second[at] = _mixed(run_fingerprints(words.codes[1], length, BASES[1]) ^ own) >> np.uint64(64 - SECOND)
        key >>= np.uint64(64 - FINGERPRINT_BITS)
    return fits, key, second


def _is_set(bitmap: np.ndarray, key: np.ndarray) -> np.ndarray:
    bit = key >> np.uint64(64 - (len(bitmap) * 64).bit_length() + 1)
    return (bitmap[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


def _counted(key: np.ndarray, second: np.ndarray, pointer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each key with its packed pointer (the lowest), second fingerprint and count."""
    order = np.argsort(key, kind="stable")
    key, second, pointer = key[order], second[order], pointer[order]
    begin = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (second[1:] != second[:-1])])[:len(key)])
    if not len(begin):
        return key, key
    count = np.diff(np.append(begin, len(key)))
    lowest = np.minimum.reduceat(pointer, begin)
    # A count that is too large for its bits becomes several rows.
    most = (1 << COUNT) - 1
    rows = -(-count // most)
    last = np.cumsum(rows) - 1
    part = np.full(int(rows.sum()), most)
    part[last] = count - most * (rows - 1)
    packed = (lowest << np.uint64(SECOND + COUNT)) | (second[begin] << np.uint64(COUNT))
    return np.repeat(key[begin], rows), np.repeat(packed, rows) | part.astype(np.uint64)


def _texts(docs: DataFrame, id_col: str, text_col: str, group_col: str) -> DataFrame:
    """``name`` (the group, 'und' for NULL), ``text``, ``team`` (the group's number) and ``pointer`` (a hash of the row)."""
    named = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit("und")).alias("name"),
                        F.col(text_col).cast("string").alias("text"), F.col(id_col).alias("id"))
    return named.select("name", "text", F.xxhash64("name").alias("team"),
                        F.shiftrightunsigned(F.xxhash64("id", "name", "text"), 64 - POINTER).alias("pointer"))


def _numbers(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _count(texts: DataFrame, length: int, shorter: np.ndarray | None) -> DataFrame:
    """``key``, ``second``, ``count``, ``pointer`` of all runs of ``length`` words that may be frequent.

    With length 1 it also counts all words of a group, under the group's number.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, team, pointer = split_pieces(part.column("text")), _numbers(part.column("team")), _numbers(part.column("pointer"))
            fits, key, second = phrases(words, length, team)
            if shorter is not None:
                known, sub, _ = phrases(words, length - 1, team)
                known &= _is_set(shorter, sub << np.uint64(64 - FINGERPRINT_BITS))
                fits[:-1] &= known[:-1] & known[1:]
            at = np.flatnonzero(fits)
            found = [_counted(key[at], second[at], pointer[words.row[at]] if length > 1 else np.zeros(len(at), np.uint64))]
            if length == 1:
                none = np.zeros(len(words.row), np.uint64)
                found.append(_counted(team[words.row], none, none))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x).view(np.int64)) for x in zip(*found)], ["key", "packed"])

    rows = texts.select("text", "team", "pointer").mapInArrow(run, "key bigint, packed bigint")
    bits = lambda low, width: F.shiftrightunsigned("packed", low).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))
    # Packed rows travel; they are taken apart and added up where they arrive.
    return rows.repartition("key").groupBy("key", bits(COUNT, SECOND).alias("second")).agg(
        F.sum(bits(0, COUNT)).alias("count"), F.min(bits(SECOND + COUNT, POINTER)).alias("pointer"))


def _bitmap(frequent: DataFrame) -> np.ndarray:
    """Bits of the leading digits of all keys, as 64-bit words."""
    size = min(MOST_BITS, max(10, (16 * frequent.count()).bit_length()))
    leading = F.shiftrightunsigned(F.shiftleft("key", 64 - FINGERPRINT_BITS), 64 - size)
    words = frequent.select(leading.alias("bit")).groupBy(F.shiftright("bit", 6).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (size - 6), np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return bitmap


PHRASE = "struct<key: bigint, second: bigint>"


def _written_out(texts: DataFrame, frequent: DataFrame, most_words: int) -> DataFrame:
    """The text of frequent phrases of two words or more, read at their pointers.

    ``name``, ``phrase``, ``key``, ``second``; ``cuts`` (``k``, the ``first`` k words and the ``rest``)
    and ``inner`` (the shorter phrases within, of two words or more) name phrases by their fingerprints.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            words, team = split_pieces(part.column("text")), _numbers(part.column("team"))
            runs = {n: phrases(words, n, team) for n in range(1, most_words + 1)}
            named = lambda n, i: {"key": int(runs[n][1][i].view(np.int64)), "second": int(runs[n][2][i])}
            wanted = part.column("wanted")
            of_row = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
            keys, seconds = (wanted.flatten().field(f).to_numpy() for f in ("key", "second"))
            missing, found = set(zip(of_row.tolist(), keys.tolist(), seconds.tolist())), []
            for n in range(2, most_words + 1):
                for i in np.flatnonzero(runs[n][0] & np.isin(runs[n][1], keys.view(np.uint64))).tolist():
                    own = named(n, i)
                    if (at := (int(words.row[i]), own["key"], own["second"])) in missing:
                        missing.remove(at)
                        found.append(own | {
                            "name": part.column("name")[at[0]].as_py(),
                            "phrase": b" ".join(words.text[words.start[j]:words.end[j]].tobytes() for j in range(i, i + n)).decode(errors="replace"),
                            "cuts": [{"k": k, "first": named(k, i), "rest": named(n - k, i + k)} for k in range(1, n)],
                            "inner": [named(m, j) for m in range(2, n) for j in range(i, i + n - m + 1)]})
            yield from pa.Table.from_pylist(found, kind).to_batches()

    name = pa.struct([("key", pa.int64()), ("second", pa.int64())])
    kind = pa.schema([("name", pa.string()), ("phrase", pa.string()), *name, ("inner", pa.list_(name)),
                      ("cuts", pa.list_(pa.struct([("k", pa.int32()), ("first", name), ("rest", name)])))])
    wanted = frequent.groupBy("pointer").agg(F.collect_list(F.struct("key", "second")).alias("wanted"))
    found = texts.join(wanted, "pointer").select("name", "text", "team", "wanted").mapInArrow(
        run, f"name string, phrase string, key bigint, second bigint, inner array<{PHRASE}>, cuts array<struct<k: int, first: {PHRASE}, rest: {PHRASE}>>")
    return found.dropDuplicates(["key", "second"])


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, top: int = 2000, inside: int = 50,
                 id_col: str = "doc_id", text_col: str = "text", group_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of every group: ``group_col``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Phrases have 2 to ``most_words`` words of one piece and occur ``least`` times or
    more; ``a`` counts occurrences, overlapping ones included, and ``n`` all words of
    the group. A phrase is cut in two where ``score`` = floor(1000000 a a / (l r)) is
    lowest, ``l`` and ``r`` being the parts' own counts. A phrase is left out if a
    longer one that holds it has at least ``inside`` percent of its occurrences.

    Repeated rows count as often as they are stored. NULL texts have no words, and a
    NULL group is 'und'. No rows, or none with a frequent phrase, give none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    texts = _texts(docs, id_col, text_col, group_col)
    frequent, shorter = [], None
    for length in range(1, most_words + 1):
        frequent.append(_count(texts, length, shorter).where(F.col("count") >= least).checkpoint())
        if length < most_words:
            shorter = _bitmap(frequent[-1])
    longer = frequent[1]
    for more in frequent[2:]:
        longer = longer.unionByName(more)
    counts = frequent[0].unionByName(longer).select(F.struct("key", "second").alias("of"), "count")
    found = _written_out(texts, longer, most_words).join(longer.select("key", "second", F.col("count").alias("a")), ["key", "second"]).select(
        "name", "phrase", F.struct("key", "second").alias("id"), "a", "inner", "cuts").checkpoint()

    counted = lambda part, count: counts.select(F.col("of").alias(part), F.col("count").alias(count))
    exact = lambda *factors: " * ".join(f"CAST({f} AS DECIMAL(16, 0))" for f in factors)
    cuts = found.select("id", "a", F.inline("cuts")).join(counted("first", "l"), "first").join(counted("rest", "r"), "rest")
    best = cuts.withColumn("score", F.expr(f"({exact('a', 'a')} * 1000000) div ({exact('l', 'r')})")).groupBy("id").agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    holders = found.select("a", F.explode("inner").alias("id")).groupBy("id").agg(F.max("a").alias("held"))
    kept = found.join(holders, "id", "left").where(F.coalesce(100 * F.col("held") < inside * F.col("a"), F.lit(True)))
    words = counted("whole", "n").where("whole.second = 0").select(F.col("whole.key").alias("team"), "n")
    rows = kept.join(best, "id").withColumn("team", F.xxhash64("name")).join(words, "team").select(
        F.col("name").alias(group_col), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy(group_col).orderBy(F.desc("score"), F.desc("a"), "phrase")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        group_col, F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

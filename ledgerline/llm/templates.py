"""Benchmark items in training documents, also with other numbers, names or units.

Both sides are turned into templates: tokens are lower-cased, and numbers,
units that follow a number and names become typed placeholders. Windows of a
few template tokens are hash-joined. The values in the placeholders must then
be consistent: within one occurrence, equal values of the item stand against
equal values of the document ("3 apples ... 3 pears" matches "7 ... 7", not
"7 ... 9"). An occurrence that is not consistent counts with its unchanged windows
only, so a copy in which one number was altered is still found.

A name is a capitalised word inside a sentence. Since a copy may change case,
windows are also compared with their names kept as words. Windows are compared
by their exact tokens too, which finds copies of texts that are mostly numbers.

Documents are scanned once, in place. A bitmap of fixed size, set from the
benchmark's window hashes, drops windows that no item has; the join then
compares full hashes, so a crowded bitmap costs time and no results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices, utf8, window_hashes, xxh64

# Number words and units that get placeholders.
NUMBER_WORDS = (
    "two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million"
).split()
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles mg g kg lb lbs oz pound pounds ounce ounces ton tons "
    "ml cl l litre litres liter liters gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years cent cents dollar dollars euro euros percent degrees mph kmh w kw v hz khz mhz ghz"
).split()

# First code points of ranges, in turn inside and outside: punctuation and white space above U+2000, ...
MARKS = np.array([0x2000, 0x2040, 0x3000, 0x3005, 0x3008, 0x3021, 0x3030, 0x3031, 0x303D, 0x3040, 0x30FB, 0x30FC,
                  0xFF01, 0xFF10, 0xFF1A, 0xFF21, 0xFF3B, 0xFF41, 0xFF5B, 0xFF66])
# ... and scripts without spaces between words: Thai to Burmese, Khmer, Japanese and Chinese.
UNSPACED = np.array([0x0E00, 0x10A0, 0x1780, 0x1800, 0x3005, 0x3008, 0x3040, 0x30FB, 0x30FC, 0x3130, 0x31A0, 0x3200,
                     0x3400, 0x4DC0, 0x4E00, 0xA000, 0xF900, 0xFB00, 0xFF66, 0xFFA0, 0x20000, 0x40000])

BITS = 24
NUMBER, UNIT, NAME = np.array([1, 2, 3], np.uint64)


def _hashes(words: list[str]) -> np.ndarray:
    end = np.cumsum([len(w) for w in words])
    text = np.frombuffer("".join(words).encode() + bytes(8), np.uint8)
    return xxh64(text, end - np.array([len(w) for w in words]), end)


def template_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a text column: value hashes, template codes, codes that keep names, first token of each row.

    Tokens are runs of letters and runs of digits (with inner points and commas);
    in scripts without spaces every character is one.
    """
    raw, rows = utf8(column)
    text = np.concatenate([raw, np.zeros(8, np.uint8)])
    digit = (text >= 48) & (text <= 57)
    upper = (text >= 65) & (text <= 90)
    upper[1:] |= (text[:-1] == 0xC3) & (text[1:] >= 0x80) & (text[1:] <= 0x9E) & (text[1:] != 0x97)
    letter = upper | ((text >= 97) & (text <= 122)) | (text >= 0x80)
    # Characters of three and four bytes; of the latter the upper bits tell enough.
    wide = np.flatnonzero(text[:-8] >= 0xE0)
    a, b, c = (text[wide + k].astype(np.int64) for k in range(3))
    point = np.where(a < 0xF0, (a & 15) << 12 | (b & 63) << 6 | c & 63, (a & 7) << 18 | (b & 63) << 12)
    mark = wide[np.searchsorted(MARKS, point, "right") % 2 == 1]
    for k in range(3):
        letter[mark + k] = False
    single = np.searchsorted(UNSPACED, point, "right") % 2 == 1
    digit[1:-1] |= ((text[1:-1] == 44) | (text[1:-1] == 46)) & digit[:-2] & digit[2:]
    kind = (digit + 2 * letter)[:len(raw) + 1]
    change = np.ones(len(raw) + 1, bool)
    change[1:] = kind[1:] != kind[:-1]
    change[rows] = True
    change[wide[single]] = True
    change[wide[single] + np.where(a[single] < 0xF0, 3, 4)] = True
    edge = np.flatnonzero(change)
    run = kind[edge[:-1]] > 0
    start, end = edge[:-1][run], edge[1:][run]
    first = np.searchsorted(start, rows)

    value = xxh64(np.where(upper, text + 32, text).astype(np.uint8), start, end)
    number = digit[start] | np.isin(value, _hashes(NUMBER_WORDS))
    opens = np.zeros(len(start) + 1, bool)
    opens[first] = True
    before = np.concatenate([[False], number[:-1]]) if len(start) else number
    unit = before & ~opens[:-1] & np.isin(value, _hashes(UNITS))
    stops = np.cumsum(np.isin(text, np.frombuffer(b".!?:\n", np.uint8)))
    if len(start):
        opens[1:-1] |= stops[start[1:]] > stops[end[:-1] - 1]
    wide = (text[start] >= 0x80).astype(np.int64)
    capital = upper[start + wide] & (end - start > 1 + wide) & ~upper[np.minimum(start + 1 + wide, len(text) - 1)]
    kept = np.where(number, NUMBER, np.where(unit, UNIT, value))
    name = capital & ~opens[:-1] & ~number & ~unit
    return value, np.where(name, NAME, kept), kept, first


def template_windows(rows: DataFrame, lengths: list[int], least_words: int, bitmap: np.ndarray | None = None) -> DataFrame:
    """Windows of the template of each text (columns ``id``, ``text``).

    ``id``, ``at`` (first token), ``size``, ``window`` (hash), ``slots`` (hashes of
    the placeholders' values in order), ``n_tokens`` of the text. Windows with fewer than
    ``least_words`` plain words come with their exact tokens only; those not in ``bitmap`` are left out.
    """
    kind = rows.schema["id"].dataType.simpleString()
    names = ["id", "at", "size", "window", "slots", "n_tokens"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            value, typed, kept, first = template_tokens(part.column("text"))
            row = np.repeat(np.arange(part.num_rows), np.diff(first))
            seen = None
            for size in lengths:
                n = len(value) - size + 1
                if n <= 0:
                    continue
                inside = row[:n] == row[size - 1:]
                for codes in (typed, kept, value):
                    words = np.concatenate([[0], np.cumsum(codes > NAME)])
                    keep = inside & (words[size:] - words[:-size] >= least_words)
                    window = window_hashes(codes, size)
                    if codes is not typed:
                        keep &= window != seen
                    seen = window
                    if bitmap is not None:
                        bit = window >> np.uint64(64 - BITS)
                        keep &= (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    at = np.flatnonzero(keep)
                    slots = [v[c <= NAME].view(np.int64) for v, c in
                             ((value[i:i + size], codes[i:i + size]) for i in at)]
                    yield pa.RecordBatch.from_arrays([
                        part.column("id").take(pa.array(row[at])), pa.array(at - first[row[at]]),
                        pa.array(np.full(len(at), size, np.int32)), pa.array(window[at].view(np.int64)),
                        pa.array(slots, pa.list_(pa.int64())), pa.array(np.diff(first)[row[at]]),
                    ], names)

    return rows.mapInArrow(run, f"id {kind}, at bigint, size int, window bigint, slots array<bigint>, n_tokens bigint")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The top bits of the hashes as a bitmap of 2 MB, whatever their number."""
    bit = F.shiftrightunsigned("window", 64 - BITS)
    word = windows.groupBy(F.shiftright(bit, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(window, {64 - BITS}) & 63 AS int))")).alias("bits"))
    out = np.zeros(1 << (BITS - 6), np.int64)
    for r in word.toLocalIterator():
        out[r["word"]] = r["bits"]
    return out.view(np.uint8)


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 8, least_words: int = 5,
                      least_share: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                      item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id_col``, ``item_id``, ``share``, ``exact`` for every document that holds a benchmark item.

    ``share`` is the part of the item's tokens that lie in matching windows with
    consistent values; ``exact`` tells whether all values in them are the item's own.
    Items shorter than a window are matched as a whole. Where there are fewer than
    ``least_words`` plain words, only exact copies match; items with fewer tokens
    than that can't be told from chance and match nothing, as do NULL and empty
    texts. Repeated rows count once.
    """
    items = benchmark.select(F.col(item_col).alias("id"), F.col(item_text_col).cast("string").alias("text"))
    sized = template_windows(items, list(range(least_words, window + 1)), least_words)
    # A text's windows are of one size: the full one, or its own if it is shorter.
    known = sized.where(F.col("size") == F.least(F.lit(window), "n_tokens")).distinct()
    lengths = sorted(r[0] for r in known.select("size").distinct().collect())
    found = template_windows(docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text")),
                             lengths, least_words, _bitmap(known))
    item = known.select(F.col("id").alias("item_id"), F.col("at").alias("item_at"), "size", "window",
                        F.col("slots").alias("item_slots"), F.col("n_tokens").alias("item_tokens"))
    hits = found.drop("n_tokens").join(item, ["window", "size"])
    places = F.expr("sequence(item_at, item_at + size - 1)")
    values = F.arrays_zip(F.col("item_slots").alias("item"), F.col("slots").alias("doc"))
    gathered = lambda x: F.array_distinct(F.flatten(F.collect_set(x)))
    # One occurrence of an item keeps one distance between both positions. The sets
    # gathered here hold at most the item's own positions and values.
    once = hits.groupBy("id", "item_id", "item_tokens", (F.col("at") - F.col("item_at")).alias("shift")).agg(
        gathered(places).alias("places"), gathered(values).alias("values"),
        gathered(F.when(F.col("slots") == F.col("item_slots"), places)).alias("unchanged"))
    fits = F.expr("size(values) = size(array_distinct(transform(values, v -> v.item)))")
    consistent = once.withColumn("places", F.when(fits, F.col("places")).otherwise(F.col("unchanged")))
    same = F.expr("forall(values, v -> v.item = v.doc)")
    share = F.size(F.array_distinct(F.flatten(F.collect_set("places")))) / F.col("item_tokens")
    return consistent.groupBy("id", "item_id", "item_tokens").agg(
        share.alias("share"), F.min(same).alias("exact")
    ).where(F.col("share") >= least_share).select(F.col("id").alias(id_col), "item_id", "share", "exact")

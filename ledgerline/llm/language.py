"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed letter n-grams, weighted by TF-IDF and scaled
to length one. Each language has a few centroids, clustered from labelled
texts, so that different kinds of writing in one language need not share a
mean. A text gets the language of the centroid with the largest cosine; it is
rejected if it lies much farther away than that language's labelled texts of its
length do. Where these are few, pieces of longer ones stand in for them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices, utf8

FEATURES = 4096
NGRAMS = (2, 3, 4)
# Rows whose vectors are held at a time.
ROWS = 1024
# Texts of one length and language needed to tell what is too far away.
FLOOR_ROWS = 30
UNDETERMINED = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    idf: np.ndarray
    # Smallest accepted cosine by language and binary logarithm of the number of n-grams.
    floor: np.ndarray


def ngram_counts(column: pa.Array) -> np.ndarray:
    """Counts of hashed n-grams per row, over letters with one space for all between them."""
    raw, rows = utf8(column)
    raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw)
    accented = np.zeros(len(raw), bool)
    accented[1:] = (raw[:-1] == 0xC3) & (raw[1:] >= 0x80) & (raw[1:] <= 0x9E) & (raw[1:] != 0x97)
    raw = np.where(accented, raw + 32, raw).astype(np.uint8)
    letter = ((raw >= 97) & (raw <= 122)) | (raw >= 0x80)
    begins = np.zeros(len(raw) + 1, bool)
    begins[rows] = True
    keep = letter | np.r_[True, letter[:-1]][:len(raw)] | begins[:-1]
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))[keep]
    text = np.where(letter, raw, 32)[keep].astype(np.uint32)
    out, code = np.zeros((len(rows) - 1) * FEATURES, np.int64), text
    for size in range(2, max(NGRAMS) + 1):
        if len(text) < size:
            break
        code = (code[:-1] << np.uint32(8)) | text[size - 1:]
        if size in NGRAMS:
            slot = ((code * np.uint32(2654435761 + 2 * size)) >> np.uint32(20)).astype(np.int64)
            inside = row[size - 1:] == row[:len(code)]
            out += np.bincount((row[:len(code)] * FEATURES + slot)[inside], minlength=len(out))
    return out.reshape(-1, FEATURES)


def vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts.astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def _length_class(counts: np.ndarray) -> np.ndarray:
    return np.log2(1 + counts.sum(1)).astype(np.int64)


def cluster(points: np.ndarray, clusters: int, rounds: int = 10) -> np.ndarray:
    """Centroids of length one; starts from points that are far from each other."""
    centres = points.mean(0, keepdims=True)
    centres /= max(np.linalg.norm(centres), 1e-9)
    nearest = points @ centres[0]
    centres = points[[int(np.argmax(nearest))]]
    while len(centres) < min(clusters, len(points)):
        nearest = (points @ centres.T).max(1)
        centres = np.vstack([centres, points[int(np.argmin(nearest))]])
    for _ in range(rounds):
        own = np.argmax(points @ centres.T, 1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, points)
        norm = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norm > 0, sums / np.maximum(norm, 1e-9), centres)
    return centres


def _lowest_cosines(texts: list[str], length: np.ndarray, near: np.ndarray, nearest: Callable[[list[str]], tuple]) -> list[float]:
    """The cosine that nearly all texts of one language reach, by length class; all NaN if there are too few texts.

    ``nearest`` gives length classes and cosines of texts. A class with few texts
    takes pieces from the middle of longer texts, or else the value of the next shorter class.
    """
    low = np.full(64, np.nan)
    if len(texts) < FLOOR_ROWS:
        return low.tolist()
    for k in range(64):
        own, longer = near[length == k], np.flatnonzero(length > k)
        if len(own) < FLOOR_ROWS <= len(own) + len(longer):
            # A text of n letters has about 3 n - 6 n-grams; this many lie in the middle of the class.
            n = int(2 ** k / 2) + 2
            cut = [texts[i][max(0, len(texts[i]) - n) // 2:][:n] for i in longer]
            size, cosine = nearest(cut)
            own = np.concatenate([own, cosine[size == k]])
        low[k] = np.quantile(own, 0.01) if len(own) >= FLOOR_ROWS else low[k - 1] if k else 0.0
    return low.tolist()


def train(labelled: DataFrame, clusters: int = 4, sample_rows: int = 4000,
          text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learns from rows with a text and a language; others are ignored.

    Document frequencies come from all labelled rows. Centroids are fitted on
    about ``sample_rows`` rows, the same number for each language, but enough to
    tell what is too far from it. A language with too few texts for that takes the
    most generous bounds of the others; if all have too few, nothing is too far.
    """
    rows = labelled.select(F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang")
                           ).where("text IS NOT NULL AND lang IS NOT NULL")

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(FEATURES + 1, np.int64), 0
        for part in slices(batches, "text", rows=ROWS):
            total[:-1] += (ngram_counts(part.column("text")) > 0).sum(0)
            total[-1] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(total)], ["slot", "n"])

    found = rows.select("text").mapInArrow(frequencies, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n"))
    seen = np.zeros(FEATURES + 1)
    for r in found.collect():
        seen[r["slot"]] = r["n"]
    idf = (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1).astype(np.float32)

    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel([], np.zeros((0, FEATURES), np.float32), idf, np.zeros((0, 64)))
    each = max(sample_rows / len(sizes), 2 * FLOOR_ROWS)
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, each / n))])
    drawn = F.pmod(F.xxhash64(F.lit("sample"), "text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        def measured(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            column = pa.array(texts, pa.string())
            parts = [ngram_counts(column.slice(i, 64)) for i in range(0, len(column), 64)]
            return np.concatenate([_length_class(c) for c in parts]), np.concatenate([vectors(c, idf) for c in parts])

        def nearest(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
            length, points = measured(texts)
            return length, (points @ centres.T).max(1)

        texts = group["text"].tolist()
        length, points = measured(texts)
        centres = cluster(points, clusters)
        low = _lowest_cosines(texts, length, (points @ centres.T).max(1), nearest)
        return pd.DataFrame({"lang": [group["lang"].iloc[0]] * len(centres),
                             "centroid": [c.astype(np.float32).tobytes() for c in centres], "low": [low] * len(centres)})

    # Copies are dropped, so that they count once and stay within the sample's size.
    sample = rows.where(drawn).dropDuplicates(["lang", "text"])
    fitted = sample.groupBy("lang").applyInPandas(fit, "lang string, centroid binary, low array<double>").orderBy("lang").collect()
    low = np.array([r["low"] for r in fitted], float).reshape(-1, 64)
    told = low[~np.isnan(low[:, 0])]
    low = np.where(np.isnan(low), told.min(0) if len(told) else 0.0, low)
    # Half the cosine that nearly all texts of that language and length reach.
    return LanguageModel([r["lang"] for r in fitted],
                         np.array([np.frombuffer(r["centroid"], np.float32) for r in fitted]).reshape(-1, FEATURES),
                         idf, low / 2)


def predict(docs: DataFrame, model: LanguageModel, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``lang_pred``, ``score`` and ``rejected`` for every row.

    ``score`` is the cosine to the nearest centroid. A text that is NULL or has
    no letter is ``und`` with score 0 and rejected, as is every text if the
    model has learned no language.
    """
    kept = docs.select(*keep)
    # The text travels once, whether it is kept or not.
    sent = kept if text_col in keep else docs.select(*keep, text_col)
    learned = len(model.languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNDETERMINED], object)
        for part in slices(batches, text_col, rows=ROWS):
            column = part.column(text_col)
            counts = ngram_counts(column)
            cosine = np.c_[vectors(counts, model.idf) @ model.centroids.T, np.full(len(column), -1.0)]
            # Most texts have a letter early on; the others are searched to their end.
            known = np.array([any(map(str.isalpha, x.as_py() or "")) for x in column], bool) & (learned > 0)
            best = np.where(known, np.argmax(cosine, 1), learned)
            score = np.where(known, np.clip(cosine.max(1), 0, 1), 0.0).astype(float)
            far = ~known
            far[known] |= score[known] < model.floor[best[known], _length_class(counts)[known]]
            yield pa.RecordBatch.from_arrays(
                [*(part.column(c) for c in keep), pa.array(names[best], pa.string()), pa.array(score), pa.array(far)],
                [*keep, "lang_pred", "score", "rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return sent.mapInArrow(run, f"{fields}, lang_pred string, score double, rejected boolean")

"""Words of many texts at once, as byte ranges of one buffer.

Operators on words run inside ``mapInArrow`` tasks. They take a batch's text
column as raw UTF-8 bytes and find, hash and compare its words with numpy, so
no Python object is made per word. ``slices`` cuts a batch into runs of rows
of a few megabytes, which bounds the memory of a task whatever the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITE_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
SLICE_BYTES = 4 << 20

# The five 64-bit primes of XXH64.
P1, P2, P3, P4, P5 = map(np.uint64, (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
))
# Ranges above this length are hashed one by one.
LONG_RANGE = 256


@dataclass
class Words:
    """``text`` holds every word followed by one space; word i is ``text[start[i]:end[i]]``.

    Row r owns the words ``first[r]`` up to ``first[r + 1]``.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def row(self, r: int, lo: int = 0, hi: int | None = None) -> bytes:
        """Words ``lo`` to ``hi`` of a row, joined by one space."""
        a, b = self.first[r] + lo, self.first[r + 1] if hi is None else self.first[r] + hi
        return self.text[self.start[a]:self.end[b - 1]].tobytes() if a < b else b""


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and row offsets; NULL counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, most: int = SLICE_BYTES,
           rows: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Runs of at most ``rows`` rows whose texts take at most ``most`` bytes together (or one row)."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
        total, lo = np.cumsum(size, dtype=np.int64), 0
        while lo < len(size):
            before = total[lo - 1] if lo else 0
            hi = min(lo + rows, max(lo + 1, int(np.searchsorted(total, before + most, "right"))))
            yield batch.slice(lo, hi - lo)
            lo = hi


def split_words(column: pa.Array, lower: bool = False) -> Words:
    """Words between white space; ``lower`` turns A-Z into a-z."""
    raw, rows = utf8(column)
    if lower:
        raw = np.where((raw >= 65) & (raw <= 90), raw + 32, raw).astype(np.uint8)
    inside = ~WHITE_SPACE[raw]
    border = np.zeros(len(raw) + 1, bool)
    border[rows] = True
    before = np.concatenate([[False], inside[:-1]]) if len(raw) else inside
    begins = inside & (~before | border[:-1])
    start = np.flatnonzero(begins)
    after = np.concatenate([inside[1:], [False]]) if len(raw) else inside
    length = np.flatnonzero(inside & (~after | border[1:])) + 1 - start
    text = np.full(int(length.sum()) + len(start) + 8, 32, np.uint8)
    text[np.arange(int(length.sum())) + (np.cumsum(begins)[inside] - 1)] = raw[inside]
    end = np.cumsum(length + 1) - 1
    return Words(text, end - length, end, np.searchsorted(start, rows))


def _turn(h: np.ndarray, bits: int) -> np.ndarray:
    return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))


def xxh64(text: np.ndarray, start: np.ndarray, end: np.ndarray, seed: int = 42) -> np.ndarray:
    """XXH64 of many byte ranges of one buffer that has 8 spare bytes at its end."""
    size = end - start
    out = np.empty(len(start), np.uint64)
    for i in np.flatnonzero(size > LONG_RANGE):
        out[i] = xxhash.xxh64_intdigest(text[start[i]:end[i]].tobytes(), seed)
    short = np.flatnonzero(size <= LONG_RANGE)
    if not len(short):
        return out
    at, left, s = start[short].copy(), size[short].copy(), np.uint64(seed)
    eight = np.lib.stride_tricks.as_strided(text[:8].view(np.uint64), (len(text) - 7,), (1,))

    def mix(h: np.ndarray, lane: np.ndarray) -> np.ndarray:
        return _turn(h + lane * P2, 31) * P1

    with np.errstate(over="ignore"):
        h = np.full(len(short), s + P5)
        if len(wide := np.flatnonzero(left >= 32)):
            v = [np.full(len(wide), x) for x in (s + P1 + P2, s + P2, s, s - P1)]
            go = np.arange(len(wide))
            while len(go):
                for k in range(4):
                    v[k][go] = mix(v[k][go], eight[at[wide[go]] + 8 * k])
                at[wide[go]] += 32
                left[wide[go]] -= 32
                go = go[left[wide[go]] >= 32]
            sums = _turn(v[0], 1) + _turn(v[1], 7) + _turn(v[2], 12) + _turn(v[3], 18)
            for x in v:
                sums = (sums ^ mix(np.zeros_like(x), x)) * P1 + P4
            h[wide] = sums
        h += size[short].astype(np.uint64)
        while len(go := np.flatnonzero(left >= 8)):
            h[go] = _turn(h[go] ^ mix(np.zeros(len(go), np.uint64), eight[at[go]]), 27) * P1 + P4
            at[go] += 8
            left[go] -= 8
        if len(go := np.flatnonzero(left >= 4)):
            four = eight[at[go]] & np.uint64(0xFFFFFFFF)
            h[go] = _turn(h[go] ^ (four * P1), 23) * P2 + P3
            at[go] += 4
            left[go] -= 4
        while len(go := np.flatnonzero(left > 0)):
            h[go] = _turn(h[go] ^ (text[at[go]].astype(np.uint64) * P5), 11) * P1
            at[go] += 1
            left[go] -= 1
        h = (h ^ (h >> np.uint64(33))) * P2
        h = (h ^ (h >> np.uint64(29))) * P3
        out[short] = h ^ (h >> np.uint64(32))
    return out


def word_hashes(words: Words) -> np.ndarray:
    return xxh64(words.text, words.start, words.end)


def window_hashes(codes: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive codes (by doubling, order matters)."""
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    with np.errstate(over="ignore"):
        out, at, span, level = np.zeros(n, np.uint64), 0, 1, codes
        while span <= length:
            if length & span:
                out = _turn(out, 29) * P3 + level[at:at + n]
                at += span
            if 2 * span <= length:
                level = (_turn(level[:-span] * P1, 31) * P2) ^ (level[span:] + P4)
            span *= 2
        return _turn(out * P2, 31) * P1

"""Packing tokenised documents into training sequences of fixed capacity.

Documents are tokenised, closed with a separator id and cut only where they are
longer than a sequence. The pieces are packed by best-fit decreasing: longest
first, each into the open sequence with the least room that still holds it. A
segment tree over remaining capacities finds that sequence in logarithmic time.

Only piece lengths travel to the packing tasks. Pieces are dealt by hash into
groups of a fixed number of documents, each packed on its own; every group has
the same mix of lengths, so splitting costs about one unfilled sequence a group.
Pieces that fill a sequence have nothing to choose and stay out of the groups,
so very long documents don't make a group larger.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import slices
from ledgerline.warehouse import ensure_checkpoint_dir

# Turns a text into its token ids, as little-endian unsigned 32-bit numbers.
Encoder = Callable[[str], bytes]

GROUP_DOCUMENTS = 100_000
# Words kept with their ids before a worker starts its memory of them anew.
KNOWN_WORDS = 1_000_000


def text_encoder(tokenizer_file: str) -> Encoder:
    """Encodes whole texts with any tokenizer of the ``tokenizers`` library."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


def word_encoder(tokenizer_file: str) -> Encoder:
    """Encodes word by word and remembers each word's ids.

    For lower-casing byte-level tokenizers that drop white space and split at
    every change between letters, digits and symbols: there a text's ids are
    those of its words one after another.
    """
    from tokenizers import Tokenizer, pre_tokenizers

    tokenizer = Tokenizer.from_file(tokenizer_file)
    model, alphabet = tokenizer.model, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
    # Printable ASCII without "<", which may open a special token, and Latin-1
    # letters: such words need no normaliser but lower case, and their parts
    # repeat much more often than they do.
    plain = re.compile(r"[!-;=-~À-ÖØ-öø-ÿ]+")
    parts = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-z0-9ß-öø-ÿ]+")

    class Parts(dict):
        def __missing__(self, part: str) -> bytes:
            spelt = part if part.isascii() else alphabet.pre_tokenize_str(part)[0][0]
            ids = self[part] = array("I", [t.id for t in model.tokenize(spelt)]).tobytes()
            return ids

    known_parts = Parts()

    class Known(dict):
        def __missing__(self, word: bytes) -> bytes:
            text = word.decode()
            if plain.fullmatch(text):
                ids = b"".join(map(known_parts.__getitem__, parts.findall(text.lower())))
            else:
                ids = array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
            self[word] = ids
            return ids

    known = Known()

    def encode(text: str) -> bytes:
        if len(known) > KNOWN_WORDS:
            known.clear()
            known_parts.clear()
        return b"".join(map(known.__getitem__, text.encode().split()))

    return encode


def token_pieces(docs: DataFrame, make_encoder: Callable[[], Encoder], capacity: int = 2048, separator: int = 0,
                 id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = False) -> DataFrame:
    """``id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` of every piece.

    A document is its text's ids and the separator id. NULL counts as empty
    text, so every document has a piece.
    """
    end = np.array([separator], "<u4").tobytes()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    names = ["id", "piece", "start", "length", "ids_crc32"] + ["ids"] * keep_ids

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, step = make_encoder(), 4 * capacity
        for part in slices(batches, "text"):
            row, piece, length, crc, kept = [], [], [], [], []
            for r, text in enumerate(part.column("text").to_pylist()):
                ids = encode(text or "") + end
                for k, at in enumerate(range(0, len(ids), step)):
                    cut = ids[at:at + step]
                    row.append(r)
                    piece.append(k)
                    length.append(len(cut) // 4)
                    crc.append(zlib.crc32(cut))
                    if keep_ids:
                        kept.append(np.frombuffer(cut, "<u4"))
            columns = [part.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(np.array(piece, np.int64) * capacity), pa.array(length, pa.int64()),
                       pa.array(crc, pa.int64())]
            columns += [pa.array(kept, pa.list_(pa.int64()))] * keep_ids
            yield pa.RecordBatch.from_arrays(columns, names)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return rows.mapInArrow(run, schema + ", ids array<bigint>" * keep_ids)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each length and its offset there; bins count from 0.

    ``lengths`` come longest first. Leaf r of the tree stands for r free places
    and its bins wait in ``free[r]``; an inner node tells whether any leaf below has one.
    """
    leaves = 1 << capacity.bit_length()
    tree = bytearray(2 * leaves)
    free: list[list[int]] = [[] for _ in range(leaves)]
    bins, offsets, used = [], [], 0
    for length in lengths.tolist():
        # The first leaf at or right of ``length`` that has a bin: up, then down.
        node = leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                break
            node += 1
        if node:
            while node < leaves:
                node = 2 * node + (not tree[2 * node])
            room = node - leaves
            bin_ = free[room].pop()
            if not free[room]:
                tree[node] = 0
                while (node := node >> 1) and not (tree[2 * node] or tree[2 * node + 1]):
                    tree[node] = 0
        else:
            room, bin_, used = capacity, used, used + 1
        bins.append(bin_)
        offsets.append(capacity - room)
        if room > length:
            free[room - length].append(bin_)
            node = leaves + room - length
            while node and not tree[node]:
                tree[node] = 1
                node >>= 1
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def pack(pieces: DataFrame, documents: int, capacity: int = 2048) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces (columns ``id``, ``piece``, ``length``).

    ``documents`` is their number of documents, which sets the number of groups.
    Sequences are gapless from offset 0, and equal input gives equal sequences,
    except for their numbers. The pieces are checkpointed, so that documents are
    tokenised once.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.checkpoint()
    groups = -(-max(documents, 1) // GROUP_DOCUMENTS)

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "id", "piece"], ascending=[False, True, True], kind="stable")
        bins, rows["offset"] = best_fit_decreasing(rows["length"].to_numpy(), capacity)
        rows["sequence_id"] = rows.pop("pack_group").astype("int64") * 2**40 + bins
        return rows

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    full = F.col("length") == capacity
    alone = pieces.where(full).withColumn("offset", F.lit(0).cast("bigint")).withColumn(
        "sequence_id", -1 - F.monotonically_increasing_id())
    grouped = pieces.where(~full).withColumn("pack_group", F.pmod(F.xxhash64("id", "piece"), F.lit(groups)))
    packed = grouped.groupBy("pack_group").applyInPandas(run, schema + ", offset bigint, sequence_id bigint")
    return packed.unionByName(alone)

"""Pack tokenized documents into training sequences of fixed length.

Texts are tokenized where they are read.  A document's full-length pieces fill
a sequence each; what remains of it is packed with other remainders by
first-fit decreasing: largest first, each into the first open sequence with
room, which a tournament tree over the free space finds in logarithmic time.
Remainders are dealt at random into groups of about ``GROUP_ITEMS``, packed
independently, so groups run in parallel and their size does not grow with the
corpus.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bundles import unused_name
from ledgerlens.llm.words import text_slices
from ledgerlens.sources.workspace import new_folder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0
ADDED_TOKEN = "<|endoftext|>"  # follows the ranked tokens of the vocabulary
GROUP_ITEMS = 16_384
CACHE_WORDS = 200_000

# Split pattern of the byte-level vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizer(dict):
    """Token ids of texts as little-endian unsigned 32-bit bytes.

    A word after a single space always starts a new piece of the split pattern,
    so its ids do not depend on its neighbours; the dictionary remembers them.
    Texts with other white space around a space are tokenized whole.
    """

    def __init__(self, ranks: bytes):
        pairs = (line.split() for line in ranks.splitlines() if line)
        known = {base64.b64decode(w): int(r) for w, r in pairs}
        self.encoding = tiktoken.Encoding(
            "byte-level", pat_str=PATTERN, mergeable_ranks=known, special_tokens={ADDED_TOKEN: max(known.values()) + 1}
        )

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode(text, allowed_special="all")).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if len(self) >= CACHE_WORDS:
            self.clear()
        plain = word and not word[0].isspace() and not word[-1].isspace()
        self[word] = ids = self.whole(" " + word) if plain else None
        return ids

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.whole(text)
        try:
            return self.whole(first) + b"".join(map(self.__getitem__, rest))
        except TypeError:  # a word with white space at an edge
            return self.whole(text)


def first_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each size: largest first, each into the lowest-numbered bin with room."""
    leaves = 1 << max(0, int(len(sizes) - 1)).bit_length()
    free = [capacity] * (2 * leaves)  # free[1] is the root; a node holds the most room below it
    bins, offsets = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    for item in np.argsort(-sizes, kind="stable").tolist():
        size, node = int(sizes[item]), 1
        while node < leaves:
            node *= 2
            if free[node] < size:
                node += 1
        bins[item], offsets[item] = node - leaves, capacity - free[node]
        free[node] -= size
        while node > 1:
            node //= 2
            most = max(free[2 * node], free[2 * node + 1])
            if free[node] == most:
                break
            free[node] = most
    return bins, offsets


def tokenize(
    docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text", length: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """Pieces of at most ``length`` token ids: ``(id, start, length, doc_tokens, ids_crc32, ids)``.

    ``ids`` holds unsigned 32-bit little-endian integers and ``ids_crc32`` their
    CRC-32; a manifest without the ids themselves omits ``ids``.  Every document
    ends in ``END_OF_DOCUMENT``; a null or empty text is that id alone.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    with open(ranks_path, "rb") as file:
        ranks = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    step = 4 * length
    names = ["id", "start", "length", "doc_tokens", "ids_crc32", *(["ids"] if with_ids else [])]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks.value)  # of this task alone: its remembered words are freed with it
        for batch in batches:
            for part in text_slices(batch, 1):
                rows, starts, totals, ids = [], [], [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    tokens = tokenizer.encode(text or "") + end
                    for at in range(0, len(tokens), step):
                        rows.append(row)
                        starts.append(at // 4)
                        totals.append(len(tokens) // 4)
                        ids.append(tokens[at : at + step])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows, pa.int64())),
                        pa.array(starts, pa.int64()),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(totals, pa.int64()),
                        pa.array([crc32(i) for i in ids], pa.int64()),
                        *([pa.array(ids, pa.binary())] if with_ids else []),
                    ],
                    names,
                )

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ddl = f"id {kind}, start long, length long, doc_tokens long, ids_crc32 long" + ", ids binary" * with_ids
    return texts.mapInArrow(pieces, ddl).withColumnRenamed("id", id_column)


def pack(pieces: DataFrame, length: int = SEQUENCE_TOKENS, seed: int = 17) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where in which sequence each piece lies.

    ``pieces`` has a column ``length`` of at most ``length`` tokens; its other
    columns stay.  Every piece is placed once, repeated rows and null ids
    included.  Sequence ids are unique, not gapless; a sequence's pieces lie one
    after another from offset 0, and what is left of it is padding.  An empty
    table gives no sequences.
    """
    spark, row = pieces.sparkSession, unused_name(pieces, "row")
    path = new_folder(spark, "pieces")
    pieces.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    full = rows.where(F.col("length") >= length).withColumns(
        {"sequence_id": 2 * F.col(row), "offset": F.lit(0).cast("long")}
    )
    rest = rows.where(F.col("length") < length)
    groups = rest.count() // GROUP_ITEMS + 1
    places = (
        rest.select(F.col(row).alias("_row"), F.col("length").cast("int").alias("_length"))
        .withColumn("_group", F.pmod(F.xxhash64("_row", F.lit(seed)), F.lit(groups)).cast("int"))
        .groupBy("_group")
        .applyInPandas(
            lambda group: _packed(group, length), f"`{row}` long, sequence_id long, offset long"
        )
    )
    return full.unionByName(rest.join(places, row)).drop(row)


def _packed(group: pd.DataFrame, length: int) -> pd.DataFrame:
    group = group.sort_values("_row")
    bins, offsets = first_fit_decreasing(group["_length"].to_numpy(), length)
    rows = group["_row"].to_numpy()
    opener = np.zeros(int(bins.max()) + 1, np.int64)
    opener[bins[offsets == 0]] = rows[offsets == 0]  # a sequence is named after its first piece
    return pd.DataFrame({0: rows, 1: 2 * opener[bins] + 1, 2: offsets})

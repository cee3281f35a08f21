"""Phrases whose words occur together more often than apart, counted over whole corpora.

* Every task cuts its texts into blocks and lists a block's distinct words with
  their counts.  Words too rare for any phrase are left out without loss; the
  others get numbers, which return to the blocks that use them.
* Each block counts its phrases in a counting quotient filter of packed word
  numbers (``quotient_filter``).  Filters are merged in two steps, first over
  groups of blocks and coarse ranges of quotients, then over fine ranges, so the
  pieces sent stay few; the numbers are read back from the merged filters.
* Scores and containment are joins over the phrases that remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bundles import small_side
from ledgerlens.llm.quotient_filter import Layout
from ledgerlens.llm.words import Words, byte_set, text_slices
from ledgerlens.sources.workspace import new_folder

UNKNOWN = "und"
# Bytes that end a piece: no phrase crosses them.  . , ; : ! ? and the line breaks 0x0A to 0x0D.
BREAKS = byte_set((0x0A, 0x0D), *[(ord(c), ord(c)) for c in ".,;:!?"])
WORD = ~(BREAKS | byte_set((0x09, 0x09), (0x20, 0x20)))

MERGE_BYTES = 8 << 20
NUMBERED_ROWS = 100_000

BLOCKS = "lang string, words array<string>, counts array<long>, sequence binary"
FILTERS = "coarse int, fine int, merger int, runs binary, remainders binary, counts binary"


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as places in the block's own word list, one block per slice and language.

    ``sequence`` has the word's place plus one for every word, negative where a piece begins.
    """
    for batch in batches:
        for part in text_slices(batch, 1):
            words = Words(part.column(1), WORD, lower=True)
            owners = words.owners()
            piece = np.cumsum(BREAKS[words.data[: int(words.offsets[-1])]], dtype=np.int32)[words.starts]
            begins = np.ones(len(owners), bool)
            begins[1:] = (np.diff(owners) != 0) | (np.diff(piece) != 0)
            languages = part.column(0).dictionary_encode()
            code = languages.indices.to_numpy()[owners]
            rows = []
            for number, language in enumerate(languages.dictionary.to_pylist()):
                at = np.flatnonzero(code == number)
                if not len(at):
                    continue
                _, first, place, counts = np.unique(
                    words.hashes[at], return_index=True, return_inverse=True, return_counts=True
                )
                texts = [
                    words.data[low:high].tobytes().lower() for low, high in zip(words.starts[at[first]], words.ends[at[first]])
                ]
                sequence = np.where(begins[at], -1, 1) * (place + 1)
                rows.append((language, pa.array(texts, pa.binary()).cast(pa.string()), counts, sequence.astype("<i4").tobytes()))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([r[0] for r in rows], pa.string()),
                    pa.array([r[1].to_pylist() for r in rows], pa.list_(pa.string())),
                    pa.array([r[2] for r in rows], pa.list_(pa.int64())),
                    pa.array([r[3] for r in rows], pa.binary()),
                ],
                ["lang", "words", "counts", "sequence"],
            )


def _numbered(words: DataFrame) -> DataFrame:
    """``words`` with a column ``number`` from 1 without gaps, dealt and numbered in buckets of bounded size."""
    buckets = words.count() // NUMBERED_ROWS + 1
    dealt = words.withColumn("bucket", F.pmod(F.xxhash64("lang", "word"), F.lit(buckets)).cast("int"))
    sizes = dealt.groupBy("bucket").agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one small row per bucket
    starts = sizes.select("bucket", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("bucket").orderBy("lang", "word"))
    numbered = dealt.withColumn("place", place).join(starts, "bucket")
    return numbered.select((F.col("start") + F.col("place")).alias("number"), *words.columns)


def _phrases(sequence: np.ndarray, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Word numbers of all runs of two and of three frequent words within a piece; 0 stands for no third word."""
    ids, inside = numbers[np.abs(sequence)], sequence > 0
    two = (ids[:-1] > 0) & (ids[1:] > 0) & inside[1:]
    at = np.flatnonzero(two)
    yield ids[at], ids[at + 1], np.zeros(len(at), np.int64)
    at = np.flatnonzero(two[:-1] & two[1:])
    yield ids[at], ids[at + 1], ids[at + 2]


class _Counting:
    """Counts phrases of all blocks; ``ranges`` pieces of the quotients are merged independently."""

    def __init__(self, width: int, text_bytes: int):
        self.layout = Layout(width)
        ranges = min(text_bytes // MERGE_BYTES + 1, self.layout.quotients)
        self.coarse = math.isqrt(ranges - 1) + 1
        self.fine = -(-ranges // self.coarse)

    def bounds(self, coarse: int, fine: int | None = None) -> tuple[int, int]:
        """First quotient of a range and the first one after it."""
        low, high = (self.layout.quotients * c // self.coarse for c in (coarse, coarse + 1))
        if fine is None:
            return low, high
        return tuple(low + (high - low) * f // self.fine for f in (fine, fine + 1))

    def table(self, rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int32()] * 3 + [pa.binary()] * 3
        names = ["coarse", "fine", "merger", "runs", "remainders", "counts"]
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Filters of each block, cut into coarse ranges."""
        for batch in batches:
            for block, sequence, places, numbers in zip(*batch.columns):
                table = np.zeros(places.values and int(pc.max(places.values).as_py()) + 2 or 1, np.int64)
                table[places.values.to_numpy() + 1] = numbers.values.to_numpy()
                words = np.frombuffer(sequence.as_buffer(), "<i4")
                known = np.zeros(int(np.abs(words).max(initial=0)) + 1, np.int64)
                known[: len(table)] = table[: len(known)]
                parts = []
                for phrase in _phrases(words, known):
                    quotients, remainders = self.layout.permuted(*phrase)
                    parts.append(self.layout.counted(quotients, remainders, np.ones(len(quotients), np.int64)))
                entries, rows = self.layout.merged(parts), []
                for coarse in range(self.coarse):
                    low, high = self.bounds(coarse)
                    inside = entries.between(low, high)
                    if len(inside.counts):
                        merger = int(block.as_py()) % self.fine
                        rows.append((coarse, None, merger, *self.layout.encoded(inside, low, high)))
                yield self.table(rows)

    def merge(self, filters: pa.Table):
        """The merged filter of a group's rows."""
        rows = filters.to_pylist()
        return self.layout.merged(
            self.layout.decoded(r["runs"], r["remainders"], r["counts"], *self.bounds(r["coarse"], r["fine"])) for r in rows
        )

    def split(self, filters: pa.Table) -> pa.Table:
        """A group of blocks' filters of one coarse range as one filter for each fine range."""
        entries, coarse, rows = self.merge(filters), filters["coarse"][0].as_py(), []
        for fine in range(self.fine):
            low, high = self.bounds(coarse, fine)
            inside = entries.between(low, high)
            if len(inside.counts):
                rows.append((coarse, fine, None, *self.layout.encoded(inside, low, high)))
        return pa.Table.from_batches([self.table(rows)])

    def frequent(self, least: int):
        """Task function reading back the phrases of a fine range that occur at least ``least`` times."""

        def read(filters: pa.Table) -> pa.Table:
            entries = self.merge(filters)
            keep = entries.counts >= least
            ids = [part[keep].astype(np.int64) for part in self.layout.ngrams(entries)]
            return pa.table({**{f"w{i}": ids[i] for i in range(3)}, "a": entries.counts[keep]})

        return read


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * a * a / (left * right)) in whole numbers of up to 38 digits."""
    a, left, right = (c.cast("decimal(15,0)") for c in (a, left, right))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (a * a), left * right)


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    least: int = 10,
    contained_percent: int = 50,
    keep: int = 2000,
) -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the best ``keep`` phrases of every language.

    Texts are compared without ASCII case and cut into pieces at ``.,;:!?`` and
    line breaks; words are separated by spaces and tabs.  A phrase has two or
    three words of one piece and occurs ``a >= least`` times, overlaps included.
    Cut into two parts that occur ``l`` and ``r`` times, it scores the whole
    part of 1000000 a a / (l r), at the cut where this is lowest (the first of
    equals).  A phrase within a longer one that occurs at least
    ``contained_percent`` percent as often is left out.  ``n`` counts all words
    of the language.  Order: score, then ``a``, both falling, then the phrase.

    Null languages count as ``und``, null texts as empty; repeated rows count
    each, other columns are ignored, and an empty table has no phrases.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "collocations")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text_column).cast("string").alias("text")
    )
    blocks = texts.mapInArrow(_blocks, BLOCKS).withColumn("block", F.monotonically_increasing_id())
    blocks = stored(blocks, "blocks")
    listed = blocks.select("block", "lang", F.posexplode(F.arrays_zip("words", "counts")).alias("place", "word"))
    listed = listed.select("block", "lang", "place", F.col("word.words").alias("word"), F.col("word.counts").alias("count"))
    totals = listed.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    words = stored(_numbered(stored(totals.where(F.col("count") >= least), "frequent")), "words")
    spoken = listed.groupBy("lang").agg(F.sum("count").alias("n"))

    size = blocks.agg(F.sum(F.length("sequence"))).first()[0] or 0
    largest = words.agg(F.max("number")).first()[0] or 1
    counting = _Counting(int(largest).bit_length(), size)
    numbers = (
        listed.join(small_side(words.select("lang", "word", "number")), ["lang", "word"])
        .groupBy("block")
        .agg(F.collect_list(F.struct("place", "number")).alias("known"))
        .select("block", F.col("known.place").alias("places"), F.col("known.number").alias("numbers"))
    )
    counted = blocks.select("block", "sequence").join(numbers, "block").mapInArrow(counting.count, FILTERS)
    merged = counted.groupBy("coarse", "merger").applyInArrow(lambda filters: counting.split(filters), FILTERS)
    phrases = merged.groupBy("coarse", "fine").applyInArrow(counting.frequent(least), "w0 long, w1 long, w2 long, a long")
    return _ranked(stored(phrases, "phrases"), words, spoken, contained_percent, keep)


def _ranked(phrases: DataFrame, words: DataFrame, spoken: DataFrame, contained_percent: int, keep: int) -> DataFrame:
    """Score, filter and rank phrases of numbered words."""
    pairs, triples = phrases.where(F.col("w2") == 0), phrases.where(F.col("w2") != 0)

    def word(place: int) -> DataFrame:
        return small_side(words.select(F.col("number").alias(f"w{place}"), F.col("word").alias(f"t{place}"), F.col("count").alias(f"f{place}")))

    def pair(place: int) -> DataFrame:
        return pairs.select(F.col("w0").alias(f"w{place}"), F.col("w1").alias(f"w{place + 1}"), F.col("a").alias(f"p{place}"))

    longer = triples.select("w0", "w1", "a").unionByName(triples.select(F.col("w1").alias("w0"), F.col("w2").alias("w1"), "a"))
    longer = longer.groupBy("w0", "w1").agg(F.max("a").alias("longest")).withColumn("w2", F.lit(0).cast("long"))
    free = phrases.join(longer, ["w0", "w1", "w2"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < contained_percent * F.col("a"))
    )
    known = (
        free.join(word(0), "w0")
        .join(word(1), "w1")
        .join(word(2), "w2", "left")
        .join(pair(0), ["w0", "w1"])
        .join(pair(1), ["w1", "w2"], "left")
        .join(small_side(words.select(F.col("number").alias("w0"), "lang")), "w0")
    )

    def cut(after: int, left: Column, right: Column) -> Column:
        return F.struct(_score(F.col("a"), left, right).alias("score"), F.lit(after).alias("k"), left.alias("l"), right.alias("r"))

    alone = F.array(cut(1, F.col("f0"), F.col("f1")))
    both = F.array(cut(1, F.col("f0"), F.col("p1")), cut(2, F.col("p0"), F.col("f2")))
    lowest = F.array_min(F.when(F.col("w2") == 0, alone).otherwise(both))
    scored = known.select("lang", F.concat_ws(" ", "t0", "t1", "t2").alias("phrase"), "a", lowest.alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return best.join(spoken, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"
    )

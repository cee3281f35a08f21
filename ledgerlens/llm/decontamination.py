"""Find and remove passages of evaluation benchmarks in a training corpus.

Every task indexes its own shard of the documents: the words that occur in the
benchmark become symbols of an FM-index, all benchmark windows are searched
backward through it at once, and their occurrences are located, marked in the
documents and merged into spans.  Only runs of benchmark words long enough to
hold a window enter the index, which loses no occurrence.  Documents are never
shuffled.

The benchmark travels to the tasks in blocks of at most ``BLOCK_WORDS`` words;
a benchmark beyond one block takes one pass over the documents per block.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ledgerlens.llm.fm_index import FMIndex
from ledgerlens.llm.words import ALPHANUMERIC, Words, text_slices
from ledgerlens.sources.workspace import new_folder

WINDOW = 10
BLOCK_WORDS = 2_000_000
SHARD_SYMBOLS = 1 << 18

HITS = [
    pa.field("n_words", pa.int64()),
    pa.field("n_hit", pa.int64()),
    pa.field("items", pa.list_(pa.string())),
    pa.field("spans", pa.list_(pa.list_(pa.int64()))),
]
FOUND = "_contaminated_spans"
HITS_DDL = "n_words long, n_hit long, items array<string>, spans array<array<long>>"


class Phrases:
    """Distinct windows of a block of benchmark items, as symbols, with the items holding each."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        words = Words(pa.array([text for _, text in items], pa.string()), ALPHANUMERIC, lower=True)
        self.names = [name for name, _ in items]
        self.vocabulary = np.unique(words.hashes)
        self.seen = np.zeros(1 << 16, bool)
        self.seen[self.vocabulary >> np.uint64(48)] = True
        symbols = np.searchsorted(self.vocabulary, words.hashes) + 1
        holders: dict[int, dict[bytes, set[int]]] = {}
        for item, (low, high) in enumerate(zip(words.first[:-1], words.first[1:])):
            size = min(window, high - low)
            for at in range(low, high - size + 1 if size else low):
                holders.setdefault(int(size), {}).setdefault(symbols[at : at + size].tobytes(), set()).add(item)
        self.patterns = {
            size: (np.stack([np.frombuffer(k, symbols.dtype) for k in found]), [sorted(v) for v in found.values()])
            for size, found in holders.items()
        }
        self.shortest = min(self.patterns, default=0)

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's symbol, 0 for words that the benchmark lacks."""
        out = np.zeros(len(hashes), np.int64)
        if len(self.vocabulary):
            maybe = np.flatnonzero(self.seen[hashes >> np.uint64(48)])
            place = np.minimum(np.searchsorted(self.vocabulary, hashes[maybe]), len(self.vocabulary) - 1)
            same = self.vocabulary[place] == hashes[maybe]
            out[maybe[same]] = place[same] + 1
        return out


def _runs(symbols: np.ndarray, owners: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the runs of benchmark words in one document that can hold a window."""
    inside = symbols > 0
    joined = np.zeros(len(symbols) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1] & (owners[1:] == owners[:-1])
    low = np.flatnonzero(inside & ~joined[:-1])
    high = np.flatnonzero(inside & ~joined[1:]) + 1
    keep = high - low >= shortest
    return low[keep], high[keep]


def _occurrences(words: Words, phrases: Phrases) -> Iterator[tuple[np.ndarray, int, np.ndarray, list[list[int]]]]:
    """First words of all occurrences, the window size, the pattern of each and the patterns' items."""
    if not phrases.patterns or not len(words.hashes):
        return
    symbols = phrases.symbols(words.hashes)
    lows, highs = _runs(symbols, words.owners(), phrases.shortest)
    total = np.cumsum(highs - lows + 1)
    at = 0
    while at < len(lows):
        done = total[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(total, done + SHARD_SYMBOLS, "right")))
        sizes = highs[at:end] - lows[at:end] + 1  # each run is followed by a separator
        starts = np.cumsum(sizes) - sizes
        origin = np.repeat(lows[at:end] - starts, sizes) + np.arange(int(sizes.sum()))
        text = symbols[np.minimum(origin, len(symbols) - 1)]
        text[starts + sizes - 1] = 0
        index = FMIndex(text)
        for size, (patterns, holders) in phrases.patterns.items():
            low, high = index.search(patterns)
            found = high - low
            rows = np.repeat(low - (np.cumsum(found) - found), found) + np.arange(int(found.sum()))
            yield origin[index.locate(rows)], size, np.repeat(np.arange(len(patterns)), found), holders
        at = end


def _marked(words: Words, phrases: Phrases) -> tuple[np.ndarray, dict[int, set[str]]]:
    """Which words lie in an occurrence, and the item names found per document."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    items: dict[int, set[str]] = {}
    for at, size, pattern, holders in _occurrences(words, phrases):
        np.add.at(edges, at, 1)
        np.add.at(edges, at + size, -1)
        owner = np.searchsorted(words.first, at, "right") - 1
        for document, which in set(zip(owner.tolist(), pattern.tolist())):
            items.setdefault(document, set()).update(
                phrases.names[i] for i in holders[which] if phrases.names[i] is not None
            )
    return np.cumsum(edges[:-1]) > 0, items


def _spans(words: Words, hit: np.ndarray, document: int) -> list[list[int]]:
    """Merged byte ranges of the document's hit words."""
    low, high = words.first[document], words.first[document + 1]
    padded = np.concatenate([[False], hit[low:high], [False]])
    begin, end = np.flatnonzero(padded[1:] & ~padded[:-1]), np.flatnonzero(padded[:-1] & ~padded[1:])
    base = words.offsets[document]
    return [[int(words.starts[low + b] - base), int(words.ends[low + e - 1] - base)] for b, e in zip(begin, end)]


def _blocks(benchmark: DataFrame, id_column: str, text_column: str, window: int) -> Iterator[tuple[Broadcast, bool]]:
    """The benchmark's windows in blocks of bounded size, and whether another block follows.

    Spark tasks build the blocks and write them to the shared folder; one block
    at a time is fetched from there and shared with the tasks that search.
    """
    spark = benchmark.sparkSession
    items = benchmark.select(F.col(id_column).cast("string").alias("name"), F.col(text_column).cast("string").alias("text")).distinct()
    words = items.agg(F.sum(F.floor(F.length("text") / 2) + 1)).first()[0] or 0
    block = F.pmod(F.xxhash64("name", "text"), F.lit(words // BLOCK_WORDS + 1)).alias("block")

    def built(part: pa.Table) -> pa.Table:
        phrases = Phrases([*zip(part["name"].to_pylist(), part["text"].to_pylist())], window)
        return pa.table({"block": part["block"][:1], "phrases": pa.array([pickle.dumps(phrases)], pa.binary())})

    path = new_folder(spark, "benchmark")
    items.select("name", "text", block).groupBy("block").applyInArrow(built, "block long, phrases binary").write.parquet(path)
    stored = spark.read.parquet(path)
    numbers = [row.block for row in stored.select("block").orderBy("block").collect()]
    for number in numbers:
        phrases = pickle.loads(stored.where(F.col("block") == number).first().phrases)
        yield spark.sparkContext.broadcast(phrases), number != numbers[-1]
    if not numbers:
        yield spark.sparkContext.broadcast(Phrases([], window)), False


def _inside(words: Words, spans: list[list[list[int]]]) -> np.ndarray:
    """Which words lie in the given byte ranges of their documents."""
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    for document, ranges in enumerate(spans):
        if ranges:
            low, high = words.first[document], words.first[document + 1]
            places = low + np.searchsorted(words.starts[low:high] - words.offsets[document], np.array(ranges))
            edges[places[:, 0]] += 1
            edges[places[:, 1]] -= 1
    return np.cumsum(edges[:-1]) > 0


def _search(phrases: Broadcast, more: bool):
    """Task function adding a block's hits; the text stays in the output while ``more`` blocks follow."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, 1):
                words = Words(part.column(1), ALPHANUMERIC, lower=True)
                hit, found = _marked(words, phrases.value)
                earlier = part.select(["items", "spans"]).to_pydict() if part.num_columns > 2 else None
                if earlier:
                    hit |= _inside(words, earlier["spans"])
                sums = np.concatenate([[0], np.cumsum(hit)])
                n_hit = sums[words.first[1:]] - sums[words.first[:-1]]
                spans = [_spans(words, hit, d) if n else [] for d, n in enumerate(n_hit)]
                items = [found.get(d, set()) for d in range(part.num_rows)]
                if earlier:
                    items = [names.union(old) for names, old in zip(items, earlier["items"])]
                results = [words.counts, n_hit, [sorted(names) for names in items], spans]
                yield pa.RecordBatch.from_arrays(
                    part.columns[: 1 + more] + [pa.array(x, f.type) for x, f in zip(results, HITS)],
                    ["id", "text"][: 1 + more] + [f.name for f in HITS],
                )

    return search


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_column: str = "item_id",
    window: int = WINDOW,
) -> DataFrame:
    """Per row of ``docs``: ``(id, n_words, n_hit, items, spans)``.

    A window is ``window`` consecutive words of a benchmark item (a shorter item
    is one window); words are runs of ASCII letters, digits and non-ASCII
    characters, compared without ASCII case.  ``n_hit`` counts the document's
    words inside any occurrence of a window, ``items`` lists the items found,
    sorted, and ``spans`` gives the merged ranges in bytes of the UTF-8 text.

    Null texts have no words and no hits.  Rows with equal ids are judged one by
    one.  An empty benchmark marks nothing.  Items without id mark words but are
    not listed.  Other columns of either table are ignored.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    found = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    for phrases, more in _blocks(benchmark, item_column, text_column, window):
        text = "text string, " if more else ""
        found = found.mapInArrow(_search(phrases, more), f"id {kind}, {text}{HITS_DDL}")
        if more:  # keep what this pass found, then pass over the texts again
            path = new_folder(spark, "contamination")
            found.write.parquet(path)
            found = spark.read.parquet(path)
    return found.select(F.col("id").alias(id_column), "n_words", "n_hit", "items", "spans")


def _cut(phrases: Broadcast, column: int, width: int, more: bool):
    """Task function cutting the hits out of the texts, or adding them as a last column while ``more`` blocks follow."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                words = Words(part.column(column), ALPHANUMERIC, lower=True)
                hit, _ = _marked(words, phrases.value)
                if part.num_columns > width:  # what earlier blocks hit
                    hit |= _inside(words, part.column(width).to_pylist())
                    part = part.select(range(width))
                spans = {
                    int(d): _spans(words, hit, d)
                    for d in np.unique(np.searchsorted(words.first, np.flatnonzero(hit), "right") - 1)
                }
                if more:
                    found = pa.array([spans.get(d, []) for d in range(part.num_rows)], HITS[-1].type)
                    part = pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, FOUND])
                elif spans:
                    texts = part.column(column).to_pylist()
                    for d, ranges in spans.items():
                        raw, at, kept = texts[d].encode(), 0, []
                        for low, high in ranges:
                            kept.append(raw[at:low])
                            at = high
                        texts[d] = b"".join([*kept, raw[at:]]).decode()
                    part = part.set_column(column, part.schema.field(column), pa.array(texts, part.column(column).type))
                yield part

    return cut


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    item_column: str = "item_id",
    window: int = WINDOW,
) -> DataFrame:
    """``docs`` with every benchmark passage cut out of its text; rows and other columns stay as they are."""
    column, schema = docs.columns.index(text_column), docs.schema
    with_hits = StructType([*schema.fields, StructField(FOUND, ArrayType(ArrayType(LongType())))])
    for phrases, more in _blocks(benchmark, item_column, text_column, window):
        docs = docs.mapInArrow(_cut(phrases, column, len(schema), more), with_hits if more else schema)
        if more:  # texts stay whole until every block has been searched
            path = new_folder(docs.sparkSession, "decontaminated")
            docs.write.parquet(path)
            docs = docs.sparkSession.read.parquet(path)
    return docs

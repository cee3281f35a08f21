"""Near-duplicate documents by a signature-coordinate inverted join.

A document is the set of its five-word shingles; two documents are linked when
their sets have a similarity (shared over united shingles) of 0.75 or more.

* Documents with equal sets are one entry from the start.
* Every entry gets a minhash signature and is posted under each of its
  coordinate-value pairs.  Values that occur once cannot collide and are
  skipped.  A linked pair agrees on at least ``MATCHES`` of ``COORDINATES``
  values (missed with probability below 3e-5 at 0.75), so it meets in one of the
  rarest lists that remain of either side once ``MATCHES - 1`` are set aside:
  only that prefix is merged, the longest lists are not.
* Each list first compares its members with its most central member only, so a
  group of copies does not meet pairwise.  Members without a link to the centre
  are then compared with the others around it, in cells of bounded size that
  report no more links than connect their rows.
* Pairs with enough collisions are confirmed on their full shingle sets, and
  connected components of the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.bundles import numbers, small_side, unused_name
from ledgerlens.llm.words import BASE, NON_SPACE, Words, mix, text_slices, windows
from ledgerlens.operators.components import connected_components
from ledgerlens.sources.workspace import new_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
COORDINATES = 24
MATCHES = 9
CELL_ROWS = 256

_FACTORS = mix(np.arange(1, COORDINATES + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    words = Words(texts, NON_SPACE, lower=True)
    hashes, at = windows(words.hashes, words.owners(), SHINGLE_WORDS)
    bounds = np.searchsorted(at, words.first)
    out = []
    for low, high, first, count in zip(bounds[:-1], bounds[1:], words.first[:-1], words.counts):
        if 0 < count < SHINGLE_WORDS:
            short = words.hashes[first : first + count]
            whole, _ = windows(short, np.zeros(count, np.int64), int(count))
            out.append(whole + np.uint64(count))
        else:
            out.append(np.unique(hashes[low:high]))
    return out


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            sets = shingle_sets(part.column(1))
            sizes = np.array([len(s) for s in sets])
            filled = np.flatnonzero(sizes)
            signature = np.zeros((len(sets), COORDINATES), np.int32)
            digest = np.zeros((len(sets), 2), np.int64)
            if len(filled):
                every = np.concatenate(sets)
                starts = (np.cumsum(sizes) - sizes)[filled]
                for column, factor in enumerate(_FACTORS):
                    lowest = np.minimum.reduceat(mix_light(every, factor), starts)
                    signature[filled, column] = (lowest >> np.uint64(32)).astype(np.uint32).view(np.int32)
                digest[filled, 0] = np.add.reduceat(mix(every), starts).view(np.int64)
                digest[filled, 1] = np.add.reduceat(mix(every ^ np.uint64(BASE)), starts).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digest[:, 0]),
                    pa.array(digest[:, 1]),
                    pa.FixedSizeListArray.from_arrays(pa.array(signature.ravel()), COORDINATES).cast(pa.list_(pa.int32())),
                ],
                ["id", "n_shingles", "digest_a", "digest_b", "signature"],
            )


def mix_light(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    """One of several cheap reorderings of well-mixed hashes."""
    return (values ^ (factor >> np.uint64(7))) * factor


def _stored_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            sets = [s.tobytes() for s in shingle_sets(part.column(1))]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.binary())], ["id", "shingles"])


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for one, other in zip(batch.column(2), batch.column(3)):
            a, b = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            if len(a) > len(b):
                a, b = b, a
            shared = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
            keep.append(100 * shared >= SIMILARITY_PERCENT * (len(a) + len(b) - shared))
        yield batch.select(["src", "dst"]).filter(pa.array(keep, pa.bool_()))


class _Search:
    """Steps of one search; every intermediate table is written to the shared folder and read back."""

    def __init__(self, docs: DataFrame):
        self.docs = docs
        self.spark = docs.sparkSession
        self.work = new_folder(self.spark, "near-duplicates")
        self.kind = docs.schema["id"].dataType.simpleString()

    def written(self, df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{self.work}/{name}")
        return self.spark.read.parquet(f"{self.work}/{name}")

    def postings(self, entries: DataFrame) -> DataFrame:
        """``(key, id, weight)``: the lists to merge; ``weight`` is how common the entry's values are."""
        pairs = entries.select("id", F.posexplode("signature").alias("coordinate", "value")).select(
            (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("key"), "id"
        )
        common = pairs.groupBy("key").agg(F.count(F.lit(1)).alias("length")).where(F.col("length") > 1)
        lists = pairs.join(common, "key").groupBy("id").agg(
            F.sort_array(F.collect_list(F.struct("length", "key"))).alias("lists"), F.sum("length").alias("weight")
        )
        merged = F.slice("lists", 1, F.size("lists") - (MATCHES - 1))
        return lists.where(F.size("lists") >= MATCHES).select("id", "weight", F.explode(merged["key"]).alias("key"))

    def colliding(self, pairs: DataFrame, entries: DataFrame) -> DataFrame:
        """The distinct pairs whose signatures agree on at least ``MATCHES`` coordinates."""
        signed = entries.select("id", "signature")
        agreed = F.aggregate(
            F.zip_with("one", "other", lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, same: total + same
        )
        return (
            pairs.join(signed.withColumnsRenamed({"id": "src", "signature": "one"}), "src")
            .join(signed.withColumnsRenamed({"id": "dst", "signature": "other"}), "dst")
            .where(agreed >= MATCHES)
            .select("src", "dst")
        )

    def confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """The pairs whose full shingle sets are similar enough."""
        one, other = (sets.withColumnsRenamed({"id": end, "shingles": name}) for end, name in (("src", "one"), ("dst", "other")))
        both = pairs.join(one, "src").join(other, "dst").select("src", "dst", "one", "other")
        return both.mapInArrow(_confirm, f"src {self.kind}, dst {self.kind}")

    def sets_of(self, ids: DataFrame) -> DataFrame:
        """Full shingle sets of the entries in ``ids``, from their texts."""
        return self.docs.join(small_side(ids), "id", "left_semi").mapInArrow(_stored_sets, f"id {self.kind}, shingles binary")

    def links(self, entries: DataFrame) -> DataFrame:
        postings = self.written(self.postings(entries), "postings")
        sets = self.written(self.sets_of(postings.select("id").distinct()), "sets")
        central = F.max(F.struct("weight", "id"))["id"]
        centres = postings.groupBy("key").agg(central.alias("centre"))
        spokes = postings.join(centres, "key").where(F.col("id") != F.col("centre"))
        spokes = spokes.select(F.col("id").alias("src"), F.col("centre").alias("dst"))
        spokes = self.written(spokes.distinct(), "spokes")
        first = self.written(self.confirmed(self.colliding(spokes, entries), sets), "central-links")
        second = self.written(self.further_links(spokes, first, entries, sets), "further-links")
        return first.unionByName(second)

    def further_links(self, spokes: DataFrame, links: DataFrame, entries: DataFrame, sets: DataFrame) -> DataFrame:
        """Links of the entries that are not linked to their centre with others that share the centre.

        Entries linked to the centre are connected already, so only outsiders are
        compared, each with all members.  Large groups are cut into a grid of
        cells with about ``CELL_ROWS`` outsiders and as many members at most: a
        group with few outsiders sends each member to few cells.
        """
        known = links.select("src", "dst", F.lit(True).alias("linked"))
        members = spokes.join(known, ["src", "dst"], "left").select(
            F.col("src").alias("id"), F.col("dst").alias("centre"), F.col("linked").isNull().alias("outside")
        )
        full = _grid(members).join(entries.select("id", "signature"), "id").join(sets, "id")
        return (
            full.select("centre", F.explode("cells").alias("cell"), "own_row", "own_column", "id", "signature", "shingles")
            .groupBy("centre", "cell")
            .applyInArrow(_cell_links, f"src {self.kind}, dst {self.kind}")
        )


def _grid(members: DataFrame) -> DataFrame:
    """``members`` of the groups with outsiders, with their place and ``cells`` in the group's grid.

    Outsiders are dealt to rows and all members to columns.  A member takes part
    in every cell of its column, an outsider also in every cell of its row.
    """
    size = members.groupBy("centre").agg(F.count(F.lit(1)).alias("size"), F.count_if("outside").alias("outsiders"))
    size = size.where((F.col("outsiders") > 0) & (F.col("size") > 1)).select(
        "centre",
        (F.floor(F.col("outsiders") / CELL_ROWS) + 1).cast("int").alias("rows"),
        (F.floor(F.col("size") / CELL_ROWS) + 1).cast("int").alias("columns"),
    )
    placed = members.join(size, "centre").withColumns(
        {
            "own_row": F.when(F.col("outside"), F.pmod(F.xxhash64("id", F.lit(1)), F.col("rows")).cast("int")),
            "own_column": F.pmod(F.xxhash64("id"), F.col("columns")).cast("int"),
        }
    )

    def cell(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    rows, columns = (F.sequence(F.lit(0), F.col(name) - 1) for name in ("rows", "columns"))
    as_member = F.transform(rows, lambda row: cell(row, F.col("own_column")))
    others = F.filter(columns, lambda column: F.col("outside") & (column != F.col("own_column")))
    as_outsider = F.transform(others, lambda column: cell(F.col("own_row"), column))
    return placed.withColumn("cells", F.concat(as_member, as_outsider))


def _shared_shingles(one: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections of the sets in ``one`` with those in ``other``."""
    out = np.zeros((len(one), len(other)), np.float32)
    left, right = np.concatenate(one), np.concatenate(other)
    terms = np.intersect1d(left, right)
    for at in range(0, len(terms), 4096):
        part = terms[at : at + 4096]
        sides = []
        for sets, every in ((one, left), (other, right)):
            inside = np.flatnonzero((every >= part[0]) & (every <= part[-1]))
            place = np.minimum(np.searchsorted(part, every[inside]), len(part) - 1)
            same = part[place] == every[inside]
            table = np.zeros((len(sets), len(part)), np.float32)
            table[np.repeat(np.arange(len(sets)), [len(s) for s in sets])[inside[same]], place[same]] = 1
            sides.append(table)
        out += sides[0] @ sides[1].T
    return out


def _cell_links(key: tuple[pa.Scalar, ...], cell: pa.Table) -> pa.Table:
    """Confirmed links between the outsiders and the members of a cell: enough to connect what is linked."""
    where = key[1].as_py()
    rows = np.flatnonzero(cell["own_row"].fill_null(-1).to_numpy() == where["row"])
    columns = np.flatnonzero(cell["own_column"].to_numpy() == where["column"])
    src, dst = [], []
    if len(rows) and len(columns):
        sets = [*numbers(cell["shingles"])]
        signature = cell["signature"].combine_chunks().flatten().to_numpy().reshape(len(sets), -1)
        sizes = np.array([len(s) for s in sets])
        shared = _shared_shingles([sets[i] for i in rows], [sets[i] for i in columns]).astype(np.int64)
        matches = sum((signature[rows, c][:, None] == signature[columns, c]).astype(np.int8) for c in range(COORDINATES))
        united = sizes[rows][:, None] + sizes[columns] - shared
        linked = (matches >= MATCHES) & (100 * shared >= SIMILARITY_PERCENT * united)
        group = np.arange(len(sets))
        for a, b in zip(*np.nonzero(linked)):
            a, b = rows[a], columns[b]
            if group[a] != group[b]:
                group[group == group[b]] = group[a]
                src.append(a)
                dst.append(b)
    ids = cell["id"]
    return pa.table({"src": ids.take(pa.array(src, pa.int64())), "dst": ids.take(pa.array(dst, pa.int64()))})


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``docs``.

    Words are separated by ASCII white space and compared without ASCII case.  A
    text of fewer than five words is one shingle; null texts and texts without
    words have none and are linked with nothing.  ``component_id`` is the
    smallest id that links lead to, the row's own included, and ``kept`` marks
    the row with that id.  Rows that repeat an id are each reported; a null id
    is linked with nothing.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    search = _Search(docs)
    ddl = f"id {search.kind}, n_shingles long, digest_a long, digest_b long, signature array<int>"
    sketches = search.written(docs.mapInArrow(_sketches, ddl), "sketches")
    equal = ["n_shingles", "digest_a", "digest_b"]
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    entries = search.written(
        filled.groupBy(*equal).agg(F.min("id").alias("id"), F.first("signature").alias("signature")), "entries"
    )
    links = search.links(entries)
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(nodes, links).select(F.col("node").alias("entry"), "component")
    named = entries.select(*equal, F.col("id").alias("entry")).join(groups, "entry", "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.coalesce("component", "entry"))
    return (
        sketches.drop("signature")
        .join(named, equal, "left")
        .select("id", "n_shingles", F.coalesce(component, "id").alias("component_id"))
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            "component_id",
            F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest id; columns stay.

    Rows are judged one by one: of a repeated row one stays, and texts that only
    share an id do not affect each other.  A row without id stays only if its
    whole group has none.
    """
    spark, row = docs.sparkSession, unused_name(docs, "row")

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = new_folder(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = stored(near_duplicate_groups(numbered, row, text_column).select(row, "component_id"), "groups")
    shared = groups.where(F.col(row) != F.col("component_id")).select("component_id").distinct()
    ids = numbered.select(row, F.col(id_column).alias("id"))
    members = stored(groups.join(small_side(shared), "component_id").join(ids, row), "members")
    first = F.min(F.struct(F.col("id").isNull(), "id", row))[row].alias("first")
    kept = members.groupBy("component_id").agg(first)
    dropped = members.join(small_side(kept), "component_id").where(F.col(row) != F.col("first")).select(row)
    return numbered.join(small_side(dropped), row, "left_anti").select(*docs.columns)

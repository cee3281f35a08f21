"""Assign documents to storage shards through a weighted hash tree.

Shards hang in racks and racks in regions.  A document enters the region with
the smallest of its draws, there the rack and in it the shard.  Every node has
one exponential draw per document, made from the document's id, with the weight
of the node's whole subtree as rate, so each subtree receives its share.

A changed weight changes only the draws of that shard, its rack and its region.
Documents therefore leave or enter these subtrees and move nowhere else: a shard
that opens a region of its own takes documents into itself and moves no other.
One that joins a region makes the whole region heavier, so documents of other
regions move into it, and there into any shard.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.bundles import unused_name
from ledgerlens.sources.workspace import new_folder

SLOT_BUCKET_ROWS = 100_000
LEVELS = ("region", "rack", "number")


@dataclass(frozen=True)
class Shard:
    """A shard's number, its place in the tree and its share of the documents."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def even_tree(shards: int, per_rack: int = 4, racks: int = 2) -> list[Shard]:
    """Equal shards in racks of ``per_rack`` and regions of ``racks`` racks."""
    return [Shard(n, n // (per_rack * racks), n // per_rack) for n in range(shards)]


def _draw(key: Column, level: int, node: int, weight: float) -> Column:
    """Exponential draw of a node with its weight as rate, from 53 hash bits of key and node."""
    bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(node)), 11)
    return -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 53))) / F.lit(float(weight))


def _descend(key: Column, shards: list[Shard], level: int = 0) -> Column:
    """The shard reached from a node: enter the child with the smallest draw, then go on from there."""
    if level == len(LEVELS):
        return F.lit(shards[0].number)
    children: dict[int, list[Shard]] = {}
    for shard in shards:
        children.setdefault(getattr(shard, LEVELS[level]), []).append(shard)
    draws = {node: _draw(key, level, node, sum(s.weight for s in members)) for node, members in children.items()}
    (_, last), *others = reversed(children.items())
    reached, smallest = _descend(key, last, level + 1), F.least(*draws.values()) if others else None
    for node, members in others:
        reached = F.when(draws[node] == smallest, _descend(key, members, level + 1)).otherwise(reached)
    return reached


def place(docs: DataFrame, trees: dict[str, list[Shard]], id_column: str = "doc_id") -> DataFrame:
    """``docs`` with one integer column per tree: the shard its id descends to.

    Ids alone decide: equal ids (null included) share a shard.  Shards of weight
    zero or less take nothing.  A column of ``docs`` named like a tree is replaced.
    """
    key = F.col(id_column)
    return docs.withColumns({name: _descend(key, [s for s in tree if s.weight > 0]) for name, tree in trees.items()})


def number_slots(placed: DataFrame, shard_column: str = "shard") -> DataFrame:
    """``placed`` with a column ``slot``: positions in each shard, without gaps from 0.

    Rows are written once to the shared folder and dealt evenly into buckets of
    about ``SLOT_BUCKET_ROWS``; each bucket is numbered on its own, above the
    sizes of the buckets before it, so no task sorts a whole shard.
    """
    spark = placed.sparkSession
    path = new_folder(spark, "shards")
    row, bucket, within, start = (unused_name(placed, name) for name in ("row", "bucket", "within", "start"))
    placed.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    buckets = rows.count() // SLOT_BUCKET_ROWS + 1
    rows = rows.withColumn(bucket, F.pmod(F.xxhash64(row), F.lit(buckets)).cast("int"))
    sizes = rows.groupBy(F.col(shard_column).alias("shard"), F.col(bucket).alias("b")).agg(F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy("shard").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "b", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias(start))
    numbered = rows.withColumn(within, F.row_number().over(Window.partitionBy(shard_column, bucket).orderBy(row)) - 1)
    joined = numbered.join(starts, numbered[shard_column].eqNullSafe(starts["shard"]) & (numbered[bucket] == starts["b"]))
    slot = (joined[start] + joined[within]).alias("slot")
    return joined.select(*[numbered[name] for name in placed.columns if name != "slot"], slot)

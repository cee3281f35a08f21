"""Mix overlapping sources to target sizes, repeating documents as little as needed.

Documents are aggregated by membership pattern, the set of sources they belong
to.  A minimum-cost flow routes the patterns' words to the sources' quotas; each
further copy of a pattern costs more than the one before, so repetition spreads
evenly.  The flow says how often all documents of a pattern are taken and how
many words more, and these come from documents in a seeded random order.

Only one row per pattern and source reaches the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.words import NON_SPACE, text_slices, word_counts
from ledgerlens.sources.workspace import new_folder

REPEATS = 3
BUCKET_ROWS = 100_000

Source = str | None


def capped_shares(sizes: dict[Source, int], weights: dict[Source, int], most: int = REPEATS) -> dict[Source, Fraction]:
    """The sum of ``sizes`` shared by weight, no share above ``most`` times the source's own size.

    What a capped source cannot take is shared again among the others.
    """
    shares, open_, left = {}, set(sizes), Fraction(sum(sizes.values()))
    while open_:
        each = left / sum(weights[s] for s in open_)
        above = {s for s in open_ if each * weights[s] > most * sizes[s]}
        shares |= {s: Fraction(most * sizes[s]) for s in above} if above else {s: each * weights[s] for s in open_}
        left -= sum(shares[s] for s in above)
        open_ = open_ - above if above else set()
    return shares


def min_cost_flow(edges: list[tuple[int, int, int, int]], nodes: int, start: int, end: int) -> list[int]:
    """Flow on each edge ``(from, to, capacity, cost)`` of a cheapest largest flow, along shortest paths one by one."""
    room, leaving = [], [[] for _ in range(nodes)]
    for index, (a, b, capacity, _) in enumerate(edges):
        room += [capacity, 0]  # an edge and its way back
        leaving[a].append(2 * index)
        leaving[b].append(2 * index + 1)
    height = [0] * nodes
    while True:
        distance, via, heap = [None] * nodes, [None] * nodes, [(0, start)]
        distance[start] = 0
        while heap:
            far, node = heapq.heappop(heap)
            if far > distance[node]:
                continue
            for step in leaving[node]:
                a, b, _, cost = edges[step // 2]
                to, cost = (a, -cost) if step % 2 else (b, cost)
                reach = far + cost + height[node] - height[to]
                if room[step] and (distance[to] is None or reach < distance[to]):
                    distance[to], via[to] = reach, step
                    heapq.heappush(heap, (reach, to))
        if distance[end] is None:
            return [edge[2] - free for edge, free in zip(edges, room[::2])]
        farthest = max(d for d in distance if d is not None)
        height = [h + (farthest if d is None else d) for h, d in zip(height, distance)]
        path, node = [], end
        while node != start:
            path.append(via[node])
            node = edges[via[node] // 2][1 if via[node] % 2 else 0]
        amount = min(room[step] for step in path)
        for step in path:
            room[step] -= amount
            room[step ^ 1] += amount


def words_of_patterns(
    patterns: list[tuple[tuple[Source, ...], int]], quotas: dict[Source, int], repeats: int = REPEATS
) -> list[int]:
    """How many words to take of each ``(sources, size)`` so that the sources reach their quotas."""
    first = {source: 2 + len(patterns) + i for i, source in enumerate(quotas)}
    edges = [(0, 2 + i, size, copy) for i, (_, size) in enumerate(patterns) for copy in range(repeats)]
    taken = len(edges)
    edges += [(2 + i, first[s], repeats * size, 0) for i, (sources, size) in enumerate(patterns) for s in sources if s in first]
    edges += [(first[source], 1, quota, 0) for source, quota in quotas.items()]
    flow = min_cost_flow(edges, 2 + len(patterns) + len(quotas), 0, 1)
    return [sum(flow[at : at + repeats]) for at in range(0, taken, repeats)]


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 3):
            counts = pa.array(word_counts(part.column(3), NON_SPACE), pa.int64())
            yield pa.RecordBatch.from_arrays([*part.columns[:3], counts], ["id", "sources", "draw", "size"])


def measured(docs: DataFrame, sources: Column, id_column: str = "doc_id", text_column: str = "text", seed: int = 7) -> DataFrame:
    """``(id, sources, draw, size)``: each document's sources, place in the seeded order and number of words.

    ``sources`` is an array of names; null is a source of its own.  Words are
    separated by ASCII white space; a null text has none.  The table is written
    to the shared folder once.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    text = F.col(text_column).cast("string")
    rows = docs.select(
        F.col(id_column).alias("id"),
        F.array_sort(F.array_distinct(sources.cast("array<string>"))).alias("sources"),
        F.xxhash64(F.lit(seed), F.col(id_column), text).alias("draw"),
        text.alias("text"),
    )
    path = new_folder(spark, "mixing")
    rows.mapInArrow(_sizes, f"id {kind}, sources array<string>, draw long, size long").write.parquet(path)
    return spark.read.parquet(path)


def source_sizes(sized: DataFrame) -> dict[Source, int]:
    """Words of every source, in code point order with null last; one small row per source is collected."""
    rows = sized.select(F.explode("sources").alias("source"), "size").groupBy("source").agg(F.sum("size").alias("size")).collect()
    return {r.source: r["size"] for r in sorted(rows, key=lambda r: (r.source is None, r.source or ""))}


def mix(sized: DataFrame, quotas: dict[Source, int], repeats: int = REPEATS) -> DataFrame:
    """``sized`` with a column ``taken``: the words that the mix takes of each document, repeats counted.

    ``quotas`` gives the words wanted of every source; a document counts for one
    of its sources each time it is taken, and sources without a quota give
    nothing.  No document is taken more than ``repeats`` times; quotas beyond
    that stay short.  The last document of a pattern may be taken in part, so
    that the quotas are met exactly.  Equal input gives equal results.
    """
    spark = sized.sparkSession
    keyed = sized.withColumn("pattern", F.to_json("sources"))
    patterns = keyed.groupBy("pattern").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).orderBy("pattern").collect()
    words = words_of_patterns([(tuple(p.sources or ()), p["size"]) for p in patterns], quotas, repeats)
    plan = spark.createDataFrame(
        [(p.pattern, *divmod(w, max(1, p["size"]))) for p, w in zip(patterns, words)], "pattern string, copies long, more long"
    )
    bits = max(1, (sized.count() // BUCKET_ROWS).bit_length())
    dealt = keyed.withColumn("bucket", F.shiftright("draw", 64 - bits))
    sums = dealt.groupBy("pattern", "bucket").agg(F.sum("size").alias("in_bucket"))
    earlier = Window.partitionBy("pattern").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("pattern", "bucket", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("start"))
    so_far = Window.partitionBy("pattern", "bucket").orderBy("draw", "id", "size").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("start") + F.col("through") - F.col("size")
    part = F.greatest(F.lit(0), F.least("size", F.col("more") - before))
    placed = dealt.withColumn("through", F.sum("size").over(so_far)).join(starts, ["pattern", "bucket"]).join(plan, "pattern")
    return placed.select(*sized.columns, (F.col("copies") * F.col("size") + part).alias("taken"))

"""Exact top-k inner-product search with block-at-a-time pruning.

Vectors are dealt into document ranges.  Each query first searches one range,
whose k-th score is the least that can matter elsewhere; it then searches the
others with this bar, and ranges whose bounds stay below it are skipped.  Each
pair of a range and a block of queries is one task's work, of fixed size however
large the table.  Inside, similar vectors are put next to each other and cut into blocks
that know the largest and smallest weight of every term.  A query sums these
into an upper bound per block, scores blocks from the highest bound down
through their forward index, and stops once no bound reaches its k-th score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import new_folder

RANGE_ROWS = 32_768
QUERY_ROWS = 4_096
BLOCK_ROWS = 64

FOUND = "query_id long, vec_id long, score long"
NOTHING = pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
NO_BAR = -(1 << 63)


def quantized(
    vectors: DataFrame, scale: int, id_column: str = "vec_id", vector_column: str = "embedding", keep: tuple[str, ...] = ()
) -> DataFrame:
    """``(vec_id, weights, *keep)``: each component as floor(scale * x), computed in double precision.

    Rows without id or vector, and vectors with a null or non-finite component, are left out.
    """
    x = F.col(vector_column).cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return vectors.where(F.col(id_column).isNotNull() & x.isNotNull() & finite).select(
        F.col(id_column).cast("long").alias("vec_id"), F.transform(x, lambda v: F.floor(v * scale)).alias("weights"), *keep
    )


def weight_matrix(weights: pd.Series, width: int) -> np.ndarray:
    """One row per vector, shorter ones filled with zeros; floats while every product sum stays exact."""
    out = np.zeros((len(weights), width), np.int64)
    for row, values in zip(out, weights):
        row[: len(values)] = values
    return out


def _locality_order(docs: np.ndarray) -> np.ndarray:
    """An order that puts vectors of one neighbourhood together (nearest of a few evenly spaced rows)."""
    heads = docs[:: max(1, len(docs) // 128)]
    nearest = docs @ heads.T - (heads * heads).sum(1) / 2
    return np.argsort(nearest.argmax(1), kind="stable")


def top_in_range(docs: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of ``docs`` for each query, ties to the smaller id, a row never for itself.

    Rows that score less than the query's ``bar`` may be left out.
    """
    width = max((len(w) for w in [*docs["weights"], *queries["weights"]]), default=0)
    if not len(docs) or not len(queries):
        return NOTHING
    table, asked = weight_matrix(docs["weights"], width), weight_matrix(queries["weights"], width)
    largest = float(np.abs(table).max(initial=0)) * float(np.abs(asked).max(initial=0)) * max(width, 1)
    if largest < 2**53:
        table, asked = table.astype(np.float64), asked.astype(np.float64)
    ids = docs["vec_id"].to_numpy()
    order = _locality_order(table)
    blocks = -(-len(order) // BLOCK_ROWS)
    order = np.concatenate([order, np.full(blocks * BLOCK_ROWS - len(order), order[-1])])
    real = np.arange(len(order)).reshape(blocks, BLOCK_ROWS) < len(ids)
    forward, names = table[order].reshape(blocks, BLOCK_ROWS, width), ids[order].reshape(blocks, BLOCK_ROWS)
    bounds = np.maximum(asked, 0) @ forward.max(1).T + np.minimum(asked, 0) @ forward.min(1).T
    found = []
    for query, kth, weights, bound in zip(queries["query_id"].to_numpy(), queries["bar"].to_numpy(), asked, bounds):
        ranked = np.argsort(-bound, kind="stable")
        scores, near, at, wave = [], [], 0, max(2, 2 * k // BLOCK_ROWS)
        while at < blocks and bound[ranked[at]] >= kth:
            take = ranked[at : at + wave]
            take = take[bound[take] >= kth]
            usable = real[take] & (names[take] != query)
            scores.append((forward[take] @ weights)[usable])
            near.append(names[take][usable])
            at, wave = at + wave, 2 * wave
            every = np.concatenate(scores)
            if len(every) >= k:
                kth = max(kth, np.partition(every, len(every) - k)[len(every) - k])
                keep = every >= kth
                scores, near = [every[keep]], [np.concatenate(near)[keep]]
        if not scores:  # nothing in this range reaches the bar
            continue
        score, name = np.concatenate(scores), np.concatenate(near)
        best = np.lexsort((name, -score))[:k]
        found.append(pd.DataFrame({"query_id": query, "vec_id": name[best], "score": score[best].astype(np.int64)}))
    return pd.concat([NOTHING, *found], ignore_index=True)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of every query.

    Both tables have ``(vec_id, weights)`` with integer weights; missing trailing
    weights count as zero.  Every vector but the query's own id is a candidate;
    ties go to the smaller id, and fewer candidates give fewer rows.  Repeated
    rows are candidates each; a repeated query id is searched once, by its
    smallest weights.  Scores are exact while they fit in 64 bits.
    """
    spark, ranges = vectors.sparkSession, vectors.count() // RANGE_ROWS + 1
    groups = queries.count() // QUERY_ROWS + 1

    def dealt(column: str, count: int):
        return F.pmod(F.xxhash64(column), F.lit(count)).cast("int")

    def search(docs: DataFrame, asked: DataFrame) -> DataFrame:
        return docs.groupBy("r", "g").cogroup(asked.groupBy("r", "g")).applyInPandas(lambda d, q: top_in_range(d, q, k), FOUND)

    docs = vectors.select("vec_id", "weights", dealt("vec_id", ranges).alias("r"))
    asked = queries.groupBy(F.col("vec_id").alias("query_id")).agg(F.min("weights").alias("weights"))
    asked = asked.withColumns({"home": dealt("query_id", ranges), "g": F.lit(0), "bar": F.lit(NO_BAR)})
    found = search(docs.withColumn("g", F.lit(0)), asked.withColumn("r", F.col("home")))
    if ranges > 1:
        path = new_folder(spark, "nearest")
        found.write.parquet(path)
        found = spark.read.parquet(path)
        bars = found.groupBy("query_id").agg(F.when(F.count(F.lit(1)) >= k, F.min("score")).alias("reached"))
        others = F.filter(F.sequence(F.lit(0), F.lit(ranges - 1)), lambda r: r != F.col("home"))
        further = asked.join(bars, "query_id", "left").select(
            "query_id", "weights", F.coalesce("reached", "bar").alias("bar"), dealt("query_id", groups).alias("g"), F.explode(others).alias("r")
        )
        copies = docs.withColumn("g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        found = found.unionByName(search(copies, further))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")

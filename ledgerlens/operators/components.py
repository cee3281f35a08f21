"""Connected components of large graphs with DataFrame joins.

Uses the alternating Large-Star / Small-Star rounds of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (SoCC 2014), which reach a
star per component (every node linked to the component's smallest node) in a
logarithmic number of rounds.  Every round is a grouped minimum and a join on
the node key, so a node of huge degree is reduced map-side and split by
adaptive skew handling rather than collected.  Each round's edge table is
written as Parquet under the session's shared checkpoint folder and read back,
which keeps the plan short, computes the round once, and lets a lost
executor's work restart from the last written round.

Callers build edges as stars too: the members of one group are linked to the
group's smallest member, never pairwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import new_folder, remove_own_folder


def _undirected(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("u").alias("a"), F.col("v").alias("b")).unionByName(
        edges.select(F.col("v").alias("a"), F.col("u").alias("b"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node of its closed neighbourhood."""
    und = _undirected(edges)
    low = und.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    linked = und.where(F.col("b") > F.col("a")).join(low, "a")
    return linked.select(F.col("b").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    und = _undirected(edges).where(F.col("b") < F.col("a"))
    low = und.groupBy("a").agg(F.min("b").alias("m"))
    members = und.select("a", F.col("b").alias("x")).unionByName(low.select("a", F.col("a").alias("x")))
    linked = members.join(low, "a").where(F.col("x") != F.col("m"))
    return linked.select(F.col("x").alias("u"), F.col("m").alias("v")).distinct()


def _same(left: DataFrame, right: DataFrame) -> bool:
    """Equality of two edge sets (both distinct): same size and no edge of one missing from the other."""
    return left.count() == right.count() and left.join(right, ["u", "v"], "left_anti").isEmpty()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``(node, component, size)`` for every node: ``component`` is the smallest node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst`` (both
    nodes, undirected).  A node without edges is its own component of size 1.
    """
    spark = nodes.sparkSession
    work = new_folder(spark, "components")

    def written(df: DataFrame, step: int) -> DataFrame:
        path = f"{work}/round-{step}"
        df.write.parquet(path)
        return spark.read.parquet(path)

    current = written(
        edges.select(F.least("src", "dst").alias("v"), F.greatest("src", "dst").alias("u"))
        .where(F.col("u") != F.col("v"))
        .select("u", "v")
        .distinct(),
        0,
    )
    for step in range(1, max_rounds + 1):
        star = written(_small_star(_large_star(current)), step)
        if _same(star, current):
            break
        remove_own_folder(spark, f"{work}/round-{step - 1}")
        current = star
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    parent = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    labelled = nodes.select("node").distinct().join(parent, "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def star_edges(members: DataFrame, group: str, member: str) -> DataFrame:
    """Edges linking every member of a group to the group's smallest member (no pairwise edges).

    There may be as many groups as input rows, so both sides of the join are
    shuffled; Spark underestimates rows taken from parsed documents and would
    otherwise broadcast them all.
    """
    pairs = members.select(group, member).where(F.col(member).isNotNull()).distinct()
    low = pairs.groupBy(group).agg(F.min(member).alias("_low")).hint("merge")
    return pairs.join(low, group).where(F.col(member) != F.col("_low")).select(
        F.col(member).alias("src"), F.col("_low").alias("dst")
    )

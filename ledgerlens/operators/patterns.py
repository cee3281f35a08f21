"""Frequent ordered patterns of program calls, mined by growing prefixes.

Equal call sequences are counted once with a weight.  A pattern is extended by
every program that follows its first match in a sequence; what remains of the
sequence after that match is all that later steps need, so equal remainders are
merged again.  Only patterns that are frequent themselves are extended, which
loses none: a longer pattern never occurs more often than its beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import new_folder


def call_patterns(stage: DataFrame, one_in: int, sequence: str = "program_sequence") -> DataFrame:
    """``(pattern, length, transactions)`` of all ordered patterns that one in ``one_in`` rows contains.

    A row contains a pattern if its programs occur in this order, with others
    between them or not; it counts once.  Patterns have two or more programs,
    joined by ``>``, and any length.  Rows without a sequence count in the total.
    """
    spark, folder = stage.sparkSession, new_folder(stage.sparkSession, "patterns")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = stored(stage.groupBy(F.col(sequence).alias("rest")).agg(F.count(F.lit(1)).alias("weight")), "sequences")
    total = rows.agg(F.sum("weight")).first()[0] or 0
    level, length = rows.select(F.array().cast("array<string>").alias("pattern"), "rest", "weight"), 0
    found = spark.createDataFrame([], "pattern array<string>, transactions long")
    while not level.isEmpty():
        length += 1
        follow = level.select("pattern", "rest", "weight", F.explode(F.array_distinct("rest")).alias("next"))
        rest = F.slice("rest", F.array_position("rest", F.col("next")).cast("int") + 1, F.size("rest"))
        grown = follow.select(F.concat("pattern", F.array("next")).alias("pattern"), rest.alias("rest"), "weight")
        grown = stored(grown.groupBy("pattern", "rest").agg(F.sum("weight").alias("weight")), f"grown-{length}")
        support = grown.groupBy("pattern").agg(F.sum("weight").alias("transactions"))
        frequent = stored(support.where(F.col("transactions") * one_in >= total), f"frequent-{length}")
        if length > 1:
            found = found.unionByName(frequent)
        level = grown.where(F.size("rest") > 0).join(frequent.select("pattern"), "pattern", "left_semi")
    return found.select(F.array_join("pattern", ">").alias("pattern"), F.size("pattern").alias("length"), "transactions")

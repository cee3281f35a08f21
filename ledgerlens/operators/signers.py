"""What is known about signers over time: their past at each transaction, and how far a stolen key reaches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.sources.workspace import new_folder

DAY_SECONDS = 86400
# Before every slot.
ALWAYS = -(1 << 63)


def _signed(stage: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction and distinct signer."""
    return stage.select("id", *columns, F.explode(F.array_distinct("signers")).alias("signer")).where(F.col("signer").isNotNull())


def signer_history(stage: DataFrame) -> DataFrame:
    """For each transaction and signer, what the signer had done in earlier seconds.

    Columns: ``id, signer, prior_transactions, prior_programs, prior_failed,
    seconds_since_last``.  A transaction without a time has no past and is in no
    other's past.

    A signer's rows are first reduced to one per second.  Running sums go over
    the seconds of a day and over the days, so a signer of a third of all rows
    never needs more than 86,400 rows in one task.  A program counts in the
    second of its first use.
    """
    rows = _signed(stage, "blockTime", "executing_account", "failed")
    timed = rows.where(F.col("blockTime").isNotNull())
    first = timed.groupBy("signer", "executing_account").agg(F.min("blockTime").alias("blockTime"))
    events = timed.select(
        "signer", "blockTime", F.lit(1).alias("transactions"), F.col("failed").cast("int").alias("failed")
    ).unionByName(first.select("signer", "blockTime", F.lit(1).alias("programs")), allowMissingColumns=True)
    sums = ["transactions", "programs", "failed"]
    seconds = events.groupBy("signer", "blockTime").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    seconds = seconds.withColumn("day", F.floor(F.col("blockTime") / DAY_SECONDS))
    days = seconds.groupBy("signer", "day").agg(*[F.sum(c).alias(c) for c in sums], F.max("blockTime").alias("blockTime"))

    def before(order: Window, name: str) -> list:
        earlier = order.rowsBetween(Window.unboundedPreceding, -1)
        return [*[F.sum(c).over(earlier).alias(f"{name}_{c}") for c in sums], F.max("blockTime").over(earlier).alias(f"{name}_time")]

    by_second = Window.partitionBy("signer", "day").orderBy("blockTime")
    by_day = Window.partitionBy("signer").orderBy("day")
    past = seconds.select("signer", "day", "blockTime", *before(by_second, "today")).join(
        days.select("signer", "day", *before(by_day, "earlier")), ["signer", "day"]
    )
    known = rows.select("id", "signer", "blockTime").join(past, ["signer", "blockTime"], "left")

    def total(name: str):
        return F.coalesce(f"today_{name}", F.lit(0)) + F.coalesce(f"earlier_{name}", F.lit(0))

    return known.select(
        "id",
        "signer",
        total("transactions").alias("prior_transactions"),
        total("programs").alias("prior_programs"),
        total("failed").alias("prior_failed"),
        (F.col("blockTime") - F.coalesce("today_time", "earlier_time")).alias("seconds_since_last"),
    )


def busiest_signer(stage: DataFrame) -> str | None:
    """The signer of the most transactions, the smallest of several; None without signers."""
    counts = _signed(stage).groupBy("signer").agg(F.count(F.lit(1)).alias("transactions"))
    top = counts.orderBy(F.desc("transactions"), "signer").first()
    return top and top.signer


def signer_exposure(stage: DataFrame, source: str) -> DataFrame:
    """``(signer, exposed_slot)``: everyone whom a key stolen from ``source`` could have reached, and since when.

    A transaction passes exposure from any signer exposed in its slot or earlier
    to all its signers.  ``source`` is exposed from the start and not returned;
    transactions without a slot pass nothing on.

    Each step follows only signers whose slot just became known or earlier, and
    only through transactions that their former slot did not cover.  So every
    pair of signer and transaction is followed once at most, whatever the number
    of steps.  Steps are written to the shared folder, which keeps plans short and
    lets lost work restart from the last one.
    """
    spark, folder = stage.sparkSession, new_folder(stage.sparkSession, "exposure")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    signed = stored(_signed(stage, "slot").where(F.col("slot").isNotNull()), "signed")
    # since: exposed from this slot on; until: the slot known one step earlier.
    start = spark.range(1).select(F.lit(source).alias("signer"), F.lit(ALWAYS).alias("since"), F.lit(None).cast("long").alias("until"))
    reached, step = stored(start, "step-0"), 0
    while not (new := reached.where(F.col("until").isNull() | (F.col("since") < F.col("until")))).isEmpty():
        step += 1
        uncovered = (F.col("slot") >= F.col("since")) & (F.col("until").isNull() | (F.col("slot") < F.col("until")))
        passing = signed.join(new, "signer").where(uncovered).select("id").distinct()
        offered = signed.join(passing, "id", "left_semi").groupBy("signer").agg(F.min("slot").alias("offer"))
        known = reached.select("signer", F.col("since").alias("until")).join(offered, "signer", "full_outer")
        reached = stored(known.select("signer", F.least("until", "offer").alias("since"), "until"), f"step-{step}")
    return reached.where(F.col("signer") != source).select("signer", F.col("since").alias("exposed_slot"))

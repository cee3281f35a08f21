"""Who owned each collectible token, read from the token balances that transactions leave behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.documents import FIRST_SIGNATURE, SLOT, field
from ledgerlens.operators.normalize import parse_documents

# Slots whose transactions of one token are put in order by one task: about half an hour of the ledger.
SPAN_SLOTS = 4096


def token_owners(landed: DataFrame) -> DataFrame:
    """``(mint, id, slot, owner)``: who held each token after each landed transaction, whatever its age.

    The holder is the first entry of ``meta.postTokenBalances`` with an owner and
    an amount above zero.  Documents without a signature or slot take no part.
    Of several deliveries of a transaction, the smallest ``(batch_id, seq)`` that
    names a holder counts.
    """
    documents = parse_documents(landed.select("batch_id", "seq", "doc")).where("_is_object")
    entries = documents.select(
        "batch_id",
        "seq",
        field(F.col("_document"), FIRST_SIGNATURE, "string").alias("id"),
        field(F.col("_document"), SLOT, "bigint").alias("slot"),
        F.posexplode(field(F.col("_document"), "$.meta.postTokenBalances", "array<variant>")).alias("position", "entry"),
    )
    held = entries.select(
        field(F.col("entry"), "$.mint", "string").alias("mint"),
        "id",
        F.struct("batch_id", "seq", "position", "slot", field(F.col("entry"), "$.owner", "string").alias("owner")).alias("delivery"),
        field(F.col("entry"), "$.uiTokenAmount.amount", "decimal(38,0)").alias("amount"),
    )
    known = held.where((F.col("amount") > 0) & F.expr("mint IS NOT NULL AND id IS NOT NULL"))
    known = known.where("delivery.slot IS NOT NULL AND delivery.owner IS NOT NULL")
    first = known.groupBy("mint", "id").agg(F.min("delivery").alias("delivery"))
    return first.select("mint", "id", "delivery.slot", "delivery.owner")


def ownership_periods(owners: DataFrame, span_slots: int = SPAN_SLOTS) -> DataFrame:
    """``(mint, period, owner, from_slot, to_slot, transactions)``: each token's owners, one after another.

    Transactions follow each other by slot, then id; neighbours with the same
    owner form one period, numbered from 0 for each token.  A period ends where
    the next one starts; that of the current owner has no end.  An owner who
    returns begins a new period.

    A token that many transactions touch is cut into spans of ``span_slots``
    slots.  Each span finds its own runs of equal owners, and only one row a span
    (how many runs, first and last owner) is needed to number them all.
    """
    order = Window.partitionBy("mint", "span").orderBy("slot", "id")
    spanned = owners.withColumn("span", F.floor(F.col("slot") / span_slots))
    changed = F.coalesce(F.lag("owner").over(order) != F.col("owner"), F.lit(True)).cast("bigint")
    numbered = spanned.withColumn("changed", changed).withColumn(
        "run", F.sum("changed").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = numbered.groupBy("mint", "span", "run").agg(
        F.min("owner").alias("owner"), F.min("slot").alias("slot"), F.count(F.lit(1)).alias("transactions")
    )

    spans = runs.groupBy("mint", "span").agg(
        F.max("run").alias("runs"), F.min_by("owner", "run").alias("first"), F.max_by("owner", "run").alias("last")
    )
    in_time = Window.partitionBy("mint").orderBy("span")
    # 1 where a span's first run goes on with the owner of the span before.
    goes_on = F.coalesce(F.lag("last").over(in_time) == F.col("first"), F.lit(False)).cast("bigint")
    earlier = F.sum(F.col("runs") - F.col("goes_on")).over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    starts = spans.withColumn("goes_on", goes_on).select(
        "mint", "span", (F.coalesce(earlier, F.lit(0)) - F.col("goes_on") - 1).alias("before")
    )

    period = F.col("before") + F.col("run")
    own = F.struct(
        period.alias("period"), "owner", F.col("slot").alias("from_slot"), F.lit(None).cast("bigint").alias("to_slot"), "transactions"
    )
    # Each run's slot is also told to the period before its own; the smallest one is where that period ends.
    end_of_previous = F.struct(
        (period - 1).alias("period"),
        F.lit(None).cast("string").alias("owner"),
        F.lit(None).cast("bigint").alias("from_slot"),
        F.col("slot").alias("to_slot"),
        F.lit(0).cast("bigint").alias("transactions"),
    )
    placed = runs.join(starts, ["mint", "span"])
    told = placed.select("mint", F.inline(F.array(own, end_of_previous)))
    return told.where("period >= 0").groupBy("mint", "period").agg(
        F.min("owner").alias("owner"),
        F.min("from_slot").alias("from_slot"),
        F.min("to_slot").alias("to_slot"),
        F.sum("transactions").alias("transactions"),
    )

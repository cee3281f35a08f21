"""Raw log to stage: key checks, first-arrival deduplication and retyping.

Stage holds one row per transaction id, taken from the delivery with the
smallest ``(batch_id, seq)``.  Deduplication is a grouped ``min`` over a struct
led by the arrival order, so every task pre-aggregates its own rows before the
shuffle and an id delivered millions of times never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.documents import field, parse_json_text
from ledgerlens.functions.ledger import fee_from_meta, signers_from_text
from ledgerlens.operators.normalize import RAW_COLUMNS


def stored_raw_rows(raw_table: DataFrame) -> DataFrame:
    """Rows of a stored raw log whose signers are in database text form ``{A,B}``, as lists."""
    return raw_table.select(
        *[signers_from_text(F.col(c)).alias(c) if c == "signers" else F.col(c) for c in RAW_COLUMNS]
    )


def rejection_reason():
    """``null_id`` when the id is null, else ``null_program`` when the program is null, else null."""
    return F.when(F.col("id").isNull(), F.lit("null_id")).when(
        F.col("executing_account").isNull(), F.lit("null_program")
    )


def accepted_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that may enter stage: non-null id and program."""
    return raw.where(F.col("id").isNotNull() & F.col("executing_account").isNotNull())


def rejected_rows(raw: DataFrame) -> DataFrame:
    """Raw rows that cannot enter stage, with the reason; repeats stay repeated."""
    return raw.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())


def first_wins(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per ``id``: the values of ``columns`` from the smallest ``(batch_id, seq)``.

    Later arrivals lose even when their payload differs.  Ties on
    ``(batch_id, seq)`` are whole-row copies; the remaining columns break them
    deterministically.
    """
    rest = [c for c in columns if c not in ("id", "batch_id", "seq")]
    winner = F.min(F.struct("batch_id", "seq", *rest)).alias("_first")
    return rows.groupBy("id").agg(winner).select("id", "_first.*")


def stage_rows(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Stage over raw rows: accepted rows deduplicated by first arrival.

    ``columns`` are the raw (or derived) columns the caller needs; keeping the
    list short keeps the payloads out of the shuffle.  ``fee`` may be named and
    is derived from ``meta`` before deduplication.
    """
    acc = accepted_rows(raw)
    if "fee" in columns:
        acc = acc.withColumn("fee", fee_from_meta(F.col("meta")))
    return first_wins(acc, columns)


def stage_projection(raw_table: DataFrame) -> DataFrame:
    """Stored raw rows retyped for stage: signer text to a list and JSON payloads read by path.

    ``fee`` is ``meta.fee`` as a long, ``signature_count`` the number of
    signatures and ``program_index`` the first instruction's ``programIdIndex``
    in the transaction JSON.  Repeated rows stay repeated.
    """
    parsed = raw_table.select(
        "seq",
        "id",
        signers_from_text(F.col("signers")).alias("signers"),
        fee_from_meta(F.col("meta")).alias("fee"),
        parse_json_text(F.col("transaction")).alias("_tx"),
    )
    tx = F.col("_tx")
    count = F.size(field(tx, "$.signatures", "array<variant>"))
    return parsed.select(
        "seq",
        "id",
        "signers",
        "fee",
        F.when(count >= 0, count).cast("int").alias("signature_count"),
        field(tx, "$.message.instructions[0].programIdIndex", "int").alias("program_index"),
    )

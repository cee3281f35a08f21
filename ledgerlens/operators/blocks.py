"""Ethereum blocks to raw-log rows, in the columns that every ledger's store has."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.documents import field, utc_date
from ledgerlens.functions.ledger import DEFAULT_AS_OF, retention_cutoff
from ledgerlens.operators.normalize import RAW_COLUMNS, ingest_time, parse_documents


def quantity(text: Column) -> Column:
    """The number that a ``0x`` hexadecimal text stands for; null for any other text and beyond 63 bits."""
    digits = F.when(text.rlike("^0x[0-9a-fA-F]{1,16}$"), F.substring(text, 3, 16))
    return F.conv(digits, 16, 10).try_cast("bigint")


def normalize_blocks(landed: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF, ingested_at=None) -> DataFrame:
    """Raw-log rows of landed blocks ``(batch_id, doc)``: one per transaction of each block.

    A transaction takes its time and slot from its block's ``timestamp`` and
    ``number``.  Its hash is the ``id``, its sender the only signer and the
    account it is sent to the program called; a contract creation has none.
    ``seq`` is its place in the batch.  Blocks without a time or from before the
    retention cutoff of ``as_of`` are dropped.
    """
    block = F.col("_document")
    blocks = parse_documents(landed.select("batch_id", "doc")).where("_is_object").select(
        "batch_id",
        quantity(field(block, "$.number", "string")).alias("slot"),
        quantity(field(block, "$.timestamp", "string")).alias("blockTime"),
        field(block, "$.transactions", "array<variant>").alias("transactions"),
    )
    kept = blocks.where(F.col("blockTime") >= F.lit(retention_cutoff(as_of)))
    entries = kept.select("batch_id", "slot", "blockTime", F.explode("transactions").alias("entry"))
    entry = F.col("entry")
    return entries.select(
        field(entry, "$.hash", "string").alias("id"),
        F.lit(None).cast("string").alias("meta"),
        F.to_json(entry).alias("transaction"),
        utc_date(F.col("blockTime")).alias("blockDate"),
        field(entry, "$.to", "string").alias("executing_account"),
        F.array_compact(F.array(field(entry, "$.from", "string"))).alias("signers"),
        ingest_time(ingested_at).alias("sys_insertdatetime"),
        field(entry, "$.seq", "bigint").alias("seq"),
        "batch_id",
        "slot",
        "blockTime",
    ).select(*RAW_COLUMNS)

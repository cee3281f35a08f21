"""The ledger's derived tables, built from a folder of stored tables.

``raw_rows`` is the full raw log: the stored ``raw_transaction`` history plus
the normalized landed documents.  ``stage`` deduplicates it by first arrival,
carrying only the columns a report needs so payloads stay out of the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.documents import (
    balance_changes,
    balances_after,
    called_programs,
    failure_cause,
    instruction_calls,
    program_sequence,
)
from ledgerlens.functions.ledger import DEFAULT_AS_OF, WEEK_DAYS, as_date, failed_from_meta, fee_from_meta
from ledgerlens.operators.normalize import RAW_COLUMNS, normalize_documents
from ledgerlens.operators.stage import accepted_rows, first_wins, stored_raw_rows
from ledgerlens.sources.tables import read_table


def landed_raw_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, ingested_at=None, keep=("batch_id", "seq")) -> DataFrame:
    """Raw-log rows of the landed documents (retention applied at ``as_of``)."""
    return normalize_documents(read_table(spark, folder, "landed_transactions"), as_of, ingested_at, keep=keep)


def raw_rows(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF, ingested_at=None) -> DataFrame:
    """The stored raw history (signers as lists) plus the landed documents' raw rows."""
    history = stored_raw_rows(read_table(spark, folder, "raw_transaction"))
    landed = landed_raw_rows(spark, folder, as_of, ingested_at)
    return history.select(*RAW_COLUMNS).unionByName(landed.select(*RAW_COLUMNS))


def week_window(as_of=DEFAULT_AS_OF, days: int = WEEK_DAYS):
    """Rows dated from ``as_of - days`` on, ``as_of`` excluded (no upper bound)."""
    start = as_date(as_of) - dt.timedelta(days=days)
    return (F.col("blockDate") >= F.lit(start)) & (F.col("blockDate") != F.lit(as_date(as_of)))


# Derived stage columns, computed from the winning row before deduplication.
_DERIVED = {
    "fee": lambda: fee_from_meta(F.col("meta")),
    "failed": lambda: failed_from_meta(F.col("meta")),
    "called_programs": lambda: called_programs(F.col("transaction")),
    "program_sequence": lambda: program_sequence(F.col("transaction")),
    "balances": lambda: balances_after(F.col("transaction"), F.col("meta")),
    "balance_changes": lambda: balance_changes(F.col("transaction"), F.col("meta")),
    "failure": lambda: F.when(failed_from_meta(F.col("meta")), failure_cause(F.col("transaction"), F.col("meta"))),
    "calls": lambda: instruction_calls(F.col("transaction"), F.col("meta")),
}


def stage(spark: SparkSession, folder: str, columns: list[str], as_of=DEFAULT_AS_OF, where: Column | None = None) -> DataFrame:
    """Stage with ``id`` and the requested columns: one row per id, first arrival wins.

    ``fee`` (``meta.fee`` as a long), ``failed`` (``meta.err`` set),
    ``called_programs`` and ``program_sequence`` (those of all instructions),
    ``balances``, ``balance_changes``, ``calls`` and ``failure`` (null unless
    failed) may be requested besides the raw columns.  With ``where`` (a condition
    on raw columns, such as a date window) only stage rows meeting it are
    returned; deliveries that do not meet it are deduplicated too but carry no
    other values through the shuffle.
    """
    rows = accepted_rows(raw_rows(spark, folder, as_of))
    for name in columns:
        if name in _DERIVED:
            rows = rows.withColumn(name, _DERIVED[name]())
    if where is None:
        return first_wins(rows, list(columns))
    rows = rows.withColumn("_inside", where)
    carried = [F.when(F.col("_inside"), F.col(name)).alias(name) for name in columns]
    winners = first_wins(rows.select("id", "batch_id", "seq", "_inside", *carried), ["_inside", *columns])
    return winners.where("_inside").drop("_inside")

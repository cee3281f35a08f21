"""Reading the ledger tables of a folder holding one Parquet dataset per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Tables of a ledger folder.
LEDGER_TABLES = (
    "addresses",
    "rpc_responses",
    "landed_transactions",
    "tx_topic",
    "raw_transaction",
    "agg_weekly_users",
    "agg_transaction_per_program",
)


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder`` (``<folder>/<name>.parquet``)."""
    return spark.read.parquet(table_path(folder, name))

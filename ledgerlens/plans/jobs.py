"""The ledger's transform, load and end-to-end jobs over a folder of stored tables.

Each function takes ``(spark, folder)``, writes its tables into a fresh
``LedgerStore`` under the session's shared checkpoint folder and returns the
table the job is about, read back from storage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DEFAULT_AS_OF, as_date
from ledgerlens.operators.normalize import RAW_COLUMNS, corrupt_documents, normalize_documents
from ledgerlens.operators.stage import stored_raw_rows
from ledgerlens.plans.extract import extract_job
from ledgerlens.plans.pipeline import SOLANA, transform_and_load
from ledgerlens.plans.store import LedgerStore, batch_ids, run_together
from ledgerlens.plans.withdrawal import withdraw_batch, withdrawn_transactions
from ledgerlens.sources.landing import read_landed_table
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.sources.workspace import new_folder

STAGE_COLUMNS = ["id", "blockTime", "slot", "blockDate", "executing_account", "signers", "fee", "batch_id", "seq"]


def transform(store: LedgerStore, landed: DataFrame, batches: list[int], as_of=DEFAULT_AS_OF, ingested_at=None) -> DataFrame:
    """Normalize landed documents of ``batches`` into the store's raw table; quarantine the rest.

    Returns the raw rows of those batches, read back from storage.
    """
    store.quarantine_documents(corrupt_documents(landed), batches)
    return store.append_raw(normalize_documents(landed, as_of, ingested_at), batches)


def new_store(spark: SparkSession, folder: str, with_baseline: bool = True) -> LedgerStore:
    store = LedgerStore(spark, new_folder(spark, "ledger"))
    if with_baseline:
        store.initialize(
            weekly=read_table(spark, folder, "agg_weekly_users"),
            programs=read_table(spark, folder, "agg_transaction_per_program"),
        )
    return store


def transform_job(spark: SparkSession, folder: str) -> DataFrame:
    """Landed documents (declared schema) to raw-log rows, stored one folder per batch."""
    landed = read_landed_table(spark, table_path(folder, "landed_transactions"))
    store = new_store(spark, folder, with_baseline=False)
    return transform(store, landed, batch_ids(landed)).select(*RAW_COLUMNS)


def load_all(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> LedgerStore:
    """Load the stored raw history and the landed documents into a fresh store in one load."""
    store = new_store(spark, folder)
    landed = read_landed_table(spark, table_path(folder, "landed_transactions"))
    history = stored_raw_rows(read_table(spark, folder, "raw_transaction"))
    batches = sorted(set(batch_ids(landed)) | set(batch_ids(history)))
    rows = history.select(*RAW_COLUMNS).unionByName(normalize_documents(landed, as_of).select(*RAW_COLUMNS))
    run_together(
        partial(store.quarantine_documents, corrupt_documents(landed), batches),
        partial(store.load, rows, batches, load_id=max(batches), as_of=as_date(as_of)),
    )
    return store


def load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Append raw rows, reject rows without keys, stage first arrivals and refresh both aggregates; returns stage."""
    return load_all(spark, folder).stage_rows().select(*STAGE_COLUMNS)


def ledger_etl_job(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Addresses to aggregates: fetch (answered from the recorded responses), land, transform and load.

    The store starts from the stored raw history and aggregate snapshots; the
    fetched documents arrive as the next batch.  Fetched documents carry no
    arrival order, so ``seq`` is a hash of the document: arbitrary, but the
    same on every rerun, which keeps the load replay-safe.  Returns the
    per-program transaction table after the load.
    """
    store = new_store(spark, folder)
    history = stored_raw_rows(read_table(spark, folder, "raw_transaction"))
    history_batches = batch_ids(history)
    if history_batches:
        store.load(history, history_batches, load_id=max(history_batches))
    batch = max(history_batches, default=0) + 1
    landed = extract_job(spark, folder, as_of=as_of, batch_id=batch)
    docs = landed.select(
        "batch_id",
        F.xxhash64("doc").alias("seq"),
        "run_date",
        F.lit(None).cast("string").alias("address"),
        "doc",
    )
    transform_and_load(SOLANA, store, docs, [batch], as_of)
    return store.programs()


def load_in_parts(spark: SparkSession, folder: str, as_of=DEFAULT_AS_OF) -> tuple[LedgerStore, list[int]]:
    """``load_all`` as two loads: the raw history as part 0 of its batches, landed documents as part 1 of theirs.

    Returns the store and the landed batches, which can then be withdrawn without touching the history.
    """
    store = new_store(spark, folder)
    history = stored_raw_rows(read_table(spark, folder, "raw_transaction"))
    landed = read_landed_table(spark, table_path(folder, "landed_transactions"))
    earlier, batches = batch_ids(history), batch_ids(landed)
    if earlier:
        store.load(history, earlier, load_id=0)
    if batches:
        store.quarantine_documents(corrupt_documents(landed), batches, part=1)
        after = [(max(earlier + batches), as_date(as_of))]
        store.load(normalize_documents(landed, as_of), batches, load_id=1, weekly_after=after, part=1)
    return store, batches


def withdraw_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Take the first landed batch out of a loaded store; returns its stage transactions and what took over."""
    store, batches = load_in_parts(spark, folder)
    if batches:
        withdraw_batch(store, min(batches), load_id=2, part=1)
    return withdrawn_transactions(store, 2)

"""Stream jobs over a ledger folder: each function takes ``(spark, folder)``.

The landed documents and the topic records of the folder are read as file
streams with ``availableNow`` triggers, processed to the end, and the job's
table is returned read back from storage.  Checkpoints and outputs live in
fresh folders under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators.normalize import RAW_COLUMNS
from ledgerlens.operators.stage import stored_raw_rows
from ledgerlens.plans.jobs import new_store
from ledgerlens.plans.store import LedgerStore, batch_ids
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.sources.workspace import new_folder
from ledgerlens.streaming import ingest, sessions
from ledgerlens.streaming import topic as T
from ledgerlens.streaming.topic_load import TopicStore, start_topic_load


def bootstrap_history(spark: SparkSession, folder: str, store: LedgerStore) -> None:
    """Load the stored raw history into the store (stage and program counts), without a weekly row."""
    history = stored_raw_rows(read_table(spark, folder, "raw_transaction"))
    batches = batch_ids(history)
    if batches:
        store.load(history, batches, load_id=max(batches))


def ingested_store(spark: SparkSession, folder: str) -> LedgerStore:
    """A store started from the stored history and snapshots, then fed the landed batches as a stream."""
    store = new_store(spark, folder)
    bootstrap_history(spark, folder, store)
    ingest.run_ingest(spark, table_path(folder, "landed_transactions"), store, new_folder(spark, "checkpoint"))
    return store


def stream_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """The raw log built by streaming the landed documents through normalization."""
    store = LedgerStore(spark, new_folder(spark, "ledger"))
    ingest.run_ingest(spark, table_path(folder, "landed_transactions"), store, new_folder(spark, "checkpoint"), load=False)
    return store.raw().select(*RAW_COLUMNS)


def stream_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Stage after streaming every landed batch on top of the stored history."""
    return ingested_store(spark, folder).stage_rows().select(
        "id", "batch_id", "seq", "slot", "blockDate", "executing_account", "fee"
    )


def stream_weekly_users(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly active-signer table after a refresh per streamed batch."""
    return ingested_store(spark, folder).weekly()


def stream_ingest_job(spark: SparkSession, folder: str) -> DataFrame:
    """The per-program transaction table after streaming every landed batch."""
    return ingested_store(spark, folder).programs()


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return T.topic_file_stream(spark, table_path(folder, "tx_topic"))


def topic_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Published records (key = transaction id, value = normalized row) of the valid topic records."""
    published, dead = new_folder(spark, "published"), new_folder(spark, "dead_letter")
    T.run(T.start_topic_transform(_topic(spark, folder), published, dead, new_folder(spark, "checkpoint")))
    return T.read_epochs(spark, published, T.PUBLISHED_SCHEMA).select(
        "partition", "offset", "out_key", "id", "blockTime", "blockDate", "executing_account", "signers"
    )


def topic_dead_letter(spark: SparkSession, folder: str) -> DataFrame:
    """Topic records that cannot become stage rows, with the reason."""
    dead = new_folder(spark, "dead_letter")
    T.run(T.start_dead_letter(_topic(spark, folder), dead, new_folder(spark, "checkpoint")))
    return T.read_epochs(spark, dead, T.DEAD_LETTER_SCHEMA).select("partition", "offset", "reason")


def topic_dedupe_stream(spark: SparkSession, folder: str) -> DataFrame:
    """First valid record per transaction id of the topic."""
    winners = new_folder(spark, "winners")
    T.run(T.start_topic_dedupe(_topic(spark, folder), winners, new_folder(spark, "checkpoint")))
    return T.read_winners(spark, winners).select("id", "partition", "offset", "slot")


def stream_daily_program_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per block date and program from the topic, first record per id."""
    winners, counts = new_folder(spark, "winners"), new_folder(spark, "daily_counts")
    T.run(T.start_daily_program_counts(_topic(spark, folder), winners, counts, new_folder(spark, "checkpoint")))
    return T.read_daily_program_counts(spark, counts)


def stream_hourly_topic_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Records, valid records and distinct ids per hour of record time."""
    log = new_folder(spark, "hourly")
    T.run(T.start_hourly_volume(_topic(spark, folder), log, new_folder(spark, "checkpoint")))
    return T.read_hourly_volume(spark, log)


def topic_load_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stage after loading the topic on top of the stored history, without landing files in between."""
    store = TopicStore(spark, new_folder(spark, "topic-ledger"))
    store.start_from(
        stored_raw_rows(read_table(spark, folder, "raw_transaction")),
        read_table(spark, folder, "agg_weekly_users"),
        read_table(spark, folder, "agg_transaction_per_program"),
    )
    T.run(start_topic_load(_topic(spark, folder), store, new_folder(spark, "checkpoint")))
    return store.stage()


def signer_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every signer's sessions of activity on the topic."""
    root = new_folder(spark, "sessions")
    T.run(sessions.start_sessions(_topic(spark, folder), root, new_folder(spark, "checkpoint")))
    return sessions.read_sessions(spark, root)

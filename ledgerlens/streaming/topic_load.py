"""Load the message topic straight into stored tables, on top of an earlier history.

Tables under the store's root, each written in one folder per micro-batch:

- ``raw``: every valid record, redeliveries included;
- ``rejected``: records that cannot become stage rows, with the reason;
- ``stage``: the first record of every id (``first_records``); ids of the
  history keep their row whatever the topic brings;
- ``counts``: stage transactions per program; ``weekly``: the weekly active
  signers.  Both are full snapshots that a micro-batch derives from earlier ones.

A restart or a replay therefore changes no table, and neither does the way in
which records are divided into micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.ledger import DEFAULT_AS_OF, fee_from_meta
from ledgerlens.operators import metrics as M
from ledgerlens.operators.stage import accepted_rows, first_wins
from ledgerlens.plans.ledger import week_window
from ledgerlens.streaming.first_records import HISTORY, VALUES, FirstRecords
from ledgerlens.streaming.topic import DEAD_LETTER_SCHEMA, NORMALIZED_COLUMNS, decoded_records, read_epochs, start_epochs, write_epoch

RAW_SCHEMA = (
    "partition INT, offset BIGINT, id STRING, blockTime BIGINT, blockDate DATE, executing_account STRING, "
    "signers ARRAY<STRING>, epoch BIGINT"
)
COUNTS_SCHEMA = "program_called STRING, transaction_count BIGINT, epoch BIGINT"
WEEKLY_SCHEMA = "week_start_date DATE, distinct_payers BIGINT, epoch BIGINT"


class TopicStore:
    """Stored tables of a loaded topic under ``root``."""

    def __init__(self, spark: SparkSession, root: str, as_of=DEFAULT_AS_OF):
        self.spark, self.root, self.as_of = spark, root, as_of
        self.first = FirstRecords(spark, f"{root}/stage")

    def _latest(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        snapshots = read_epochs(self.spark, f"{self.root}/{table}", schema)
        if before is not None:
            snapshots = snapshots.where(F.col("epoch") < before)
        return snapshots.join(snapshots.agg(F.max("epoch").alias("epoch")), "epoch", "left_semi").drop("epoch")

    def start_from(self, history: DataFrame, weekly: DataFrame, programs: DataFrame) -> None:
        """Begin with a stored raw log (signers as lists) and two stored aggregates; doing so again changes nothing."""
        rows = accepted_rows(history).withColumn("fee", fee_from_meta(F.col("meta")))
        self.first.start_from(first_wins(rows, VALUES))
        write_epoch(M.transactions_per_program(self.first.current(HISTORY)), f"{self.root}/counts", HISTORY)
        write_epoch(programs.select("program_called", F.col("transaction_count").cast("long")), f"{self.root}/baseline", HISTORY)
        self._write_weekly(weekly, HISTORY)

    def _write_weekly(self, stored: DataFrame, epoch: int) -> None:
        """A weekly snapshot with the row of the reporting day counted over current stage."""
        window = self.first.current(epoch).where(week_window(self.as_of)).select("blockDate", "signers")
        row = M.weekly_active_signers(window, self.as_of)
        write_epoch(M.upsert(stored, row, "week_start_date"), f"{self.root}/weekly", epoch)

    def load(self, decoded: DataFrame, epoch: int) -> None:
        """Take in the decoded records of micro-batch ``epoch``."""
        write_epoch(decoded.where("valid").select("partition", "offset", *NORMALIZED_COLUMNS), f"{self.root}/raw", epoch)
        usable = F.col("reason").isNull()
        write_epoch(decoded.where(~usable).select("partition", "offset", "reason"), f"{self.root}/rejected", epoch)
        changes = self.first.update(decoded.where(usable), epoch)
        added = changes.select(F.col("executing_account").alias("program_called"), F.lit(1).alias("transaction_count"))
        removed = changes.where(F.col("old_offset").isNotNull()).select(
            F.col("old_executing_account").alias("program_called"), F.lit(-1).alias("transaction_count")
        )
        counts = self._latest("counts", COUNTS_SCHEMA, epoch).unionByName(added).unionByName(removed)
        counts = counts.groupBy("program_called").agg(F.sum("transaction_count").alias("transaction_count"))
        write_epoch(counts.where(F.col("transaction_count") > 0), f"{self.root}/counts", epoch)
        self._write_weekly(self._latest("weekly", WEEKLY_SCHEMA, epoch), epoch)

    def raw(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/raw", RAW_SCHEMA).drop("epoch")

    def rejected(self) -> DataFrame:
        return read_epochs(self.spark, f"{self.root}/rejected", DEAD_LETTER_SCHEMA).drop("epoch")

    def stage(self) -> DataFrame:
        """One row per id; rows of the history have neither partition nor offset."""
        return self.first.current().select(
            "id", "blockTime", "slot", "blockDate", "executing_account", "signers", "fee", "partition", "offset"
        )

    def weekly(self) -> DataFrame:
        return self._latest("weekly", WEEKLY_SCHEMA)

    def programs(self) -> DataFrame:
        """Transactions per program over stage; programs that stage lacks keep their stored count."""
        stored = read_epochs(self.spark, f"{self.root}/baseline", COUNTS_SCHEMA).drop("epoch")
        return M.upsert(stored, self._latest("counts", COUNTS_SCHEMA), "program_called")


def start_topic_load(records: DataFrame, store: TopicStore, checkpoint: str) -> StreamingQuery:
    """Load everything that the topic stream holds into ``store``, checkpointed at ``checkpoint``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        decoded = batch.persist()
        try:
            store.load(decoded, epoch)
        finally:
            decoded.unpersist()

    return start_epochs(decoded_records(records, store.as_of), handle, checkpoint)

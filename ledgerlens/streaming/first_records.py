"""The first record of every transaction id on the topic, kept as a log of changes.

The record with the smallest ``(timestamp, partition, offset)`` wins, even if it
arrives after others.  Every micro-batch writes the ids whose first record is
new, together with what it replaces, into its own folder and reads only earlier
folders, so a replayed micro-batch writes the same rows again.  Ids are never
forgotten; a micro-batch looks up only those that it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.streaming.topic import read_epochs, write_epoch

ORDER = ["from_topic", "timestamp", "partition", "offset"]
VALUES = ["blockTime", "slot", "blockDate", "executing_account", "signers", "fee"]
REPLACED = ["partition", "offset", "executing_account", "signers"]
SCHEMA = (
    "id STRING, from_topic BOOLEAN, timestamp TIMESTAMP, partition INT, offset BIGINT, blockTime BIGINT, slot BIGINT, "
    "blockDate DATE, executing_account STRING, signers ARRAY<STRING>, fee BIGINT, old_partition INT, old_offset BIGINT, "
    "old_executing_account STRING, old_signers ARRAY<STRING>, epoch BIGINT"
)
# Epoch of the rows that a log starts from.
HISTORY = -1


class FirstRecords:
    """The change log under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _log(self, through: int | None = None) -> DataFrame:
        log = read_epochs(self.spark, self.path, SCHEMA)
        return log if through is None else log.where(F.col("epoch") <= through)

    def start_from(self, rows: DataFrame) -> None:
        """Begin with rows, one per id with ``VALUES``, that no record of the topic ever replaces."""
        nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("timestamp", "timestamp"), ("partition", "int"), ("offset", "long"))]
        write_epoch(rows.select("id", F.lit(False).alias("from_topic"), *nothing, *VALUES), self.path, HISTORY)

    def update(self, records: DataFrame, epoch: int) -> DataFrame:
        """Take in the decoded records of a micro-batch; returns the changes it made, read back."""
        place = F.struct(*ORDER, *VALUES)
        first = records.withColumn("from_topic", F.lit(True)).groupBy("id").agg(F.min(place).alias("new"))
        known = self._log(epoch - 1).join(first.select("id"), "id", "left_semi").groupBy("id").agg(F.min(place).alias("old"))
        changed = first.join(known, "id", "left").where(F.col("old").isNull() | (F.col("new") < F.col("old")))
        replaced = [F.col(f"old.{name}").alias(f"old_{name}") for name in REPLACED]
        write_epoch(changed.select("id", "new.*", *replaced), self.path, epoch)
        return self._log().where(F.col("epoch") == epoch)

    def current(self, through: int | None = None) -> DataFrame:
        """One row per id: its first record after micro-batch ``through`` (by default, after all)."""
        log = self._log(through)
        replaced = log.where(F.col("old_offset").isNotNull()).select(
            F.col("old_partition").alias("partition"), F.col("old_offset").alias("offset")
        )
        return log.join(replaced, ["partition", "offset"], "left_anti").select("id", *ORDER, *VALUES)

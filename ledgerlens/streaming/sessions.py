"""Sessions of activity per signer, kept current as topic records arrive.

A session ends when a signer is silent for more than 24 hours.  A micro-batch
finds the signers whose transactions changed and works out their sessions again
from all their transactions, so a record of any age reaches its session, joins
two or moves a start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.ledger import DEFAULT_AS_OF
from ledgerlens.streaming.first_records import FirstRecords
from ledgerlens.streaming.topic import decoded_records, read_epochs, start_epochs, write_epoch

SILENCE_HOURS = 24
SESSIONS_SCHEMA = (
    "signer STRING, session_start TIMESTAMP, session_end TIMESTAMP, transactions BIGINT, programs BIGINT, epoch BIGINT"
)


def signer_sessions(activity: DataFrame) -> DataFrame:
    """``(signer, session_start, session_end, transactions, programs)`` from ``(signer, timestamp, program)``.

    Transactions of one UTC day always share a session, so each signer's rows are
    first reduced to one per day, and only those are put in order.
    """
    micros = F.unix_micros("timestamp")
    dated = activity.select("signer", "timestamp", "program", F.floor(micros / F.lit(86_400_000_000)).alias("day"))
    days = dated.groupBy("signer", "day").agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"), F.count(F.lit(1)).alias("transactions")
    )
    by_day = Window.partitionBy("signer").orderBy("day")
    silence = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_day))
    begins = F.coalesce(silence > SILENCE_HOURS * 3_600_000_000, F.lit(True)).cast("int")
    numbered = days.withColumn("begins", begins).withColumn("session", F.sum("begins").over(by_day))
    used = dated.where(F.col("program").isNotNull()).select("signer", "day", "program").distinct()
    programs = used.join(numbered.select("signer", "day", "session"), ["signer", "day"])
    programs = programs.groupBy("signer", "session").agg(F.count_distinct("program").alias("programs"))
    sessions = numbered.groupBy("signer", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("transactions").alias("transactions")
    )
    return sessions.join(programs, ["signer", "session"], "left").select(
        "signer", "session_start", "session_end", "transactions", F.coalesce("programs", F.lit(0)).alias("programs")
    )


def _signers(rows: DataFrame, signers, *keep) -> DataFrame:
    named = rows.select(F.explode(F.array_distinct(signers)).alias("signer"), *keep)
    return named.where(F.col("signer").isNotNull())


def start_sessions(records: DataFrame, root: str, checkpoint: str, as_of=DEFAULT_AS_OF) -> StreamingQuery:
    """Keep the sessions under ``root`` current with the topic stream, checkpointed at ``checkpoint``."""

    def handle(batch: DataFrame, epoch: int) -> None:
        first = FirstRecords(batch.sparkSession, f"{root}/transactions")
        changes = first.update(batch, epoch)
        both = F.concat(F.coalesce("signers", F.array()), F.coalesce("old_signers", F.array()))
        touched = _signers(changes, both).distinct()
        activity = _signers(first.current(epoch), F.col("signers"), "timestamp", F.col("executing_account").alias("program"))
        sessions = signer_sessions(activity.join(touched, "signer", "left_semi"))
        # A signer without any session left gets an empty row, which hides the earlier ones.
        write_epoch(touched.join(sessions, "signer", "left"), f"{root}/sessions", epoch)

    usable = decoded_records(records, as_of).where(F.col("valid") & F.col("id").isNotNull())
    return start_epochs(usable, handle, checkpoint)


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """All current sessions: each signer's rows of the last micro-batch that touched it."""
    log = read_epochs(spark, f"{root}/sessions", SESSIONS_SCHEMA)
    last = log.groupBy("signer").agg(F.max("epoch").alias("epoch"))
    return log.join(last, ["signer", "epoch"], "left_semi").where(F.col("session_start").isNotNull()).drop("epoch")

"""Landed batches as a stream: raw log, rejects, stage and both aggregates kept current.

The source is a file stream of landed-document files read with a declared
schema.  Each micro-batch goes through ``foreachBatch`` as one load of a
``LedgerStore``, which also refreshes the weekly rows of its landing days.  The
files of a landed batch may come in different micro-batches, and batches in any
order: the tables are the same in the end.  A micro-batch that is replayed after
a failure rewrites its own folders, and the checkpoint makes a restart resume at
the first unprocessed file.  The checkpoint belongs to the store: one without
the other cannot be continued.

Stage is the deduplication state: ids are never forgotten, unlike
``dropDuplicatesWithinWatermark``, because a late redelivery must still lose
to the first arrival however many weeks later it comes.
"""

from __future__ import annotations

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions.ledger import DEFAULT_AS_OF
from ledgerlens.operators.normalize import corrupt_documents, normalize_documents
from ledgerlens.plans.store import STREAM_LOADS, LedgerStore, run_together
from ledgerlens.sources.landing import LANDED_SCHEMA
from ledgerlens.sources.workspace import exists


def landed_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of landed-document Parquet files under ``path`` (a folder, or one file)."""
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if exists(spark, path) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _landing_days(batch: DataFrame) -> list[tuple[int, dt.date]]:
    """(batch_id, landing day) of the landed batches in a micro-batch, in batch order."""
    rows = batch.groupBy("batch_id").agg(F.max(F.to_date("run_date", "yyyyMMdd")).alias("day")).collect()
    return sorted((r["batch_id"], r["day"]) for r in rows)


def process_landed(
    store: LedgerStore, batch: DataFrame, epoch: int = 0, load: bool = True, as_of=DEFAULT_AS_OF
) -> None:
    """Transform (and load) the landed rows of micro-batch ``epoch`` as one load.

    Stage keeps the first arrival of each id over all loads, and the weekly row
    of each landing day counts the stage rows of batches up to that day's last.
    Retention is applied at ``as_of``.  Rows keep their landing time as
    ``sys_insertdatetime``, so a replay writes exactly the same rows.
    """
    batch = batch.persist()
    try:
        days = _landing_days(batch)
        if not days:
            return
        batch_ids = [b for b, _ in days]
        raw = normalize_documents(batch, as_of, ingested_at=F.col("landed_at"), keep=("batch_id", "seq", "landed_at"))
        if load:
            work = partial(store.load, raw, batch_ids, load_id=STREAM_LOADS + epoch, weekly_after=days, part=epoch + 1)
        else:
            work = partial(store.append_raw, raw, batch_ids, part=epoch + 1)
        run_together(partial(store.quarantine_documents, corrupt_documents(batch), batch_ids, epoch + 1), work)
    finally:
        batch.unpersist()


def start_ingest(
    source: DataFrame,
    store: LedgerStore,
    checkpoint: str,
    load: bool = True,
    available_now: bool = True,
    as_of=DEFAULT_AS_OF,
) -> StreamingQuery:
    """Start the stream from ``source`` (see ``landed_stream``) into ``store``, checkpointed at ``checkpoint``."""
    writer = source.writeStream.foreachBatch(lambda df, epoch: process_landed(store, df, epoch, load, as_of)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_ingest(spark: SparkSession, landed_path: str, store: LedgerStore, checkpoint: str, load: bool = True, files_per_trigger=None) -> None:
    """Process everything available under ``landed_path`` and stop."""
    query = start_ingest(landed_stream(spark, landed_path, files_per_trigger), store, checkpoint, load)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()

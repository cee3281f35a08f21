"""Transaction documents from a message topic, as streams.

Records have the columns of Spark's Kafka source (``key``, ``value``,
``topic``, ``partition``, ``offset``, ``timestamp``).  ``kafka_stream`` reads a
live topic when the Kafka connector is on the classpath; ``topic_file_stream``
reads records exported to Parquet files.  Every sink here is written per
micro-batch into a folder named by the batch id, replacing only that folder,
so a replayed micro-batch rewrites the same files; the checkpoint holds the
source offsets and the aggregation state, which has no watermark and so is
never forgotten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlens.functions import documents as D
from ledgerlens.functions.ledger import DEFAULT_AS_OF, retention_cutoff
from ledgerlens.operators.normalize import document_fields, parse_documents
from ledgerlens.sources.workspace import exists

TOPIC_SCHEMA = "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP"
# Schemas of the tables that the streams write.
PUBLISHED_SCHEMA = (
    "partition INT, offset BIGINT, out_key STRING, id STRING, blockTime BIGINT, blockDate DATE, "
    "executing_account STRING, signers ARRAY<STRING>, key BINARY, value BINARY, epoch BIGINT"
)
DEAD_LETTER_SCHEMA = "partition INT, offset BIGINT, reason STRING, epoch BIGINT"
WINNERS_SCHEMA = (
    "id STRING, timestamp TIMESTAMP, partition INT, offset BIGINT, slot BIGINT, blockDate DATE, "
    "executing_account STRING, epoch BIGINT"
)
DAILY_COUNTS_SCHEMA = "blockDate DATE, executing_account STRING, transactions BIGINT, epoch BIGINT"
HOURLY_SCHEMA = "hour_start TIMESTAMP, id STRING, records BIGINT, valid BIGINT, epoch BIGINT"


def kafka_stream(spark: SparkSession, servers: str, topic: str, **options) -> DataFrame:
    """Records of a Kafka topic (needs the Spark Kafka connector)."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option("subscribe", topic)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def topic_file_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Records exported as Parquet under ``path`` (a folder, or one file), read as a file stream."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if exists(spark, path) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def decoded_records(records: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Records with their normalized document fields, ``valid`` and a dead-letter ``reason``.

    A record is valid when its value is UTF-8 text of a JSON object whose
    ``blockTime`` is at or after the retention cutoff.  ``reason`` is the first
    failed check, null for a valid record with an id and a program.
    """
    cutoff = retention_cutoff(as_of)
    text = F.try_validate_utf8(F.col("value").cast("string"))
    keep = ["partition", "offset", "timestamp", "_has_value"]
    with_text = records.select(
        "partition", "offset", "timestamp", F.col("value").isNotNull().alias("_has_value"), text.alias("doc")
    )
    fields = document_fields(parse_documents(with_text), keep)
    keys = F.col("_keys")
    rows = fields.select(
        *keep,
        "is_object",
        "id",
        "blockTime",
        "slot",
        "fee",
        D.utc_date(F.col("blockTime")).alias("blockDate"),
        D.key_at(keys, F.col("_program_index")).alias("executing_account"),
        D.signers(keys, F.col("_num_required")).alias("signers"),
    )
    valid = F.col("is_object") & (F.col("blockTime") >= F.lit(cutoff))
    reason = (
        F.when(~F.col("_has_value"), "null_value")
        .when(~F.col("is_object"), "not_json")
        .when(F.col("blockTime").isNull(), "null_time")
        .when(F.col("blockTime") < F.lit(cutoff), "too_old")
        .when(F.col("id").isNull(), "null_id")
        .when(F.col("executing_account").isNull(), "null_program")
    )
    return rows.withColumn("valid", F.coalesce(valid, F.lit(False))).withColumn("reason", reason).drop("_has_value")


def _normalized_value(row_columns: list[str]) -> Column:
    return F.to_json(F.struct(*row_columns))


NORMALIZED_COLUMNS = ["id", "blockTime", "blockDate", "executing_account", "signers"]


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    df.withColumn("epoch", F.lit(epoch).cast("bigint")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("epoch").parquet(path)


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The rows that all micro-batches wrote under ``path``; none if there were none."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)


def start_epochs(stream: DataFrame, handler, checkpoint: str, output_mode: str = "append") -> StreamingQuery:
    return (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def _await(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def kafka_publisher(servers: str, topic: str):
    """A publisher writing ``key`` and ``value`` of each micro-batch to a Kafka topic (needs the connector).

    Kafka writes are at least once: a replayed micro-batch publishes its
    records again, and consumers key on the transaction id.
    """

    def publish(batch: DataFrame, _epoch: int) -> None:
        (
            batch.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .save()
        )

    return publish


def start_topic_transform(
    records: DataFrame,
    published: str,
    dead_letter: str,
    checkpoint: str,
    as_of=DEFAULT_AS_OF,
    publish=None,
) -> StreamingQuery:
    """Publish one keyed record per valid topic record; route the rest to a dead-letter folder.

    The published record has ``key`` = transaction id and ``value`` = JSON of
    the normalized row; redeliveries publish again (no deduplication).  The
    records are written per micro-batch under ``published`` and, given
    ``publish`` (for example ``kafka_publisher``), also sent there.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        decoded = batch.persist()
        try:
            out = decoded.where("valid").select(
                "partition",
                "offset",
                F.col("id").alias("out_key"),
                *NORMALIZED_COLUMNS,
                F.col("id").cast("binary").alias("key"),
                _normalized_value(NORMALIZED_COLUMNS).cast("binary").alias("value"),
            )
            write_epoch(out, published, epoch)
            write_epoch(decoded.where(~F.col("valid")).select("partition", "offset", "reason"), dead_letter, epoch)
            if publish is not None:
                written = read_epochs(out.sparkSession, published, PUBLISHED_SCHEMA)
                publish(written.where(F.col("epoch") == epoch), epoch)
        finally:
            decoded.unpersist()

    return start_epochs(decoded_records(records, as_of), handle, checkpoint)


def start_dead_letter(records: DataFrame, dead_letter: str, checkpoint: str, as_of=DEFAULT_AS_OF) -> StreamingQuery:
    """Write every record that cannot become a stage row, with its reason, per micro-batch."""

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.where(F.col("reason").isNotNull()).select("partition", "offset", "reason"), dead_letter, epoch)

    return start_epochs(decoded_records(records, as_of), handle, checkpoint)


def _first_record(valid: DataFrame, payload: list[str]) -> DataFrame:
    """Streaming first record per id: smallest (timestamp, partition, offset), kept in state without expiry."""
    return valid.groupBy("id").agg(F.min(F.struct("timestamp", "partition", "offset", *payload)).alias("first"))


def start_topic_dedupe(records: DataFrame, winners: str, checkpoint: str, as_of=DEFAULT_AS_OF, require_program: bool = False) -> StreamingQuery:
    """Keep the first record per transaction id; each micro-batch writes the ids whose first record changed."""
    decoded = decoded_records(records, as_of).where(F.col("valid") & F.col("id").isNotNull())
    if require_program:
        decoded = decoded.where(F.col("executing_account").isNotNull())
    first = _first_record(decoded, ["slot", "blockDate", "executing_account"])

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch.select("id", "first.*"), winners, epoch)

    return start_epochs(first, handle, checkpoint, "update")


def read_winners(spark: SparkSession, winners: str) -> DataFrame:
    """Current first record per id from the change log of ``start_topic_dedupe`` (later changes only lower it)."""
    log = read_epochs(spark, winners, WINNERS_SCHEMA)
    best = log.groupBy("id").agg(
        F.min(F.struct("timestamp", "partition", "offset", "slot", "blockDate", "executing_account")).alias("w")
    )
    return best.select("id", "w.*")


def start_daily_program_counts(records: DataFrame, winners: str, counts: str, checkpoint: str, as_of=DEFAULT_AS_OF) -> StreamingQuery:
    """Distinct transactions per (block date, program), updated per micro-batch.

    The first record of every id is kept in streaming state; a micro-batch
    gets the ids whose first record changed.  Their earlier first records are
    looked up in the change log and subtracted, the new ones added, and the
    result written as the snapshot of the micro-batch.  A late record of any
    age moves its id to its own day.
    """
    decoded = decoded_records(records, as_of).where(
        F.col("valid") & F.col("id").isNotNull() & F.col("executing_account").isNotNull()
    )
    first = _first_record(decoded, ["slot", "blockDate", "executing_account"])

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        changed = batch.select("id", "first.*").persist()
        try:
            log = read_epochs(spark, winners, WINNERS_SCHEMA).where(F.col("epoch") < epoch)
            old = log.join(changed.select("id"), "id", "left_semi").groupBy("id").agg(
                F.min(F.struct("timestamp", "partition", "offset", "blockDate", "executing_account")).alias("w")
            )
            previous = old.select(
                F.col("w.blockDate").alias("blockDate"),
                F.col("w.executing_account").alias("executing_account"),
                F.lit(-1).alias("d"),
            )
            added = changed.select("blockDate", "executing_account", F.lit(1).alias("d"))
            delta = added.unionByName(previous)
            before = _latest_counts(spark, counts, epoch)
            merged = (
                before.select("blockDate", "executing_account", F.col("transactions").alias("d"))
                .unionByName(delta)
                .groupBy("blockDate", "executing_account")
                .agg(F.sum("d").cast("bigint").alias("transactions"))
                .where(F.col("transactions") > 0)
            )
            write_epoch(changed, winners, epoch)
            write_epoch(merged, counts, epoch)
        finally:
            changed.unpersist()

    return start_epochs(first, handle, checkpoint, "update")


def _latest_counts(spark: SparkSession, counts: str, epoch: int | None = None) -> DataFrame:
    snaps = read_epochs(spark, counts, DAILY_COUNTS_SCHEMA)
    if epoch is not None:
        snaps = snaps.where(F.col("epoch") < epoch)
    last = snaps.agg(F.max("epoch").alias("epoch"))
    return snaps.join(last, "epoch", "left_semi").select("blockDate", "executing_account", "transactions")


def read_daily_program_counts(spark: SparkSession, counts: str) -> DataFrame:
    return _latest_counts(spark, counts)


def start_hourly_volume(records: DataFrame, log: str, checkpoint: str, as_of=DEFAULT_AS_OF) -> StreamingQuery:
    """Records, valid records and distinct ids per UTC hour of record time, kept in streaming state.

    State holds one group per (hour, id) of a valid record, plus one group per
    hour for records without a valid id; the micro-batch writes the groups it
    changed, with their running counts.
    """
    decoded = decoded_records(records, as_of)
    hour = D.utc_hour_start(F.unix_seconds(F.col("timestamp")))
    grouped = decoded.groupBy(hour.alias("hour_start"), F.when(F.col("valid"), F.col("id")).alias("id")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if("valid").alias("valid")
    )

    def handle(batch: DataFrame, epoch: int) -> None:
        write_epoch(batch, log, epoch)

    return start_epochs(grouped, handle, checkpoint, "update")


def read_hourly_volume(spark: SparkSession, log: str) -> DataFrame:
    """Per hour: records, valid records and distinct valid ids, from the running counts of the log."""
    latest = read_epochs(spark, log, HOURLY_SCHEMA).groupBy("hour_start", "id").agg(
        F.max("records").alias("records"), F.max("valid").alias("valid")
    )
    return latest.groupBy("hour_start").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("valid").cast("bigint").alias("valid"),
        F.count("id").alias("distinct_ids"),
    )


def run(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish, raising its failure if any."""
    _await(query)

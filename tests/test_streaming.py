"""Stream jobs equal their batch form, however the input is split, stopped and restarted."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from compare import assert_same, normalized
from ledger_rows import LANDED_DDL, landed_rows
from ledgerlens.plans import jobs, reports, reports_sql
from ledgerlens.plans.store import LedgerStore
from ledgerlens.sources.tables import table_path
from ledgerlens.streaming import ingest
from ledgerlens.streaming import queries as streams
from ledgerlens.streaming import topic as T
from ledgerlens.streaming import topic_sql


def write_batch(spark, folder, batch_id):
    spark.createDataFrame(landed_rows(batch_id), LANDED_DDL).coalesce(1).write.mode("append").parquet(folder)


def programs(store):
    return {r.program_called: r.transaction_count for r in store.programs().collect()}


def test_restart_between_batches(spark, tmp_path):
    landing, checkpoint = str(tmp_path / "landed"), str(tmp_path / "checkpoint")
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    write_batch(spark, landing, 1)
    ingest.run_ingest(spark, landing, store, checkpoint)
    assert store.stage().count() == 8
    assert programs(store) == {"P1": 4, "P2": 3, "P3": 1}
    # A restart with nothing new changes nothing.
    ingest.run_ingest(spark, landing, store, checkpoint)
    assert store.raw().count() == 12
    write_batch(spark, landing, 2)
    ingest.run_ingest(spark, landing, store, checkpoint)
    assert store.raw().count() == 14 and store.stage().count() == 9
    assert programs(store) == {"P1": 4, "P2": 3, "P3": 2}
    assert {r.week_start_date: r.distinct_payers for r in store.weekly().collect()} == {dt.date(2024, 1, 18): 4}


def test_one_file_per_trigger_equals_one_trigger(spark, tmp_path):
    landing = str(tmp_path / "landed")
    write_batch(spark, landing, 1)
    write_batch(spark, landing, 2)
    split = LedgerStore(spark, str(tmp_path / "split"))
    ingest.run_ingest(spark, landing, split, str(tmp_path / "c1"), files_per_trigger=1)
    whole = LedgerStore(spark, str(tmp_path / "whole"))
    ingest.run_ingest(spark, landing, whole, str(tmp_path / "c2"))
    for table in ("raw", "stage", "programs", "weekly"):
        a = getattr(split, table)()
        b = getattr(whole, table)()
        if table == "stage":
            a, b = a.drop("meta", "transaction"), b.drop("meta", "transaction")
        assert normalized([tuple(r) for r in a.collect()]) == normalized([tuple(r) for r in b.collect()])


def stored(store):
    tables = [store.raw(), store.rejected(), store.quarantine(), store.stage().drop("meta", "transaction")]
    return [normalized([tuple(r) for r in t.collect()]) for t in [*tables, store.programs(), store.weekly()]]


@pytest.mark.parametrize("order", ["split", "reversed", "restarted"])
def test_tables_do_not_depend_on_how_files_arrive(spark, tmp_path, order):
    first, second = landed_rows(1), landed_rows(2)
    halves = [first[1::2], second, first[::2]]
    parts = {"split": [first[::2], first[1::2], second], "reversed": [second, first], "restarted": halves}[order]
    whole = LedgerStore(spark, str(tmp_path / "whole"))
    ingest.process_landed(whole, spark.createDataFrame(first + second, LANDED_DDL))
    landing, store = str(tmp_path / "landed"), LedgerStore(spark, str(tmp_path / "parts"))
    for rows in parts:
        spark.createDataFrame(rows, LANDED_DDL).coalesce(1).write.mode("append").parquet(landing)
        if order == "restarted":
            ingest.run_ingest(spark, landing, store, str(tmp_path / "checkpoint"))
    ingest.run_ingest(spark, landing, store, str(tmp_path / "checkpoint"), files_per_trigger=1)
    assert stored(store) == stored(whole)


def test_replayed_micro_batch_changes_nothing(spark, tmp_path):
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    batch = spark.createDataFrame(landed_rows(1) + landed_rows(2), LANDED_DDL)
    ingest.process_landed(store, batch)
    before = [normalized([tuple(r) for r in t.collect()]) for t in (store.raw(), store.rejected(), store.programs(), store.weekly())]
    ingest.process_landed(store, batch)
    after = [normalized([tuple(r) for r in t.collect()]) for t in (store.raw(), store.rejected(), store.programs(), store.weekly())]
    assert before == after


def test_stream_stage_and_programs_equal_batch(spark, small):
    got = streams.stream_stage(spark, small)
    expected = reports.stage(spark, small, ["slot", "blockDate", "executing_account", "fee"]).select(
        "id", "batch_id", "seq", "slot", "blockDate", "executing_account", "fee"
    )
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in expected.collect()])
    assert_same(streams.stream_ingest_job(spark, small), small, reports_sql.UPSERT_PROGRAM_COUNTS)


def test_stream_normalize_equals_transform(spark, small):
    cols = ["id", "blockTime", "slot", "blockDate", "executing_account", "signers", "batch_id", "seq"]
    got = streams.stream_normalize(spark, small).select(*cols)
    expected = jobs.transform_job(spark, small).select(*cols)
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in expected.collect()])


def test_stream_weekly_users_per_batch(spark, small):
    from ledgerlens.operators.metrics import weekly_active_signers
    from ledgerlens.plans.ledger import landed_raw_rows
    from ledgerlens.operators.stage import accepted_rows, first_wins, stored_raw_rows
    from ledgerlens.sources.tables import read_table

    got = {r.week_start_date: r.distinct_payers for r in streams.stream_weekly_users(spark, small).collect()}
    expected = {r.week_start_date: r.distinct_payers for r in read_table(spark, small, "agg_weekly_users").collect()}
    history = stored_raw_rows(read_table(spark, small, "raw_transaction")).select("id", "blockDate", "executing_account", "signers", "batch_id", "seq")
    landed = landed_raw_rows(spark, small).select("id", "blockDate", "executing_account", "signers", "batch_id", "seq")
    days = read_table(spark, small, "landed_transactions").groupBy("batch_id").agg(F.max(F.to_date("run_date", "yyyyMMdd")).alias("d"))
    for b, day in sorted((r.batch_id, r.d) for r in days.collect()):
        so_far = accepted_rows(history.unionByName(landed.where(F.col("batch_id") <= b)))
        stage = first_wins(so_far, ["blockDate", "signers"])
        row = weekly_active_signers(stage, day).first()
        expected[row.week_start_date] = row.distinct_payers
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize(
    "name", ["topic_dead_letter", "topic_dedupe_stream", "stream_daily_program_counts", "stream_hourly_topic_volume", "topic_transform"]
)
def test_topic_streams_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(streams, name)(spark, folder), folder, getattr(topic_sql, name.upper()))


def test_topic_streams_split_and_restarted(spark, tmp_path, small):
    """Topic records exported one partition per file, read one file per trigger, with a restart midway."""
    records = spark.read.parquet(table_path(small, "tx_topic"))
    parts = sorted(r[0] for r in records.select("partition").distinct().collect())
    export = str(tmp_path / "topic")
    half = len(parts) // 2
    for p in parts[:half]:
        records.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(export)
    winners, counts, hourly = str(tmp_path / "w"), str(tmp_path / "c"), str(tmp_path / "h")
    dedupe_winners = str(tmp_path / "dw")

    def run_all():
        T.run(T.start_daily_program_counts(T.topic_file_stream(spark, export, 1), winners, counts, str(tmp_path / "ck1")))
        T.run(T.start_hourly_volume(T.topic_file_stream(spark, export, 1), hourly, str(tmp_path / "ck2")))
        T.run(T.start_topic_dedupe(T.topic_file_stream(spark, export, 1), dedupe_winners, str(tmp_path / "ck3")))

    run_all()
    for p in parts[half:]:
        records.where(F.col("partition") == p).coalesce(1).write.mode("append").parquet(export)
    run_all()
    assert_same(T.read_daily_program_counts(spark, counts), small, topic_sql.STREAM_DAILY_PROGRAM_COUNTS)
    assert_same(T.read_hourly_volume(spark, hourly), small, topic_sql.STREAM_HOURLY_TOPIC_VOLUME)
    assert_same(
        T.read_winners(spark, dedupe_winners).select("id", "partition", "offset", "slot"), small, topic_sql.TOPIC_DEDUPE_STREAM
    )


@pytest.mark.parametrize("publishing", [True, False])
def test_topic_starting_with_tombstones(spark, tmp_path, publishing):
    """The first micro-batch has no valid record, the second no invalid one."""
    export, sent = str(tmp_path / "topic"), []
    good = next(r[-1] for r in landed_rows(1) if r[-1])
    for offset, value in enumerate([None, good.encode()]):  # made-up records
        row = (None, value, "tx", 0, offset, dt.datetime(2024, 1, 25, offset))
        spark.createDataFrame([row], T.TOPIC_SCHEMA).coalesce(1).write.mode("append").parquet(export)
        publish = (lambda batch, epoch: sent.append(batch.count())) if publishing else None
        stream = T.topic_file_stream(spark, export)
        T.run(T.start_topic_transform(stream, str(tmp_path / "p"), str(tmp_path / "d"), str(tmp_path / "c1"), publish=publish))
        T.run(T.start_daily_program_counts(stream, str(tmp_path / "w"), str(tmp_path / "n"), str(tmp_path / "c2")))
    assert sent == ([0, 1] if publishing else [])
    assert T.read_epochs(spark, str(tmp_path / "d"), T.DEAD_LETTER_SCHEMA).count() == 1
    assert [r.transactions for r in T.read_daily_program_counts(spark, str(tmp_path / "n")).collect()] == [1]


def test_topic_without_dead_letters(spark, tmp_path):
    assert T.read_epochs(spark, str(tmp_path / "never written"), T.DEAD_LETTER_SCHEMA).count() == 0


def test_topic_transform_publishes_each_micro_batch_once_written(spark, tmp_path, small):
    sent = []

    def publish(batch, epoch):
        # Stands in for a message bus: records what would be sent.
        sent.append((epoch, sorted((bytes(r.key) if r.key else None, bytes(r.value)) for r in batch.collect())))

    T.run(
        T.start_topic_transform(
            T.topic_file_stream(spark, table_path(small, "tx_topic")),
            str(tmp_path / "pub"),
            str(tmp_path / "dead"),
            str(tmp_path / "ck"),
            publish=publish,
        )
    )
    published = spark.read.parquet(str(tmp_path / "pub")).collect()
    assert sum(len(rows) for _, rows in sent) == len(published)
    for key, value in (kv for _, rows in sent for kv in rows):
        row = json.loads(value)
        assert key == (row["id"].encode() if row["id"] is not None else None)

"""The replay-safe store: first arrival wins, aggregates refresh, reruns change nothing."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledger_rows import AS_OF, LANDED_AT, LANDED_DDL, landed_rows
from ledgerlens.operators.normalize import normalize_documents
from ledgerlens.plans.store import QUARANTINE_SCHEMA, RAW_SCHEMA, STAGE_SCHEMA, LedgerStore


def load_batch(spark, store, batch_id, as_of=AS_OF, renumber_to=None):
    rows = spark.createDataFrame(landed_rows(batch_id, renumber_to), LANDED_DDL)
    raw = normalize_documents(rows, AS_OF, ingested_at=LANDED_AT)
    target = renumber_to or batch_id
    store.load(raw, [target], load_id=target, as_of=as_of)


def snapshot(store):
    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    return {
        "raw": rows(store.raw()),
        "rejected": rows(store.rejected()),
        "stage": rows(store.stage_rows().drop("meta", "transaction")),
        "weekly": rows(store.weekly()),
        "programs": rows(store.programs()),
    }


@pytest.fixture
def store(spark, tmp_path):
    s = LedgerStore(spark, str(tmp_path / "ledger"))
    s.initialize(
        weekly=spark.createDataFrame([(dt.date(2024, 1, 1), 99)], "week_start_date date, distinct_payers int"),
        programs=spark.createDataFrame([("P9", 5), ("P1", 100)], "program_called string, transaction_count int"),
    )
    return s


def programs(store):
    return {r.program_called: r.transaction_count for r in store.programs().collect()}


def weekly(store):
    return {r.week_start_date: r.distinct_payers for r in store.weekly().collect()}


def test_two_batches(spark, store):
    load_batch(spark, store, 1)
    assert store.raw().count() == 12
    assert sorted(r.reason for r in store.rejected().collect()) == ["null_id", "null_program", "null_program"]
    assert store.stage().count() == 8
    assert programs(store) == {"P1": 4, "P2": 3, "P3": 1, "P9": 5}
    assert weekly(store) == {dt.date(2024, 1, 1): 99, dt.date(2024, 1, 18): 3}
    winner = store.stage_rows().where("id = 't1'").first()
    assert (winner.batch_id, winner.seq, winner.executing_account, winner.fee) == (1, 1, "P1", 5000)

    load_batch(spark, store, 2)
    assert store.raw().count() == 14
    assert store.rejected().count() == 3
    assert store.stage().count() == 9
    assert programs(store) == {"P1": 4, "P2": 3, "P3": 2, "P9": 5}
    assert weekly(store)[dt.date(2024, 1, 18)] == 4
    assert store.stage_rows().where("id = 't2'").first().batch_id == 1


def test_replay_changes_nothing(spark, store):
    load_batch(spark, store, 1)
    load_batch(spark, store, 2)
    before = snapshot(store)
    load_batch(spark, store, 2)
    assert snapshot(store) == before
    load_batch(spark, store, 1)
    assert snapshot(store) == before


def test_same_rows_under_new_batch_grow_raw_and_rejects_only(spark, store):
    load_batch(spark, store, 1)
    load_batch(spark, store, 2)
    before = snapshot(store)
    load_batch(spark, store, 1, renumber_to=3)
    after = snapshot(store)
    assert len(after["raw"]) == len(before["raw"]) + 12
    assert len(after["rejected"]) == len(before["rejected"]) + 3
    for table in ("stage", "weekly", "programs"):
        assert after[table] == before[table]


def test_later_day_adds_a_weekly_row_and_empty_week_gives_zero(spark, store):
    load_batch(spark, store, 1)
    load_batch(spark, store, 2, as_of=AS_OF + dt.timedelta(days=1))
    rows = weekly(store)
    assert rows[dt.date(2024, 1, 18)] == 3
    # Window 2024-01-19 on, 01-26 excluded: t2 (A, B), t3 (B, A), t5 (D), t16 (H).
    assert rows[dt.date(2024, 1, 19)] == 4
    store.refresh_weekly_after([(2, dt.date(2030, 1, 1))], load_id=5)
    assert weekly(store)[dt.date(2029, 12, 25)] == 0


def test_restate_weekly_recounts_every_stored_week(spark, store):
    load_batch(spark, store, 1)
    load_batch(spark, store, 2)
    before = weekly(store)
    store.restate_weekly(load_id=3)
    after = weekly(store)
    assert set(after) == set(before)
    # 2024-01-01 had 99 in the stored baseline; no stage row falls in that week.
    assert after[dt.date(2024, 1, 1)] == 0
    # Window 2024-01-18..24 (upper bound now set): t1, t2, t3 (A, B) and t16 (H); t6 on 01-26 is outside.
    assert after[dt.date(2024, 1, 18)] == 3


def test_rerun_replaces_everything_even_with_nothing(spark, store):
    load_batch(spark, store, 1)
    store.quarantine_documents(spark.createDataFrame([(1, "20240125", "a", 1, "x", 1)], QUARANTINE_SCHEMA), [1])
    nothing = spark.createDataFrame([], RAW_SCHEMA)
    store.load(nothing, [1], load_id=1, as_of=AS_OF)
    store.quarantine_documents(spark.createDataFrame([], QUARANTINE_SCHEMA), [1])
    for table in (store.raw(), store.rejected(), store.stage(), store.quarantine()):
        assert table.count() == 0
    assert programs(store) == {"P1": 100, "P9": 5}


def test_stage_files_are_few_and_sorted_by_date(spark, store):
    rows = spark.createDataFrame(landed_rows(1) + landed_rows(2), LANDED_DDL).repartition(6)
    store.load(normalize_documents(rows, AS_OF, ingested_at=LANDED_AT), [1, 2], load_id=2, as_of=AS_OF)
    stage = store.read("stage", STAGE_SCHEMA)
    assert stage.select(F.input_file_name()).distinct().count() == 2
    for path in stage.inputFiles():
        dates = [r.blockDate for r in spark.read.parquet(path).select("blockDate").collect()]
        assert dates == sorted(dates)

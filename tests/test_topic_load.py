"""Topic loads and sessions: equal to a plain computation, however the topic is split and restarted."""

import datetime as dt
from collections import defaultdict

import pytest

from compare import normalized
from ledgerlens.operators.stage import stored_raw_rows
from ledgerlens.plans import reports
from ledgerlens.sources.tables import read_table, table_path
from ledgerlens.streaming import queries, sessions
from ledgerlens.streaming import topic as T
from ledgerlens.streaming.topic_load import TopicStore, start_topic_load


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def records(spark, folder):
    """The topic's decoded records as plain rows, in order of time."""
    rows = T.decoded_records(read_table(spark, folder, "tx_topic")).collect()
    return sorted(rows, key=lambda r: (r.timestamp, r.partition, r.offset))


def file_groups(spark, folder, path, groups):
    """Write some of four parts of the topic, the latest records first, as files of their own."""
    topic = read_table(spark, folder, "tx_topic")
    for group in groups:
        topic.where(f"3 - pmod(unix_seconds(timestamp) div 40000, 4) = {group}").coalesce(1).write.mode("append").parquet(path)


def contents(tables):
    return [normalized([tuple(r) for r in t.collect()]) for t in tables]


def started(spark, folder, root):
    store = TopicStore(spark, root)
    history = stored_raw_rows(read_table(spark, folder, "raw_transaction"))
    store.start_from(history, *(read_table(spark, folder, t) for t in ("agg_weekly_users", "agg_transaction_per_program")))
    return store


def test_topic_load(spark, folder, records, tmp_path):
    whole = started(spark, folder, f"{tmp_path}/whole")
    T.run(start_topic_load(T.topic_file_stream(spark, table_path(folder, "tx_topic")), whole, f"{tmp_path}/c0"))
    tables = ("raw", "rejected", "stage", "weekly", "programs")
    expected = contents(getattr(whole, t)() for t in tables)

    kept = {r.id: (r.slot, r.executing_account, r.fee, None, None) for r in reports.stage_first_wins(spark, folder).collect()}
    for r in records:
        if r.reason is None:
            kept.setdefault(r.id, (r.slot, r.executing_account, r.fee, r.partition, r.offset))
    stage = whole.stage().collect()
    assert {r.id: (r.slot, r.executing_account, r.fee, r.partition, r.offset) for r in stage} == kept and len(stage) == len(kept)
    assert len(expected[0]) == sum(r.valid for r in records) and len(expected[1]) == sum(r.reason is not None for r in records)
    counts, users = defaultdict(int), set()
    for r in stage:
        counts[r.executing_account] += 1
        if dt.date(2024, 1, 18) <= r.blockDate != dt.date(2024, 1, 25):
            users |= set(r.signers or [])
    stored = {r.program_called: r.transaction_count for r in read_table(spark, folder, "agg_transaction_per_program").collect()}
    assert {r.program_called: r.transaction_count for r in whole.programs().collect()} == stored | counts
    assert {r.week_start_date: r.distinct_payers for r in whole.weekly().collect()}[dt.date(2024, 1, 18)] == len(users)

    split = started(spark, folder, f"{tmp_path}/split")
    for groups in ((0, 1), (2, 3), ()):
        file_groups(spark, folder, f"{tmp_path}/topic", groups)
        T.run(start_topic_load(T.topic_file_stream(spark, f"{tmp_path}/topic", 1), split, f"{tmp_path}/c1"))
        started(spark, folder, f"{tmp_path}/split")  # a restarted job begins the same way
    assert contents(getattr(split, t)() for t in tables) == expected
    decoded = T.decoded_records(spark.read.parquet(f"{tmp_path}/topic"))
    split.load(decoded, 4)  # every record once more, as redeliveries at their old places
    assert contents([split.stage(), split.weekly(), split.programs()]) == expected[2:]


def test_sessions(spark, folder, records, tmp_path):
    first, times = {}, defaultdict(list)
    for r in records:
        if r.valid and r.id is not None:
            first.setdefault(r.id, r)
    for r in first.values():
        for signer in set(r.signers or []):
            times[signer].append((r.timestamp, r.executing_account))
    expected = []
    for signer, rows in times.items():
        begun = []
        for time, program in sorted(rows, key=lambda r: r[0]):
            if not begun or time - begun[-1][-1][0] > dt.timedelta(hours=24):
                begun.append([])
            begun[-1].append((time, program))
        expected += [(signer, s[0][0], s[-1][0], len(s), len({p for _, p in s} - {None})) for s in begun]
    assert contents([queries.signer_sessions(spark, folder)])[0] == normalized(expected)
    for groups in ((0, 1), (2, 3)):
        file_groups(spark, folder, f"{tmp_path}/topic", groups)
        T.run(sessions.start_sessions(T.topic_file_stream(spark, f"{tmp_path}/topic", 1), f"{tmp_path}/s", f"{tmp_path}/c"))
    assert contents([sessions.read_sessions(spark, f"{tmp_path}/s")])[0] == normalized(expected)


def test_exactly_a_day_of_silence_keeps_a_session(spark):
    start = dt.datetime(2024, 1, 1, 23)
    rows = [("a", start + dt.timedelta(hours=h, microseconds=m), p) for h, m, p in ((0, 0, "p"), (24, 0, None), (48, 1, "q"), (49, 0, "p"))]
    found = sessions.signer_sessions(spark.createDataFrame(rows, "signer string, timestamp timestamp, program string"))
    assert sorted((r.transactions, r.programs) for r in found.collect()) == [(2, 1), (2, 2)]

"""Properties on generated ledgers: results match brute force whatever the partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerlens.operators.metrics import transactions_per_program, upsert, weekly_active_signers
from ledgerlens.operators.stage import first_wins

DAY0 = dt.date(2024, 1, 10)

# Generated raw rows: (id, batch_id, seq, program, day offset, signers); a few ids and signers so
# that keys repeat often, and whole-row copies appear.
rows_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d"]),
        st.integers(0, 3),
        st.integers(0, 5),
        st.sampled_from(["P1", "P2", "P3"]),
        st.integers(0, 20),
        st.lists(st.sampled_from(["s1", "s2", "s3", "s4", "s5"]), max_size=3),
    ),
    min_size=0,
    max_size=30,
)

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows, partitions):
    data = [(i, b, s, p, DAY0 + dt.timedelta(days=d), sg) for i, b, s, p, d, sg in rows]
    # Duplicate every third row whole, as redeliveries do.
    data += data[::3]
    df = spark.createDataFrame(
        data, "id string, batch_id long, seq long, executing_account string, blockDate date, signers array<string>"
    )
    return df.repartition(partitions)


def brute_stage(rows):
    best = {}
    for i, b, s, p, d, sg in rows:
        key = (b, s, p, d, tuple(sg))
        if i not in best or key < best[i]:
            best[i] = key
    return best


@SETTINGS
@given(rows=rows_strategy, partitions=st.integers(1, 5))
def test_first_wins_and_program_counts(spark, rows, partitions):
    stage = first_wins(frame(spark, rows, partitions), ["executing_account", "blockDate", "signers"])
    got = {r.id: (r.batch_id, r.seq) for r in stage.collect()}
    best = brute_stage(rows)
    assert got == {i: (k[0], k[1]) for i, k in best.items()}
    counts = {r.program_called: r.transaction_count for r in transactions_per_program(stage).collect()}
    expected = {}
    for k in best.values():
        expected[k[2]] = expected.get(k[2], 0) + 1
    assert counts == expected


@SETTINGS
@given(rows=rows_strategy, partitions=st.integers(1, 5), as_of_offset=st.integers(0, 25))
def test_weekly_active_signers(spark, rows, partitions, as_of_offset):
    as_of = DAY0 + dt.timedelta(days=as_of_offset)
    stage = first_wins(frame(spark, rows, partitions), ["executing_account", "blockDate", "signers"])
    got = weekly_active_signers(stage, as_of).collect()
    signers = set()
    for k in brute_stage(rows).values():
        day = DAY0 + dt.timedelta(days=k[3])
        if day >= as_of - dt.timedelta(days=7) and day != as_of:
            signers.update(k[4])
    assert [(r.week_start_date, r.distinct_payers) for r in got] == [(as_of - dt.timedelta(days=7), len(signers))]


@SETTINGS
@given(
    stored=st.dictionaries(st.sampled_from(["P1", "P2", "P3", "P4"]), st.integers(0, 9)),
    new=st.dictionaries(st.sampled_from(["P1", "P2", "P3", "P5"]), st.integers(0, 9)),
)
def test_upsert_replaces_and_is_idempotent(spark, stored, new):
    schema = "program_called string, transaction_count long"
    old = spark.createDataFrame(list(stored.items()), schema)
    fresh = spark.createDataFrame(list(new.items()), schema)
    once = upsert(old, fresh, "program_called")
    twice = upsert(once, fresh, "program_called")
    expected = {**stored, **new}
    assert {r.program_called: r.transaction_count for r in once.collect()} == expected
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    edges=st.lists(st.tuples(st.integers(0, 24), st.integers(0, 24)), max_size=40),
    lonely=st.lists(st.integers(25, 29), max_size=3),
)
def test_components_match_union_find(spark, edges, lonely):
    from ledgerlens.operators.components import connected_components

    names = [(f"n{a:02d}", f"n{b:02d}") for a, b in edges]
    nodes = sorted({n for pair in names for n in pair} | {f"n{i:02d}" for i in lonely})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in names:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in members.values() for n in g}
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(names, "src string, dst string"),
    )
    assert {r.node: (r.component, r.size) for r in got.collect()} == expected

"""Estimates, sampling, components and forecast against brute-force computations."""

import datetime as dt

import numpy as np
import pytest

from ledgerlens.operators.components import connected_components, star_edges
from ledgerlens.operators.forecast import volume_forecast
from ledgerlens.operators.sketches import hash_sample
from ledgerlens.plans import analytics, reports


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_counts_within_three_percent(spark, request, which):
    folder = request.getfixturevalue(which)
    exact = reports.weekly_active_signers(spark, folder).first().distinct_payers
    est = analytics.approx_weekly_active_signers(spark, folder).first().distinct_payers_est
    assert abs(est - exact) <= 0.03 * exact
    daily = {r.blockDate: r.active_signers for r in reports.daily_active_signers(spark, folder).collect()}
    daily_est = {r.blockDate: r.signers_est for r in analytics.approx_daily_active_signers(spark, folder).collect()}
    assert set(daily) == set(daily_est)
    assert all(abs(daily_est[d] - daily[d]) <= 0.03 * daily[d] for d in daily)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_approx_transactions_per_program(spark, request, which):
    from ledgerlens.plans.ledger import raw_rows
    from pyspark.sql import functions as F

    folder = request.getfixturevalue(which)
    raw = raw_rows(spark, folder).where("id is not null and executing_account is not null")
    exact = {r[0]: r[1] for r in raw.groupBy("executing_account").agg(F.count_distinct("id")).collect()}
    est = {r.program_called: r.transaction_est for r in analytics.approx_transactions_per_program(spark, folder).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[p] - exact[p]) <= 0.03 * exact[p] for p in exact)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_heavy_hitters_and_quantiles(spark, request, which):
    folder = request.getfixturevalue(which)
    counts = {r.program_called: r.transaction_count for r in reports.transactions_per_program(spark, folder).collect()}
    total = sum(counts.values())
    hitters = {r.program_called: r.share_est for r in analytics.heavy_hitter_programs(spark, folder).collect()}
    for program, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert abs(hitters[program] - share) <= 0.001
        if share < 0.005:
            assert program not in hitters
    per_signer = sorted(r.transactions for r in reports.signer_activity(spark, folder).collect())
    big_n = len(per_signer)
    for row in analytics.approx_signer_activity_quantiles(spark, folder).collect():
        ranks = [i for i, v in enumerate(per_signer, start=1) if v == row.value]
        assert ranks, "value must be a real signer's count"
        assert min(abs(r - row.quantile * big_n) for r in ranks) <= 0.01 * big_n + 1


def test_sample_is_reproducible_and_sized(spark, small):
    first = sorted(r.id for r in analytics.sample_stage_transactions(spark, small).collect())
    again = sorted(r.id for r in analytics.sample_stage_transactions(spark, small).collect())
    assert first == again
    # Made-up keys: the sample of 200000 rows stays near one percent and ignores partitioning.
    keys = spark.range(200000).selectExpr("cast(id as string) as id")
    one = hash_sample(keys, "id", 0.01, 42)
    two = hash_sample(keys.repartition(7), "id", 0.01, 42)
    n = one.count()
    assert abs(n - 2000) <= 4 * (0.0099 * 200000) ** 0.5
    assert sorted(r.id for r in one.collect()) == sorted(r.id for r in two.collect())


def brute_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_components_on_a_long_chain_and_stars(spark):
    # A made-up chain of 300 nodes in shuffled order, a star and isolated nodes.
    rng = np.random.default_rng(7)
    order = [f"n{v:04d}" for v in rng.permutation(300)]
    edges = [(order[i], order[i + 1]) for i in range(299)] + [("s0", f"s{i}") for i in range(1, 50)]
    nodes = order + [f"s{i}" for i in range(50)] + ["lonely", "alone"]
    got = connected_components(
        spark.createDataFrame([(n,) for n in nodes], "node string"),
        spark.createDataFrame(edges, "src string, dst string"),
    )
    expected = brute_components(nodes, edges)
    assert {r.node: (r.component, r.size) for r in got.collect()} == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_cosigner_components_match_union_find(spark, request, which):
    from ledgerlens.plans.ledger import stage

    folder = request.getfixturevalue(which)
    rows = stage(spark, folder, ["signers"]).collect()
    nodes = sorted({s for r in rows for s in (r.signers or [])})
    edges = [(s, min(r.signers)) for r in rows for s in (r.signers or [])]
    expected = brute_components(nodes, edges)
    got = {r.signer: (r.component, r.size) for r in analytics.cosigner_components(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["small", "odd"])
def test_address_overlap_matches_union_find(spark, request, which):
    from ledgerlens.operators.stage import accepted_rows
    from ledgerlens.plans.ledger import landed_raw_rows

    rows = accepted_rows(landed_raw_rows(spark, request.getfixturevalue(which), keep=("batch_id", "seq", "address")))
    first, edges, nodes = {}, [], set()
    for r in rows.select("id", "address").where("address is not null").collect():
        nodes.add(r.address)
        edges.append((r.address, first.setdefault(r.id, r.address)))
    got = analytics.address_overlap_components(spark, request.getfixturevalue(which)).where("address is not null")
    assert {r.address: (r.component, r.size) for r in got.collect()} == brute_components(sorted(nodes), edges)


def test_star_edges_never_pair_all_members(spark):
    members = spark.createDataFrame([("g", f"m{i}") for i in range(100)], "grp string, member string")
    edges = star_edges(members, "grp", "member").collect()
    assert len(edges) == 99 and {e.dst for e in edges} == {"m0"}


def test_forecast_recovers_a_linear_trend(spark):
    # Made-up daily counts: program A grows by 2 a day from 10, B is flat at 5 with missing days.
    as_of = dt.date(2024, 2, 1)
    first = as_of - dt.timedelta(days=28)
    rows = []
    for t in range(28):
        day = first + dt.timedelta(days=t)
        rows += [("A", day)] * (10 + 2 * t)
        if t % 2 == 0:
            rows += [("B", day)] * 5
    stage = spark.createDataFrame(rows, "executing_account string, blockDate date")
    got = {(r.program_called, r.forecast_date): r.forecast_transactions for r in volume_forecast(stage, as_of).collect()}
    for h in range(7):
        day = as_of + dt.timedelta(days=h)
        assert got[("A", day)] == pytest.approx(10 + 2 * (28 + h))
        series = np.array([5.0 if t % 2 == 0 else 0.0 for t in range(28)])
        slope, intercept = np.polyfit(np.arange(28), series, 1)
        assert got[("B", day)] == pytest.approx(max(0.0, intercept + slope * (28 + h)))


def test_forecast_held_out_week(spark, data_dir):
    from pyspark.sql import functions as F

    from ledgerlens.plans.ledger import stage as build_stage

    folder = f"{data_dir}/sf0.01"
    st = build_stage(spark, folder, ["blockDate", "executing_account"])
    as_of = dt.date(2024, 1, 15)
    fc = volume_forecast(st, as_of, history_days=28, horizon=7)
    programs = {r[0] for r in st.select("executing_account").distinct().collect()}
    rows = fc.collect()
    assert {r.program_called for r in rows} == programs
    assert all(r.forecast_transactions >= 0 for r in rows) and len(rows) == 7 * len(programs)
    held_out = st.where(F.col("blockDate").between(as_of, as_of + dt.timedelta(days=6)))
    actual = {(r[0], r[1]): r[2] for r in held_out.groupBy("executing_account", "blockDate").count().collect()}
    model_err = sum(abs(r.forecast_transactions - actual.get((r.program_called, r.forecast_date), 0)) for r in rows)
    zero_err = sum(actual.get((r.program_called, r.forecast_date), 0) for r in rows)
    assert model_err < zero_err


@pytest.mark.parametrize("which", ["small", "odd"])
def test_signer_retention_matches_sql(spark, request, which):
    from compare import assert_same
    from ledgerlens.plans import reports_sql

    folder = request.getfixturevalue(which)
    assert_same(analytics.signer_retention(spark, folder), folder, reports_sql.SIGNER_RETENTION)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_fee_quantiles_are_real_fees_near_their_rank(spark, request, which):
    from ledgerlens.plans.ledger import stage

    folder = request.getfixturevalue(which)
    fees = {}
    for r in stage(spark, folder, ["executing_account", "fee"]).collect():
        if r.fee is not None:
            fees.setdefault(r.executing_account, []).append(r.fee)
    got = analytics.program_fee_quantiles(spark, folder).collect()
    assert {r.program_called for r in got} == set(fees)
    for r in got:
        values = sorted(fees[r.program_called])
        assert r.transactions == len(values)
        for q, v in ((0.5, r.fee_p50), (0.9, r.fee_p90), (0.99, r.fee_p99)):
            ranks = [i for i, x in enumerate(values, start=1) if x == v]
            assert ranks and min(abs(i - q * len(values)) for i in ranks) <= 0.01 * len(values) + 1


def test_distinct_estimates_within_three_percent(spark):
    from pyspark.sql import functions as F

    from ledgerlens.operators.sketches import distinct_estimate

    # Made-up values: group "big" has 150000 distinct values, "middle" 3000, "small" 17, each repeated.
    sizes = {"big": 150_000, "middle": 3_000, "small": 17}
    groups = [spark.range(2 * n).select(F.lit(g).alias("g"), (F.col("id") % n).cast("string").alias("v")) for g, n in sizes.items()]
    rows = groups[0].unionByName(groups[1]).unionByName(groups[2]).repartition(6)
    got = {r.g: r.est for r in rows.groupBy("g").agg(distinct_estimate("v").alias("est")).collect()}
    assert round(got["small"]) == 17
    assert all(abs(got[g] - n) <= 0.03 * n for g, n in sizes.items())
    assert rows.where("false").agg(distinct_estimate("v").alias("est")).first().est == 0


def test_star_edges_broadcast_no_groups(spark):
    members = spark.range(100).selectExpr("string(id div 2) AS grp", "string(id) AS member")
    edges = star_edges(members, "grp", "member")
    assert edges.count() == 50
    assert "Broadcast" not in edges._jdf.queryExecution().toString()

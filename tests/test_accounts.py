"""Reports on accounts, calls, signers and lineage against a plain-Python reading of the same tables."""

import datetime as dt
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from ledgerlens.operators import accounts, patterns
from ledgerlens.plans import extract, reports
from ledgerlens.sources.tables import table_path
from test_brute_force import CUTOFF, get, load_json


@pytest.fixture(params=["small", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def at(items, index):
    return items[index] if isinstance(index, int) and items and 0 <= index < len(items) else None


def raw_rows(folder):
    for r in pq.read_table(table_path(folder, "raw_transaction")).to_pylist():
        signers = None if r["signers"] is None else [s for s in r["signers"].strip("{}").split(",") if s]
        yield {**r, "signers": signers, "tx": load_json(r["transaction"]), "meta": load_json(r["meta"])}
    for r in pq.read_table(table_path(folder, "landed_transactions")).to_pylist():
        doc = load_json(r["doc"])
        time = get(doc, "blockTime") if isinstance(doc, dict) else None
        if time is None or time < CUTOFF:
            continue
        keys = get(doc, "transaction", "message", "accountKeys")
        count = get(doc, "transaction", "message", "header", "numRequiredSignatures")
        yield {
            "id": get(doc, "transaction", "signatures", 0),
            "batch_id": r["batch_id"],
            "seq": r["seq"],
            "slot": get(doc, "slot"),
            "blockDate": dt.date(1970, 1, 1) + dt.timedelta(days=time // 86400),
            "executing_account": at(keys, get(doc, "transaction", "message", "instructions", 0, "programIdIndex")),
            "signers": None if count is None or keys is None else keys[:count],
            "tx": doc["transaction"],
            "meta": doc.get("meta"),
        }


def plain_stage(folder):
    first = {}
    for r in raw_rows(folder):
        if r["id"] is not None and r["executing_account"] is not None:
            old = first.setdefault(r["id"], r)
            if (r["batch_id"], r["seq"]) < (old["batch_id"], old["seq"]):
                first[r["id"]] = r
    return list(first.values())


def all_accounts(row):
    loaded = get(row["meta"], "loadedAddresses") or {}
    return (get(row["tx"], "message", "accountKeys") or []) + (loaded.get("writable") or []) + (loaded.get("readonly") or [])


def plain_balances(stage):
    latest = {}
    for r in stage:
        seen, amounts = {}, get(r["meta"], "postBalances")
        for place, account in enumerate(all_accounts(r)):
            if account is not None and at(amounts, place) is not None:
                seen.setdefault(account, amounts[place])
        for account, balance in seen.items():
            given = (-1 if r["slot"] is None else r["slot"], r["id"].encode(), balance, r["slot"], r["id"])
            latest[account] = max(latest.get(account, given), given)
    return {(account, *given[2:]) for account, given in latest.items()}


def rows_of(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(map(repr, rows)))
    return rows


def test_balances(spark, folder):
    stage = plain_stage(folder)
    assert set(rows_of(reports.account_balances(spark, folder))) == plain_balances(stage)
    expected, months = set(), accounts.month_ends(dt.date(2023, 1, 5), dt.date(2024, 1, 1))
    assert len(months) == 13 and months[1] == dt.date(2023, 2, 28)
    for day in months:
        expected |= {(day, *row) for row in plain_balances([r for r in stage if r["blockDate"] <= day])}
    assert set(rows_of(reports.balance_as_of(spark, folder))) == expected


def test_balance_ties(spark):
    rows = [
        ("a", 5, [("x", 1), ("y", 2), ("x", 3)]),  # the first position counts
        ("b", 5, [("y", 4)]),  # equal slots: the larger id
        ("c", None, [("x", 9), ("z", 7)]),  # a slot that is not known is the oldest
    ]
    stage = spark.createDataFrame(rows, "id string, slot long, balances array<struct<account: string, balance: long>>")
    assert {(r.account, r.balance) for r in accounts.latest_balances(stage).collect()} == {("x", 1), ("y", 4), ("z", 7)}


def test_instruction_calls(spark, folder):
    stage, expected = plain_stage(folder), {}
    for r in stage:
        for place, call in enumerate(get(r["tx"], "message", "instructions") or []):
            touched = call.get("accounts")
            every = all_accounts(r)
            names = None if touched is None else [at(every, i) for i in touched]
            program = at(get(r["tx"], "message", "accountKeys"), call.get("programIdIndex"))
            expected[r["id"], place] = (r["blockDate"], program, names, call.get("data"))
    found = rows_of(reports.instruction_calls(spark, folder))
    assert {r[:2]: r[2:] for r in found} == expected and len(found) == len(expected)
    programs = {r["id"]: r["executing_account"] for r in stage}
    assert all(r[3] == programs[r[0]] for r in found if r[1] == 0)


@pytest.mark.parametrize("one_in", [1000, 30])
def test_call_patterns(spark, folder, one_in):
    counts, stage = Counter(), plain_stage(folder)
    for r in stage:
        keys = get(r["tx"], "message", "accountKeys")
        calls = [at(keys, c.get("programIdIndex")) for c in get(r["tx"], "message", "instructions") or []]
        calls = [c for c in calls if c is not None]
        counts.update({p for size in range(2, len(calls) + 1) for p in combinations(calls, size)})
    expected = {(">".join(p), len(p), n) for p, n in counts.items() if n * one_in >= len(stage)}
    table = reports.stage(spark, folder, ["program_sequence"])
    assert set(rows_of(patterns.call_patterns(table, one_in))) == expected and expected


def test_repeated_programs_in_patterns(spark):
    stage = spark.createDataFrame([(["a", "b", "a", "a"],), (["a", "a"],), ([],), (None,)], "program_sequence array<string>")
    found = {r.pattern: r.transactions for r in patterns.call_patterns(stage, 2).collect()}
    assert found == {"a>a": 2} and patterns.call_patterns(stage.where("false"), 2).count() == 0


def test_signers(spark, folder):
    stage, weeks, last, audience = plain_stage(folder), defaultdict(set), {}, defaultdict(set)
    for r in stage:
        for signer in r["signers"] or []:
            day = r["blockDate"]
            weeks[signer].add(day - dt.timedelta(days=day.weekday()))
            last[signer] = max(last.get(signer, day), day)
            audience[r["executing_account"]].add(signer)
    day = dt.date(2024, 1, 18)
    churned = {(s, last[s], len(w)) for s, w in weeks.items() if last[s] < day and len(w) > 2}
    assert set(rows_of(reports.signer_churn(spark, folder))) == churned
    shared = {}
    for a, b in combinations(sorted(audience), 2):
        if both := audience[a] & audience[b]:
            shared[a, b] = (len(both), len(both) / len(audience[a] | audience[b]))
    assert {r[:2]: r[2:] for r in rows_of(reports.program_audience_overlap(spark, folder))} == shared and shared


def test_lineage(spark, folder):
    raw, documents, outcomes, listed = defaultdict(bool), set(), defaultdict(set), defaultdict(set)
    for r in raw_rows(folder):
        raw[r["id"]] |= r["executing_account"] is not None
    for r in pq.read_table(table_path(folder, "landed_transactions")).to_pylist():
        doc = load_json(r["doc"])
        documents.add(get(doc, "transaction", "signatures", 0) if isinstance(doc, dict) else None)
    decoded = {r.request_key: r.outcome for r in extract.decode_responses(spark, folder).collect()}
    for r in pq.read_table(table_path(folder, "rpc_responses")).to_pylist():
        if r["method"] == "getTransaction":
            outcomes[load_json(r["params"])[0]].add(decoded[r["request_key"]])
    entries = extract.extract_signatures(spark, folder).select("signature", "address").collect()
    for signature, address in entries:
        listed[signature] |= {address} - {None}
    listed.pop(None, None)

    def status(signature):
        if signature in raw:
            return "staged" if raw[signature] else "rejected"
        if signature in documents:
            return "dropped"
        return ("fetched" if "ok" in outcomes[signature] else "failed") if signature in outcomes else "pending"

    found = set(rows_of(reports.transaction_lineage(spark, folder)))
    assert found == {(s, len(a), status(s)) for s, a in listed.items()} and found
    waiting = {r[0] for r in found if r[2] in ("fetched", "failed", "pending")}
    assert waiting == {r.signature for r in extract.skip_fetched(spark, folder).collect()}

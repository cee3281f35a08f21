"""What is known about signers, failures and balance gaps against a plain-Python reading of the same tables."""

import json
from collections import defaultdict

from ledgerlens.functions.documents import failure_cause
from ledgerlens.operators import accounts, signers
from ledgerlens.plans import analytics, reports
from pyspark.sql import functions as F
from test_accounts import all_accounts, at, folder, get, plain_stage, rows_of


def failed(row):
    return get(row["meta"], "err") is not None


def test_signer_history(spark, folder):
    signed, expected = defaultdict(list), set()
    for r in plain_stage(folder):
        for signer in set(r["signers"] or []):
            signed[signer].append(r)
    time = {r.id: r.blockTime for r in reports.stage(spark, folder, ["blockTime"]).collect()}
    for signer, rows in signed.items():
        for r in rows:
            past = [p for p in rows if time[p["id"]] < time[r["id"]]]
            since = time[r["id"]] - max(time[p["id"]] for p in past) if past else None
            programs = {p["executing_account"] for p in past}
            expected.add((r["id"], signer, len(past), len(programs), sum(map(failed, past)), since))
    assert set(rows_of(reports.signer_history(spark, folder))) == expected and expected


def test_history_over_days_and_seconds(spark):
    rows = [
        ("a", 86399, "p", True, ["x", "x", None]),
        ("b", 86399, "q", False, ["x"]),  # the same second: a and b do not see each other
        ("c", 86400, "p", False, ["x", "y"]),
        ("d", 864000, "r", True, ["x"]),
        ("e", None, "s", True, ["x"]),  # without a time: no past, and in no other's
        ("f", 5, "p", True, None),
    ]
    stage = spark.createDataFrame(rows, "id string, blockTime long, executing_account string, failed boolean, signers array<string>")
    assert set(rows_of(signers.signer_history(stage))) == {
        ("a", "x", 0, 0, 0, None),
        ("b", "x", 0, 0, 0, None),
        ("c", "x", 2, 2, 1, 1),
        ("c", "y", 0, 0, 0, None),
        ("d", "x", 3, 2, 1, 777600),
        ("e", "x", 0, 0, 0, None),
    }
    assert signers.signer_history(stage.where("false")).count() == 0


def plain_exposure(rows, source):
    """Slot by slot: within one slot, exposure spreads until nothing changes."""
    exposed = {source: None}
    by_slot = defaultdict(list)
    for slot, names in rows:
        if slot is not None:
            by_slot[slot].append(set(names or []))
    for slot in sorted(by_slot):
        before = -1
        while before != len(exposed):
            before = len(exposed)
            for names in by_slot[slot]:
                if names & exposed.keys():
                    exposed.update({n: slot for n in names - exposed.keys()})
    return {(n, slot) for n, slot in exposed.items() if n != source}


def test_signer_exposure(spark, folder):
    counts, stage = defaultdict(int), plain_stage(folder)
    for r in stage:
        for signer in set(r["signers"] or []):
            counts[signer] += 1
    source = min(counts, key=lambda s: (-counts[s], s.encode()))
    found = set(rows_of(reports.signer_exposure(spark, folder)))
    assert found == plain_exposure([(r["slot"], r["signers"]) for r in stage], source) and found
    component = {r.signer: r.component for r in analytics.cosigner_components(spark, folder).collect()}
    assert {component[signer] for signer, _ in found} == {component[source]}


def test_exposure_runs_forward_only(spark):
    rows = [
        (5, ["s", "a"]),
        (4, ["a", "early"]),  # before a was exposed
        (5, ["a", "b"]),  # the same slot passes it on
        (9, ["s", "late"]),
        (7, ["b", "c"]),
        (8, ["c", "late"]),  # a longer way that is earlier than the direct one
        (8, ["late", "last"]),
        (None, ["s", "never"]),
        (6, None),
    ]
    stage = spark.createDataFrame([(str(i), *r) for i, r in enumerate(rows)], "id string, slot long, signers array<string>")
    expected = {("a", 5), ("b", 5), ("c", 7), ("late", 8), ("last", 8)}
    assert set(rows_of(signers.signer_exposure(stage, "s"))) == expected == plain_exposure(rows, "s")
    assert signers.busiest_signer(stage) == "a" and signers.busiest_signer(stage.where("slot = 6")) is None
    assert signers.signer_exposure(stage, None).count() == 0


def test_failure_causes(spark, folder):
    expected = set()
    for r in filter(failed, plain_stage(folder)):
        cause, place, program = r["meta"]["err"], None, None
        if isinstance(cause, dict) and "InstructionError" in cause:
            place, cause = cause["InstructionError"]
            called = at(get(r["tx"], "message", "instructions"), place)
            program = at(get(r["tx"], "message", "accountKeys"), get(called, "programIdIndex"))
        error, code = next(iter(cause.items())) if isinstance(cause, dict) else (cause, None)
        expected.add((r["id"], place, program, error, code))
    assert set(rows_of(reports.failure_causes(spark, folder))) == expected and expected


def test_forms_of_errors(spark):
    transaction = json.dumps({"message": {"accountKeys": ["k", "p"], "instructions": [{"programIdIndex": 1}]}})
    forms = {
        '{"InstructionError":[0,{"Custom":6001}]}': (0, "p", "Custom", 6001),
        '{"InstructionError":[3,"InvalidAccountData"]}': (3, None, "InvalidAccountData", None),
        '{"InstructionError":[0,{"BorshIoError":"12"}]}': (0, "p", "BorshIoError", None),  # a text is no code
        '{"DuplicateInstruction":4}': (None, None, "DuplicateInstruction", 4),
        '{"InsufficientFundsForRent":{"account_index":2}}': (None, None, "InsufficientFundsForRent", None),
        '"AccountNotFound"': (None, None, "AccountNotFound", None),
        "7": (None, None, None, None),
    }
    rows = spark.createDataFrame([(form, f'{{"err":{form}}}', transaction) for form in forms], "form string, meta string, tx string")
    found = rows.select("form", failure_cause(F.col("tx"), F.col("meta")).alias("f")).select("form", "f.*")
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == forms


def test_balance_gaps(spark, folder):
    known, expected = defaultdict(list), set()
    for r in plain_stage(folder):
        seen = set()
        for place, account in enumerate(all_accounts(r)):
            both = at(get(r["meta"], "preBalances"), place), at(get(r["meta"], "postBalances"), place)
            if r["slot"] is not None and account is not None and None not in both and account not in seen:
                seen.add(account)
                known[account].append((r["slot"], r["id"].encode(), *both, r["id"]))
    for account, rows in known.items():
        rows.sort()
        for old, new in zip(rows, rows[1:]):
            if new[2] != old[3]:
                expected.add((account, new[4], old[4], new[2] - old[3]))
    assert set(rows_of(reports.balance_gaps(spark, folder))) == expected and expected
    for span in (1, 1 << 40):  # every slot on its own, and all of them together
        stage = reports.stage(spark, folder, ["slot", "balance_changes"])
        assert set(rows_of(accounts.balance_gaps(stage, span))) == expected

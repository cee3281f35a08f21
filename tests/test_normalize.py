"""Normalization of documents: derived columns on edge cases, and payloads kept exactly."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from ledger_rows import AS_OF, LANDED_AT, LANDED_DDL, landed_rows
from ledgerlens.operators.normalize import corrupt_documents, normalize_documents
from ledgerlens.plans.store import LedgerStore


def jv(text):
    return None if text is None else json.loads(text, parse_float=Decimal)


def test_edge_rows(spark):
    rows = spark.createDataFrame(landed_rows(1), LANDED_DDL)
    got = {r.seq: r for r in normalize_documents(rows, AS_OF, ingested_at=LANDED_AT).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 10, 11, 12, 13, 14]  # 8 too old, 9 without time
    assert (got[2].id, got[2].executing_account, got[2].signers) == ("t2", "P2", ["A", "B"])
    assert got[1].blockDate == dt.date(2024, 1, 18) and got[2].blockDate == dt.date(2024, 1, 24)
    assert got[10].id is None and got[11].executing_account is None and got[12].executing_account is None
    assert got[13].signers == [] and got[13].executing_account == "P3"
    assert got[7].blockTime == 1643068800
    assert all(r.sys_insertdatetime == LANDED_AT for r in got.values())


def test_payloads_keep_exact_values(spark, tmp_path):
    # A made-up document with numbers no double can hold, nulls, unicode and a pretty-printed layout.
    meta = {"fee": 5000, "err": None, "rewards": [18446744073709551615, Decimal("123456789012345678.123456")], "memo": "ñ ✓  "}
    tx = {"signatures": ["s1"], "message": {"header": {"numRequiredSignatures": 1}, "accountKeys": ["K", "P"], "instructions": [{"programIdIndex": 1}]}}
    doc = json.dumps({"blockTime": 1705708800, "slot": 9, "meta": meta, "transaction": tx}, indent=2, default=str).replace(
        '"123456789012345678.123456"', "123456789012345678.123456"
    )
    landed = spark.createDataFrame([("20240125", 1, 1, "a", LANDED_AT, doc)], LANDED_DDL)
    raw = normalize_documents(landed, AS_OF, ingested_at=LANDED_AT)
    row = raw.first()
    assert jv(row.meta) == meta and jv(row.transaction) == tx
    store = LedgerStore(spark, str(tmp_path / "ledger"))
    store.load(raw, [1], load_id=1, as_of=AS_OF)
    staged = store.stage().select(F.to_json("meta").alias("m"), F.to_json("transaction").alias("t")).first()
    assert jv(staged.m) == meta and jv(staged.t) == tx
    assert store.stage_rows().first().fee == 5000


def test_null_meta_and_corrupt_documents(spark):
    docs = ['{"blockTime": 1705708800, "meta": null, "transaction": {"signatures": []}}', "", "null", "[]", "<html>", '{"a": 1', "{}"]
    landed = spark.createDataFrame(
        [("20240125", 1, i, "a", LANDED_AT, d) for i, d in enumerate(docs)], LANDED_DDL
    )
    raw = normalize_documents(landed, AS_OF).collect()
    assert len(raw) == 1 and raw[0].meta is None and raw[0].id is None
    bad = sorted(r.seq for r in corrupt_documents(landed).collect())
    assert bad == [1, 2, 3, 4, 5]


def test_text_after_an_object_is_not_an_object(spark):
    # Made-up documents: a complete object followed by stray text (which may close an array around it), and one with trailing spaces.
    docs = [f'{{"blockTime": 1705708800}}{rest}' for rest in (" x", "  \n", '{"a": 1}', ",0],[{}", ", {}")]
    landed = spark.createDataFrame([("20240125", 1, i, "a", LANDED_AT, d) for i, d in enumerate(docs)], LANDED_DDL)
    assert [r.seq for r in corrupt_documents(landed).collect()] == [0, 2, 3, 4]

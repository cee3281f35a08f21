"""Landed documents read by Spark against a plain-Python reading of the same documents."""

import datetime as dt
import json
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ledgerlens.plans import extract, jobs
from ledgerlens.sources.tables import table_path

CUTOFF = 1643068800


def load_json(text):
    try:
        return json.loads(text, parse_float=Decimal)
    except (TypeError, ValueError):
        return None


def get(obj, *path):
    for key in path:
        if isinstance(key, int):
            if not isinstance(obj, list) or not 0 <= key < len(obj):
                return None
        elif not isinstance(obj, dict):
            return None
        else:
            obj = obj.get(key)
            continue
        obj = obj[key]
    return obj


def expected_rows(folder):
    out = []
    for r in pq.read_table(table_path(folder, "landed_transactions")).to_pylist():
        doc = load_json(r["doc"])
        out.append((r, doc if isinstance(doc, dict) else None))
    return out


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scan_landing_fields(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(
        ((r.seq, r.corrupt, r.block_time, r.slot, r.signatures, r.num_required, r.account_keys, r.program_indexes,
          None if r.meta is None else load_json(r.meta)) for r in extract.scan_landing(spark, folder).collect()),
        key=repr,
    )
    expected = []
    for row, doc in expected_rows(folder):
        if doc is None:
            expected.append((row["seq"], True, None, None, None, None, None, None, None))
            continue
        ins = get(doc, "transaction", "message", "instructions")
        expected.append((
            row["seq"], False, get(doc, "blockTime"), get(doc, "slot"), get(doc, "transaction", "signatures"),
            get(doc, "transaction", "message", "header", "numRequiredSignatures"),
            get(doc, "transaction", "message", "accountKeys"),
            None if ins is None else [get(i, "programIdIndex") for i in ins],
            get(doc, "meta"),
        ))
    assert got == sorted(expected, key=repr)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_transform_rows(spark, request, which):
    folder = request.getfixturevalue(which)
    got = sorted(
        ((r.seq, r.batch_id, r.id, r.blockTime, r.blockDate, r.executing_account, r.signers,
          load_json(r.meta) if r.meta is not None else None, load_json(r.transaction) if r.transaction else None)
         for r in jobs.transform_job(spark, folder).collect()),
        key=repr,
    )
    expected = []
    for row, doc in expected_rows(folder):
        bt = get(doc, "blockTime") if doc is not None else None
        if bt is None or bt < CUTOFF:
            continue
        keys = get(doc, "transaction", "message", "accountKeys")
        idx = get(doc, "transaction", "message", "instructions", 0, "programIdIndex")
        n = get(doc, "transaction", "message", "header", "numRequiredSignatures")
        program = keys[idx] if keys is not None and isinstance(idx, int) and 0 <= idx < len(keys) else None
        signers = keys[:n] if keys is not None and isinstance(n, int) and n >= 0 else None
        expected.append((
            row["seq"], row["batch_id"], get(doc, "transaction", "signatures", 0), bt,
            dt.date(1970, 1, 1) + dt.timedelta(days=bt // 86400), program, signers,
            get(doc, "meta"), get(doc, "transaction"),
        ))
    assert got == sorted(expected, key=repr)

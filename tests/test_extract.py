"""Fetch-phase operators: request building, response decoding, listing, cap, fetch and landing."""

import json
import os
from decimal import Decimal

import pytest

from compare import assert_same, duckdb_rows
from ledgerlens.operators import responses as R
from ledgerlens.plans import extract, extract_sql


def jv(text):
    """JSON value of a text, with decimals kept exactly."""
    return None if text is None else json.loads(text, parse_float=Decimal)


def canon(value) -> str:
    """Canonical text of a JSON value: sorted keys, equal numbers written alike."""
    return json.dumps(value, sort_keys=True, default=lambda d: str(d.normalize()))


@pytest.mark.parametrize(
    "name",
    ["extract_signatures", "cap_signatures", "ingest_counts", "response_outcome_summary", "fetch_retry_backlog", "skip_fetched"],
)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_extract_reports_match_sql(spark, request, which, name):
    folder = request.getfixturevalue(which)
    assert_same(getattr(extract, name)(spark, folder), folder, getattr(extract_sql, name.upper()))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_decode_outcomes_and_results(spark, request, which):
    folder = request.getfixturevalue(which)
    decoded = extract.decode_responses(spark, folder)
    assert_same(decoded.select("request_key", "method", "outcome"), folder, extract_sql.DECODE_OUTCOMES)
    _, expected = duckdb_rows(folder, "SELECT request_key, body FROM rpc_responses")
    bodies = dict(expected)
    for row in decoded.collect():
        if row.outcome == "ok":
            assert jv(row.result) == jv(bodies[row.request_key])["result"]
        else:
            assert row.result is None


@pytest.mark.parametrize("which", ["small", "odd"])
def test_drop_missing_keeps_documents(spark, request, which):
    folder = request.getfixturevalue(which)
    docs = extract.drop_missing(spark, folder)
    assert_same(docs.select("request_key", "signature", "block_time"), folder, extract_sql.DROP_MISSING_KEYS)
    _, bodies = duckdb_rows(folder, "SELECT request_key, body FROM rpc_responses")
    bodies = dict(bodies)
    for row in docs.collect():
        assert jv(row.result) == jv(bodies[row.request_key])["result"]


@pytest.mark.parametrize("which", ["small", "odd"])
def test_request_bodies(spark, request, which):
    folder = request.getfixturevalue(which)
    listing = extract.build_listing_requests(spark, folder)
    assert_same(listing.select("address", "method"), folder, extract_sql.BUILD_LISTING_REQUEST_KEYS)
    for row in listing.collect():
        assert jv(row.body) == {"jsonrpc": "2.0", "id": 1, "method": "getSignaturesForAddress", "params": [row.address]}
    lookups = extract.build_transaction_requests(spark, folder)
    assert_same(lookups.select("signature", "method"), folder, extract_sql.BUILD_TRANSACTION_REQUEST_KEYS)
    for row in lookups.collect():
        assert jv(row.body) == {
            "jsonrpc": "2.0",
            "id": 1,
            "method": "getTransaction",
            "params": [row.signature, {"maxSupportedTransactionVersion": 0}],
        }


# Response envelopes made up for the test: (status, body, expected outcome).
ENVELOPES = [
    (200, '{"result":[{"signature":"t1"},{"signature":"t2"}]}', "ok"),
    (200, '{"result":[]}', "ok"),
    (200, '{"result":null}', "null_result"),
    (200, '{"error":{"code":1}}', "api_error"),
    (200, '{"error":null,"result":{"slot":1}}', "api_error"),
    (200, '{"id":1}', "missing_result"),
    (200, "[1,2]", "missing_result"),
    (200, "<html>", "invalid_json"),
    (200, "", "invalid_json"),
    (200, None, "invalid_json"),
    (200, "429 Too Many Requests", "invalid_json"),
    (200, '{"result":1}{"b":2}', "invalid_json"),
    (200, '{"result":1},{"b":2}', "invalid_json"),
    (200, '{"result":1}],[{"b":2}', "invalid_json"),
    (200, '{"result":1},0],[3', "invalid_json"),
    (200, "1,0] x", "invalid_json"),
    (429, "{}", "http_error"),
    (503, '{"result":1}', "http_error"),
    (None, None, "transport_error"),
]


def test_envelope_outcomes(spark):
    rows = [
        (f"k{i}", "a", "getSignaturesForAddress", '["a"]', status, body, 1, None)
        for i, (status, body, _) in enumerate(ENVELOPES)
    ]
    df = spark.createDataFrame(
        rows,
        "request_key string, address string, method string, params string, http_status int, body string, attempts int, requested_at timestamp",
    )
    got = {r.request_key: r.outcome for r in R.decode_responses(df).collect()}
    assert got == {f"k{i}": outcome for i, (_, _, outcome) in enumerate(ENVELOPES)}
    listed = R.listed_signatures(df).orderBy("request_key", "pos").collect()
    assert [(r.request_key, r.pos, r.signature) for r in listed] == [("k0", 0, "t1"), ("k0", 1, "t2")]
    counts = {r.request_key: (r.listed, r.kept, r.fetched) for r in R.ingest_counts(df).collect()}
    assert counts == {"k0": (2, 2, 0), "k1": (0, 0, 0)}


def test_cap_keeps_first_k_with_duplicates(spark):
    # A made-up listing of 12 entries where the first signature is listed twice.
    entries = [{"signature": "s0"}, {"signature": "s0"}] + [{"signature": f"s{i}"} for i in range(1, 11)]
    df = spark.createDataFrame(
        [("k", "a", "getSignaturesForAddress", '["a"]', 200, json.dumps({"result": entries}), 1, None)],
        "request_key string, address string, method string, params string, http_status int, body string, attempts int, requested_at timestamp",
    )
    capped = R.cap_signatures(R.listed_signatures(df), 10).orderBy("pos").collect()
    assert [r.signature for r in capped] == ["s0", "s0"] + [f"s{i}" for i in range(1, 9)]


def test_registered_fetch_answers_every_request(spark, small):
    got = extract.fetch_json(spark, small).collect()
    asked = extract.build_listing_requests(spark, small).count() + extract.build_transaction_requests(spark, small).count()
    assert len(got) == len({r.request_key for r in got}) == asked
    assert sum(r.http_status == 200 for r in got) > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_compact_files_keeps_every_row(spark, request, which):
    folder = request.getfixturevalue(which)
    out = extract.compact_files(spark, folder)
    _, expected = duckdb_rows(
        folder, "SELECT run_date, batch_id, seq, address, landed_at, doc FROM landed_transactions"
    )
    from compare import normalized

    assert normalized([tuple(r) for r in out.collect()]) == normalized(expected)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_scan_landing_flags_corrupt(spark, request, which):
    folder = request.getfixturevalue(which)
    scanned = extract.scan_landing(spark, folder)
    _, expected = duckdb_rows(
        folder,
        "SELECT seq, batch_id, run_date, NOT (CASE WHEN json_valid(doc) THEN json_type(doc::JSON) = 'OBJECT' ELSE false END), "
        "CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT' THEN TRY_CAST(json_extract(doc, '$.blockTime') AS BIGINT) END "
        "FROM landed_transactions",
    )
    from compare import normalized

    got = scanned.select("seq", "batch_id", "run_date", "corrupt", "block_time").collect()
    assert normalized([tuple(r) for r in got]) == normalized(expected)
    bad = [r for r in scanned.collect() if r.corrupt]
    assert all(r.block_time is None and r.signatures is None and r.meta is None for r in bad)


def test_extract_job_lands_successful_lookups(spark, small):
    landed = extract.extract_job(spark, small)
    docs = extract.drop_missing(spark, small).collect()
    listed = {r.signature for r in extract.extract_signatures(spark, small).collect()}
    expected = {canon(jv(r.result)) for r in docs if r.signature in listed}
    got = [canon(jv(r.doc)) for r in landed.collect()]
    assert set(got) == expected
    assert {(r.run_date, r.batch_id) for r in landed.collect()} <= {("20240125", 1)}

"""Reference SQL (DuckDB dialect) for the fetch-phase reports, used to test them.

Responses are classified with DuckDB's JSON functions in the same rule order
as ``ledgerlens.operators.responses.with_outcome``.
"""

_OUTCOMES = r"""
WITH decoded AS (
  SELECT *,
         CASE WHEN http_status IS NULL THEN 'transport_error'
              WHEN http_status >= 400 THEN 'http_error'
              WHEN body IS NULL OR NOT json_valid(body) THEN 'invalid_json'
              WHEN json_type(body::JSON) = 'OBJECT' AND json_exists(body, '$.error') THEN 'api_error'
              WHEN json_type(body::JSON) <> 'OBJECT' OR NOT json_exists(body, '$.result') THEN 'missing_result'
              WHEN json_type(body, '$.result') = 'NULL' THEN 'null_result'
              ELSE 'ok' END AS outcome
  FROM rpc_responses),
listings AS (
  SELECT request_key, address,
         CASE WHEN json_type(body, '$.result') = 'ARRAY'
              THEN CAST(json_extract(body, '$.result') AS JSON[]) END AS entries
  FROM decoded WHERE method = 'getSignaturesForAddress' AND outcome = 'ok'),
entries AS (
  SELECT request_key, address,
         CAST(unnest(generate_series(0, len(entries) - 1)) AS INTEGER) AS pos,
         json_extract_string(unnest(entries), '$.signature') AS signature
  FROM listings WHERE entries IS NOT NULL),
lookups AS (
  SELECT *, json_extract_string(params, '$[0]') AS signature FROM decoded WHERE method = 'getTransaction')
"""

EXTRACT_SIGNATURES = _OUTCOMES + "SELECT request_key, address, pos, signature FROM entries"

CAP_SIGNATURES = _OUTCOMES + "SELECT request_key, address, pos, signature FROM entries WHERE pos < 10"

DECODE_OUTCOMES = _OUTCOMES + "SELECT request_key, method, outcome FROM decoded"

INGEST_COUNTS = _OUTCOMES + r"""
, ok_sigs AS (SELECT DISTINCT signature FROM lookups WHERE outcome = 'ok')
SELECT l.request_key, l.address,
       CAST(coalesce(len(l.entries), 0) AS BIGINT) AS listed,
       (SELECT count(*) FROM entries e WHERE e.request_key = l.request_key AND e.pos < 10) AS kept,
       (SELECT count(*) FROM entries e WHERE e.request_key = l.request_key AND e.pos < 10
          AND e.signature IN (SELECT signature FROM ok_sigs)) AS fetched
FROM listings l"""

RESPONSE_OUTCOME_SUMMARY = _OUTCOMES + r"""
SELECT method, outcome, count(*) AS requests, count(*) FILTER (WHERE attempts > 1) AS retried,
       CAST(sum(attempts) AS BIGINT) AS attempts
FROM decoded GROUP BY 1, 2"""

FETCH_RETRY_BACKLOG = _OUTCOMES + r"""
, r AS (SELECT signature, outcome, requested_at,
               http_status IS NULL OR http_status = 429 OR http_status BETWEEN 500 AND 599 AS retryable
        FROM lookups)
SELECT signature, count(*) FILTER (WHERE retryable) AS failed_requests,
       max(requested_at) FILTER (WHERE retryable) AS last_requested_at
FROM r GROUP BY signature
HAVING count(*) FILTER (WHERE retryable) > 0 AND count(*) FILTER (WHERE outcome = 'ok') = 0"""

SKIP_FETCHED = _OUTCOMES + r"""
, landed AS (
  SELECT CASE WHEN json_valid(doc) AND json_type(doc::JSON) = 'OBJECT'
              THEN json_extract_string(doc, '$.transaction.signatures[0]') END AS id
  FROM landed_transactions),
fetched AS (SELECT id FROM landed WHERE id IS NOT NULL UNION SELECT id FROM raw_transaction WHERE id IS NOT NULL)
SELECT DISTINCT signature FROM entries
WHERE signature IS NOT NULL AND signature NOT IN (SELECT id FROM fetched)"""

BUILD_TRANSACTION_REQUEST_KEYS = _OUTCOMES + r"""
SELECT DISTINCT signature, 'getTransaction' AS method FROM entries WHERE signature IS NOT NULL"""

BUILD_LISTING_REQUEST_KEYS = r"""
SELECT DISTINCT regexp_replace(address, '^\s+|\s+$', '', 'g') AS address, 'getSignaturesForAddress' AS method
FROM addresses"""

DROP_MISSING_KEYS = _OUTCOMES + r"""
SELECT request_key, signature, TRY_CAST(json_extract(body, '$.result.blockTime') AS BIGINT) AS block_time
FROM lookups WHERE outcome = 'ok'"""

"""Reference SQL (DuckDB dialect) for the topic stream jobs, used to test them.

The topic table is read as a whole: a stream processed to its end must give
the same table however its records were split into micro-batches.
"""

_RECORDS = r"""
WITH t AS (
  SELECT "partition", "offset", "timestamp", value IS NOT NULL AS has_value, TRY(decode(value)) AS doc
  FROM tx_topic),
p AS (
  SELECT *, CASE WHEN doc IS NOT NULL AND json_valid(doc) THEN json_type(doc::JSON) = 'OBJECT' ELSE false END AS is_object
  FROM t),
f AS (
  SELECT "partition", "offset", "timestamp", has_value, is_object,
         CASE WHEN is_object THEN json_extract_string(doc, '$.transaction.signatures[0]') END AS id,
         CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.blockTime') AS BIGINT) END AS blockTime,
         CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.slot') AS BIGINT) END AS slot,
         CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.transaction.message.accountKeys') AS VARCHAR[]) END AS keys,
         CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.transaction.message.header.numRequiredSignatures') AS INTEGER) END AS n,
         CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.transaction.message.instructions[0].programIdIndex') AS INTEGER) END AS idx
  FROM p),
r AS (
  SELECT *,
         DATE '1970-01-01' + CAST(floor(blockTime / 86400) AS INTEGER) AS blockDate,
         CASE WHEN idx >= 0 AND idx < len(keys) THEN keys[idx + 1] END AS executing_account,
         CASE WHEN n >= 0 THEN keys[1:n] END AS signers,
         coalesce(is_object AND blockTime >= 1643068800, false) AS valid
  FROM f)
"""

TOPIC_TRANSFORM = _RECORDS + r"""
SELECT "partition", "offset", id AS out_key, id, blockTime, blockDate, executing_account, signers
FROM r WHERE valid"""

TOPIC_DEAD_LETTER = _RECORDS + r"""
SELECT "partition", "offset",
       CASE WHEN NOT has_value THEN 'null_value'
            WHEN NOT is_object THEN 'not_json'
            WHEN blockTime IS NULL THEN 'null_time'
            WHEN blockTime < 1643068800 THEN 'too_old'
            WHEN id IS NULL THEN 'null_id'
            ELSE 'null_program' END AS reason
FROM r WHERE NOT (valid AND id IS NOT NULL AND executing_account IS NOT NULL)"""

TOPIC_DEDUPE_STREAM = _RECORDS + r"""
SELECT id, "partition", "offset", slot FROM r WHERE valid AND id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1"""

STREAM_DAILY_PROGRAM_COUNTS = _RECORDS + r"""
, firsts AS (
  SELECT * FROM r WHERE valid AND id IS NOT NULL AND executing_account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp", "partition", "offset") = 1)
SELECT blockDate, executing_account, count(*) AS transactions FROM firsts GROUP BY 1, 2"""

STREAM_HOURLY_TOPIC_VOLUME = _RECORDS + r"""
SELECT make_timestamp(CAST(floor(epoch("timestamp") / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       count(*) AS records, count(*) FILTER (WHERE valid) AS valid,
       count(DISTINCT id) FILTER (WHERE valid) AS distinct_ids
FROM r GROUP BY 1"""

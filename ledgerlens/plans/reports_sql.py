"""Reference SQL (DuckDB dialect) for the ledger reports, used to test them.

Each constant is a complete query over the ledger tables registered as views
under their own names.  The SQL restates the rules flat, without the Spark
code's parsing helpers: documents are read with DuckDB's JSON functions, the
signer text is split with list functions and first arrival is a window rank.
"""

# Landed documents as raw-log rows (JSON objects only, no retention yet).
_LANDED_FIELDS = r"""
landed_parsed AS (
  SELECT batch_id, seq, run_date, address, doc,
         CASE WHEN json_valid(doc) THEN json_type(doc::JSON) = 'OBJECT' ELSE false END AS is_object
  FROM landed_transactions),
landed_fields AS (
  SELECT batch_id, seq, run_date, address,
         json_extract_string(doc, '$.transaction.signatures[0]') AS id,
         TRY_CAST(json_extract(doc, '$.blockTime') AS BIGINT) AS blockTime,
         TRY_CAST(json_extract(doc, '$.slot') AS BIGINT) AS slot,
         json_extract(doc, '$.meta') AS meta_json,
         json_extract(doc, '$.transaction') AS tx_json,
         TRY_CAST(json_extract(doc, '$.transaction.message.accountKeys') AS VARCHAR[]) AS keys,
         TRY_CAST(json_extract(doc, '$.transaction.message.header.numRequiredSignatures') AS INTEGER) AS n,
         TRY_CAST(json_extract(doc, '$.transaction.message.instructions[0].programIdIndex') AS INTEGER) AS idx
  FROM landed_parsed WHERE is_object),
landed_raw AS (
  SELECT id, blockTime, slot,
         DATE '1970-01-01' + CAST(floor(blockTime / 86400) AS INTEGER) AS blockDate,
         CASE WHEN idx >= 0 AND idx < len(keys) THEN keys[idx + 1] END AS executing_account,
         CASE WHEN n >= 0 THEN keys[1:n] END AS signers,
         TRY_CAST(json_extract(meta_json, '$.fee') AS BIGINT) AS fee,
         CASE WHEN json_type(meta_json) = 'OBJECT' AND json_type(meta_json, '$.err') IS NOT NULL
                   AND json_type(meta_json, '$.err') <> 'NULL' THEN true ELSE false END AS failed,
         tx_json AS tx,
         batch_id, seq, run_date, address
  FROM landed_fields WHERE blockTime >= 1643068800)"""

_HISTORY = r"""
history_raw AS (
  SELECT id, blockTime, slot, blockDate, executing_account,
         CASE WHEN signers IS NOT NULL THEN list_filter(
           string_split(regexp_replace(regexp_replace(signers, '^\{', ''), '\}$', ''), ','),
           lambda x: x <> '') END AS signers,
         TRY_CAST(json_extract(meta, '$.fee') AS BIGINT) AS fee,
         CASE WHEN json_type(meta) = 'OBJECT' AND json_type(meta, '$.err') IS NOT NULL
                   AND json_type(meta, '$.err') <> 'NULL' THEN true ELSE false END AS failed,
         transaction::JSON AS tx,
         batch_id, seq
  FROM raw_transaction)"""

# Stage: history plus landed rows, keys not null, first (batch_id, seq) per id.
STAGE_PREFIX = (
    "WITH"
    + _LANDED_FIELDS
    + ","
    + _HISTORY
    + r""",
all_raw AS (
  SELECT id, blockTime, slot, blockDate, executing_account, signers, fee, failed, tx, batch_id, seq FROM history_raw
  UNION ALL
  SELECT id, blockTime, slot, blockDate, executing_account, signers, fee, failed, tx, batch_id, seq FROM landed_raw),
stage AS (
  SELECT * FROM all_raw WHERE id IS NOT NULL AND executing_account IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) = 1),
stage_signers AS (
  SELECT DISTINCT id, blockDate, executing_account, unnest(signers) AS signer FROM stage)
"""
)

TRANSACTIONS_PER_PROGRAM = STAGE_PREFIX + """
SELECT executing_account AS program_called, count(DISTINCT id) AS transaction_count
FROM stage GROUP BY 1"""

WEEKLY_ACTIVE_SIGNERS = STAGE_PREFIX + """
SELECT DATE '2024-01-18' AS week_start_date, count(DISTINCT signer) AS distinct_payers
FROM stage_signers WHERE blockDate >= DATE '2024-01-18' AND blockDate <> DATE '2024-01-25'"""

WEEKLY_SIGNER_SERIES = STAGE_PREFIX + """
, days AS (SELECT CAST(d AS DATE) AS d FROM range(DATE '2024-01-08', DATE '2024-01-27', INTERVAL 1 DAY) t(d))
SELECT CAST(d - 7 AS DATE) AS week_start_date,
       (SELECT count(DISTINCT signer) FROM stage_signers s
        WHERE s.blockDate BETWEEN d - 7 AND d - 1) AS distinct_payers
FROM days"""

UPSERT_WEEKLY_USERS = STAGE_PREFIX + """
, new_row AS (
  SELECT DATE '2024-01-18' AS week_start_date, count(DISTINCT signer) AS distinct_payers
  FROM stage_signers WHERE blockDate >= DATE '2024-01-18' AND blockDate <> DATE '2024-01-25')
SELECT week_start_date, CAST(distinct_payers AS BIGINT) AS distinct_payers FROM agg_weekly_users
WHERE week_start_date NOT IN (SELECT week_start_date FROM new_row)
UNION ALL SELECT * FROM new_row"""

UPSERT_PROGRAM_COUNTS = STAGE_PREFIX + """
, new_rows AS (
  SELECT executing_account AS program_called, count(DISTINCT id) AS transaction_count FROM stage GROUP BY 1)
SELECT program_called, CAST(transaction_count AS BIGINT) AS transaction_count FROM agg_transaction_per_program
WHERE program_called NOT IN (SELECT program_called FROM new_rows)
UNION ALL SELECT * FROM new_rows"""

DAILY_PROGRAM_COUNTS = STAGE_PREFIX + """
SELECT blockDate, executing_account, count(*) AS transactions FROM stage GROUP BY 1, 2"""

DAILY_ACTIVE_SIGNERS = STAGE_PREFIX + """
SELECT s.blockDate, count(*) AS transactions,
       (SELECT count(DISTINCT signer) FROM stage_signers x WHERE x.blockDate = s.blockDate) AS active_signers
FROM stage s GROUP BY 1"""

SIGNER_ACTIVITY = STAGE_PREFIX + """
SELECT signer, count(DISTINCT id) AS transactions, min(blockDate) AS first_date, max(blockDate) AS last_date,
       count(DISTINCT executing_account) AS programs
FROM stage_signers GROUP BY 1"""

TOP_PROGRAMS = STAGE_PREFIX + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, executing_account) AS INTEGER) AS rank,
       executing_account AS program_called, count(*) AS transaction_count
FROM stage GROUP BY executing_account ORDER BY rank LIMIT 10"""

NEW_SIGNERS_PER_DAY = STAGE_PREFIX + """
SELECT first_date AS blockDate, count(*) AS new_signers
FROM (SELECT signer, min(blockDate) AS first_date FROM stage_signers GROUP BY 1) GROUP BY 1"""

WEEKLY_USERS_DRIFT = STAGE_PREFIX + """
SELECT w.week_start_date, CAST(w.distinct_payers AS BIGINT) AS stored,
       (SELECT count(DISTINCT signer) FROM stage_signers s
        WHERE s.blockDate BETWEEN w.week_start_date AND w.week_start_date + 6) AS recomputed,
       (SELECT count(DISTINCT signer) FROM stage_signers s
        WHERE s.blockDate BETWEEN w.week_start_date AND w.week_start_date + 6) - w.distinct_payers AS diff
FROM agg_weekly_users w"""

RESTATE_WEEKLY_HISTORY = STAGE_PREFIX + """
SELECT w.week_start_date,
       (SELECT count(DISTINCT signer) FROM stage_signers s
        WHERE s.blockDate BETWEEN w.week_start_date AND w.week_start_date + 6) AS distinct_payers
FROM agg_weekly_users w"""

PROGRAM_COUNTS_DRIFT = STAGE_PREFIX + """
, recount AS (SELECT executing_account AS program_called, count(*) AS recomputed FROM stage GROUP BY 1)
SELECT coalesce(a.program_called, r.program_called) AS program_called,
       CAST(a.transaction_count AS BIGINT) AS stored, r.recomputed,
       coalesce(r.recomputed, 0) - coalesce(a.transaction_count, 0) AS diff
FROM agg_transaction_per_program a FULL OUTER JOIN recount r ON a.program_called = r.program_called"""

SIGNER_COUNT_DISTRIBUTION = STAGE_PREFIX + """
SELECT CAST(len(signers) AS INTEGER) AS signer_count, count(*) AS transactions FROM stage GROUP BY 1"""

HOURLY_TRANSACTIONS = STAGE_PREFIX + """
SELECT make_timestamp(CAST(floor(blockTime / 3600) * 3600 AS BIGINT) * 1000000) AS hour_start,
       count(*) AS transactions
FROM stage GROUP BY 1"""

PROGRAM_SIGNER_REACH = STAGE_PREFIX + """
SELECT s.executing_account AS program_called,
       (SELECT count(DISTINCT signer) FROM stage_signers x WHERE x.executing_account = s.executing_account) AS signers,
       count(*) AS transactions
FROM stage s GROUP BY 1"""

FEE_PER_PROGRAM = STAGE_PREFIX + """
SELECT executing_account AS program_called, count(*) AS transactions,
       sum(fee) AS fee_total, max(fee) AS fee_max
FROM stage GROUP BY 1"""

FAILED_SHARE_PER_PROGRAM = STAGE_PREFIX + """
SELECT executing_account AS program_called, count(*) AS transactions,
       count(*) FILTER (WHERE failed) AS failed,
       CAST(count(*) FILTER (WHERE failed) AS DOUBLE) / count(*) AS failed_share
FROM stage GROUP BY 1"""

ALL_INSTRUCTION_PROGRAM_COUNTS = STAGE_PREFIX + """
, ins AS (
  SELECT s.id, s.executing_account,
         TRY_CAST(json_extract(s.tx, '$.message.accountKeys') AS VARCHAR[]) AS keys,
         unnest(TRY_CAST(json_extract(s.tx, '$.message.instructions[*].programIdIndex') AS INTEGER[])) AS idx
  FROM stage s),
called AS (
  SELECT DISTINCT id, keys[idx + 1] AS program FROM ins WHERE idx >= 0 AND idx < len(keys))
SELECT c.program, count(*) AS any_instruction,
       (SELECT count(*) FROM stage s WHERE s.executing_account = c.program) AS first_instruction
FROM called c GROUP BY c.program"""

TRANSFORM_ROWS_PREFIX = "WITH" + _LANDED_FIELDS + "\n"

RETENTION_DROP_SUMMARY = r"""
WITH p AS (
  SELECT batch_id,
         CASE WHEN json_valid(doc) THEN json_type(doc::JSON) = 'OBJECT' ELSE false END AS is_object,
         doc FROM landed_transactions),
f AS (SELECT batch_id, is_object,
             CASE WHEN is_object THEN TRY_CAST(json_extract(doc, '$.blockTime') AS BIGINT) END AS bt FROM p)
SELECT batch_id, count(*) AS total,
       count(*) FILTER (WHERE NOT is_object) AS corrupt,
       count(*) FILTER (WHERE is_object AND bt IS NULL) AS null_time,
       count(*) FILTER (WHERE is_object AND bt < 1643068800) AS too_old,
       count(*) FILTER (WHERE is_object AND bt >= 1643068800) AS kept
FROM f GROUP BY 1"""

LATE_ARRIVALS = TRANSFORM_ROWS_PREFIX + r"""
SELECT batch_id, run_date, count(*) AS rows,
       count(*) FILTER (WHERE blockDate < strptime(run_date, '%Y%m%d')::DATE - 7) AS before_window,
       count(*) FILTER (WHERE blockDate >= strptime(run_date, '%Y%m%d')::DATE) AS after_window
FROM landed_raw GROUP BY 1, 2"""

REJECT_NULL_KEYS = TRANSFORM_ROWS_PREFIX + r"""
SELECT seq, batch_id, id, executing_account,
       CASE WHEN id IS NULL THEN 'null_id' ELSE 'null_program' END AS reason
FROM landed_raw WHERE id IS NULL OR executing_account IS NULL"""

ADDRESS_PROGRAM_COUNTS = TRANSFORM_ROWS_PREFIX + r"""
SELECT address, executing_account, count(DISTINCT id) AS transactions
FROM landed_raw WHERE id IS NOT NULL AND executing_account IS NOT NULL GROUP BY 1, 2"""

ADDRESS_ACTIVITY = TRANSFORM_ROWS_PREFIX + r"""
, v AS (SELECT * FROM landed_raw WHERE id IS NOT NULL AND executing_account IS NOT NULL)
SELECT address, count(DISTINCT id) AS transactions,
       (SELECT count(DISTINCT s) FROM (SELECT unnest(signers) AS s FROM v x WHERE x.address = v.address)) AS signers,
       min(blockDate) AS first_date, max(blockDate) AS last_date
FROM v GROUP BY address"""

CORRUPT_DOCUMENTS = r"""
SELECT seq, batch_id, run_date, address, CAST(length(doc) AS INTEGER) AS doc_chars
FROM landed_transactions
WHERE NOT (CASE WHEN json_valid(doc) THEN json_type(doc::JSON) = 'OBJECT' ELSE false END)"""

RAW_DUPLICATE_AUDIT = STAGE_PREFIX + r"""
, r AS (SELECT id, batch_id, seq, slot, fee FROM all_raw WHERE id IS NOT NULL)
SELECT id, count(*) AS arrivals, count(DISTINCT (slot, fee)) AS versions,
       arg_min(batch_id, (batch_id, seq)) AS first_batch_id,
       count(DISTINCT (slot, fee)) > 1 AS conflicting
FROM r GROUP BY id HAVING count(*) >= 2"""

STAGE_FIRST_WINS = "WITH" + _HISTORY + r"""
SELECT id, batch_id, seq, slot, blockDate, executing_account, fee FROM history_raw
WHERE id IS NOT NULL AND executing_account IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_id, seq) = 1"""

SIGNER_RETENTION = STAGE_PREFIX + """
, weeks AS (SELECT DISTINCT CAST(date_trunc('week', blockDate) AS DATE) AS week_start, signer FROM stage_signers)
SELECT w.week_start, count(*) AS active_signers, count(n.signer) AS retained_signers,
       CAST(count(n.signer) AS DOUBLE) / count(*) AS retention
FROM weeks w LEFT JOIN weeks n ON n.signer = w.signer AND n.week_start = w.week_start + 7
GROUP BY w.week_start"""

STAGE_PROJECTION = r"""
SELECT seq, id,
       CASE WHEN signers IS NOT NULL THEN list_filter(
         string_split(regexp_replace(regexp_replace(signers, '^\{', ''), '\}$', ''), ','),
         lambda x: x <> '') END AS signers,
       TRY_CAST(json_extract(meta, '$.fee') AS BIGINT) AS fee,
       CASE WHEN json_type(transaction, '$.signatures') = 'ARRAY'
            THEN CAST(json_array_length(transaction, '$.signatures') AS INTEGER) END AS signature_count,
       TRY_CAST(json_extract(transaction, '$.message.instructions[0].programIdIndex') AS INTEGER) AS program_index
FROM raw_transaction"""

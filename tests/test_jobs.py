"""Transform, load and end-to-end jobs against direct compositions and reference SQL."""

from pyspark.sql import functions as F

from compare import assert_same, normalized
from ledgerlens.operators.metrics import transactions_per_program, upsert
from ledgerlens.operators.normalize import normalize_documents
from ledgerlens.operators.responses import fetched_documents, listed_signatures
from ledgerlens.operators.stage import accepted_rows, first_wins, stored_raw_rows
from ledgerlens.plans import jobs, reports, reports_sql
from ledgerlens.sources.tables import read_table


def test_load_job_stage_and_aggregates(spark, small):
    store = jobs.load_all(spark, small)
    assert_same(store.programs(), small, reports_sql.UPSERT_PROGRAM_COUNTS)
    assert_same(store.weekly(), small, reports_sql.UPSERT_WEEKLY_USERS)
    got = jobs.load_job(spark, small).drop("blockTime", "signers")
    expected = reports.stage(spark, small, ["slot", "blockDate", "executing_account", "fee"]).select(
        "id", "slot", "blockDate", "executing_account", "fee", "batch_id", "seq"
    )
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in expected.collect()])
    raw = read_table(spark, small, "raw_transaction").count()
    assert store.raw().count() == raw + jobs.transform_job(spark, small).count()


def test_transform_job_matches_sql(spark, small):
    got = jobs.transform_job(spark, small).select("id", "blockTime", "slot", "blockDate", "executing_account", "batch_id", "seq")
    assert_same(
        got,
        small,
        reports_sql.TRANSFORM_ROWS_PREFIX
        + "SELECT id, blockTime, slot, blockDate, executing_account, batch_id, seq FROM landed_raw",
    )


def test_ledger_etl_job_equals_direct_composition(spark, small):
    got = jobs.ledger_etl_job(spark, small)
    responses = read_table(spark, small, "rpc_responses")
    listed = listed_signatures(responses).select("signature").distinct()
    docs = fetched_documents(responses).join(listed, "signature", "left_semi").select(
        F.lit(10**9).cast("bigint").alias("batch_id"), F.xxhash64("result").alias("seq"), F.col("result").alias("doc")
    )
    history = stored_raw_rows(read_table(spark, small, "raw_transaction"))
    fetched = normalize_documents(docs)
    rows = history.select(*fetched.columns).unionByName(fetched)
    stage = first_wins(accepted_rows(rows), ["executing_account"])
    expected = upsert(read_table(spark, small, "agg_transaction_per_program"), transactions_per_program(stage), "program_called")
    assert normalized([tuple(r) for r in got.collect()]) == normalized([tuple(r) for r in expected.collect()])


def test_reports_over_the_stored_stage_equal_recomputed_ones(spark, small):
    from ledgerlens.operators import metrics as M

    store = jobs.load_all(spark, small)
    pairs = [
        (M.transactions_per_program, ["executing_account"], reports.transactions_per_program),
        (M.fee_per_program, ["executing_account", "fee"], reports.fee_per_program),
        (M.failed_share_per_program, ["executing_account", "failed"], reports.failed_share_per_program),
        (M.daily_active_signers, ["blockDate", "signers"], reports.daily_active_signers),
    ]
    for operator, columns, report in pairs:
        stored = operator(store.stage_columns(columns))
        recomputed = report(spark, small)
        assert normalized([tuple(r) for r in stored.collect()]) == normalized([tuple(r) for r in recomputed.collect()])

"""Physical plans: filters reach the scans, documents are parsed once, no Python runs in reports."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators.normalize import normalize_documents
from ledgerlens.plans import analytics, extract, jobs, reports
from ledgerlens.plans.ledger import stage
from ledgerlens.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_each_document_is_parsed_once(spark, small):
    landed = read_table(spark, small, "landed_transactions")
    text = plan(normalize_documents(landed).where(F.col("id").isNotNull()))
    assert text.count("parseJson") == 1


def test_window_reports_read_the_data_once(spark, small):
    text = plan(reports.weekly_active_signers(spark, small))
    assert text.count("ReadSchema") == 2  # history and landed documents
    assert "Join" not in text and text.count("parseJson") == 1


def test_deduplication_aggregates_before_the_shuffle(spark, small):
    text = plan(stage(spark, small, ["executing_account"]))
    assert "partial_min" in text
    assert "Window" not in text


def test_weekly_refresh_prunes_stage_by_date(spark, small):
    from ledgerlens.operators.metrics import weekly_active_signers

    store = jobs.load_all(spark, small)
    start = dt.date(2024, 1, 18)
    st = store.stage().where(F.col("blockDate") >= F.lit(start)).select("blockDate", "signers")
    text = plan(weekly_active_signers(st, dt.date(2024, 1, 25)))
    assert "GreaterThanOrEqual(blockDate,2024-01-18)" in text
    assert "ReadSchema: struct<blockDate:date,signers:array<string>>" in text


@pytest.mark.parametrize(
    "query",
    [
        reports.transactions_per_program,
        reports.weekly_signer_series,
        reports.signer_activity,
        reports.all_instruction_program_counts,
        extract.decode_responses,
        extract.ingest_counts,
        analytics.approx_daily_active_signers,
        analytics.heavy_hitter_programs,
        analytics.daily_program_volume_forecast,
    ],
)
def test_reports_run_without_python(spark, small, query):
    text = plan(query(spark, small))
    assert not any(node in text for node in PYTHON_NODES)

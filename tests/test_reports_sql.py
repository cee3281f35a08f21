"""Each stage report equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from compare import assert_same
from ledgerlens.plans import reports, reports_sql

CHECKED = [
    "transactions_per_program",
    "weekly_active_signers",
    "weekly_signer_series",
    "upsert_weekly_users",
    "upsert_program_counts",
    "daily_program_counts",
    "daily_active_signers",
    "signer_activity",
    "top_programs",
    "new_signers_per_day",
    "weekly_users_drift",
    "restate_weekly_history",
    "program_counts_drift",
    "signer_count_distribution",
    "hourly_transactions",
    "program_signer_reach",
    "fee_per_program",
    "failed_share_per_program",
    "all_instruction_program_counts",
    "retention_drop_summary",
    "late_arrivals",
    "reject_null_keys",
    "address_program_counts",
    "address_activity",
    "corrupt_documents",
    "raw_duplicate_audit",
    "stage_first_wins",
]


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql_small(spark, small, name):
    assert_same(getattr(reports, name)(spark, small), small, getattr(reports_sql, name.upper()))


@pytest.mark.parametrize("name", CHECKED)
def test_report_matches_sql_odd(spark, odd, name):
    assert_same(getattr(reports, name)(spark, odd), odd, getattr(reports_sql, name.upper()))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stage_projection_matches_sql(spark, request, which):
    folder = request.getfixturevalue(which)
    assert_same(reports.stage_projection(spark, folder), folder, reports_sql.STAGE_PROJECTION)

"""Reports over the ledger folder: each function takes ``(spark, folder)`` and returns a DataFrame.

They read the stored tables of ``folder`` (see ``ledgerlens.sources.tables``),
build stage with only the columns they need, and aggregate it.  The default
reporting day is ``DEFAULT_AS_OF``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DEFAULT_AS_OF, fee_from_meta, retention_cutoff
from ledgerlens.functions.documents import key_at
from ledgerlens.operators import accounts as A
from ledgerlens.operators import metrics as M
from ledgerlens.operators import responses as R
from ledgerlens.operators import signers as G
from ledgerlens.operators import stage as S
from ledgerlens.operators.normalize import corrupt_documents as _corrupt
from ledgerlens.operators.normalize import document_fields, parse_documents
from ledgerlens.operators.patterns import call_patterns
from ledgerlens.operators.stage import accepted_rows, stage_rows
from ledgerlens.plans.ledger import landed_raw_rows, raw_rows, stage, week_window
from ledgerlens.plans.store import LedgerStore, batch_ids
from ledgerlens.sources.tables import read_table
from ledgerlens.sources.workspace import new_folder

# Days of the default weekly backfill: the landing days of the ledger.
SERIES_FIRST_DAY = dt.date(2024, 1, 8)
SERIES_LAST_DAY = dt.date(2024, 1, 26)

# Day before which churned signers fell silent.
CHURN_DAY = dt.date(2024, 1, 18)
# Months of the balance statements.
FIRST_STATEMENT, LAST_STATEMENT = dt.date(2023, 1, 31), dt.date(2024, 1, 31)

_SIGNER_STAGE = ["blockDate", "executing_account", "signers"]


def weekly_active_signers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct signers active from as_of - 7 days on (as_of excluded), labelled as_of - 7."""
    st = stage(spark, folder, ["blockDate", "signers"], where=week_window(DEFAULT_AS_OF))
    return M.weekly_active_signers(st, DEFAULT_AS_OF)


def weekly_signer_series(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day distinct signers for every landing day, zeros kept."""
    days = F.col("blockDate").between(
        F.lit(SERIES_FIRST_DAY - dt.timedelta(days=M.WEEK_DAYS)), F.lit(SERIES_LAST_DAY - dt.timedelta(days=1))
    )
    st = stage(spark, folder, ["blockDate", "signers"], where=days)
    return M.weekly_signer_series(st, SERIES_FIRST_DAY, SERIES_LAST_DAY)


def transactions_per_program(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct transactions per called program over the whole stage."""
    return M.transactions_per_program(stage(spark, folder, ["executing_account"]))


def upsert_weekly_users(spark: SparkSession, folder: str) -> DataFrame:
    """The stored weekly table with the current week's row replaced or added."""
    new = weekly_active_signers(spark, folder)
    return M.upsert(read_table(spark, folder, "agg_weekly_users"), new, "week_start_date")


def upsert_program_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored program table with every program seen in stage set to its recount."""
    new = transactions_per_program(spark, folder)
    return M.upsert(read_table(spark, folder, "agg_transaction_per_program"), new, "program_called")


def stage_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Stage of the stored raw log alone: one row per id from its first arrival, with its fee."""
    raw = S.stored_raw_rows(read_table(spark, folder, "raw_transaction"))
    return stage_rows(raw, ["slot", "blockDate", "executing_account", "fee"]).select(
        "id", "batch_id", "seq", "slot", "blockDate", "executing_account", "fee"
    )


def stage_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Stored raw rows retyped: signer lists, fee, signature count and first program index."""
    return S.stage_projection(read_table(spark, folder, "raw_transaction"))


def daily_program_counts(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_program_counts(stage(spark, folder, ["blockDate", "executing_account"]))


def daily_active_signers(spark: SparkSession, folder: str) -> DataFrame:
    return M.daily_active_signers(stage(spark, folder, ["blockDate", "signers"]))


def signer_activity(spark: SparkSession, folder: str) -> DataFrame:
    return M.signer_activity(stage(spark, folder, _SIGNER_STAGE))


def top_programs(spark: SparkSession, folder: str) -> DataFrame:
    return M.top_programs(stage(spark, folder, ["executing_account"]), 10)


def new_signers_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return M.new_signers_per_day(stage(spark, folder, ["blockDate", "signers"]))


def _stored_weeks_span(weeks: DataFrame):
    """Rows dated inside any stored week: from the first week's start to six days after the last one's."""
    first = weeks.agg(F.min("week_start_date")).scalar()
    last = weeks.agg(F.date_add(F.max("week_start_date"), M.WEEK_DAYS - 1)).scalar()
    return F.col("blockDate").between(first, last)


def weekly_users_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored weekly row beside a recount of its seven days over current stage."""
    weeks = read_table(spark, folder, "agg_weekly_users")
    st = stage(spark, folder, ["blockDate", "signers"], where=_stored_weeks_span(weeks))
    return M.weekly_users_drift(st, weeks)


def restate_weekly_history(spark: SparkSession, folder: str) -> DataFrame:
    """The weekly table after every stored row was recounted over current stage and the table replaced as a whole."""
    weeks = read_table(spark, folder, "agg_weekly_users")
    store = LedgerStore(spark, new_folder(spark, "ledger"))
    store.initialize(weekly=weeks)
    store.restate_weekly(0, stage(spark, folder, ["blockDate", "signers"], where=_stored_weeks_span(weeks)))
    return store.weekly()


def program_counts_drift(spark: SparkSession, folder: str) -> DataFrame:
    return M.program_counts_drift(
        stage(spark, folder, ["executing_account"]), read_table(spark, folder, "agg_transaction_per_program")
    )


def signer_count_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return M.signer_count_distribution(stage(spark, folder, ["signers"]))


def hourly_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return M.hourly_transactions(stage(spark, folder, ["blockTime"]))


def program_signer_reach(spark: SparkSession, folder: str) -> DataFrame:
    return M.program_signer_reach(stage(spark, folder, ["executing_account", "signers"]))


def fee_per_program(spark: SparkSession, folder: str) -> DataFrame:
    return M.fee_per_program(stage(spark, folder, ["executing_account", "fee"]))


def failed_share_per_program(spark: SparkSession, folder: str) -> DataFrame:
    return M.failed_share_per_program(stage(spark, folder, ["executing_account", "failed"]))


def reject_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The reject table, with reasons, after loading the landed documents; accepted rows went on to stage."""
    rows = landed_raw_rows(spark, folder)
    batches = batch_ids(read_table(spark, folder, "landed_transactions"))
    store = LedgerStore(spark, new_folder(spark, "ledger"))
    store.load(rows, batches, load_id=max(batches, default=0))
    return store.rejected().select("seq", "batch_id", "id", "executing_account", "reason")


def corrupt_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine table of landed rows whose document is not a JSON object; it keeps their text for repair and refetch."""
    landed = read_table(spark, folder, "landed_transactions")
    store = LedgerStore(spark, new_folder(spark, "ledger"))
    store.quarantine_documents(_corrupt(landed), batch_ids(landed))
    return store.quarantine().select("seq", "batch_id", "run_date", "address", "doc_chars")


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed batch: retained rows dated before or on/after the trailing week of the landing day."""
    rows = landed_raw_rows(spark, folder, keep=("batch_id", "seq", "run_date"))
    landing_day = F.to_date("run_date", "yyyyMMdd")
    return rows.groupBy("batch_id", "run_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("blockDate") < F.date_sub(landing_day, 7)).alias("before_window"),
        F.count_if(F.col("blockDate") >= landing_day).alias("after_window"),
    )


def retention_drop_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed batch: every landed row counted as corrupt, without time, too old or kept."""
    landed = read_table(spark, folder, "landed_transactions").select("batch_id", "doc")
    fields = document_fields(parse_documents(landed), ["batch_id"])
    cutoff = retention_cutoff(DEFAULT_AS_OF)
    obj, bt = F.col("is_object"), F.col("blockTime")
    return fields.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(~obj).alias("corrupt"),
        F.count_if(obj & bt.isNull()).alias("null_time"),
        F.count_if(obj & (bt < cutoff)).alias("too_old"),
        F.count_if(obj & (bt >= cutoff)).alias("kept"),
    )


def raw_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once across the raw log and new loads, and whether deliveries disagree."""
    raw = raw_rows(spark, folder).where(F.col("id").isNotNull())
    versions = raw.select("id", "batch_id", "seq", "slot", fee_from_meta(F.col("meta")).alias("fee"))
    per_id = versions.groupBy("id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct(F.struct("slot", "fee")).alias("versions"),
        F.min(F.struct("batch_id", "seq")).getField("batch_id").alias("first_batch_id"),
    )
    return per_id.where(F.col("arrivals") >= 2).withColumn("conflicting", F.col("versions") > 1)


def address_program_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked address and program: distinct transactions landed for that address."""
    rows = accepted_rows(landed_raw_rows(spark, folder, keep=("batch_id", "seq", "address")))
    return rows.groupBy("address", "executing_account").agg(F.count_distinct("id").alias("transactions"))


def address_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per tracked address: distinct transactions and signers, first and last block date."""
    rows = accepted_rows(landed_raw_rows(spark, folder, keep=("batch_id", "seq", "address")))
    per_tx = rows.groupBy("address").agg(
        F.count_distinct("id").alias("transactions"),
        F.min("blockDate").alias("first_date"),
        F.max("blockDate").alias("last_date"),
    )
    per_signer = M.signer_rows(rows, "address").groupBy("address").agg(F.count_distinct("signer").alias("signers"))
    return per_tx.join(per_signer, "address", "left").select(
        "address", "transactions", F.coalesce("signers", F.lit(0)).alias("signers"), "first_date", "last_date"
    )


def all_instruction_program_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per program: stage transactions calling it in any instruction, and by first instruction only."""
    st = stage(spark, folder, ["executing_account", "called_programs"])
    every = F.array_union(F.coalesce("called_programs", F.array()), F.array("executing_account"))
    calls = st.select("executing_account", "called_programs", F.explode(every).alias("program"))
    counts = calls.groupBy("program").agg(
        F.count_if(F.array_contains("called_programs", F.col("program"))).alias("any_instruction"),
        F.count_if(F.col("program") == F.col("executing_account")).alias("first_instruction"),
    )
    return counts.where(F.col("any_instruction") > 0)


def signer_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Signers of three or more active weeks who fell silent before the alert day."""
    return M.signer_churn(stage(spark, folder, ["blockDate", "signers"]), CHURN_DAY)


def program_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How far the signers of any two programs are the same."""
    return M.program_audience_overlap(stage(spark, folder, ["executing_account", "signers"]))


def account_balances(spark: SparkSession, folder: str) -> DataFrame:
    """The latest known balance of every account in stage."""
    return A.latest_balances(stage(spark, folder, ["slot", "balances"]))


def balance_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The last known balance of every account at the end of each statement month."""
    st = stage(spark, folder, ["slot", "blockDate", "balances"])
    return A.balances_as_of(st, A.month_ends(FIRST_STATEMENT, LAST_STATEMENT))


def balance_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Balances that changed between two known transactions, so one between them is missing."""
    return A.balance_gaps(stage(spark, folder, ["slot", "balance_changes"]))


def failure_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The instruction, program and error that stopped each failed stage transaction."""
    return A.failure_causes(stage(spark, folder, ["failure"]))


def signer_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was known about each signer just before each of its stage transactions."""
    return G.signer_history(stage(spark, folder, ["blockTime", "executing_account", "failed", "signers"]))


def signer_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Signers that a stolen key of the busiest signer could have reached, and since which slot."""
    st = stage(spark, folder, ["slot", "signers"])
    return G.signer_exposure(st, G.busiest_signer(st))


def instruction_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Every program call of every stage transaction with the accounts it touched."""
    return A.instruction_calls(stage(spark, folder, ["blockDate", "calls"]))


def program_call_patterns(spark: SparkSession, folder: str) -> DataFrame:
    """Programs that at least one in a thousand stage transactions calls in the same order."""
    return call_patterns(stage(spark, folder, ["program_sequence"]), 1000)


def transaction_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """How far every listed signature came on its way from the listing to stage."""
    landed = document_fields(parse_documents(read_table(spark, folder, "landed_transactions").select("doc")), [])
    documents = landed.where("is_object").select(
        "id",
        F.coalesce(F.col("blockTime") >= retention_cutoff(DEFAULT_AS_OF), F.lit(False)).alias("retained"),
        key_at(F.col("_keys"), F.col("_program_index")).isNotNull().alias("has_program"),
    )
    stored = read_table(spark, folder, "raw_transaction").select("id", F.col("executing_account").isNotNull().alias("has_program"))
    return R.transaction_lineage(read_table(spark, folder, "rpc_responses"), documents, stored)

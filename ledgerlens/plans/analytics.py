"""Estimates, samples, graph components and forecasts over a ledger folder.

Each function takes ``(spark, folder)`` and reads the stored tables of the
folder; stage is built with only the columns the analysis needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DEFAULT_AS_OF
from ledgerlens.operators import metrics as M
from ledgerlens.operators import sketches as K
from ledgerlens.operators.components import connected_components, star_edges
from ledgerlens.operators.forecast import volume_forecast
from ledgerlens.operators.stage import accepted_rows
from ledgerlens.plans.ledger import landed_raw_rows, raw_rows, stage, week_window

# Sample parameters of the spot-check sample.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def approx_weekly_active_signers(spark: SparkSession, folder: str) -> DataFrame:
    st = stage(spark, folder, ["blockDate", "signers"], where=week_window(DEFAULT_AS_OF))
    return K.approx_weekly_active_signers(st, DEFAULT_AS_OF)


def approx_transactions_per_program(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_transactions_per_program(raw_rows(spark, folder))


def approx_daily_active_signers(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_daily_active_signers(stage(spark, folder, ["blockDate", "signers"]))


def heavy_hitter_programs(spark: SparkSession, folder: str) -> DataFrame:
    return K.heavy_hitter_programs(stage(spark, folder, ["executing_account"]), 0.01)


def approx_signer_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return K.approx_signer_activity_quantiles(stage(spark, folder, ["signers"]))


def sample_stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """A reproducible one-percent sample of stage rows (seed 42)."""
    st = stage(spark, folder, ["blockDate", "executing_account"])
    return K.hash_sample(st, "id", SAMPLE_FRACTION, SAMPLE_SEED).select("id", "blockDate", "executing_account")


def cosigner_components(spark: SparkSession, folder: str) -> DataFrame:
    """Signers grouped by co-signing: components of the graph linking signers of one stage transaction."""
    st = stage(spark, folder, ["signers"])
    links = st.select(F.explode(F.array_distinct("signers")).alias("src"), F.array_min("signers").alias("dst")).distinct()
    comps = connected_components(links.select(F.col("src").alias("node")), links.where(F.col("src") != F.col("dst")))
    return comps.select(F.col("node").alias("signer"), "component", "size")


def address_overlap_components(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked addresses grouped by shared landed transactions."""
    rows = accepted_rows(landed_raw_rows(spark, folder, keep=("batch_id", "seq", "address")))
    members = rows.select("id", "address")
    comps = connected_components(
        members.select(F.col("address").alias("node")), star_edges(members, "id", "address")
    )
    return comps.select(F.col("node").alias("address"), "component", "size")


def daily_program_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Per-program daily transactions forecast for the seven days from the reporting day."""
    return volume_forecast(stage(spark, folder, ["blockDate", "executing_account"]), DEFAULT_AS_OF)


def signer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week signer retention over stage (calendar weeks starting Monday)."""
    return M.signer_retention(stage(spark, folder, ["blockDate", "signers"]))


def program_fee_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile fee per program over stage."""
    return K.fee_quantiles_per_program(stage(spark, folder, ["executing_account", "fee"]))

"""Estimates for dashboards at scale: distinct counts, shares, quantiles and samples.

Distinct counts use HyperLogLog sketches of a fixed size that merge across
tasks, so no group is ever held whole.
Quantiles use ``percentile_approx``, a mergeable summary with a rank error of
``1 / accuracy``.  Sampling hashes each id with the seed, so the same seed
keeps the same rows however the data is partitioned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import DEFAULT_AS_OF, WEEK_DAYS, as_date
from ledgerlens.operators.metrics import signer_rows, transactions_per_program

# Registers of a distinct-count sketch (as a power of two): the standard error is near 0.6%, and
# groups of up to a few thousand values are counted almost exactly.
SKETCH_BITS = 15
# percentile_approx accuracy: the rank error is at most 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10000


def distinct_estimate(value: str) -> Column:
    """Aggregate: the estimated number of distinct non-null values, 0 for none."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(value, SKETCH_BITS)).cast("double")


def approx_weekly_active_signers(stage: DataFrame, as_of=DEFAULT_AS_OF, days: int = WEEK_DAYS) -> DataFrame:
    """Estimated distinct signers from ``as_of - days`` on, ``as_of`` excluded (0 when empty)."""
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    window = stage.where((F.col("blockDate") >= F.lit(start)) & (F.col("blockDate") != F.lit(as_of)))
    est = signer_rows(window).agg(distinct_estimate("signer").alias("distinct_payers_est"))
    return est.select(F.lit(start).alias("week_start_date"), "distinct_payers_est")


def approx_transactions_per_program(raw: DataFrame) -> DataFrame:
    """Estimated distinct ids per program over raw rows with an id and a program, without deduplicating first."""
    keyed = raw.where(F.col("id").isNotNull() & F.col("executing_account").isNotNull())
    return keyed.groupBy(F.col("executing_account").alias("program_called")).agg(
        distinct_estimate("id").alias("transaction_est")
    )


def approx_daily_active_signers(stage: DataFrame) -> DataFrame:
    """Estimated distinct signers per block date; every date with stage rows appears."""
    signers = stage.select("blockDate", F.explode_outer("signers").alias("signer"))
    return signers.groupBy("blockDate").agg(distinct_estimate("signer").alias("signers_est"))


def heavy_hitter_programs(stage: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Programs holding at least ``threshold`` of stage transactions, with their share.

    Counts are exact: each task keeps one partial count per program it has
    seen (spilling like any hash aggregate), and only those partial counts
    are shuffled.  The total is a scalar subquery over the same counts.
    """
    counts = transactions_per_program(stage)
    total = counts.agg(F.sum("transaction_count")).scalar()
    shares = counts.select(
        "program_called", (F.col("transaction_count") / total).cast("double").alias("share_est")
    )
    return shares.where(F.col("share_est") >= threshold)


def approx_signer_activity_quantiles(stage: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate quantiles of stage transactions per signer; each value is a real signer's count."""
    per_signer = signer_rows(stage).groupBy("signer").agg(F.count(F.lit(1)).alias("n"))
    values = per_signer.agg(F.percentile_approx("n", list(quantiles), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in quantiles]).alias("quantile"), F.col("v").alias("value"))
    return values.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.value").cast("bigint").alias("value")
    )


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Rows kept independently with probability ``fraction``, decided by a seeded hash of ``key``.

    The decision depends only on the key and the seed, never on partitioning
    or task order, so reruns keep exactly the same rows.
    """
    bits = 53
    uniform = (F.xxhash64(F.lit(seed), F.col(key)).bitwiseAND(F.lit((1 << bits) - 1))) / F.lit(float(1 << bits))
    return df.where(uniform < F.lit(fraction))


def fee_quantiles_per_program(stage: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate fee quantiles per program over stage rows with a known fee (each value a real fee)."""
    fees = stage.where(F.col("fee").isNotNull())
    per_program = fees.groupBy(F.col("executing_account").alias("program_called")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.percentile_approx("fee", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    return per_program.select(
        "program_called",
        "transactions",
        *[F.col("_q")[i].alias(f"fee_p{round(q * 100)}") for i, q in enumerate(quantiles)],
    )

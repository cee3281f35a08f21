"""Aggregates over stage: active signers, program counts and their time series.

Every aggregate is a grouped or global Spark aggregation, planned as a partial
(map-side) aggregate, a shuffle on the grouping key and a final merge, so a
popular program or signer is reduced inside each task before it is shuffled.
Distinct signer counts first reduce to distinct ``(date, signer)`` pairs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.documents import utc_hour_start
from ledgerlens.functions.ledger import DEFAULT_AS_OF, WEEK_DAYS, as_date


def signer_rows(stage: DataFrame, *keep: str) -> DataFrame:
    """One row per (stage row, signer); null or empty lists give none.

    A signer listed twice in one row yields one row.
    """
    return stage.select(*keep, F.explode(F.array_distinct("signers")).alias("signer"))


def weekly_active_signers(
    stage: DataFrame, as_of=DEFAULT_AS_OF, days: int = WEEK_DAYS, include_future: bool = True
) -> DataFrame:
    """Distinct signers of stage rows dated from ``as_of - days`` on, ``as_of`` itself excluded.

    By default there is no upper bound, so rows dated after ``as_of`` count,
    as in the tables this refresh replaces; ``include_future=False`` ends the
    window at ``as_of - 1``, which a restatement for a past day needs.  The
    single row is labelled ``as_of - days``; an empty window gives one row
    with 0.
    """
    as_of = as_date(as_of)
    start = as_of - dt.timedelta(days=days)
    upper = F.col("blockDate") != F.lit(as_of) if include_future else F.col("blockDate") < F.lit(as_of)
    window = stage.where((F.col("blockDate") >= F.lit(start)) & upper)
    counted = signer_rows(window).agg(F.count_distinct("signer").alias("distinct_payers"))
    return counted.select(F.lit(start).alias("week_start_date"), "distinct_payers")


def signers_after_batches(stage: DataFrame, last: dict[dt.date, int], days: int = WEEK_DAYS) -> DataFrame:
    """``weekly_active_signers`` of several days in one pass, each over its own batches.

    ``last`` maps a day to the last ``batch_id`` that its row counts.  Days
    without signers have no row.
    """
    starts = {day: day - dt.timedelta(days=days) for day in last}
    wanted = F.array(
        *[
            F.struct(F.lit(day).alias("day"), F.lit(starts[day]).alias("start"), F.lit(batch).alias("batch"))
            for day, batch in last.items()
        ]
    )
    counts = F.filter(
        wanted,
        lambda d: (F.col("blockDate") >= d["start"]) & (F.col("blockDate") != d["day"]) & (F.col("batch_id") <= d["batch"]),
    )
    rows = stage.where(F.col("blockDate") >= F.lit(min(starts.values()))).select("signers", F.explode(counts).alias("_d"))
    return (
        signer_rows(rows.select("signers", F.col("_d.start").alias("week_start_date")), "week_start_date")
        .groupBy("week_start_date")
        .agg(F.count_distinct("signer").alias("distinct_payers"))
    )


def signers_per_window(stage: DataFrame, windows: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Distinct signers over stage rows dated ``week_start_date`` to ``week_start_date + days - 1``.

    ``windows`` holds the wanted ``week_start_date`` values; every one gets a
    row, 0 when empty.  Each distinct ``(date, signer)`` pair is expanded to the
    ``days`` windows that contain its date, then counted per window, so the
    windows need no range join.
    """
    pairs = signer_rows(stage, "blockDate").distinct()
    expanded = pairs.select(
        F.explode(F.sequence(F.date_sub("blockDate", days - 1), F.col("blockDate"))).alias("week_start_date"),
        "signer",
    )
    wanted = windows.select("week_start_date").distinct()
    counts = (
        expanded.join(wanted, "week_start_date", "left_semi")
        .groupBy("week_start_date")
        .agg(F.count_distinct("signer").alias("distinct_payers"))
    )
    return wanted.join(counts, "week_start_date", "left").select(
        "week_start_date", F.coalesce("distinct_payers", F.lit(0)).cast("bigint").alias("distinct_payers")
    )


def weekly_signer_series(stage: DataFrame, first_day, last_day, days: int = WEEK_DAYS) -> DataFrame:
    """Backfill of the weekly active-signer row for every day ``d`` in ``[first_day, last_day]``.

    Row ``d`` counts distinct signers dated ``d - days`` to ``d - 1`` and is
    labelled ``d - days``; days without signers give 0.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    n = (last_day - first_day).days + 1
    spark = stage.sparkSession
    windows = spark.range(n).select(
        F.date_add(F.lit(first_day - dt.timedelta(days=days)), F.col("id").cast("int")).alias("week_start_date")
    )
    lo, hi = first_day - dt.timedelta(days=days), last_day - dt.timedelta(days=1)
    dated = stage.where(F.col("blockDate").between(F.lit(lo), F.lit(hi)))
    return signers_per_window(dated, windows, days)


def transactions_per_program(stage: DataFrame) -> DataFrame:
    """Distinct transactions per called program over all of stage (ids are unique in stage)."""
    return stage.groupBy(F.col("executing_account").alias("program_called")).agg(
        F.count(F.lit(1)).alias("transaction_count")
    )


def upsert(stored: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Rows of ``new`` plus the rows of ``stored`` whose key ``new`` lacks.

    A stored row with a key in ``new`` is replaced, never summed; nothing is
    deleted, and applying the same merge twice gives the same table.
    """
    columns = new.columns
    kept = stored.join(new.select(key), key, "left_anti").select(
        *[F.col(c).cast(new.schema[c].dataType) for c in columns]
    )
    return kept.unionByName(new)


def daily_program_counts(stage: DataFrame) -> DataFrame:
    """Stage transactions per block date and called program."""
    return stage.groupBy("blockDate", "executing_account").agg(F.count(F.lit(1)).alias("transactions"))


def daily_active_signers(stage: DataFrame) -> DataFrame:
    """Per block date: stage transactions and distinct signers."""
    txs = stage.groupBy("blockDate").agg(F.count(F.lit(1)).alias("transactions"))
    signers = signer_rows(stage, "blockDate").groupBy("blockDate").agg(
        F.count_distinct("signer").alias("active_signers")
    )
    return txs.join(signers, "blockDate", "left").select(
        "blockDate", "transactions", F.coalesce("active_signers", F.lit(0)).alias("active_signers")
    )


def signer_activity(stage: DataFrame) -> DataFrame:
    """Per signer: transactions signed, first and last active date and distinct programs called."""
    return (
        signer_rows(stage, "blockDate", "executing_account")
        .groupBy("signer")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.min("blockDate").alias("first_date"),
            F.max("blockDate").alias("last_date"),
            F.count_distinct("executing_account").alias("programs"),
        )
    )


def new_signers_per_day(stage: DataFrame) -> DataFrame:
    """Signers seen for the first time on each block date."""
    first = signer_rows(stage, "blockDate").groupBy("signer").agg(F.min("blockDate").alias("blockDate"))
    return first.groupBy("blockDate").agg(F.count(F.lit(1)).alias("new_signers"))


def top_programs(stage: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` programs with most stage transactions, ranked; ties ordered by program text."""
    counts = transactions_per_program(stage)
    order = [F.col("transaction_count").desc(), F.col("program_called").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "program_called",
        "transaction_count",
    )


def signer_count_distribution(stage: DataFrame) -> DataFrame:
    """Stage transactions per signer-list length (one null bucket for missing lists)."""
    count = F.when(F.col("signers").isNotNull(), F.size("signers")).cast("int")
    return stage.groupBy(count.alias("signer_count")).agg(F.count(F.lit(1)).alias("transactions"))


def hourly_transactions(stage: DataFrame) -> DataFrame:
    """Stage transactions per UTC hour of block time."""
    return stage.groupBy(utc_hour_start(F.col("blockTime")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("transactions")
    )


def program_signer_reach(stage: DataFrame) -> DataFrame:
    """Per program: distinct signers over its stage rows, and its stage rows."""
    txs = stage.groupBy(F.col("executing_account").alias("program_called")).agg(
        F.count(F.lit(1)).alias("transactions")
    )
    reach = (
        signer_rows(stage, "executing_account")
        .groupBy(F.col("executing_account").alias("program_called"))
        .agg(F.count_distinct("signer").alias("signers"))
    )
    return txs.join(reach, "program_called", "left").select(
        "program_called", F.coalesce("signers", F.lit(0)).alias("signers"), "transactions"
    )


def fee_per_program(stage: DataFrame) -> DataFrame:
    """Per program over stage: transactions, total fee (null if no fee is known) and largest fee."""
    return stage.groupBy(F.col("executing_account").alias("program_called")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("fee").alias("fee_total"),
        F.max("fee").alias("fee_max"),
    )


def failed_share_per_program(stage: DataFrame) -> DataFrame:
    """Per program over stage: transactions, failed ones (meta.err set) and their share."""
    agg = stage.groupBy(F.col("executing_account").alias("program_called")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(F.col("failed")).alias("failed"),
    )
    return agg.withColumn("failed_share", (F.col("failed") / F.col("transactions")).cast("double"))


def weekly_users_drift(stage: DataFrame, stored_weekly: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Each stored weekly row beside a recount of its window over current stage."""
    recount = signers_per_window(stage, stored_weekly, days)
    return stored_weekly.select("week_start_date", F.col("distinct_payers").cast("bigint").alias("stored")).join(
        recount.withColumnRenamed("distinct_payers", "recomputed"), "week_start_date", "left"
    ).select("week_start_date", "stored", "recomputed", (F.col("recomputed") - F.col("stored")).alias("diff"))


def restate_weekly_history(stage: DataFrame, stored_weekly: DataFrame, days: int = WEEK_DAYS) -> DataFrame:
    """Every stored weekly row recounted over current stage; no row added or removed."""
    recount = signers_per_window(stage, stored_weekly, days)
    return stored_weekly.select("week_start_date").join(recount, "week_start_date", "left").select(
        "week_start_date", F.coalesce("distinct_payers", F.lit(0)).cast("bigint").alias("distinct_payers")
    )


def program_counts_drift(stage: DataFrame, stored_programs: DataFrame) -> DataFrame:
    """Stored per-program counts beside a recount over stage, for every program in either."""
    recount = transactions_per_program(stage).withColumnRenamed("transaction_count", "recomputed")
    stored = stored_programs.select("program_called", F.col("transaction_count").cast("bigint").alias("stored"))
    joined = stored.join(recount, "program_called", "full_outer")
    return joined.select(
        "program_called",
        "stored",
        "recomputed",
        (F.coalesce("recomputed", F.lit(0)) - F.coalesce("stored", F.lit(0))).alias("diff"),
    )


def signer_retention(stage: DataFrame) -> DataFrame:
    """Per calendar week (Monday start): active signers, those active again the next week, and the share.

    Each signer-week pair meets at most one pair of the following week in an
    equi-join on (signer, week), so nothing is paired beyond that.
    """
    weeks = signer_rows(stage, "blockDate").select(
        F.date_trunc("week", F.col("blockDate")).cast("date").alias("week_start"), "signer"
    ).distinct()
    following = weeks.select(F.date_sub("week_start", 7).alias("week_start"), "signer", F.lit(True).alias("_again"))
    joined = weeks.join(following, ["week_start", "signer"], "left")
    return joined.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("active_signers"),
        F.count("_again").alias("retained_signers"),
    ).withColumn("retention", (F.col("retained_signers") / F.col("active_signers")).cast("double"))


def signer_churn(stage: DataFrame, day, min_weeks: int = 3) -> DataFrame:
    """Signers active in at least ``min_weeks`` calendar weeks (Monday start) and silent from ``day`` on.

    ``last_date`` is a signer's latest date and ``active_weeks`` its number of
    weeks, which need not be consecutive.
    """
    week = F.date_trunc("week", F.col("blockDate"))
    weeks = signer_rows(stage, "blockDate").groupBy("signer", week).agg(F.max("blockDate").alias("last_date"))
    spans = weeks.where(F.col("signer").isNotNull()).groupBy("signer").agg(
        F.max("last_date").alias("last_date"), F.count(F.lit(1)).alias("active_weeks")
    )
    return spans.where((F.col("last_date") < F.lit(as_date(day))) & (F.col("active_weeks") >= min_weeks))


def program_audience_overlap(stage: DataFrame) -> DataFrame:
    """For every two programs with common signers: how many, and their share of the signers of either.

    Signers who use the same set of programs are counted first, and each set is
    paired once with that weight, so the work follows the number of different
    sets and not of signers.  ``program_a`` comes before ``program_b``.
    """
    uses = signer_rows(stage, "executing_account").where(F.col("signer").isNotNull()).distinct()
    sets = uses.groupBy("signer").agg(F.array_sort(F.collect_list("executing_account")).alias("programs"))
    sets = sets.groupBy("programs").agg(F.count(F.lit(1)).alias("signers"))
    first = sets.select("programs", "signers", F.posexplode("programs").alias("at", "program_a"))
    later = F.slice("programs", F.col("at") + 2, F.size("programs"))
    shared = first.select("program_a", F.explode(later).alias("program_b"), "signers")
    shared = shared.groupBy("program_a", "program_b").agg(F.sum("signers").alias("shared_signers"))
    size = uses.groupBy("executing_account").agg(F.count(F.lit(1)).alias("size"))
    for side in ("a", "b"):
        shared = shared.join(size.withColumnsRenamed({"executing_account": f"program_{side}", "size": f"size_{side}"}), f"program_{side}")
    either = F.col("size_a") + F.col("size_b") - F.col("shared_signers")
    return shared.select("program_a", "program_b", "shared_signers", (F.col("shared_signers") / either).alias("overlap"))

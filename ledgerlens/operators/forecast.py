"""Per-program daily volume: a least-squares trend learned per program, projected forward.

For every program, silent ones included, the daily series is made
dense (days without transactions count as 0) and a straight line
``y = intercept + slope * t`` is fitted by ordinary least squares.  The fit
needs only five sums per program (n, sum t, sum y, sum t*y, sum t*t), so it is
one grouped aggregation with partial aggregation, not a per-program Python
model; the forecast for the next days is the line, floored at zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import as_date


def daily_counts(stage: DataFrame) -> DataFrame:
    """Stage transactions per program and block date: ``(program_called, day, n)``."""
    return stage.groupBy(F.col("executing_account").alias("program_called"), F.col("blockDate").alias("day")).agg(
        F.count(F.lit(1)).cast("double").alias("n")
    )


def fit_trends(daily: DataFrame, first_day, last_day) -> DataFrame:
    """Least-squares line per program over the dense series ``first_day..last_day``.

    ``daily`` holds ``(program_called, day, n)``; ``t`` counts days from
    ``first_day``.  Returns ``(program_called, intercept, slope, mean_daily, days)``.
    """
    first_day, last_day = as_date(first_day), as_date(last_day)
    span = (last_day - first_day).days + 1
    inside = F.when(F.col("day").between(F.lit(first_day), F.lit(last_day)), F.col("n")).otherwise(F.lit(0.0))
    t = F.datediff("day", F.lit(first_day)).cast("double")
    sums = daily.groupBy("program_called").agg(F.sum(inside).alias("sy"), F.sum(t * inside).alias("sty"))
    # Sums over t of the dense series do not depend on the data: t = 0 .. span - 1.
    n = float(span)
    st = span * (span - 1) / 2.0
    stt = (span - 1) * span * (2 * span - 1) / 6.0
    denom = n * stt - st * st
    slope = (F.lit(n) * F.col("sty") - F.lit(st) * F.col("sy")) / F.lit(denom) if denom else F.lit(0.0)
    fitted = sums.withColumn("slope", slope)
    return fitted.select(
        "program_called",
        ((F.col("sy") - F.col("slope") * F.lit(st)) / F.lit(n)).alias("intercept"),
        "slope",
        (F.col("sy") / F.lit(n)).alias("mean_daily"),
        F.lit(span).alias("days"),
    )


def forecast(trends: DataFrame, first_day, horizon_start, horizon: int = 7) -> DataFrame:
    """``(program_called, forecast_date, forecast_transactions)`` for ``horizon`` days from ``horizon_start``."""
    first_day, horizon_start = as_date(first_day), as_date(horizon_start)
    days = F.sequence(F.lit(horizon_start), F.lit(horizon_start + dt.timedelta(days=horizon - 1)))
    ahead = trends.select("program_called", "intercept", "slope", F.explode(days).alias("forecast_date"))
    t = F.datediff("forecast_date", F.lit(first_day)).cast("double")
    return ahead.select(
        "program_called",
        "forecast_date",
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * t).alias("forecast_transactions"),
    )


def volume_forecast(stage: DataFrame, as_of, history_days: int = 28, horizon: int = 7) -> DataFrame:
    """Forecast of each program's daily transactions for ``as_of .. as_of + horizon - 1``.

    Learned from the ``history_days`` days before ``as_of``.  Every program of
    stage is forecast; one without transactions in those days is expected to stay silent.
    """
    as_of = as_date(as_of)
    first_day = as_of - dt.timedelta(days=history_days)
    trends = fit_trends(daily_counts(stage), first_day, as_of - dt.timedelta(days=1))
    out = forecast(trends, first_day, as_of, horizon)
    return out.join(trends.select("program_called", "slope", "mean_daily"), "program_called").select(
        "program_called",
        "forecast_date",
        "forecast_transactions",
        F.col("slope").alias("trend_per_day"),
        F.col("mean_daily").alias("mean_daily"),
    )

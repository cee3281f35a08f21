"""What stage says about accounts: their balances over time and the calls that touched them.

A balance counts for its account from the transaction with the largest slot, so
each task first reduces its rows to one per account (and month), and only those
are shuffled.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Slots whose rows of one account are compared in one task: about half an hour of the ledger.
SPAN_SLOTS = 4096


def _given_balances(stage: DataFrame, *keep: str) -> DataFrame:
    """``(account, given, *keep)``: every balance given to an account, comparable by how recent it is.

    Slot, then id decide; of several positions in one transaction the first one counts.
    """
    rows = stage.select("slot", "id", *keep, F.posexplode("balances").alias("position", "entry"))
    given = F.struct("slot", "id", (-F.col("position")).alias("order"), F.col("entry.balance").alias("balance"))
    return rows.select(F.col("entry.account").alias("account"), given.alias("given"), *keep)


def _named(given: str) -> list[Column]:
    return [F.col(f"{given}.{name}").alias(name) for name in ("balance", "slot", "id")]


def latest_balances(stage: DataFrame) -> DataFrame:
    """``(account, balance, slot, id)``: the balance of each account after its latest transaction."""
    latest = _given_balances(stage).groupBy("account").agg(F.max("given").alias("given"))
    return latest.select("account", *_named("given"))


def month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    """The last days of all months from that of ``first`` to that of ``last``."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [dt.date(m // 12, m % 12 + 1, calendar.monthrange(m // 12, m % 12 + 1)[1]) for m in months]


def balances_as_of(stage: DataFrame, days: list[dt.date]) -> DataFrame:
    """``(day, account, balance, slot, id)``: the latest balance known at the end of each day.

    Only transactions dated on or before a day count for it.  Balances are first
    reduced to one per account and the first day that may see them; an account
    then holds at most one entry for each day, from which all days are read.
    """
    days = F.array(*[F.lit(day) for day in sorted(days)])
    since = F.get(F.filter(days, lambda day: day >= F.col("blockDate")), F.lit(0))
    known = _given_balances(stage.withColumn("since", since), "since")
    reduced = known.where(F.col("since").isNotNull()).groupBy("account", "since").agg(F.max("given").alias("given"))
    history = reduced.groupBy("account").agg(F.collect_list(F.struct("since", "given")).alias("history"))
    seen = history.select("account", "history", F.explode(days).alias("day"))
    until = F.transform(F.filter("history", lambda entry: entry["since"] <= F.col("day")), lambda entry: entry["given"])
    last = seen.select("day", "account", F.array_max(until).alias("given"))
    return last.where(F.col("given").isNotNull()).select("day", "account", *_named("given"))


def instruction_calls(stage: DataFrame) -> DataFrame:
    """One row per instruction of each transaction: its position, program, accounts and data."""
    calls = stage.select("id", "blockDate", F.posexplode("calls").alias("position", "call"))
    return calls.select("id", F.col("position").cast("int").alias("position"), "blockDate", "call.program", "call.accounts", "call.data")


def balance_gaps(stage: DataFrame, span_slots: int = SPAN_SLOTS) -> DataFrame:
    """``(account, id, previous_id, difference)`` where an account opens with another balance than it last closed with.

    Transactions follow each other by slot, then id; those without a slot take no
    part.  An account that nearly every transaction touches is compared in spans
    of ``span_slots`` slots: the last row of each span is handed on to the
    account's next span, so no task needs an account's whole history.
    """
    changes = stage.where(F.col("slot").isNotNull()).select("slot", "id", F.explode("balance_changes").alias("entry"))
    rows = changes.select("entry.*", "slot", "id", F.floor(F.col("slot") / span_slots).alias("span"))
    last = rows.groupBy("account", "span").agg(F.max(F.struct("slot", "id", "closing")).alias("last"))
    following = F.lead("span").over(Window.partitionBy("account").orderBy("span"))
    handed = last.select("account", "last.*", following.alias("span")).where(F.col("span").isNotNull())
    order = Window.partitionBy("account", "span").orderBy("slot", "id")
    before = F.lag(F.struct("id", "closing")).over(order)
    # Only rows that were handed on lack an opening balance.
    compared = rows.unionByName(handed, allowMissingColumns=True).withColumn("before", before)
    difference = F.col("opening") - F.col("before.closing")
    return compared.where(difference != 0).select("account", "id", F.col("before.id").alias("previous_id"), difference.alias("difference"))


def failure_causes(stage: DataFrame) -> DataFrame:
    """``(id, instruction, program, error, code)``: what stopped each failed transaction."""
    return stage.where(F.col("failure").isNotNull()).select("id", "failure.*")

"""Taking a faulty batch out of a ledger store again.

Nothing is deleted.  A withdrawal first writes what the store needs without the
batch, beside what readers see: the stage rows that take over and both
aggregates.  One small file then marks it as done.  From that moment readers
leave out the batch and see the new rows and counts, all at once; a withdrawal
that was interrupted has no effect until it is run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.normalize import RAW_COLUMNS
from ledgerlens.operators.stage import accepted_rows, first_wins
from ledgerlens.plans.store import (
    BASELINE_LOAD,
    PROGRAMS_SCHEMA,
    RAW_SCHEMA,
    RESTORED_SCHEMA,
    WITHDRAWN_SCHEMA,
    LedgerStore,
    run_together,
    stage_form,
)


def _mark(store: LedgerStore, batch_id: int, part: int, load_id: int, state: str) -> None:
    row = store.spark.createDataFrame([(batch_id, part)], "batch_id BIGINT, part BIGINT").coalesce(1)
    row.write.mode("overwrite").parquet(f"{store.path('withdrawals')}/load_id={load_id}/state={state}")


def _written(store: LedgerStore, rows: DataFrame, table: str, schema: str, load_id: int) -> DataFrame:
    """Write what withdrawal ``load_id`` adds to a table, and read it back."""
    rows.write.mode("overwrite").parquet(f"{store.path(table)}/load_id={load_id}")
    return store.read(table, schema).where(F.col("load_id") == load_id)


def _corrected_programs(store: LedgerStore, load_id: int, gone: DataFrame, restored: DataFrame) -> DataFrame:
    """The program counts less the stage rows that are gone, plus those that took over.

    A program that leaves stage gets back the count that the store started with, if any.
    """
    programs = F.col("executing_account").alias("program_called")
    changes = gone.select(programs, F.lit(-1).alias("n")).unionByName(restored.select(programs, F.lit(1).alias("n")))
    change = changes.groupBy("program_called").agg(F.sum("n").alias("change"))
    baseline = store.read("programs", PROGRAMS_SCHEMA).where(F.col("load_id") == BASELINE_LOAD)
    first = baseline.select("program_called", F.col("transaction_count").alias("first"))
    merged = store.latest("programs", PROGRAMS_SCHEMA, before=load_id).join(change, "program_called", "full_outer")
    before = F.when(F.col("from_stage"), F.col("transaction_count")).otherwise(0)
    staged = merged.select("program_called", (before + F.coalesce("change", F.lit(0))).alias("staged"))
    return staged.join(first, "program_called", "left").select(
        "program_called",
        F.when(F.col("staged") > 0, F.col("staged")).otherwise(F.col("first")).alias("transaction_count"),
        (F.col("staged") > 0).alias("from_stage"),
        F.lit(load_id).cast("bigint").alias("load_id"),
    ).where(F.col("transaction_count").isNotNull())


def withdraw_batch(store: LedgerStore, batch_id: int, load_id: int, part: int = 0) -> None:
    """Take ``part`` of a batch out of the store, as if it had never been loaded.

    Later arrivals of its transactions take over in stage.  Program counts are
    corrected, and every weekly row that counts the batch is counted again.
    ``load_id`` orders the snapshots like that of a load and must be larger than
    those before; no load may run at the same time.  A second run changes nothing.
    To load a mended batch, give it a new batch id or part.
    """
    if any(done[:2] == (batch_id, part) for done in store.withdrawals()[0]):
        return
    _mark(store, batch_id, part, load_id, "prepared")
    after = LedgerStore(store.spark, store.root, withdrawing=(batch_id, part, load_id))

    staged = store.current_stage().where((F.col("batch_id") == batch_id) & (F.col("part") == part))
    gone = _written(store, staged.select("id", "executing_account"), "withdrawn", WITHDRAWN_SCHEMA, load_id)
    remaining = after.kept("raw", RAW_SCHEMA + ", part BIGINT").join(gone.select("id"), "id", "left_semi")
    winners = first_wins(accepted_rows(remaining), [*RAW_COLUMNS, "part"])
    restored = _written(store, stage_form(winners, "part"), "restored", RESTORED_SCHEMA, load_id)

    programs = _corrected_programs(store, load_id, gone, restored)
    run_together(
        lambda: store.write(programs, "programs", "load_id"),
        lambda: after.refresh_weekly_after([], load_id, batch_id),
    )
    _mark(store, batch_id, part, load_id, "done")


def withdrawn_transactions(store: LedgerStore, load_id: int) -> DataFrame:
    """What withdrawal ``load_id`` took from stage, and what took over.

    Columns: ``id, replaced, batch_id, seq, slot, executing_account``; the last
    four are those of the replacing row, null without one.
    """
    gone = store.read("withdrawn", WITHDRAWN_SCHEMA).where(F.col("load_id") == load_id).select("id")
    restored = store.read("restored", RESTORED_SCHEMA).where(F.col("load_id") == load_id)
    columns = ["batch_id", "seq", "slot", "executing_account"]
    return gone.join(restored.select("id", *columns), "id", "left").select("id", F.col("seq").isNotNull().alias("replaced"), *columns)

"""The ledger's stored tables under one root folder, and the load that maintains them.

Tables (Parquet):

- ``raw``, ``rejected``, ``quarantine``: append-only, one folder per ``batch_id``
  and ``part``.  A batch loaded whole is part 0; a stream numbers the parts of a
  batch by its micro-batches, so files of one batch may arrive at any time.
- ``stage``: one row per transaction id, in the folder of the delivery that won;
  ``meta`` and ``transaction`` are stored as VARIANT.
- ``superseded``: stage rows that an earlier delivery replaced when it arrived
  late, one folder per ``load_id``.
- ``withdrawals``, ``withdrawn``, ``restored``: batches taken out again, their stage
  rows, and those that took over (see ``ledgerlens.plans.withdrawal``).
- ``programs``, ``weekly``: full snapshots, one folder per ``load_id``;
  readers take the latest one.

A load of batches ``B`` as part ``P`` with id ``L`` writes only the folders of
``B`` and ``P`` and the folders of ``L``, and never reads what it wrote before.
Running the same load again therefore gives the same tables: a retry or a
replayed micro-batch changes nothing, and the same rows under a new batch id
grow raw and rejects only.  ``load_id`` follows the order of processing; the
smallest ``(batch_id, seq)`` of an id wins whatever that order is.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import metrics as M
from ledgerlens.operators.normalize import RAW_COLUMNS
from ledgerlens.operators.stage import accepted_rows, first_wins, rejected_rows
from ledgerlens.sources.workspace import exists

RAW_SCHEMA = (
    "id STRING, blockTime BIGINT, meta STRING, slot BIGINT, transaction STRING, blockDate DATE, "
    "executing_account STRING, signers ARRAY<STRING>, sys_insertdatetime TIMESTAMP, batch_id BIGINT, seq BIGINT"
)
REJECTED_SCHEMA = RAW_SCHEMA + ", reason STRING"
STAGE_SCHEMA = (
    "id STRING, blockTime BIGINT, meta VARIANT, slot BIGINT, transaction VARIANT, blockDate DATE, "
    "executing_account STRING, signers ARRAY<STRING>, sys_insertdatetime TIMESTAMP, batch_id BIGINT, seq BIGINT"
)
QUARANTINE_COLUMNS = ["seq", "run_date", "address", "doc_chars", "doc", "batch_id"]
QUARANTINE_SCHEMA = "seq BIGINT, run_date STRING, address STRING, doc_chars INT, doc STRING, batch_id BIGINT"
# restored_in is the withdrawal that put the row into stage, or none.
SUPERSEDED_SCHEMA = "id STRING, batch_id BIGINT, seq BIGINT, executing_account STRING, restored_in BIGINT, load_id BIGINT"
# What a withdrawal took from stage.
WITHDRAWN_SCHEMA = "id STRING, executing_account STRING, load_id BIGINT"
RESTORED_SCHEMA = STAGE_SCHEMA + ", part BIGINT, load_id BIGINT"
# A withdrawal is prepared first and counts for readers once it is done.
WITHDRAWALS_SCHEMA = "batch_id BIGINT, part BIGINT, load_id BIGINT, state STRING"
# after_batch is the last batch a row counts; baseline rows have none.
WEEKLY_SCHEMA = "week_start_date DATE, distinct_payers BIGINT, after_batch BIGINT, load_id BIGINT"
# from_stage marks counts kept from stage (as opposed to counts carried over from a baseline).
PROGRAMS_SCHEMA = "program_called STRING, transaction_count BIGINT, from_stage BOOLEAN, load_id BIGINT"
# Load id of the snapshots a store starts from.
BASELINE_LOAD = -1
# In place of a withdrawal, for stage rows that a load wrote.
NOT_RESTORED = -1
# Load ids of a stream's micro-batches start here, after those of all batch loads.
STREAM_LOADS = 1 << 40


def run_together(*actions: Callable[[], None]) -> None:
    """Run independent writes as concurrent Spark jobs and re-raise the first failure."""
    with ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        for future in [pool.submit(action) for action in actions]:
            future.result()


def batch_ids(df: DataFrame) -> list[int]:
    """The distinct batch ids of a table (one small row per load batch)."""
    return sorted(r[0] for r in df.select("batch_id").distinct().collect())


def stage_form(winners: DataFrame, *keep: str) -> DataFrame:
    """Accepted raw rows in the columns of stage, payloads as VARIANT, plus ``keep``."""
    payloads = {name: F.try_parse_json(name).alias(name) for name in ("meta", "transaction")}
    return winners.select(*[payloads.get(name, F.col(name)) for name in [*RAW_COLUMNS, *keep]])


class LedgerStore:
    """Stored ledger tables under ``root`` (any Hadoop file system path).

    With ``withdrawing``, a withdrawal ``(batch_id, part, load_id)``, it reads as
    if that one were done already.
    """

    def __init__(self, spark: SparkSession, root: str, withdrawing: tuple[int, int, int] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.withdrawing = withdrawing

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    # Reading -----------------------------------------------------------

    def read(self, table: str, schema: str) -> DataFrame:
        """A stored table read with its declared schema; empty when never written."""
        if not exists(self.spark, self.path(table)):
            return self.spark.createDataFrame([], schema)
        columns = [field.split()[0] for field in schema.split(", ")]
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*columns)

    def withdrawals(self) -> tuple[list[tuple[int, int, int]], list[int]]:
        """The batches withdrawn as ``(batch_id, part, load_id)``, and the ids of withdrawals not done yet."""
        rows = self.read("withdrawals", WITHDRAWALS_SCHEMA).collect() if exists(self.spark, self.path("withdrawals")) else []
        done = {(r.batch_id, r.part, r.load_id) for r in rows if r.state == "done"}
        done |= {self.withdrawing} if self.withdrawing else set()
        return sorted(done), sorted({r.load_id for r in rows} - {load_id for *_, load_id in done})

    def kept(self, table: str, schema: str) -> DataFrame:
        """A stored table with ``part``, without the rows of withdrawn batches."""
        rows = self.read(table, schema)
        for batch_id, part, _ in self.withdrawals()[0]:
            rows = rows.where((F.col("batch_id") != batch_id) | (F.col("part") != part))
        return rows

    def raw(self) -> DataFrame:
        return self.kept("raw", RAW_SCHEMA + ", part BIGINT").drop("part")

    def rejected(self) -> DataFrame:
        return self.kept("rejected", REJECTED_SCHEMA + ", part BIGINT").drop("part")

    def quarantine(self) -> DataFrame:
        return self.kept("quarantine", QUARANTINE_SCHEMA + ", part BIGINT").drop("part")

    def _superseded(self) -> DataFrame:
        return self.read("superseded", SUPERSEDED_SCHEMA).fillna(NOT_RESTORED, "restored_in")

    def placed_stage(self) -> DataFrame:
        """Stage with ``part`` and ``restored_in``, which tell where a row came from; superseded rows included."""
        stage = self.kept("stage", STAGE_SCHEMA + ", part BIGINT").withColumn("restored_in", F.lit(NOT_RESTORED).cast("bigint"))
        done = [load_id for *_, load_id in self.withdrawals()[0]]
        if not done:
            return stage
        restored = self.kept("restored", RESTORED_SCHEMA).where(F.col("load_id").isin(done))
        return stage.unionByName(restored.withColumnRenamed("load_id", "restored_in"))

    def stage(self) -> DataFrame:
        return self.current_stage().drop("part", "restored_in")

    def current_stage(self) -> DataFrame:
        """``placed_stage`` without the rows that an earlier delivery replaced."""
        stage, superseded = self.placed_stage(), self._superseded()
        if superseded.isEmpty():  # nothing arrived late: readers scan only the columns they use
            return stage
        return stage.join(superseded, ["id", "batch_id", "seq", "restored_in"], "left_anti").select(*stage.columns)

    def latest(self, table: str, schema: str, before: int | None = None) -> DataFrame:
        """The newest snapshot of ``table`` (older than load ``before`` when given)."""
        snaps = self.read(table, schema).where(~F.col("load_id").isin(self.withdrawals()[1]))
        if before is not None:
            snaps = snaps.where(F.col("load_id") < before)
        last = snaps.agg(F.max("load_id").alias("load_id"))
        return snaps.join(last, "load_id", "left_semi").drop("load_id")

    def weekly(self) -> DataFrame:
        """The current weekly active-signer table."""
        return self.latest("weekly", WEEKLY_SCHEMA).select("week_start_date", "distinct_payers")

    def programs(self) -> DataFrame:
        """The current per-program transaction table."""
        return self.latest("programs", PROGRAMS_SCHEMA).select("program_called", "transaction_count")

    # Writing -----------------------------------------------------------

    def write(self, df: DataFrame, table: str, *partition: str) -> None:
        """Replace the partitions that ``df`` has rows for."""
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition)
            .parquet(self.path(table))
        )

    def _write_part(self, df: DataFrame, table: str, batch_ids: list[int], part: int, *order: str) -> None:
        """Replace this part of the batches by ``df``; what a rerun no longer has is emptied.

        Rows of one batch meet in tasks of even size, sorted by ``order``.
        """
        empty = self.spark.createDataFrame([], df.drop("batch_id").schema)
        for batch_id in batch_ids:
            folder = f"{self.path(table)}/batch_id={batch_id}/part={part}"
            if exists(self.spark, folder):
                empty.write.mode("overwrite").parquet(folder)
        rows = df.withColumn("part", F.lit(part).cast("bigint")).hint("rebalance", "batch_id")
        self.write(rows.sortWithinPartitions("batch_id", "part", *order), table, "batch_id", "part")

    def _part(self, table: str, schema: str, batch_ids: list[int], part: int) -> DataFrame:
        """The rows of a stored table that belong to this part of the batches."""
        inside = F.col("batch_id").isin(list(batch_ids)) & (F.col("part") == part)
        return self.read(table, schema + ", part BIGINT").where(inside).drop("part")

    def initialize(self, weekly: DataFrame | None = None, programs: DataFrame | None = None) -> None:
        """Start from stored aggregate tables (for example an earlier database's snapshots)."""
        if weekly is not None:
            self.write(
                weekly.select(
                    "week_start_date",
                    F.col("distinct_payers").cast("bigint").alias("distinct_payers"),
                    F.lit(None).cast("bigint").alias("after_batch"),
                    F.lit(BASELINE_LOAD).cast("bigint").alias("load_id"),
                ),
                "weekly",
                "load_id",
            )
        if programs is not None:
            self.write(
                programs.select(
                    "program_called",
                    F.col("transaction_count").cast("bigint").alias("transaction_count"),
                    F.lit(False).alias("from_stage"),
                    F.lit(BASELINE_LOAD).cast("bigint").alias("load_id"),
                ),
                "programs",
                "load_id",
            )

    def append_raw(self, raw_rows: DataFrame, batch_ids: list[int], part: int = 0) -> DataFrame:
        """Write raw rows into their batch folders (replacing this part of them) and read them back."""
        self._write_part(raw_rows.select(*RAW_COLUMNS), "raw", batch_ids, part)
        return self._part("raw", RAW_SCHEMA, batch_ids, part)

    def quarantine_documents(self, corrupt: DataFrame, batch_ids: list[int], part: int = 0) -> None:
        """Keep documents that are not JSON objects, with their original text, per batch."""
        self._write_part(corrupt.select(*QUARANTINE_COLUMNS), "quarantine", batch_ids, part)

    def load(
        self,
        raw_rows: DataFrame,
        batch_ids: list[int],
        load_id: int,
        as_of: dt.date | None = None,
        weekly_after: list[tuple[int, dt.date]] | None = None,
        part: int = 0,
    ) -> None:
        """Load raw rows of ``batch_ids``: raw, rejects, stage, program counts and weekly rows.

        ``load_id`` orders the snapshots; give later loads larger ones.
        ``as_of`` sets the weekly row of that day over the whole stage.
        ``weekly_after`` lists ``(batch_id, day)`` pairs: the row of ``day``
        counts the stage rows of batches up to that one.  Weekly rows of earlier
        loads that count any of ``batch_ids`` are counted again.  The tables do
        not depend on how rows are divided into loads, or on their order.
        Batches withdrawn from this part stay out when they are loaded again.
        """
        withdrawn = {batch_id for batch_id, its_part, _ in self.withdrawals()[0] if its_part == part}
        if withdrawn.intersection(batch_ids):
            batch_ids = [batch_id for batch_id in batch_ids if batch_id not in withdrawn]
            raw_rows = raw_rows.where(F.col("batch_id").isin(batch_ids))
            if not batch_ids:
                return
        new = self.append_raw(raw_rows, batch_ids, part)

        stage_cols = [c for c in RAW_COLUMNS if c != "id"]
        candidates = first_wins(accepted_rows(new), stage_cols)
        own = F.col("batch_id").isin(list(batch_ids)) & (F.col("part") == part) & (F.col("restored_in") == NOT_RESTORED)
        others = self.placed_stage().where(~own)
        if others.isEmpty():  # nothing can have arrived before
            winners, beaten = candidates, self.spark.createDataFrame([], SUPERSEDED_SCHEMA).drop("load_id")
        else:
            # Stage rows of other loads with this load's ids.  Places are compared without
            # payloads, and the history is scanned and probed, not shuffled.
            arrival = first_wins(accepted_rows(new), []).select("id", F.struct("batch_id", "seq").alias("_arrival"))
            replaced = self._superseded().where(F.col("load_id") != load_id)
            seen = (
                others.select("id", "batch_id", "seq", "executing_account", "restored_in")
                .join(arrival.select("id"), "id", "left_semi")
                .join(replaced, ["id", "batch_id", "seq", "restored_in"], "left_anti")
            )
            late = F.struct("batch_id", "seq") > F.col("_arrival")
            known = seen.join(arrival, "id")
            winners = candidates.join(known.where(~late), "id", "left_anti")
            beaten = known.where(late).select("id", "batch_id", "seq", "executing_account", "restored_in")
        stage_rows = stage_form(winners)
        # Written first: the stage folders it reads are not the ones that this load rewrites.
        beaten.write.mode("overwrite").parquet(f"{self.path('superseded')}/load_id={load_id}")
        run_together(
            lambda: self._write_part(rejected_rows(new), "rejected", batch_ids, part),
            lambda: self._write_part(stage_rows, "stage", batch_ids, part, "blockDate"),
        )

        # A program's stage count is its previous one plus this load's new stage
        # rows, less those that they replaced.  A count carried over from the
        # baseline is replaced, not added to, once the program reaches stage;
        # programs this load does not touch keep their row.
        previous = self.latest("programs", PROGRAMS_SCHEMA, before=load_id)
        added = self._part("stage", STAGE_SCHEMA, batch_ids, part).select("executing_account", F.lit(1).alias("n"))
        removed = self.read("superseded", SUPERSEDED_SCHEMA).where(F.col("load_id") == load_id)
        changes = added.unionByName(removed.select("executing_account", F.lit(-1).alias("n")))
        delta = changes.groupBy(F.col("executing_account").alias("program_called")).agg(F.sum("n").alias("_delta"))
        merged = previous.join(delta, "program_called", "full_outer")
        touched = F.col("_delta").isNotNull()
        kept = F.when(F.col("from_stage"), F.col("transaction_count")).otherwise(F.lit(0))
        programs = merged.where(~touched | (F.coalesce(kept, F.lit(0)) + F.col("_delta") > 0)).select(
            "program_called",
            F.when(touched, kept + F.col("_delta")).otherwise(F.col("transaction_count")).alias("transaction_count"),
            (F.coalesce("from_stage", F.lit(False)) | touched).alias("from_stage"),
            F.lit(load_id).cast("bigint").alias("load_id"),
        )
        after = list(weekly_after or [])
        if as_of is not None:
            after.append((max(batch_ids), as_of))
        weekly = [lambda: self.refresh_weekly_after(after, load_id, min(batch_ids))] if after else []
        run_together(lambda: self.write(programs, "programs", "load_id"), *weekly)

    def refresh_weekly_after(self, after: list[tuple[int, dt.date]], load_id: int, changed: int | None = None) -> None:
        """Set the weekly row of each ``day`` from the stage rows of batches up to its ``batch_id``.

        When a day appears more than once, its last batch decides.  Stored rows
        that count batch ``changed`` or a later one are set again too.  All days
        are counted in one scan of stage.
        """
        current = self.latest("weekly", WEEKLY_SCHEMA, before=load_id)
        last: dict[dt.date, int] = {}
        stored = current.where(F.col("after_batch") >= changed).collect() if changed is not None else []
        earlier = [(r.after_batch, r.week_start_date + dt.timedelta(days=M.WEEK_DAYS)) for r in stored]
        for batch_id, day in [*after, *earlier]:
            last[day] = max(batch_id, last.get(day, batch_id))
        if not last:
            return
        days = self.spark.createDataFrame(
            [(day - dt.timedelta(days=M.WEEK_DAYS), batch_id) for day, batch_id in last.items()],
            "week_start_date DATE, after_batch BIGINT",
        )
        counted = M.signers_after_batches(self.stage().select("blockDate", "batch_id", "signers"), last)
        rows = days.join(counted, "week_start_date", "left").select(
            "week_start_date", F.coalesce("distinct_payers", F.lit(0)).alias("distinct_payers"), "after_batch"
        )
        weekly = M.upsert(current, rows, "week_start_date")
        self.write(weekly.withColumn("load_id", F.lit(load_id).cast("bigint")), "weekly", "load_id")

    def restate_weekly(self, load_id: int, stage: DataFrame | None = None) -> None:
        """Recount every stored weekly row over ``stage`` (by default the stored one), as a new snapshot ``load_id``.

        Late transactions reach the weeks they belong to; no row is added or
        removed.  The table is replaced as a whole: readers keep seeing the
        previous snapshot until the new one is written.
        """
        current = self.latest("weekly", WEEKLY_SCHEMA, before=load_id)
        stage = self.stage_columns(["blockDate", "signers"]) if stage is None else stage
        restated = M.restate_weekly_history(stage, current.select("week_start_date", "distinct_payers")).join(
            current.select("week_start_date", "after_batch").distinct(), "week_start_date"
        )
        self.write(restated.withColumn("load_id", F.lit(load_id).cast("bigint")), "weekly", "load_id")

    # Views -------------------------------------------------------------

    def stage_rows(self) -> DataFrame:
        """Stage with ``fee`` (``meta.fee`` as a long)."""
        st = self.stage()
        return st.withColumn("fee", F.try_variant_get("meta", "$.fee", "bigint"))

    def stage_columns(self, columns: list[str]) -> DataFrame:
        """Stored stage shaped like ``plans.ledger.stage``: ``id``, ``batch_id``, ``seq`` and ``columns``.

        Reports over a large ledger read this maintained table instead of
        deduplicating the whole raw history again; ``fee`` and ``failed`` come
        from the stored ``meta`` and ``transaction`` is given back as JSON text.
        """
        err = F.try_variant_get("meta", "$.err", "variant")
        derived = {
            "fee": F.try_variant_get("meta", "$.fee", "bigint"),
            "failed": F.coalesce(err.isNotNull() & ~F.is_variant_null(err), F.lit(False)),
            "meta": F.to_json("meta"),
            "transaction": F.to_json("transaction"),
        }
        return self.stage().select(
            "id", "batch_id", "seq", *[derived[c].alias(c) if c in derived else F.col(c) for c in columns]
        )


"""Transaction documents to raw-log rows.

One ``select`` chain over the parsed documents: stateless, so the same code
serves batch loads and streams.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import documents as D
from ledgerlens.functions.ledger import DEFAULT_AS_OF, retention_cutoff

# Columns of the raw log, in table order.
RAW_COLUMNS = [
    "id",
    "blockTime",
    "meta",
    "slot",
    "transaction",
    "blockDate",
    "executing_account",
    "signers",
    "sys_insertdatetime",
    "batch_id",
    "seq",
]

_PARSED = "_document"
_OBJECT = "_is_object"


def parse_documents(df: DataFrame, doc: str = "doc") -> DataFrame:
    """Add the parsed VARIANT of ``doc`` and whether it is a JSON object."""
    with_variant = D.with_parsed(df, doc, _PARSED)
    return with_variant.withColumn(_OBJECT, D.is_json_object(F.col(doc), F.col(_PARSED)))


def document_fields(df: DataFrame, keep: list[str]) -> DataFrame:
    """Typed fields of parsed documents (see ``parse_documents``), plus ``keep`` columns."""
    v = F.col(_PARSED)
    return df.select(
        *keep,
        F.col(_OBJECT).alias("is_object"),
        D.field(v, D.FIRST_SIGNATURE, "string").alias("id"),
        D.field(v, D.BLOCK_TIME, "bigint").alias("blockTime"),
        D.json_text_at(v, D.META).alias("meta"),
        D.field(v, D.FEE, "bigint").alias("fee"),
        D.field(v, D.SLOT, "bigint").alias("slot"),
        D.json_text_at(v, D.TRANSACTION).alias("transaction"),
        D.field(v, D.ACCOUNT_KEYS, "array<string>").alias("_keys"),
        D.field(v, D.NUM_REQUIRED, "int").alias("_num_required"),
        D.field(v, D.FIRST_PROGRAM_INDEX, "int").alias("_program_index"),
    )


def ingest_time(ingested_at) -> Column:
    if ingested_at is None:
        return F.current_timestamp()
    if isinstance(ingested_at, Column):
        return ingested_at
    return F.lit(ingested_at).cast("timestamp")


def normalize_documents(
    landed: DataFrame,
    as_of: dt.date | str = DEFAULT_AS_OF,
    ingested_at=None,
    doc: str = "doc",
    keep: tuple[str, ...] = ("batch_id", "seq"),
) -> DataFrame:
    """Raw-log rows of landed documents.

    Keeps documents that are JSON objects with ``blockTime`` at or after the
    retention cutoff (UTC midnight of ``as_of`` minus 24 months; null times are
    dropped).  ``id`` is the first signature, ``blockDate`` the UTC date,
    ``executing_account`` the account key at the first instruction's 0-based
    ``programIdIndex`` and ``signers`` the leading ``numRequiredSignatures``
    keys.  ``meta`` and ``transaction`` are JSON text of the document parts.
    ``sys_insertdatetime`` is ``ingested_at`` (default: the query time).
    Whole-row repeats stay repeated.
    """
    cutoff = retention_cutoff(as_of)
    fields = document_fields(parse_documents(landed, doc), list(keep))
    kept = fields.where(F.col("is_object") & (F.col("blockTime") >= F.lit(cutoff)))
    keys = F.col("_keys")
    return kept.select(
        "id",
        "blockTime",
        "meta",
        "slot",
        "transaction",
        D.utc_date(F.col("blockTime")).alias("blockDate"),
        D.key_at(keys, F.col("_program_index")).alias("executing_account"),
        D.signers(keys, F.col("_num_required")).alias("signers"),
        ingest_time(ingested_at).alias("sys_insertdatetime"),
        *keep,
    )


def corrupt_documents(landed: DataFrame, doc: str = "doc", keep=("seq", "batch_id", "run_date", "address")) -> DataFrame:
    """Landed rows whose document is not a JSON object (empty, truncated, null, array, HTML...).

    Keeps the original text in ``doc`` and its length in Unicode characters in
    ``doc_chars``; whole-row repeats stay repeated.
    """
    parsed = parse_documents(landed.select(*keep, doc), doc)
    return parsed.where(~F.col(_OBJECT)).select(
        *keep, F.char_length(doc).cast("int").alias("doc_chars"), doc
    )

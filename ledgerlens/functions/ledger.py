"""Column expressions and parameters over stored ledger rows."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlens.functions.documents import field, parse_json_text

# Default reporting day of the ledger; every job takes its own ``as_of``.
DEFAULT_AS_OF = dt.date(2024, 1, 25)
# Retention at ingest: documents older than this many months before as_of are dropped.
RETENTION_MONTHS = 24
# Length of the trailing active-signer window, in days.
WEEK_DAYS = 7


def as_date(value) -> dt.date:
    """Accept a date, a datetime or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic that clamps to the month's last day (2024-02-29 - 24 months = 2022-02-28)."""
    total = day.year * 12 + (day.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def epoch_seconds(day: dt.date) -> int:
    """Epoch second of UTC midnight starting ``day``."""
    return (day - dt.date(1970, 1, 1)).days * 86400


def retention_cutoff(as_of=DEFAULT_AS_OF, months: int = RETENTION_MONTHS) -> int:
    """Smallest retained ``blockTime``: UTC midnight of ``as_of`` minus ``months``.

    Comparing the raw epoch column with this literal lets the filter reach the
    scan, which a comparison on the derived date would not.
    """
    return epoch_seconds(add_months(as_date(as_of), -months))


def signers_from_text(text: Column) -> Column:
    """Signer list of the database text form ``{A,B}``.

    Outer braces are removed, the rest is split on commas and empty parts are
    dropped, without trimming: ``{}`` gives an empty list and null stays null.
    """
    inner = F.regexp_replace(F.regexp_replace(text, r"^\{", ""), r"\}$", "")
    return F.array_remove(F.split(inner, ",", -1), "")


def signers_to_text(signers: Column) -> Column:
    """Database text form ``{A,B}`` of a signer list (null stays null)."""
    return F.when(signers.isNotNull(), F.concat(F.lit("{"), F.array_join(signers, ","), F.lit("}")))


def fee_from_meta(meta_text: Column) -> Column:
    """``meta.fee`` as a long; null when meta or fee is null or absent."""
    return field(parse_json_text(meta_text), "$.fee", "bigint")


def failed_from_meta(meta_text: Column) -> Column:
    """True when meta is an object whose ``err`` is present and not JSON null."""
    meta = parse_json_text(meta_text)
    err = F.try_variant_get(meta, "$.err", "variant")
    return F.coalesce(
        meta_text.rlike(r"^\s*\{") & err.isNotNull() & ~F.is_variant_null(err), F.lit(False)
    )

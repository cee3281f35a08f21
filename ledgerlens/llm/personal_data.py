"""Find and mask personal data in whole texts.

Patterns propose spans, validators confirm them (value ranges, digit counts,
the Luhn sum of cards, the mod-97 sum of bank accounts), and words near a span
raise or lower its score.  Email addresses, IP addresses, cards and phone
numbers that pass their validator are always reported; bank accounts and
national numbers only at a score of ``MIN_SCORE`` or more.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.words import text_slices

# Kinds in the order in which spans are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "national_number")
KINDS = BASE_KINDS + ADDED_KINDS

MIN_SCORE = 0.5
CONTEXT_CHARS = 48

# Confidence in a validated span before its context is read.
PRIOR = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_number": 0.3}

# Words that make a kind likelier nearby.
CONTEXT = {
    "email": ("mail", "email", "contact", "write"),
    "ip": ("ip", "address", "host", "server", "login"),
    "card": ("card", "visa", "credit", "debit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer", "konto", "compte", "cuenta"),
    "national_number": ("ssn", "social", "security", "tax", "identity"),
}
# Words that speak against personal data nearby.
AGAINST = ("example", "version", "isbn", "order", "invoice", "serial")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_PATTERNS = {"ip": _IP, "card": _CARD, "phone": _PHONE, "national_number": _NATIONAL}
_WORD = re.compile(r"[a-z]+")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from each ``@`` outward (linear in the text)."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at + 1) if start < at else None
        if match:
            yield start, match.end()
        done = match.end() if match else at + 1
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether the digits end in their Luhn check digit."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international bank account number has remainder 1 (letters count as 10 to 35)."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts: the longest stretch of each candidate, ending before a space or at its end, with a right sum.

    Upper-case words after an account look like more of it, so shorter ends are tried too.
    """
    match = _IBAN.search(text)
    while match:
        at, end = match.span()
        while end > at and not _valid("iban", text[at:end]):
            end = text.rfind(" ", at, end)
        if end > at:
            yield at, end
        match = _IBAN.search(text, end if end > at else at + 4)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _valid(kind: str, found: str) -> bool:
    if kind == "ip":
        return all(len(p) <= 3 and int(p or 0) <= 255 for p in (x.lstrip("0") for x in found.split(".")))
    if kind == "card":
        return 13 <= len(digits := _digits(found)) <= 19 and luhn(digits)
    if kind == "phone":
        return 9 <= len(_digits(found)) <= 15
    if kind == "iban":
        return 15 <= len(account := found.replace(" ", "")) <= 34 and mod97(account)
    return found[:3] not in ("000", "666") and found[0] != "9" and found[4:6] != "00" and found[7:] != "0000"


def _score(kind: str, text: str, start: int, end: int) -> float:
    near = text[max(0, start - CONTEXT_CHARS) : start] + " " + text[end : end + CONTEXT_CHARS]
    words = set(_WORD.findall(near.lower()))
    score = PRIOR[kind] + 0.3 * any(w in words for w in CONTEXT[kind]) - 0.2 * any(w in words for w in AGAINST)
    return round(min(1.0, max(0.0, score)), 2)


def spans_of(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of all personal data, by kind and start, in code points."""
    found = [("email", start, end) for start, end in _emails(text)]
    for kind in KINDS[1:]:
        if kind == "iban":
            found += [(kind, start, end) for start, end in _accounts(text)]
        else:
            found += [(kind, *m.span()) for m in _PATTERNS[kind].finditer(text) if _valid(kind, m[0])]
    scored = [(kind, start, end, _score(kind, text, start, end)) for kind, start, end in found]
    return [s for s in scored if s[0] in BASE_KINDS or s[3] >= MIN_SCORE]


def masked(text: str) -> str:
    """The text with every span replaced by its kind in angle brackets (overlapping spans once)."""
    at, kept = 0, []
    for kind, start, end, _ in sorted(spans_of(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            kept += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join([*kept, text[at:]]) if kept else text


SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch, 1):
            rows = [
                [dict(zip(("kind", "start", "end", "score"), s)) for s in spans_of(text or "")]
                for text in part.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, SPANS)], ["id", "spans"])


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, spans)`` per row of ``docs``; ``spans`` is an array of ``(kind, start, end, score)``.

    Positions are code points of the whole text, ends exclusive.  A null or
    empty text has no spans, rows with equal ids are judged one by one, and
    other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ddl = f"id {kind}, spans array<struct<kind: string, start: long, end: long, score: double>>"
    return texts.mapInArrow(_find, ddl).withColumnRenamed("id", id_column)


def mask_personal_data(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with personal data masked in its text; rows and other columns stay as they are."""
    column = docs.columns.index(text_column)

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, column):
                texts = part.column(column)
                clean = pa.array([t and masked(t) for t in texts.to_pylist()], texts.type)
                yield part.set_column(column, part.schema.field(column), clean)

    return docs.mapInArrow(mask, docs.schema)

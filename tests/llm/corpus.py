"""Small invented corpora for the tests, odd rows included, and plain reference computations."""

from __future__ import annotations

import random

# The extra columns are named like those that the operators use or return.
SCHEMA = "n_words string, doc_id long, text string, id string, score string, bundle int, lang string"


def words(seed: int, count: int) -> list[str]:
    """Invented words from a few syllables."""
    pick = random.Random(seed)
    return ["".join(pick.choices(["ka", "to", "mi", "Re", "su", "é"], k=pick.randint(1, 4))) for _ in range(count)]


def texts() -> list[str | None]:
    """Copies, near copies, shared passages, white space of all kinds, an endless word and a very long text."""
    base = words(1, 120)
    near = base[:60] + ["changed"] + base[61:]
    passage = words(2, 30)
    out = [None, "", " \t\n", "one", "two words", " ".join(base), " ".join(base), " ".join(base).upper(), " ".join(near)]
    out += [" ".join(words(s, 40) + passage + words(s + 50, 40)) for s in range(10, 16)]
    out += ["x" * 300_000 + " end", "\n".join(words(3, 40_000)), "tab\tbed  double space ", "12 % $ ☃"]
    return out


def documents(spark, rows: list[str | None] | None = None):
    """A documents table with the texts as rows 0, 1, 2 and on."""
    rows = texts() if rows is None else rows
    data = [("a", i, text, "b", "c", 7, None) for i, text in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(3)


def by_id(df) -> dict:
    """The rows by their id; every id occurs once."""
    rows = df.collect()
    out = {row["doc_id"]: row for row in rows}
    assert len(out) == len(rows)
    return out

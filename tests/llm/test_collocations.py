"""Phrases and their counters against plain counting."""

import re
from collections import Counter

import corpus
import numpy as np
import pytest

from ledgerlens.llm import collocations
from ledgerlens.llm.quotient_filter import Layout


@pytest.mark.parametrize("width", [1, 9, 21, 28, 29])
def test_filters_are_lossless_and_merge(width):
    pick, layout = np.random.default_rng(width), Layout(width)
    known = pick.integers(0, 1 << width, (200, 3))
    shards = [known[pick.integers(0, 200, 3000)] for _ in range(3)]
    shards.append(np.repeat(known[:1], 1000, axis=0))
    middle, filters = layout.quotients // 3, []
    for rows in shards:
        entries = layout.counted(*layout.permuted(*rows.T), np.ones(len(rows), np.int64))
        for low, high in ((0, middle), (middle, layout.quotients)):
            filters.append(layout.decoded(*layout.encoded(entries.between(low, high), low, high), low, high))
    merged = layout.merged(filters)
    plain = Counter(tuple(map(int, row)) for rows in shards for row in rows)
    assert dict(zip(zip(*(ids.tolist() for ids in layout.ngrams(merged))), merged.counts.tolist())) == plain


def plain_collocations(rows, least, percent, keep):
    """The same result from nested loops."""
    counts, spoken = {}, Counter()
    for lang, text in rows:
        found = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            spoken[lang or "und"] += len(words)
            for size in (1, 2, 3):
                found.update(tuple(words[at : at + size]) for at in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        scored = []
        for phrase, a in found.items():
            if len(phrase) < 2 or a < least:
                continue
            longer = [f for p, f in found.items() if f >= least and len(p) == 3 and len(phrase) == 2 and phrase in (p[:2], p[1:])]
            if any(100 * f >= percent * a for f in longer):
                continue
            cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1_000_000 * a * a // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:keep], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, spoken[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("merge_bytes", [8 << 20, 3000])
def test_collocations(spark, monkeypatch, merge_bytes):
    monkeypatch.setattr(collocations, "MERGE_BYTES", merge_bytes)
    monkeypatch.setattr(collocations, "NUMBERED_ROWS", 7)
    pick = np.random.default_rng(3)
    vocabulary = ["New", "york", "City", "é", "the", "of", "x" * 5000, "naïve", " odd"]
    marks = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "? "]
    rows = [(None, None), ("en", ""), ("en", " .,\n"), ("de", "only once here")]
    for n in range(60):
        words = pick.choice(vocabulary, 80, p=[0.2, 0.2, 0.1, 0.1, 0.2, 0.1, 0.01, 0.05, 0.04])
        rows.append((["en", "de", None, "und"][n % 4], "".join(w + pick.choice(marks) for w in words)))
    rows += rows[-3:]
    docs = spark.createDataFrame([(lang, text, 1, "x") for lang, text in rows], "lang string, text string, word int, block string")
    found = collocations.collocations(docs.repartition(4), least=3, keep=40)
    expected = plain_collocations(rows, 3, 50, 40)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 60


def test_no_texts(spark):
    assert collocations.collocations(corpus.documents(spark, [None, "", "one two"]).where("doc_id < 2")).count() == 0

"""Benchmark passages, repeated passages and near duplicates against plain set computations."""

import re

import corpus
import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import decontamination, near_duplicates
from ledgerlens.llm.fm_index import FMIndex
from ledgerlens.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from ledgerlens.llm.repeated_passages import remove_repeated_passages

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(5)
    text = pick.integers(0, 4, 500)
    patterns = pick.integers(0, 5, (60, 3))
    index = FMIndex(text)
    low, high = index.search(patterns)
    for pattern, a, b in zip(patterns, low, high):
        plain = [i for i in range(498) if (text[i : i + 3] == pattern).all()]
        assert sorted(index.locate(np.arange(a, b)).tolist()) == plain


@pytest.mark.parametrize("block", [2_000_000, 40])
def test_contamination(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    texts = corpus.texts()
    items = [("b", " ".join(corpus.words(2, 30))), ("a", "Two, WORDS!"), ("c", None), ("d", "???"), (None, "end")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found = corpus.by_id(decontamination.find_contamination(corpus.documents(spark), benchmark))
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for name, text in items:
        row = word.findall(lower(text))
        size = min(10, len(row))
        for at in range(len(row) - size + 1 if size else 0):
            windows.setdefault(tuple(row[at : at + size]), set()).add(name)
    for i, text in enumerate(texts):
        row, hit, names = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(row) - size + 1):
                if tuple(row[at : at + size]) in windows:
                    hit.update(range(at, at + size))
                    names |= windows[tuple(row[at : at + size])]
        assert (found[i].n_words, found[i].n_hit, found[i]["items"]) == (len(row), len(hit), sorted(names - {None}))
    clean = decontamination.remove_contamination(corpus.documents(spark), benchmark)
    assert clean.columns == corpus.documents(spark).columns
    again = decontamination.find_contamination(clean, benchmark)
    assert again.where("n_hit > 0").count() == 0 and clean.count() == len(texts)


def test_removal_does_not_depend_on_the_blocks(spark, monkeypatch):
    row = [f"w{n}" for n in range(60)]
    items = [("a", " ".join(row[5:20])), ("b", " ".join(row[15:30])), ("c", " ".join(row[30:42])), ("d", " ".join(row[:5] + row[42:47]))]
    benchmark = spark.createDataFrame(items, "item_id string, text string").coalesce(1)
    docs = corpus.documents(spark, [" ".join(row), None, "é " + " ".join(row[10:50]), "w1 w2"])
    for block in (2_000_000, 1):
        monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
        clean = corpus.by_id(decontamination.remove_contamination(docs, benchmark))
        assert clean[0].text == " ".join(row[:5]) + "  " + " ".join(row[42:])
        assert [clean[i].text for i in (1, 2, 3)] == [None, "é  " + " ".join(row[42:50]), "w1 w2"]
        found = corpus.by_id(decontamination.find_contamination(docs, benchmark))
        assert [len(found[i].spans) for i in range(4)] == [1, 0, 1, 0]


def test_repeated_passages(spark):
    found = corpus.by_id(remove_repeated_passages(corpus.documents(spark)))
    seen = {}
    for i, text in enumerate(corpus.texts()):
        row, hit = SPACED.findall(text or ""), set()
        for at in range(len(row) - 12):
            if seen.setdefault(tuple(row[at : at + 13]), i) < i:
                hit.update(range(at, at + 13))
        kept = " ".join(w for at, w in enumerate(row) if at not in hit)
        assert (found[i].n_words, found[i].n_removed, found[i].kept) == (len(row), len(hit), kept)


def test_near_duplicates(spark):
    base = corpus.words(7, 150)
    copies = [" ".join(base[:at] + [f"new{at}"] + base[at + 1 :]) for at in range(0, 150, 6)]
    chain = [" ".join(base[at : at + 100]) for at in range(0, 50, 5)]
    texts = corpus.texts() + copies + chain
    found = corpus.by_id(near_duplicate_groups(corpus.documents(spark, texts)))
    sets = []
    for text in texts:
        row = SPACED.findall(lower(text))
        sets.append({tuple(row[at : at + 5]) for at in range(len(row) - 4)} if len(row) > 4 else {tuple(row)} - {()})
    group = list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and 100 * len(one & sets[b]) >= 75 * len(one | sets[b]) and group[a] != group[b]:
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    assert {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in found.items()
    }
    kept = drop_near_duplicates(corpus.documents(spark, texts))
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == sorted(set(group))


def test_near_duplicates_are_dropped_row_by_row(spark):
    one, other, third = (" ".join(corpus.words(seed, 40)) for seed in (21, 22, 23))
    rows = [(1, one), (1, one), (2, one), (2, other), (None, third), (3, third), (4, None), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, other), (3, third), (4, None), (4, None)], key=str)


@pytest.mark.parametrize("outsiders", [1, 40])
def test_large_groups_are_compared_in_few_cells(spark, monkeypatch, outsiders):
    monkeypatch.setattr(near_duplicates, "CELL_ROWS", 10)
    members = spark.range(400).select("id", F.lit(-1).alias("centre"), (F.col("id") < outsiders).alias("outside"))
    grid = near_duplicates._grid(members).collect()
    cells = [{(c["row"], c["column"]) for c in m.cells} for m in grid]
    assert all(cells[a] & cells[b] for a in range(outsiders) for b in range(400))
    assert sum(map(len, cells)) <= 400 * (outsiders // 10 + 1) + outsiders * 41


def test_empty_tables(spark):
    nothing = corpus.documents(spark, [None]).where("false")
    benchmark = spark.createDataFrame([], "item_id string, text string")
    assert remove_repeated_passages(nothing).count() == 0
    assert near_duplicate_groups(nothing).count() == 0 and drop_near_duplicates(nothing).count() == 0
    assert decontamination.find_contamination(nothing, benchmark).count() == 0
    assert decontamination.find_contamination(corpus.documents(spark), benchmark).where("n_hit > 0").count() == 0

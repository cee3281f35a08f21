"""Hard negatives against scoring every pair."""

import numpy as np
import pytest

from ledgerlens.llm import hard_negatives as H

SCHEMA = "vec_id long, label long, weights array<long>"


def plain(rows, anchors):
    out = []
    for anchor, label, weights in anchors:
        scored = [(-sum(a * b for a, b in zip(weights, w)), i, own) for i, own, w in rows]
        for positive, name, _ in sorted(s for s in scored if s[1] != anchor and s[2] == label)[:5]:
            fits = [s for s in scored if s[2] != label and 30 * -positive <= 100 * -s[0] <= 90 * -positive]
            out += [(anchor, name, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(sorted(fits)[:10], 1)]
    return sorted(out)


@pytest.mark.parametrize("ranges, scale", [(65_536, 1), (150, 1), (150, 1 << 21)])
def test_hard_negatives(spark, monkeypatch, ranges, scale):
    monkeypatch.setattr(H, "RANGE_ROWS", ranges)
    monkeypatch.setattr(H, "ANCHOR_ROWS", 9)
    monkeypatch.setattr(H, "BUCKET_ROWS", 32)
    pick = np.random.default_rng(8)
    centres = pick.normal(0, 30, (6, 8))
    points = centres[pick.integers(0, 6, 500)] * pick.uniform(0.2, 2, (500, 1)) + pick.normal(0, 9, (500, 8))
    rows = [(i, int(pick.integers(0, 4)), [int(x) * scale for x in p]) for i, p in enumerate(points)]
    rows += [(500, 1, [0] * 8), (501, 1, []), (502, 9, rows[20][2]), (503, 2, rows[20][2]), (504, 2, rows[20][2][:3])]
    anchors = [r for r in rows if r[0] % 20 == 0 or r[0] > 499]
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = H.hard_negatives(vectors, spark.createDataFrame(anchors + anchors[:2], SCHEMA))
    expected = plain(rows, anchors)
    assert sorted(tuple(r) for r in found.collect()) == expected and len(expected) > 500


def test_few_candidates_are_scored():
    pick = np.random.default_rng(2)
    table = pick.normal(0, 100, (20_000, 6)).round()
    buckets, anchor = H.LengthBuckets(table), table[7]
    bar = np.sort(table @ anchor)[-20]
    found = np.concatenate([*buckets.candidates(anchor, lambda: bar)])
    assert set(np.flatnonzero(table @ anchor >= bar)) <= set(found) and len(found) < 2_000


def test_nothing_to_mine(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    one = spark.createDataFrame([(1, 2, [3, 4])], SCHEMA)
    assert H.hard_negatives(nothing, nothing).count() == 0 and H.hard_negatives(one, one).count() == 0

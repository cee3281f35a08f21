"""Mixing of sources against its quotas, and the flow against all possible flows."""

from collections import Counter
from fractions import Fraction

import corpus
import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import mixing


def test_shares_are_capped_and_shared_again():
    shares = mixing.capped_shares({"a": 10, "b": 100, None: 290}, {"a": 3, "b": 1, None: 1})
    assert shares == {"a": 30, "b": 185, None: 185}
    assert mixing.capped_shares({"a": 0, "b": 4}, {"a": 1, "b": 2}) == {"a": 0, "b": 4}
    assert mixing.capped_shares({}, {}) == {} and mixing.capped_shares({"a": 0}, {"a": 1}) == {"a": Fraction(0)}


def test_flow_repeats_as_little_as_possible():
    patterns = [(("a",), 5), (("a", "b"), 5), (("b",), 5)]

    def cost(words):
        return sum(max(0, w - 5) + max(0, w - 10) for w in words)

    for a in range(0, 22, 3):
        for b in range(0, 22, 3):
            taken = mixing.words_of_patterns(patterns, {"a": a, "b": b})
            every = [
                (x, y + z, w)
                for x in range(16)
                for w in range(16)
                for y, z in [(a - x, b - w)]
                if y >= 0 and z >= 0 and y + z <= 15
            ]
            assert sum(taken) == a + b and cost(taken) == min(map(cost, every))
    assert mixing.words_of_patterns(patterns, {"a": 100}) == [15, 15, 0]


@pytest.mark.parametrize("bucket", [100_000, 5])
def test_mix_meets_its_quotas(spark, monkeypatch, bucket):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", bucket)
    texts = [None, "", " \n", *(" ".join(corpus.words(n, 1 + n % 30)) for n in range(60)), "x\ty  z " * 500]
    member = F.when(F.col("doc_id") % 3 == 0, F.array(F.lit("a"), F.lit("b"))).when(
        F.col("doc_id") % 3 == 1, F.array(F.lit(None))
    )
    docs = corpus.documents(spark, texts)
    sized = mixing.measured(docs, member.otherwise(F.array(F.lit("b"), F.lit("b"))))
    sizes = mixing.source_sizes(sized)
    assert list(sizes) == ["a", "b", None]
    quotas = {"a": 2 * sizes["a"], "b": 100, None: sizes[None] // 3}
    rows = mixing.mix(sized, quotas).collect()
    assert {r.id: r["size"] for r in rows} == {i: len((t or "").split()) for i, t in enumerate(texts)}
    taken = Counter()
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[tuple(r.sources)] += r.taken
    assert taken[(None,)] == quotas[None] and taken["a", "b"] + taken[("b",)] == quotas["a"] + quotas["b"]
    again = mixing.mix(mixing.measured(docs.repartition(5), member.otherwise(F.array(F.lit("b")))), quotas)
    assert {(r.id, r.taken) for r in rows} == {(r.id, r.taken) for r in again.collect()}


def test_nothing_to_mix(spark):
    sized = mixing.measured(corpus.documents(spark, [None]).where("false"), F.array("lang"))
    assert mixing.source_sizes(sized) == {} and mixing.mix(sized, {}).count() == 0

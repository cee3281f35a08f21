"""Ownership periods against a plain walk over each token's transactions.  All rows are made up for the tests."""

import json
import random
from itertools import groupby

import pytest

from ledgerlens.operators.tokens import ownership_periods, token_owners


def plain_periods(rows):
    found = set()
    for mint in {r[0] for r in rows}:
        held = sorted((slot, id_, owner) for m, id_, slot, owner in rows if m == mint)
        runs = [list(run) for _, run in groupby(held, key=lambda r: r[2])]
        for i, run in enumerate(runs):
            end = runs[i + 1][0][0] if i + 1 < len(runs) else None
            found.add((mint, i, run[0][2], run[0][0], end, len(run)))
    return found


@pytest.mark.parametrize("span", [1, 7, 1 << 40])
def test_periods(spark, span):
    draw = random.Random(5)
    rows = [("hot", f"{i:04}", draw.randrange(60), draw.choice("xxxyz")) for i in range(300)]
    rows += [("still", f"{i:04}", i * 5, "x") for i in range(20)] + [("once", "a", 0, "y")]
    owners = spark.createDataFrame(rows, "mint string, id string, slot long, owner string")
    found = [tuple(r) for r in ownership_periods(owners, span).collect()]
    assert set(found) == plain_periods(rows) and len(found) == len(set(found))
    assert ownership_periods(owners.where("false"), span).count() == 0


def balance(mint, owner, amount="1"):
    return {"mint": mint, "owner": owner, "uiTokenAmount": {"amount": amount}}


def document(id_, slot, *balances):
    return json.dumps({"slot": slot, "transaction": {"signatures": [id_]}, "meta": {"postTokenBalances": list(balances)}})


def test_owners_named_by_documents(spark):
    rows = [
        (1, 1, document("t1", 5, balance("m", "seller", "0"), balance("m", "buyer"))),
        (2, 1, document("t1", 6, balance("m", "later delivery"))),
        (1, 2, document("t2", 7, balance("m", "x"), balance("n", "y"))),
        (1, 3, document("t3", 8)),
        (1, 4, document("t4", None, balance("m", "without slot"))),
        (1, 5, document(None, 9, balance("m", "without id"))),
        (1, 6, document("t6", 9, balance("m", None))),
        (1, 7, '{"slot":1'),
        (1, 8, None),
    ]
    landed = spark.createDataFrame(rows, "batch_id long, seq long, doc string")
    expected = {("m", "t1", 5, "buyer"), ("m", "t2", 7, "x"), ("n", "t2", 7, "y")}
    assert {tuple(r) for r in token_owners(landed).collect()} == expected

"""Ethereum blocks in a store of their own.  All rows are made up for the tests."""

import datetime as dt
import json

from pyspark.sql import functions as F

from ledgerlens.operators.blocks import quantity

DAY = 1705708800  # 2024-01-20


def block(number, time, *transactions):
    names = ("hash", "from", "to", "seq")
    return json.dumps({"number": hex(number), "timestamp": hex(time), "transactions": [dict(zip(names, t)) for t in transactions]})


def test_quantities(spark):
    texts = {"0x0": 0, "0x1f": 31, "0xFF": 255, "0x7fffffffffffffff": 2**63 - 1, "0x8000000000000000": None, "1f": None, "0x": None, "0xg": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", quantity(F.col("text")).alias("number"))
    assert {r.text: r.number for r in rows.collect()} == texts

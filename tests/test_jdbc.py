"""Array encoding for databases without arrays, and the signer text form it round-trips with."""

import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.ledger import signers_from_text
from ledgerlens.sources.jdbc import encode_arrays
from ledgerlens.sources.tables import read_table


def test_signer_text_forms(spark):
    rows = [("{A,B}",), ("{}",), (None,), ("{A}",), ("{ A, B}",), ("{A,,B}",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string").select(signers_from_text(F.col("s"))).collect()]
    assert got == [["A", "B"], [], None, ["A"], [" A", " B"], ["A", "B"]]


def test_encode_arrays_keeps_other_columns(spark):
    df = spark.createDataFrame([(1, ["A", "B"], "x"), (2, [], None), (3, None, "z")], "n int, signers array<string>, t string")
    got = [tuple(r) for r in encode_arrays(df).orderBy("n").collect()]
    assert got == [(1, "{A,B}", "x"), (2, "{}", None), (3, None, "z")]
    assert encode_arrays(df).schema["signers"].dataType.simpleString() == "string"


@pytest.mark.parametrize("which", ["small", "odd"])
def test_stored_signers_round_trip(spark, request, which):
    folder = request.getfixturevalue(which)
    raw = read_table(spark, folder, "raw_transaction").select("seq", "signers")
    parsed = raw.select("seq", "signers", signers_from_text(F.col("signers")).alias("list"))
    back = encode_arrays(parsed.select("seq", "list")).withColumnRenamed("list", "text")
    joined = parsed.join(back, "seq").where(F.col("signers").isNotNull()).collect()
    assert joined and all(r.text == r.signers for r in joined)

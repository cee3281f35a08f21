"""Appending ledger tables to a relational database over JDBC.

Writes run in parallel, one connection per partition, so ``connections``
bounds the load on the database; rows go in batched inserts of
``batch_size``.  Array columns are written as text in the database's array
literal form ``{A,B}`` for dialects without arrays; the append adds no key
and removes no duplicate, so a second run doubles every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def encode_arrays(df: DataFrame) -> DataFrame:
    """Array columns as ``{a,b}`` text (null stays null); other columns unchanged."""
    return df.select(
        *[
            F.when(F.col(f.name).isNotNull(), F.concat(F.lit("{"), F.array_join(F.col(f.name).cast("array<string>"), ","), F.lit("}"))).alias(f.name)
            if isinstance(f.dataType, ArrayType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    connections: int = 8,
    batch_size: int = 1000,
    encode: bool = True,
) -> None:
    """Append every row of ``df`` to ``table`` at ``url``.

    ``properties`` carries the driver class and credentials.  At most
    ``connections`` tasks write at once (the frame is coalesced to that many
    partitions, never shuffled up).
    """
    out = encode_arrays(df) if encode else df
    options = dict(properties or {})
    options.update({"batchsize": str(batch_size), "numPartitions": str(connections)})
    out.coalesce(connections).write.mode("append").jdbc(url, table, properties=options)

"""Running totals along ordered groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "block"


def in_blocks(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """``rows`` dealt out by range over key and order, with the number of their ``block``.

    A group that holds a large part of all rows spreads over many blocks, whose numbers
    follow its order.
    """
    return rows.repartitionByRange(key, *order).withColumn(BLOCK, F.spark_partition_id()).checkpoint()


def running(rows: DataFrame, key: str, order: list[str], totals: dict[str, tuple[str, Column | str]]) -> DataFrame:
    """Add running totals within each key to rows from :func:`in_blocks`.

    ``totals`` names the new columns and gives for each ``"sum"`` or ``"bit_xor"`` and what it
    runs over. Totals run within blocks first; what a key's earlier blocks hold is added after.
    """
    merge = {"sum": lambda a, b: a + b, "bit_xor": lambda a, b: a.bitwiseXOR(b)}
    inside = Window.partitionBy(key, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(key).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        rows.groupBy(key, BLOCK)
        .agg(*[getattr(F, how)(over).alias(name) for name, (how, over) in totals.items()])
        .select(
            key, BLOCK, *[F.coalesce(getattr(F, how)(name).over(before), F.lit(0)).alias(f"{name} before")
                          for name, (how, _) in totals.items()]
        )
    )
    added = rows.withColumns({name: getattr(F, how)(over).over(inside) for name, (how, over) in totals.items()})
    return added.join(earlier, [key, BLOCK]).select(
        *rows.columns,
        *[merge[how](F.col(name), F.col(f"{name} before")).alias(name) for name, (how, _) in totals.items()],
    )

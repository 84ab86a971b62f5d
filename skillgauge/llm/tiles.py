"""Comparing all rows of a group with one another in tasks of bounded size.

A group that is too large for one task is cut into tiles, and every pair of its tiles becomes
a cell of its own: each pair of rows meets in exactly one cell, or, within a tile, in the cell
that pairs the tile with itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["bucket", "tile_a", "tile_b"]


def into_cells(rows: DataFrame, item: str, tile_rows: int) -> DataFrame:
    """Deal rows (with a ``bucket`` column) into cells, each cell's rows together and in order.

    Adds ``tile_a`` and ``tile_b``, which name the cell within its bucket, and ``tile``, the
    row's own tile. ``item`` is a column whose hash spreads a bucket's rows over its tiles.
    ``rows`` should be checkpointed: it is read twice.
    """
    large = (
        rows.groupBy("bucket")
        .count()
        .where(F.col("count") > tile_rows)
        .select("bucket", F.ceil(F.col("count") / tile_rows).cast("int").alias("tiles"))
        .checkpoint()
    )
    tiles = F.coalesce("tiles", F.lit(1))
    return (
        rows.join(large, "bucket", "left")
        .withColumn("tile", F.pmod(F.xxhash64(item), tiles).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), tiles - 1)))
        .withColumn("tile_a", F.least("tile", "other"))
        .withColumn("tile_b", F.greatest("tile", "other"))
        .drop("tiles", "other")
        .repartition(*CELL)
        .sortWithinPartitions(*CELL)
    )


def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted Arrow batches where the cell changes; each cell comes whole."""
    waiting: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = np.stack([table[name].to_numpy() for name in CELL])
        starts = [0, *(np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1), table.num_rows]
        if waiting and any(waiting[-1][name][-1] != table[name][0] for name in CELL):
            yield pa.concat_tables(waiting)
            waiting = []
        for start, end in zip(starts[:-2], starts[1:-1]):
            yield pa.concat_tables([*waiting, table.slice(start, end - start)])
            waiting = []
        waiting.append(table.slice(starts[-2]))
    if waiting:
        yield pa.concat_tables(waiting)


class Forest:
    """Union-find over the rows of a cell, fed with whole arrays of links."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            a, b = self.root[a], self.root[b]
            apart = a != b
            a, b = a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while (higher := self.root[self.root]).tobytes() != self.root.tobytes():
                self.root = higher

    def branches(self) -> tuple[np.ndarray, np.ndarray]:
        """One link for each row that is not the first of its tree: enough to rebuild it."""
        rows = np.flatnonzero(self.root != np.arange(len(self.root)))
        return rows, self.root[rows]

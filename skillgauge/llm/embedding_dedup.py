"""Near-duplicate embeddings by a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a random projection. Vectors near
a split go to both sides. Vectors that share a leaf of any tree are compared exactly, and links
found in several trees count once. Trees are added until a pair right at the threshold is
expected to be missed less often than the caller allows; closer pairs are missed more rarely
still.

Trees deepen with the table, so that leaves keep their size. Their splits are placed by a sample of
bounded size. Where a node holds too little of it, the nodes below take their splits from that
node's part of the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgauge.llm.components import connected_components
from skillgauge.llm.tiles import Forest, cells, into_cells

SAMPLE_ROWS = 50_000
TILE_ROWS = 1_024
CELL_ROWS = 20_000
PLACING_ROWS = 32  # of the sample, at least, place a split
PROBES = 2_000
MOST_TREES = 60


@dataclass
class Tree:
    """Per level a direction, and per node the bounds between which a vector goes both ways.

    From level ``settled`` on, all nodes below one of that level share their bounds."""

    directions: np.ndarray
    settled: int
    low: list[np.ndarray]
    high: list[np.ndarray]

    @classmethod
    def grow(cls, sample: np.ndarray, depth: int, spill: float, random: np.random.Generator) -> Tree:
        directions = random.standard_normal((depth, sample.shape[1]))
        settled = int(np.log2(max(1, len(sample) // PLACING_ROWS)))
        node, low, high = np.zeros(len(sample), dtype=np.int64), [], []
        for level in range(depth):
            place = sample @ directions[level]
            bounds = np.zeros((3, 1 << min(level, settled)))
            order = np.argsort(node, kind="stable")
            present, starts = np.unique(node[order], return_index=True)
            for n, inside in zip(present, np.split(place[order], starts[1:])):
                bounds[:, n] = np.quantile(inside, [0.5 - spill / 2, 0.5, 0.5 + spill / 2])
            low.append(bounds[0])
            high.append(bounds[2])
            if level < settled:
                node = 2 * node + (place >= bounds[1][node])
        return cls(directions, settled, low, high)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a row and a leaf that it reaches."""
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), dtype=np.int64)
        for level, direction in enumerate(self.directions):
            place, placed = (vectors @ direction)[row], node >> max(0, level - self.settled)
            left, right = place < self.high[level][placed], place >= self.low[level][placed]
            # On equal bounds one of the two holds; on none, as after a NaN, keep left.
            left |= ~(left | right)
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return row, node


def grow_forest(
    sample: np.ndarray, rows: int, threshold: float, leaf_rows: int, spill: float, missed: float, seed: int
) -> tuple[list[Tree], float]:
    """Trees for ``rows`` vectors, and the share of probe pairs at the threshold that they miss.

    That share is never above ``missed``: if it takes too many trees, they become shallower.
    """
    random = np.random.default_rng(seed)
    probe = sample[random.integers(len(sample), size=PROBES)]
    side = random.standard_normal(probe.shape)
    side -= (side * probe).sum(axis=1, keepdims=True) * probe
    side /= np.maximum(np.linalg.norm(side, axis=1, keepdims=True), 1e-300)
    partner = threshold * probe + np.sqrt(max(0.0, 1 - threshold**2)) * side
    # A level leaves each side half of the rows and half of the spill.
    levels = np.log(max(rows / leaf_rows, 1)) / np.log(2 / (1 + spill))
    # Without a level all pairs meet in the one leaf.
    for depth in range(int(np.ceil(levels)), -1, -1):
        apart = np.ones(PROBES, dtype=bool)
        trees: list[Tree] = []
        while apart.mean() > missed and len(trees) < MOST_TREES:
            tree = Tree.grow(sample, depth, spill, random)
            trees.append(tree)
            here, there = (set(zip(*map(np.ndarray.tolist, tree.leaves(x)))) for x in (probe, partner))
            apart[[row for row, _ in here & there]] = False
        if apart.mean() <= missed:
            break
    return trees, float(apart.mean())


def embedding_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    threshold: float = 0.9,
    leaf_rows: int = 5_000,
    spill: float = 0.1,
    missed: float = 0.001,
    seed: int = 5,
) -> DataFrame:
    """Link vectors whose cosine is at least ``threshold`` and group those that links connect.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly),
    ``component_id`` (the smallest id of the group), ``kept`` (the id names its group) and
    ``missed_share`` (the measured share of pairs right at the threshold that the search
    misses, the same in all rows and at most ``missed``).
    Equal vectors always link. Vectors that are NULL, empty or zero, or that hold NULL or
    non-finite components, link with nothing, and neither do vectors of different lengths.
    Trees are fitted on at most 50,000 vectors; all vectors are indexed, and leaves of any size
    are compared in full.
    """
    numbers = F.transform(F.col(vector_col), lambda x: x.cast("double") + F.lit(0.0))
    usable = F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable &= F.exists(numbers, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.when(usable, numbers).alias("vector")).checkpoint()
    distinct = (
        rows.where("vector is not null")
        .groupBy("vector")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
        .checkpoint()
    )
    found, missed_share = _compare_leaves(distinct, threshold, leaf_rows, spill, missed, seed)
    found = found.checkpoint()
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    labelled = (
        distinct.join(links, "node", "left")
        .join(components, "node", "left")
        .select(
            "vector",
            "first_id",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .checkpoint()
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    groups = labelled.join(smallest, "component").select("vector", "n_links", "component_id").checkpoint()
    return rows.join(groups, "vector", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
        F.lit(missed_share).alias("missed_share"),
    )


def _unit(vectors: list[np.ndarray], width: int) -> np.ndarray:
    """Unit vectors as rows of one matrix, cut or filled with zeros to ``width``."""
    matrix = np.zeros((len(vectors), width))
    for row, vector in zip(matrix, vectors):
        row[: len(vector)] = vector[:width]
    matrix /= np.maximum(np.abs(matrix).max(axis=1, keepdims=True, initial=0), 1e-300)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-300)


def _compare_leaves(
    distinct: DataFrame, threshold: float, leaf_rows: int, spill: float, missed: float, seed: int
) -> tuple[DataFrame, float]:
    """Per leaf and vector: ``links`` first found there, and a ``root`` that it connects to. Also
    the share of pairs at the threshold that the leaves miss."""
    schema = "node long, root long, links long"
    count = distinct.count()
    if not count:
        return distinct.select(F.col("node"), F.col("node").alias("root"), F.lit(0).cast("long").alias("links")), 0.0
    chosen = distinct.sample(fraction=min(1.0, 0.9 * SAMPLE_ROWS / count), seed=seed) if count > SAMPLE_ROWS else distinct
    arrays = [np.array(row[0]) for row in chosen.select("vector").limit(SAMPLE_ROWS).collect()]
    width = max(map(len, arrays))
    trees, missed_share = grow_forest(_unit(arrays, width), count, threshold, leaf_rows, spill, missed, seed)
    shared = distinct.sparkSession.sparkContext.broadcast(trees)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = [np.array(vector) for vector in batch["vector"].to_pylist()]
            unit = _unit(vectors, width)
            row, leaf = zip(*((r, n * len(shared.value) + k) for k, t in enumerate(shared.value) for r, n in [t.leaves(unit)]))
            row, leaf = np.concatenate(row), np.concatenate(leaf)
            order = np.lexsort((leaf, row))
            row, leaf = row[order], leaf[order]
            ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(vectors)))]).astype(np.int32)
            leaves = pa.ListArray.from_arrays(ends, leaf)
            yield pa.RecordBatch.from_pydict(
                {"node": batch["node"], "copies": batch["copies"], "vector": batch["vector"], "leaves": leaves}
            )

    # Vectors of different lengths never meet: the length is part of the bucket.
    dealt = (
        distinct.select("node", "copies", "vector")
        .mapInArrow(route, "node long, copies long, vector array<double>, leaves array<long>")
        .withColumn("leaf", F.explode("leaves"))
        .withColumn("bucket", F.col("leaf") * (1 << 24) + F.size("vector"))
        .checkpoint()
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            nodes, copies, tile = (cell[name].to_numpy() for name in ("node", "copies", "tile"))
            vectors = cell["vector"].combine_chunks()
            unit = vectors.flatten().to_numpy().reshape(len(nodes), -1)
            unit = unit / np.abs(unit).max(axis=1, keepdims=True)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            leaves = cell["leaves"].to_pylist()
            member = np.full((len(nodes), max(map(len, leaves))), -1, dtype=np.int64)
            for row, own in zip(member, leaves):
                row[: len(own)] = own
            here, a, b = cell["leaf"][0].as_py(), cell["tile_a"][0].as_py(), cell["tile_b"][0].as_py()
            first, second = np.flatnonzero(tile == a), np.flatnonzero(tile == b)
            links, forest = np.zeros(len(nodes), dtype=np.int64), Forest(len(nodes))
            for left, right in _near(unit, first, second, threshold, a == b):
                forest.link(left, right)
                # Only the smallest leaf that two vectors share counts their link.
                earlier = np.zeros(len(left), dtype=bool)
                for column in member.T:
                    shared_leaf = (member[right] == column[left][:, None]).any(axis=1)
                    earlier |= shared_leaf & (column[left] >= 0) & (column[left] < here)
                left, right = left[~earlier], right[~earlier]
                links += np.bincount(left, copies[right], len(nodes)).astype(np.int64)
                links += np.bincount(right, copies[left], len(nodes)).astype(np.int64)
            linked = np.flatnonzero((links > 0) | (forest.root != np.arange(len(nodes))))
            if len(linked):
                yield pa.RecordBatch.from_pydict(
                    {"node": nodes[linked], "root": nodes[forest.root[linked]], "links": links[linked]}
                )

    return into_cells(dealt, "node", CELL_ROWS).mapInArrow(compare, schema), missed_share


def _near(unit: np.ndarray, first: np.ndarray, second: np.ndarray, threshold: float, same: bool) -> Iterator[tuple]:
    """Index arrays of the pairs of ``first`` x ``second`` with such a cosine, each pair once."""
    for i in range(0, len(first), TILE_ROWS):
        rows = first[i : i + TILE_ROWS]
        for j in range(i if same else 0, len(second), TILE_ROWS):
            others = second[j : j + TILE_ROWS]
            a, b = np.nonzero(unit[rows] @ unit[others].T >= threshold)
            if same and i == j:
                a, b = a[a < b], b[a < b]
            if len(a):
                yield rows[a], others[b]

"""Subtree sums in a forest by centroid decomposition.

A component's centroid is a node whose removal leaves no piece with more than half of the nodes.
Everything at or below the centroid counts towards each node on the way from it to the
component's top, so that total is added along this path, and the pieces are split in the same
manner. However deep or wide the tree, a node takes part in no more rounds than the logarithm of
the number of nodes. Components too large for one task are split by Spark, the rest within tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Nodes of a component that one task splits by itself.
TASK_NODES = 20_000
NODE = ["path", "depth"]
TOP = ["top_path", "top_depth"]


def subtree_sums(parent: np.ndarray, depth: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each node the sums of ``values`` over its subtree; ``parent`` is -1 for tops."""
    up = parent.copy()
    order = np.argsort(depth, kind="stable")
    levels = np.split(order, np.flatnonzero(np.diff(depth[order])) + 1)
    size = np.ones(len(up), np.int64)
    for rows in reversed(levels):
        rows = rows[up[rows] >= 0]
        np.add.at(size, up[rows], size[rows])
    top = np.arange(len(up))
    sums = np.zeros_like(values)
    removed = np.zeros(len(up), bool)
    while levels:
        for rows in levels:
            top[rows] = np.where(up[rows] < 0, rows, top[up[rows]])
        alive = np.concatenate(levels)
        heavy = alive[2 * size[alive] >= size[top[alive]]]
        heavy = heavy[np.lexsort((size[heavy], top[heavy]))]
        centre = heavy[np.diff(top[heavy], prepend=-1) != 0]
        removed[centre] = True
        # Which piece below a centroid each node falls into, and the pieces' totals.
        piece = top.copy()
        for rows in levels:
            inner = rows[up[rows] >= 0]
            piece[inner] = np.where(removed[up[inner]], inner, piece[up[inner]])
        totals = np.zeros_like(values)
        np.add.at(totals, piece[alive[~removed[alive]]], values[alive[~removed[alive]]])
        branches = alive[(up[alive] >= 0) & (piece[alive] == alive)]
        branches = branches[removed[up[branches]] & ~removed[branches]]
        below = np.zeros_like(values)
        below[centre] = values[centre]
        np.add.at(below, up[branches], totals[branches])
        at, gain, less = centre, below[centre], size[centre]
        while len(at):
            sums[at] += gain
            size[at] -= less
            inner = up[at] >= 0
            at, gain, less = up[at[inner]], gain[inner], less[inner]
        up[branches] = -1
        levels = [rest for rows in levels if len(rest := rows[~removed[rows]])]
    return sums


def roll_up(nodes: DataFrame, paths: DataFrame, values: list[str], task_nodes: int = TASK_NODES) -> DataFrame:
    """Sum the long columns ``values`` over the subtree of every node.

    A node is known by ``path`` and ``depth``: it is the place at that depth on a path that
    leads from its root downwards. ``parent_path`` names its parent (NULL for roots), and
    ``below`` is the number of nodes in its subtree, itself included. ``paths`` gives the node
    at each ``depth`` of each ``path`` as ``node_path``, with ``node_parent`` for that node's
    parent. Returns ``path``, ``depth`` and the sums.
    """
    tops = nodes.where("parent_path IS NULL").select(F.col("path").alias("root"), F.col("below").alias("total"))
    largest = tops.agg(F.max("total")).first()[0] or 0
    columns = [*NODE, "parent_path", "below", *values]
    if largest <= task_nodes:
        return _within_tasks(_with_tops_found(nodes.select(columns), paths), values, task_nodes)

    state = _with_tops_found(nodes.select(columns), paths).checkpoint()
    parts = []
    while True:
        total = state.groupBy(*TOP).agg(F.count("*").alias("total"))
        state = state.join(total, TOP).checkpoint()
        parts.append(_within_tasks(state.where(F.col("total") <= task_nodes).drop("total"), values, task_nodes))
        state = state.where(F.col("total") > task_nodes)
        if state.isEmpty():
            break
        gains, state = _split(state, paths, values)
        parts.append(gains.select(*NODE, *values))
    sums = parts[0]
    for part in parts[1:]:
        sums = sums.unionByName(part)
    return sums.groupBy(*NODE).agg(*[F.sum(value).alias(value) for value in values])


def _with_tops_found(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """Nodes with the top of their component, which is the root of their path at first."""
    roots = paths.where("depth = 0").select("path", F.col("node_path").alias("top_path"))
    return nodes.join(roots, "path").withColumn("top_depth", F.lit(0))


def _split(state: DataFrame, paths: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame]:
    """Remove each component's centroid: what its path gains, and the nodes of the pieces."""
    centres = (
        state.where(2 * F.col("below") >= F.col("total"))
        .groupBy(*TOP)
        .agg(F.min(F.struct("below", "path", "depth")).alias("centre"))
    )
    branch = paths.select(
        "path", F.col("depth").alias("branch_depth"), F.col("node_path").alias("branch"), "node_parent"
    )
    is_centre = (F.col("path") == F.col("centre.path")) & (F.col("depth") == F.col("centre.depth"))
    is_below = (F.col("depth") > F.col("centre.depth")) & (F.col("node_parent") == F.col("centre.path"))
    placed = (
        state.drop("total")
        .join(centres, TOP)
        .withColumn("branch_depth", F.col("centre.depth") + 1)
        .join(branch, ["path", "branch_depth"], "left")
        .withColumn("is_centre", is_centre)
        .withColumn("is_below", F.coalesce(is_below, F.lit(False)))
        .checkpoint()
    )
    gains = (
        placed.where("is_centre OR is_below")
        .groupBy(*TOP, "centre")
        .agg(*[F.sum(value).alias(value) for value in values])
        .select(F.col("centre.path").alias("path"), "centre", "top_depth", *values)
        .join(paths.select("path", "depth", "node_path"), "path")
        .where((F.col("depth") >= F.col("top_depth")) & (F.col("depth") <= F.col("centre.depth")))
        .select(F.col("node_path").alias("path"), "depth", F.col("centre.below").alias("less"), *values)
        .checkpoint()
    )
    pieces = (
        placed.where("NOT is_centre")
        .join(gains.select(*NODE, "less"), NODE, "left")
        .select(
            *NODE,
            "parent_path",
            (F.col("below") - F.coalesce("less", F.lit(0))).alias("below"),
            *values,
            F.when(F.col("is_below"), F.col("branch")).otherwise(F.col("top_path")).alias("top_path"),
            F.when(F.col("is_below"), F.col("branch_depth")).otherwise(F.col("top_depth")).alias("top_depth"),
        )
    )
    return gains, pieces


def _within_tasks(nodes: DataFrame, values: list[str], task_nodes: int) -> DataFrame:
    """Subtree sums within components of bounded size, many components to a task."""

    def sums(rows: pd.DataFrame) -> pd.DataFrame:
        place = pd.MultiIndex.from_frame(rows[NODE])
        above = pd.MultiIndex.from_arrays([rows["parent_path"], rows["depth"] - 1])
        parent = place.get_indexer(above)
        parent[(rows["depth"] == rows["top_depth"]).to_numpy()] = -1
        found = subtree_sums(parent, rows["depth"].to_numpy(), rows[values].to_numpy(np.int64))
        return rows[NODE].assign(**dict(zip(values, found.T)))

    schema = nodes.select(*NODE, *values).schema
    groups = F.pmod(F.xxhash64(*TOP), F.lit(max(1, nodes.count() // task_nodes)))
    # Pandas would turn a column with NULLs into inexact floating-point numbers.
    filled = nodes.withColumn("parent_path", F.coalesce("parent_path", "path"))
    return filled.groupBy(groups.alias("group")).applyInPandas(sums, schema)

"""A trie of conversations: what many of them begin with is one node for all.

Each turn of a conversation stands for everything said up to it. Conversations that agree so far
share a node, which training can encode once instead of once for each of them. Sums over
subtrees come from :mod:`skillgauge.llm.tree_rollup`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgauge.llm.running import in_blocks, running
from skillgauge.llm.tree_rollup import TASK_NODES, roll_up

PREFIX = ["depth", "said_a", "said_b"]
# Ids that are joined in one step before they are hashed.
IDS_TOGETHER = 256


def conversation_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    task_nodes: int = TASK_NODES,
) -> DataFrame:
    """One row for each distinct beginning of the conversations, from the empty one on.

    Turns go by ``turn_col``, NULL first; those with equal numbers by role and then by a hash of
    their text. NULL roles and texts are empty. Rows without a conversation id are left out.
    ``conversations`` may name further ids, of conversations without turns. Without any
    conversation the result is empty.

    Returns longs: ``conv_id`` (smallest conversation that begins so), ``depth`` (turns),
    ``parent_conv_id`` (of the beginning one turn shorter), ``n_convs``, ``n_children``,
    ``n_leaves`` (beginnings in the subtree that nothing follows) and ``saved_tokens`` (UTF-8
    bytes of last texts that sharing saves in the subtree); and ``ends_sha256``, the digest of the
    ascending ids, joined by commas, of the conversations that are over here.
    """
    said = turns.where(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("long").alias("path"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    content = [F.xxhash64(F.lit(seed), "role", "text").alias(f"said_{seed}") for seed in "ab"]
    narrow = said.select("path", "turn", "role", *content, F.octet_length("text").cast("long").alias("bytes"))
    order = ["turn", "role", "said_a", "said_b"]
    numbered = running(in_blocks(narrow, "path", order), "path", order, {"depth": ("sum", F.lit(1))})
    placed = numbered.withColumns({name: F.xxhash64("depth", name) for name in ("said_a", "said_b")})
    so_far = running(
        placed.withColumnsRenamed({"said_a": "turn_a", "said_b": "turn_b"}).checkpoint(),
        "path",
        ["depth"],
        {"said_a": ("bit_xor", F.col("turn_a")), "said_b": ("bit_xor", F.col("turn_b"))},
    ).select("path", *PREFIX, "bytes")
    ids = said.select("path")
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(conv_col).cast("long")).where(F.col(conv_col).isNotNull()))
    nothing = [F.lit(0).cast("long").alias(name) for name in (*PREFIX, "bytes")]
    beginnings = so_far.unionByName(ids.distinct().select("path", *nothing)).checkpoint()

    nodes = (
        beginnings.groupBy(*PREFIX)
        .agg(F.min("path").alias("node_path"), F.count("*").alias("n_convs"), F.max("bytes").alias("bytes"))
        .checkpoint()
    )
    # Only the paths that name a node are followed: copies of a conversation add nothing.
    owners = nodes.groupBy(F.col("node_path").alias("path")).agg(
        F.min("depth").alias("own_from"), F.max("depth").alias("own_to")
    )
    followed = (
        beginnings.join(owners, "path")
        .join(nodes.select(*PREFIX, "node_path"), PREFIX)
        .select("path", "depth", "node_path", "own_from", "own_to")
        .checkpoint()
    )
    above = followed.select("path", (F.col("depth") + 1).alias("depth"), F.col("node_path").alias("node_parent"))
    paths = followed.join(above, ["path", "depth"], "left").checkpoint()
    # Each path adds those of its own nodes that lie at or below a place on it.
    below = paths.groupBy(F.col("node_path").alias("path"), "depth").agg(
        F.sum(F.col("own_to") - F.greatest("own_from", "depth") + 1).alias("below"),
        F.max(F.when(F.col("path") == F.col("node_path"), F.col("node_parent"))).alias("parent_path"),
    )
    children = (
        below.where("parent_path IS NOT NULL")
        .groupBy(F.col("parent_path").alias("path"), (F.col("depth") - 1).alias("depth"))
        .agg(F.count("*").alias("n_children"))
    )
    tree = (
        nodes.withColumnRenamed("node_path", "path")
        .join(below, ["path", "depth"])
        .join(children, ["path", "depth"], "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)).cast("long"))
        .withColumn("n_leaves", (F.col("n_children") == 0).cast("long"))
        .withColumn("saved_tokens", (F.col("n_convs") - 1) * F.col("bytes"))
        .checkpoint()
    )
    sums = roll_up(tree, paths, ["n_leaves", "saved_tokens"], task_nodes)
    return (
        tree.drop("n_leaves", "saved_tokens")
        .join(sums, ["path", "depth"])
        .join(_ends(beginnings), PREFIX, "left")
        .select(
            F.col("path").alias("conv_id"),
            "depth",
            F.col("parent_path").alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"),
        )
    )


def _ends(beginnings: DataFrame) -> DataFrame:
    """A digest of the ids of all conversations that are over at a node.

    Ids are joined in short runs first, so that a node where very many end has few rows left,
    which are hashed one after the other.
    """
    ends = beginnings.groupBy("path").agg(F.max(F.struct(*PREFIX)).alias("end")).select("path", "end.*")
    run = F.expr(f"path div {IDS_TOGETHER}").alias("run")
    runs = ends.groupBy(*PREFIX, run).agg(F.sort_array(F.collect_list("path")).alias("ids"))
    joined = runs.select(*PREFIX, "run", F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"))

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *place, ids in batch.itertuples(index=False, name=None):
                if place == node:
                    digest.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = place, hashlib.sha256(ids.encode())
            yield pd.DataFrame(done, columns=[*PREFIX, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*PREFIX, "ends_sha256"])

    in_order = joined.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "run").select(*PREFIX, "ids")
    return in_order.mapInPandas(digests, "depth long, said_a long, said_b long, ends_sha256 string")

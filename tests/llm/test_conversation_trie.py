"""The trie of conversations and sums over trees against plain loops. All turns are made up."""

import hashlib
import random

import numpy as np
import pytest

from skillgauge.llm.conversation_trie import conversation_trie
from skillgauge.llm.running import in_blocks, running
from skillgauge.llm.tree_rollup import subtree_sums

SCHEMA = "conv_id long, turn int, role string, text string, path long, depth string, said_a int"


def test_subtree_sums_of_random_forests():
    random.seed(6)
    for shape in (1, 3, 1_000) * 10:
        count = random.randrange(1, 200)
        parent = np.array([random.randrange(max(-1, n - shape), n) for n in range(count)])
        depth = np.zeros(count, int)
        for n in range(count):
            depth[n] = depth[parent[n]] + 1 if parent[n] >= 0 else 0
        order = np.random.default_rng(count).permutation(count)
        place = np.argsort(order)
        values = np.random.default_rng(count).integers(-9, 9, (count, 2))
        expected = values.copy()
        for n in reversed(range(count)):
            if parent[n] >= 0:
                expected[parent[n]] += expected[n]
        moved = np.where(parent[order] >= 0, place[parent[order]], -1)
        assert (subtree_sums(moved, depth[order], values[order]) == expected[order]).all()


def test_running_totals_over_many_blocks(spark):
    rows = spark.createDataFrame([(n % 100 // 99, n, n * 7919) for n in range(3_000)], "key int, n int, value long")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # few rows would share a block
    blocks = in_blocks(rows, "key", ["n"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert blocks.where("key = 0").select("block").distinct().count() > 1
    found = running(blocks, "key", ["n"], {"total": ("sum", "value"), "mixed": ("bit_xor", "value")}).collect()
    state = {}
    for row in sorted(found, key=lambda row: row.n):
        total, mixed = state.get(row.key, (0, 0))
        state[row.key] = total + row.value, mixed ^ row.value
        assert (row.total, row.mixed) == state[row.key]


def plain_trie(conversations):
    """``conversations``: id to its list of (role, text)."""
    members, ends = {}, {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(str(conv))
    rows = set()
    for node, convs in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [other for other in below if not any(longer[:-1] == other for longer in members if longer)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in below if other)
        digest = hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()
        parent = members[node[:-1]][0] if node else None
        rows.add((convs[0], len(node), parent, len(convs), len(children), len(leaves), saved, digest))
    return rows


@pytest.mark.parametrize("task_nodes", [20_000, 12])
def test_trie_of_random_conversations(spark, task_nodes):
    random.seed(7)
    conversations = {conv: [] for conv in (2**60 + 1, 900, 901)}
    for conv in range(60):
        turns = [("user", random.choice(["hi", "é", ""]))] if conv % 3 else [("user", "hi"), ("assistant", "hello")]
        conversations[conv] = turns + [("user", random.choice("ab")) for _ in range(random.randrange(5))]
    conversations[2**60] = [("user", str(n)) for n in range(60)]
    for conv in range(1_000, 1_700):
        conversations[conv] = [("user", "hi"), ("assistant", "hello"), ("user", "a")]
    rows = [(conv, n, *turn, 1, "x", 2) for conv, turns in conversations.items() for n, turn in enumerate(turns)]
    rows = [(c, turn or None, role, text or None, *more) for c, turn, role, text, *more in rows]
    rows += [(None, 1, "user", "no conversation", 1, "x", 2)]
    random.shuffle(rows)
    ids = spark.createDataFrame([(conv,) for conv in conversations] + [(None,)], "conv_id long")
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA), ids, task_nodes=task_nodes).collect()
    assert len(found) == len({tuple(row) for row in found})
    assert {tuple(row) for row in found} == plain_trie(conversations)


def test_repeated_turns_and_no_turns(spark):
    rows = [(1, 0, "user", "hi", 1, "x", 2)] * 2 + [(2, 0, "user", "hi", 1, "x", 2), (2, 1, "user", "hi", 1, "x", 2)]
    found = conversation_trie(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(row) for row in found} == plain_trie({1: [("user", "hi")] * 2, 2: [("user", "hi")] * 2})
    assert conversation_trie(spark.createDataFrame([], SCHEMA)).collect() == []

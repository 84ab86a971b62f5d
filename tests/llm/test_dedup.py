"""Duplicate finders against plain comparisons of all rows. All texts are made up."""

import hashlib
import random

import numpy as np
import pytest
import xxhash

from skillgauge.llm import embedding_dedup, simhash_dedup
from skillgauge.llm.components import connected_components
from skillgauge.llm.embedding_dedup import embedding_duplicates
from skillgauge.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from skillgauge.llm.simhash_dedup import drop_simhash_duplicates, simhash_duplicates

SCHEMA = "doc_id long, text string, id string, row int, text_sha256 string, component string"


def groups(nodes, linked):
    """The smallest member of each node's component."""
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in linked:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {node: find(node) for node in nodes}


def documents(spark, texts):
    """With further columns whose names the operators use themselves."""
    return spark.createDataFrame([(n, text, "x", 1, "y", "z") for n, text in texts], SCHEMA)


def bare(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\f\r")


TEXTS = [
    (1, "one two"), (2, "one  two\n"), (3, "onetwo"), (4, None), (5, ""), (6, " \t "), (7, "one two "), (8, "ONE two"),
    (9, "a" * 300 + "b"), (10, "a" * 300 + "c"), (11, "a" * 300 + " b"), (12, "é\u00a0x"), (13, "éx"), (None, "one two"),
    (None, "alone"), (14, "word " * 50_000), (15, "word " * 50_000),
]


@pytest.mark.parametrize("digest_all", [True, False])
def test_exact_groups(spark, digest_all):
    rows = exact_duplicates(documents(spark, TEXTS), digest_all=digest_all).collect()
    assert len(rows) == len(TEXTS)
    by_text = {}
    for n, text in TEXTS:
        by_text.setdefault(bare(text), []).append((-len(text or ""), n is None, n or 0))
    expected = {n: (min(by_text[bare(text)])[2], len(by_text[bare(text)])) for n, text in TEXTS if n}
    assert {row.doc_id: (row.keep_id, row.group_size) for row in rows if row.doc_id} == expected
    assert all(row.kept == (row.doc_id == row.keep_id) for row in rows if row.doc_id)
    if digest_all:
        texts = dict(TEXTS)
        digests = {n: hashlib.sha256(bare(texts[n]).encode()).hexdigest() for n in expected}
        assert {row.doc_id: row.text_sha256 for row in rows if row.doc_id} == digests


def test_exact_keeps_one_of_repeated_rows(spark):
    docs = documents(spark, [(1, "same"), (1, "same"), (2, "same "), (2, "same "), (3, "other"), (3, "third")])
    assert [row.kept for row in exact_duplicates(docs).collect()].count(True) == 3
    kept = drop_exact_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((row.doc_id, row.text) for row in kept.collect()) == [(2, "same "), (3, "other"), (3, "third")]


def test_components_of_paths_hubs_and_random_links(spark):
    random.seed(3)
    links = [(n, n + 1) for n in range(100, 160)] + [(500, n) for n in range(200, 300)] + [(7, 7), (2, 1), (1, 2)]
    links += [(random.randrange(1000, 1400), random.randrange(1000, 1400)) for _ in range(250)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert len(found) == len(nodes)
    assert {row.node: row.component for row in found} == groups(nodes, [link for link in links if link[0] in nodes])
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("cell_rows", [50_000, 40])
def test_simhash_groups(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(simhash_dedup, "CELL_ROWS", cell_rows)
    random.seed(5)
    texts = [None, "", " \n", "One", "one", "two three", "É a b c", "é a b c", "x\u00a0y z w v"]
    for _ in range(12):
        words = [random.choice("alpha beta gamma delta omega".split()) + str(random.randrange(99)) for _ in range(250)]
        texts.append(" ".join(words))
        for _ in range(random.randrange(25)):
            words[random.randrange(250)] = "new"
            texts.append(" ".join(words))
    prints = {n: plain_fingerprint(text) for n, text in enumerate(texts)}
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    docs = documents(spark, list(enumerate(texts)))
    found = simhash_duplicates(docs).collect()
    expected = groups(prints, near)
    assert {row.doc_id: row.fingerprint for row in found} == {n: f"{value:016x}" for n, value in prints.items()}
    assert {row.doc_id: row.component_id for row in found} == expected
    kept = drop_simhash_duplicates(docs)
    assert kept.columns == docs.columns
    assert {row.doc_id for row in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("cell_rows", [20_000, 30])
def test_embedding_links(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(embedding_dedup, "CELL_ROWS", cell_rows)
    values = np.random.default_rng(2)
    rows = []
    for centre in values.standard_normal((30, 16)):
        rows += [centre + values.standard_normal(16) * 0.12 for _ in range(10)]
    rows = [list(map(float, row)) for row in rows]
    rows += [rows[0], rows[0], [2 * x for x in rows[0]], rows[1]]
    count = len(rows)
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] * 16, rows[0][:8]]
    data = [(n, row, "x") for n, row in enumerate(rows + odd)]
    found = {
        row.vec_id: row
        for row in embedding_duplicates(
            spark.createDataFrame(data, "vec_id long, embedding array<double>, vector string"), leaf_rows=60
        ).collect()
    }
    assert len(found) == len(data)
    unit = np.array(rows) / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    links = np.array([found[n].n_links for n in range(count)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.995 * near.sum()
    expected = groups(range(count), zip(*np.nonzero(near)))
    assert {n: found[n].component_id for n in range(count)} == expected
    assert all(found[n].n_links == 0 and found[n].component_id == n and found[n].kept for n in range(count, len(data)))


def test_embedding_links_below_the_sampled_splits(spark, monkeypatch):
    """Trees many levels deeper than their sample can place find what comparing all pairs does."""
    monkeypatch.setattr(embedding_dedup, "SAMPLE_ROWS", 300)
    values = np.random.default_rng(7)
    centres = np.repeat(values.standard_normal((500, 24)), 5, axis=0)
    rows = centres + values.standard_normal(centres.shape) * 0.25
    found = embedding_duplicates(
        spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>"), leaf_rows=40
    ).toPandas().sort_values("vec_id")
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    np.fill_diagonal(near, False)
    assert near.sum() > 5_000
    assert (found["n_links"].to_numpy() <= near.sum(axis=1)).all()
    assert found["n_links"].sum() >= 0.99 * near.sum()
    assert (found["missed_share"] <= 0.001).all()


@pytest.mark.parametrize("rows", [5_000, 20_000, 80_000])
def test_leaves_keep_their_size_as_vectors_grow(rows):
    vectors = np.random.default_rng(3).standard_normal((rows, 32))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    trees, missed = embedding_dedup.grow_forest(vectors[:2_000], rows, 0.9, 250, 0.1, 0.001, seed=1)
    assert missed <= 0.001
    for tree in trees[:3]:
        row, leaf = tree.leaves(vectors)
        assert len(np.unique(row)) == rows
        assert np.bincount(leaf).max() <= 4 * 250


def test_too_many_trees_make_shallower_ones(monkeypatch):
    monkeypatch.setattr(embedding_dedup, "MOST_TREES", 1)
    vectors = np.random.default_rng(3).standard_normal((500, 32))
    trees, missed = embedding_dedup.grow_forest(vectors, 500, 0.9, 10, 0.1, 0.001, seed=1)
    assert len(trees) == 1 and missed <= 0.001


def test_empty_tables(spark):
    docs = documents(spark, [])
    assert exact_duplicates(docs).collect() == simhash_duplicates(docs).collect() == []
    assert drop_exact_duplicates(docs).collect() == drop_simhash_duplicates(docs).collect() == []
    assert embedding_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")).collect() == []

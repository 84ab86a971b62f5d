"""Operators on texts against plain versions of the same rules. All texts are made up."""

import itertools
import math
import os
import re

import numpy as np
import pytest

from skillgauge.llm.language import fit_language_model, identify_languages, learn_languages, marginals
from skillgauge.llm.licenses import TEMPLATES, Automaton, scan_licenses, words_of
from skillgauge.llm.mixing import largest_mix, mix_to_targets, rake
from skillgauge.llm.sentencepiece import PieceModel, SentencePiece
from skillgauge.llm.toxicity import ExampleIndex, learn_toxicity, score_toxicity

ODD = [None, "", " ", "  two  spaces ", "▁marker▁", "日本 \U0001f600\n\ttab", "a" * 3000, "12 34", "e\u0301 \x00", "plain"]


def odd_rows(spark):
    """Odd texts, one row twice, and further columns with names that the operators use."""
    rows = [(n, text, 0, "x") for n, text in enumerate(ODD)] + [(9, "plain", 0, "x"), (None, "plain", 0, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, id int, score string")


# SentencePiece

PIECES = ["<unk>", *(f"<0x{byte:02X}>" for byte in range(256)), "▁", "a", "b", "ab", "▁a", "▁ab", "ba", "é", "▁▁", "aab"]


@pytest.fixture(scope="module")
def small_model():
    scores = [0.0] * 257 + [-2.0, -2.5, -2.6, -3.1, -3.0, -4.6, -3.2, -3.0, -3.5, -5.0]
    return PieceModel.of(PIECES, scores, list(range(1, 257)), {0})


def best_way(model, text):
    """The best score of any way through the text, by trying all."""
    data = " " + text
    pieces = {piece.decode(): i for i, piece in enumerate(model.pieces) if i > 256}
    worst = model.scores.min() - 10
    best = [0.0] + [-math.inf] * len(data)
    for end in range(1, len(data) + 1):
        for start in range(end):
            part = data[start:end]
            score = model.scores[pieces[part]] if part in pieces else worst if len(part) == 1 else -math.inf
            best[end] = max(best[end], best[start] + score)
    return best[-1]


def test_pieces_are_the_best_way(small_model):
    texts = ["".join(t) for size in range(1, 6) for t in itertools.product("ab é", repeat=size)]
    coded = small_model.encode(texts)
    assert small_model.decode(coded) == texts
    for text, ids in zip(texts, coded.to_pylist()):
        assert math.isclose(small_model.scores[ids].sum(), best_way(small_model, text)), text


def test_tokens_decode_to_the_text(spark):
    model = PieceModel.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    codec = SentencePiece(spark, model)
    rows = odd_rows(spark).withColumn("ids", codec.encode("text")).withColumn("back", codec.decode("ids")).collect()
    assert len(rows) == len(ODD) + 2
    assert all(row.back == row.text for row in rows)
    assert odd_rows(spark).limit(0).select(codec.encode("text")).collect() == []


# Language


def test_forward_backward_sums_over_all_labellings():
    values = np.random.default_rng(1)
    lengths, scores, moves = np.array([3, 1, 4]), values.standard_normal((8, 3)), values.standard_normal((3, 3))
    found, expected = marginals(scores, lengths, moves, learning=True)
    truth, counts, start = np.zeros((8, 3)), np.zeros((3, 3)), 0
    for length in lengths:
        ways = list(itertools.product(range(3), repeat=int(length)))
        weight = np.array(
            [
                math.exp(sum(scores[start + t, k] for t, k in enumerate(w)) + sum(moves[a, b] for a, b in zip(w, w[1:])))
                for w in ways
            ]
        )
        for way, share in zip(ways, weight / weight.sum()):
            for t, k in enumerate(way):
                truth[start + t, k] += share
            for pair in zip(way, way[1:]):
                counts[pair] += share
        start += length
    assert np.allclose(found, truth) and np.allclose(expected, counts)


def invented(language, count, seed):
    """Texts in one of two invented languages."""
    values = np.random.default_rng(seed)
    ends, stems = (["ung", "lich", "en"], ["sch", "ver", "tz"]) if language == "xx" else (["tion", "ly", "ed"], ["th", "wh", "re"])
    return [" ".join(values.choice(stems) + values.choice(stems) + values.choice(ends) for _ in range(30)) for _ in range(count)]


def test_languages(spark):
    texts = [(t, lang) for lang in ("xx", "yy") for t in invented(lang, 40, 1)]
    rows = [(n, text, lang) for n, (text, lang) in enumerate(texts)] + [(100, None, "xx"), (101, "thly", None), (102, "", "yy")]
    model = learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.labels == ["xx", "yy"]
    fresh = [(n, text) for n, text in enumerate(invented("xx", 10, 2) + invented("yy", 10, 2))]
    found = identify_languages(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()
    assert [row.lang_pred for row in sorted(found)] == ["xx"] * 10 + ["yy"] * 10
    mixed = invented("xx", 1, 3)[0] + " " + invented("yy", 1, 3)[0]
    _, words = model.word_probabilities([mixed])
    assert (words.argmax(axis=1) == [0] * 30 + [1] * 30).mean() > 0.95
    odd = identify_languages(odd_rows(spark), model).collect()
    assert len(odd) == len(ODD) + 2 and all(0 <= row.score <= 1 for row in odd)
    assert {row.doc_id for row in odd if row.lang_pred == "und"} == {0, 1, 2, 7}
    untrained = fit_language_model([], [])
    assert {row.lang_pred for row in identify_languages(odd_rows(spark), untrained).collect()} == {"und"}


# Licenses


def test_template_regions():
    template = "a b <<beginOptional>>c <<beginOptional>>d<<endOptional>><<endOptional>> <<var;name=x;most=2>> e"
    automaton = Automaton.compile(template)
    for text, end in [("a b e", 3), ("a b c e", 4), ("a b c d x y e", 7), ("a b x y e z", 5), ("a b x y z e", -1),
                      ("a b c d x y z e", -1), ("A,B... e", 3), ("a c e", -1), ("a b", -1)]:
        assert automaton.match(words_of(text), 0) == end, text
    for wrong in ("<<beginOptional>>a<<endOptional>>", "<<var;name=x;most=1>> b", "a <<beginOptional>> b"):
        with pytest.raises(ValueError):
            Automaton.compile(wrong)


def test_license_places(spark):
    texts = [
        "Released under the MIT License. mit   license",
        "the Apache-License and GENERAL public\nlicense; mit licenses",
        "Licensed under the Apache License, Version 2.0.",
        "This work is licensed under the terms of the GNU Lesser General Public License, version 3.",
        "émit license, Straße mit license",
    ]
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in sorted(found)] == [
        (7, 2, 3, 5, "mit", "mit,mit-grant"),
        (9, 2, 1, 4, "apache,gpl", "apache,gpl"),
        (8, 1, 3, 3, "apache", "apache,apache-2.0-grant"),
        (16, 1, 11, 11, "gpl", "gpl,gpl-grant"),
        (5, 1, 3, 3, "mit", "mit"),
    ]
    odd = scan_licenses(odd_rows(spark)).collect()
    assert len(odd) == len(ODD) + 2 and all(row.n_base == 0 and row.first_word is None for row in odd)
    assert {row.doc_id: row.n_words for row in odd}[4] == 1


def test_whole_license_texts_and_usual_grants(spark):
    mit = re.sub("<<.*?>>", "", TEMPLATES["mit-text"].replace("<<var;name=holder;most=20>>", "the authors"))
    isc = re.sub("<<.*?>>", "", TEMPLATES["isc-text"].replace("<<var;name=holder;most=20>>", "the author"))
    texts = {
        mit: "mit-text",
        mit.replace("the above copyright notice and this permission notice", ""): "",
        isc: "isc-text",
        isc.replace("provided that the above copyright notice and this permission notice appear in all copies", ""): "",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-grant",
        "CC BY-SA 3.0": "cc-grant",
        "released under CC BY 4.0": "cc-grant",
    }
    found = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [row.labels for row in sorted(found)] == list(texts.values())
    assert all(len(row.matches) <= 1 for row in found)


# Toxicity


def test_nearest_examples_are_exact():
    values = np.random.default_rng(4)
    counts = [{int(w): int(values.integers(1, 4)) for w in values.choice(40, values.integers(0, 6), False)} for _ in range(500)]
    index = ExampleIndex.build({f"w{n}": n for n in range(40)}, list(range(500)), [n % 3 == 0 for n in range(500)], counts)

    def vector(words):
        dense = np.zeros(40)
        for word, count in words.items():
            dense[word] = (1 + math.log(count)) * index.idf[word]
        return dense / (np.linalg.norm(dense) or 1)

    table = np.array([vector(words) for words in counts])
    for words in counts[:60]:
        if words:
            _, cosines = index.nearest(words)
            best = np.sort(table @ vector(words))[::-1][: len(cosines)]
            assert np.allclose(cosines, best) and len(cosines) == min(15, (table @ vector(words) > 0).sum())


def test_toxicity_of_unseen_texts(spark):
    values = np.random.default_rng(6)

    def text(bad):
        words = [f"w{values.integers(300)}" for _ in range(40)]
        return " ".join(words + ([str(values.choice(["dolt", "fool"]))] if bad else []))

    docs = spark.createDataFrame([(n, text(n % 4 == 0)) for n in range(600)] + [(600, None), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame(
        [(n, int(n % 4 == 0)) for n in range(300)] + [(0, 1), (5, None), (9999, 1)], "doc_id long, toxic int"
    )
    index = learn_toxicity(docs, labels)
    assert {"dolt", "fool"} <= set(index.vocabulary)
    scored = {row.doc_id: row.toxicity for row in score_toxicity(docs, index).collect()}
    assert all((scored[n] >= 0.5) == (n % 4 == 0) for n in range(300, 600))
    seen = score_toxicity(odd_rows(spark), index, evidence=True)
    assert seen.count() == len(ODD) + 2 and all(0 <= row.toxicity < 0.5 for row in seen.collect())
    one = score_toxicity(docs.where("doc_id = 304"), index, evidence=True).first()
    assert one.evidence and one.evidence[0].label == 1
    nothing = learn_toxicity(docs.limit(0), labels)
    assert {row.toxicity for row in score_toxicity(docs, nothing).collect()} == {0.0}


def test_every_word_of_the_examples_counts(spark):
    """A toxic text in words that only one example holds is found by that example."""
    docs = spark.createDataFrame(
        [(n, f"plain talk number{n} about thing{n % 7}") for n in range(200)]
        + [(n, f"plain talk slur{n} insult{n}") for n in range(200, 230)]
        + [(300, "slur205 insult205"), (301, "number17 plain")],
        "doc_id long, text string",
    )
    labels = spark.createDataFrame([(n, int(n >= 200)) for n in range(230)], "doc_id long, toxic int")
    index = learn_toxicity(docs, labels)
    assert {"number17", "slur205", "plain"} <= set(index.vocabulary)
    found = {row.doc_id: row.evidence for row in score_toxicity(docs.where("doc_id >= 300"), index, evidence=True).collect()}
    assert [(found[n][0].example, found[n][0].label) for n in (300, 301)] == [("205", 1), ("17", 0)]


# Mixing


def test_mix_meets_its_targets(spark):
    values = np.random.default_rng(8)
    rows = [
        (n, str(values.choice(["web", "books", "code"], p=[0.8, 0.1, 0.1])), str(values.choice(["en", "de", "fr"])), int(values.integers(1, 50)))
        for n in range(20_000)
    ] + [(None, None, None, None), (1, "web", "en", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens int")
    targets = {"source": {"web": 0.5, "books": 0.3}, "lang": {"en": 0.6, "xx": 0.1}}
    mixed = mix_to_targets(docs, targets).toPandas()
    assert len(mixed) == len(rows) and mixed.mix_probability.between(0, 1).all() and mixed.mix_probability.max() == 1
    wanted = {"web": 0.5, "books": 0.3, "code": 0.2, "en": 0.6 / 0.9}
    for weight in (mixed.mix_probability, mixed.mix_selected.astype(float)):
        expected = (mixed.tokens * weight).fillna(0)
        slack = 0.001 if weight is mixed.mix_probability else 0.03
        for name, share in wanted.items():
            column = "lang" if name == "en" else "source"
            assert abs(expected[mixed[column] == name].sum() / expected.sum() - share) < slack, name
    assert mix_to_targets(docs.limit(0), targets).collect() == []
    with pytest.raises(ValueError):
        mix_to_targets(docs, {"source": {"web": 1.5}})


def test_the_largest_sample_that_meets_the_targets():
    """Against all sizes of two-by-two samples, where the first cell and the size settle the rest.

    Raking comes near its goal slowly if a cell must end up empty, so that such samples stay up to
    a tenth smaller."""
    values = np.random.default_rng(6)
    shares = []
    for _ in range(15):
        tokens = values.integers(1, 100, size=(2, 2)).astype(float)
        row, column = values.uniform(0.2, 0.8, size=2)
        size = np.linspace(0, tokens.sum(), 100_001)
        corner = (row + column - 1) * size
        least = np.max([0 * size, row * size - tokens[0, 1], column * size - tokens[1, 0], corner], axis=0)
        most = np.min([0 * size + tokens[0, 0], row * size, column * size, tokens[1, 1] + corner], axis=0)
        chances, off = largest_mix(tokens, [np.array([row, 1 - row]), np.array([column, 1 - column])])
        assert off < 0.001 and chances.max() <= 1
        shares.append((tokens * chances).sum() / size[least <= most + 1e-9].max())
    assert 0.9 <= min(shares) and max(shares) <= 1.01 and np.median(shares) >= 0.99, shares


def test_raking_keeps_how_attributes_go_together():
    """Scaling rows and columns leaves the odds ratio of a table as it is."""
    tokens = np.array([[50.0, 20.0], [10.0, 90.0]])
    chances, _ = rake(tokens, [np.array([0.5, 0.5]), np.array([0.3, 0.7])], 5.0)
    mix = tokens * chances
    assert np.allclose(mix.sum(axis=1), [2.5, 2.5], atol=1e-3) and np.allclose(mix.sum(axis=0), [1.5, 3.5], atol=1e-3)
    assert np.isclose(mix[0, 0] * mix[1, 1] / (mix[0, 1] * mix[1, 0]), 22.5, rtol=1e-3)


def test_targets_that_contradict_each_other(spark):
    """All French texts are from one source, which may hold less than French needs."""
    rows = [(n, "src0" if n % 5 == 0 else "src1", "fr" if n % 5 == 0 else "en", 10) for n in range(5_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, tokens int")
    mixed = mix_to_targets(docs, {"source": {"src0": 0.1}, "lang": {"fr": 0.16}}).toPandas()
    expected = mixed.tokens * mixed.mix_probability
    share = expected[mixed.lang == "fr"].sum() / expected.sum()
    assert abs(share - 0.13) < 0.001 and abs(mixed.mix_off[0] - 0.03) < 0.001
    assert mixed.mix_probability.max() > 0.999 and mixed.mix_selected.mean() > 0.9

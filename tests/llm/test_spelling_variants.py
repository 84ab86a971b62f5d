"""Spelling variants against a comparison of all pairs of words. All words are made up."""

import random
from collections import Counter

import pytest

from skillgauge.llm import spelling_variants as module
from skillgauge.llm.spelling_variants import SortedWords, spelling_variants, words_of


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:n] + long[n + 1 :] == short for n in range(len(long)))


def plain_variants(uses, shortest=7, least=2, times=10):
    counts = {word: n for word, n in Counter(uses).items() if word and len(word) >= shortest and n >= least}
    near = {word: [other for other in counts if one_edit_apart(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return rows


def test_scan_finds_all_pairs_with_the_asked_prefix():
    random.seed(1)
    for letters in ["ab", "abcdé\U00010400"] * 40:
        drawn = ("".join(random.choices(letters, k=random.randrange(1, 9))) for _ in range(random.randrange(1, 120)))
        words = sorted(set(drawn))
        prefixes = [random.randrange(len(word) + 1) for word in words]
        found = [pair for ask, near in SortedWords(words).near(words, prefixes) for pair in zip(ask, near)]
        expected = {
            (a, b)
            for a, word in enumerate(words)
            for b, other in enumerate(words)
            if one_edit_apart(word, other) and other.startswith(word[: prefixes[a]])
        }
        assert len(found) == len(expected) and set(found) == expected


@pytest.mark.parametrize("block_words", [40_000, 25])
def test_variants_of_random_words(spark, monkeypatch, block_words):
    monkeypatch.setattr(module, "BLOCK_WORDS", block_words)
    random.seed(2)
    uses = [None, "", "short", "lengthy" * 4_000, "lengthy" * 4_000, "lengthy" * 3_999 + "length"] + ["prefixes"] * 1500
    uses += ["prefixe"] * 120 + ["prefxe"] * 11 + ["prefixs"] * 12 + ["perfixs"] * 2 + ["Éprefixs", "éprefixs"] * 2
    for _ in range(60):
        word = "".join(random.choices(["and", "tion", "ver", "é", "o"], k=random.randrange(3, 6)))
        for _ in range(8):
            at = random.randrange(len(word))
            uses += [word[:at] + random.choice(["", "x", word[at] + "y", word[at]]) + word[at + 1 :]] * random.choice([1, 2, 40])
    found = spelling_variants(spark.createDataFrame([(word, 1) for word in uses], "word string, n int")).collect()
    assert len(found) == len({row.word for row in found})
    assert {tuple(row) for row in found} == plain_variants(uses)


def test_words_of_texts(spark):
    texts = spark.createDataFrame([("Größe,ABC x_yÉz \n1é2",), ("",), (None,)], "text string")
    found = [row[0] for row in texts.select(words_of("text"), words_of("text", 3)).collect()]
    assert found == [["größe", "abc", "x", "yÉz", "é"], [], None]
    assert [row[0] for row in texts.select(words_of("text", 3)).collect()][0] == ["größe", "abc", "yÉz"]


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []

"""Language identification by a linear-chain conditional random field over words.

Every word gets scores from its letter pairs and triples (word ends count as letters), its
first and last three letters and the word itself. Learned transitions between neighbouring
words tie them together, and forward-backward gives each word's probability for each
language. That labels code-switched text word by word; a document's language is the one with
the largest mean probability over all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgauge.llm.batches import balanced_sample, ranges, steps

UNKNOWN = "und"
TABLE = 1 << 18
# Odd multipliers that spread neighbouring letters over 64 bits, and the base of word hashes.
PLACES = np.array([0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], dtype=np.uint64)
FACTOR = 0x9E3779B97F4A7C15


def _slots(codes: np.ndarray, kind: int) -> np.ndarray:
    mixed = (codes + np.uint64(kind)) * np.uint64(FACTOR)
    return (mixed >> np.uint64(64 - 18)).astype(np.int64)


class Words:
    """The words (runs of letters) of some texts and the table slots of their features.

    Features are only worked out once for each distinct word.
    """

    def __init__(self, texts: list[str], letters: np.ndarray):
        lowered = [text.lower() for text in texts]
        codes = np.frombuffer(" ".join(["", *lowered, " "]).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = codes * letters[codes]
        inside = codes > 0
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        start, end = edges[::2], edges[1::2]
        self.text = np.searchsorted(np.cumsum([len(text) + 1 for text in lowered]), start)
        # A word's hash is a sum over its letters, so one running sum serves all words.
        powers = _powers(len(codes))
        sums = np.cumsum(codes * powers)
        whole = (sums[end - 1] - sums[start - 1]) * _powers(len(codes), inverse=True)[start]
        self.word, hashes = pd.factorize(whole)
        first = np.empty(len(hashes), dtype=np.int64)
        first[self.word[::-1]] = np.arange(len(whole))[::-1]
        length = (end - start)[first]
        # The distinct words, each after a zero.
        codes = np.append(codes[ranges(start[first] - 1, length + 1)], [0, 0]).astype(np.uint64)
        self.end = np.cumsum(length + 1)
        self.start = self.end - length
        pair = codes[:-1] * PLACES[0] + codes[1:] * PLACES[1]
        triple = pair[:-1] + codes[2:] * PLACES[2]
        self.pairs, self.triples = _slots(pair[:-1], 1), _slots(triple, 2)
        self.whole = np.stack(
            [
                _slots(triple[self.start] * (length > 2) + pair[self.start], 3),
                _slots(triple[self.end - 3] * (length > 2) + pair[self.end - 2], 4),
                _slots(hashes, 5),
            ]
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Each word's sum of weights per label."""
        total = weights[self.whole].sum(axis=0, dtype=np.float64)
        # Pairs start at each letter and the zero before; triples end one place earlier.
        sums = np.cumsum(weights[self.pairs] + weights[self.triples], axis=0, dtype=np.float64)
        before = np.where(self.start[:, None] > 1, sums[self.start - 2], 0)
        total += sums[self.end - 1] - before - weights[self.triples[self.end - 1]]
        return total[self.word]

    def gradient(self, change: np.ndarray) -> np.ndarray:
        """The weights' gradient, given that of each word's scores."""
        count = len(self.start)
        change = np.stack([np.bincount(self.word, column, count) for column in change.T], axis=1)
        length = self.end - self.start
        slots = np.concatenate(
            [
                self.whole.ravel(),
                self.pairs[ranges(self.start - 1, length + 1)],
                self.triples[ranges(self.start - 1, length)],
            ]
        )
        word = np.arange(count)
        word = np.concatenate([np.tile(word, 3), np.repeat(word, length + 1), np.repeat(word, length)])
        return np.stack([np.bincount(slots, column[word], TABLE) for column in change.T], axis=1)


@lru_cache(maxsize=2)
def _power_table(size: int, inverse: bool) -> np.ndarray:
    factor = pow(FACTOR, -1, 1 << 64) if inverse else FACTOR
    table = np.full(size, factor, dtype=np.uint64)
    table[0] = 1
    return np.cumprod(table)


def _powers(size: int, inverse: bool = False) -> np.ndarray:
    """Powers of an odd factor (or of its inverse) modulo 2 to the 64th."""
    return _power_table(1 << size.bit_length(), inverse)[:size]


def marginals(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray, learning: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many sequences at once.

    ``scores`` holds the words of one sequence after the other, ``lengths`` the sequences'
    lengths. Returns each word's label probabilities and, for ``learning``, the expected
    counts of transitions.
    """
    order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[order]
    longest = int(lengths.max(initial=0))
    active = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest), side="right")
    base = np.concatenate([[0], np.cumsum(active)])
    # Position t of all sequences that reach it lies together.
    places = np.arange(base[-1]) - np.repeat(base[:-1], active)
    index = offsets[places] + np.repeat(np.arange(longest), active)
    emission = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))[index]
    step = np.exp(transitions)
    forward = np.empty_like(emission)
    backward = np.ones_like(emission)
    for t in range(longest):
        here = slice(base[t], base[t + 1])
        now = emission[here]
        if t:
            now = now * (forward[base[t - 1] : base[t - 1] + active[t]] @ step)
        forward[here] = now / now.sum(axis=1, keepdims=True)
    for t in range(longest - 1, 0, -1):
        now = (emission[base[t] : base[t + 1]] * backward[base[t] : base[t + 1]]) @ step.T
        backward[base[t - 1] : base[t - 1] + active[t]] = now / now.sum(axis=1, keepdims=True)
    both = forward * backward
    both /= both.sum(axis=1, keepdims=True)
    expected = np.zeros_like(step)
    if learning and longest > 1:
        later = np.arange(base[1], base[-1])
        earlier = later - np.repeat(active[:-1], active[1:])
        joint = forward[earlier][:, :, None] * step * (emission[later] * backward[later])[:, None, :]
        expected = (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
    result = np.empty_like(both)
    result[index] = both
    return result, expected


def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


@dataclass
class LanguageModel:
    """Labels with their feature weights and transitions."""

    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray
    letters: np.ndarray

    def word_probabilities(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Of each word in turn: the index of its text, and its label probabilities."""
        words = Words(texts, self.letters)
        lengths = np.bincount(words.text, minlength=len(texts))
        return words.text, marginals(words.scores(self.weights), lengths, self.transitions)[0]

    def predict(self, texts: list[str]) -> pd.DataFrame:
        """``lang_pred`` and ``score`` of each text."""
        text, found = self.word_probabilities(texts)
        words = np.bincount(text, minlength=len(texts))
        sums = np.stack([np.bincount(text, found[:, k], len(texts)) for k in range(len(self.labels))], axis=1)
        mean = sums / np.maximum(words, 1)[:, None]
        best = mean.argmax(axis=1)
        names = np.where(words > 0, np.array(self.labels, dtype=object)[best], UNKNOWN)
        return pd.DataFrame({"lang_pred": names, "score": np.clip(mean[np.arange(len(texts)), best], 0, 1)})


def fit_language_model(
    texts: list[str],
    langs: list[str],
    sequences: int = 3_000,
    span: int = 12,
    rounds: int = 25,
    rate: float = 0.5,
    decay: float = 1e-4,
    seed: int = 1,
) -> LanguageModel:
    """Learn from texts in one language each.

    Training sequences string together four spans of ``span`` words from random places of
    random texts. Half of them keep to one language and half switch freely, so that the
    transitions learn both to stay and to switch.
    """
    labels = sorted(set(langs))
    random = np.random.default_rng(seed)
    by_label = {label: [t.split() for t, lang in zip(texts, langs) if lang == label and t.split()] for label in labels}
    labels = [label for label in labels if by_label[label]]
    letters = _letters()
    pieces, targets, lengths = [], [], []
    for number in range(sequences if labels else 0):
        chosen = random.integers(len(labels), size=4) if number % 2 else np.repeat(random.integers(len(labels)), 4)
        for k in chosen:
            source = by_label[labels[k]][random.integers(len(by_label[labels[k]]))]
            start = random.integers(max(1, len(source) - span + 1))
            pieces.append(" ".join(source[start : start + span]))
            targets.append(k)
    size = len(labels)
    model = LanguageModel(labels, np.zeros((TABLE, size), np.float32), np.zeros((size, size)), letters)
    if size < 2:
        return model
    words = Words(pieces, letters)
    target = np.array(targets)[words.text]
    lengths = np.bincount(words.text // 4, minlength=len(pieces) // 4)
    truth = np.eye(size)[target]
    follows = np.flatnonzero(words.text[1:] // 4 == words.text[:-1] // 4)
    seen = np.zeros((size, size))
    np.add.at(seen, (target[follows], target[follows + 1]), 1)
    squares, step_squares = np.full((TABLE, size), 1e-6), np.full((size, size), 1e-6)
    for _ in range(rounds):
        found, expected = marginals(words.scores(model.weights), lengths, model.transitions, learning=True)
        slope = words.gradient(truth - found) / len(target) - decay * model.weights
        squares += slope**2
        model.weights += (rate * slope / np.sqrt(squares)).astype(np.float32)
        slope = (seen - expected) / len(target) - decay * model.transitions
        step_squares += slope**2
        model.transitions += rate * slope / np.sqrt(step_squares)
    return model


def learn_languages(
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    per_language: int = 500,
) -> LanguageModel:
    """Fit a model on about ``per_language`` texts of each language in ``labelled``."""
    usable = labelled.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where("text is not null")
    sample = balanced_sample(usable, "lang", "id", per_language).select("text", "lang").toPandas()
    return fit_language_model(list(sample["text"]), list(sample["lang"]))


def identify_languages(
    docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text: the id, ``lang_pred`` and ``score`` (0 to 1).

    A NULL text or one without a letter gives ``und`` with score 0. A model that saw no
    labelled text gives ``und`` for all. Repeated rows give repeated results.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for texts in steps([text or "" for text in batch["text"]]):
                found = (
                    shared.value.predict(texts)
                    if shared.value.labels
                    else pd.DataFrame({"lang_pred": [UNKNOWN] * len(texts), "score": 0.0})
                )
                found.insert(0, "id", batch["id"].to_numpy()[done : done + len(texts)])
                done += len(texts)
                yield found

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInPandas(predict, f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)

"""Toxicity scores from the nearest labelled examples.

Labelled examples become TF-IDF vectors over all their words. A word weighs more the more its
presence tells the two labels apart, but every word counts. The examples lie in an inverted index
that is cut into blocks. Many texts are searched at once: the postings of rare words are added up
first, and the frequent words are then multiplied out only in those blocks where their largest
weights could still yield a nearer example. The nearest examples by cosine are therefore exact.
They vote, weighted by cosine, and the votes are calibrated on the examples themselves.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgauge.llm.batches import balanced_sample, ranges

WORD = re.compile(r"\w+")
BLOCK = 64
NEIGHBOURS = 15
# Words in more than one of so many examples are frequent: their weights form a full matrix.
FREQUENT = 20
# Texts that are searched at once.
TOGETHER = 64
# More than single precision can be off.
SLACK = 1e-5


def terms(text: str | None) -> Counter[str]:
    """The text's words with their counts."""
    return Counter(WORD.findall((text or "").lower()))


def term_counts(text: str | None, vocabulary: dict[str, int]) -> dict[int, int]:
    """How often each word of the vocabulary stands in the text."""
    return {n: count for term, count in terms(text).items() if (n := vocabulary.get(term)) is not None}


@dataclass
class ExampleIndex:
    """Labelled examples as unit vectors in a blocked inverted index."""

    vocabulary: dict[str, int]
    idf: np.ndarray  # times how far the word tells the labels apart
    ids: np.ndarray
    labels: np.ndarray
    examples: np.ndarray = field(repr=False)  # postings of rare words, word by word
    weights: np.ndarray = field(repr=False)
    cuts: np.ndarray = field(repr=False)  # per word: where its postings start
    column: np.ndarray = field(repr=False)  # per word: its row in ``frequent``, or -1
    frequent: np.ndarray = field(repr=False)  # per frequent word and example: the weight
    peaks: np.ndarray = field(repr=False)  # per frequent word and block: the largest weight
    base_rate: float = 0.0  # of examples without any word
    votes: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))
    rates: np.ndarray = field(default_factory=lambda: np.array([0.0, 1.0]))

    @classmethod
    def build(
        cls,
        vocabulary: dict[str, int],
        ids: list,
        labels: list[int],
        counts: list[dict[int, int]],
        stands_for: dict[int, float] | None = None,
    ) -> ExampleIndex:
        """Similar examples share blocks: they are ordered by their heaviest word.

        ``stands_for`` says how many labelled texts an example of each label was drawn from, so
        that the scores fit the labels' true frequencies.
        """
        share = np.array([(stands_for or {}).get(label, 1.0) for label in labels])
        truth = np.array(labels, dtype=float)
        seen, positive = np.zeros(len(vocabulary)), np.zeros(len(vocabulary))
        for words, label in zip(counts, truth):
            seen[list(words)] += 1
            positive[list(words)] += label
        among_positive = (positive + 0.5) / (truth.sum() + 1)
        among_others = (seen - positive + 0.5) / (len(truth) - truth.sum() + 1)
        apart = np.abs(np.log(among_positive / among_others)) + 0.01
        idf = (np.log((1 + len(counts)) / (1 + seen)) + 1) * apart
        vectors = [_unit(words, idf) for words in counts]
        order = sorted(
            (n for n, (words, _) in enumerate(vectors) if len(words)),
            key=lambda n: (vectors[n][0][vectors[n][1].argmax()], -vectors[n][1].max()),
        )
        example = np.repeat(np.arange(len(order)), [len(vectors[n][0]) for n in order])
        word = np.concatenate([vectors[n][0] for n in order] or [np.empty(0, int)])
        weight = np.concatenate([vectors[n][1] for n in order] or [np.empty(0)]).astype(np.float32)
        often = np.flatnonzero(seen * FREQUENT > len(order))
        column = np.full(len(vocabulary), -1)
        column[often] = np.arange(len(often))
        blocks = -(-len(order) // BLOCK)
        frequent = np.zeros((len(often), blocks * BLOCK), np.float32)
        full = column[word] >= 0
        frequent[column[word[full]], example[full]] = weight[full]
        example, word, weight = example[~full], word[~full], weight[~full]
        by_word = np.argsort(word, kind="stable")
        plain = np.array([not len(words) for words, _ in vectors], dtype=bool)
        overall = share @ truth / max(share.sum(), 1)
        index = cls(
            vocabulary,
            idf,
            np.array(ids, dtype=object)[order],
            truth[order],
            example[by_word],
            weight[by_word].astype(float),
            np.searchsorted(word[by_word], np.arange(len(vocabulary) + 1)),
            column,
            frequent,
            frequent.reshape(len(often), blocks, BLOCK).max(axis=2),
            float((share[plain] @ truth[plain] + overall) / (share[plain].sum() + 1)),
        )
        index._calibrate([counts[n] for n in order], share[order])
        return index

    def nearest(self, counts: dict[int, int], count: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The positions and cosines of the nearest examples; ties go to the earlier one."""
        return next(self.nearest_of([counts], count))

    def nearest_of(
        self, texts: Iterable[dict[int, int]], count: int = NEIGHBOURS
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """What :meth:`nearest` finds for each of many texts, taking a few of them at a time."""
        for together in batched(texts, TOGETHER):
            cosines = self._cosines(list(together), count)
            for row, least in zip(cosines, _largest(cosines, count)):
                near = np.flatnonzero((row >= least) & (row > 0))
                near = near[np.argsort(-row[near], kind="stable")][:count]
                yield near, row[near].astype(float)

    def _cosines(self, texts: list[dict[int, int]], count: int) -> np.ndarray:
        """Cosines of texts and examples; too small where an example is not among the nearest."""
        sizes = [len(counts) for counts in texts]
        text = np.repeat(np.arange(len(texts)), sizes)
        word = np.fromiter(chain.from_iterable(texts), int, sum(sizes))
        times = np.fromiter(chain.from_iterable(counts.values() for counts in texts), float, sum(sizes))
        weight = (1 + np.log(times)) * self.idf[word]
        weight /= np.sqrt(np.bincount(text, weight * weight, len(texts)))[text]
        full = self.column[word] >= 0
        query = np.zeros((len(texts), len(self.frequent)), np.float32)
        query[text[full], self.column[word[full]]] = weight[full]

        text, word, weight = text[~full], word[~full], weight[~full]
        cuts = np.searchsorted(text, np.arange(len(texts) + 1))
        width = self.frequent.shape[1]
        cosines = np.zeros((len(texts), width), np.float32)
        # One text at a time: the postings of many would take much memory.
        for row, low, high in zip(cosines, cuts[:-1], cuts[1:]):
            lengths = self.cuts[word[low:high] + 1] - self.cuts[word[low:high]]
            postings = ranges(self.cuts[word[low:high]], lengths)
            row[:] = np.bincount(
                self.examples[postings], np.repeat(weight[low:high], lengths) * self.weights[postings], width
            )

        blocks = cosines.reshape(len(texts), -1, BLOCK)
        tops = blocks.max(axis=2)
        bounds = tops + query @ self.peaks + SLACK
        least = _largest(tops, count)
        for block in range(blocks.shape[1]):
            open_to = np.flatnonzero(bounds[:, block] >= least)
            if len(open_to):
                blocks[open_to, block] += query[open_to] @ self.frequent[:, block * BLOCK : (block + 1) * BLOCK]
        return cosines

    def _calibrate(self, counts: list[dict[int, int]], share: np.ndarray) -> None:
        """Map vote shares to label rates, from each example's votes by all others.

        Neighbouring shares are pooled until the rates rise with them.
        """
        shares = np.empty(len(counts))
        for n, (found, cosines) in enumerate(self.nearest_of(counts, NEIGHBOURS + 1)):
            others = found != n
            shares[n] = _share(self.labels[found[others]], cosines[others])
        pools: list[list[float]] = []
        for n in np.argsort(shares, kind="stable"):
            pools.append([shares[n], share[n] * self.labels[n], share[n]])
            while len(pools) > 1 and (
                pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2] or pools[-2][0] == pools[-1][0]
            ):
                votes, positive, size = pools.pop()
                pools[-1] = [votes, pools[-1][1] + positive, pools[-1][2] + size]
        if pools:
            self.votes = np.array([pool[0] for pool in pools])
            self.rates = np.array([(pool[1] + 0.5) / (pool[2] + 1) for pool in pools])

    def score(self, texts: Iterable[str | None]) -> Iterator[tuple[float, list[dict]]]:
        """Per text the probability of label 1, and the examples that speak for it."""
        if not len(self.labels):
            yield from ((self.base_rate, []) for _ in texts)
            return
        for found, cosines in self.nearest_of(term_counts(text, self.vocabulary) for text in texts):
            if not len(found):
                yield self.base_rate, []
                continue
            rate = float(np.interp(_share(self.labels[found], cosines), self.votes, self.rates))
            evidence = [
                {"example": str(self.ids[n]), "label": int(self.labels[n]), "cosine": float(cosine)}
                for n, cosine in zip(found, cosines)
            ]
            yield rate, evidence


def _largest(rows: np.ndarray, count: int) -> np.ndarray:
    """Each row's ``count``-th largest value; 0 if it has fewer."""
    return np.partition(rows, -count, axis=1)[:, -count] if rows.shape[1] >= count else np.zeros(len(rows))


def _unit(counts: dict[int, int], idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    words = np.array(sorted(counts), dtype=int)
    weights = (1 + np.log([counts[word] for word in words])) * idf[words] if len(words) else np.empty(0)
    return words, weights / (np.linalg.norm(weights) or 1)


def _share(labels: np.ndarray, cosines: np.ndarray) -> float:
    return float(labels @ cosines / cosines.sum()) if cosines.sum() > 0 else 0.0


def learn_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    per_label: int = 3_000,
) -> ExampleIndex:
    """Index about ``per_label`` examples of each label, with all their words.

    An id with several labels counts as the largest; equal texts count once.
    """
    known = (
        labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(label_col).cast("int").alias("label"))
    )
    sample = balanced_sample(known, "label", "id", per_label)
    # The sample's size is bounded, so it can be sent to every task.
    drawn_from = dict(known.groupBy("label").count().collect())
    examples = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(sample), "id")
        .dropDuplicates(["text"])
        .checkpoint()
    )

    sizes = dict(examples.groupBy("label").count().collect())

    @F.arrow_udf("map<string,int>")
    def count(texts: pa.Array) -> pa.Array:
        return pa.array([list(terms(text).items()) for text in texts.to_pylist()], pa.map_(pa.string(), pa.int32()))

    vocabulary: dict[str, int] = {}
    ids, truth, counts = [], [], []
    rows = examples.select(F.col("id").cast("string"), "label", count("text").alias("counts")).orderBy("id").toArrow()
    for batch in rows.to_batches(max_chunksize=100):
        for row in batch.to_pylist():
            ids.append(row["id"])
            truth.append(row["label"])
            counts.append({vocabulary.setdefault(word, len(vocabulary)): times for word, times in row["counts"]})
    return ExampleIndex.build(
        vocabulary, ids, truth, counts, {label: drawn_from[label] / size for label, size in sizes.items()}
    )


def score_toxicity(docs: DataFrame, index: ExampleIndex, text_col: str = "text", evidence: bool = False) -> DataFrame:
    """``docs`` with a column ``toxicity``: the probability that a text is toxic.

    NULL and empty texts, and texts without any word of the examples, get the rate of such
    examples. With ``evidence`` a column of that name lists the nearest examples.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)
    neighbours = pa.list_(pa.struct([("example", pa.string()), ("label", pa.int32()), ("cosine", pa.float64())]))

    @F.arrow_udf("struct<score:double,evidence:array<struct<example:string,label:int,cosine:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        # Texts become Python strings one by one, since a batch of long ones is large.
        rates, evidence = [], []
        for rate, found in shared.value.score(text.as_py() for text in texts):
            rates.append(rate)
            evidence.append(found)
        return pa.StructArray.from_arrays(
            [pa.array(rates, pa.float64()), pa.array(evidence, neighbours)], ["score", "evidence"]
        )

    @F.arrow_udf("double")
    def score_only(texts: pa.Array) -> pa.Array:
        return pa.array((rate for rate, _ in shared.value.score(text.as_py() for text in texts)), pa.float64())

    if not evidence:
        return docs.withColumn("toxicity", score_only(text_col))
    found = docs.withColumn("toxicity", score(text_col))
    return found.withColumn("evidence", F.col("toxicity.evidence")).withColumn("toxicity", F.col("toxicity.score"))

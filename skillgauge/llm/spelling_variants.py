"""Words that differ in one letter, and the frequent form that each rare one stands for.

The vocabulary is sorted and scanned as a list. A word is compared with its neighbours in the
list through an edit matrix of which only the band around the diagonal is kept: the next
word reuses the rows of the prefix it shares with the last one, and once a prefix is more than
one edit away, the whole range of words that share it is skipped. numpy scans for many words at
a time. One edit leaves either a word's first half or the rest untouched, so each word only scans
words that begin as it does, once in the list and once in the list of reversed words.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LETTERS = r"[A-Za-zÀ-ÿ]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Words of the sorted list that one task holds.
BLOCK_WORDS = 40_000
# Rows of edit matrices that are kept at a time.
MATRIX_ROWS = 2_000_000
FAR = 2  # stands for every distance over one
LAST = "\U0010ffff"


def words_of(text: str | Column, shortest: int = 1) -> Column:
    """The runs of Latin letters in a text that have at least ``shortest`` of them, with A-Z lower-cased."""
    runs = F.regexp_extract_all(text, F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return F.transform(runs, lambda run: F.translate(run, UPPER, UPPER.lower()))


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words one after the other, and where each word starts."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, np.concatenate([[0], np.cumsum(lengths)])


def _shared(a: str, b: str) -> int:
    """How many characters two words have in common at their start."""
    for n, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return n
    return min(len(a), len(b))


@dataclass
class SortedWords:
    """Words in code-point order, with the lengths of the prefixes that neighbours share."""

    words: list[str]

    def __post_init__(self) -> None:
        self.codes, self.starts = _codes(self.words)
        count = len(self.words)
        self.shared = np.full(count + 1, -1)
        self.shared[1:count] = [_shared(a, b) for a, b in zip(self.words, self.words[1:])]
        # Where the next word stands that shares less with the one before it.
        self.less = np.full(count + 1, count)
        open_places: list[int] = []
        for place, length in enumerate(self.shared.tolist()):
            while open_places and self.shared[open_places[-1]] > length:
                self.less[open_places.pop()] = place
            open_places.append(place)

    def near(self, asked: list[str], prefixes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of an asked word and a word of the list, by their places, that are one edit
        apart and share at least so many first characters."""
        ends = np.cumsum([len(word) + 3 for word in asked])
        at = 0
        while at < len(asked):
            past = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, past + MATRIX_ROWS)))
            for found, word in self._scan(asked[at:to], prefixes[at:to]):
                yield found + at, word
            at = to

    def _scan(self, asked: list[str], prefixes: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        codes, starts = _codes(asked)
        codes = np.append(codes, 0)
        length = np.diff(starts)
        heads = [word[:prefix] for word, prefix in zip(asked, prefixes)]
        place = np.array([bisect_left(self.words, head) for head in heads])
        end = np.array([bisect_right(self.words, head + LAST, low) for head, low in zip(heads, place)])
        # Three distances per row: from a listed word's first d characters to the asked word's
        # first d - 1, d and d + 1.
        row = starts[:-1] + 3 * np.arange(len(asked))
        matrix = np.full((int(length.sum()) + 3 * len(asked), 3), FAR, np.int8)
        depth = np.array(prefixes)
        matrix[row + depth, 0] = np.where(depth > 0, 1, FAR)
        matrix[row + depth, 1] = 0
        matrix[row + depth, 2] = np.where(depth < length, 1, FAR)
        ask = np.flatnonzero(place < end)
        place, depth = place[ask], depth[ask]
        while len(ask):
            size = self.starts[place + 1] - self.starts[place]
            over = depth == size
            if over.any():
                who, gap = ask[over], length[ask[over]] - depth[over]
                close = np.abs(gap) <= 1
                distance = matrix[row[who[close]] + depth[over][close], gap[close] + 1]
                hit = distance == 1
                if hit.any():
                    yield who[close][hit], place[over][close][hit]
            old = matrix[row[ask] + depth]
            new = np.full_like(old, FAR)
            letter = self.codes[np.minimum(self.starts[place] + depth, len(self.codes) - 1)]
            for band in range(3):
                column = depth + band - 1  # place in the asked word of the letter to compare
                inside = (column >= 0) & (column < length[ask])
                differs = codes[np.where(inside, starts[ask] + column, -1)] != letter
                best = np.where(inside, old[:, band] + differs, FAR)
                if band < 2:
                    best = np.minimum(best, old[:, band + 1] + 1)
                if band:
                    best = np.where(inside, np.minimum(best, new[:, band - 1] + 1), best)
                new[:, band] = np.where(column + 1 <= length[ask], np.minimum(best, FAR), FAR)
            alive = ~over & (new.min(axis=1) < FAR)
            matrix[row[ask[alive]] + depth[alive] + 1] = new[alive]
            # The others go on to the next word that does not share the prefix just ruled out;
            # after the end of a word that is simply the next one.
            limit = np.where(over, np.iinfo(np.int64).max, depth + 1)
            following = np.where(alive, place, place + 1)
            while (again := ~alive & (self.shared[following] >= limit)).any():
                following[again] = self.less[following[again]]
            depth = np.where(alive, depth + 1, self.shared[following])
            place = following
            stay = place < end[ask]
            ask, place, depth = ask[stay], place[stay], depth[stay]


def _blocks(words: DataFrame) -> DataFrame:
    """``words`` (``key``, ``word``, ``n``) in blocks of the sorted list, and visits: each word also
    goes to the other blocks that hold words with its first half."""
    count = words.count()
    homes = (
        words.repartitionByRange(max(1, -(-count // BLOCK_WORDS)), "key")
        .withColumn("block", F.spark_partition_id())
        .checkpoint()
    )
    # One row for each block: its first and last word.
    bounds = homes.groupBy("block").agg(F.min("key"), F.max("key")).orderBy("block").collect()
    numbers, firsts, lasts = (list(column) for column in zip(*bounds)) if bounds else ([], [], [])

    def visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, word, n, prefix, home in batch.itertuples(index=False, name=None):
                head = key[:prefix]
                for place in range(bisect_left(lasts, head), bisect_right(firsts, head + LAST)):
                    common = _shared(firsts[place], lasts[place])
                    if numbers[place] != home and _begins_near(firsts[place][:common], key):
                        rows.append((key, word, n, prefix, numbers[place], False))
            yield pd.DataFrame(rows, columns=[*batch.columns, "listed"])

    schema = homes.withColumn("listed", F.lit(True)).schema
    return homes.withColumn("listed", F.lit(True)).union(homes.mapInPandas(visits, schema))


def _begins_near(prefix: str, word: str) -> bool:
    """Whether one edit can turn the word into one that begins with ``prefix``."""
    same = _shared(prefix, word)
    left = prefix[same:]
    return not left or any(
        word[same + skip :].startswith(rest) for skip, rest in ((1, left[1:]), (0, left[1:]), (1, left))
    )


def near_words(vocabulary: DataFrame, backwards: bool) -> DataFrame:
    """For each word (``word``, ``n``) with near words on one side: their number and the best one.

    Forwards, near words share the first half of a word (rounded down). Backwards, they don't:
    they differ from it there, so they share the rest.
    """
    half = F.floor(F.length("word") / 2).cast("int")
    words = vocabulary.select(
        (F.reverse("word") if backwards else F.col("word")).alias("key"),
        "word",
        "n",
        (F.length("word") - half if backwards else half).alias("prefix"),
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("key", ignore_index=True)
        listed = rows[rows["listed"]]
        words, counts = listed["word"].to_numpy(), listed["n"].to_numpy()
        asked = rows["word"].to_numpy()
        pairs = list(SortedWords(listed["key"].tolist()).near(rows["key"].tolist(), rows["prefix"].tolist()))
        if not pairs:
            return pd.DataFrame(columns=["word", "n_near", "near_n", "near"])
        ask, near = map(np.concatenate, zip(*pairs))
        if backwards:
            apart = np.array([_shared(asked[a], words[b]) < len(asked[a]) // 2 for a, b in zip(ask, near)], bool)
            ask, near = ask[apart], near[apart]
        found = pd.DataFrame({"ask": ask, "near_n": counts[near], "near": words[near]})
        found = found.sort_values(["ask", "near_n", "near"], ascending=[True, False, True])
        best = found.drop_duplicates("ask").set_index("ask")
        best["n_near"] = found.groupby("ask").size()
        return best.assign(word=asked[best.index])[["word", "n_near", "near_n", "near"]]

    return _blocks(words).groupBy("block").applyInPandas(compare, "word string, n_near long, near_n long, near string")


def spelling_variants(
    words: DataFrame,
    word_col: str = "word",
    shortest: int = 7,
    least_uses: int = 2,
    times_rarer: int = 10,
) -> DataFrame:
    """Group the spellings of words, given one row per use.

    Takes words of at least ``shortest`` characters with at least ``least_uses``. Two are near if
    one inserted, deleted or replaced character turns one into the other. A word's form is
    its most used near word (of several, the first in code-point order) if that one has at least
    ``times_rarer`` times its uses. NULLs are no words; without words the result is empty.

    Returns ``word``, ``form`` (or NULL), ``root`` (where following forms ends; the word itself
    without a form), ``n`` (uses), ``n_near`` (near words) and ``form_n`` (the form's uses).
    """
    vocabulary = (
        words.select(F.col(word_col).alias("word"))
        .where(F.length("word") >= shortest)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_uses)
        .checkpoint()
    )
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), "near"))
    near = (
        near_words(vocabulary, backwards=False)
        .union(near_words(vocabulary, backwards=True))
        .groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    )
    has_form = -F.col("best.rank") >= times_rarer * F.col("n")
    found = (
        vocabulary.join(near, "word", "left")
        .select(
            "word",
            F.when(has_form, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(has_form, -F.col("best.rank")).alias("form_n"),
        )
        .checkpoint()
    )
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").checkpoint()
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next IS NOT NULL").isEmpty():
            break
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )

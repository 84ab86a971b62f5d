"""URL filtering by rules and, where none fits, by the words in the url.

Host names run words together (``cheappills``). A unigram model over the dictionary given
splits them by Viterbi search, and a multinomial naive Bayes model scores the words of host and
path. It learns from the urls that the rules decide and from a few words known to be good or
bad.

The counts of words and tokens stay in Spark, whole. Urls are worked through in chunks, and each
chunk is joined to the counts of just those words that stand in its urls.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LONGEST_WORD = 24
# Words that mark pages to block, and words of ordinary sites.
BLOCK_WORDS = (
    "adult bet bets betting bonus casino cheap crack escort free gambling jackpot loan loans lottery pills poker porn"
    " replica sex slots torrent viagra warez win xxx"
).split()
ALLOW_WORDS = "article blog book docs edu forum guide help history library mail news research school science wiki".split()
SEED_WEIGHT = 20.0
SMOOTHING = 0.1
CHUNK_URLS = 4_096


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: str, path: str, rules: dict[str, str]) -> str | None:
    """The longest rule whose host is the url's or a parent domain, and whose path starts it."""
    found = [
        rule
        for rule in rules
        if ("." + host).endswith("." + rule.partition("/")[0]) and path.startswith("/" + rule.partition("/")[2])
    ]
    return max(found, key=lambda rule: (len(rule), rule), default=None)


@dataclass
class UrlModel:
    """Log probabilities of dictionary words, and log odds of blocking per token, as far as some
    urls need them."""

    words: dict[str, float]
    unseen: float
    odds: dict[str, float]
    prior: float

    def split(self, name: str) -> list[str]:
        """The most probable words of a run of letters; unknown stretches cost by the letter."""
        best: list[tuple[float, int]] = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            ways = []
            for start in range(max(0, end - LONGEST_WORD), end):
                score = self.words.get(name[start:end])
                if score is None:
                    score = self.unseen * (1 + end - start)
                ways.append((best[start][0] + score, start))
            best.append(max(ways))
        parts, end = [], len(name)
        while end:
            start = best[end][1]
            parts.append(name[start:end])
            end = start
        return parts[::-1]

    def tokens(self, host: str, path: str) -> list[str]:
        """The words of host and path; numbers all count as ``0``."""
        return [part for name in names_of(host, path) for part in self.split(name)] + ["0"] * len(re.findall(r"\d+", path))

    def block_probability(self, tokens: Iterable[str]) -> float:
        odds = self.prior + sum(self.odds.get(token, 0.0) for token in tokens)
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, odds))))


def names_of(host: str, path: str) -> list[str]:
    """The runs of letters in host and path."""
    return re.findall(r"[^\W\d_]+", host) + re.findall(r"[^\W\d_]+", path.lower())


@dataclass
class UrlCounts:
    """How often each dictionary word (``word``, ``count``) and each token of a decided url
    (``token``, ``block``, ``allow``) occurs, and their sums."""

    words: DataFrame
    all_words: float
    tokens: DataFrame
    block: float
    allow: float
    prior: float


def _dictionary(counts: dict[str, float], total: float) -> UrlModel:
    """A model that splits names, from the counts of the words that stand in them."""
    for word in [*BLOCK_WORDS, *ALLOW_WORDS]:
        counts[word] = counts.get(word, 0) + SEED_WEIGHT
    return UrlModel({word: math.log(count / total) for word, count in counts.items()}, -math.log(total), {}, 0.0)


def _with_tokens(urls: DataFrame, words: DataFrame, total: float) -> DataFrame:
    """``urls`` with the columns ``chunk`` and ``tokens`` added."""
    # Checkpointed, so that a url keeps its chunk.
    rows = urls.withColumn("chunk", F.floor(F.monotonically_increasing_id() / CHUNK_URLS)).checkpoint()

    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for chunk, urls in batch.groupby("chunk"):
                names = {name for host, path in zip(urls["host"], urls["path"]) for name in names_of(host, path)}
                found = {
                    name[start:end]
                    for name in names
                    for start in range(len(name))
                    for end in range(start + 2, min(start + LONGEST_WORD, len(name)) + 1)
                }
                yield pd.DataFrame({"chunk": chunk, "word": list(found)})

    def split(urls: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        model = _dictionary(dict(zip(known["word"], known["count"])), total)
        return urls.assign(tokens=[model.tokens(host, path) for host, path in zip(urls["host"], urls["path"])])

    needed = rows.select("chunk", "host", "path").mapInPandas(parts, "chunk long, word string").join(words, "word")
    kinds = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)
    return (
        rows.groupBy("chunk").cogroup(needed.groupBy("chunk")).applyInPandas(split, f"{kinds}, tokens array<string>")
    )


def learn_url_model(
    urls: DataFrame,
    titles: DataFrame,
    rules: dict[str, str],
    url_col: str = "url",
    title_col: str = "title",
) -> UrlCounts:
    """Count dictionary words over all ``titles`` and tokens over all ``urls`` that a rule decides.

    Tokens that the rules themselves name are left out, since they would only repeat the rules.
    """
    words = (
        titles.select(F.explode(F.split(F.lower(F.col(title_col)), r"[^\p{L}]+")).alias("word"))
        .where(F.length("word").between(2, LONGEST_WORD))
        .groupBy("word")
        .count()
        .checkpoint()
    )
    total = (words.agg(F.sum("count")).first()[0] or 0) + SEED_WEIGHT * len(BLOCK_WORDS + ALLOW_WORDS)
    own = {token for rule in rules for token in re.findall(r"[^\W\d_]+", rule.lower())}

    def decided(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for host, path, tokens in zip(batch["host"], batch["path"], batch["tokens"]):
                rule = matching_rule(host, path, rules)
                if rule:
                    rows += [(token, rules[rule]) for token in ["", *(token for token in tokens if token not in own)]]
            yield pd.DataFrame(rows, columns=["token", "verdict"])

    source = urls.select(host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path"))
    tokens = (
        _with_tokens(source, words, total)
        .mapInPandas(decided, "token string, verdict string")
        .groupBy("token")
        .agg(
            F.count_if(F.col("verdict") == "block").cast("double").alias("block"),
            F.count_if(F.col("verdict") == "allow").cast("double").alias("allow"),
        )
        .checkpoint()
    )
    # The empty token counts the urls themselves.
    by_kind = tokens.groupBy((F.col("token") == "").alias("urls"))
    sums = {row["urls"]: row for row in by_kind.agg(F.sum("block").alias("block"), F.sum("allow").alias("allow")).collect()}
    block, allow = ((sums[False][side] if False in sums else 0.0) for side in ("block", "allow"))
    blocked, allowed = ((sums[True][side] if True in sums else 0.0) for side in ("block", "allow"))
    return UrlCounts(
        words,
        total,
        tokens.where("token != ''"),
        block + SEED_WEIGHT * len(BLOCK_WORDS),
        allow + SEED_WEIGHT * len(ALLOW_WORDS),
        math.log((blocked + 1) / (allowed + 1)),
    )


def token_odds(counts: dict[str, tuple[float, float]], block: float, allow: float) -> dict[str, float]:
    """Log odds of blocking, from how often each token and all tokens were blocked and allowed.

    Counts lean towards what a token's overall frequency would give, so that rare tokens say
    little.
    """
    counted = {token: list(pair) for token, pair in counts.items()}
    for side, known in enumerate((BLOCK_WORDS, ALLOW_WORDS)):
        for word in known:
            counted.setdefault(word, [0.0, 0.0])[side] += SEED_WEIGHT
    lean = SMOOTHING * (block + allow)
    odds = {}
    for token, (blocked, allowed) in counted.items():
        usual = lean * (blocked + allowed) / (block + allow)
        odds[token] = math.log((blocked + usual) / (block + lean)) - math.log((allowed + usual) / (allow + lean))
    return odds


def filter_urls(
    urls: DataFrame,
    counts: UrlCounts,
    rules: dict[str, str],
    id_col: str = "page_id",
    url_col: str = "url",
    block_from: float = 0.8,
) -> DataFrame:
    """Judge every url: the id, ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest fitting rule decides; ``rule`` is NULL where none fits and the words decide. They
    block from a probability of ``block_from`` on, so that a url without telling words is allowed.
    A NULL url or one without ``://`` has an empty host and path. Repeated rows give repeated
    results.
    """
    source = urls.select(
        F.col(id_col).alias("id"), host_of(F.col(url_col)).alias("host"), path_of(F.col(url_col)).alias("path")
    )
    rows = _with_tokens(source, counts.words, counts.all_words).checkpoint()
    needed = rows.select(F.col("chunk").alias("of"), F.explode("tokens").alias("token")).distinct().join(counts.tokens, "token")
    block, allow, prior = counts.block, counts.allow, counts.prior

    def judge(urls: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        pairs = dict(zip(known["token"], zip(known["block"], known["allow"])))
        model = UrlModel({}, 0.0, token_odds(pairs, block, allow), prior)
        found = []
        for host, path, tokens in zip(urls["host"], urls["path"], urls["tokens"]):
            rule = matching_rule(host, path, rules)
            chance = model.block_probability(tokens)
            found.append((rule, rules[rule] if rule else "block" if chance >= block_from else "allow", chance))
        judged = pd.DataFrame(found, columns=["rule", "verdict", "block_probability"])
        return pd.concat([urls[["id", "host", "path"]].reset_index(drop=True), judged], axis=1)

    kind = source.schema["id"].dataType.simpleString()
    return (
        rows.groupBy("chunk")
        .cogroup(needed.groupBy("of"))
        .applyInPandas(
            judge, f"id {kind}, host string, path string, rule string, verdict string, block_probability double"
        )
        .withColumnRenamed("id", id_col)
    )

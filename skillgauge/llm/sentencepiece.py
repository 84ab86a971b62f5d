"""SentencePiece tokens by unigram Viterbi over a double-array trie.

The pieces of a model lie in a trie held in two integer arrays. For all distinct words of a
batch at once, numpy walks the trie from every character and then takes the best-scoring way
through each word. Characters without a piece become byte pieces, so that decoding gives the
exact text back.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from skillgauge.llm.batches import ranges, steps

MARKER = "▁"  # stands for a space in pieces
UNKNOWN_PENALTY = 10.0
# Rows of an Arrow batch and characters that are worked on at a time: this keeps Python workers small.
ROWS = 200
CHARACTERS = 100_000


class DoubleArrayTrie:
    """``base[state] + byte`` is the next state if ``check`` of it names ``state``."""

    def __init__(self, words: dict[bytes, int]):
        children: list[dict[int, int]] = [{}]
        values = [-1]
        for word, value in words.items():
            node = 0
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    values.append(-1)
                node = children[node][byte]
            values[node] = value
        size = 4 * len(children) + 1024
        self.base = np.zeros(size, dtype=np.int32)
        self.check = np.full(size, -1, dtype=np.int32)
        self.value = np.full(size, -1, dtype=np.int32)
        taken = bytearray(size)
        taken[0] = 1
        state = {0: 0}
        free = 256  # no slot from 256 up to here is free; bases are never negative
        wide = 256  # where the last node with several children went: they never look back
        queue = [0]
        for node in queue:
            below = children[node]
            if not below:
                continue
            queue.extend(below.values())
            while taken[free]:
                free += 1
            low = min(below)
            at = free if len(below) == 1 else wide
            while any(taken[at - low + byte] for byte in below):
                at += 1
            if len(below) > 1:
                wide = at
            self.base[state[node]] = at - low
            for byte, child in below.items():
                slot = at - low + byte
                taken[slot] = 1
                self.check[slot] = state[node]
                self.value[slot] = values[child]
                state[child] = slot


@dataclass
class PieceModel:
    """Pieces as bytes with log scores, and the ids of the 256 byte pieces."""

    pieces: list[bytes]
    scores: np.ndarray
    byte_ids: np.ndarray
    trie: DoubleArrayTrie
    words_apart: bool  # no piece runs on into the next word

    @classmethod
    def of(cls, pieces: list[str], scores: list[float], byte_ids: list[int], special: set[int]) -> PieceModel:
        """``special`` ids (controls, unknown) never match a text and decode to nothing."""
        skipped = special | set(byte_ids)
        spaced = [piece.replace(MARKER, " ").encode() for piece in pieces]
        usable = {spaced[i]: i for i in reversed(range(len(pieces))) if i not in skipped and spaced[i]}
        decoded = [b"" if i in special else piece for i, piece in enumerate(spaced)]
        for byte, i in enumerate(byte_ids):
            decoded[i] = bytes([byte])
        apart = not any(re.search(rb"[^ ] ", piece) for piece in usable)
        return cls(decoded, np.array(scores, dtype=np.float64), np.array(byte_ids), DoubleArrayTrie(usable), apart)

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Read a SentencePiece model file that has byte pieces.

        A byte-pair model's scores are negative merge ranks, not log probabilities. They are
        turned into those of Zipf's law over the ranks.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        scores = np.array([model.get_score(i) for i in ids])
        normal = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        ranks = -scores[normal]
        if (ranks == np.arange(len(normal))).all():
            scores[normal] = -np.log(ranks + 1) - np.log(np.sum(1 / (ranks + 1)))
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i)}
        return cls.of([model.id_to_piece(i) for i in ids], list(scores), byte_ids, special)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text. A space goes before the text, as before any word."""
        parts: list[str] = []
        counts = []
        for text in texts:
            words = re.findall(r" *[^ ]+| +", " " + text) if self.words_apart else [" " + text]
            parts += words if text else []
            counts.append(len(words) if text else 0)
        coded = pa.array(parts, pa.large_string()).dictionary_encode()
        ids, lengths = self._encode_words(coded.dictionary)
        word = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        flat = ids[ranges((np.cumsum(lengths) - lengths)[word], lengths[word])]
        ends = np.concatenate([[0], np.cumsum(lengths[word])])[np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)]
        return pa.ListArray.from_arrays(ends.astype(np.int32), flat.astype(np.int32))

    def _encode_words(self, words: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words one after the other, and how many each has."""
        if not len(words):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        _, offsets, data = words.buffers()
        offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
        text = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        starts, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        word_end = np.repeat(ends, ends - starts)
        begin = np.flatnonzero((text & 0xC0) != 0x80)
        width = np.diff(np.append(begin, len(text)))

        froms, tos, pieces = [], [], []
        at, state, depth = begin, np.zeros(len(begin), np.int64), 0
        alone = np.ones(len(text), bool)  # characters without a piece of their own
        char_width = np.zeros(len(text), np.int64)
        char_width[begin] = width
        while len(at):
            slot = self.trie.base[state].astype(np.int64) + text[at + depth]
            good = self.trie.check[slot] == state
            at, state = at[good], slot[good]
            depth += 1
            found = self.trie.value[state]
            hit = found >= 0
            froms.append(at[hit])
            tos.append(at[hit] + depth)
            pieces.append(found[hit])
            alone[at[hit][char_width[at[hit]] == depth]] = False
            inside = at + depth < word_end[at]
            at, state = at[inside], state[inside]
        unknown = begin[alone[begin]]
        froms.append(unknown)
        tos.append(unknown + char_width[unknown])
        pieces.append(np.full(len(unknown), -1))
        source, target, piece = map(np.concatenate, (froms, tos, pieces))
        score = np.where(piece >= 0, self.scores[piece], self.scores.min() - UNKNOWN_PENALTY)

        # Ways that start at the same place of their words are taken together: no two of
        # them end at the same place. Words have a slot for their end, so places move by one.
        shift = np.repeat(np.arange(len(starts)), ends - starts)
        place = source - starts[shift[source]]
        order = np.argsort(place, kind="stable")
        source, target, piece, score = (x[order] for x in (source, target, piece, score))
        moved = shift[source]
        best = np.full(len(text) + len(starts), -np.inf)
        best[starts + np.arange(len(starts))] = 0
        way = np.full(len(best), -1)
        cuts = np.concatenate([[0], np.cumsum(np.bincount(place))])
        for low, high in zip(cuts[:-1], cuts[1:]):
            total = best[source[low:high] + moved[low:high]] + score[low:high]
            end = target[low:high] + moved[low:high]
            better = total > best[end]
            best[end[better]] = total[better]
            way[end[better]] = np.arange(low, high)[better]

        at, word, taken, owner = ends + np.arange(len(ends)), np.arange(len(ends)), [], []
        while len(at):
            step = way[at]
            taken.append(step)
            owner.append(word)
            at = source[step] + word
            rest = source[step] > starts[word]
            at, word = at[rest], word[rest]
        taken, owner = np.concatenate(taken), np.concatenate(owner)
        order = np.lexsort((source[taken], owner))
        taken, owner = taken[order], owner[order]
        size = np.where(piece[taken] >= 0, 1, target[taken] - source[taken])
        ids = np.repeat(piece[taken], size)
        octets = text[ranges(source[taken], size)]
        ids = np.where(ids >= 0, ids, self.byte_ids[octets])
        return ids, np.bincount(owner, size, len(starts)).astype(np.int64)

    def decode(self, tokens: pa.ListArray) -> list[str]:
        """The texts of token ids; the space before each text goes again."""
        joined = pa.array(self.pieces, pa.large_binary()).take(tokens.flatten())
        _, offsets, data = joined.buffers()
        ends = np.frombuffer(offsets, np.int64) if len(joined) else np.zeros(1, np.int64)
        text = memoryview(data) if len(joined) else b""
        bounds = np.concatenate([[0], np.cumsum(tokens.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))])
        cuts = ends[bounds.astype(np.int64)].tolist()
        return [str(text[low:high], "utf-8", "replace").removeprefix(" ") for low, high in zip(cuts[:-1], cuts[1:])]


class SentencePiece:
    """Column functions that encode and decode with one model.

    NULL gives NULL and an empty text gives no tokens. Ids that the model lacks are an error.
    """

    def __init__(self, spark: SparkSession, model: PieceModel):
        shared = spark.sparkContext.broadcast(model)

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            parts = (texts.slice(at, ROWS).to_pylist() for at in range(0, len(texts), ROWS))
            done = [shared.value.encode(run) for part in parts for run in steps([text or "" for text in part], CHARACTERS)]
            tokens = pa.concat_arrays(done) if done else pa.array([], pa.list_(pa.int32()))
            return pa.compute.if_else(texts.is_valid(), tokens, pa.scalar(None, tokens.type))

        @F.arrow_udf("string")
        def decode(tokens: pa.Array) -> pa.Array:
            parts = (tokens.slice(at, ROWS) for at in range(0, len(tokens), ROWS))
            done = [pa.array(shared.value.decode(part), pa.string()) for part in parts]
            texts = pa.concat_arrays(done) if done else pa.array([], pa.string())
            return pa.compute.if_else(tokens.is_valid(), texts, pa.scalar(None, pa.string()))

        # Else Spark would encode again for each further use of the tokens.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: str | Column) -> Column:
        return self._encode(text)

    def decode(self, tokens: str | Column) -> Column:
        return self._decode(tokens)

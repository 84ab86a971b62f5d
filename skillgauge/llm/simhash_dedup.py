"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

Two fingerprints at most ``radius`` bits apart must agree on at least one of ``radius + 1``
blocks of bits, so only fingerprints that share a block are compared. Within such a bucket
they are sorted by population count and compared tile by tile with exclusive-or and bit
counts; tile pairs whose population counts differ by more than the radius are skipped. Both
rules are exact: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgauge.llm.components import connected_components
from skillgauge.llm.exact_dedup import without_repeated_rows
from skillgauge.llm.tiles import Forest, cells, into_cells

BITS = 64
HASH_SEED = 42
# Rows of a bucket that one task compares with one another, and the side of a numpy tile.
CELL_ROWS = 50_000
TILE_ROWS = 1_024
# Shingles whose bits are counted in one numpy step.
STEP = 65_536


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's word shingles, repeats included.

    Words are runs of anything but ASCII white space, with A-Z in lower case. A text with
    fewer words than a shingle is one shingle; one without words has the fingerprint zero.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes.
    """
    parts = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not parts:
        return 0
    shingles = map(b" ".join, zip(*(parts[i:] for i in range(words)))) if len(parts) >= words else [b" ".join(parts)]
    hashes = np.array([xxhash.xxh64_intdigest(shingle, HASH_SEED) for shingle in shingles], dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), STEP):
        octets = hashes[start : start + STEP].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, id_col: str, text_col: str, words: int) -> DataFrame:
    """Columns ``id`` and ``fingerprint`` (64 bits as a signed long), one row per input row."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def fingerprints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            prints = np.array([fingerprint(text, words) for text in batch["text"]], dtype=np.uint64)
            yield pd.DataFrame({"id": batch["id"], "fingerprint": prints.view(np.int64)})

    return source.mapInPandas(fingerprints, f"id {source.schema['id'].dataType.simpleString()}, fingerprint long")


def near_pairs(prints: np.ndarray, first: np.ndarray, second: np.ndarray, radius: int) -> Iterator[tuple]:
    """Index arrays of the pairs of ``first`` x ``second`` at most ``radius`` bits apart.

    If both are the same array, each pair may come in either order.
    """
    same = first is second
    ones = np.bitwise_count(prints).astype(np.int64)
    first = first[np.argsort(ones[first], kind="stable")]
    second = first if same else second[np.argsort(ones[second], kind="stable")]
    for i in range(0, len(first), TILE_ROWS):
        rows = first[i : i + TILE_ROWS]
        for j in range(i if same else 0, len(second), TILE_ROWS):
            others = second[j : j + TILE_ROWS]
            if ones[others[0]] - ones[rows[-1]] > radius:
                break
            if ones[rows[0]] - ones[others[-1]] > radius:
                continue
            apart = np.bitwise_count(prints[rows][:, None] ^ prints[others][None, :])
            a, b = np.nonzero(apart <= radius)
            yield rows[a], others[b]


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints, enough to connect all near ones."""
    edges = np.linspace(0, BITS, radius + 2).astype(int)
    blocks = F.array(
        *(
            F.struct(
                F.lit(n).alias("block"),
                F.shiftrightunsigned("fingerprint", int(low)).bitwiseAND((1 << int(high - low)) - 1).alias("bits"),
            )
            for n, (low, high) in enumerate(zip(edges[:-1], edges[1:]))
        )
    )
    dealt = prints.select("fingerprint", F.explode(blocks).alias("part")).select(
        "fingerprint", (F.col("part.bits") * (radius + 1) + F.col("part.block")).alias("bucket")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in cells(batches):
            values = cell["fingerprint"].to_numpy()
            tile, a, b = cell["tile"].to_numpy(), cell["tile_a"][0].as_py(), cell["tile_b"][0].as_py()
            first = np.flatnonzero(tile == a)
            second = first if a == b else np.flatnonzero(tile == b)
            forest = Forest(len(values))
            for left, right in near_pairs(values.view(np.uint64), first, second, radius):
                forest.link(left, right)
            rows, roots = forest.branches()
            if len(rows):
                yield pa.RecordBatch.from_pydict({"a": values[rows], "b": values[roots]})

    return into_cells(dealt, "fingerprint", CELL_ROWS).mapInArrow(compare, "a long, b long")


def simhash_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 4,
    radius: int = 4,
) -> DataFrame:
    """Group texts whose fingerprints link, directly or through others, within ``radius`` bits.

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id of the group. NULL texts count as empty; empty texts
    share the fingerprint zero and link like any other. Rows that repeat an id are grouped by
    their own texts. A NULL id never names a group that has another one. An empty table gives
    an empty result.
    """
    prints = simhash_fingerprints(docs, id_col, text_col, words).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    linked = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    labelled = (
        distinct.join(linked, "fingerprint", "left")
        .withColumn("component", F.coalesce("component", "fingerprint"))
        .checkpoint()
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id")).checkpoint()
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id").checkpoint()
    return prints.join(groups, "fingerprint").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def drop_simhash_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, radius: int = 4
) -> DataFrame:
    """One row of each group of near duplicates, with all its columns: that with the smallest id."""
    groups = simhash_duplicates(docs, id_col, text_col, words, radius)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept_id"))
    stays = docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi")
    return without_repeated_rows(stays, id_col, text_col)

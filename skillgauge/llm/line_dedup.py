"""Lines that repeat across documents, dropped from all of them but one.

Only hashes of lines travel. They are dealt out by range over hash and document and sorted, so
that a line found in a large part of all documents is spread over many tasks, and each document's
first occurrence of a line streams past in order. What comes back per document is a bitmap of the
lines it keeps, not text. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgauge.llm.exact_dedup import WHITESPACE

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WORD_BITS = 64
LINE = ["line_a", "line_b"]
DOCUMENT = ["id", "version"]


def _documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts, with a hash that tells apart texts that share an id."""
    text = F.coalesce(text_col, F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("version"))


def repeated_line_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    least_characters: int = 20,
    least_documents: int = 3,
) -> DataFrame:
    """Which lines to keep, for each document that loses any.

    Lines are compared without ASCII white space at their ends and with A-Z lower-cased. One of
    at least ``least_characters`` that stands in at least ``least_documents`` documents stays
    only in the document with the largest id, there wherever it stands.

    Returns ``id``, ``version`` (hash of the text), ``n_dropped`` and ``keep``: for each run of 64
    lines that loses one, its number ``word`` and ``bits``, the lowest bit standing for its first
    line and 1 for a line that stays. Runs that are kept whole are left out. Rows that share an id
    count as one document; those without an id are one that comes before all others.
    """
    bare = F.btrim("line", F.lit(WHITESPACE))
    key = F.translate(bare, UPPER, UPPER.lower())
    lines = (
        _documents(docs, id_col, text_col)
        .select(*DOCUMENT, F.posexplode(F.split("text", "\n")).alias("position", "line"))
        .where(F.length(bare) >= least_characters)
        .select(*DOCUMENT, "position", F.xxhash64(key).alias("line_a"), F.hash(key).alias("line_b"))
        .checkpoint()
    )
    in_order = lines.repartitionByRange(*LINE, "id").sortWithinPartitions(*LINE, "id", "position")
    first_of_document = in_order.groupBy(*LINE, "id").agg(F.first("position"))
    repeated = (
        first_of_document.groupBy(*LINE)
        .agg(F.count("*").alias("documents"), F.max("id").alias("last_id"))
        .where(F.col("documents") >= least_documents)
        .select(*LINE, "last_id")
        .checkpoint()
    )
    bit = F.expr(f"shiftleft(1L, position % {WORD_BITS})")
    return (
        lines.join(repeated, LINE)
        .where(~F.col("id").eqNullSafe(F.col("last_id")))
        .groupBy(*DOCUMENT, F.expr(f"position div {WORD_BITS}").alias("word"))
        .agg(F.bit_or(bit).alias("dropped"))
        .groupBy(*DOCUMENT)
        .agg(
            F.sum(F.bit_count("dropped")).alias("n_dropped"),
            F.sort_array(F.collect_list(F.struct("word", F.bitwise_not("dropped").alias("bits")))).alias("keep"),
        )
    )


def kept_lines(lines: Column, keep: Column) -> Column:
    """The lines that a bitmap of :func:`repeated_line_bitmaps` keeps."""

    def dropped_of(run: Column) -> Column:
        gone = F.filter(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda bit: F.getbit(run["bits"], bit) == 0)
        return F.transform(gone, lambda bit: (run["word"] * WORD_BITS + bit).cast("int"))

    every = F.sequence(F.lit(0), F.size(lines) - 1)
    stay = F.array_except(every, F.flatten(F.transform(keep, dropped_of)))
    return F.transform(stay, lambda position: F.get(lines, position))


def without_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **limits: int
) -> DataFrame:
    """Every document's text without the lines that :func:`repeated_line_bitmaps` drops.

    Returns one row per input row: the id, the text, ``n_lines`` (before) and ``n_dropped``. A
    NULL or empty text is one empty line, and a text that loses all its lines becomes empty.
    """
    marks = repeated_line_bitmaps(docs, id_col, text_col, **limits).withColumnsRenamed(
        {"id": "marked_id", "version": "marked_version"}
    )
    rows = _documents(docs, id_col, text_col)
    same = rows["id"].eqNullSafe(marks["marked_id"]) & (rows["version"] == marks["marked_version"])
    lines = F.split("text", "\n")
    shorter = F.array_join(kept_lines(lines, F.col("keep")), "\n")
    return rows.join(marks, same, "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("keep").isNull(), F.col("text")).otherwise(shorter).alias(text_col),
        F.size(lines).cast("long").alias("n_lines"),
        F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )

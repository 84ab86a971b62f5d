"""Exact duplicates of texts by progressive refinement.

Cheap evidence comes first: texts can only be equal if their lengths agree, then if a hash
of their first characters agrees, then if the hash of the full text agrees. Rows that no
other row matches on length and prefix drop out before any full text is hashed or compared,
unless the caller wants the digest of every text. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII white space: space first, since it is by far the most frequent.
WHITESPACE = " \t\n\x0b\f\r"
PREFIX_CHARACTERS = 256
EVIDENCE = ["length", "prefix"]


def without_whitespace(text: Column) -> Column:
    """The text without any ASCII white space; NULL counts as empty."""
    stripped = F.coalesce(text, F.lit(""))
    for character in WHITESPACE:
        stripped = F.replace(stripped, F.lit(character), F.lit(""))
    return stripped


def exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    digest_all: bool = False,
) -> DataFrame:
    """Group equal texts and choose the row of each group that stays.

    Returns one row per input row: the id, ``keep_id``, ``group_size``, ``kept``,
    ``characters`` (length of the text as given) and ``text_sha256`` (digest of the text
    without white space; NULL for rows that length and prefix already set apart, unless
    ``digest_all``).

    Of equal texts the one with the most characters stays, then the smallest id; a NULL id
    comes after all others. NULL texts equal empty ones. When whole rows repeat, all of them
    name the same ``keep_id`` but only one is ``kept``. An empty table gives an empty result.
    """
    bare = without_whitespace(F.col("text"))
    digest = F.sha2(bare, 256).alias("text_sha256")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id",
        "text",
        F.coalesce(F.length("text"), F.lit(0)).alias("characters"),
        F.length(bare).alias("length"),
        F.xxhash64(F.substring(bare, 1, PREFIX_CHARACTERS)).alias("prefix"),
    )
    marks = rows.select(
        "id", "characters", *EVIDENCE, digest if digest_all else F.lit(None).cast("string").alias("text_sha256")
    ).checkpoint()

    # Checkpointed tables come without a partitioning, so that joins on a key that a large
    # part of the rows shares shuffle both sides and adaptive execution can split that key.
    shared = marks.groupBy(*EVIDENCE).count().where("count > 1").select(*EVIDENCE).checkpoint()
    suspects = (
        (marks if digest_all else rows.withColumn("text_sha256", digest))
        .join(shared, EVIDENCE, "left_semi")
        .select("id", "characters", "text_sha256")
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    rank = F.struct((-F.col("characters")).alias("fewer"), F.col("id").isNull().alias("no_id"), "id", "row")
    groups = (
        suspects.groupBy("text_sha256")
        .agg(F.count("*").alias("group_size"), F.min(rank).alias("first"))
        .checkpoint()
    )
    grouped = suspects.join(groups, "text_sha256").select(
        "id",
        F.col("first.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "characters",
        "text_sha256",
    )
    alone = marks.join(shared, EVIDENCE, "left_anti").select(
        "id",
        F.col("id").alias("keep_id"),
        F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"),
        "characters",
        "text_sha256",
    )
    return grouped.unionByName(alone).withColumnRenamed("id", id_col)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, with all their columns."""
    kept = (
        exact_duplicates(docs, id_col, text_col)
        .where("kept")
        .select(F.col(id_col).alias("kept_id"), F.col("characters").alias("kept_characters"))
    )
    length = "text length"
    measured = docs.withColumn(length, F.coalesce(F.length(text_col), F.lit(0)))
    same = measured[id_col].eqNullSafe(kept["kept_id"]) & (measured[length] == kept["kept_characters"])
    stays = measured.join(kept, same, "left_semi").drop(length)
    return without_repeated_rows(stays, id_col, text_col)


def without_repeated_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row of those that share both id and text, which no choice of ids can tell apart."""
    digest = "text digest"
    return (
        docs.withColumn(digest, F.sha2(without_whitespace(F.col(text_col)), 256))
        .dropDuplicates([id_col, digest])
        .drop(digest)
    )

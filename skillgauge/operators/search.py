"""Free-text search over documents with a stored index, ranked by BM25.

The index lists, for each term, the documents that hold it. It is sorted by term, so a search
reads only the parts of its files that hold the asked terms, and no texts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skillgauge.functions.payload import search_text_of, wrap_raw_text
from skillgauge.operators.audits import content_key, keep_latest_rows
from skillgauge.operators.documents import terms_in

# BM25: how soon repeats of a term stop counting, and how much long documents are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def store_index(bronze: DataFrame, folder: str) -> None:
    """Index each path's latest Bronze row in a new ``folder``: ``documents`` with their number of
    terms, ``postings`` per term and document, and ``totals`` over all documents."""
    spark = bronze.sparkSession
    terms = terms_in(search_text_of(F.col("extracted_content")))
    rows = bronze.select("file_path", "ingestion_timestamp", content_key().alias("_content_key"), terms.alias("terms"))
    latest = keep_latest_rows(rows, bronze).dropDuplicates(["file_path"])
    latest.select("file_path", "terms", F.size("terms").cast("long").alias("length")).write.parquet(f"{folder}/documents")
    documents = spark.read.parquet(f"{folder}/documents")
    documents.agg(F.count("*").alias("documents"), F.avg("length").alias("mean_length")).write.parquet(f"{folder}/totals")
    # Ranges of term and path split a term that most documents hold over several files.
    (
        documents.select("file_path", "length", F.explode("terms").alias("term"))
        .groupBy("term", "file_path", "length")
        .agg(F.count("*").alias("occurrences"))
        .repartitionByRange("term", "file_path")
        .sortWithinPartitions("term", "file_path")
        .write.parquet(f"{folder}/postings")
    )


def search(spark: SparkSession, folder: str, queries: Sequence[str], results: int) -> DataFrame:
    """``(query, position, file_path, score)``: the best documents for each query that hold any of
    its terms. Equal scores are ordered by path."""
    asked = spark.createDataFrame([(query,) for query in dict.fromkeys(queries)], "query string").select(
        "query", F.explode(F.array_distinct(terms_in(search_text_of(wrap_raw_text(F.col("query")))))).alias("term")
    )
    words = [row.term for row in asked.select("term").distinct().collect()]
    postings = spark.read.parquet(f"{folder}/postings").where(F.col("term").isin(words))
    holders = postings.groupBy("term").agg(F.count("*").alias("holders"))
    totals = spark.read.parquet(f"{folder}/totals").first()
    rarity = F.log(1 + (totals.documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(totals.mean_length)
    often = F.col("occurrences") * (SATURATION + 1) / (F.col("occurrences") + SATURATION * length)
    scored = (
        postings.join(F.broadcast(asked.join(holders, "term")), "term")
        .groupBy("query", "file_path")
        .agg(F.round(F.sum(rarity * often), 6).alias("score"))
    )
    best_first = Window.partitionBy("query").orderBy(F.col("score").desc(), "file_path")
    ranked = scored.withColumn("position", F.row_number().over(best_first)).where(F.col("position") <= results)
    return ranked.select("query", F.col("position").cast("long").alias("position"), "file_path", "score")

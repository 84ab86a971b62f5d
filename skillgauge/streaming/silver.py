"""Incremental normalisation and running counts over streams of new rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillgauge.operators import matching, scoring
from skillgauge.session import prepare
from skillgauge.sources.lake import drop_staging


def _normalize_batch(
    keywords: DataFrame, silver_path: str, dlq_path: str, df: DataFrame, batch_id: int
) -> None:
    spark = df.sparkSession
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    docs = matching.with_seniority(matching.with_search_text(df)).withColumn(
        "execution_date", F.to_date("ingestion_timestamp")
    )
    matches = matching.match_keywords(docs, keywords, "left").select(
        "file_name", "seniority_level", "keyword", "standardized_name", "execution_date"
    )
    staging = f"{silver_path}_staging/batch_id={batch_id}"
    matches.write.mode("overwrite").parquet(staging)
    matched = spark.read.parquet(staging)
    silver, dead = matching.dated_mentions(matched, now), matching.dated_dead_letters(matched)
    silver.write.mode("overwrite").partitionBy("execution_date").parquet(
        f"{silver_path}/batch_id={batch_id}"
    )
    dead.write.mode("overwrite").partitionBy("execution_date").parquet(
        f"{dlq_path}/batch_id={batch_id}"
    )
    drop_staging(spark, staging)


def start_silver_normalize(
    bronze_stream: DataFrame,
    taxonomy: DataFrame,
    silver_path: str,
    dlq_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Normalise new Bronze rows into Silver and dead letters as they are appended.

    The taxonomy is loaded once per run, cached and broadcast to every batch. Each batch
    writes to its own ``batch_id=N`` folders, which a replayed batch overwrites, so every
    Bronze row is handled once across restarts. ``execution_date`` is the row's UTC
    ingestion date and ``processed_timestamp`` the batch's time."""
    prepare(bronze_stream.sparkSession)
    keywords = matching.taxonomy_load(taxonomy).cache()
    writer = bronze_stream.writeStream.foreachBatch(
        lambda df, batch_id: _normalize_batch(keywords, silver_path, dlq_path, df, batch_id)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_stream_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read the Silver table the stream writes (one folder per batch)."""
    schema = (
        "file_name string, skill_name string, seniority_level string, "
        "processed_timestamp timestamp, batch_id bigint, execution_date date"
    )
    return spark.read.schema(schema).parquet(silver_path)


def start_skill_counts(
    silver_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep per (skill, level) mention counts and latest times up to date as Silver rows
    arrive. The aggregation state lives in the checkpoint; each batch replaces the table
    with the complete updated counts."""
    counts = scoring.skill_counts(silver_stream)

    def publish(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(table_path)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

"""Streaming jobs run to completion over the input tables: each starts a stream with an
available-now trigger, waits for it, and returns the table it maintains. Each is run
twice on the same checkpoint, the second run finding nothing new, to show that a restart
neither loses nor repeats input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgauge import schemas
from skillgauge.plans import defaults as D
from skillgauge.plans import refresh
from skillgauge.session import run_folder
from skillgauge.sources import TableFolder
from skillgauge.sources.lake import Lake
from skillgauge.streaming.gold import start_landing_to_gold
from skillgauge.streaming.landing import start_landing_ingest
from skillgauge.streaming.silver import (
    read_stream_silver,
    start_silver_normalize,
    start_skill_counts,
)
from skillgauge.streaming.sources import table_stream


def _run_twice(start) -> None:
    for _ in range(2):
        query = start()
        query.awaitTermination()


def landing_stream_to_bronze(spark: SparkSession, folder: str, root: str = D.LANDING_ROOT) -> DataFrame:
    """Load landing files not yet in Bronze, each once, as a stream."""
    t = TableFolder(spark, folder)
    base = run_folder(spark, "landing_stream_to_bronze")
    lake = Lake(spark, base)
    refresh.adopt_bronze(lake, t.bronze(), root)
    stream = table_stream(spark, folder, "landing_files", schemas.LANDING)
    _run_twice(lambda: start_landing_ingest(stream, lake, root, f"{base}/_checkpoints/landing"))
    return refresh.bronze_table(lake)


def landing_to_gold_stream(spark: SparkSession, folder: str, root: str = D.LANDING_ROOT) -> DataFrame:
    """Carry landing files not yet in Bronze through Silver into Gold, as a stream, so that
    streamed and batch-loaded skills are scored together."""
    t = TableFolder(spark, folder)
    base = run_folder(spark, "landing_to_gold_stream")
    lake = Lake(spark, base)
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.adopt_silver(lake, t.silver())
    stream = table_stream(spark, folder, "landing_files", schemas.LANDING)
    _run_twice(lambda: start_landing_to_gold(stream, lake, t.taxonomy(), root, f"{base}/_checkpoints/gold"))
    return lake.gold().select(*schemas.GOLD.fieldNames())


def silver_stream_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise Bronze rows into Silver and dead letters as a stream."""
    t = TableFolder(spark, folder)
    base = run_folder(spark, "silver_stream_normalize")
    stream = table_stream(spark, folder, "raw_transcriptions", schemas.BRONZE)
    silver_path, dlq_path = f"{base}/silver", f"{base}/dlq"
    _run_twice(
        lambda: start_silver_normalize(
            stream, t.taxonomy(), silver_path, dlq_path, f"{base}/_checkpoints/silver"
        )
    )
    return read_stream_silver(spark, silver_path).select(
        "file_name", "skill_name", "seniority_level", "execution_date"
    )


def skill_counts_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Running skill-by-level counts over a stream of Silver rows."""
    base = run_folder(spark, "skill_counts_stream")
    stream = table_stream(spark, folder, "normalized_skills", schemas.SILVER)
    table = f"{base}/skill_counts"
    _run_twice(lambda: start_skill_counts(stream, table, f"{base}/_checkpoints/counts"))
    return spark.read.parquet(table).select(
        "skill_name", "seniority_level", "frequency", "processed_timestamp"
    )

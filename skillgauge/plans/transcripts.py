"""Transcripts of media files, delivered later, take the place of their placeholders in Bronze, and
the skills found in them join Silver.

A merge stores what both tables become before it changes either. If it stops in between, the next
merge first finishes it, so that no mention is added twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgauge import schemas
from skillgauge.functions.paths import bronze_day_of, file_name_of, prefix_day_of
from skillgauge.functions.payload import parsed_json, wrap_raw_text
from skillgauge.operators import matching
from skillgauge.operators.audits import awaits_transcript
from skillgauge.operators.ingest import MEDIA_PLACEHOLDER
from skillgauge.plans import refresh
from skillgauge.sources.lake import Lake, drop_staging, partition_in, path_exists, replace_partitions

GAINED = "file_path string, keyword string, skill_name string, seniority_level string, execution_date date"


def with_raw_text(payload: Column, text: Column) -> Column:
    """A JSON object with ``text`` as its ``raw_text`` and all other fields as they are."""
    fields = F.try_variant_get(parsed_json(payload), "$", "map<string,variant>")
    new = F.try_variant_get(parsed_json(wrap_raw_text(text)), "$.raw_text", "variant")
    return F.to_json(F.transform_values(fields, lambda key, value: F.when(key == "raw_text", new).otherwise(value)))


def _prepare(lake: Lake, transcripts: DataFrame, taxonomy: DataFrame, root: str, now: dt.datetime, work: str) -> None:
    spark = lake.spark
    payload = F.col("extracted_content")
    day = prefix_day_of(F.col("file_path"), root)
    delivered = transcripts.select("file_path", "transcript", bronze_day_of(F.col("file_path"), root).alias("_folder"))
    folders = [row[0] for row in delivered.select("_folder").distinct().collect()]
    bronze = lake.bronze().where(partition_in(Lake.BRONZE_PARTITION, folders))
    waiting = awaits_transcript(payload, MEDIA_PLACEHOLDER)

    # Only placeholders meet the transcripts in a join; all other texts are copied where they are read.
    media = bronze.where(waiting).join(delivered.drop("_folder"), "file_path", "left")
    text = F.col("transcript")
    told = media.withColumn("extracted_content", F.when(text.isNull(), payload).otherwise(with_raw_text(payload, text)))
    bronze.where(~waiting).unionByName(told.drop("transcript")).write.mode("overwrite").parquet(f"{work}/bronze")

    docs = (
        delivered.join(bronze.where(waiting).select("file_path").distinct(), "file_path", "left_semi")
        .where(text.isNotNull())
        .select("file_path", day.alias("execution_date"), wrap_raw_text(text).alias("extracted_content"))
        .where("execution_date IS NOT NULL")
    )
    matched = matching.classified_matches(docs, taxonomy).where("keyword IS NOT NULL")
    matched.select(
        "file_path", "keyword", F.col("standardized_name").alias("skill_name"), "seniority_level", "execution_date"
    ).write.mode("overwrite").parquet(f"{work}/gained")
    gained = spark.read.schema(GAINED).parquet(f"{work}/gained")
    mentions = matching.dated_mentions(
        gained.select(
            file_name_of(F.col("file_path")).alias("file_name"), "keyword", "seniority_level", "execution_date",
            F.col("skill_name").alias("standardized_name"),
        ),
        now,
    )
    days = [row[0] for row in gained.select("execution_date").distinct().collect()]
    silver = lake.silver().where(partition_in(Lake.SILVER_PARTITION, days)).select(*mentions.columns)
    silver.unionByName(mentions).write.mode("overwrite").parquet(f"{work}/silver")


def _store(lake: Lake, work: str) -> None:
    """Bring both tables to what is prepared. Whole days are replaced, so this can be repeated."""
    spark = lake.spark
    silver = spark.read.schema(schemas.SILVER).parquet(f"{work}/silver")
    days = [row[0] for row in silver.select(Lake.SILVER_PARTITION).distinct().collect()]
    if days:
        replace_partitions(silver, lake.silver_path, Lake.SILVER_PARTITION, days)
        refresh.refresh_day_counts(lake, *days)
    bronze = spark.read.schema(lake.bronze_schema).parquet(f"{work}/bronze")
    folders = [row[0] for row in bronze.select(Lake.BRONZE_PARTITION).distinct().collect()]
    replace_partitions(bronze, lake.bronze_path, Lake.BRONZE_PARTITION, folders, refresh.BRONZE_SORT)
    spark.read.schema(GAINED).parquet(f"{work}/gained").write.mode("overwrite").parquet(lake.transcript_skills_path)


def merge_transcripts(lake: Lake, transcripts: DataFrame, taxonomy: DataFrame, root: str, now: dt.datetime) -> DataFrame:
    """Merge ``transcripts`` (``file_path``, each once, and ``transcript``) into Bronze and Silver.

    Every Bronze row of such a path that still holds the placeholder gets the transcript as its
    ``raw_text``. The skills in it join Silver under the path's landing day, once per path and keyword.
    Returns those skills. Paths without a placeholder, or without a landing day, gain none, so merging
    the same transcripts again changes nothing."""
    lake.ensure_tables()
    work = f"{lake.root}/_staging/transcripts"
    if path_exists(lake.spark, f"{work}/silver/_SUCCESS"):
        _store(lake, work)
    drop_staging(lake.spark, work)
    _prepare(lake, transcripts, taxonomy, root, now, work)
    _store(lake, work)
    drop_staging(lake.spark, work)
    return lake.spark.read.schema(GAINED).parquet(lake.transcript_skills_path).drop("execution_date")

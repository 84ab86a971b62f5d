"""Jobs that write lake tables. Each run adopts the input tables into a fresh lake
below the shared folder (``spark.checkpoint.dir``), runs the job there and returns the
written table as read back, so the result shows what the job stored."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgauge import schemas
from skillgauge.operators import ingest, matching, modeling, quality, scoring
from skillgauge.plans import defaults as D
from skillgauge.plans import backfill, refresh
from skillgauge.session import run_folder
from skillgauge.sources import TableFolder
from skillgauge.sources.lake import Lake, overwrite_partition, require_filled
from skillgauge.sources.landing import landing_scan


def _lake(spark: SparkSession, name: str) -> Lake:
    return Lake(spark, run_folder(spark, name))


def _day_batch(t: TableFolder, day, now, root: str) -> DataFrame:
    return ingest.bronze_rows(landing_scan(t.landing_files(), root, day), now)


def ingest_day_to_bronze(
    spark: SparkSession, folder: str, day=D.DAY, now=None, root: str = D.LANDING_ROOT
) -> DataFrame:
    """Load one landing day into Bronze (replacing the day) and store its failures."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "ingest_day_to_bronze")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.ingest_day(lake, t.landing_files(), root, day, now or D.ingest_time(day))
    return refresh.bronze_table(lake)


def bronze_replace_day(
    spark: SparkSession, folder: str, day=D.DAY, now=None, root: str = D.LANDING_ROOT
) -> DataFrame:
    """Replace one day's Bronze rows with a fresh batch of that day's files."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "bronze_replace_day")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.replace_bronze_day(lake, _day_batch(t, day, now or D.ingest_time(day), root), day, root)
    return refresh.bronze_table(lake)


def bronze_upsert(
    spark: SparkSession, folder: str, day=D.DAY, now=None, root: str = D.LANDING_ROOT
) -> DataFrame:
    """Merge a day's fresh batch into Bronze keyed on file path, the batch winning."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "bronze_upsert")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.upsert_bronze(lake, _day_batch(t, day, now or D.ingest_time(day), root), root)
    return refresh.bronze_table(lake)


def bronze_backfill(
    spark: SparkSession,
    folder: str,
    first=D.SPAN_START,
    last=D.SPAN_END,
    now=D.SPAN_INGEST_TIME,
    root: str = D.LANDING_ROOT,
) -> DataFrame:
    """Load every landing day of the span in one job."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "bronze_backfill")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.backfill_bronze(lake, t.landing_files(), root, first, last, now)
    return refresh.bronze_table(lake)


def silver_replace_day(spark: SparkSession, folder: str, day=D.DAY, now=None) -> DataFrame:
    """Replace one execution date in Silver with fresh rows from Bronze."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "silver_replace_day")
    refresh.adopt_silver(lake, t.silver())
    rows = matching.silver_rows(t.bronze(), t.taxonomy(), day, now or D.normalize_time(day))
    rows = require_filled(rows, schemas.SILVER_REQUIRED, "silver")
    overwrite_partition(rows.drop("execution_date"), lake.silver_path, Lake.SILVER_PARTITION, day)
    refresh.refresh_day_counts(lake, day)
    return refresh.silver_table(lake)


def normalize_day_to_silver(
    spark: SparkSession, folder: str, day=D.DAY, now=None, root: str = D.LANDING_ROOT
) -> DataFrame:
    """Normalise one day's Bronze rows into Silver (replacing the day) and append its
    dead letters."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "normalize_day_to_silver")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.adopt_silver(lake, t.silver())
    refresh.adopt_dlq(lake, t.dlq())
    refresh.normalize_day(lake, t.taxonomy(), day, now or D.normalize_time(day))
    return refresh.silver_table(lake)


def dlq_append(spark: SparkSession, folder: str, day=D.DAY) -> DataFrame:
    """Append one day's dead letters to the dead-letter table."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "dlq_append")
    refresh.adopt_dlq(lake, t.dlq())
    dead = matching.dlq_no_skills(t.bronze(), t.taxonomy(), day)
    dead.write.mode("append").partitionBy(Lake.DLQ_PARTITION).parquet(lake.dlq_path)
    return lake.dlq().select(*schemas.DLQ.fieldNames())


def dead_letter_replay(
    spark: SparkSession, folder: str, now=D.SPAN_INGEST_TIME, root: str = D.LANDING_ROOT
) -> DataFrame:
    """Retry every dead letter against today's Bronze and taxonomy; returns Silver."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "dead_letter_replay")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.adopt_silver(lake, t.silver())
    refresh.adopt_dlq(lake, t.dlq())
    refresh.replay_dead_letters(lake, t.taxonomy(), now)
    return refresh.silver_table(lake)


def gold_materialize(spark: SparkSession, folder: str) -> DataFrame:
    """Store Gold partitioned by processing date, sorted by level and skill."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "gold_materialize")
    refresh.adopt_silver(lake, t.silver())
    refresh.refresh_gold(lake)
    return lake.gold()


def daily_refresh(
    spark: SparkSession, folder: str, day=D.DAY, now=None, root: str = D.LANDING_ROOT
) -> DataFrame:
    """Ingest the landing day, replace the Silver day, append dead letters, rebuild
    Gold; returns Gold."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "daily_refresh")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.adopt_silver(lake, t.silver())
    refresh.adopt_dlq(lake, t.dlq())
    refresh.daily_refresh(lake, t.landing_files(), t.taxonomy(), root, day, now or D.ingest_time(day))
    return lake.gold().select(*schemas.GOLD.fieldNames())


def refresh_backfill(
    spark: SparkSession, folder: str, first=D.SPAN_START, last=D.SPAN_END, root: str = D.LANDING_ROOT
) -> DataFrame:
    """Rerun the daily refresh for every landing day of the span; returns the log of its days."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "refresh_backfill")
    refresh.adopt_bronze(lake, t.bronze(), root)
    refresh.adopt_silver(lake, t.silver())
    refresh.adopt_dlq(lake, t.dlq())
    return backfill.refresh_days(lake, t.landing_files(), t.taxonomy(), root, first, last)


def silver_full_rebuild(spark: SparkSession, folder: str, root: str = D.LANDING_ROOT) -> DataFrame:
    """Rebuild Silver and the dead letters from all Bronze history."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "silver_full_rebuild")
    refresh.rebuild_silver(lake, t.bronze(), t.taxonomy(), root)
    return refresh.silver_table(lake)


def bronze_schema_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine Bronze rows that break its schema or carry unreadable JSON, and store the
    valid ones unchanged beside them; returns what was quarantined, and why."""
    lake = _lake(spark, "bronze_schema_validate")
    _, quarantined = refresh.validate_bronze(lake, TableFolder(spark, folder).bronze())
    return quarantined.select("file_name", "file_path", "ingestion_timestamp", "reason")


def silver_schema_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine Silver rows with NULL columns or an unknown level."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "silver_schema_validate")
    path = lake.quarantine_path("silver")
    quality.silver_problems(t.silver()).write.mode("overwrite").parquet(path)
    schema = (
        "file_name string, skill_name string, seniority_level string, "
        "execution_date date, processed_timestamp timestamp, reason string"
    )
    return spark.read.schema(schema).parquet(path)


def gold_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish Gold as a fact table with skill, level and date dimensions; returns the
    fact table joined back to its dimensions, as a BI tool would read it."""
    t = TableFolder(spark, folder)
    lake = _lake(spark, "gold_star_schema")
    tables = modeling.star_schema(scoring.gold_skills_scoring(t.silver()))
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{lake.root}/gold/{name}")
    read = {name: spark.read.parquet(f"{lake.root}/gold/{name}") for name in tables}
    return (
        read["fact_demand"]
        .join(read["dim_skill"], "skill_key")
        .join(read["dim_level"], "level_key")
        .join(read["dim_date"], "date_key")
        .select(
            "skill_key", "level_key", "date_key", "skill_name", "seniority_level", "date",
            "frequency", "demand_score_1_to_5", "learning_url", "processed_timestamp",
        )
    )

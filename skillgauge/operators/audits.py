"""Operational audits of the landing zone, Bronze, Silver and the dead letters.

Large inputs are reduced by grouped aggregations (with map-side partial aggregation)
before any join, and joins are equi-joins on paths or hashes, so adaptive execution can
split a hot key. File bytes are reduced to a SHA-256 digest where they are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgauge.functions.paths import prefix_day_of
from skillgauge.functions.payload import is_single_json, parsed_json
from skillgauge.operators.ingest import file_outcomes
from skillgauge.operators.matching import NO_SKILLS_REASON, UNKNOWN_FILE
from skillgauge.session import shared_dir


def content_key(col: str = "extracted_content"):
    """Digest standing in for a payload when rows are compared or grouped, so that whole
    texts are not shuffled. NULL stays NULL."""
    return F.sha2(F.col(col), 256)


def row_identity(df: DataFrame) -> list:
    """Columns identifying a whole Bronze row, with the payload as its digest."""
    return [F.col("file_name"), F.col("file_path"), F.col("ingestion_timestamp"),
            content_key().alias("_content_key")]


def latest_per_path(bronze: DataFrame) -> DataFrame:
    """One row per ``file_path``: the latest ingestion, ties broken by the greatest
    payload (NULL least), with ``ingest_count`` rows seen for the path. One aggregation:
    the maximum of a struct ordered by time, then payload, is kept per path and combined
    inside each task before the shuffle."""
    best = F.max(
        F.struct(
            F.col("ingestion_timestamp"),
            F.col("extracted_content"),
            F.col("file_name"),
        )
    ).alias("_best")
    return bronze.groupBy("file_path").agg(best, F.count(F.lit(1)).alias("ingest_count")).select(
        "file_path",
        F.col("_best.file_name").alias("file_name"),
        F.col("_best.extracted_content").alias("extracted_content"),
        F.col("_best.ingestion_timestamp").alias("ingestion_timestamp"),
        "ingest_count",
    )


def latest_row_keys(bronze: DataFrame) -> DataFrame:
    """``(file_path, ingestion_timestamp, _content_key)`` of the row ``latest_per_path``
    keeps for each path, found without moving payload texts.

    The latest time per path comes from narrow columns. When the rows at that time share
    one payload (or all are NULL), the digest identifies the winner. Only paths whose
    latest rows hold different payloads need the payloads compared: those rows are
    fetched by a join with the tied paths, and the greatest payload (NULL least) wins."""
    keyed = bronze.select("file_path", "ingestion_timestamp", content_key().alias("_content_key"))
    latest = keyed.groupBy("file_path").agg(F.max("ingestion_timestamp").alias("ingestion_timestamp"))
    at_latest = keyed.join(latest, ["file_path", "ingestion_timestamp"])
    variants = at_latest.groupBy("file_path", "ingestion_timestamp").agg(
        F.count_distinct(F.struct("_content_key")).alias("_variants"),
        F.max("_content_key").alias("_content_key"),
    )
    # Checkpointed to the shared folder: both parts below read the same narrow result.
    shared_dir(variants.sparkSession)
    variants = variants.checkpoint(eager=True)
    settled = variants.where(F.col("_variants") == 1).drop("_variants")
    tied = variants.where(F.col("_variants") > 1).select("file_path", "ingestion_timestamp")
    resolved = (
        bronze.join(tied, ["file_path", "ingestion_timestamp"])
        .groupBy("file_path", "ingestion_timestamp")
        .agg(F.max(F.struct(F.col("extracted_content"), content_key().alias("k"))).alias("_best"))
        .select("file_path", "ingestion_timestamp", F.col("_best.k").alias("_content_key"))
    )
    return settled.unionByName(resolved)


def keep_latest_rows(rows: DataFrame, bronze: DataFrame) -> DataFrame:
    """Rows derived from Bronze rows (carrying ``file_path``, ``ingestion_timestamp`` and
    ``_content_key``) restricted to each path's latest row, on narrow columns only."""
    winners = latest_row_keys(bronze).alias("w")
    cond = (
        (F.col("r.file_path") == F.col("w.file_path"))
        & (F.col("r.ingestion_timestamp") == F.col("w.ingestion_timestamp"))
        & F.col("r._content_key").eqNullSafe(F.col("w._content_key"))
    )
    return rows.alias("r").join(winners, cond, "left_semi")


def bronze_duplicates(bronze: DataFrame) -> DataFrame:
    """File paths loaded two or more times, with distinct rows and payloads among them."""
    keyed = bronze.select(
        "file_path",
        "file_name",
        "ingestion_timestamp",
        content_key().alias("_content_key"),
    )
    return (
        keyed.groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct(
                F.struct("file_name", "ingestion_timestamp", "_content_key")
            ).alias("distinct_rows"),
            F.count_distinct(F.struct("_content_key")).alias("distinct_contents"),
            F.min("ingestion_timestamp").alias("first_ingestion"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
        .where(F.col("row_count") >= 2)
    )


def late_files(bronze: DataFrame, root: str) -> DataFrame:
    """Bronze rows ingested on a UTC date other than their path's landing date."""
    landing = prefix_day_of(F.col("file_path"), root)
    ingestion = F.to_date("ingestion_timestamp")
    return (
        bronze.select(
            "file_path",
            "file_name",
            "ingestion_timestamp",
            landing.alias("landing_date"),
            ingestion.alias("ingestion_date"),
        )
        .where(F.col("landing_date").isNotNull() & (F.col("landing_date") != F.col("ingestion_date")))
        .withColumn("days_late", F.datediff("ingestion_date", "landing_date"))
    )


def silver_duplicates(silver: DataFrame) -> DataFrame:
    """Whole Silver rows occurring two or more times, with their number of copies."""
    cols = ["file_name", "skill_name", "seniority_level", "execution_date", "processed_timestamp"]
    return (
        silver.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def dlq_reason_summary(dlq: DataFrame) -> DataFrame:
    """Dead letters and distinct non-NULL file names per run date and reason."""
    return dlq.groupBy("execution_date", "error_reason").agg(
        F.count(F.lit(1)).alias("dead_letters"),
        F.count_distinct("file_name").alias("distinct_files"),
    )


def format_inventory(day_files: DataFrame) -> DataFrame:
    """Files, bytes and ingest failures per landing day, extension and route."""
    outcomes = file_outcomes(day_files)
    return outcomes.groupBy("landing_date", "file_ext", "route").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("long").alias("bytes"),
        F.count_if(F.col("outcome") == "failed").alias("failures"),
    )


def latency_report(day_files: DataFrame) -> DataFrame:
    """Files, bytes, late uploads and the largest upload delay per landing day."""
    upload = F.to_date("modificationTime")
    delay = F.datediff(upload, F.col("landing_date"))
    return day_files.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("length").cast("long").alias("bytes"),
        F.count_if(upload > F.col("landing_date")).alias("late_files"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def duplicate_content(day_files: DataFrame) -> DataFrame:
    """Files whose bytes equal another file's. Files are grouped by SHA-256 digest and
    length; group sizes and first paths come from one aggregation and are joined back,
    so a very large group is never gathered into one task. The digests are checkpointed, so
    the bytes are read once."""
    shared_dir(day_files.sparkSession)
    keyed = (
        day_files.where(F.col("length") > 0)
        .select("path", F.sha2(F.col("content"), 256).alias("_digest"), "length")
        .checkpoint()
    )
    groups = (
        keyed.groupBy("_digest", "length")
        .agg(F.count(F.lit(1)).alias("group_size"), F.min("path").alias("first_path"))
        .where(F.col("group_size") >= 2)
    )
    return keyed.join(groups, ["_digest", "length"]).select("path", "group_size", "first_path")


def new_files(day_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Landing files whose path is not a Bronze ``file_path`` (exact, case counts)."""
    loaded = bronze.select(F.col("file_path").alias("path")).distinct()
    return day_files.join(loaded, "path", "left_anti").select("path", "length", "modificationTime")


def landing_reconciliation(day_files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Each landing file as 'loaded' (in Bronze), 'failed' (unreadable) or 'missing'."""
    loaded = bronze.select(F.col("file_path").alias("path")).distinct().withColumn(
        "_in_bronze", F.lit(True)
    )
    outcomes = file_outcomes(day_files).select("path", "landing_date", "outcome")
    joined = outcomes.join(loaded, "path", "left")
    status = (
        F.when(F.col("_in_bronze"), F.lit("loaded"))
        .when(F.col("outcome") == "failed", F.lit("failed"))
        .otherwise(F.lit("missing"))
    )
    return joined.select("path", "landing_date", status.alias("status"))


def replay_risk(day_files: DataFrame, bronze: DataFrame, root: str) -> DataFrame:
    """Days whose replay would clear Bronze rows whose landing files are gone."""
    rows = bronze.select("file_path", prefix_day_of(F.col("file_path"), root).alias("landing_date")).where(
        F.col("landing_date").isNotNull()
    )
    listed = day_files.select(F.col("path").alias("file_path"), "landing_date").withColumn(
        "_listed", F.lit(True)
    )
    per_day_rows = (
        rows.join(listed, ["file_path", "landing_date"], "left")
        .groupBy("landing_date")
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(F.col("_listed").isNull()).alias("lost_rows"),
        )
        .where(F.col("lost_rows") > 0)
    )
    per_day_files = day_files.groupBy("landing_date").agg(F.count(F.lit(1)).alias("landing_files"))
    return per_day_rows.join(per_day_files, "landing_date", "left").select(
        "landing_date",
        "bronze_rows",
        F.coalesce(F.col("landing_files"), F.lit(0)).cast("long").alias("landing_files"),
        "lost_rows",
    )


def awaits_transcript(payload, placeholder: str):
    """Whether a payload is that of a media file with the placeholder for its text."""
    is_object = F.regexp_extract(payload, r"^[ \t\r\n]*(.)", 1) == "{"
    raw_text = _string_field(parsed_json(payload), "raw_text")
    return F.coalesce(is_single_json(payload) & is_object & raw_text.startswith(placeholder), F.lit(False))


def media_backlog(bronze: DataFrame, placeholder: str) -> DataFrame:
    """Catalogued media rows still awaiting transcription, per ingestion day and format."""
    payload = F.col("extracted_content")
    media = bronze.where(awaits_transcript(payload, placeholder)).select(
        "file_path", "ingestion_timestamp", _string_field(parsed_json(payload), "format").alias("format")
    )
    return media.groupBy(F.to_date("ingestion_timestamp").alias("ingestion_date"), "format").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_path").alias("files")
    )


def _string_field(value, key: str):
    """String value of an object key; NULL when absent or not a string."""
    field = F.try_variant_get(value, f"$.{key}", "variant")
    return F.when(
        F.schema_of_variant(field) == "STRING", F.try_variant_get(field, "$", "string")
    )


def level_distribution(classified: DataFrame) -> DataFrame:
    """Documents per ingestion day and level over distinct whole rows."""
    distinct_rows = classified.select(*row_identity(classified), "seniority_level").distinct()
    return distinct_rows.groupBy(
        F.to_date("ingestion_timestamp").alias("ingestion_date"), "seniority_level"
    ).agg(F.count(F.lit(1)).alias("documents"))


def skill_level_share(silver: DataFrame) -> DataFrame:
    """Mentions per skill and level, and their share of the skill's mentions."""
    counts = silver.groupBy("skill_name", "seniority_level").agg(
        F.count(F.lit(1)).alias("mentions")
    )
    total = F.sum("mentions").over(Window.partitionBy("skill_name"))
    return counts.withColumn("share", F.col("mentions").cast("double") / total.cast("double"))


def dead_letter_rates(silver: DataFrame, dlq: DataFrame) -> DataFrame:
    """Per execution date: documents in Silver, dead letters, those without a skill, and the
    dead letters' share. Documents are distinct file names, so repeated rows count once."""
    name = F.coalesce("file_name", F.lit(UNKNOWN_FILE)).alias("file_name")
    no_skill = F.coalesce(F.col("error_reason") == NO_SKILLS_REASON, F.lit(False))
    rows = silver.select(
        "execution_date", name, F.lit(True).alias("silver"), F.lit(False).alias("dead"), F.lit(False).alias("no_skill")
    ).unionByName(
        dlq.select(
            "execution_date", name, F.lit(False).alias("silver"), F.lit(True).alias("dead"), no_skill.alias("no_skill")
        )
    )
    names = rows.groupBy("execution_date", "file_name").agg(*(F.max(c).alias(c) for c in ("silver", "dead", "no_skill")))
    return names.groupBy("execution_date").agg(
        F.count_if("silver").alias("silver_documents"),
        F.count_if("dead").alias("dead_letters"),
        F.count_if("no_skill").alias("no_skill_dead_letters"),
        (F.count_if("dead") / (F.count_if("dead") + F.count_if("silver"))).alias("dead_letter_rate"),
    )

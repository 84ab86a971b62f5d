"""Validation of the taxonomy, Bronze and Silver: problem rows are reported with a
reason so they can be quarantined, while the rest of the load carries on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgauge.functions.payload import is_single_json
from skillgauge.schemas import LEVELS


def taxonomy_problems(taxonomy: DataFrame) -> DataFrame:
    """Distinct (keyword, standardized_name, problem) for every problem a taxonomy row
    has: null_keyword, null_name, empty_keyword, untrimmed_keyword, repeated_row,
    name_conflict (its lower-cased keyword has two or more distinct names)."""
    kw, name = F.col("keyword"), F.col("standardized_name")
    whole = Window.partitionBy("keyword", "standardized_name", "skill_category", "language")
    lowered = Window.partitionBy(F.lower(kw))
    names = F.size(
        F.collect_set(F.when(kw.isNotNull() & name.isNotNull(), name)).over(lowered)
    )
    checks = [
        ("null_keyword", kw.isNull()),
        ("null_name", name.isNull()),
        ("empty_keyword", kw.isNotNull() & (F.trim(kw) == "")),
        ("untrimmed_keyword", kw.isNotNull() & kw.rlike(r"(?U)^\s|\s$")),
        ("repeated_row", F.count(F.lit(1)).over(whole) > 1),
        ("name_conflict", kw.isNotNull() & (names >= 2)),
    ]
    flagged = taxonomy.select(
        "keyword",
        "standardized_name",
        F.filter(
            F.array(*[F.when(cond, F.lit(label)) for label, cond in checks]),
            lambda p: p.isNotNull(),
        ).alias("_problems"),
    )
    return flagged.select(
        "keyword", "standardized_name", F.explode("_problems").alias("problem")
    ).distinct()


def checked_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows with a ``reason``: the first way in which a row breaks the schema or
    carries unreadable JSON, NULL for valid rows."""
    def missing(col: str):
        return F.col(col).isNull() | (F.col(col) == "")

    payload = F.col("extracted_content")
    reason = (
        F.when(missing("file_name"), F.lit("missing_file_name"))
        .when(missing("file_path"), F.lit("missing_file_path"))
        .when(F.col("ingestion_timestamp").isNull(), F.lit("missing_ingestion_timestamp"))
        .when(payload.isNotNull() & ~is_single_json(payload), F.lit("invalid_json"))
    )
    return bronze.withColumn("reason", reason)


def silver_problems(silver: DataFrame) -> DataFrame:
    """Silver rows with a NULL column or an unknown level, first reason only."""
    cols = ["file_name", "skill_name", "seniority_level", "execution_date", "processed_timestamp"]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    reason = F.when(any_null, F.lit("null_column")).when(
        ~F.col("seniority_level").isin(*LEVELS), F.lit("bad_level")
    )
    return silver.select(*cols, reason.alias("reason")).where(F.col("reason").isNotNull())

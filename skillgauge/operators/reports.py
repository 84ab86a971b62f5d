"""Dashboard queries over Gold: filters, the skill matrix, scorecards and the full
ranking. Gold has one row per (skill, level), so these run on a small table; none of
them cuts the ranking to a top N."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skillgauge.schemas import LEVELS

# The dashboard's choice that shows every level together.
ALL_LEVELS = "All"


def rank_order() -> list:
    """Score and frequency descending, then skill and level in code-point order."""
    return [
        F.col("demand_score_1_to_5").desc(),
        F.col("frequency").desc(),
        F.col("skill_name").asc(),
        F.col("seniority_level").asc(),
    ]


def filter_seniority(gold: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Rows whose level equals one of ``levels`` exactly; an empty list keeps none."""
    if not levels:
        return gold.where(F.lit(False))
    return gold.where(F.col("seniority_level").isin(*levels))


def filter_dates(gold: DataFrame, as_of: dt.date, days: int = 30) -> DataFrame:
    """Rows last processed (UTC date) within the ``days`` dates ending on ``as_of``.
    Frequencies and scores are kept as computed over all history."""
    first = as_of - dt.timedelta(days=days - 1)
    d = F.to_date("processed_timestamp")
    return gold.where(d.between(F.lit(first), F.lit(as_of)))


def skill_matrix(gold: DataFrame) -> DataFrame:
    """Per skill: total frequency over levels, average and maximum score, link."""
    return gold.groupBy("skill_name").agg(
        F.first("learning_url").alias("learning_url"),
        F.sum("frequency").cast("long").alias("frequency"),
        F.avg("demand_score_1_to_5").cast("double").alias("avg_score"),
        F.max("demand_score_1_to_5").alias("max_score"),
    )


def distinct_skills(gold: DataFrame) -> DataFrame:
    """One row: the number of distinct skill names."""
    return gold.agg(F.count_distinct("skill_name").alias("distinct_skills"))


def last_updated(gold: DataFrame) -> DataFrame:
    """One row: the latest processing time."""
    return gold.agg(F.max("processed_timestamp").alias("last_updated"))


def _top_level_expr(total: str = "total_frequency"):
    """Level with the largest total; on a tie the smallest name (code-point order)."""
    return F.min_by(F.col("seniority_level"), F.struct((-F.col(total)).alias("t"), F.col("seniority_level")))


def top_seniority(gold: DataFrame) -> DataFrame:
    """The level with the largest summed frequency; ties go to the smallest name."""
    totals = gold.groupBy("seniority_level").agg(
        F.sum("frequency").cast("long").alias("total_frequency")
    )
    return totals.agg(
        _top_level_expr().alias("seniority_level"),
        F.max("total_frequency").alias("total_frequency"),
    ).where(F.col("seniority_level").isNotNull())


def full_ranking(gold: DataFrame) -> DataFrame:
    """Every Gold row with ``overall_rank`` and ``level_rank``, both unique and 1-based,
    in the order score, frequency (both descending), skill, level."""
    overall = Window.orderBy(*rank_order())
    per_level = Window.partitionBy("seniority_level").orderBy(*rank_order())
    return gold.select(
        "skill_name",
        "seniority_level",
        "frequency",
        "demand_score_1_to_5",
        "learning_url",
        F.row_number().over(overall).cast("long").alias("overall_rank"),
        F.row_number().over(per_level).cast("long").alias("level_rank"),
    )


def main_table(
    gold: DataFrame, levels: Sequence[str], as_of: dt.date, days: int = 30
) -> DataFrame:
    """One or more levels' skills from the last ``days`` days, fully ranked."""
    kept = filter_dates(filter_seniority(gold, levels), as_of, days)
    return kept.select(
        "skill_name",
        "seniority_level",
        "demand_score_1_to_5",
        "frequency",
        "learning_url",
        F.row_number().over(Window.orderBy(*rank_order())).cast("long").alias("position"),
    )


def scorecards(gold: DataFrame) -> DataFrame:
    """Distinct skills, top level and last update in one row, from one aggregation over
    Gold with the level totals attached by a window."""
    with_totals = gold.withColumn(
        "total_frequency", F.sum("frequency").over(Window.partitionBy("seniority_level"))
    )
    return with_totals.agg(
        F.count_distinct("skill_name").alias("distinct_skills"),
        _top_level_expr().alias("top_seniority_level"),
        F.max("processed_timestamp").alias("last_updated"),
    )


def level_pivot(gold: DataFrame, levels: Sequence[str] = LEVELS) -> DataFrame:
    """One row per skill with its frequency and score at each level side by side (NULL
    where the skill has no mentions at that level) and its total frequency. The levels
    are listed up front, so no extra job is run to discover them."""
    cols = []
    for level in levels:
        at = F.col("seniority_level") == F.lit(level)
        key = level.lower()
        cols.append(F.max(F.when(at, F.col("frequency"))).alias(f"{key}_frequency"))
        cols.append(F.max(F.when(at, F.col("demand_score_1_to_5"))).alias(f"{key}_score"))
    return gold.groupBy("skill_name").agg(
        *cols, F.sum("frequency").cast("long").alias("total_frequency")
    )


def dashboard(gold: DataFrame, as_of: dt.date, days: int = 30, levels: Sequence[str] = LEVELS) -> DataFrame:
    """The ranked skills for every choice of the dashboard's level filter: each level alone, and
    'All'. A skill's frequency is summed and its best score shown."""
    level = F.col("seniority_level")
    choices = F.when(level.isin(*levels), F.array(F.lit(ALL_LEVELS), level)).otherwise(F.array(F.lit(ALL_LEVELS)))
    skills = (
        filter_dates(gold, as_of, days)
        .withColumn("level_filter", F.explode(choices))
        .groupBy("level_filter", "skill_name")
        .agg(
            F.max("demand_score_1_to_5").alias("score"),
            F.sum("frequency").cast("long").alias("frequency"),
            F.max("learning_url").alias("learning_url"),
        )
    )
    order = Window.partitionBy("level_filter").orderBy(F.desc("score"), F.desc("frequency"), "skill_name")
    return skills.select(
        "level_filter",
        F.row_number().over(order).cast("long").alias("position"),
        "skill_name",
        "score",
        "frequency",
        "learning_url",
    )

"""Silver history to Gold: per skill and level, the mention count, the latest mention
time and a 1-5 demand score relative to the level's most mentioned skill.

The count is a grouped aggregation with map-side partial aggregation, so even a skill
holding a third of all mentions is combined inside each task before the shuffle. The
result has one row per (skill, level), a few hundred rows at most, so the per-level
maximum is a window over that small result rather than a second pass over Silver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Learning link: this prefix followed by the skill name with spaces turned into '+'.
LEARNING_URL_PREFIX = "https://www.google.com/search?q=curriculum+course+java+"

SKILL = "skill_name"
LEVEL = "seniority_level"


def skill_counts(silver: DataFrame) -> DataFrame:
    """``(skill_name, seniority_level, frequency, processed_timestamp)`` over all rows,
    repeats included, names compared exactly."""
    return silver.groupBy(SKILL, LEVEL).agg(
        F.count(F.lit(1)).alias("frequency"),
        F.max("processed_timestamp").alias("processed_timestamp"),
    )


def daily_counts(silver: DataFrame) -> DataFrame:
    """``(execution_date, skill_name, seniority_level, mentions, latest_timestamp)``: Silver
    reduced to one row per day, skill and level. Kept beside Silver and replaced with
    each Silver day, it lets Gold be rebuilt without reading Silver history."""
    return silver.groupBy("execution_date", SKILL, LEVEL).agg(
        F.count(F.lit(1)).alias("mentions"),
        F.max("processed_timestamp").alias("latest_timestamp"),
    )


def counts_from_daily(daily: DataFrame) -> DataFrame:
    """``skill_counts`` recombined from daily counts: sums of mentions, latest times."""
    return daily.groupBy(SKILL, LEVEL).agg(
        F.sum("mentions").cast("long").alias("frequency"),
        F.max("latest_timestamp").alias("processed_timestamp"),
    )


def seniority_max_frequency(counts: DataFrame) -> DataFrame:
    """``(seniority_level, max_f)``: the largest frequency in each level."""
    return counts.groupBy(LEVEL).agg(F.max("frequency").alias("max_f"))


def demand_score(frequency: Column, max_frequency: Column) -> Column:
    """``round(4 * frequency / max) + 1`` in floating point, halves rounding up: the top
    skill scores 5 and the score steps up at ratios 1/8, 3/8, 5/8 and 7/8."""
    ratio = frequency.cast("double") / max_frequency.cast("double")
    return (F.round(ratio * F.lit(4.0)) + F.lit(1)).cast("long")


def learning_url(skill: Column) -> Column:
    """Search link for a skill; only spaces are escaped (as '+')."""
    return F.concat(F.lit(LEARNING_URL_PREFIX), F.replace(skill, F.lit(" "), F.lit("+")))


def scored(counts: DataFrame) -> DataFrame:
    """Add each row's 1-5 score relative to its level's largest frequency."""
    level_max = F.max("frequency").over(Window.partitionBy(LEVEL))
    return counts.withColumn("demand_score_1_to_5", demand_score(F.col("frequency"), level_max))


def demand_scores(silver: DataFrame) -> DataFrame:
    """Gold without the learning link (the scheduled refresh form)."""
    return scored(skill_counts(silver)).select(
        SKILL, LEVEL, "frequency", "demand_score_1_to_5", "processed_timestamp"
    )


def gold_skills_scoring(silver: DataFrame) -> DataFrame:
    """Gold: one row per (skill, level) with frequency, score, learning link and the
    latest mention time."""
    return gold_from_counts(skill_counts(silver))


def gold_from_counts(counts: DataFrame) -> DataFrame:
    """Gold from ``skill_counts`` rows (over Silver directly, or recombined from daily
    counts)."""
    return scored(counts).select(
        SKILL,
        LEVEL,
        "frequency",
        "demand_score_1_to_5",
        learning_url(F.col(SKILL)).alias("learning_url"),
        "processed_timestamp",
    )


def with_processed_date(gold: DataFrame) -> DataFrame:
    """Add the UTC date of ``processed_timestamp`` (Gold's partition column)."""
    return gold.withColumn("processed_date", F.to_date("processed_timestamp"))

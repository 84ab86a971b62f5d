"""Gold joined with lookup data: skill categories, the business demand sheet, and a
star-schema layout for BI tools. Lookup tables are reduced to one row per join key
before the join; Spark broadcasts them when their measured size is under its
broadcast threshold, and shuffles otherwise."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgauge.operators.matching import match_keywords, taxonomy_load

LEVELS = ("Junior", "Senior", "Arquitecto")
# Demand levels of the business sheet, lowest first.
DEMAND_LEVELS = ("Low", "Medium", "High", "Very High")


def skill_categories(taxonomy: DataFrame) -> DataFrame:
    """``(skill_name, skill_category)``: the smallest non-NULL category per name."""
    return (
        taxonomy.where(F.col("standardized_name").isNotNull())
        .groupBy(F.col("standardized_name").alias("skill_name"))
        .agg(F.min("skill_category").alias("skill_category"))
    )


def category_report(gold: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Summed Gold frequency and distinct skills per category and level."""
    tagged = gold.join(skill_categories(taxonomy), "skill_name", "left")
    return tagged.groupBy("skill_category", "seniority_level").agg(
        F.sum("frequency").cast("long").alias("frequency"),
        F.count_distinct("skill_name").alias("skills"),
    )


def skill_keys(names: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``(skill_name, skill_key)``: what each free skill name of ``names`` stands for.

    That is the standardized names of the keywords found in it, except keywords inside a
    longer one found ('PostgreSQL' is not 'SQL'). A name without any stands for itself,
    lower-cased and trimmed. NULL stands for nothing."""
    distinct = (
        names.select("skill_name")
        .where(F.col("skill_name").isNotNull())
        .distinct()
        .withColumn("search_text", F.lower("skill_name"))
    )
    found = (
        match_keywords(distinct, taxonomy_load(taxonomy), "left")
        .groupBy("skill_name")
        .agg(F.collect_set(F.when(F.col("keyword").isNotNull(), F.struct("keyword", "standardized_name"))).alias("found"))
    )

    def whole(match: Column) -> Column:
        return ~F.exists(
            "found",
            lambda other: (F.length(other["keyword"]) > F.length(match["keyword"]))
            & F.contains(other["keyword"], match["keyword"]),
        )

    keys = F.transform(F.filter("found", whole), lambda match: match["standardized_name"])
    itself = F.array(F.lower(F.trim("skill_name")))
    return found.select(
        "skill_name", F.explode(F.when(F.size("found") > 0, F.array_distinct(keys)).otherwise(itself)).alias("skill_key")
    )


def levels_of_role(role: Column) -> Column:
    """The levels a role title speaks of; a title that names none means every level."""
    title = F.lower(role)
    senior, architect, junior = (F.array(F.lit(level)) for level in ("Senior", "Arquitecto", "Junior"))
    return (
        F.when(F.contains(title, F.lit("senior")), senior)
        .when(F.contains(title, F.lit("architect")) | F.contains(title, F.lit("arquitect")), architect)
        .when(F.contains(title, F.lit("junior")), junior)
        .otherwise(F.array(*map(F.lit, LEVELS)))
    )


def business_demand(trends: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """The demand sheet as ``(skill_key, seniority_level, demand_rank, emerging_trend)``.

    A row holds for the levels of its roles, or for every level if it lists none."""
    roles = F.filter(F.split(F.coalesce("related_roles", F.lit("")), ","), lambda role: F.trim(role) != "")
    levels = F.when(F.size(roles) > 0, F.array_distinct(F.flatten(F.transform(roles, levels_of_role)))).otherwise(
        F.array(*map(F.lit, LEVELS))
    )
    rank = F.array_position(F.array(*[F.lit(level.lower()) for level in DEMAND_LEVELS]), F.lower("demand_level"))
    rows = trends.select(
        "skill_name",
        F.explode(levels).alias("seniority_level"),
        F.when(rank > 0, rank).cast("int").alias("demand_rank"),
        "emerging_trend",
    )
    return rows.join(skill_keys(trends, taxonomy), "skill_name").drop("skill_name")


def gold_with_demand(gold: DataFrame, trends: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Every Gold row with the sheet's highest demand level for its skill and level, and
    whether any row calls it emerging (NULL if none says)."""
    levels = F.array(*map(F.lit, DEMAND_LEVELS))
    demand = (
        skill_keys(gold, taxonomy)
        .join(business_demand(trends, taxonomy), "skill_key")
        .groupBy("skill_name", "seniority_level")
        .agg(F.max("demand_rank").alias("demand_rank"), F.max("emerging_trend").alias("emerging_trend"))
        .withColumn("demand_level", F.when(F.col("demand_rank").isNotNull(), F.element_at(levels, F.col("demand_rank"))))
    )
    return gold.join(demand, ["skill_name", "seniority_level"], "left").select(
        "skill_name", "seniority_level", "frequency", "demand_score_1_to_5", "demand_level", "emerging_trend"
    )


def surrogate_key(*cols: str):
    """Stable surrogate key: MD5 of the natural key, reproducible in any engine."""
    return F.md5(F.concat_ws("\u0001", *[F.coalesce(F.col(c), F.lit("")) for c in cols]))


def star_schema(gold: DataFrame) -> dict[str, DataFrame]:
    """Gold as a fact table keyed on skill, level and date dimensions."""
    with_date = gold.withColumn("processed_date", F.to_date("processed_timestamp"))
    fact = with_date.select(
        surrogate_key("skill_name").alias("skill_key"),
        surrogate_key("seniority_level").alias("level_key"),
        F.date_format("processed_date", "yyyyMMdd").cast("int").alias("date_key"),
        "frequency",
        "demand_score_1_to_5",
        "processed_timestamp",
    )
    dim_skill = with_date.select(
        surrogate_key("skill_name").alias("skill_key"), "skill_name", "learning_url"
    ).distinct()
    dim_level = with_date.select(
        surrogate_key("seniority_level").alias("level_key"), "seniority_level"
    ).distinct()
    dim_date = with_date.select(
        F.date_format("processed_date", "yyyyMMdd").cast("int").alias("date_key"),
        F.col("processed_date").alias("date"),
        F.year("processed_date").alias("year"),
        F.month("processed_date").alias("month"),
        F.dayofmonth("processed_date").alias("day"),
        F.weekofyear("processed_date").alias("iso_week"),
    ).distinct()
    return {"fact_demand": fact, "dim_skill": dim_skill, "dim_level": dim_level, "dim_date": dim_date}

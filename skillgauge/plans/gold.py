"""Gold and its dashboard reports, computed from Silver history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgauge import schemas
from skillgauge.operators import reports, scoring
from skillgauge.plans import defaults as D
from skillgauge.plans.refresh import store_gold
from skillgauge.session import run_folder
from skillgauge.sources import TableFolder
from skillgauge.sources.lake import Lake


def _gold(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.gold_skills_scoring(TableFolder(spark, folder).silver())


def gold_skills_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every skill from 1 to 5 within each level over all Silver history, replace the
    Gold table (partitioned by the date of the latest mention) and return it as stored."""
    lake = Lake(spark, run_folder(spark, "gold_skills_scoring"))
    store_gold(lake, _gold(spark, folder))
    return lake.gold().select(*schemas.GOLD.fieldNames())


def skill_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Mentions and latest mention time per skill and level."""
    return scoring.skill_counts(TableFolder(spark, folder).silver())


def seniority_max_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Highest skill frequency within each level."""
    return scoring.seniority_max_frequency(
        scoring.skill_counts(TableFolder(spark, folder).silver())
    )


def demand_score(spark: SparkSession, folder: str) -> DataFrame:
    """Gold without the learning link."""
    return scoring.demand_scores(TableFolder(spark, folder).silver())


def report_filter_seniority(spark: SparkSession, folder: str, levels=D.LEVELS) -> DataFrame:
    """Gold rows of the chosen levels (dashboard filter)."""
    return reports.filter_seniority(_gold(spark, folder), list(levels))


def report_filter_dates(
    spark: SparkSession, folder: str, as_of=D.AS_OF, days: int = D.WINDOW_DAYS
) -> DataFrame:
    """Gold rows last processed within the window ending on ``as_of`` (dashboard filter)."""
    return reports.filter_dates(_gold(spark, folder), as_of, days)


def report_skill_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Per skill: total frequency, average and maximum score, and link."""
    return reports.skill_matrix(_gold(spark, folder))


def report_distinct_skills(spark: SparkSession, folder: str) -> DataFrame:
    """Number of distinct skills in Gold (scorecard)."""
    return reports.distinct_skills(_gold(spark, folder))


def report_last_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Latest processing time in Gold (scorecard)."""
    return reports.last_updated(_gold(spark, folder))


def report_full_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every Gold row ranked overall and within its level, with no cut."""
    return reports.full_ranking(_gold(spark, folder))


def report_top_seniority(spark: SparkSession, folder: str) -> DataFrame:
    """The level with the most skill mentions (scorecard)."""
    return reports.top_seniority(_gold(spark, folder))


def dashboard_main_table(
    spark: SparkSession, folder: str, levels=D.LEVELS, as_of=D.AS_OF, days: int = D.WINDOW_DAYS
) -> DataFrame:
    """The chosen levels' skills from the last days, fully ranked, with links."""
    return reports.main_table(_gold(spark, folder), list(levels), as_of, days)


def dashboard_from_stored_gold(
    spark: SparkSession, folder: str, as_of=D.AS_OF, days: int = D.WINDOW_DAYS
) -> DataFrame:
    """Store Gold, then serve the dashboard from the stored table alone: the ranked skills for
    every choice of level, and the summary cards in a table of their own."""
    lake = Lake(spark, run_folder(spark, "dashboard_from_stored_gold"))
    store_gold(lake, _gold(spark, folder))
    reports.scorecards(lake.gold()).write.mode("overwrite").parquet(lake.scorecards_path)
    return reports.dashboard(lake.gold(), as_of, days)


def dashboard_scorecards(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct skills, top level and last update in one row."""
    return reports.scorecards(_gold(spark, folder))


def skill_level_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Per skill, frequency and score at each level side by side, for a matrix view."""
    return reports.level_pivot(_gold(spark, folder))


# Expected-result SQL (DuckDB, tables as views under their names) stating what the jobs above
# return, with their default parameters. Tests compare each job with its statement.

GOLD_SKILLS_SCORING_SQL = """
SELECT skill_name, seniority_level, count(*) AS frequency,
       1 + CASE
         WHEN 8 * count(*) >= 7 * max(count(*)) OVER same_level THEN 4
         WHEN 8 * count(*) >= 5 * max(count(*)) OVER same_level THEN 3
         WHEN 8 * count(*) >= 3 * max(count(*)) OVER same_level THEN 2
         WHEN 8 * count(*) >= max(count(*)) OVER same_level THEN 1
         ELSE 0
       END::BIGINT AS demand_score_1_to_5,
       'https://www.google.com/search?q=curriculum+course+java+' || replace(skill_name, ' ', '+')
         AS learning_url,
       max(processed_timestamp) AS processed_timestamp
FROM normalized_skills
GROUP BY skill_name, seniority_level
WINDOW same_level AS (PARTITION BY seniority_level)
"""

SKILL_COUNTS_SQL = """
SELECT skill_name, seniority_level, count(*) AS frequency,
       max(processed_timestamp) AS processed_timestamp
FROM normalized_skills GROUP BY skill_name, seniority_level
"""

SENIORITY_MAX_FREQUENCY_SQL = f"""
SELECT seniority_level, max(frequency) AS max_f FROM ({SKILL_COUNTS_SQL}) GROUP BY seniority_level
"""

DEMAND_SCORE_SQL = f"""
SELECT skill_name, seniority_level, frequency, demand_score_1_to_5, processed_timestamp
FROM ({GOLD_SKILLS_SCORING_SQL})
"""

REPORT_FILTER_SENIORITY_SQL = f"""
SELECT * FROM ({GOLD_SKILLS_SCORING_SQL}) WHERE seniority_level IN ('Senior')
"""

REPORT_FILTER_DATES_SQL = f"""
SELECT * FROM ({GOLD_SKILLS_SCORING_SQL})
WHERE CAST(processed_timestamp AS DATE) BETWEEN DATE '2026-04-04' - 29 AND DATE '2026-04-04'
"""

REPORT_SKILL_MATRIX_SQL = f"""
SELECT skill_name, min(learning_url) AS learning_url, CAST(sum(frequency) AS BIGINT) AS frequency,
       avg(demand_score_1_to_5) AS avg_score, max(demand_score_1_to_5) AS max_score
FROM ({GOLD_SKILLS_SCORING_SQL}) GROUP BY skill_name
"""

REPORT_DISTINCT_SKILLS_SQL = f"""
SELECT count(DISTINCT skill_name) AS distinct_skills FROM ({GOLD_SKILLS_SCORING_SQL})
"""

REPORT_LAST_UPDATED_SQL = f"""
SELECT max(processed_timestamp) AS last_updated FROM ({GOLD_SKILLS_SCORING_SQL})
"""

REPORT_FULL_RANKING_SQL = f"""
SELECT skill_name, seniority_level, frequency, demand_score_1_to_5, learning_url,
       row_number() OVER (ORDER BY demand_score_1_to_5 DESC, frequency DESC, skill_name,
                          seniority_level) AS overall_rank,
       row_number() OVER (PARTITION BY seniority_level ORDER BY demand_score_1_to_5 DESC,
                          frequency DESC, skill_name) AS level_rank
FROM ({GOLD_SKILLS_SCORING_SQL})
"""

REPORT_TOP_SENIORITY_SQL = f"""
SELECT seniority_level, CAST(sum(frequency) AS BIGINT) AS total_frequency
FROM ({GOLD_SKILLS_SCORING_SQL}) GROUP BY seniority_level
ORDER BY total_frequency DESC, seniority_level LIMIT 1
"""

DASHBOARD_MAIN_TABLE_SQL = f"""
SELECT skill_name, seniority_level, demand_score_1_to_5, frequency, learning_url,
       row_number() OVER (ORDER BY demand_score_1_to_5 DESC, frequency DESC, skill_name,
                          seniority_level) AS position
FROM ({REPORT_FILTER_DATES_SQL}) WHERE seniority_level IN ('Senior')
"""

DASHBOARD_SCORECARDS_SQL = f"""
SELECT (SELECT count(DISTINCT skill_name) FROM ({GOLD_SKILLS_SCORING_SQL})) AS distinct_skills,
       (SELECT seniority_level FROM ({REPORT_TOP_SENIORITY_SQL})) AS top_seniority_level,
       (SELECT max(processed_timestamp) FROM normalized_skills) AS last_updated
"""

SKILL_LEVEL_PIVOT_SQL = f"""
SELECT skill_name,
       max(frequency) FILTER (WHERE seniority_level = 'Junior') AS junior_frequency,
       max(demand_score_1_to_5) FILTER (WHERE seniority_level = 'Junior') AS junior_score,
       max(frequency) FILTER (WHERE seniority_level = 'Senior') AS senior_frequency,
       max(demand_score_1_to_5) FILTER (WHERE seniority_level = 'Senior') AS senior_score,
       max(frequency) FILTER (WHERE seniority_level = 'Arquitecto') AS arquitecto_frequency,
       max(demand_score_1_to_5) FILTER (WHERE seniority_level = 'Arquitecto') AS arquitecto_score,
       CAST(sum(frequency) AS BIGINT) AS total_frequency
FROM ({GOLD_SKILLS_SCORING_SQL}) GROUP BY skill_name
"""

DASHBOARD_FROM_STORED_GOLD_SQL = f"""
WITH shown AS (
  SELECT * FROM ({GOLD_SKILLS_SCORING_SQL})
  WHERE CAST(processed_timestamp AS DATE) BETWEEN DATE '2026-04-04' - 29 AND DATE '2026-04-04'),
choices AS (
  SELECT 'All' AS level_filter, * FROM shown
  UNION ALL SELECT seniority_level, * FROM shown WHERE seniority_level IN ('Junior', 'Senior', 'Arquitecto')),
skills AS (
  SELECT level_filter, skill_name, max(demand_score_1_to_5) AS score, CAST(sum(frequency) AS BIGINT) AS frequency,
         any_value(learning_url) AS learning_url
  FROM choices GROUP BY level_filter, skill_name)
SELECT *, row_number() OVER (PARTITION BY level_filter ORDER BY score DESC, frequency DESC, skill_name) AS position
FROM skills
"""

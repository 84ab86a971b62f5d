"""Jobs over Silver history and the dead letters: trends, shares, audits, reports
joined with lookup data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgauge.operators import audits, modeling, scoring, trends
from skillgauge.plans import defaults as D
from skillgauge.plans.gold import GOLD_SKILLS_SCORING_SQL
from skillgauge.sources import TableFolder


def skill_trend_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mentions per skill and level."""
    return trends.trend_daily(TableFolder(spark, folder).silver())


def skill_trend_rolling_7d(
    spark: SparkSession, folder: str, start=D.SPAN_START, end=D.SPAN_END
) -> DataFrame:
    """Seven-day rolling and same-day mentions per skill and date."""
    return trends.rolling_7d(TableFolder(spark, folder).silver(), start, end)


def new_skills_detected(spark: SparkSession, folder: str) -> DataFrame:
    """When each skill first appeared, with first-day and total mentions."""
    return trends.first_seen(TableFolder(spark, folder).silver())


def demand_score_change(
    spark: SparkSession, folder: str, before=D.BEFORE, after=D.AFTER
) -> DataFrame:
    """Each skill's Gold frequency and score at two dates, and the change."""
    return trends.score_change(TableFolder(spark, folder).silver(), before, after)


def gold_daily_snapshots(
    spark: SparkSession, folder: str, start=D.SPAN_START, end=D.SPAN_END
) -> DataFrame:
    """Gold as it stood after each day of the span."""
    return trends.gold_as_of_each_day(TableFolder(spark, folder).silver(), start, end)


def skill_momentum_weekly(spark: SparkSession, folder: str, as_of=D.AS_OF) -> DataFrame:
    """Week-over-week change in each skill's mentions, to spot rising technologies."""
    return trends.weekly_momentum(TableFolder(spark, folder).silver(), as_of)


def skill_level_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each skill's mentions falling in each level."""
    return audits.skill_level_share(TableFolder(spark, folder).silver())


def skill_demand_forecast(
    spark: SparkSession, folder: str, start=D.FORECAST_START, days: int = D.FORECAST_DAYS
) -> DataFrame:
    """Each skill's expected daily mentions for the coming days, beside what really came."""
    return trends.forecast(TableFolder(spark, folder).silver(), start, days)


def dead_letter_rate_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per execution date, how many documents found no place in Silver, to watch the taxonomy."""
    t = TableFolder(spark, folder)
    return audits.dead_letter_rates(t.silver(), t.dlq())


def silver_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows stored more than once, a sign of a failed day replacement."""
    return audits.silver_duplicates(TableFolder(spark, folder).silver())


def dlq_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Dead letters per run date and reason, with distinct files."""
    return audits.dlq_reason_summary(TableFolder(spark, folder).dlq())


def skill_by_category_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gold frequency and distinct skills per skill category and level."""
    t = TableFolder(spark, folder)
    return modeling.category_report(scoring.gold_skills_scoring(t.silver()), t.taxonomy())


def business_demand_join(spark: SparkSession, folder: str) -> DataFrame:
    """Gold rows with the business sheet's demand level and emerging flag."""
    t = TableFolder(spark, folder)
    return modeling.gold_with_demand(scoring.gold_skills_scoring(t.silver()), t.market_trends(), t.taxonomy())



# Expected-result SQL (DuckDB, tables as views under their names) for the jobs above with
# their default parameters. Tests compare each job with its statement.

SKILL_TREND_DAILY_SQL = """
SELECT execution_date, skill_name, seniority_level, count(*) AS mentions
FROM normalized_skills GROUP BY ALL
"""

SKILL_TREND_ROLLING_7D_SQL = """
WITH daily AS (
  SELECT skill_name, execution_date AS d, count(*) AS n FROM normalized_skills GROUP BY ALL),
days AS (
  SELECT CAST(range AS DATE) AS as_of
  FROM range(TIMESTAMP '2026-01-05', TIMESTAMP '2026-04-05', INTERVAL 1 DAY))
SELECT daily.skill_name, days.as_of, CAST(sum(n) AS BIGINT) AS mentions_7d,
       CAST(coalesce(sum(n) FILTER (WHERE d = days.as_of), 0) AS BIGINT) AS mentions_day
FROM days JOIN daily ON daily.d BETWEEN days.as_of - 6 AND days.as_of
GROUP BY ALL
"""

NEW_SKILLS_DETECTED_SQL = """
WITH firsts AS (
  SELECT skill_name, min(execution_date) AS first_seen, count(*) AS total_mentions
  FROM normalized_skills GROUP BY skill_name)
SELECT f.skill_name, f.first_seen,
       (SELECT count(*) FROM normalized_skills s
        WHERE s.skill_name = f.skill_name AND s.execution_date = f.first_seen) AS first_day_mentions,
       f.total_mentions
FROM firsts f
"""


def _gold_until(day: str) -> str:
    return GOLD_SKILLS_SCORING_SQL.replace(
        "FROM normalized_skills", f"FROM normalized_skills WHERE execution_date <= DATE '{day}'"
    )


DEMAND_SCORE_CHANGE_SQL = f"""
SELECT coalesce(b.skill_name, a.skill_name) AS skill_name,
       coalesce(b.seniority_level, a.seniority_level) AS seniority_level,
       b.frequency AS frequency_before, a.frequency AS frequency_after,
       b.demand_score_1_to_5 AS score_before, a.demand_score_1_to_5 AS score_after,
       a.demand_score_1_to_5 - b.demand_score_1_to_5 AS score_change
FROM ({_gold_until('2026-03-05')}) b
FULL OUTER JOIN ({_gold_until('2026-04-04')}) a
  ON a.skill_name = b.skill_name AND a.seniority_level = b.seniority_level
"""

GOLD_DAILY_SNAPSHOTS_SQL = """
WITH days AS (
  SELECT CAST(range AS DATE) AS as_of
  FROM range(TIMESTAMP '2026-01-05', TIMESTAMP '2026-04-05', INTERVAL 1 DAY)),
counts AS (
  SELECT as_of, skill_name, seniority_level, count(*) AS frequency,
         max(processed_timestamp) AS processed_timestamp
  FROM days JOIN normalized_skills ON execution_date <= as_of GROUP BY ALL)
SELECT as_of, skill_name, seniority_level, frequency,
       CAST(round(CAST(4 * frequency AS DOUBLE)
            / max(frequency) OVER (PARTITION BY as_of, seniority_level)) + 1 AS BIGINT)
         AS demand_score_1_to_5,
       processed_timestamp
FROM counts
"""

SKILL_LEVEL_SHARE_SQL = """
WITH counts AS (
  SELECT skill_name, seniority_level, count(*) AS mentions FROM normalized_skills GROUP BY ALL)
SELECT skill_name, seniority_level, mentions,
       mentions / sum(mentions) OVER (PARTITION BY skill_name) AS share
FROM counts
"""

SILVER_DUPLICATE_AUDIT_SQL = """
SELECT file_name, skill_name, seniority_level, execution_date, processed_timestamp,
       count(*) AS copies
FROM normalized_skills GROUP BY ALL HAVING count(*) >= 2
"""

DLQ_REASON_SUMMARY_SQL = """
SELECT execution_date, error_reason, count(*) AS dead_letters,
       count(DISTINCT file_name) AS distinct_files
FROM normalized_skills_dlq GROUP BY ALL
"""

SKILL_BY_CATEGORY_REPORT_SQL = f"""
WITH categories AS (
  SELECT standardized_name AS skill_name, min(skill_category) AS skill_category
  FROM skills_taxonomy WHERE standardized_name IS NOT NULL GROUP BY ALL)
SELECT c.skill_category, g.seniority_level, CAST(sum(g.frequency) AS BIGINT) AS frequency,
       count(DISTINCT g.skill_name) AS skills
FROM ({GOLD_SKILLS_SCORING_SQL}) g LEFT JOIN categories c USING (skill_name)
GROUP BY ALL
"""

SILVER_SCHEMA_VALIDATE_SQL = """
SELECT * FROM (
  SELECT file_name, skill_name, seniority_level, execution_date, processed_timestamp,
         CASE WHEN file_name IS NULL OR skill_name IS NULL OR seniority_level IS NULL
                   OR execution_date IS NULL OR processed_timestamp IS NULL THEN 'null_column'
              WHEN seniority_level NOT IN ('Junior', 'Senior', 'Arquitecto') THEN 'bad_level'
         END AS reason
  FROM normalized_skills)
WHERE reason IS NOT NULL
"""

SKILL_MOMENTUM_WEEKLY_SQL = """
WITH counts AS (
  SELECT skill_name,
         count(*) FILTER (WHERE execution_date >= DATE '2026-04-04' - 6) AS mentions_this_week,
         count(*) FILTER (WHERE execution_date < DATE '2026-04-04' - 6) AS mentions_last_week
  FROM normalized_skills
  WHERE execution_date BETWEEN DATE '2026-04-04' - 13 AND DATE '2026-04-04'
  GROUP BY skill_name)
SELECT skill_name, mentions_this_week, mentions_last_week,
       mentions_this_week - mentions_last_week AS change,
       CASE WHEN mentions_last_week > 0
            THEN CAST(mentions_this_week AS DOUBLE) / mentions_last_week END AS growth
FROM counts
"""

SKILL_DEMAND_FORECAST_SQL = """
WITH past AS (SELECT * FROM normalized_skills WHERE execution_date < DATE '2026-03-22'),
calendar AS (
  SELECT CAST(unnest(generate_series((SELECT min(execution_date) FROM past), DATE '2026-03-21', INTERVAL 1 DAY)) AS DATE) AS day),
weekdays AS (
  SELECT dayofweek(day) AS weekday, count(*) AS days,
         (SELECT count(*) FROM past WHERE dayofweek(execution_date) = dayofweek(day)) AS mentions
  FROM calendar GROUP BY ALL),
coming AS (SELECT DATE '2026-03-22' + CAST(n AS INTEGER) AS forecast_date FROM range(14) t(n))
SELECT s.skill_name, forecast_date,
       s.mentions * coalesce(CAST(w.mentions AS DOUBLE) / w.days / (SELECT count(*) FROM past),
                             1.0 / (SELECT count(*) FROM calendar)) AS expected_mentions,
       (SELECT count(*) FROM normalized_skills n
        WHERE n.skill_name = s.skill_name AND n.execution_date = forecast_date) AS actual_mentions
FROM (SELECT skill_name, count(*) AS mentions FROM past GROUP BY ALL) s CROSS JOIN coming
LEFT JOIN weekdays w ON w.weekday = dayofweek(forecast_date)
"""

DEAD_LETTER_RATE_DAILY_SQL = """
WITH good AS (
  SELECT execution_date, count(DISTINCT coalesce(file_name, 'UNKNOWN')) AS n FROM normalized_skills GROUP BY ALL),
dead AS (
  SELECT execution_date, count(DISTINCT coalesce(file_name, 'UNKNOWN')) AS n,
         count(DISTINCT coalesce(file_name, 'UNKNOWN'))
           FILTER (WHERE error_reason = 'No relevant Java skills detected') AS no_skill
  FROM normalized_skills_dlq GROUP BY ALL)
SELECT execution_date, coalesce(good.n, 0) AS silver_documents, coalesce(dead.n, 0) AS dead_letters,
       coalesce(no_skill, 0) AS no_skill_dead_letters,
       coalesce(dead.n, 0) / CAST(coalesce(dead.n, 0) + coalesce(good.n, 0) AS DOUBLE) AS dead_letter_rate
FROM good FULL JOIN dead USING (execution_date)
"""

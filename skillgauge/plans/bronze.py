"""Jobs over Bronze: the day's selection, search text, levels, keyword matches, dead
letters, JSON queries and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgauge.operators import audits, bronze_json, documents, matching, quality
from skillgauge.operators.ingest import MEDIA_PLACEHOLDER
from skillgauge.plans import defaults as D
from skillgauge.sources import TableFolder


def bronze_day_scan(spark: SparkSession, folder: str, day=D.DAY) -> DataFrame:
    """Bronze rows a day's normalise run reads: ingested that day or with the day in the path."""
    return matching.bronze_day_scan(TableFolder(spark, folder).bronze(), day)


def search_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each Bronze row's payload as lower-case searchable JSON text."""
    docs = matching.with_search_text(TableFolder(spark, folder).bronze())
    return docs.select("file_name", "file_path", "ingestion_timestamp", "search_text")


def seniority_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Each Bronze row's seniority level from phrases in its search text."""
    docs = matching.with_seniority(matching.with_search_text(TableFolder(spark, folder).bronze()))
    return docs.select("file_name", "file_path", "ingestion_timestamp", "seniority_level")


def taxonomy_load(spark: SparkSession, folder: str) -> DataFrame:
    """The taxonomy as one lower-cased keyword per standardized skill name."""
    return matching.taxonomy_load(TableFolder(spark, folder).taxonomy())


def skill_match(spark: SparkSession, folder: str) -> DataFrame:
    """Every Bronze row paired with each taxonomy keyword found in its text."""
    t = TableFolder(spark, folder)
    return matching.skill_match(t.bronze(), t.taxonomy())


def silver_rows(spark: SparkSession, folder: str, day=D.DAY, now=None) -> DataFrame:
    """One day's Silver rows: one per selected Bronze row and matched keyword."""
    t = TableFolder(spark, folder)
    return matching.silver_rows(t.bronze(), t.taxonomy(), day, now or D.normalize_time(day))


def dlq_no_skills(spark: SparkSession, folder: str, day=D.DAY) -> DataFrame:
    """One day's dead letters: selected Bronze rows with no keyword."""
    t = TableFolder(spark, folder)
    return matching.dlq_no_skills(t.bronze(), t.taxonomy(), day)


def dlq_errors(spark: SparkSession, folder: str, day=D.DAY) -> DataFrame:
    """One day's dead letters in strict mode, corrupt payloads rejected with their own reason."""
    t = TableFolder(spark, folder)
    return matching.dlq_errors(t.bronze(), t.taxonomy(), day)


def silver_dlq_reconciliation(spark: SparkSession, folder: str, day=D.DAY) -> DataFrame:
    """Selected, matched and dead-letter row counts of one day, and its Silver rows."""
    t = TableFolder(spark, folder)
    selected = matching.bronze_day_scan(t.bronze(), day).withColumn(
        "_row", F.monotonically_increasing_id()
    )
    matches = matching.classified_matches(selected, t.taxonomy())
    return matches.agg(
        F.count_distinct("_row").alias("selected_rows"),
        F.count_distinct(F.when(F.col("keyword").isNotNull(), F.col("_row"))).alias("matched_rows"),
        F.count_if(F.col("keyword").isNull()).alias("dead_letters"),
        F.count_if(F.col("keyword").isNotNull()).alias("silver_rows"),
    )


def document_skill_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct Bronze row: its level and sorted skills, for search and drill-down."""
    t = TableFolder(spark, folder)
    return documents.skill_profile(t.bronze(), t.taxonomy()).select(
        "file_path", "file_name", "ingestion_timestamp", "seniority_level", "skills", "keyword_matches"
    )


def skill_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    """Documents mentioning each pair of skills together (latest row per path)."""
    t = TableFolder(spark, folder)
    return documents.cooccurrence(t.bronze(), t.taxonomy())


def unmatched_term_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 most frequent terms in documents with no skill, as keyword candidates."""
    t = TableFolder(spark, folder)
    return documents.unmatched_terms(t.bronze(), t.taxonomy())


def approx_distinct_documents_per_skill(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based distinct document count per skill, cheap at any scale."""
    t = TableFolder(spark, folder)
    return documents.approx_documents_per_skill(t.bronze(), t.taxonomy())


def taxonomy_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows matched by each keyword, 0 for keywords never found."""
    t = TableFolder(spark, folder)
    return documents.keyword_coverage(t.bronze(), t.taxonomy())


def taxonomy_enrich(spark: SparkSession, folder: str, language: str = D.LANGUAGE) -> DataFrame:
    """Keyword matches with category, ecosystem and mentioned version, for one ecosystem."""
    t = TableFolder(spark, folder)
    return documents.enrich(t.bronze(), t.taxonomy(), language)


def taxonomy_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Problem rows of the taxonomy (nulls, blanks, repeats, conflicting names)."""
    return quality.taxonomy_problems(TableFolder(spark, folder).taxonomy())


def bronze_json_query(spark: SparkSession, folder: str) -> DataFrame:
    """Postings inside JSON payloads (title, company, level, experience, requirements)."""
    return bronze_json.postings(TableFolder(spark, folder).bronze())


def bronze_json_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fields carried by JSON payloads and how often, to guide analyst queries."""
    return bronze_json.field_profile(TableFolder(spark, folder).bronze())


def bronze_latest_per_path(spark: SparkSession, folder: str) -> DataFrame:
    """One current Bronze row per path, the latest ingestion winning."""
    return audits.latest_per_path(TableFolder(spark, folder).bronze())


def bronze_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Paths loaded into Bronze more than once, to check ingest idempotency."""
    return audits.bronze_duplicates(TableFolder(spark, folder).bronze())


def late_file_audit(spark: SparkSession, folder: str, root: str = D.LANDING_ROOT) -> DataFrame:
    """Bronze rows ingested on a day other than their landing day."""
    return audits.late_files(TableFolder(spark, folder).bronze(), root)


def media_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Media rows still awaiting transcription, per ingestion day and format."""
    return audits.media_backlog(TableFolder(spark, folder).bronze(), MEDIA_PLACEHOLDER)


def seniority_distribution_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct documents per ingestion day and seniority level."""
    docs = matching.with_seniority(matching.with_search_text(TableFolder(spark, folder).bronze()))
    return audits.level_distribution(docs.drop("search_text"))


# Expected-result SQL (DuckDB, tables as views under their names) for the jobs above with
# their default parameters. Tests compare each job with its statement.

BRONZE_DAY_SCAN_SQL = """
SELECT * FROM raw_transcriptions
WHERE CAST(ingestion_timestamp AS DATE) = DATE '2026-03-03' OR contains(file_path, '2026/03/03')
"""

BRONZE_LATEST_PER_PATH_SQL = """
SELECT file_path, file_name, extracted_content, ingestion_timestamp, ingest_count FROM (
  SELECT *, count(*) OVER (PARTITION BY file_path) AS ingest_count,
         row_number() OVER (PARTITION BY file_path
                            ORDER BY ingestion_timestamp DESC, extracted_content DESC NULLS LAST,
                                     file_name DESC NULLS LAST) AS rn
  FROM raw_transcriptions)
WHERE rn = 1
"""

BRONZE_DUPLICATE_AUDIT_SQL = """
SELECT file_path, count(*) AS row_count,
       count(DISTINCT row(file_name, ingestion_timestamp, extracted_content)) AS distinct_rows,
       count(DISTINCT extracted_content)
         + max(CASE WHEN extracted_content IS NULL THEN 1 ELSE 0 END) AS distinct_contents,
       min(ingestion_timestamp) AS first_ingestion, max(ingestion_timestamp) AS last_ingestion
FROM raw_transcriptions GROUP BY file_path HAVING count(*) >= 2
"""

LATE_FILE_AUDIT_SQL = r"""
SELECT *, CAST(ingestion_date - landing_date AS INTEGER) AS days_late FROM (
  SELECT file_path, file_name, ingestion_timestamp,
         CAST(try_strptime(regexp_extract(file_path,
              '^file:/lake/landing/(\d{4}/\d{2}/\d{2})/', 1), '%Y/%m/%d') AS DATE) AS landing_date,
         CAST(ingestion_timestamp AS DATE) AS ingestion_date
  FROM raw_transcriptions)
WHERE landing_date IS NOT NULL AND landing_date <> ingestion_date
"""

TAXONOMY_VALIDATE_SQL = r"""
WITH t AS (
  SELECT *, count(*) OVER (PARTITION BY keyword, standardized_name, skill_category, language)
           AS copies
  FROM skills_taxonomy),
conflicts AS (
  SELECT lower(keyword) AS lk FROM t WHERE keyword IS NOT NULL AND standardized_name IS NOT NULL
  GROUP BY lk HAVING count(DISTINCT standardized_name) >= 2)
SELECT DISTINCT keyword, standardized_name, problem FROM (
  SELECT keyword, standardized_name, 'null_keyword' AS problem FROM t WHERE keyword IS NULL
  UNION ALL
  SELECT keyword, standardized_name, 'null_name' FROM t WHERE standardized_name IS NULL
  UNION ALL
  SELECT keyword, standardized_name, 'empty_keyword' FROM t WHERE trim(keyword, ' ') = ''
  UNION ALL
  SELECT keyword, standardized_name, 'untrimmed_keyword' FROM t
  WHERE regexp_matches(keyword, '^\s|\s$')
  UNION ALL
  SELECT keyword, standardized_name, 'repeated_row' FROM t WHERE copies > 1
  UNION ALL
  SELECT keyword, standardized_name, 'name_conflict' FROM t
  WHERE lower(keyword) IN (SELECT lk FROM conflicts))
"""

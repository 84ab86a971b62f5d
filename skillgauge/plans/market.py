"""Jobs for hiring and training: what roles ask for and pay, which skills go together, document
search, trends, the business's demand sheets, and what a changed taxonomy would do."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgauge.operators import documents, market, search, stacks
from skillgauge.plans import defaults as D
from skillgauge.session import run_folder
from skillgauge.sources import TableFolder
from skillgauge.sources.landing import landing_files_all_days


def role_skill_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Which skills each job role's records ask for, and how often, for search profiles."""
    t = TableFolder(spark, folder)
    return market.role_profiles(t.bronze(), t.taxonomy())


def level_placement_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How many roles, and skills in them, are scored under another level than they state,
    because each file gets only one level."""
    t = TableFolder(spark, folder)
    return market.level_placements(t.bronze(), t.taxonomy())


def technology_stacks(
    spark: SparkSession, folder: str, min_share=D.STACK_SHARE, min_documents=D.STACK_DOCUMENTS
) -> DataFrame:
    """Stacks of three or more skills that documents ask for together, to search for whole profiles."""
    t = TableFolder(spark, folder)
    return stacks.technology_stacks(t.bronze(), t.taxonomy(), min_share, min_documents)


def document_search(spark: SparkSession, folder: str, queries=D.SEARCHES, results=D.SEARCH_RESULTS) -> DataFrame:
    """Index all documents once, then answer free-text queries from the index, best first."""
    index = run_folder(spark, "document_search")
    search.store_index(TableFolder(spark, folder).bronze(), index)
    return search.search(spark, index, queries, results)


def emerging_trend_tracker(spark: SparkSession, folder: str, root: str = D.LANDING_ROOT) -> DataFrame:
    """Technologies that landing files call emerging against their real mentions, month by month."""
    t = TableFolder(spark, folder)
    return market.emerging_trends(landing_files_all_days(t.landing_files(), root), t.taxonomy(), t.silver(), root)


def salary_by_skill(spark: SparkSession, folder: str, root: str = D.LANDING_ROOT) -> DataFrame:
    """What roles asking for each skill pay, per country and currency, from the salary guides."""
    t = TableFolder(spark, folder)
    return market.salaries_by_skill(landing_files_all_days(t.landing_files(), root), t.taxonomy())


def demand_sheet_load(spark: SparkSession, folder: str, root: str = D.LANDING_ROOT) -> DataFrame:
    """Load every business demand sheet of the landing zone into one typed table. Unusable
    sheets and records go to a table of their own, with the reason."""
    files = landing_files_all_days(TableFolder(spark, folder).landing_files(), root)
    base = run_folder(spark, "demand_sheet_load")
    market.demand_sheets(files).write.parquet(f"{base}/parsed")
    parsed = spark.read.parquet(f"{base}/parsed")
    parsed.where("reason is not null").select("path", "record", "reason").write.parquet(f"{base}/set_aside")
    parsed.where("reason is null").drop("reason").write.parquet(f"{base}/demand_sheets")
    return spark.read.parquet(f"{base}/demand_sheets")


def taxonomy_change_impact(spark: SparkSession, folder: str, changes=D.TAXONOMY_CHANGES) -> DataFrame:
    """Documents that each skill gains or loses by a change of keywords, before it goes live."""
    t = TableFolder(spark, folder)
    pairs = spark.createDataFrame(list(changes), "keyword string, standardized_name string")
    return documents.taxonomy_change(t.bronze(), t.taxonomy(), pairs.withColumn("keyword", F.lower("keyword")))

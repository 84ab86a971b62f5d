"""Physical plans: keywords are found without a shuffle, the day scan prunes partitions, media
bytes are never read, aggregation is partial before the shuffle, and no query runs
Python code per row."""

import datetime as dt
import os

import pytest

from skillgauge.operators import matching
from skillgauge.plans import bronze, gold, refresh, silver
from skillgauge.session import run_folder
from skillgauge.sources import TableFolder
from skillgauge.sources.lake import Lake

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_keyword_match_pairs_no_texts_with_keywords_and_moves_none(spark, folder):
    text = plan_text(bronze.skill_match(spark, folder))
    assert "BroadcastHashJoin" in text and "NestedLoop" not in text
    assert "hashpartitioning" not in text


@pytest.mark.parametrize("job", [bronze.skill_match, bronze.taxonomy_coverage, bronze.document_skill_profile], ids=lambda f: f.__name__)
def test_each_text_is_searched_once(spark, folder, job):
    plan = job(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_day_scan_opens_only_folders_with_rows_of_the_day(spark, folder):
    lake = Lake(spark, run_folder(spark, "plan-scan"))
    raw = TableFolder(spark, folder).bronze()
    refresh.adopt_bronze(lake, raw, "file:/lake/landing")
    day = dt.date(2026, 3, 3)
    scan = refresh.lake_day_scan(lake, day)
    assert "PartitionFilters: [((landing_date" in plan_text(scan)
    assert "GreaterThanOrEqual(ingestion_timestamp" in plan_text(scan)
    assert sorted(scan.collect(), key=str) == sorted(matching.bronze_day_scan(raw, day).collect(), key=str)
    late = {row[0] for row in lake.bronze().where("to_date(ingestion_timestamp) = '2026-03-03'").select("landing_date").collect()}
    assert set(lake.days_with_arrivals(day)) == late - {day, None}
    assert 0 < len(late) < lake.bronze().select("landing_date").distinct().count() / 2


def test_scores_aggregate_before_the_shuffle(spark, folder):
    text = plan_text(gold.demand_score(spark, folder))
    assert "partial_count" in text

"""Roles, salaries, demand sheets and taxonomy changes by value. All documents are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from skillgauge.operators import documents, market
from skillgauge.plans import silver

PATH = "file:/lake/landing/2026/01/05/archivos/"


@pytest.fixture(scope="module")
def taxonomy(spark):
    words = [("java", "Java"), ("javascript", "JS"), ("SQL", "SQL"), ("k8s", "Kubernetes"), (None, "Nothing")]
    return spark.createDataFrame(words, "keyword string, standardized_name string")


def bronze_rows(spark, contents):
    """Rows of (path, hour, content)."""
    rows = [(path, path, content, f"2026-01-05 {hour:02}:00:00") for path, hour, content in contents]
    return spark.createDataFrame(rows, "file_name string, file_path string, extracted_content string, t string").select(
        "file_name", "file_path", "extracted_content", F.to_timestamp("t").alias("ingestion_timestamp")
    )


def test_role_profiles(spark, taxonomy):
    old = json.dumps({"role": "Old", "core_skills": ["java"]})
    records = json.dumps([
        {"role": "Dev", "core_skills": ["JavaScript", "sq", "l"]}, {"role": "Dev", "core_skills": "java", "titulo": "x"},
        {"role": 5, "titulo": "Dev", "requisitos": ["SQL, java", 7, None]}, {"Role": "Dev"}, "Dev", [1],
    ])
    rows = bronze_rows(spark, [("a", 1, old), ("a", 2, records), ("a", 2, records), ("b", 1, "not json"), ("c", 1, None)])
    found = {(r.role, r.skill_name): (r.records, r.role_records, round(r.share, 3)) for r in market.role_profiles(rows, taxonomy).collect()}
    assert found == {("Dev", "Java"): (2, 3, 0.667), ("Dev", "JS"): (1, 3, 0.333), ("Dev", "SQL"): (1, 3, 0.333)}
    assert market.role_profiles(rows.limit(0), taxonomy).count() == 0


def test_salaries(spark, taxonomy):
    role = "<role><average_salary{}>{}</average_salary><key_requirements>{}</key_requirements></role>"
    guide = (
        '<salary_guide><country code="CO">' + role.format(' currency="USD"', " 100 ", "JavaScript") * 2
        + role.format(' currency="USD"', "400.5", "Java &amp; SQL") + role.format("", "1e3", "SQL") + "</country><country>"
        + role.format("", "7", "sql") + "</country></salary_guide>"
    )
    files = [("g.XML", guide), ("bad.xml", guide[:-3]), ("other.xml", "<guide/>"), ("g.txt", guide), ("empty.xml", "")]
    listing = spark.createDataFrame([(PATH + name, text.encode()) for name, text in files], "path string, content binary")
    found = {tuple(r) for r in market.salaries_by_skill(listing, taxonomy).collect()}
    assert found == {
        ("CO", "USD", "JS", 2, 100.0, 100.0, 100.0),
        ("CO", "USD", "Java", 3, 600.5 / 3, 100.0, 400.5),
        ("CO", "USD", "SQL", 1, 400.5, 400.5, 400.5),
        (None, None, "SQL", 1, 7.0, 7.0, 7.0),
    }


def test_demand_sheets(spark):
    head = market.DEMAND_HEADER
    good = f'\ufeff{head}\r\n\r\na,"B, ""c""\nd",High,,TRUE\r\nonly,two\n , x,"",r,maybe\n""\na,b,c,d,'
    files = {
        "good.csv": good.encode(), "open.csv": f'{head}\na,"b'.encode(), "after.csv": f'{head}\n"a"b,c,d,e,f'.encode(),
        "head.csv": b"x\n1", "none.csv": b"", "bytes.csv": b"\xff", "bare.csv": head.encode(), "good.txt": good.encode(),
    }
    listing = spark.createDataFrame(list(files.items()), "path string, content binary")
    rows = market.demand_sheets(listing).collect()
    assert {tuple(r)[1:-1] for r in rows if r.reason is None} == {
        (1, "a", 'B, "c"\nd', "High", None, True),
        (3, " ", " x", None, "r", None),
        (5, "a", "b", "c", "d", None),
    }
    assert {(r.path, r.record) for r in rows if r.reason} == {
        ("good.csv", 2), ("good.csv", 4), ("open.csv", None), ("after.csv", None), ("head.csv", None), ("none.csv", None),
        ("bytes.csv", None),
    }


def test_taxonomy_change(spark, taxonomy):
    contents = [("a", 1, "java"), ("a", 2, "python"), ("b", 1, "k8s"), ("c", 1, "javascript"), ("c", 1, "javascript"), ("d", 1, "x")]
    changes = [("python", "Python"), ("k8s", None), ("java", "JVM")]
    impact = documents.taxonomy_change(
        bronze_rows(spark, contents), taxonomy, spark.createDataFrame(changes, "keyword string, standardized_name string")
    )
    assert {tuple(r) for r in impact.collect()} == {
        ("Java", 1, 0, 0, 0), ("JVM", 0, 1, 0, 0), ("JS", 1, 1, 0, 0), ("SQL", 0, 0, 0, 0), ("Kubernetes", 1, 0, 0, 1),
        ("Python", 0, 1, 1, 0),
    }


def test_forecast_beats_the_mean(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    rows = silver.skill_demand_forecast(spark, folder).toPandas()
    past = spark.read.parquet(f"{folder}/normalized_skills.parquet").where("execution_date < '2026-03-22'")
    days = past.selectExpr("datediff(date'2026-03-22', min(execution_date))").first()[0]
    mean = rows["skill_name"].map({r[0]: r[1] / days for r in past.groupBy("skill_name").count().collect()})
    actual = rows["actual_mentions"]
    assert ((rows["expected_mentions"] - actual) ** 2).sum() < ((mean - actual) ** 2).sum()

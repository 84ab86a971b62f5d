"""The business demand join by value, and JSON payloads of any size. All rows are made up."""

import json

from pyspark.sql import functions as F

from skillgauge.functions.payload import is_single_json, json_or_wrapped, search_text_of
from skillgauge.operators import bronze_json
from skillgauge.operators.modeling import gold_with_demand


def test_demand_by_skill_and_level(spark):
    gold = spark.createDataFrame(
        [("React", "Junior", 5, 3), ("PostgreSQL", "Senior", 4, 2), ("SQL", "Senior", 9, 5), ("Kubernetes", "Arquitecto", 1, 1),
         ("Kubernetes", "Junior", 2, 1), (" Cobol", "Senior", 1, 1)],
        "skill_name string, seniority_level string, frequency long, demand_score_1_to_5 long",
    )
    taxonomy = spark.createDataFrame(
        [("react", "React"), ("sql", "SQL"), ("postgresql", "PostgreSQL"), ("k8s", "Kubernetes"), ("kubernetes", "Kubernetes")],
        "keyword string, standardized_name string",
    )
    trends = spark.createDataFrame(
        [("React 19", "medium", "", None), ("PostgreSQL", "High", "Senior DBA", True), ("K8s", "Low", "Cloud Architect, ,", False),
         ("kubernetes", "VERY HIGH", "Software Architect", None), ("COBOL ", "unknown", "Banker", False), (None, "High", "", True)],
        "skill_name string, demand_level string, related_roles string, emerging_trend boolean",
    )
    found = {(r.skill_name, r.seniority_level): (r.demand_level, r.emerging_trend) for r in gold_with_demand(gold, trends, taxonomy).collect()}
    assert found == {
        ("React", "Junior"): ("Medium", None),
        ("PostgreSQL", "Senior"): ("High", True),
        ("SQL", "Senior"): (None, None),
        ("Kubernetes", "Arquitecto"): ("Very High", False),
        ("Kubernetes", "Junior"): (None, None),
        (" Cobol", "Senior"): (None, False),
    }


def test_large_and_strict_payloads(spark):
    digits = "1234567890" * 5
    texts = [f'{{"n": {digits}}}', '{"a": 1}\n{"a": 2}', "{'a': 1}", "[NaN]", "", '"x" y', "[1, 2]", "null", '{"A": "\\u00c9"}', None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, text string")
    found = rows.select("n", is_single_json(F.col("text")).alias("valid"), json_or_wrapped(F.col("text")).alias("kept")).collect()
    assert {r.n for r in found if r.valid} == {0, 6, 7, 8}
    assert found[0].kept == texts[0] and json.loads(found[1].kept) == {"raw_text": texts[1]}
    assert json.loads(rows.where("n = 8").select(search_text_of(F.col("text"))).first()[0]) == {"a": "é"}
    large = spark.range(1).select(F.concat(F.lit('{"Text": "'), F.repeat(F.lit("Ab"), 15_000_000), F.lit('"}')).alias("text"))
    one = large.select(
        is_single_json(F.col("text")).alias("valid"), F.substring(search_text_of(F.col("text")), 1, 12).alias("start")
    ).first()
    assert one.valid and one.start.replace(" ", "") in ('{"text":"aba', '{"text":"ab')


def test_capital_sigma_is_lowered_by_its_own_string(spark):
    texts = ["a\nΣ", "ΑΣ\tΣΑΣ", 'Σ"Σ', "x\\Σ", "\u0001ΑΣ\u0002Σ", "ΑΣ"]
    payloads = texts + [json.dumps({f"K{text}": [text]}) for text in texts]
    rows = spark.createDataFrame(list(enumerate(payloads)), "n int, text string")
    found = [row[0] for row in rows.orderBy("n").select(search_text_of(F.col("text"))).collect()]
    assert [json.loads(text) for text in found[: len(texts)]] == [{"raw_text": text.lower()} for text in texts]
    assert [json.loads(text) for text in found[len(texts) :]] == [{f"K{text}".lower(): [text.lower()]} for text in texts]


def test_postings_with_very_long_strings(spark):
    """A posting of 25 million characters is searched, queried, profiled and counted like others."""
    text = F.concat(F.lit('[{"titulo": "\\u00c9lan Senior", "nivel": 3, "requisitos": ["Java"], "notas": "'),
                    F.repeat(F.lit("Xy"), 12_500_000), F.lit('"}]'))
    bronze = spark.range(1).select(
        F.lit("p.json").alias("file_name"), F.lit("file:/p.json").alias("file_path"), text.alias("extracted_content"),
        F.timestamp_seconds(F.lit(0)).alias("ingestion_timestamp"),
    )
    found = bronze_json.postings(bronze).first()
    assert (found.titulo, found.nivel, found.requisitos) == ("Élan Senior", None, ["Java"])
    fields = {row.field for row in bronze_json.field_profile(bronze).collect()}
    assert fields == {"[].titulo", "[].nivel", "[].requisitos", "[].notas"}
    searched = bronze.select(search_text_of(F.col("extracted_content")).alias("text"))
    assert searched.where("contains(text, 'élan senior')").count() == 1

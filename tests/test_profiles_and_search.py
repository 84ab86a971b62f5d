"""Levels that roles state, technology stacks, document search and trends, against plain loops
over whole tables."""

import math
import os
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from skillgauge.operators import market, search, stacks
from skillgauge.plans import market as jobs
from tests import bruteforce as brute


def rows_of(spark, folder, name):
    return [row.asDict() for row in spark.read.parquet(f"{folder}/{name}.parquet").collect()]


def latest_payloads(spark, folder):
    """Payload of each path's latest row; among ties the greatest, NULL being the least."""
    latest = {}
    for row in rows_of(spark, folder, "raw_transcriptions"):
        content = row["extracted_content"]
        rank = (row["ingestion_timestamp"], content is not None, (content or "").encode())
        latest[row["file_path"]] = max(latest.get(row["file_path"], rank), rank)
    return {path: content.decode() if filled else None for path, (_, filled, content) in latest.items()}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_level_placements(spark, folder):
    keywords = brute.taxonomy_load(rows_of(spark, folder, "skills_taxonomy"))
    records, mentions = Counter(), Counter()
    for payload in latest_payloads(spark, folder).values():
        ok, value = brute.parse_single(payload)
        for record in value if isinstance(value, list) else [value]:
            if not ok or not isinstance(record, dict):
                continue
            fields = [pair for pair in market.ROLE_FIELDS if isinstance(record.get(pair[0]), str)]
            if not fields:
                continue
            role, listed = record[fields[0][0]].lower(), record.get(fields[0][1])
            stated = next(
                (level for word, level in [("senior", "Senior"), ("architect", "Arquitecto"), ("arquitect", "Arquitecto"),
                                           ("junior", "Junior")] if word in role), None)
            place = stated, brute.seniority(brute.search_text(payload))
            items = [item for item in listed if isinstance(item, str)] if isinstance(listed, list) else []
            records[place] += 1
            mentions[place] += len({name for item in items for _, name in brute.matches(item.lower(), keywords)})
    stating = Counter()
    for (stated, _), n in records.items():
        stating[stated] += n
    found = {(r.stated_level, r.file_level): (r.records, r.skill_mentions, r.share) for r in jobs.level_placement_audit(spark, folder).collect()}
    assert found == {place: (n, mentions[place], n / stating[place[0]]) for place, n in records.items()}


def expected_stacks(documents, min_share, min_documents):
    """All sets of three or more skills by brute force, from the skills of every document."""
    counts = Counter()
    for skills in documents:
        for size in range(1, len(skills) + 1):
            counts.update(combinations(sorted(skills), size))
    total, names = len(documents), {name for skills in documents for name in skills}
    found = {}
    for stack, n in counts.items():
        if len(stack) < 3 or n < min_documents or n / total < min_share:
            continue
        if any(counts[tuple(sorted({*stack, name}))] == n for name in names - set(stack)):
            continue
        found[stack] = n, n / total, n / total / math.prod(counts[(name,)] / total for name in stack)
    return found


def test_technology_stacks(spark, folder):
    keywords = brute.taxonomy_load(rows_of(spark, folder, "skills_taxonomy"))
    texts = [brute.search_text(payload) for payload in latest_payloads(spark, folder).values()]
    documents = [{name for _, name in brute.matches(text, keywords)} for text in texts]
    found = {tuple(r.skills): (r.documents, r.share, r.lift) for r in jobs.technology_stacks(spark, folder).collect()}
    expected = expected_stacks(documents, 0.01, 5)
    assert expected and found.keys() == expected.keys()
    for stack, values in expected.items():
        assert found[stack] == pytest.approx(values)


def test_stacks_of_few_documents(spark):
    schema = "file_name string, file_path string, extracted_content string, ingestion_timestamp timestamp"
    bronze = spark.range(4).select(
        F.lit("n").alias("file_name"), F.col("id").cast("string").alias("file_path"),
        F.when(F.col("id") < 2, "a b c d").otherwise("a b").alias("extracted_content"),
        F.timestamp_seconds(F.lit(0)).alias("ingestion_timestamp"),
    )
    taxonomy = spark.createDataFrame([(k, k.upper()) for k in "bcd"], "keyword string, standardized_name string")
    found = stacks.technology_stacks(bronze, taxonomy, 0.5, 2).collect()
    assert [tuple(r) for r in found] == [(["B", "C", "D"], 2, 0.5, 2.0)]
    assert stacks.technology_stacks(bronze, taxonomy, 0.5, 3).count() == 0
    assert stacks.technology_stacks(spark.createDataFrame([], schema), taxonomy, 0.0, 0).count() == 0


def terms(text):
    """Terms of a text, repeats included."""
    runs = "".join(c if brute.is_term_char(c) else " " for c in text.lower()).split()
    return [run for run in runs if len(run) >= 2]


def test_document_search(spark, folder):
    queries = ("microservicios kafka", "KAFKA banca banca", "zzzz", "")
    documents = {
        path: Counter(term for text in brute.string_values(brute.payload_value(payload)) for term in terms(text))
        for path, payload in latest_payloads(spark, folder).items()
    }
    lengths = {path: sum(counts.values()) for path, counts in documents.items()}
    mean = sum(lengths.values()) / len(lengths)
    expected = []
    for query in queries:
        scores = defaultdict(float)
        for term in set(terms(query)):
            holders = [path for path, counts in documents.items() if counts[term]]
            rarity = math.log(1 + (len(documents) - len(holders) + 0.5) / (len(holders) + 0.5))
            for path in holders:
                often = documents[path][term]
                scores[path] += rarity * 2.2 * often / (often + 1.2 * (0.25 + 0.75 * lengths[path] / mean))
        best = sorted((-round(score, 6), path) for path, score in scores.items())[:20]
        expected += [(query, place, path, -score) for place, (score, path) in enumerate(best, 1)]
    found = jobs.document_search(spark, folder, queries, 20).orderBy("query", "position").collect()
    assert expected and [tuple(r)[:3] for r in found] == [row[:3] for row in sorted(expected)]
    assert [r.score for r in found] == pytest.approx([row[3] for row in sorted(expected)], abs=2e-6)


def test_search_in_an_empty_table(spark, tmp_path):
    schema = "file_name string, file_path string, extracted_content string, ingestion_timestamp timestamp"
    search.store_index(spark.createDataFrame([], schema), f"file:{tmp_path}/index")
    assert search.search(spark, f"file:{tmp_path}/index", ["kafka"], 5).count() == 0


def test_emerging_trends(spark):
    """Made-up reports and a demand sheet."""
    day = "file:/lake/landing/2026/01/{}/archivos/"
    sheet = f"{market.DEMAND_HEADER}\nx,Kafka,High,,true\nx,SQL,High,,false\nx,,High,,true"
    files = {
        day.format("05") + "a.json": '{"tech_trends": ["JavaScript", {"trend": "sql"}, {"trend": 1}, 5, ["sql"]], "_trends": "sql"}',
        day.format("06") + "b.json": '[{"x_trends": ["java", "java"]}, ["kafka"], {"x_Trends": ["kafka"]}]',
        day.format("07") + "c.json": '{"x_trends": ["kafka"]} {}',
        day.format("08") + "d.txt": '{"x_trends": ["kafka"]}',
        day.format("09").replace("/01/", "/02/") + "e.csv": sheet,
    }
    listing = spark.createDataFrame([(path, text.encode()) for path, text in files.items()], "path string, content binary")
    names = [("java", "Java"), ("javascript", "JS"), ("sql", "SQL"), ("kafka", "Kafka")]
    taxonomy = spark.createDataFrame(names, "keyword string, standardized_name string")
    silver = spark.createDataFrame(
        [("Java", "2026-01-31"), ("Java", "2026-01-31"), ("Java", "2026-02-01"), ("kafka", "2026-02-01")], "skill_name string, day string"
    ).select("skill_name", F.to_date("day").alias("execution_date"))
    found = market.emerging_trends(listing, taxonomy, silver, "file:/lake/landing")
    assert {(r.skill_name, str(r.month), r.trend_files, r.mentions) for r in found.collect()} == {
        ("Java", "2026-01-01", 2, 2), ("JS", "2026-01-01", 1, 0), ("SQL", "2026-01-01", 1, 0), ("Kafka", "2026-02-01", 1, 0),
    }

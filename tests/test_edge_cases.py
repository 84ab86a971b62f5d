"""Small hand-built inputs for the rules that real tables rarely exercise. Every file
name, path and payload below is made up for the test."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from skillgauge.functions.paths import bronze_day_of, file_extension, landing_day_of
from skillgauge.operators import ingest, matching, reports, scoring
from skillgauge.schemas import BRONZE, LANDING, SILVER, TAXONOMY

TS = dt.datetime(2026, 3, 3, 6, 0)
DAY = dt.date(2026, 3, 3)
ROOT = "file:/lake/landing"


@pytest.fixture(scope="module")
def taxonomy(spark):
    rows = [
        ("java", "Java", "language", "java"),
        ("sql", "SQL", "language", "sql"),
        ("SQL", "SQL", "language", "sql"),
        ("spring boot", "Spring Boot", "framework", "java"),
        ("docker", "Docker", "platform", None),
        ("kubernetes", "Kubernetes", "platform", None),
        ("k8s", "Kubernetes", "platform", None),
        ("kafka", "Apache Kafka", "platform", None),
        (None, "Nameless", None, None),
        ("python", None, None, None),
    ]
    return spark.createDataFrame(rows, TAXONOMY)


def bronze(spark, payloads, name="doc.txt"):
    rows = [(name, f"{ROOT}/2026/03/03/archivos/{name}", p, TS) for p in payloads]
    return spark.createDataFrame(rows, BRONZE)


def wrap(text):
    return json.dumps({"raw_text": text})


def matched(spark, taxonomy, payload):
    rows = matching.skill_match(bronze(spark, [payload]), taxonomy).collect()
    return sorted(r.skill_name for r in rows)


def test_no_word_boundaries(spark, taxonomy):
    assert matched(spark, taxonomy, wrap("JavaScript and NoSQL")) == ["Java", "SQL"]


def test_phrases_do_not_cross_lines(spark, taxonomy):
    assert matched(spark, taxonomy, wrap("spring\nboot")) == []


def test_json_keys_are_searched(spark, taxonomy):
    assert matched(spark, taxonomy, '{"docker": false, "experiencia": 5}') == ["Docker"]
    level = matching.with_seniority(matching.with_search_text(bronze(spark, ['{"docker": false, "experiencia": 5}'])))
    assert level.first().seniority_level == "Junior"


def test_repeated_mention_counts_once_and_synonyms_twice(spark, taxonomy):
    assert matched(spark, taxonomy, wrap("docker docker")) == ["Docker"]
    assert matched(spark, taxonomy, wrap("kubernetes k8s")) == ["Kubernetes", "Kubernetes"]


def test_null_payload_is_a_dead_letter(spark, taxonomy):
    dead = matching.dlq_no_skills(bronze(spark, [None]), taxonomy, DAY).collect()
    assert [(r.file_name, r.error_reason) for r in dead] == [("doc.txt", matching.NO_SKILLS_REASON)]


@pytest.mark.parametrize(
    "text,level",
    [
        ("junior senior architect java", "Senior"),
        ("junior java architecture", "Arquitecto"),
        ("java experiencia: 45", "Senior"),
        ("java experiencia: 6", "Junior"),
        ("Semi Senior developer", "Senior"),
    ],
)
def test_level_rules(spark, text, level):
    df = matching.with_seniority(matching.with_search_text(bronze(spark, [wrap(text)])))
    assert df.first().seniority_level == level


def test_taxonomy_case_duplicates_and_nulls(spark, taxonomy):
    loaded = {r.keyword: r.standardized_name for r in matching.taxonomy_load(taxonomy).collect()}
    assert loaded["sql"] == "SQL" and "SQL" not in loaded
    assert None not in loaded and "python" not in loaded


def test_empty_keyword_matches_everything(spark):
    tax = spark.createDataFrame([("", "Anything", None, None)], TAXONOMY)
    assert matched(spark, tax, wrap("nothing relevant")) == ["Anything"]


def test_matches_equal_a_substring_test(spark):
    """Nested, overlapping, empty and special keywords, made up at random."""
    random.seed(8)
    letters = ["a", "b", "ab", ".", "+", "\\", "(", "é", " ", "^", "]", "-", "\U0001f600"]
    keywords = {"".join(random.choices(letters, k=random.randrange(5))) for _ in range(150)} | {""}
    texts = ["".join(random.choices(letters, k=random.randrange(40))) for _ in range(60)] + ["", "zzz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "n int, search_text string")
    for chosen in (keywords, keywords - {""}, {"a"}, {""}, set()):
        tax = spark.createDataFrame([(word, f"<{word}>") for word in chosen], "keyword string, standardized_name string")
        expected = [(n, word, f"<{word}>") for n, text in enumerate(texts) for word in chosen if word in text]
        columns = ["n", "keyword", "standardized_name"]
        found = [tuple(row) for row in matching.match_keywords(docs, tax).select(columns).collect()]
        assert sorted(found) == sorted(expected)
        kept = [tuple(row) for row in matching.match_keywords(docs, tax, "left").select(columns).collect()]
        alone = [(n, None, None) for n in range(len(texts)) if n not in {row[0] for row in expected}]
        assert sorted(kept, key=str) == sorted(expected + alone, key=str)


def test_malformed_json_and_null_file_name(spark, taxonomy):
    rows = [(None, f"{ROOT}/2026/03/03/archivos/x.json", "{java", TS)]
    df = spark.createDataFrame(rows, BRONZE)
    assert [r.skill_name for r in matching.skill_match(df, taxonomy).collect()] == ["Java"]
    empty = spark.createDataFrame([(None, f"{ROOT}/2026/03/03/archivos/y", None, TS)], BRONZE)
    dead = matching.dlq_no_skills(empty, taxonomy, DAY).collect()
    assert dead[0].file_name == "UNKNOWN"
    strict = matching.dlq_errors(df, taxonomy, DAY).collect()
    assert strict[0].error_reason != matching.NO_SKILLS_REASON


def test_scores_step_at_eighths(spark):
    rows = []
    for i, freq in enumerate([1, 2, 6, 10, 14, 16]):
        rows += [("f", f"S{i}", "Senior", DAY, TS)] * freq
    gold = scoring.gold_skills_scoring(spark.createDataFrame(rows, SILVER))
    got = {r.skill_name: r.demand_score_1_to_5 for r in gold.collect()}
    assert [got[f"S{i}"] for i in range(6)] == [1, 2, 3, 4, 5, 5]


def test_learning_url_escapes_only_spaces(spark):
    rows = [("f", "Spring Boot", "Senior", DAY, TS), ("f", "C++", "Senior", DAY, TS)]
    gold = scoring.gold_skills_scoring(spark.createDataFrame(rows, SILVER)).collect()
    urls = {r.skill_name: r.learning_url for r in gold}
    assert urls["Spring Boot"].endswith("java+Spring+Boot")
    assert urls["C++"].endswith("java+C++")


def test_average_and_maximum_score(spark):
    rows = [("f", "Java", "Senior", DAY, TS)] * 2 + [("f", "Big", "Senior", DAY, TS)] * 8
    rows += [("f", "Java", "Junior", DAY, TS)]
    matrix = reports.skill_matrix(scoring.gold_skills_scoring(spark.createDataFrame(rows, SILVER)))
    java = [r for r in matrix.collect() if r.skill_name == "Java"][0]
    assert java.avg_score == 3.5 and java.max_score == 5


def test_top_level_tie_goes_to_smallest_name(spark):
    rows = [("f", "Java", "Senior", DAY, TS), ("f", "Java", "Junior", DAY, TS)]
    top = reports.top_seniority(scoring.gold_skills_scoring(spark.createDataFrame(rows, SILVER)))
    assert [tuple(r) for r in top.collect()] == [("Junior", 1)]


def test_date_filter_keeps_29_days_back_and_drops_30(spark):
    as_of = dt.date(2026, 4, 4)
    rows = [
        ("f", "Kept", "Senior", DAY, dt.datetime(2026, 3, 6, 10, 0)),
        ("f", "Dropped", "Senior", DAY, dt.datetime(2026, 3, 5, 23, 59)),
    ]
    gold = scoring.gold_skills_scoring(spark.createDataFrame(rows, SILVER))
    assert [r.skill_name for r in reports.filter_dates(gold, as_of, 30).collect()] == ["Kept"]


def test_extensions_and_days(spark):
    df = spark.createDataFrame(
        [("pdf",), ("a.tar.GZ",), ("name.",), (".DS_Store",)], "n string"
    ).select(file_extension(F.col("n")).alias("e"))
    assert [r.e for r in df.collect()] == ["", "gz", "", "ds_store"]
    paths = spark.createDataFrame(
        [
            (f"{ROOT}/2026/03/03/archivos/a/b.txt",),
            (f"{ROOT}/2026/3/3/archivos/b.txt",),
            (f"{ROOT}/2026/03/03/tmp/c.txt",),
            (f"{ROOT}/2026/02/30/archivos/d.txt",),
            (f"{ROOT}/2026/03/03/archivos/",),
            (f"{ROOT}/2026/03/03/archivos/2026/03/05/e.txt",),
        ],
        "p string",
    ).select(landing_day_of(F.col("p"), ROOT).alias("d"), bronze_day_of(F.col("p"), ROOT).alias("b"))
    got = [(r.d, r.b) for r in paths.collect()]
    assert got == [
        (DAY, DAY),
        (None, None),
        (None, DAY),
        (None, None),
        (None, DAY),
        (DAY, None),
    ]


def test_ingest_routes_and_failures(spark):
    files = [
        (f"{ROOT}/2026/03/03/archivos/kafka.PDF", b"%PDF-bytes"),
        (f"{ROOT}/2026/03/03/archivos/good.txt", "ok java".encode()),
        (f"{ROOT}/2026/03/03/archivos/bad.txt", b"\xff\xfe\x00"),
        (f"{ROOT}/2026/03/03/archivos/two.json", b'{"a": 1}\n{"b": 2}'),
        (f"{ROOT}/2026/03/03/archivos/bom.json", b'\xef\xbb\xbf{"a": 1}'),
        (f"{ROOT}/2026/03/03/archivos/empty.txt", b""),
    ]
    listing = spark.createDataFrame(
        [(p, TS, len(c), c) for p, c in files], LANDING
    ).withColumn("landing_date", F.lit(DAY))
    rows = {r.file_path.rsplit("/", 1)[1]: r.extracted_content for r in ingest.bronze_rows(listing, TS).collect()}
    assert set(rows) == {"kafka.PDF", "good.txt", "two.json", "bom.json", "empty.txt"}
    assert json.loads(rows["kafka.PDF"])["format"] == "pdf"
    assert json.loads(rows["two.json"]) == {"raw_text": '{"a": 1}\n{"b": 2}'}
    assert json.loads(rows["bom.json"]) == {"raw_text": '﻿{"a": 1}'}
    assert json.loads(rows["empty.txt"]) == {"raw_text": ""}
    failures = ingest.ingest_failures(listing).collect()
    assert [r.file.rsplit("/", 1)[1] for r in failures] == ["bad.txt"]
    summary = ingest.ingest_summary(listing).collect()[0]
    assert (summary.status, summary.processed_count, summary.failed_count) == ("error", 5, 1)


def test_bronze_partition_invariant_on_generated_paths(spark):
    """A path containing a day's 'YYYY/MM/DD' is filed under that day or under NULL, and
    a path filed under a day contains '/YYYY/MM/DD/' for it. The paths are generated."""
    import random
    import re

    rng = random.Random(7)
    pieces = ["2026", "03", "3", "07", "7", "12", "31", "2025", "archivos", "tmp", "a", "x.txt", "1", "0"]
    paths = []
    for _ in range(600):
        parts = [rng.choice(pieces) for _ in range(rng.randint(1, 7))]
        paths.append(ROOT + "/" + "/".join(parts))
    df = spark.createDataFrame([(p,) for p in paths], "p string").select(
        "p", bronze_day_of(F.col("p"), ROOT).alias("d")
    )
    token = re.compile(r"(?=(\d{4}/\d{2}/\d{2}))")
    for row in df.collect():
        mentioned = set()
        for t in token.findall(row.p):
            try:
                mentioned.add(dt.datetime.strptime(t, "%Y/%m/%d").date())
            except ValueError:
                pass
        if row.d is not None:
            assert f"/{row.d:%Y/%m/%d}/" in row.p
            assert mentioned <= {row.d}, row.p

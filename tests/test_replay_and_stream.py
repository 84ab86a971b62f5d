"""Dead letters tried again, and landing files streamed into Gold, with a stop midway. All
documents are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from skillgauge import schemas
from skillgauge.operators import ingest, matching, scoring
from skillgauge.plans import refresh
from skillgauge.session import run_folder
from skillgauge.sources.lake import Lake
from skillgauge.sources.landing import landing_files_all_days
from skillgauge.streaming import gold as stream_gold

ROOT = "file:/lake/landing"
NOW = dt.datetime(2026, 4, 5, 6)
FIRST, SECOND = dt.date(2026, 1, 5), dt.date(2026, 1, 6)


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame([("java", "Java"), ("sql", "SQL")], "keyword string, standardized_name string")


def at(day, hour=6):
    return dt.datetime.combine(day, dt.time(hour))


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=str)


def test_dead_letters_are_replayed_once(spark, taxonomy):
    lake = Lake(spark, run_folder(spark, "test-replay"))
    path = f"{ROOT}/2026/01/05/archivos/"
    bronze = [("a", path + "a", "java sql", at(SECOND)), ("b", path + "b", "cobol", at(FIRST)), ("c", path + "c", "java", at(FIRST))]
    silver = [("a", "Old", "Junior", FIRST, at(FIRST)), ("c", "Java", "Junior", FIRST, at(FIRST)), ("a", "Java", "Junior", SECOND, at(SECOND))]
    dead = [("a", "x", FIRST), ("a", "y", FIRST), ("b", "x", FIRST), ("gone", "x", FIRST), (None, "x", SECOND)]
    refresh.adopt_bronze(lake, spark.createDataFrame(bronze, schemas.BRONZE), ROOT)
    refresh.adopt_silver(lake, spark.createDataFrame(silver, schemas.SILVER))
    refresh.adopt_dlq(lake, spark.createDataFrame(dead, schemas.DLQ))
    for _ in range(2):
        refresh.replay_dead_letters(lake, taxonomy, NOW)
        redone = [("a", skill, "Junior", FIRST, NOW) for skill in ("Java", "SQL")]
        assert rows(refresh.silver_table(lake)) == sorted([*silver[1:], *redone], key=str)
        assert rows(lake.dlq()) == sorted([("b", matching.NO_SKILLS_REASON, FIRST), *dead[3:]], key=str)
        assert lake.daily_counts().agg(F.sum("mentions")).first()[0] == 4


@pytest.mark.parametrize("stop_at", ["refresh_gold", "refresh_day_counts"])
def test_streamed_files_count_once_despite_a_stop(spark, taxonomy, tmp_path, monkeypatch, stop_at):
    texts = ["senior java", "java sql", "cobol", "sql", "java"]
    files = [(f"{ROOT}/2026/01/0{5 + n % 2}/archivos/{n}.txt", NOW, len(t), t.encode()) for n, t in enumerate(texts)]
    files.append((f"{ROOT}/2026/01/05/archivos/bad.txt", NOW, 1, b"\xff"))
    listing = spark.createDataFrame(files, schemas.LANDING)
    lake = Lake(spark, run_folder(spark, "test-stream-gold"))
    loaded = ingest.bronze_rows(listing.where("path like '%/4.txt'"), NOW)
    old = spark.createDataFrame([("4.txt", "Java", "Junior", SECOND, NOW)] * 2, schemas.SILVER)
    refresh.adopt_bronze(lake, loaded, ROOT)
    refresh.adopt_silver(lake, old)
    for part in range(3):
        listing.where(F.substring("path", -5, 1).isin(*"012345"[2 * part : 2 * part + 2]) | (F.lit(part == 2) & F.col("path").endswith("bad.txt"))).coalesce(
            1
        ).write.mode("append").parquet(f"{tmp_path}/arrivals")
    stream = spark.readStream.schema(schemas.LANDING).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/arrivals")

    def run():
        stream_gold.start_landing_to_gold(stream, lake, taxonomy, ROOT, f"{tmp_path}/checkpoint").awaitTermination()

    whole, calls = getattr(refresh, stop_at), []

    def stopping(*args):
        calls.append(args)
        if len(calls) == 2:
            raise RuntimeError("stopped for the test")
        return whole(*args)

    monkeypatch.setattr(refresh, stop_at, stopping)
    with pytest.raises(Exception, match="stopped for the test"):
        run()
    run()
    run()
    fresh = ingest.bronze_rows(landing_files_all_days(listing, ROOT).where("path not like '%/4.txt'"), NOW)
    docs = matching.with_seniority(matching.with_search_text(fresh)).withColumn("execution_date", F.lit(SECOND))
    mentions = matching.dated_mentions(matching.match_keywords(docs, matching.taxonomy_load(taxonomy)), NOW)
    want = scoring.gold_skills_scoring(old.unionByName(mentions)).drop("processed_timestamp")
    assert rows(lake.gold().select(*want.columns)) == rows(want)
    assert lake.bronze().count() == 5 and lake.bronze().select("file_path").distinct().count() == 5
    assert [row.file_name for row in lake.dlq().collect()] == ["2.txt"]
    assert [row.file[-7:] for row in spark.read.parquet(lake.stream_failures_path).collect()] == ["bad.txt"]

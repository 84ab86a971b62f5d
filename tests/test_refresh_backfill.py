"""Refreshing a span of days at once against refreshing day after day. The files and rows are made up."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skillgauge import schemas
from skillgauge.plans import backfill, refresh
from skillgauge.session import run_folder
from skillgauge.sources.lake import Lake

ROOT = "file:/lake/landing"
FIRST, LAST = dt.date(2026, 1, 5), dt.date(2026, 1, 8)

FILES = {
    "2026/01/05/archivos/a.txt": b"senior java",
    "2026/01/05/archivos/2026/01/07/removed-later.txt": b"sql",
    "2026/01/07/archivos/2026/01/05/stays.txt": b"java",
    "2026/01/06/archivos/of-2026/01/08.txt": b"architect sql java",
    "2026/01/06/archivos/bytes.xls": b"\xff\xfe",
    "2026/01/06/archivos/nothing.md": b"hello",
    "2026/01/08/archivos/talk.mp4": b"",
    "2026/01/09/archivos/after.txt": b"java",
}
BRONZE = [
    (f"{ROOT}/2026/01/07/archivos/early.txt", "2026-01-05 10:00:00"),
    (f"{ROOT}/2026/01/05/archivos/gone.txt", "2026-01-06 10:00:00"),
    ("elsewhere/b.txt", "2026-01-06 23:59:59"),
    ("elsewhere/b.txt", "2026-01-06 23:59:59"),
    (f"{ROOT}/2026/01/02/archivos/late.txt", "2026-01-08 01:00:00"),
    (f"{ROOT}/2026/01/08/archivos/2026/01/05/x.txt", "2026-01-06 01:00:00"),
    (f"{ROOT}/2026/01/02/archivos/old.txt", "2026-01-02 01:00:00"),
]


@pytest.fixture(scope="module")
def listing(spark):
    rows = [(f"{ROOT}/{path}", dt.datetime(2026, 1, 9), len(content), content) for path, content in FILES.items()]
    return spark.createDataFrame(rows, schemas.LANDING)


@pytest.fixture(scope="module")
def taxonomy(spark):
    return spark.createDataFrame([("java", "Java"), ("sql", "SQL")], "keyword string, standardized_name string")


def new_lake(spark):
    lake = Lake(spark, run_folder(spark, "backfill-test"))
    bronze = spark.createDataFrame(BRONZE, "file_path string, time string").select(
        F.substring_index("file_path", "/", -1).alias("file_name"), "file_path",
        F.lit('{"raw_text": "sql"}').alias("extracted_content"), F.to_timestamp("time").alias("ingestion_timestamp"),
    )
    refresh.adopt_bronze(lake, bronze, ROOT)
    noon = dt.datetime(2026, 1, 2, 12)
    silver = [("s", "Java", "Junior", dt.date(2026, 1, day), noon) for day in (2, 6)]
    refresh.adopt_silver(lake, spark.createDataFrame(silver, schemas.SILVER))
    refresh.adopt_dlq(lake, spark.createDataFrame([("d", "made up", dt.date(2026, 1, 6))], schemas.DLQ))
    return lake


def contents(lake):
    tables = {
        "bronze": lake.bronze(), "silver": lake.silver(), "dlq": lake.dlq(), "gold": lake.gold(),
        "counts": lake.daily_counts(), "reports": lake.ingest_reports(),
    }
    return {name: Counter(tuple(row[c] for c in sorted(table.columns)) for row in table.collect()) for name, table in tables.items()}


@pytest.fixture(scope="module")
def day_after_day(spark, listing, taxonomy):
    """The tables after single runs, and what those runs did."""
    lake, log = new_lake(spark), []
    for number in range(4):
        day = FIRST + dt.timedelta(number)
        dead = lake.dlq().count()
        report = refresh.daily_refresh(lake, listing, taxonomy, ROOT, day, dt.datetime.combine(day, dt.time(6)))
        mentions = lake.silver().where(F.col("execution_date") == F.lit(day)).count()
        log.append((day, report.status, report.processed_count, report.failed_count, mentions, lake.dlq().count() - dead))
    return contents(lake), log


@pytest.mark.parametrize("days_at_once", [1, 3, 31])
def test_same_as_day_after_day(spark, listing, taxonomy, day_after_day, days_at_once):
    lake = new_lake(spark)
    log = backfill.refresh_days(lake, listing, taxonomy, ROOT, FIRST, LAST, days_at_once=days_at_once)
    assert sorted(tuple(row) for row in log.collect()) == day_after_day[1]
    assert contents(lake) == day_after_day[0]


def test_goes_on_after_stops(spark, listing, taxonomy, day_after_day, monkeypatch):
    lake = new_lake(spark)
    steps = [(refresh, "store_bronze_days"), (backfill, "replace_partitions"), (refresh, "refresh_day_counts"),
             (backfill, "drop_staging"), (refresh, "refresh_gold")]
    for module, step in steps:
        real = getattr(module, step)

        def stop(*args, real=real, **kwargs):
            real(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(module, step, stop)
            with pytest.raises(InterruptedError):
                backfill.refresh_days(lake, listing, taxonomy, ROOT, FIRST, LAST, days_at_once=3)
    for _ in range(2):
        log = backfill.refresh_days(lake, listing, taxonomy, ROOT, FIRST, LAST, days_at_once=3)
        assert sorted(tuple(row) for row in log.collect()) == day_after_day[1]
        assert contents(lake) == day_after_day[0]


def test_landing_files_are_read_once_for_all_blocks(spark, listing, taxonomy):
    looks = []
    for days_at_once in (1, 4):
        seen = spark.sparkContext.accumulator(0)

        @F.udf("string")
        def looked_at(path, seen=seen):
            seen.add(1)
            return path

        watched = listing.withColumn("path", looked_at("path"))
        backfill.refresh_days(new_lake(spark), watched, taxonomy, ROOT, FIRST, LAST, days_at_once=days_at_once)
        looks.append(seen.value)
    assert looks[0] == looks[1] > 0

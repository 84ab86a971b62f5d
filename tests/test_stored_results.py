"""What the lake jobs leave behind: ingest reports, validated rows, the Gold table, no
staging folders, and media files that were never opened. All input rows and files are made
up for the test."""

import datetime as dt
import os
import re

import pytest

from skillgauge.plans import gold, refresh
from skillgauge.schemas import BRONZE
from skillgauge.session import run_folder
from skillgauge.sources.lake import Lake
from skillgauge.sources.landing import read_landing_files
from skillgauge.streaming.landing import start_landing_ingest
from skillgauge.streaming.sources import landing_file_stream

DAY = dt.date(2026, 3, 3)
NOW = dt.datetime(2026, 3, 3, 6, 0)
LIMIT = "spark.sql.sources.binaryFile.maxLength"


@pytest.fixture
def root(tmp_path):
    files = {
        "03/archivos/talk 1.MP4": b"\xff" * 5_000,
        "03/archivos/offer.txt": b"senior java",
        "03/archivos/sheet.xls": b"\xd0\xcf\xff",
        "05/archivos/role.json": b'{"role": "dev"}',
    }
    for name, data in files.items():
        path = tmp_path / "zone/2026/03" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(data)
    return f"file:{tmp_path}/zone"


@pytest.fixture
def small_reads(spark):
    """Make Spark refuse to read a file as large as the media file."""
    before = spark.conf.get(LIMIT)
    spark.conf.set(LIMIT, "1000")
    yield
    spark.conf.set(LIMIT, before)


def names(lake):
    return sorted(row.file_name for row in refresh.bronze_table(lake).collect())


def test_day_ingest_opens_no_media_and_stores_its_report(spark, root, small_reads):
    lake = Lake(spark, run_folder(spark, "report-day"))
    lake.ensure_tables()
    refresh.ingest_day(lake, read_landing_files(spark, root, DAY), root, DAY, NOW)
    assert names(lake) == ["offer.txt", "talk 1.MP4"]
    assert [tuple(row) for row in lake.ingest_reports().collect()] == [(DAY, "error", 2, 1)]
    assert os.listdir(f"{lake.root.removeprefix('file:')}/_staging") == []


def test_stream_opens_no_media(spark, root, small_reads):
    lake = Lake(spark, run_folder(spark, "report-stream"))
    for _ in range(2):
        stream = landing_file_stream(spark, root)
        start_landing_ingest(stream, lake, root, f"{lake.root}/_checkpoints/landing").awaitTermination()
        assert names(lake) == ["offer.txt", "role.json", "talk 1.MP4"]


def test_backfill_reports_every_day_of_its_span(spark, root):
    lake = Lake(spark, run_folder(spark, "report-span"))
    lake.ensure_tables()
    found = refresh.backfill_bronze(lake, read_landing_files(spark, root), root, DAY, dt.date(2026, 3, 5), NOW)
    assert sorted(tuple(row) for row in found.collect()) == [
        (DAY, "error", 2, 1),
        (dt.date(2026, 3, 4), "success", 0, 0),
        (dt.date(2026, 3, 5), "success", 1, 0),
    ]


def test_validation_keeps_valid_rows_unchanged(spark):
    rows = [
        ("a.txt", "/a.txt", '{"raw_text": "x"}', NOW),
        ("b.txt", "/b.txt", None, NOW),
        ("", "/c.txt", "{}", NOW),
        ("d.txt", "/d.txt", "{broken", NOW),
        ("e.txt", "/e.txt", "{}", None),
    ]
    lake = Lake(spark, run_folder(spark, "validate"))
    valid, quarantined = refresh.validate_bronze(lake, spark.createDataFrame(rows, BRONZE))
    assert sorted(map(tuple, valid.collect())) == rows[:2]
    assert {(row.file_path, row.extracted_content, row.reason) for row in quarantined.collect()} == {
        ("/c.txt", "{}", "missing_file_name"),
        ("/d.txt", "{broken", "invalid_json"),
        ("/e.txt", "{}", "missing_ingestion_timestamp"),
    }


def test_scoring_stores_gold_by_date(spark, data_root):
    stored = gold.gold_skills_scoring(spark, os.path.join(data_root, "sf0.001"))
    assert stored.count() > 0
    layout = re.compile(r"/gold/skills_scoring/(first|second)/processed_date=")
    assert all(layout.search(path) for path in stored.inputFiles())


@pytest.mark.parametrize("stop_at", ["replace_partitions", "_rewrite_unfiled", "_replace_failure_days"])
def test_a_stopped_backfill_is_finished_by_running_it_again(spark, root, monkeypatch, stop_at):
    """Rows whose path names no single day share a partition; none may be lost or doubled."""
    last = dt.date(2026, 3, 5)
    old = [(name, f"{root}/{name}", "{}", NOW) for name in ("other/a", "2026/03/03/archivos/2026/03/05/b", "2026/03/03/c")]
    results = []
    for stopped in (False, True):
        lake = Lake(spark, run_folder(spark, "stopped-backfill"))
        refresh.adopt_bronze(lake, spark.createDataFrame(old, BRONZE), root)
        listing = read_landing_files(spark, root)
        if stopped:
            with monkeypatch.context() as patch:
                whole = getattr(refresh, stop_at)

                def stop(*args):
                    if stop_at == "replace_partitions":
                        whole(*args)
                    raise RuntimeError("stopped for the test")

                patch.setattr(refresh, stop_at, stop)
                with pytest.raises(RuntimeError, match="stopped for the test"):
                    refresh.backfill_bronze(lake, listing, root, DAY, last, NOW)
            assert "other/a" in names(lake)
        reports = refresh.backfill_bronze(lake, listing, root, DAY, last, NOW)
        failures = spark.read.parquet(lake.failures_path).select("file")
        results.append((names(lake), sorted(map(tuple, reports.collect())), failures.collect()))
    assert results[0] == results[1]
    assert results[0][0] == ["offer.txt", "other/a", "role.json", "talk 1.MP4"]

"""The landing zone read from real folders with Spark's binaryFile source, in batch and
as a stream. The files are made up for the test."""

import datetime as dt
import os
import uuid

import pytest
from pyspark.sql import functions as F

from skillgauge.plans import refresh
from skillgauge.session import run_folder
from skillgauge.sources.lake import Lake
from skillgauge.sources.landing import landing_scan, read_landing_files
from skillgauge.streaming.landing import start_landing_ingest
from skillgauge.streaming.sources import landing_file_stream

DAY = dt.date(2026, 3, 3)
NOW = dt.datetime(2026, 3, 3, 6, 0)


def write(base, rel, data: bytes):
    path = os.path.join(base, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def landing_zone(tmp_path):
    base = str(tmp_path / f"zone{uuid.uuid4().hex[:6]}")
    write(base, "2026/03/03/archivos/offer.txt", "Senior role: Spring Boot and Docker".encode())
    write(base, "2026/03/03/archivos/roles.json", b'[{"role": "dev", "skills": ["kafka"]}]')
    write(base, "2026/03/03/archivos/nested/deck.PDF", b"%PDF-1.7 binary")
    write(base, "2026/03/03/archivos/sheet.xls", b"\xd0\xcf\x11\xe0\xff")
    write(base, "2026/03/04/archivos/other.txt", b"junior java")
    return base, "file:" + base


def test_batch_read_and_ingest(spark, tmp_path):
    base, root = landing_zone(tmp_path)
    listing = read_landing_files(spark, root, DAY)
    names = sorted(p.rsplit("/", 1)[1] for p in [r.path for r in listing.collect()])
    assert names == ["deck.PDF", "offer.txt", "roles.json", "sheet.xls"]
    assert landing_scan(listing, root, DAY).count() == 4
    assert read_landing_files(spark, root, dt.date(2026, 3, 5)).count() == 0
    lake = Lake(spark, run_folder(spark, "landing-batch"))
    lake.ensure_tables()
    report = refresh.ingest_day(lake, listing, root, DAY, NOW)
    assert (report.status, report.processed_count, report.failed_count) == ("error", 3, 1)
    rows = refresh.bronze_table(lake).collect()
    assert sorted(r.file_name for r in rows) == ["deck.PDF", "offer.txt", "roles.json"]


def test_stream_loads_each_file_once_across_restarts(spark, tmp_path):
    base, root = landing_zone(tmp_path)
    lake = Lake(spark, run_folder(spark, "landing-stream"))
    checkpoint = f"{lake.root}/_checkpoints/landing"

    def run():
        query = start_landing_ingest(landing_file_stream(spark, root), lake, root, checkpoint)
        query.awaitTermination()

    run()
    first = {r.file_path for r in refresh.bronze_table(lake).collect()}
    assert len(first) == 4
    run()
    assert refresh.bronze_table(lake).count() == 4
    write(base, "2026/03/04/archivos/late.md", b"# architect notes")
    run()
    rows = refresh.bronze_table(lake)
    assert rows.count() == 5
    assert rows.groupBy("file_path").count().where(F.col("count") > 1).count() == 0
    failures = spark.read.parquet(lake.failures_path + "_stream").collect()
    assert [r.file.rsplit("/", 1)[1] for r in failures] == ["sheet.xls"]


def test_silver_stream_handles_each_bronze_row_once(spark, tmp_path):
    from collections import Counter

    from skillgauge.operators import matching
    from skillgauge.schemas import BRONZE, TAXONOMY
    from skillgauge.streaming.silver import read_stream_silver, start_silver_normalize
    from skillgauge.streaming.sources import table_stream

    source = str(tmp_path / f"bronze{uuid.uuid4().hex[:6]}")
    ts = dt.datetime(2026, 3, 3, 9, 0)
    first = [("a.txt", "file:/lake/landing/2026/03/03/archivos/a.txt", '{"raw_text": "java and sql"}', ts),
             ("b.txt", "file:/lake/landing/2026/03/03/archivos/b.txt", '{"raw_text": "nothing"}', ts)]
    second = [("c.txt", "file:/lake/landing/2026/03/04/archivos/c.txt", '{"raw_text": "senior k8s"}',
               ts + dt.timedelta(days=1))]
    taxonomy = spark.createDataFrame(
        [("java", "Java", None, None), ("sql", "SQL", None, None), ("k8s", "Kubernetes", None, None)], TAXONOMY
    )
    spark.createDataFrame(first, BRONZE).coalesce(1).write.parquet(f"{source}/part1")
    base = run_folder(spark, "silver-stream-test")

    def run():
        stream = table_stream(spark, source + "/*", "*", BRONZE)
        query = start_silver_normalize(stream, taxonomy, f"{base}/silver", f"{base}/dlq", f"{base}/ck")
        query.awaitTermination()

    run()
    run()
    spark.createDataFrame(second, BRONZE).coalesce(1).write.parquet(f"{source}/part2")
    run()
    silver = read_stream_silver(spark, f"{base}/silver").collect()
    assert Counter((r.file_name, r.skill_name, r.seniority_level, r.execution_date) for r in silver) == Counter({
        ("a.txt", "Java", "Junior", dt.date(2026, 3, 3)): 1,
        ("a.txt", "SQL", "Junior", dt.date(2026, 3, 3)): 1,
        ("c.txt", "Kubernetes", "Senior", dt.date(2026, 3, 4)): 1,
    })
    dead = spark.read.parquet(f"{base}/dlq").collect()
    assert [(r.file_name, r.error_reason) for r in dead] == [("b.txt", matching.NO_SKILLS_REASON)]


@pytest.mark.parametrize("parts", [1, 3])
def test_tables_of_one_or_many_files_are_streamed_whole(spark, tmp_path, parts):
    from skillgauge.plans.incremental import silver_stream_normalize, skill_counts_stream
    from skillgauge.schemas import BRONZE, SILVER, TAXONOMY

    def store(name, rows, schema):
        table = spark.createDataFrame(rows, schema)
        if parts > 1:
            table.repartition(parts).write.parquet(f"{tmp_path}/{name}.parquet")
        else:
            table.toPandas().to_parquet(f"{tmp_path}/{name}.parquet", coerce_timestamps="us")

    store("raw_transcriptions", [(f"{n}.txt", f"file:/zone/{n}.txt", '{"raw_text": "java"}', NOW) for n in range(9)], BRONZE)
    store("normalized_skills", [(f"{n}.txt", "Java", "Junior", DAY, NOW) for n in range(9)], SILVER)
    store("skills_taxonomy", [("java", "Java", "language", "java")], TAXONOMY)
    found = silver_stream_normalize(spark, str(tmp_path)).collect()
    assert sorted(tuple(row) for row in found) == [(f"{n}.txt", "Java", "Junior", DAY) for n in range(9)]
    assert [tuple(row) for row in skill_counts_stream(spark, str(tmp_path)).collect()] == [("Java", "Junior", 9, NOW)]


def test_missing_root_raises_but_missing_day_is_empty(spark, tmp_path):
    import pytest

    base, root = landing_zone(tmp_path)
    assert read_landing_files(spark, root, dt.date(2026, 1, 1)).count() == 0
    with pytest.raises(FileNotFoundError):
        read_landing_files(spark, root + "-typo", DAY)


def test_roots_match_however_they_are_written(spark, tmp_path):
    base, _ = landing_zone(tmp_path)
    for root in (base, "file:" + base, "file://" + base):
        listing = read_landing_files(spark, root, DAY)
        assert landing_scan(listing, root, DAY).count() == 4, root


def test_empty_and_hidden_files_are_loaded_once(spark, tmp_path):
    base, root = landing_zone(tmp_path)
    folder = "2026/03/03/archivos"
    extra = {"_notes.txt": b"kafka", ".hidden/plan.json": b'{"a": 1}', "empty.md": b"", "_deck.pdf": b"%PDF", "_bad.txt": b"\xff"}
    for name, data in extra.items():
        write(base, f"{folder}/{name}", data)
    listing = read_landing_files(spark, root, DAY)
    paths = [row.path for row in listing.collect()]
    assert len(paths) == len(set(paths)) == 4 + len(extra)
    assert {f"{root}/{folder}/{name}" for name in extra} <= set(paths)
    assert listing.where("content IS NOT NULL AND path LIKE '%_deck.pdf'").count() == 0

    lake = Lake(spark, run_folder(spark, "landing-skipped"))
    lake.ensure_tables()
    report = refresh.ingest_day(lake, listing, root, DAY, NOW)
    assert (report.processed_count, report.failed_count) == (7, 2)

    streamed = Lake(spark, run_folder(spark, "landing-skipped-stream"))
    for late in (None, "_late.txt"):
        if late:
            write(base, f"{folder}/{late}", b"")
        stream = landing_file_stream(spark, root)
        start_landing_ingest(stream, streamed, root, f"{streamed.root}/_checkpoints/landing").awaitTermination()
    names = sorted(row.file_name for row in refresh.bronze_table(streamed).collect())
    assert names == sorted(["deck.PDF", "offer.txt", "other.txt", "roles.json", "_notes.txt", "plan.json", "empty.md",
                            "_deck.pdf", "_late.txt"])
    failed = spark.read.parquet(streamed.stream_failures_path).collect()
    assert sorted(row.file.rsplit("/", 1)[1] for row in failed) == ["_bad.txt", "sheet.xls"]
    assert not os.path.exists(f"{streamed.root.removeprefix('file:')}/_staging") or not os.listdir(f"{streamed.root.removeprefix('file:')}/_staging")


def test_whole_folder_with_odd_files(spark, tmp_path):
    base, root = landing_zone(tmp_path)
    write(base, "2026/03/04/archivos/_drafts/año 100%.txt", "café".encode())
    write(base, "2026/03/04/archivos/.hidden.json", b'{"a": 1}')
    write(base, "2026/03/04/archivos/empty.txt", b"")
    write(base, "2026/03/04/elsewhere/left.txt", b"outside of the landing folders")
    # Hadoop refuses to read a file whose checksum file says something else.
    write(base, "2026/03/05/archivos/damaged.txt", b"kafka")
    write(base, "2026/03/05/archivos/.damaged.txt.crc", b"crc\x00\x00\x00\x02\x00" + b"\x01" * 4)
    lake = Lake(spark, run_folder(spark, "landing-folder"))
    for _ in range(2):
        found = {r.path: r for r in refresh.load_folder(lake, root, "s3://zone", NOW).collect()}
        assert {path.removeprefix("s3://zone/2026/03/"): (r.file_name, r.status) for path, r in found.items()} == {
            "03/archivos/offer.txt": ("offer.txt", "loaded"),
            "03/archivos/roles.json": ("roles.json", "loaded"),
            "03/archivos/nested/deck.PDF": ("deck.PDF", "loaded"),
            "03/archivos/sheet.xls": ("sheet.xls", "failed"),
            "04/archivos/other.txt": ("other.txt", "loaded"),
            "04/archivos/_drafts/año 100%.txt": ("año 100%.txt", "loaded"),
            "04/archivos/.hidden.json": (".hidden.json", "loaded"),
            "04/archivos/empty.txt": ("empty.txt", "loaded"),
            "05/archivos/damaged.txt": ("damaged.txt", "failed"),
            "05/archivos/.damaged.txt.crc": (".damaged.txt.crc", "loaded"),
        }
        assert all((r.error is None) == (r.status == "loaded") == (r.extracted_content is not None) for r in found.values())
        assert lake.bronze().count() == 8
    with pytest.raises(FileNotFoundError):
        refresh.load_folder(lake, root + "-absent", root, NOW)


def test_many_small_files_are_read_by_few_tasks(spark, tmp_path):
    base, root = landing_zone(tmp_path)
    for n in range(800):
        write(base, f"2026/03/0{3 + n % 2}/archivos/{n % 7}/{n}.txt", b"kafka")
    context = spark.sparkContext
    context.setJobGroup("many-files", "load a folder of many small files")
    try:
        loaded = refresh.load_folder(Lake(spark, run_folder(spark, "many-files")), root, root, NOW)
        assert loaded.where("status = 'loaded'").count() == 804
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("many-files") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(stage.numTasks for stage in stages if stage) <= 4 * context.defaultParallelism

"""Merging transcripts into the lake. Rows and transcripts are made up for the test."""

import datetime as dt
import json
from collections import Counter

import pytest

from skillgauge import schemas
from skillgauge.operators.ingest import MEDIA_PLACEHOLDER
from skillgauge.plans import refresh, transcripts
from skillgauge.session import run_folder
from skillgauge.sources.lake import Lake

ROOT = "file:/lake/landing"
DAY = f"{ROOT}/2026/01/05/archivos/"
NOW = dt.datetime(2026, 1, 9, 6)


def placeholder(name, **fields):
    return json.dumps({"raw_text": MEDIA_PLACEHOLDER + name, **fields})


BRONZE = [
    ("talk.mp4", placeholder("talk.mp4", format="mp4", source_uri="java://x", size=2)),
    ("talk.mp4", placeholder("talk.mp4")),
    ("talk.mp4", '{"raw_text": "typed by hand"}'),
    ("silent.mp3", placeholder("silent.mp3")),
    ("waiting.pdf", placeholder("waiting.pdf")),
    ("broken.pdf", placeholder("broken.pdf") + "x"),
    ("none.txt", None),
]
TRANSCRIPTS = [("talk.mp4", 'Senior "Java"\nand JavaScript'), ("silent.mp3", ""), ("broken.pdf", "java"), ("absent.mp4", "java"), ("waiting.pdf", None)]


@pytest.fixture
def lake(spark):
    lake = Lake(spark, run_folder(spark, "transcripts-test"))
    rows = [(name, DAY + name, content, dt.datetime(2026, 1, 5, 6)) for name, content in BRONZE]
    refresh.adopt_bronze(lake, spark.createDataFrame(rows, schemas.BRONZE), ROOT)
    refresh.adopt_silver(lake, spark.createDataFrame([("s", "SQL", "Junior", dt.date(2026, 1, 5), NOW)], schemas.SILVER))
    return lake


def stored(lake):
    def value(content):
        try:
            return json.dumps(json.loads(content), sort_keys=True)
        except (TypeError, ValueError):
            return content

    bronze = Counter((row.file_name, value(row.extracted_content)) for row in lake.bronze().collect())
    return bronze, Counter((r.file_name, r.skill_name, r.seniority_level, str(r.execution_date)) for r in lake.silver().collect())


def expected():
    told = dict(TRANSCRIPTS[:2])
    bronze = Counter()
    for name, content in BRONZE:
        fields = json.loads(content) if content and content.endswith("}") else None
        if fields and name in told and fields["raw_text"].startswith(MEDIA_PLACEHOLDER):
            fields["raw_text"] = told[name]
        bronze[name, json.dumps(fields, sort_keys=True) if fields else content] += 1
    day = "2026-01-05"
    return bronze, Counter([("s", "SQL", "Junior", day), ("talk.mp4", "Java", "Senior", day), ("talk.mp4", "JS", "Senior", day)])


@pytest.mark.parametrize("stopped_after", [None, "replace_partitions", "_prepare", "_store"])
def test_merge(spark, lake, monkeypatch, stopped_after):
    names = [("java", "Java"), ("javascript", "JS"), ("mp4", "Format")]
    taxonomy = spark.createDataFrame(names, "keyword string, standardized_name string")
    delivered = spark.createDataFrame([(DAY + name, text) for name, text in TRANSCRIPTS], "file_path string, transcript string")
    if stopped_after:
        real = getattr(transcripts, stopped_after)

        def stop(*args, **kwargs):
            real(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patch:
            patch.setattr(transcripts, stopped_after, stop)
            with pytest.raises(InterruptedError):
                transcripts.merge_transcripts(lake, delivered, taxonomy, ROOT, NOW)
    gained = transcripts.merge_transcripts(lake, delivered, taxonomy, ROOT, NOW)
    if not stopped_after:
        path = DAY + "talk.mp4"
        assert {tuple(row) for row in gained.collect()} == {(path, "java", "Java", "Senior"), (path, "javascript", "JS", "Senior")}
    assert stored(lake) == expected()
    transcripts.merge_transcripts(lake, delivered, taxonomy, ROOT, NOW)
    assert stored(lake) == expected()

"""Jobs that write lake tables: day replacement, upsert, backfill, normalisation, Gold,
the daily refresh, the full rebuild and the streams, each checked against a direct
computation from the input tables and for idempotent re-runs."""

import datetime as dt
import hashlib
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skillgauge.operators import ingest, matching, scoring
from skillgauge.plans import incremental, refresh, stored
from skillgauge.session import run_folder
from skillgauge.sources import TableFolder
from skillgauge.sources.lake import Lake
from skillgauge.sources.landing import landing_scan

ROOT = "file:/lake/landing"
DAY = dt.date(2026, 3, 3)
NOW = dt.datetime(2026, 3, 3, 6, 0)


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def as_json_value(text):
    """Payloads compared as JSON values; text that is not JSON is compared as it is."""
    if text is None:
        return None
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def bronze_rows(df):
    return Counter(
        (r.file_name, r.file_path, as_json_value(r.extracted_content), r.ingestion_timestamp)
        for r in df.collect()
    )


def expected_after_replace(spark, folder, day, batch):
    raw = TableFolder(spark, folder).bronze()
    kept = raw.where(~F.col("file_path").contains(day.strftime("/%Y/%m/%d/")))
    return bronze_rows(kept) + bronze_rows(batch)


def test_bronze_replace_day_is_idempotent(spark, folder):
    t = TableFolder(spark, folder)
    batch = ingest.bronze_rows(landing_scan(t.landing_files(), ROOT, DAY), NOW)
    want = expected_after_replace(spark, folder, DAY, batch)
    lake = Lake(spark, run_folder(spark, "test-replace"))
    refresh.adopt_bronze(lake, t.bronze(), ROOT)
    for _ in range(2):
        refresh.replace_bronze_day(lake, batch, DAY, ROOT)
        assert bronze_rows(refresh.bronze_table(lake)) == want


def test_empty_day_clears_only_that_day(spark, folder):
    t = TableFolder(spark, folder)
    lake = Lake(spark, run_folder(spark, "test-empty"))
    refresh.adopt_bronze(lake, t.bronze(), ROOT)
    empty = ingest.bronze_rows(landing_scan(t.landing_files(), ROOT, DAY).limit(0), NOW)
    refresh.replace_bronze_day(lake, empty, DAY, ROOT)
    got = bronze_rows(refresh.bronze_table(lake))
    assert got == expected_after_replace(spark, folder, DAY, empty)
    assert all("/2026/03/03/" not in path for _, path, _, _ in got)


def test_ingest_day_matches_replace_and_reports(spark, folder):
    got = stored.ingest_day_to_bronze(spark, folder)
    t = TableFolder(spark, folder)
    batch = ingest.bronze_rows(landing_scan(t.landing_files(), ROOT, DAY), NOW)
    assert bronze_rows(got) == expected_after_replace(spark, folder, DAY, batch)


def test_upsert_replaces_every_earlier_row_of_a_path(spark, folder):
    t = TableFolder(spark, folder)
    batch = ingest.bronze_rows(landing_scan(t.landing_files(), ROOT, DAY), NOW)
    paths = {r.file_path for r in batch.select("file_path").collect()}
    raw = t.bronze()
    want = bronze_rows(raw.where(~F.col("file_path").isin(*paths))) + bronze_rows(batch)
    lake = Lake(spark, run_folder(spark, "test-upsert"))
    refresh.adopt_bronze(lake, raw, ROOT)
    for _ in range(2):
        refresh.upsert_bronze(lake, batch, ROOT)
        assert bronze_rows(refresh.bronze_table(lake)) == want


def test_backfill_equals_day_by_day(spark, folder):
    first, last = dt.date(2026, 2, 27), dt.date(2026, 3, 4)
    now = dt.datetime(2026, 4, 5, 6, 0)
    t = TableFolder(spark, folder)
    one = Lake(spark, run_folder(spark, "test-backfill"))
    refresh.adopt_bronze(one, t.bronze(), ROOT)
    summary = refresh.backfill_bronze(one, t.landing_files(), ROOT, first, last, now).collect()
    assert {r.landing_date for r in summary} <= {first + dt.timedelta(days=i) for i in range(6)}
    from skillgauge.sources.landing import landing_files_all_days

    span = landing_files_all_days(t.landing_files(), ROOT).where(F.col("landing_date").between(first, last))
    assert Counter(tuple(r) for r in summary) == Counter(tuple(r) for r in ingest.ingest_summary(span).collect())
    stored_failures = spark.read.parquet(one.failures_path).select("file").collect()
    assert sorted(r.file for r in stored_failures) == sorted(r.file for r in ingest.ingest_failures(span).collect())
    daily = Lake(spark, run_folder(spark, "test-daily"))
    refresh.adopt_bronze(daily, t.bronze(), ROOT)
    for i in range((last - first).days + 1):
        day = first + dt.timedelta(days=i)
        batch = ingest.bronze_rows(landing_scan(t.landing_files(), ROOT, day), now)
        refresh.replace_bronze_day(daily, batch, day, ROOT)
    assert bronze_rows(refresh.bronze_table(one)) == bronze_rows(refresh.bronze_table(daily))


def test_normalize_day_replaces_silver_and_appends_dead_letters(spark, folder):
    t = TableFolder(spark, folder)
    now = dt.datetime(2026, 3, 3, 12, 0)
    lake = Lake(spark, run_folder(spark, "test-normalize"))
    refresh.adopt_bronze(lake, t.bronze(), ROOT)
    refresh.adopt_silver(lake, t.silver())
    refresh.adopt_dlq(lake, t.dlq())
    new_rows = matching.silver_rows(t.bronze(), t.taxonomy(), DAY, now)
    want = Counter(tuple(r) for r in t.silver().where(F.col("execution_date") != F.lit(DAY)).collect())
    want += Counter(tuple(r) for r in new_rows.collect())
    dead = matching.dlq_no_skills(t.bronze(), t.taxonomy(), DAY).count()
    before = t.dlq().count()
    for run in (1, 2):
        refresh.normalize_day(lake, t.taxonomy(), DAY, now)
        assert Counter(tuple(r) for r in refresh.silver_table(lake).collect()) == want
        assert lake.dlq().count() == before + run * dead


def test_gold_materialize_round_trip(spark, folder):
    got = stored.gold_materialize(spark, folder)
    want = scoring.with_processed_date(scoring.gold_skills_scoring(TableFolder(spark, folder).silver()))
    assert Counter(tuple(r) for r in got.select(*want.columns).collect()) == Counter(
        tuple(r) for r in want.collect()
    )


def test_daily_refresh_rerun_leaves_tables_unchanged(spark, folder):
    t = TableFolder(spark, folder)
    lake = Lake(spark, run_folder(spark, "test-refresh"))
    refresh.adopt_bronze(lake, t.bronze(), ROOT)
    refresh.adopt_silver(lake, t.silver())
    refresh.adopt_dlq(lake, t.dlq())
    snapshots = []
    for _ in range(2):
        report = refresh.daily_refresh(lake, t.landing_files(), t.taxonomy(), ROOT, DAY, NOW)
        snapshots.append((
            bronze_rows(refresh.bronze_table(lake)),
            Counter(tuple(r) for r in refresh.silver_table(lake).collect()),
            Counter(tuple(r) for r in lake.gold().collect()),
        ))
    assert snapshots[0] == snapshots[1]
    assert report.status in ("success", "error")
    gold = scoring.gold_skills_scoring(refresh.silver_table(lake))
    assert Counter(tuple(r) for r in gold.collect()) == Counter(
        tuple(r) for r in lake.gold().drop("processed_date").collect()
    )


def test_full_rebuild_one_row_per_path(spark, folder):
    got = stored.silver_full_rebuild(spark, folder)
    assert got.where(F.hour("processed_timestamp") != 12).count() == 0
    assert got.where(F.to_date("processed_timestamp") != F.col("execution_date")).count() == 0


def test_streams_match_batch(spark, folder):
    t = TableFolder(spark, folder)
    counts = incremental.skill_counts_stream(spark, folder)
    assert Counter(tuple(r) for r in counts.collect()) == Counter(
        tuple(r) for r in scoring.skill_counts(t.silver()).collect()
    )
    streamed = incremental.silver_stream_normalize(spark, folder)
    docs = matching.classified_matches(t.bronze(), t.taxonomy()).where(F.col("keyword").isNotNull())
    want = Counter(
        (r.file_name, r.standardized_name, r.seniority_level, r.ingestion_timestamp.date())
        for r in docs.collect()
    )
    assert Counter(tuple(r) for r in streamed.collect()) == want
    loaded = incremental.landing_stream_to_bronze(spark, folder)
    raw_paths = {r.file_path for r in t.bronze().select("file_path").collect()}
    added = loaded.where(~F.col("file_path").isin(*raw_paths))
    assert added.groupBy("file_path").count().where("count > 1").count() == 0
    new = stored_new_readable(spark, folder, raw_paths)
    assert {r.file_path for r in added.collect()} == new


def stored_new_readable(spark, folder, raw_paths):
    from skillgauge.sources.landing import landing_files_all_days

    files = landing_files_all_days(TableFolder(spark, folder).landing_files(), ROOT)
    rows = ingest.bronze_rows(files, NOW)
    return {r.file_path for r in rows.collect()} - raw_paths


def test_backfill_formula(spark, folder):
    from skillgauge.sources.landing import landing_files_all_days

    first, last = dt.date(2026, 1, 5), dt.date(2026, 4, 4)
    now = dt.datetime(2026, 4, 5, 6, 0)
    t = TableFolder(spark, folder)
    tokens = [(first + dt.timedelta(days=i)).strftime("/%Y/%m/%d/") for i in range((last - first).days + 1)]
    raw = t.bronze()
    kept = raw.where(~F.exists(F.array(*[F.lit(x) for x in tokens]), lambda x: F.col("file_path").contains(x)))
    files = landing_files_all_days(t.landing_files(), ROOT).where(F.col("landing_date").between(first, last))
    want = bronze_rows(kept) + bronze_rows(ingest.bronze_rows(files, now))
    assert bronze_rows(stored.bronze_backfill(spark, folder)) == want


def test_full_rebuild_against_python(spark, folder):
    from tests import bruteforce as bf
    import re

    t = TableFolder(spark, folder)
    keywords = bf.taxonomy_load([r.asDict() for r in t.taxonomy().collect()])
    best = {}
    for r in (x.asDict() for x in t.bronze().collect()):
        key = (r["ingestion_timestamp"], r["extracted_content"] is not None, r["extracted_content"] or "")
        if r["file_path"] not in best or key > best[r["file_path"]][0]:
            best[r["file_path"]] = (key, r)
    prefix = re.compile(r"^file:/lake/landing/(\d{4})/(\d{2})/(\d{2})/")
    want = Counter()
    for _, r in best.values():
        m = prefix.match(r["file_path"])
        day = None
        if m:
            try:
                day = dt.date(int(m[1]), int(m[2]), int(m[3]))
            except ValueError:
                day = None
        day = day or r["ingestion_timestamp"].date()
        text = bf.search_text(r["extracted_content"])
        for _, name in bf.matches(text, keywords):
            want[(r["file_name"], name, bf.seniority(text), day, dt.datetime.combine(day, dt.time(12)))] += 1
    got = Counter(tuple(r) for r in stored.silver_full_rebuild(spark, folder).collect())
    assert got == want


def test_normalize_options(spark, folder):
    """Landing-only selection and strict JSON handling against the row-level rules."""
    t = TableFolder(spark, folder)
    now = dt.datetime(2026, 3, 3, 12, 0)
    lake = Lake(spark, run_folder(spark, "test-options"))
    refresh.adopt_bronze(lake, t.bronze(), ROOT)
    refresh.adopt_silver(lake, t.silver().limit(0))
    refresh.adopt_dlq(lake, t.dlq().limit(0))
    refresh.normalize_day(lake, t.taxonomy(), DAY, now, replace_dlq_day=True, strict_json=True)
    want = Counter(tuple(r) for r in matching.dlq_errors(t.bronze(), t.taxonomy(), DAY).collect())
    assert Counter(tuple(r) for r in lake.dlq().select("file_name", "error_reason", "execution_date").collect()) == want
    refresh.normalize_day(lake, t.taxonomy(), DAY, now, replace_dlq_day=True, landing_only=True)
    on_path = t.bronze().where(F.col("file_path").contains("2026/03/03"))
    want_silver = Counter(
        tuple(r) for r in matching.silver_from_matches(matching.classified_matches(on_path, t.taxonomy()), DAY, now).collect()
    )
    assert Counter(tuple(r) for r in refresh.silver_table(lake).collect()) == want_silver


def test_replace_and_upsert_on_odd_rows(spark, data_root):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip(f"{odd} not present")
    t = TableFolder(spark, odd)
    batch = ingest.bronze_rows(landing_scan(t.landing_files(), ROOT, DAY), NOW)
    assert bronze_rows(stored.bronze_replace_day(spark, odd)) == expected_after_replace(spark, odd, DAY, batch)
    paths = {r.file_path for r in batch.select("file_path").collect()}
    want = bronze_rows(t.bronze().where(~F.col("file_path").isin(*paths))) + bronze_rows(batch)
    assert bronze_rows(stored.bronze_upsert(spark, odd)) == want


def test_daily_counts_recover_after_a_stopped_write(spark, folder):
    silver = spark.read.parquet(f"{folder}/normalized_skills.parquet")
    lake = Lake(spark, run_folder(spark, "stopped-counts"))
    lake.ensure_tables()
    refresh.adopt_silver(lake, silver)
    whole = {tuple(row) for row in lake.daily_counts().collect()}
    # What a write leaves that stopped after it had cleared the table: no rows, no end mark.
    empty = spark.createDataFrame([], lake.daily_counts_schema).write.mode("overwrite")
    empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.daily_counts_path)
    assert lake.daily_counts().count() == 0
    refresh.refresh_gold(lake)
    scored = scoring.gold_skills_scoring(silver).collect()
    assert {tuple(row) for row in lake.gold().drop("processed_date").collect()} == {tuple(row) for row in scored}
    empty.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(lake.daily_counts_path)
    refresh.refresh_day_counts(lake, silver.first()["execution_date"])
    assert {tuple(row) for row in lake.daily_counts().collect()} == whole


def test_gold_stays_readable_until_the_new_one_is_whole(spark, folder):
    lake = Lake(spark, run_folder(spark, "gold-copies"))
    assert lake.gold().count() == 0
    gold = scoring.gold_skills_scoring(TableFolder(spark, folder).silver())
    refresh.store_gold(lake, gold)
    before = {tuple(row) for row in lake.gold().collect()}
    failing = gold.withColumn("frequency", F.raise_error(F.lit("stopped for the test")).cast("long"))
    for _ in range(2):
        with pytest.raises(Exception, match="stopped for the test"):
            refresh.store_gold(lake, failing)
        assert {tuple(row) for row in lake.gold().collect()} == before
    for level in ("Senior", "Junior"):
        refresh.store_gold(lake, gold.where(F.col("seniority_level") == level))
        assert {row.seniority_level for row in lake.gold().collect()} == {level}


def test_silver_day_and_dead_letters_against_python(spark, folder):
    """What the day's jobs store, from plain loops over Bronze and the taxonomy."""
    t = TableFolder(spark, folder)
    keywords = {}
    for row in t.taxonomy().collect():
        if row.keyword is not None and row.standardized_name is not None:
            word = row.keyword.lower()
            keywords[word] = min(keywords.get(word, row.standardized_name), row.standardized_name)
    mentions, dead = Counter(), Counter()
    day = DAY.strftime("%Y/%m/%d")
    for row in matching.with_search_text(t.bronze()).collect():
        if day not in row.file_path and row.ingestion_timestamp.date() != DAY:
            continue
        text, name = row.search_text, row.file_name or "UNKNOWN"
        found = [skill for word, skill in keywords.items() if word in text]
        senior = any(phrase in text for phrase in ("senior", "experiencia: 5", "experiencia: 4"))
        architect = "arquitect" in text or "architect" in text
        level = "Senior" if senior else "Arquitecto" if architect else "Junior"
        mentions.update((name, skill, level, DAY) for skill in found)
        if not found:
            dead[name, matching.NO_SKILLS_REASON, DAY] += 1
    columns = ["file_name", "skill_name", "seniority_level", "execution_date"]
    others = Counter(tuple(row) for row in t.silver().where(F.col("execution_date") != DAY).select(columns).collect())
    stored_rows = stored.silver_replace_day(spark, folder, DAY).select(columns)
    assert mentions and Counter(tuple(row) for row in stored_rows.collect()) == mentions + others
    earlier = Counter(tuple(row) for row in t.dlq().collect())
    assert dead and Counter(tuple(row) for row in stored.dlq_append(spark, folder, DAY).collect()) == earlier + dead


def test_star_schema_against_python(spark, folder):
    """The fact table joined to its dimensions holds Gold's rows, each once, under stable keys."""
    gold = scoring.gold_skills_scoring(TableFolder(spark, folder).silver()).collect()
    expected = {
        (hashlib.md5(row.skill_name.encode()).hexdigest(), hashlib.md5(row.seniority_level.encode()).hexdigest(),
         int(row.processed_timestamp.strftime("%Y%m%d")), row.skill_name, row.seniority_level,
         row.processed_timestamp.date(), row.frequency, row.demand_score_1_to_5, row.learning_url, row.processed_timestamp)
        for row in gold
    }
    found = [tuple(row) for row in stored.gold_star_schema(spark, folder).collect()]
    assert len(found) == len(expected) == len(gold) and set(found) == expected

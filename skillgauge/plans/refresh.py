"""Lake jobs: load a landing day into Bronze, normalise a day into Silver and the
dead letters, rebuild Gold, and the daily refresh that runs them in order.

Every job is idempotent: a day's Bronze and Silver partitions are replaced, not appended
to, so running a day again with the same ``now`` leaves the tables unchanged (the
dead-letter table is the one append-only table, so a re-run repeats a day's dead
letters unless ``replace_dlq_day`` is set). Jobs assume a single writer per table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillgauge import schemas
from skillgauge.functions.levels import DEFAULT_LEVEL, DEFAULT_LEVEL_RULES
from skillgauge.functions.paths import ROUTE_MEDIA, bronze_day_of, file_name_of, path_day_token, prefix_day_of
from skillgauge.functions.payload import is_single_json
from skillgauge.operators import ingest, matching, quality, scoring
from skillgauge.sources.folder import list_landing_days, with_content
from skillgauge.sources.landing import landing_files_all_days, landing_scan
from skillgauge.sources.lake import (
    Lake,
    drop_staging,
    overwrite_partition,
    overwrite_table,
    partition_in,
    partition_path,
    path_exists,
    read_or_empty,
    replace_at_once,
    replace_partitions,
    require_filled,
    with_partition,
)

BRONZE_SORT = ("ingestion_timestamp", "file_path")


@dataclass
class IngestReport:
    """Outcome of loading landing files: 'success' or 'error' (some files failed; the
    good ones are still stored), files loaded and files set aside."""

    status: str
    processed_count: int
    failed_count: int


def _bronze_layout(rows: DataFrame, root: str) -> DataFrame:
    cols = schemas.BRONZE.fieldNames()
    return rows.select(*cols, bronze_day_of(F.col("file_path"), root).alias("landing_date"))


def adopt_bronze(lake: Lake, bronze: DataFrame, root: str) -> None:
    """Store an existing Bronze export in the lake layout (replacing the lake table):
    partitioned by path day, sorted by ingestion time inside each file so Parquet
    statistics skip row groups when a day's late ingestions are looked up."""
    rows = require_filled(_bronze_layout(bronze, root), schemas.BRONZE_REQUIRED, "bronze")
    lake.note_arrivals(rows)
    overwrite_table(rows, lake.bronze_path, Lake.BRONZE_PARTITION, BRONZE_SORT)


def adopt_silver(lake: Lake, silver: DataFrame) -> None:
    """Store an existing Silver export in the lake layout, with its daily counts."""
    rows = require_filled(silver.select(*schemas.SILVER.fieldNames()), schemas.SILVER_REQUIRED, "silver")
    overwrite_table(rows, lake.silver_path, Lake.SILVER_PARTITION)
    overwrite_table(scoring.daily_counts(silver), lake.daily_counts_path)


def rebuild_daily_counts(lake: Lake) -> None:
    """Recompute the daily counts from all of Silver (after a full Silver rewrite). The
    table has one row per day, skill and level, so it is small at any data size and is
    stored unpartitioned."""
    overwrite_table(scoring.daily_counts(lake.silver()), lake.daily_counts_path)


def refresh_day_counts(lake: Lake, *days: dt.date) -> None:
    """Replace the daily counts of ``days``, computed from those days' Silver partitions alone;
    a lake without whole daily counts (none yet, or a write that stopped before it marked
    its end) has them built from all of Silver instead. The small
    table is rewritten through a staging folder, since it is read while being replaced."""
    spark = lake.spark
    if not path_exists(spark, f"{lake.daily_counts_path}/_SUCCESS"):
        rebuild_daily_counts(lake)
        return
    replaced = partition_in(Lake.SILVER_PARTITION, days)
    fresh = scoring.daily_counts(lake.silver().where(replaced))
    kept = lake.daily_counts().where(~replaced)
    staging = _staging(lake, "daily-counts")
    kept.unionByName(fresh).write.mode("overwrite").parquet(staging)
    overwrite_table(spark.read.schema(lake.daily_counts_schema).parquet(staging), lake.daily_counts_path)
    drop_staging(spark, staging)


def adopt_dlq(lake: Lake, dlq: DataFrame) -> None:
    """Store an existing dead-letter export in the lake layout."""
    rows = require_filled(dlq.select(*schemas.DLQ.fieldNames()), schemas.DLQ_REQUIRED, "dlq")
    overwrite_table(rows, lake.dlq_path, Lake.DLQ_PARTITION)


def lake_day_scan(lake: Lake, day: dt.date, landing_only: bool = False) -> DataFrame:
    """The lake version of ``bronze_day_scan``: the same rows, read as the day's
    partition, the NULL partition, and rows ingested on the day in those other partitions
    that are known to hold some (``Lake.note_arrivals``). No other folder is opened;
    ``landing_only`` leaves the late rows out."""
    bronze = lake.bronze()
    part = F.col(Lake.BRONZE_PARTITION)
    own = matching.bronze_day_scan(
        bronze.where((part == F.lit(day)) | part.isNull()), day, landing_only
    )
    if landing_only:
        return own.select(*schemas.BRONZE.fieldNames())
    start = dt.datetime.combine(day, dt.time(0, 0))
    ts = F.col("ingestion_timestamp")
    late = bronze.where(partition_in(Lake.BRONZE_PARTITION, lake.days_with_arrivals(day))).where(
        (ts >= F.lit(start)) & (ts < F.lit(start + dt.timedelta(days=1)))
    )
    return own.unionByName(late).select(*schemas.BRONZE.fieldNames())


def _staging(lake: Lake, name: str) -> str:
    return f"{lake.root}/_staging/{name}-{uuid.uuid4().hex[:12]}"


def _rewrite_unfiled(lake: Lake, days: Sequence[dt.date], additions: DataFrame | None) -> None:
    """Bring the NULL partition up to date for replaced ``days``: drop its rows whose path
    contains '/YYYY/MM/DD/' for one of them and add the batch rows that belong to no
    single day. Only the NULL partition can hold such rows outside the days' own
    partitions. It is rewritten through a staging folder, since a folder cannot be
    overwritten while it is being read; when nothing changes it is left alone."""
    spark = lake.spark
    unfiled_path = partition_path(lake.bronze_path, Lake.BRONZE_PARTITION, None)
    tokens = F.array(*[F.lit(path_day_token(d)) for d in days])
    hit = F.exists(tokens, lambda t: F.col("file_path").contains(t))
    existing = None
    if path_exists(spark, unfiled_path):
        existing = spark.read.schema(schemas.BRONZE).parquet(unfiled_path)
    has_hits = existing is not None and existing.where(hit).limit(1).count() > 0
    has_additions = additions is not None and additions.limit(1).count() > 0
    if not has_hits and not has_additions:
        return
    parts = []
    if existing is not None:
        parts.append(existing.where(~hit))
    if has_additions:
        parts.append(additions.select(*schemas.BRONZE.fieldNames()))
    merged = parts[0]
    for extra in parts[1:]:
        merged = merged.unionByName(extra)
    staging = _staging(lake, "unfiled")
    merged.write.mode("overwrite").parquet(staging)
    # The old partition holds rows of many days, so it must outlive a write that stops.
    staged = spark.read.schema(schemas.BRONZE).parquet(staging)
    staged = staged.withColumn(Lake.BRONZE_PARTITION, F.lit(None).cast("date"))
    replace_partitions(staged, lake.bronze_path, Lake.BRONZE_PARTITION, [None], BRONZE_SORT)
    drop_staging(spark, staging)


def _write_days(lake: Lake, batch: DataFrame, days: Sequence[dt.date], root: str) -> int:
    """Replace ``days`` in Bronze with ``batch`` and return the number of rows written.
    The batch is staged once (so landing files are read and decoded once), then its
    single-day rows replace their days' partitions (days without rows are cleared) and
    the rest join the NULL partition."""
    spark = lake.spark
    rows = require_filled(_bronze_layout(batch, root), schemas.BRONZE_REQUIRED, "bronze")
    staging = _staging(lake, "batch")
    rows.write.mode("overwrite").parquet(staging)
    staged = spark.read.schema(lake.bronze_schema).parquet(staging)
    lake.note_arrivals(staged)
    part = F.col(Lake.BRONZE_PARTITION)
    replace_partitions(
        staged.where(part.isNotNull()), lake.bronze_path, Lake.BRONZE_PARTITION, days, BRONZE_SORT
    )
    _rewrite_unfiled(lake, days, staged.where(part.isNull()).drop(Lake.BRONZE_PARTITION))
    written = staged.count()
    drop_staging(spark, staging)
    return written


def replace_bronze_day(lake: Lake, batch: DataFrame, day: dt.date, root: str) -> None:
    """Replace one day in Bronze: every row whose path contains '/YYYY/MM/DD/' for the
    day is removed and the batch (that day's files) written in their place. An empty
    batch clears the day. Write errors are raised."""
    _write_days(lake, batch, [day], root)


def ingest_day(
    lake: Lake, listing: DataFrame, root: str, day: dt.date, now: dt.datetime
) -> IngestReport:
    """Load one landing day into Bronze, replacing the day, and store failed files.

    Lists the day's files at any depth under its ``archivos`` folder (directory markers
    skipped), catalogues media without reading their bytes, decodes the rest once (the
    decoded files are staged), sets aside files that are not valid UTF-8 and replaces
    the day's Bronze rows with the batch. The report's counts come from the staged files;
    it is also kept in the lake (``Lake.ingest_reports``).
    """
    spark = lake.spark
    staging = _staging(lake, "decoded")
    ingest.decode_files(landing_scan(listing, root, day)).write.mode("overwrite").parquet(staging)
    decoded = spark.read.parquet(staging)
    processed = _write_days(lake, ingest.bronze_rows_from_decoded(decoded, now), [day], root)
    failures = ingest.failures_from_decoded(decoded)
    overwrite_partition(failures, lake.failures_path, "landing_date", day)
    failed = spark.read.schema(schemas.FAILURES).parquet(
        partition_path(lake.failures_path, "landing_date", day)
    ).count()
    drop_staging(spark, staging)
    report = IngestReport("error" if failed else "success", processed, failed)
    row = spark.createDataFrame([astuple(report)], schemas.INGEST_REPORT).coalesce(1)
    overwrite_partition(row, lake.reports_path, "landing_date", day)
    return report


def store_bronze_days(lake: Lake, rows: DataFrame, decoded: DataFrame, days: Sequence[dt.date], root: str) -> None:
    """Replace consecutive ``days`` in Bronze with ``rows``, and their failures and reports with those
    of the ``decoded`` files."""
    _write_days(lake, rows, days, root)
    failures = decoded.where(~F.col("readable")).select(
        F.col("path").alias("file"), F.lit(ingest.NOT_UTF8_ERROR).alias("error"), "landing_date"
    )
    _replace_failure_days(lake, failures, days[0], days[-1])
    span = lake.spark.range(1).select(F.explode(F.sequence(F.lit(days[0]), F.lit(days[-1]))).alias("landing_date"))
    reports = span.join(ingest.summary_from_decoded(decoded), "landing_date", "left").fillna(
        {"status": "success", "processed_count": 0, "failed_count": 0}
    )
    replace_partitions(reports.coalesce(1), lake.reports_path, "landing_date", days)


def backfill_bronze(
    lake: Lake,
    listing: DataFrame,
    root: str,
    first: dt.date,
    last: dt.date,
    now: dt.datetime,
) -> DataFrame:
    """Load every landing day in [first, last] in one job, as if each day had been run
    with the same ``now``. Each day's partition is replaced once (days with no files
    are cleared); a stopped run is resumed by running it again, which rewrites the same
    partitions. Stores and returns each day's report (status and counts, zero for a day
    without files)."""
    spark = lake.spark
    days = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    files = landing_files_all_days(listing, root).where(
        F.col("landing_date").between(F.lit(first), F.lit(last))
    )
    staging = _staging(lake, "decoded-span")
    ingest.decode_files(files).write.mode("overwrite").parquet(staging)
    decoded = spark.read.parquet(staging)
    store_bronze_days(lake, ingest.bronze_rows_from_decoded(decoded, now), decoded, days, root)
    drop_staging(spark, staging)
    return lake.ingest_reports().where(F.col("landing_date").between(F.lit(first), F.lit(last)))


def load_folder(lake: Lake, folder: str, root: str, now: dt.datetime) -> DataFrame:
    """Load all files of all landing days below a real ``folder``, replacing those days in Bronze.

    Paths are recorded as if the files were below ``root``, so a copy of the landing zone can be
    loaded in its place; give the folder itself if it is no copy.

    Returns one row per file, from the stored tables: ``path``, ``file_name``, ``status`` ('loaded' or
    'failed'), ``extracted_content`` and, if failed, the ``error``. A file that cannot be opened
    fails alone. Days that the folder lacks stay as they are."""
    spark = lake.spark
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"landing root {folder} does not exist")
    staging = _staging(lake, "folder")
    landing_files_all_days(list_landing_days(spark, folder, root), root).write.parquet(f"{staging}/names")
    names = spark.read.parquet(f"{staging}/names")
    media = ingest.catalogue_media(names).withColumn("opened", F.lit(False))
    texts = with_content(ingest.classify_files(names).where(F.col("route") != ROUTE_MEDIA), folder)
    texts = ingest.decode_texts(landing_files_all_days(texts, root))
    media.select(*texts.columns).unionByName(texts).write.parquet(f"{staging}/decoded")
    decoded = spark.read.parquet(f"{staging}/decoded")
    days = [row[0] for row in names.select("landing_date").distinct().collect()]
    _write_days(lake, ingest.bronze_rows_from_decoded(decoded, now), days, root)
    error = F.when(F.col("opened"), F.lit(ingest.NOT_UTF8_ERROR)).otherwise(F.lit(ingest.UNOPENED_ERROR))
    failures = decoded.where(~F.col("readable")).select(F.col("path").alias("file"), error.alias("error"), "landing_date")
    replace_partitions(failures, lake.failures_path, "landing_date", days)
    drop_staging(spark, staging)

    in_folder = partition_in("landing_date", days)
    below = f"{root.rstrip('/')}/"
    loaded = lake.bronze().where((in_folder | F.col("landing_date").isNull()) & F.col("file_path").startswith(below))
    failed = spark.read.schema(lake.failures_schema).parquet(lake.failures_path).where(in_folder)
    nothing = F.lit(None).cast("string")
    return loaded.select(
        F.col("file_path").alias("path"), "file_name", F.lit("loaded").alias("status"), "extracted_content", nothing.alias("error")
    ).unionByName(
        failed.select(
            F.col("file").alias("path"), file_name_of(F.col("file")).alias("file_name"), F.lit("failed").alias("status"),
            nothing.alias("extracted_content"), "error",
        )
    )


def _replace_failure_days(lake: Lake, failures: DataFrame, first: dt.date, last: dt.date) -> None:
    """Replace the failures of the days in [first, last]. Only days that hold failures, before or
    now, are written."""
    day = F.col("landing_date")
    stored = read_or_empty(lake.spark, lake.failures_path, lake.failures_schema).where(day.between(F.lit(first), F.lit(last)))
    days = [row[0] for row in stored.select(day).distinct().collect()]
    replace_partitions(failures, lake.failures_path, "landing_date", days)


def upsert_bronze(lake: Lake, batch: DataFrame, root: str) -> None:
    """Merge a batch into Bronze keyed on ``file_path``, the batch winning: all earlier
    rows of a batch path are replaced by its batch row. A path always maps to the same
    partition, so only the batch's partitions are rewritten (through staging)."""
    spark = lake.spark
    incoming = require_filled(_bronze_layout(batch, root), schemas.BRONZE_REQUIRED, "bronze")
    staging_batch = _staging(lake, "upsert-batch")
    incoming.write.mode("overwrite").parquet(staging_batch)
    incoming = spark.read.schema(lake.bronze_schema).parquet(staging_batch)
    lake.note_arrivals(incoming)
    parts = [r[0] for r in incoming.select(Lake.BRONZE_PARTITION).distinct().collect()]
    kept = lake.bronze().where(partition_in(Lake.BRONZE_PARTITION, parts)).join(
        incoming.select("file_path").distinct(), "file_path", "left_anti"
    )
    merged = kept.unionByName(incoming)
    staging = _staging(lake, "upsert")
    merged.write.mode("overwrite").partitionBy(Lake.BRONZE_PARTITION).parquet(staging)
    replace_partitions(
        spark.read.schema(lake.bronze_schema).parquet(staging),
        lake.bronze_path,
        Lake.BRONZE_PARTITION,
        parts,
        BRONZE_SORT,
    )
    drop_staging(spark, staging_batch)
    drop_staging(spark, staging)


def validate_bronze(lake: Lake, bronze: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Check Bronze rows and store each under the first problem it has, in one write.

    Returns the valid rows, unchanged, and the quarantined ones with their ``reason``, both
    as stored."""
    path = lake.quarantine_path("bronze")
    quality.checked_bronze(bronze).write.mode("overwrite").partitionBy("reason").parquet(path)
    rows = lake.spark.read.schema(with_partition(schemas.BRONZE, "reason", T.StringType())).parquet(path)
    return rows.where("reason is null").drop("reason"), rows.where("reason is not null")


def normalize_day(
    lake: Lake,
    taxonomy: DataFrame,
    day: dt.date,
    now: dt.datetime,
    replace_dlq_day: bool = False,
    rules=DEFAULT_LEVEL_RULES,
    default_level: str = DEFAULT_LEVEL,
    landing_only: bool = False,
    strict_json: bool = False,
) -> None:
    """Turn the day's Bronze rows into Silver mentions (replacing the day's partition)
    and append its dead letters. The taxonomy is loaded once and broadcast; the match
    result, without the text, is written to a staging folder and both outputs are read
    from it, so the documents are searched once.

    ``replace_dlq_day`` replaces the day's dead letters instead of appending them, so a
    re-run does not repeat them. ``landing_only`` selects the day's rows by path alone.
    ``strict_json`` sends NULL or malformed payloads to the dead letters with their own
    reason instead of searching them as raw text."""
    spark = lake.spark
    selected = lake_day_scan(lake, day, landing_only)
    rejected = None
    if strict_json:
        valid = is_single_json(F.col("extracted_content"))
        rejected = matching.rejected_payloads(selected.where(~valid), day)
        selected = selected.where(valid)
    docs = matching.with_seniority(matching.with_search_text(selected), rules, default_level)
    matches = matching.match_keywords(docs, matching.taxonomy_load(taxonomy), "left").select(
        "file_name", "seniority_level", "keyword", "standardized_name"
    )
    staging = _staging(lake, "matches")
    matches.write.mode("overwrite").parquet(staging)
    matched = spark.read.parquet(staging)
    silver = require_filled(
        matching.silver_from_matches(matched, day, now), schemas.SILVER_REQUIRED, "silver"
    )
    overwrite_partition(silver.drop("execution_date"), lake.silver_path, Lake.SILVER_PARTITION, day)
    refresh_day_counts(lake, day)
    dead = matching.dlq_from_matches(matched, day)
    if rejected is not None:
        dead = dead.unionByName(rejected)
    if replace_dlq_day:
        overwrite_partition(dead.drop("execution_date"), lake.dlq_path, Lake.DLQ_PARTITION, day)
    else:
        dead.write.mode("append").partitionBy(Lake.DLQ_PARTITION).parquet(lake.dlq_path)
    drop_staging(spark, staging)


def replay_dead_letters(lake: Lake, taxonomy: DataFrame, now: dt.datetime) -> None:
    """Try every dead letter again with today's Bronze and taxonomy.

    A case is a file name and an execution date. If that date's scan of Bronze still finds the
    name, the case is redone whole: its Silver rows and dead letters are replaced by what its
    documents give now. Other cases stay as they are. Running again with the same ``now``
    changes nothing. Only the documents of cases are searched, each once however many days it
    belongs to, and only the days of retried cases are rewritten."""
    spark = lake.spark
    case = ["file_name", "execution_date"]
    name = F.coalesce("file_name", F.lit(matching.UNKNOWN_FILE))
    cases = lake.dlq().groupBy(name.alias("file_name")).agg(F.collect_set("execution_date").alias("open_days"))
    days = matching.scan_days(F.col("file_path"), F.col("ingestion_timestamp"))
    selected = (
        lake.bronze()
        .select(name.alias("file_name"), "extracted_content", days.alias("days"))
        .join(cases, "file_name")
        .withColumn("days", F.filter("days", lambda day: F.array_contains("open_days", day)))
        .where(F.size("days") > 0)
        .drop("open_days")
    )
    docs = matching.with_seniority(matching.with_search_text(selected))
    staging = _staging(lake, "replay")
    matching.match_keywords(docs, matching.taxonomy_load(taxonomy), "left").select(
        "file_name", F.explode("days").alias("execution_date"), "seniority_level", "keyword", "standardized_name"
    ).write.parquet(f"{staging}/matches")
    matched = spark.read.parquet(f"{staging}/matches")
    retried = matched.select(*case).distinct()
    dates = [row[0] for row in retried.select("execution_date").distinct().collect()]

    def redo(table: DataFrame, fresh: DataFrame, path: str) -> None:
        kept = (
            table.where(partition_in("execution_date", dates))
            .withColumn("_name", name)
            .join(retried.withColumnRenamed("file_name", "_name"), ["_name", "execution_date"], "left_anti")
            .select(*fresh.columns)
        )
        merged = f"{staging}/{path.rpartition('/')[2]}"
        kept.unionByName(fresh).write.parquet(merged)
        staged = spark.read.schema(table.schema).parquet(merged)
        replace_partitions(staged, path, "execution_date", dates)

    redo(lake.silver(), matching.dated_mentions(matched, now), lake.silver_path)
    rebuild_daily_counts(lake)
    redo(lake.dlq(), matching.dated_dead_letters(matched), lake.dlq_path)
    drop_staging(spark, staging)


def refresh_gold(lake: Lake) -> None:
    """Replace Gold with the scores over all Silver history, partitioned by processing
    date and sorted by level and skill inside each file.

    History is read through the daily counts (one row per day, skill and level), which
    every Silver write keeps in step, so the cost does not grow with Silver's size. A
    lake without whole counts (none yet, or a write of them that stopped) has them built from
    Silver first."""
    if not path_exists(lake.spark, f"{lake.daily_counts_path}/_SUCCESS"):
        rebuild_daily_counts(lake)
    store_gold(lake, scoring.gold_from_counts(scoring.counts_from_daily(lake.daily_counts())))


def store_gold(lake: Lake, gold: DataFrame) -> None:
    """Replace the Gold table with ``gold``, partitioned by processing date."""
    replace_at_once(
        scoring.with_processed_date(gold), lake.gold_path, Lake.GOLD_PARTITION, ("seniority_level", "skill_name")
    )


def daily_refresh(
    lake: Lake,
    listing: DataFrame,
    taxonomy: DataFrame,
    root: str,
    day: dt.date,
    now: dt.datetime,
) -> IngestReport:
    """Re-runnable refresh of one date: create missing tables, load the landing day into
    Bronze, replace the day in Silver from the new Bronze, append its dead letters and
    rebuild Gold, in that order."""
    lake.ensure_tables()
    report = ingest_day(lake, listing, root, day, now)
    normalize_day(lake, taxonomy, day, now)
    refresh_gold(lake)
    return report


def rebuild_silver(lake: Lake, bronze: DataFrame, taxonomy: DataFrame, root: str) -> None:
    """Rebuild all of Silver and the dead letters from Bronze history: each path once
    (its latest row), under its landing date (the path's day, else the ingestion date),
    processed at 12:00 UTC on that date. Both tables are replaced.

    Every Bronze row is matched where it is read, and only the narrow match rows (path,
    time, payload digest, keyword) are staged and shuffled to pick each path's latest
    row, so the texts themselves never move. Among rows tied at the latest time, the one
    with the greatest payload digest is used."""
    spark = lake.spark
    run_date = F.coalesce(prefix_day_of(F.col("file_path"), root), F.to_date("ingestion_timestamp"))
    docs = matching.with_seniority(matching.with_search_text(bronze)).select(
        "file_path",
        "file_name",
        "ingestion_timestamp",
        F.sha2(F.col("extracted_content"), 256).alias("_content_key"),
        "seniority_level",
        "search_text",
    )
    matches = matching.match_keywords(docs, matching.taxonomy_load(taxonomy), "left").select(
        "file_path", "file_name", "ingestion_timestamp", "_content_key", "seniority_level",
        "keyword", "standardized_name",
    )
    staging = _staging(lake, "rebuild")
    matches.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    winners = staged.groupBy("file_path").agg(
        F.max(F.struct("ingestion_timestamp", "_content_key", "file_name")).alias("_w")
    )
    chosen = (
        staged.join(winners, "file_path")
        .where(
            (F.col("ingestion_timestamp") == F.col("_w.ingestion_timestamp"))
            & F.col("_content_key").eqNullSafe(F.col("_w._content_key"))
            & F.col("file_name").eqNullSafe(F.col("_w.file_name"))
        )
        .dropDuplicates(["file_path", "keyword"])
        .withColumn("execution_date", run_date)
    )
    name = F.coalesce(F.col("file_name"), F.lit(matching.UNKNOWN_FILE)).alias("file_name")
    noon = F.make_timestamp(
        F.year("execution_date"), F.month("execution_date"), F.dayofmonth("execution_date"),
        F.lit(12), F.lit(0), F.lit(0),
    )
    silver = chosen.where(F.col("keyword").isNotNull()).select(
        name,
        F.col("standardized_name").alias("skill_name"),
        "seniority_level",
        "execution_date",
        noon.alias("processed_timestamp"),
    )
    dead = chosen.where(F.col("keyword").isNull()).select(
        name, F.lit(matching.NO_SKILLS_REASON).alias("error_reason"), "execution_date"
    )
    overwrite_table(require_filled(silver, schemas.SILVER_REQUIRED, "silver"), lake.silver_path, Lake.SILVER_PARTITION)
    rebuild_daily_counts(lake)
    overwrite_table(dead, lake.dlq_path, Lake.DLQ_PARTITION)
    drop_staging(spark, staging)


def bronze_table(lake: Lake) -> DataFrame:
    """The lake's Bronze table with its four declared columns."""
    return lake.bronze().select(*schemas.BRONZE.fieldNames())


def silver_table(lake: Lake) -> DataFrame:
    """The lake's Silver table with its five declared columns."""
    return lake.silver().select(*schemas.SILVER.fieldNames())

"""The daily refresh for every day of a span, many days in one pass.

Running day after day, each run reads the Bronze that the one before left. Which rows a day's run
would see follows from their paths and times alone, so a block of days is worked out at once:
each file is decoded and each text searched once, however many days select it. The files of all
blocks are decoded in one pass over the landing zone.

A block's results are stored before any table changes. A run that stopped goes on from there, or
works the block out again if nothing had changed yet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillgauge import schemas
from skillgauge.functions.paths import landing_day_of
from skillgauge.operators import ingest, matching
from skillgauge.plans import refresh
from skillgauge.sources.lake import (
    Lake,
    drop_staging,
    partition_in,
    path_exists,
    read_or_empty,
    replace_partitions,
    require_filled,
    with_partition,
)
from skillgauge.sources.landing import landing_files_all_days

RUN_TIME = "INTERVAL 6 HOURS"  # after midnight UTC, when a day's run starts
SEARCHES_PER_CORE = 4  # tasks that a block's texts are dealt out to
LOG = (
    "landing_date date, status string, processed_count long, failed_count long, silver_rows long,"
    " dead_letters long, block date"
)


def replaced_days(path: Column) -> Column:
    """The days whose load removes a Bronze row with this path: each '/YYYY/MM/DD/' in it."""
    tokens = F.regexp_extract_all(path, F.lit(r"(?=/(\d{4}/\d{2}/\d{2})/)"), F.lit(1))
    return F.array_compact(F.transform(tokens, lambda token: F.try_to_date(token, "yyyy/MM/dd")))


def removed_by(day: Column, first: dt.date) -> Column:
    """Whether a load from ``first`` to ``day`` removed the row. Rows loaded on the way (``landed``) are
    only removed by later days."""
    since = F.coalesce(F.date_add("landed", 1), F.lit(first))
    return F.exists(replaced_days(F.col("file_path")), lambda replaced: replaced.between(since, day))


def rows_per_day(lake: Lake, loaded: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Stored and newly loaded Bronze rows with the ``days`` from ``first`` to ``last`` whose runs
    select them. The lake is as it was before ``first``."""
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    folders = {*days, None, *lake.days_with_arrivals(first, last)}
    columns = schemas.BRONZE.fieldNames()
    stored = lake.bronze().where(partition_in(Lake.BRONZE_PARTITION, folders)).select(*columns)
    rows = stored.withColumn("landed", F.lit(None).cast("date")).unionByName(loaded.select(*columns, "landed"))
    start = F.coalesce("landed", F.lit(first))
    selected = F.filter(
        matching.scan_days(F.col("file_path"), F.col("ingestion_timestamp")),
        lambda day: day.between(start, F.lit(last)) & ~removed_by(day, first),
    )
    return rows.withColumn("days", selected).where(F.size("days") > 0)


def _decode_blocks(files: DataFrame, first: dt.date, last: dt.date, days_at_once: int, path: str) -> None:
    """Decode the files of the days from ``first`` to ``last`` and store them by the first day of their block."""
    since_block = F.pmod(F.date_diff("landing_date", F.lit(first)), F.lit(days_at_once))
    span = files.where(F.col("landing_date").between(F.lit(first), F.lit(last)))
    decoded = ingest.decode_files(span).withColumn("block", F.date_sub("landing_date", since_block))
    decoded.write.mode("overwrite").partitionBy("block").parquet(path)


def _prepare_block(
    lake: Lake, decoded: DataFrame, taxonomy: DataFrame, root: str, first: dt.date, last: dt.date, work: str
) -> None:
    """Work out what the days from ``first`` to ``last`` load, find and miss, without changing a table."""
    spark = lake.spark
    loaded = loaded_rows(decoded, root)
    selected = rows_per_day(lake, loaded, first, last).select("file_name", "extracted_content", "days")
    # Stored files hold very unequal numbers of texts, and the search takes most of the time.
    selected = selected.repartition(SEARCHES_PER_CORE * spark.sparkContext.defaultParallelism)
    docs = matching.with_seniority(matching.with_search_text(selected))
    matching.match_keywords(docs, matching.taxonomy_load(taxonomy), "left").select(
        "file_name", F.explode("days").alias("execution_date"), "seniority_level", "keyword", "standardized_name"
    ).write.mode("overwrite").parquet(f"{work}/matches")
    dead = matching.dated_dead_letters(spark.read.parquet(f"{work}/matches"))
    earlier = lake.dlq().where(F.col("execution_date").between(F.lit(first), F.lit(last))).select(*dead.columns)
    added = earlier.withColumn("added", F.lit(False)).unionByName(dead.withColumn("added", F.lit(True)))
    added.write.mode("overwrite").parquet(f"{work}/dead_letters")


def loaded_rows(decoded: DataFrame, root: str) -> DataFrame:
    """Bronze rows of decoded files, each stamped with its own day's run, and the day they ``landed``."""
    run_time = F.col("landing_date").cast("timestamp") + F.expr(RUN_TIME)
    rows = ingest.bronze_rows_from_decoded(decoded, run_time)
    return rows.withColumn("landed", landing_day_of(F.col("file_path"), root))


def _store_block(lake: Lake, decoded: DataFrame, root: str, first: dt.date, last: dt.date, work: str) -> None:
    """Bring all tables to what a prepared block says. Each step replaces whole days, so it can be repeated."""
    spark = lake.spark
    days = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
    matches = spark.read.parquet(f"{work}/matches")
    lasting = loaded_rows(decoded, root).where(~removed_by(F.lit(last), first))
    refresh.store_bronze_days(lake, lasting.drop("landed"), decoded, days, root)
    run_time = F.col("execution_date").cast("timestamp") + F.expr(RUN_TIME)
    silver = matching.dated_mentions(matches, run_time)
    replace_partitions(
        require_filled(silver, schemas.SILVER_REQUIRED, "silver"), lake.silver_path, Lake.SILVER_PARTITION, days
    )
    refresh.refresh_day_counts(lake, *days)
    dead = spark.read.parquet(f"{work}/dead_letters").drop("added")
    replace_partitions(dead, lake.dlq_path, Lake.DLQ_PARTITION, days)


def _block_log(lake: Lake, first: dt.date, last: dt.date, work: str) -> DataFrame:
    """What a stored block did on each of its days, from the small tables that it left."""
    day = F.col("execution_date").alias("landing_date")
    found = lake.daily_counts().groupBy(day).agg(F.sum("mentions").alias("silver_rows"))
    dead = lake.spark.read.parquet(f"{work}/dead_letters").groupBy(day).agg(F.count_if("added").alias("dead_letters"))
    reports = lake.ingest_reports().where(F.col("landing_date").between(F.lit(first), F.lit(last)))
    log = reports.join(found, "landing_date", "left").join(dead, "landing_date", "left")
    return log.fillna(0, ["silver_rows", "dead_letters"])


def refresh_days(
    lake: Lake,
    listing: DataFrame,
    taxonomy: DataFrame,
    root: str,
    first: dt.date,
    last: dt.date,
    run: str = "backfill",
    days_at_once: int = 31,
) -> DataFrame:
    """Leave all tables as if ``daily_refresh`` had run at 06:00 UTC of every day from ``first`` to ``last``.

    Returns the log that ``run`` keeps of its finished days: status, files loaded and set aside, rows put
    into Silver and dead letters added. Called again with the same ``run``, the job goes on after the
    last finished day; a new name starts over. ``days_at_once`` bounds the days worked out in one pass;
    the decoded files of all unfinished days are kept until the end."""
    spark = lake.spark
    lake.ensure_tables()
    base = f"{lake.root}/runs/{run}"
    log_path, decoded_path = f"{base}/log", f"{base}/decoded"
    files = landing_files_all_days(listing, root)
    decoded_schema = with_partition(ingest.decode_files(files).schema, "block", T.DateType())
    decoded_all = False
    finished = read_or_empty(spark, log_path, LOG).agg(F.max("landing_date")).first()[0]
    start = finished + dt.timedelta(1) if finished else first
    while start <= last:
        end = min(start + dt.timedelta(days_at_once - 1), last)
        work = f"{base}/{start}"
        prepared = path_exists(spark, f"{work}/dead_letters/_SUCCESS")
        if not prepared and not decoded_all:
            _decode_blocks(files, start, last, days_at_once, decoded_path)
            decoded_all = True
        decoded = spark.read.schema(decoded_schema).parquet(decoded_path).where(F.col("block") == F.lit(start)).drop("block")
        if not prepared:
            _prepare_block(lake, decoded, taxonomy, root, start, end, work)
        _store_block(lake, decoded, root, start, end, work)
        _block_log(lake, start, end, work).repartition(1).write.mode("overwrite").parquet(f"{log_path}/block={start}")
        drop_staging(spark, work)
        start = end + dt.timedelta(1)
    drop_staging(spark, decoded_path)
    refresh.refresh_gold(lake)
    return read_or_empty(spark, log_path, LOG).drop("block")

"""New landing files carried through Bronze and Silver into Gold as they arrive."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillgauge import schemas
from skillgauge.functions.paths import bronze_day_of
from skillgauge.operators import ingest, matching
from skillgauge.plans import refresh
from skillgauge.sources.lake import (
    Lake,
    drop_staging,
    newest_whole_copy,
    overwrite_partition,
    path_exists,
    read_or_empty,
    require_filled,
)
from skillgauge.streaming.landing import decode_new_files, not_in_bronze


def _stage(lake: Lake, keywords: DataFrame, root: str, files: DataFrame, staging: str) -> None:
    """Write all that a batch adds to the lake below ``staging``, and a mark once it is whole."""
    spark = lake.spark
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    today = F.lit(now.date())
    fresh = decode_new_files(lake, root, files, staging)
    rows = require_filled(ingest.bronze_rows_from_decoded(fresh, now), schemas.BRONZE_REQUIRED, "bronze")
    rows.withColumn(Lake.BRONZE_PARTITION, bronze_day_of(F.col("file_path"), root)).write.mode("overwrite").parquet(
        f"{staging}/bronze"
    )
    ingest.failures_from_decoded(fresh).write.mode("overwrite").parquet(f"{staging}/failures")
    docs = matching.with_seniority(matching.with_search_text(spark.read.parquet(f"{staging}/bronze")))
    matching.match_keywords(docs.withColumn("execution_date", today), keywords, "left").select(
        "file_name", "execution_date", "seniority_level", "keyword", "standardized_name"
    ).write.mode("overwrite").parquet(f"{staging}/matches")
    matched = spark.read.parquet(f"{staging}/matches")
    # The day's rows so far go along, so that its partition can be replaced any number of times.
    for name, table, added in (
        ("silver", lake.silver(), matching.dated_mentions(matched, now)),
        ("dead_letters", lake.dlq(), matching.dated_dead_letters(matched)),
    ):
        table.where(F.col("execution_date") == today).unionByName(added).write.mode("overwrite").parquet(f"{staging}/{name}")
    spark.range(1).select(today.alias("day")).write.mode("overwrite").parquet(f"{staging}/whole")


def _carry_batch(lake: Lake, keywords: DataFrame, root: str, checkpoint: str, files: DataFrame, batch_id: int) -> None:
    spark = lake.spark
    staging = f"{checkpoint}/staged/{batch_id}"
    resumed = path_exists(spark, f"{staging}/whole/_SUCCESS")
    if not resumed:
        _stage(lake, keywords, root, files, staging)
    day = spark.read.parquet(f"{staging}/whole").first()["day"]
    rows = spark.read.schema(lake.bronze_schema).parquet(f"{staging}/bronze")
    if resumed:
        rows = not_in_bronze(lake, rows, "file_path").select(*lake.bronze_schema.fieldNames())
    lake.note_arrivals(rows)
    rows.hint("rebalance", Lake.BRONZE_PARTITION).write.mode("append").partitionBy(Lake.BRONZE_PARTITION).parquet(
        lake.bronze_path
    )
    known = read_or_empty(spark, lake.stream_failures_path, schemas.FAILURES).select("file")
    failures = spark.read.schema(schemas.FAILURES).parquet(f"{staging}/failures").join(known, "file", "left_anti")
    failures.write.mode("append").parquet(lake.stream_failures_path)
    for name, path in (("silver", lake.silver_path), ("dead_letters", lake.dlq_path)):
        overwrite_partition(spark.read.parquet(f"{staging}/{name}").drop("execution_date"), path, "execution_date", day)
    refresh.refresh_day_counts(lake, day)
    refresh.refresh_gold(lake)
    if not resumed:
        drop_staging(spark, f"{staging}/whole")
        drop_staging(spark, staging)


def start_landing_to_gold(
    stream: DataFrame, lake: Lake, taxonomy: DataFrame, root: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start carrying new landing files (a stream of listing rows) into Gold.

    Each micro-batch takes the files of landing days whose path is not in Bronze. Their rows
    join Bronze; their skills join Silver under the batch's date, where batch jobs see them;
    files without a skill become dead letters, and unreadable ones go to the failure table.
    Gold is then replaced. What a batch adds is staged in the checkpoint folder first, so a
    batch that stopped midway is finished from there and counts once. One writer is assumed."""
    lake.ensure_tables()
    if newest_whole_copy(lake.spark, lake.gold_path) is None:
        refresh.refresh_gold(lake)
    keywords = matching.taxonomy_load(taxonomy).cache()
    writer = stream.writeStream.foreachBatch(
        lambda files, batch_id: _carry_batch(lake, keywords, root, checkpoint, files, batch_id)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

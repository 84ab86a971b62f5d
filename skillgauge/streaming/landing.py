"""Incremental ingest: each new landing file is loaded into Bronze once."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skillgauge import schemas
from skillgauge.functions.paths import bronze_day_of
from skillgauge.operators import ingest
from skillgauge.sources.landing import landing_files_all_days
from skillgauge.sources.lake import Lake, drop_staging, partition_in, read_or_empty, require_filled


def not_in_bronze(lake: Lake, rows: DataFrame, path: str) -> DataFrame:
    """Rows whose ``path`` is not in Bronze. A path always maps to the same partition, so only
    those of the rows are searched."""
    days = [row[0] for row in rows.select(Lake.BRONZE_PARTITION).distinct().collect()]
    loaded = lake.bronze().where(partition_in(Lake.BRONZE_PARTITION, days))
    return rows.join(loaded.select(F.col("file_path").alias(path)), path, "left_anti")


def decode_new_files(lake: Lake, root: str, files: DataFrame, staging: str) -> DataFrame:
    """Decode the batch's files of landing days that Bronze lacks, storing them below ``staging``.

    New paths are found first, by name alone, so that files loaded before are not decoded."""
    arrived = landing_files_all_days(files, root).withColumn(Lake.BRONZE_PARTITION, bronze_day_of(F.col("path"), root))
    names = arrived.select("path", Lake.BRONZE_PARTITION)
    not_in_bronze(lake, names, "path").select("path").distinct().write.mode("overwrite").parquet(f"{staging}/new")
    new = arrived.join(lake.spark.read.parquet(f"{staging}/new"), "path", "left_semi")
    ingest.decode_files(new).write.mode("overwrite").parquet(f"{staging}/decoded")
    return lake.spark.read.parquet(f"{staging}/decoded")


def _load_batch(lake: Lake, root: str, files: DataFrame, batch_id: int) -> None:
    spark = lake.spark
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    staging = f"{lake.root}/_staging/stream-{batch_id}-{uuid.uuid4().hex[:8]}"
    fresh = decode_new_files(lake, root, files, staging)
    rows = require_filled(
        ingest.bronze_rows_from_decoded(fresh, now), schemas.BRONZE_REQUIRED, "bronze"
    ).withColumn(Lake.BRONZE_PARTITION, bronze_day_of(F.col("file_path"), root))
    lake.note_arrivals(rows)
    rows.hint("rebalance", Lake.BRONZE_PARTITION).write.mode("append").partitionBy(Lake.BRONZE_PARTITION).parquet(
        lake.bronze_path
    )

    known = read_or_empty(spark, lake.stream_failures_path, schemas.FAILURES).select("file")
    failures = ingest.failures_from_decoded(fresh).join(known, "file", "left_anti")
    failures.write.mode("append").parquet(lake.stream_failures_path)
    drop_staging(spark, staging)


def start_landing_ingest(
    stream: DataFrame,
    lake: Lake,
    root: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start loading new landing files (a stream of listing rows) into Bronze.

    Each micro-batch keeps the files of landing days whose path is not yet in Bronze,
    builds their Bronze rows stamped with the batch's time and appends them; files that
    cannot be read go to a failure table. Paths already in Bronze are skipped, so a
    replayed batch adds nothing twice."""
    lake.ensure_tables()
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: _load_batch(lake, root, df, batch_id)
    ).option("checkpointLocation", checkpoint)
    if processing_time is not None:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()

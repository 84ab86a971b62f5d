"""Lake tables stored as partitioned Parquet folders.

* Bronze: partitioned by ``landing_date``, the date in the path's
  ``<root>/YYYY/MM/DD/`` prefix (NULL partition when there is none), so a day's
  replacement touches one folder.
* Silver and dead letters: partitioned by ``execution_date``.
* Gold: partitioned by ``processed_date`` and sorted by level and skill inside each
  file, so Parquet statistics skip row groups for level and skill filters. It is replaced at
  once: dashboards read the old table until the new one is whole.

Partition replacement uses Spark's own overwrite: a static overwrite of one partition
folder clears it even when the new batch is empty, and a dynamic overwrite replaces only
the partitions present in the batch. These overwrites are not atomic; one writer is assumed,
and every job is idempotent so a failed run is repaired by running it again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skillgauge import schemas
from skillgauge.session import prepare


COPIES = ("first", "second")
ARRIVAL = ("landing_date", "ingestion_timestamp")
ARRIVALS = "landing_date date, ingestion_date date"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def drop_staging(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the running job made, once its rows are stored."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def with_partition(schema: T.StructType, column: str, dtype: T.DataType) -> T.StructType:
    """A table schema with its partition column appended."""
    return T.StructType(list(schema.fields) + [T.StructField(column, dtype)])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a table with its declared schema, or an empty frame when it does not exist."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def require_filled(df: DataFrame, columns: Sequence[str], table: str) -> DataFrame:
    """Fail the write when a REQUIRED column holds NULL. Parquet keeps no NOT NULL flag,
    so the check runs as an expression inside the write itself."""
    out = []
    for name in df.columns:
        col = F.col(name)
        if name in columns:
            col = F.when(
                col.isNull(), F.raise_error(F.lit(f"{table}.{name} must not be NULL"))
            ).otherwise(col).alias(name)
        out.append(col)
    return df.select(*out)


def partition_in(column: str, values) -> Column:
    """Filter on a partition column for a set of values that may include NULL (the
    default partition); it prunes partitions when applied to a lake table."""
    present = [v for v in values if v is not None]
    col = F.col(column)
    cond = col.isin(*present) if present else F.lit(False)
    if any(v is None for v in values):
        cond = cond | col.isNull()
    return cond


def _partition_literal(value) -> str:
    if value is None:
        return "__HIVE_DEFAULT_PARTITION__"
    if isinstance(value, (dt.date, dt.datetime)):
        return value.isoformat()
    return str(value)


def partition_path(table: str, column: str, value) -> str:
    """Folder of one partition value below a table folder."""
    return f"{table.rstrip('/')}/{column}={_partition_literal(value)}"


def overwrite_partition(df: DataFrame, table: str, column: str, value) -> None:
    """Static overwrite of one partition folder: afterwards it holds exactly ``df``'s rows
    (an empty frame leaves it empty). ``df`` must not carry the partition column."""
    df.write.mode("overwrite").parquet(partition_path(table, column, value))


def replace_partitions(
    df: DataFrame, table: str, column: str, values: Iterable, sort_by: Sequence[str] = ()
) -> None:
    """Make every partition in ``values`` hold exactly ``df``'s rows for it.

    Partitions present in ``df`` are replaced in one dynamic-overwrite job; the set of
    values written is gathered during that job with an observation (one entry per
    partition), and listed partitions that received no rows are then cleared.
    ``df``'s partition values must all be in ``values``. Old partitions stay until all new
    ones are written. Rows are dealt out by partition first, so that the number of files
    follows the rows and not the tasks that read them.
    """
    values = list(values)
    df = df.hint("rebalance", column)
    seen = Observation(f"partitions_of_{column}")
    observed = df.observe(
        seen,
        F.collect_set(F.col(column).cast("string")).alias("parts"),
        F.max(F.col(column).isNull().cast("int")).alias("has_null"),
    )
    writer_df = observed.sortWithinPartitions(column, *sort_by) if sort_by else observed
    (
        writer_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(table)
    )
    metrics = seen.get
    written = set(metrics.get("parts") or [])
    if metrics.get("has_null") == 1:
        written.add(_partition_literal(None))
    empty = df.drop(column).where(F.lit(False))
    for value in values:
        if _partition_literal(value) not in written:
            overwrite_partition(empty, table, column, value)


def overwrite_table(
    df: DataFrame, table: str, column: str | None = None, sort_by: Sequence[str] = ()
) -> None:
    """Replace a whole table, optionally partitioned and sorted within files."""
    if column is not None:
        # Rebalance rather than repartition by the partition column: adaptive execution
        # splits a very large day over several tasks and merges small ones, so one
        # partition value never ends up in a single task.
        df = df.hint("rebalance", column).sortWithinPartitions(column, *sort_by)
        df.write.mode("overwrite").partitionBy(column).parquet(table)
    else:
        df.write.mode("overwrite").parquet(table)


def newest_whole_copy(spark: SparkSession, table: str) -> str | None:
    """The copy of a table that was finished last, of the two that :func:`replace_at_once` keeps."""
    finished = []
    for name in COPIES:
        mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/{name}/_SUCCESS")
        files = mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(mark):
            finished.append((files.getFileStatus(mark).getModificationTime(), f"{table}/{name}"))
    return max(finished)[1] if finished else None


def replace_at_once(df: DataFrame, table: str, column: str, sort_by: Sequence[str] = ()) -> None:
    """Replace a whole table so that readers find the old rows until all new ones are stored.

    The table has two copies, and readers take the one that was finished last. The new rows go
    over the other, so a write that stops leaves the old table in use."""
    current = newest_whole_copy(df.sparkSession, table)
    other = COPIES[1] if current == f"{table}/{COPIES[0]}" else COPIES[0]
    overwrite_table(df, f"{table}/{other}", column, sort_by)


def ensure_table(spark: SparkSession, table: str, schema: T.StructType, column: str) -> None:
    """Create an empty partitioned table with a fixed schema when it does not exist."""
    if not path_exists(spark, table):
        spark.createDataFrame([], schema).write.mode("overwrite").partitionBy(column).parquet(
            table
        )


class Lake:
    """Folder layout of the lake tables below one root folder."""

    BRONZE_PARTITION = "landing_date"
    SILVER_PARTITION = "execution_date"
    DLQ_PARTITION = "execution_date"
    GOLD_PARTITION = "processed_date"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = prepare(spark)
        self.root = root.rstrip("/")

    @property
    def bronze_path(self) -> str:
        return f"{self.root}/bronze/raw_transcriptions"

    @property
    def arrivals_path(self) -> str:
        return f"{self.root}/bronze/arrivals"

    @property
    def failures_path(self) -> str:
        return f"{self.root}/bronze/ingest_failures"

    @property
    def stream_failures_path(self) -> str:
        return f"{self.failures_path}_stream"

    @property
    def reports_path(self) -> str:
        return f"{self.root}/bronze/ingest_reports"

    @property
    def silver_path(self) -> str:
        return f"{self.root}/silver/normalized_skills"

    @property
    def dlq_path(self) -> str:
        return f"{self.root}/silver/normalized_skills_dlq"

    @property
    def transcript_skills_path(self) -> str:
        return f"{self.root}/silver/transcript_skills"

    @property
    def daily_counts_path(self) -> str:
        return f"{self.root}/silver/skill_daily_counts"

    @property
    def gold_path(self) -> str:
        return f"{self.root}/gold/skills_scoring"

    @property
    def scorecards_path(self) -> str:
        return f"{self.root}/gold/scorecards"

    def quarantine_path(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    bronze_schema = with_partition(schemas.BRONZE, "landing_date", T.DateType())
    failures_schema = with_partition(schemas.FAILURES, "landing_date", T.DateType())
    silver_schema = schemas.SILVER
    dlq_schema = schemas.DLQ
    gold_schema = with_partition(schemas.GOLD, "processed_date", T.DateType())
    daily_counts_schema = T.StructType([
        T.StructField("skill_name", T.StringType()),
        T.StructField("seniority_level", T.StringType()),
        T.StructField("mentions", T.LongType()),
        T.StructField("latest_timestamp", T.TimestampType()),
        T.StructField("execution_date", T.DateType()),
    ])

    def bronze(self) -> DataFrame:
        return read_or_empty(self.spark, self.bronze_path, self.bronze_schema)

    def note_arrivals(self, rows: DataFrame) -> None:
        """Keep, for Bronze rows about to be stored, which landing days hold rows ingested on which
        other day, so that a day's scan finds late files without opening every day.

        Pairs whose rows are replaced later stay; they only cost a look. The first call also
        covers all rows stored so far."""
        if not path_exists(self.spark, f"{self.arrivals_path}/_SUCCESS"):
            rows = self.bronze().select(*ARRIVAL).unionByName(rows.select(*ARRIVAL))
        ingested = F.to_date("ingestion_timestamp")
        pairs = rows.select(self.BRONZE_PARTITION, ingested.alias("ingestion_date")).where(
            F.col(self.BRONZE_PARTITION) != F.col("ingestion_date")
        )
        pairs.distinct().coalesce(1).write.mode("append").parquet(self.arrivals_path)

    def days_with_arrivals(self, day: dt.date, last: dt.date | None = None) -> list[dt.date]:
        """Landing days that may hold rows ingested on another day, that being ``day`` or one up to ``last``."""
        pairs = read_or_empty(self.spark, self.arrivals_path, ARRIVALS)
        found = pairs.where(F.col("ingestion_date").between(F.lit(day), F.lit(last or day))).select(self.BRONZE_PARTITION).distinct()
        return sorted(row[0] for row in found.collect())

    def ingest_reports(self) -> DataFrame:
        """Per landing day: status, files loaded and files set aside in its latest ingest."""
        schema = with_partition(schemas.INGEST_REPORT, "landing_date", T.DateType())
        rows = read_or_empty(self.spark, self.reports_path, schema)
        return rows.select("landing_date", *schemas.INGEST_REPORT.fieldNames())

    def silver(self) -> DataFrame:
        return read_or_empty(self.spark, self.silver_path, self.silver_schema)

    def dlq(self) -> DataFrame:
        return read_or_empty(self.spark, self.dlq_path, self.dlq_schema)

    def gold(self) -> DataFrame:
        """The last Gold that was stored whole."""
        return read_or_empty(
            self.spark, newest_whole_copy(self.spark, self.gold_path) or self.gold_path, self.gold_schema
        )

    def daily_counts(self) -> DataFrame:
        return read_or_empty(self.spark, self.daily_counts_path, self.daily_counts_schema)

    def ensure_tables(self) -> None:
        """Create the Bronze, Silver and dead-letter tables when missing."""
        ensure_table(self.spark, self.bronze_path, self.bronze_schema, self.BRONZE_PARTITION)
        ensure_table(self.spark, self.silver_path, self.silver_schema, self.SILVER_PARTITION)
        ensure_table(self.spark, self.dlq_path, self.dlq_schema, self.DLQ_PARTITION)

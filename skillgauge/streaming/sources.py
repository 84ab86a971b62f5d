"""Streaming sources: the landing zone itself, or stored tables read as streams of new
Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skillgauge.schemas import LANDING
from skillgauge.sources.landing import leave_media_unread
from skillgauge.sources.skipped import SOURCE, register


def landing_file_stream(
    spark: SparkSession, root: str, max_files: int | None = None, skipped: bool = True
) -> DataFrame:
    """New files below the landing root, as ``binaryFile`` rows, media files without their
    bytes. A file rewritten at a path already seen is not read again. Empty and hidden files
    come from a stream of their own, as in :func:`skillgauge.sources.landing.read_landing_files`."""
    reader = spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = leave_media_unread(reader.schema(LANDING).load(root))
    if not skipped:
        return files
    register(spark)
    return files.unionByName(spark.readStream.format(SOURCE).load(root))


def table_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, max_files: int | None = None
) -> DataFrame:
    """New Parquet files of ``<folder>/<name>.parquet`` as a stream, be it one file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # As a plain path, a stream takes folders only; a pattern may match either.
    return reader.parquet(f"{folder.rstrip('/')}/{name}[.]parquet")

"""The landing zone: dated folders ``<root>/YYYY/MM/DD/archivos/`` holding whole files.

A listing is a DataFrame ``(path, modificationTime, length, content)`` as Spark's
``binaryFile`` source gives it. It can come from the files themselves
(:func:`read_landing_files`) or from a stored listing table; every operator takes either.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgauge.functions.paths import MEDIA_EXTENSIONS, file_extension, landing_day_of, landing_day_prefix
from skillgauge.schemas import LANDING
from skillgauge.session import prepare
from skillgauge.sources.lake import path_exists
from skillgauge.sources.skipped import SOURCE, register

SCHEME = r"^([A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?)?"


def leave_media_unread(files: DataFrame) -> DataFrame:
    """``binaryFile`` rows, with NULL as the ``content`` of media files.

    The test is on the reader's own file metadata, so Spark drops media files from the scan
    that reads bytes before it opens them. They may be larger than the reader's size limit.
    """
    media = file_extension(F.col("_metadata.file_name")).isin(*MEDIA_EXTENSIONS)
    columns = LANDING.fieldNames()
    catalogued = files.where(media).withColumn("content", F.lit(None).cast("binary"))
    return catalogued.select(*columns).unionByName(files.where(~media).select(*columns))


def read_landing_files(
    spark: SparkSession, root: str, day: dt.date | None = None, skipped: bool = True, pass_over_unreadable: bool = False
) -> DataFrame:
    """List landing files at any depth.

    With ``day`` only that day's ``archivos`` folder is listed. A missing day folder
    gives an empty listing, but a missing root raises, so a typo cannot clear a day.
    Media files are listed without their bytes. Spark's ``binaryFile`` source reads the bulk.
    Empty files and names that start with '_' or '.', which it skips, come from
    :mod:`skillgauge.sources.skipped`; turn them off with ``skipped`` on file systems that
    pyarrow cannot open. A file that cannot be read ends the job that asks for its bytes, unless
    ``pass_over_unreadable`` leaves it out.
    """
    prepare(spark)
    if not path_exists(spark, root):
        raise FileNotFoundError(f"landing root {root} does not exist")
    location = landing_day_prefix(root, day) if day is not None else root
    if not path_exists(spark, location):
        return spark.createDataFrame([], LANDING)
    df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("ignoreCorruptFiles", str(pass_over_unreadable).lower())
        .load(location)
    )
    # Paths come with the scheme that the file system reports; give them the root's own.
    written = re.match(SCHEME, root)[0]
    files = leave_media_unread(df).withColumn("path", F.regexp_replace("path", SCHEME, written))
    if not skipped:
        return files
    register(spark)
    # The day's folder is written as the root is, so these paths need no change.
    return files.unionByName(spark.read.format(SOURCE).load(location))


def landing_scan(listing: DataFrame, root: str, day: dt.date) -> DataFrame:
    """Files of one landing day at any depth below its ``archivos`` folder, directory
    markers excluded. The prefix test is pushed down to the Parquet scan of a stored
    listing."""
    prefix = landing_day_prefix(root, day)
    return listing.where(
        F.col("path").startswith(prefix) & ~F.col("path").endswith("/")
    )


def landing_files_all_days(listing: DataFrame, root: str) -> DataFrame:
    """Files of every landing day, each with its ``landing_date``. Files outside a
    zero-padded ``archivos`` day folder and directory markers belong to no day."""
    return listing.withColumn("landing_date", landing_day_of(F.col("path"), root)).where(
        F.col("landing_date").isNotNull()
    )

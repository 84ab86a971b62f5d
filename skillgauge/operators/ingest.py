"""Landing files to Bronze rows.

Each file is classified by extension into a route. Media files are catalogued by name,
URI and format without reading their bytes; JSON files keep their parsed value, or are
wrapped as raw text when malformed; every other file is decoded as UTF-8 and wrapped as
``{"raw_text": ...}``. Files that are not media and not valid UTF-8 are set aside as
ingest failures while the rest still load. No step shuffles: every file is handled where
it is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgauge.functions.paths import (
    ROUTE_JSON,
    ROUTE_MEDIA,
    ROUTE_TEXT,
    file_extension,
    file_name_of,
    ingest_route,
)
from skillgauge.functions.payload import is_single_json, json_or_wrapped, utf8_text, wrap_raw_text

# Sentence stored as the text of a media file until an external service transcribes it.
MEDIA_PLACEHOLDER = "[PROCESSED BY API] External processing requested for "

NOT_UTF8_ERROR = "content is not valid UTF-8 text"
UNOPENED_ERROR = "file cannot be opened or read to its end"


def classify_files(listing: DataFrame) -> DataFrame:
    """Add ``file_name``, lower-cased ``file_ext`` and ingest ``route`` to a listing."""
    return (
        listing.withColumn("file_name", file_name_of(F.col("path")))
        .withColumn("file_ext", file_extension(F.col("file_name")))
        .withColumn("route", ingest_route(F.col("file_ext")))
    )


def _metadata_only(listing: DataFrame) -> DataFrame:
    return listing.select(*[c for c in listing.columns if c != "content"])


def media_manifest(listing: DataFrame, placeholder: str = MEDIA_PLACEHOLDER) -> DataFrame:
    """``(path, file_name, extracted_content)`` for media files. The ``content`` column is
    dropped before anything else, so no media bytes are read."""
    files = classify_files(_metadata_only(listing)).where(F.col("route") == ROUTE_MEDIA)
    manifest = F.to_json(
        F.struct(
            F.concat(F.lit(placeholder), F.col("file_name")).alias("raw_text"),
            F.col("path").alias("source_uri"),
            F.col("file_ext").alias("format"),
        )
    )
    return files.select("path", "file_name", manifest.alias("extracted_content"))


def _readable(listing: DataFrame, route: str | None) -> DataFrame:
    files = classify_files(listing).where(F.col("route") != ROUTE_MEDIA)
    if route is not None:
        files = files.where(F.col("route") == route)
    return files.withColumn("text", utf8_text(F.col("content"))).drop("content")


def catalogue_media(listing: DataFrame) -> DataFrame:
    """The media files of :func:`decode_files`. Their ``content`` is never touched."""
    return (
        classify_files(_metadata_only(listing))
        .where(F.col("route") == ROUTE_MEDIA)
        .withColumn("text", F.lit(None).cast("string"))
        .withColumn("readable", F.lit(True))
    )


def decode_texts(listing: DataFrame) -> DataFrame:
    """The files of :func:`decode_files` that are not media."""
    return _readable(listing, None).withColumn("readable", F.col("text").isNotNull())


def decode_files(listing: DataFrame) -> DataFrame:
    """Every file with ``file_name``, ``file_ext``, ``route``, decoded ``text`` (NULL for
    media and for bytes that are not UTF-8) and ``readable``. Media rows never touch
    ``content``. Staging this frame lets Bronze rows, failures and counts come from one
    read of the files."""
    return catalogue_media(listing).unionByName(decode_texts(listing))


def bronze_rows_from_decoded(
    decoded: DataFrame, now: dt.datetime | Column, placeholder: str = MEDIA_PLACEHOLDER
) -> DataFrame:
    """Bronze rows of readable decoded files, stamped with ``now`` (a time, or a column of times)."""
    content = (
        F.when(
            F.col("route") == ROUTE_MEDIA,
            F.to_json(
                F.struct(
                    F.concat(F.lit(placeholder), F.col("file_name")).alias("raw_text"),
                    F.col("path").alias("source_uri"),
                    F.col("file_ext").alias("format"),
                )
            ),
        )
        .when(F.col("route") == ROUTE_JSON, json_or_wrapped(F.col("text")))
        .otherwise(wrap_raw_text(F.col("text")))
    )
    return decoded.where(F.col("readable")).select(
        "file_name",
        F.col("path").alias("file_path"),
        content.alias("extracted_content"),
        F.lit(now).cast("timestamp").alias("ingestion_timestamp"),
    )


def failures_from_decoded(decoded: DataFrame) -> DataFrame:
    """``(file, error)`` for decoded files that are not readable."""
    return decoded.where(~F.col("readable")).select(
        F.col("path").alias("file"), F.lit(NOT_UTF8_ERROR).alias("error")
    )


def text_ingest(listing: DataFrame) -> DataFrame:
    """``(path, extracted_content)`` for text-route files that are valid UTF-8: the whole
    decoded text, markup, carriage returns and byte-order mark kept, as ``raw_text``."""
    return (
        _readable(listing, ROUTE_TEXT)
        .where(F.col("text").isNotNull())
        .select("path", wrap_raw_text(F.col("text")).alias("extracted_content"))
    )


def json_ingest(listing: DataFrame) -> DataFrame:
    """``(path, extracted_content, is_wrapped)`` for JSON-route files that are valid UTF-8.
    Exactly one JSON value is kept as that value; anything else (two records on two
    lines, a byte-order mark, empty or truncated text) is wrapped as raw text, which is
    not a failure."""
    files = _readable(listing, ROUTE_JSON).where(F.col("text").isNotNull())
    content = json_or_wrapped(F.col("text"))
    return files.select(
        "path",
        content.alias("extracted_content"),
        (~F.col("text").isNotNull() | ~is_single_json(F.col("text"))).alias("is_wrapped"),
    )


def bronze_rows(
    listing: DataFrame, now: dt.datetime, placeholder: str = MEDIA_PLACEHOLDER
) -> DataFrame:
    """One Bronze row per readable file: media manifests plus decoded text and JSON, all
    stamped with one ingestion time ``now`` (UTC)."""
    media = media_manifest(listing, placeholder).select(
        F.col("file_name"), F.col("path").alias("file_path"), "extracted_content"
    )
    readable = _readable(listing, None).where(F.col("text").isNotNull())
    decoded = readable.select(
        "file_name",
        F.col("path").alias("file_path"),
        F.when(F.col("route") == ROUTE_JSON, json_or_wrapped(F.col("text")))
        .otherwise(wrap_raw_text(F.col("text")))
        .alias("extracted_content"),
    )
    return media.unionByName(decoded).withColumn(
        "ingestion_timestamp", F.lit(now).cast("timestamp")
    )


def ingest_failures(listing: DataFrame) -> DataFrame:
    """``(file, error)`` for files that are not media and not valid UTF-8. Empty files
    decode to '' and are not failures."""
    return (
        _readable(listing, None)
        .where(F.col("text").isNull())
        .select(F.col("path").alias("file"), F.lit(NOT_UTF8_ERROR).alias("error"))
    )


def file_outcomes(listing: DataFrame) -> DataFrame:
    """Listing metadata plus ``route`` and ``outcome`` ('loaded' or 'failed') per file. Bytes go no
    further than the UTF-8 check, and those of media files are not read."""
    media = classify_files(_metadata_only(listing)).where(F.col("route") == ROUTE_MEDIA)
    other = _readable(listing, None)
    checked = F.when(F.col("text").isNotNull(), F.lit("loaded")).otherwise(F.lit("failed"))
    return media.withColumn("outcome", F.lit("loaded")).unionByName(other.withColumn("outcome", checked).drop("text"))


def ingest_summary(day_files: DataFrame) -> DataFrame:
    """Per ``landing_date``: processed and failed counts and a status that is 'error'
    when any file failed. Good files count as processed even on an 'error' day."""
    outcomes = file_outcomes(day_files)
    return (
        outcomes.groupBy("landing_date")
        .agg(
            F.count_if(F.col("outcome") == "loaded").alias("processed_count"),
            F.count_if(F.col("outcome") == "failed").alias("failed_count"),
        )
        .select(
            "landing_date",
            F.when(F.col("failed_count") > 0, F.lit("error"))
            .otherwise(F.lit("success"))
            .alias("status"),
            "processed_count",
            "failed_count",
        )
    )


def summary_from_decoded(decoded: DataFrame) -> DataFrame:
    """``ingest_summary`` from decoded files that carry ``landing_date``."""
    return (
        decoded.groupBy("landing_date")
        .agg(
            F.count_if(F.col("readable")).alias("processed_count"),
            F.count_if(~F.col("readable")).alias("failed_count"),
        )
        .select(
            "landing_date",
            F.when(F.col("failed_count") > 0, F.lit("error")).otherwise(F.lit("success")).alias("status"),
            "processed_count",
            "failed_count",
        )
    )

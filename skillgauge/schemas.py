"""Declared schemas of the lake tables. Parquet reads every column back as nullable, so
the REQUIRED columns are also listed and checked by the writers."""

from pyspark.sql import types as T

LANDING = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modificationTime", T.TimestampType()),
    T.StructField("length", T.LongType()),
    T.StructField("content", T.BinaryType()),
])

BRONZE = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("extracted_content", T.StringType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])
BRONZE_REQUIRED = ("file_name", "file_path", "ingestion_timestamp")

SILVER = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("skill_name", T.StringType()),
    T.StructField("seniority_level", T.StringType()),
    T.StructField("execution_date", T.DateType()),
    T.StructField("processed_timestamp", T.TimestampType()),
])
SILVER_REQUIRED = tuple(f.name for f in SILVER.fields)

DLQ = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("error_reason", T.StringType()),
    T.StructField("execution_date", T.DateType()),
])
DLQ_REQUIRED = ("execution_date",)

TAXONOMY = T.StructType([
    T.StructField("keyword", T.StringType()),
    T.StructField("standardized_name", T.StringType()),
    T.StructField("skill_category", T.StringType()),
    T.StructField("language", T.StringType()),
])

GOLD = T.StructType([
    T.StructField("skill_name", T.StringType()),
    T.StructField("seniority_level", T.StringType()),
    T.StructField("frequency", T.LongType()),
    T.StructField("demand_score_1_to_5", T.LongType()),
    T.StructField("learning_url", T.StringType()),
    T.StructField("processed_timestamp", T.TimestampType()),
])

FAILURES = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("error", T.StringType()),
])

INGEST_REPORT = T.StructType([
    T.StructField("status", T.StringType()),
    T.StructField("processed_count", T.LongType()),
    T.StructField("failed_count", T.LongType()),
])

# The three seniority levels, spelled as the reports show them.
LEVELS = ("Junior", "Senior", "Arquitecto")

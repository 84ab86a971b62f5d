"""The input tables of a run, one Parquet dataset per table in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skillgauge.session import prepare


class TableFolder:
    """Reads ``<folder>/<name>.parquet``.

    Tables: ``landing_files`` (a binary-file listing of the landing zone),
    ``raw_transcriptions`` (Bronze), ``normalized_skills`` (Silver),
    ``normalized_skills_dlq`` (dead letters), ``skills_taxonomy`` and ``market_trends``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = prepare(spark)
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    def landing_files(self) -> DataFrame:
        return self.table("landing_files")

    def bronze(self) -> DataFrame:
        return self.table("raw_transcriptions")

    def silver(self) -> DataFrame:
        return self.table("normalized_skills")

    def dlq(self) -> DataFrame:
        return self.table("normalized_skills_dlq")

    def taxonomy(self) -> DataFrame:
        return self.table("skills_taxonomy")

    def market_trends(self) -> DataFrame:
        return self.table("market_trends")

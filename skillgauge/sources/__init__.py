"""Readers and writers: the folder of input tables, the landing listing, and the lake
tables (Bronze, Silver, dead letters, Gold) stored as partitioned Parquet."""

from skillgauge.sources.tables import TableFolder

__all__ = ["TableFolder"]

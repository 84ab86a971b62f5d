"""Default parameters of the table-level jobs."""

import datetime as dt

# URI prefix of the landing zone as recorded in the landing listing.
LANDING_ROOT = "file:/lake/landing"

# Day processed by the single-day jobs, and the span covered by backfills and series.
DAY = dt.date(2026, 3, 3)
SPAN_START = dt.date(2026, 1, 5)
SPAN_END = dt.date(2026, 4, 4)

# Dashboard parameters.
AS_OF = dt.date(2026, 4, 4)
WINDOW_DAYS = 30
LEVELS = ("Senior",)

# Comparison dates of the score-change report.
BEFORE = dt.date(2026, 3, 5)
AFTER = dt.date(2026, 4, 4)

# Ecosystem kept by the taxonomy enrichment.
LANGUAGE = "java"


def ingest_time(day: dt.date) -> dt.datetime:
    """Ingestion time of a daily run: 06:00 UTC on the day."""
    return dt.datetime.combine(day, dt.time(6, 0))


def normalize_time(day: dt.date) -> dt.datetime:
    """Processing time of a daily normalise run: 12:00 UTC on the day."""
    return dt.datetime.combine(day, dt.time(12, 0))


# Ingestion time of whole-span loads: 06:00 UTC on the day after the span.
SPAN_INGEST_TIME = dt.datetime(2026, 4, 5, 6, 0)

# Keyword changes whose effect is previewed: a new name for each keyword, or none to remove it.
TAXONOMY_CHANGES = (
    ("python", "Python"),
    ("javascript", "JavaScript"),
    ("liderazgo", "Leadership"),
    ("k8s", None),
)

# First day and length of the mention forecast.
FORECAST_START = dt.date(2026, 3, 22)
FORECAST_DAYS = 14

# Smallest share and number of documents for a technology stack.
STACK_SHARE = 0.01
STACK_DOCUMENTS = 5

# Searches answered from the document index, and the documents listed for each.
SEARCHES = ("microservicios kafka", "remote payments platform", "banca seguros logística")
SEARCH_RESULTS = 50

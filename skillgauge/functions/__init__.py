"""Column expressions shared by the operators. All are built-in Spark functions, so they
run inside whole-stage code generation with no Python in the hot path."""

from skillgauge.functions.levels import seniority_of
from skillgauge.functions.paths import (
    file_extension,
    file_name_of,
    ingest_route,
    landing_day_of,
    path_day_token,
    prefix_day_of,
)
from skillgauge.functions.payload import (
    is_single_json,
    json_or_wrapped,
    search_text_of,
    utf8_text,
)

__all__ = [
    "file_extension",
    "file_name_of",
    "ingest_route",
    "is_single_json",
    "json_or_wrapped",
    "landing_day_of",
    "path_day_token",
    "prefix_day_of",
    "search_text_of",
    "seniority_of",
    "utf8_text",
]

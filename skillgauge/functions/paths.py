"""Landing paths: base names, extensions, ingest routes and the day a path belongs to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Extensions whose bytes are never read: they are catalogued for external transcription.
MEDIA_EXTENSIONS = ("mp4", "pdf", "mp3", "doc", "ppt")
JSON_EXTENSION = "json"

ROUTE_MEDIA = "media"
ROUTE_JSON = "json"
ROUTE_TEXT = "text"


def file_name_of(path: Column) -> Column:
    """Text after the last '/'."""
    return F.substring_index(path, "/", -1)


def file_extension(file_name: Column) -> Column:
    """Lower-cased text after the last '.', or '' when the name has no '.'."""
    return F.when(
        F.instr(file_name, ".") > 0, F.lower(F.substring_index(file_name, ".", -1))
    ).otherwise(F.lit(""))


def ingest_route(ext: Column) -> Column:
    """'media', 'json' or 'text' for a lower-cased extension."""
    return (
        F.when(ext.isin(*MEDIA_EXTENSIONS), F.lit(ROUTE_MEDIA))
        .when(ext == JSON_EXTENSION, F.lit(ROUTE_JSON))
        .otherwise(F.lit(ROUTE_TEXT))
    )


def _quoted(text: str) -> str:
    return "\\Q" + text + "\\E"


def landing_day_of(path: Column, root: str) -> Column:
    """Landing day of a file: the zero-padded ``<root>/YYYY/MM/DD/archivos/`` folder it sits
    in, at any depth. NULL for directory markers, other folders and invalid dates."""
    pattern = "^" + _quoted(root.rstrip("/")) + r"/(\d{4}/\d{2}/\d{2})/archivos/.*[^/]$"
    token = F.regexp_extract(path, pattern, 1)
    return F.when(token != "", F.try_to_date(token, "yyyy/MM/dd"))


def prefix_day_of(path: Column, root: str) -> Column:
    """Date of the ``<root>/YYYY/MM/DD/`` prefix of a path when it is a valid zero-padded
    date, whatever folder follows; NULL otherwise. Used to partition Bronze."""
    pattern = "^" + _quoted(root.rstrip("/")) + r"/(\d{4}/\d{2}/\d{2})/"
    token = F.regexp_extract(path, pattern, 1)
    return F.when(token != "", F.try_to_date(token, "yyyy/MM/dd"))


def path_day_token(day: dt.date, slashes: bool = True) -> str:
    """'/YYYY/MM/DD/' (or 'YYYY/MM/DD') for a date, as it appears in landing paths."""
    token = day.strftime("%Y/%m/%d")
    return f"/{token}/" if slashes else token


def landing_day_prefix(root: str, day: dt.date) -> str:
    """Folder prefix of one landing day: ``<root>/YYYY/MM/DD/archivos/``."""
    return f"{root.rstrip('/')}/{day.strftime('%Y/%m/%d')}/archivos/"


def bronze_day_of(path: Column, root: str) -> Column:
    """Bronze partition of a path: its prefix day when that is the only day the path can
    mention, else NULL.

    A path is filed under day D only when it starts with ``<root>/YYYY/MM/DD/`` for a valid
    zero-padded D and nothing after that prefix has a digit, '/' and digit in a row, so no
    other 'YYYY/MM/DD' text can occur in it. Every path containing a day's text is
    therefore in that day's partition or in the NULL partition, and a day's selection or
    replacement reads just those two.
    """
    pattern = "^" + _quoted(root.rstrip("/")) + r"/(\d{4}/\d{2}/\d{2})(/.*)$"
    token = F.regexp_extract(path, pattern, 1)
    rest = F.regexp_extract(path, pattern, 2)
    unambiguous = ~rest.rlike(r"\d/\d|^/\d")
    return F.when(
        (token != "") & unambiguous, F.try_to_date(token, "yyyy/MM/dd")
    )

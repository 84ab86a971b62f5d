"""Bronze documents to skill mentions (Silver) and dead letters.

A document's search text is its payload rendered as lower-case JSON. Each taxonomy
keyword that is a substring of it is one mention (no word boundaries: 'java' matches
'javascript'). The document's seniority level comes from ordered phrase rules on the
same text. Documents with no keyword go to the dead-letter table.

All keywords are searched for at once by one pattern, in the task that reads the text, so
documents are never shuffled and the number of keywords hardly matters.
"""

from __future__ import annotations

import datetime as dt
import re
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgauge.functions.levels import DEFAULT_LEVEL, DEFAULT_LEVEL_RULES, seniority_of
from skillgauge.functions.paths import path_day_token
from skillgauge.functions.payload import is_single_json, search_text_of

NO_SKILLS_REASON = "No relevant Java skills detected"
INVALID_PAYLOAD_REASON = "Payload is missing or is not valid JSON"
UNKNOWN_FILE = "UNKNOWN"

PUNCTUATION = re.compile(r"[!-/:-@\[-^`{-~]")


def taxonomy_load(taxonomy: DataFrame) -> DataFrame:
    """``(keyword, standardized_name)``: one row per lower-cased keyword, the smallest
    name in code-point order winning. Rows with a NULL keyword or name are dropped;
    keywords are not trimmed, and an empty keyword stays (it matches every document)."""
    return (
        taxonomy.where(F.col("keyword").isNotNull() & F.col("standardized_name").isNotNull())
        .groupBy(F.lower(F.col("keyword")).alias("keyword"))
        .agg(F.min("standardized_name").alias("standardized_name"))
    )


def bronze_day_scan(bronze: DataFrame, day: dt.date, landing_only: bool = False) -> DataFrame:
    """Bronze rows one day's normalise run reads: ingested on ``day`` (UTC) or with the
    day's 'YYYY/MM/DD' anywhere in the path. A file landed on one day and ingested on
    another is selected by both days, so it counts twice in Gold; ``landing_only``
    selects by the path alone, so each file belongs to one day."""
    on_path = F.col("file_path").contains(path_day_token(day, False))
    if landing_only:
        return bronze.where(on_path)
    start = dt.datetime.combine(day, dt.time(0, 0))
    end = start + dt.timedelta(days=1)
    ts = F.col("ingestion_timestamp")
    in_day = (ts >= F.lit(start).cast("timestamp")) & (ts < F.lit(end).cast("timestamp"))
    return bronze.where(in_day | on_path)


def scan_days(path: Column, ingested: Column) -> Column:
    """Every day whose ``bronze_day_scan`` selects a row: that of its ingestion (UTC) and each
    'YYYY/MM/DD' in its path."""
    tokens = F.regexp_extract_all(path, F.lit(r"(?=(\d{4}/\d{2}/\d{2}))"), F.lit(1))
    mentioned = F.transform(tokens, lambda token: F.try_to_date(token, "yyyy/MM/dd"))
    return F.array_compact(F.array_union(F.array(F.to_date(ingested)), mentioned))


def with_search_text(bronze: DataFrame, payload: str = "extracted_content") -> DataFrame:
    """Add the lower-case search text."""
    return bronze.withColumn("search_text", search_text_of(F.col(payload)))


def with_seniority(docs: DataFrame, rules=DEFAULT_LEVEL_RULES, default=DEFAULT_LEVEL) -> DataFrame:
    """Add the seniority level from the search text."""
    return docs.withColumn("seniority_level", seniority_of(F.col("search_text"), rules, default))


def keyword_pattern(keywords: list[str]) -> str:
    """A pattern for the longest keyword that starts at a place. Keywords are sorted, distinct and
    not all empty. Those that begin alike share the beginning, so a text is read once for all."""
    branches = []
    for _, group in groupby(filter(None, keywords), key=lambda keyword: keyword[0]):
        alike = list(group)
        start = commonprefix(alike)
        rest = [keyword[len(start) :] for keyword in alike]
        branches.append(PUNCTUATION.sub(r"\\\g<0>", start) + (keyword_pattern(rest) if any(rest) else ""))
    return f"(?:{'|'.join(branches)})" + ("?" if "" in keywords else "")


def _with_beginnings(keywords: list[str]) -> list[tuple[str, str]]:
    """Each keyword (sorted, distinct, not empty) with itself and all others that it begins with."""
    pairs, open_keywords = [], []
    for keyword in keywords:
        while open_keywords and not keyword.startswith(open_keywords[-1]):
            open_keywords.pop()
        open_keywords.append(keyword)
        pairs += [(keyword, start) for start in open_keywords]
    return pairs


def match_keywords(docs: DataFrame, keywords: DataFrame, how: str = "inner") -> DataFrame:
    """Pair each document (with ``search_text``) with every keyword it contains; adds
    ``keyword`` and ``standardized_name``. ``how='left'`` keeps unmatched documents with
    NULL keyword. Repeated documents are kept and matched separately.

    One pattern finds the longest keyword at every place of a text; a small table adds the
    shorter ones that it begins with. The keyword list passes through the driver, and each
    task holds it, as text and as a pattern.
    """
    names = {row.keyword: row.standardized_name for row in keywords.select("keyword", "standardized_name").collect()}
    words = sorted(filter(None, names))
    pairs = _with_beginnings(words) + ([("", "")] if "" in names else [])
    table = docs.sparkSession.createDataFrame(
        [(longest, keyword, names[keyword]) for longest, keyword in pairs],
        "_longest string, keyword string, standardized_name string",
    )
    found = F.array().cast("array<string>")
    if words:
        found = F.array_distinct(F.regexp_extract_all("search_text", F.lit(f"(?=({keyword_pattern(words)}))"), F.lit(1)))
    if "" in names:
        found = F.array_append(found, F.lit(""))
    # For a plain explode, Spark first filters on what was found, which searches every text again.
    # The join drops texts without a keyword.
    matched = (
        docs.withColumn("_found", found)
        .withColumn("_longest", F.explode_outer("_found"))
        .join(F.broadcast(table), "_longest", how)
    )
    # A keyword that several longer ones begin with counts for the first of them.
    beginning = F.filter("_found", lambda longest: longest.startswith(F.col("keyword")))
    first = (F.col("keyword") == "") | (F.col("_longest") == F.get(beginning, F.lit(0)))
    return matched.where(F.col("_longest").isNull() | first).drop("_found", "_longest")


def skill_match(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``(file_name, file_path, ingestion_timestamp, keyword, skill_name)``: one row per
    Bronze row and keyword found in its search text."""
    docs = with_search_text(bronze).select(
        "file_name", "file_path", "ingestion_timestamp", "search_text"
    )
    return match_keywords(docs, taxonomy_load(taxonomy)).select(
        "file_name",
        "file_path",
        "ingestion_timestamp",
        "keyword",
        F.col("standardized_name").alias("skill_name"),
    )


def classified_matches(docs: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Bronze rows with their level and every matched keyword, unmatched rows kept with
    NULL keyword. The search text is dropped right after the join."""
    prepared = with_seniority(with_search_text(docs))
    return match_keywords(prepared, taxonomy_load(taxonomy), "left").drop("search_text")


def _file_name_or_unknown() -> Column:
    return F.coalesce(F.col("file_name"), F.lit(UNKNOWN_FILE)).alias("file_name")


def dated_mentions(matches: DataFrame, now: dt.datetime | Column) -> DataFrame:
    """Silver rows from matched documents that carry ``execution_date``, stamped with ``now`` (a time,
    or a column of times)."""
    return matches.where(F.col("keyword").isNotNull()).select(
        _file_name_or_unknown(),
        F.col("standardized_name").alias("skill_name"),
        "seniority_level",
        "execution_date",
        F.lit(now).cast("timestamp").alias("processed_timestamp"),
    )


def dated_dead_letters(matches: DataFrame) -> DataFrame:
    """Dead letters from documents that carry ``execution_date`` and matched no keyword."""
    return matches.where(F.col("keyword").isNull()).select(
        _file_name_or_unknown(), F.lit(NO_SKILLS_REASON).alias("error_reason"), "execution_date"
    )


def silver_from_matches(matches: DataFrame, day: dt.date, now: dt.datetime) -> DataFrame:
    """Silver rows from matched documents of one day, stamped with ``now``."""
    return dated_mentions(matches.withColumn("execution_date", F.lit(day)), now)


def dlq_from_matches(matches: DataFrame, day: dt.date) -> DataFrame:
    """Dead letters from documents of one day that matched no keyword."""
    return dated_dead_letters(matches.withColumn("execution_date", F.lit(day)))


def silver_rows(bronze: DataFrame, taxonomy: DataFrame, day: dt.date, now: dt.datetime) -> DataFrame:
    """Silver rows of one day: one per selected Bronze row and matched keyword, with the
    row's level, ``execution_date = day`` and ``processed_timestamp = now``."""
    matches = classified_matches(bronze_day_scan(bronze, day), taxonomy)
    return silver_from_matches(matches, day, now)


def dlq_no_skills(bronze: DataFrame, taxonomy: DataFrame, day: dt.date) -> DataFrame:
    """Dead letters of one day: selected Bronze rows with no keyword. NULL or malformed
    payloads are searched as wrapped raw text and land here only when nothing matches."""
    docs = with_search_text(bronze_day_scan(bronze, day)).select("file_name", "search_text")
    matched = match_keywords(docs, taxonomy_load(taxonomy), "left")
    return dlq_from_matches(matched, day)


def rejected_payloads(rows: DataFrame, day: dt.date) -> DataFrame:
    """Dead letters for Bronze rows whose payload is NULL or not one valid JSON value,
    in strict mode, where such payloads are rejected instead of searched."""
    return rows.select(
        _file_name_or_unknown(),
        F.lit(INVALID_PAYLOAD_REASON).alias("error_reason"),
        F.lit(day).cast("date").alias("execution_date"),
    )


def dlq_errors(bronze: DataFrame, taxonomy: DataFrame, day: dt.date) -> DataFrame:
    """All dead letters of one day in strict mode: a NULL or invalid payload is rejected
    with its own reason instead of being searched; a valid one with no keyword gets the
    no-skills reason."""
    selected = bronze_day_scan(bronze, day)
    valid = is_single_json(F.col("extracted_content"))
    invalid = rejected_payloads(selected.where(~valid), day)
    docs = with_search_text(selected.where(valid)).select("file_name", "search_text")
    unmatched = dlq_from_matches(match_keywords(docs, taxonomy_load(taxonomy), "left"), day)
    return invalid.unionByName(unmatched)

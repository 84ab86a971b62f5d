"""Per-document views of Bronze: each document's level and skills, skill pairs found
together, keyword coverage, taxonomy enrichment and candidate terms for new keywords.

Documents are matched once with the broadcast keyword join; per-document results are
then grouped by a narrow key (path, time and a payload digest), so whole texts are not
shuffled. Pairs are formed only among one document's distinct skills, a set bounded by
the taxonomy size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgauge.operators.audits import content_key, keep_latest_rows
from skillgauge.operators.matching import (
    match_keywords,
    taxonomy_load,
    with_search_text,
    with_seniority,
)

# Relative standard deviation of the distinct-document sketches (HyperLogLog++).
APPROX_RSD = 0.01


def skill_profile(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """One row per distinct whole Bronze row: level, sorted distinct skills, matches."""
    docs = with_seniority(with_search_text(bronze)).select(
        "file_path",
        "file_name",
        "ingestion_timestamp",
        content_key().alias("_content_key"),
        "seniority_level",
        "search_text",
    )
    matched = match_keywords(docs, taxonomy_load(taxonomy), "left").drop("search_text")
    return matched.groupBy("file_path", "file_name", "ingestion_timestamp", "_content_key").agg(
        F.first("seniority_level").alias("seniority_level"),
        F.array_sort(F.collect_set("standardized_name")).alias("skills"),
        F.count_distinct("keyword").alias("keyword_matches"),
    ).drop("_content_key")


def _keyed_documents(bronze: DataFrame) -> DataFrame:
    return with_search_text(bronze).select(
        "file_path", "ingestion_timestamp", content_key().alias("_content_key"), "search_text"
    )


def document_skills(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``(file_path, skills)``: the sorted distinct skills of each path's latest Bronze row that has any."""
    matched = match_keywords(_keyed_documents(bronze), taxonomy_load(taxonomy)).select(
        "file_path", "ingestion_timestamp", "_content_key", "standardized_name"
    )
    latest = keep_latest_rows(matched, bronze)
    return latest.groupBy("file_path").agg(F.array_sort(F.collect_set("standardized_name")).alias("skills"))


def cooccurrence(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Unordered pairs of distinct skills (a < b) found together in a document, one
    document per path (its latest Bronze row), with the number of such documents.

    Every row is matched where it is read; the narrow match rows are then restricted to
    each path's latest row, so texts are never shuffled."""
    skills = document_skills(bronze, taxonomy).withColumnRenamed("skills", "_skills")
    n = F.size("_skills")
    pairs = skills.where(n >= 2).select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(1), n - 1),
                    lambda i: F.transform(
                        F.slice("_skills", i + 1, n),
                        lambda b: F.struct(F.element_at("_skills", i).alias("a"), b.alias("b")),
                    ),
                )
            )
        ).alias("_pair")
    )
    return pairs.groupBy(
        F.col("_pair.a").alias("skill_a"), F.col("_pair.b").alias("skill_b")
    ).agg(F.count(F.lit(1)).alias("documents"))


def approx_documents_per_skill(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Approximate distinct ``file_path`` count per skill with a HyperLogLog++ sketch,
    merged across tasks, so the cost does not grow with the number of paths.

    The sketch hashes its input with 64-bit xxHash, whose register indexes collide far
    more often than chance on near-identical path strings; feeding it the paths' SHA-256
    digests spreads them evenly, which keeps small counts (tens of documents) within
    about 1% of exact."""
    docs = with_search_text(bronze).select("file_path", "search_text")
    matched = match_keywords(docs, taxonomy_load(taxonomy))
    return matched.groupBy(F.col("standardized_name").alias("skill_name")).agg(
        F.approx_count_distinct(F.sha2(F.col("file_path"), 256), APPROX_RSD).cast("double").alias("approx_documents")
    )


def keyword_coverage(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rows matched by every loaded keyword, 0 for keywords never found."""
    keywords = taxonomy_load(taxonomy)
    docs = with_search_text(bronze).select("search_text")
    counts = match_keywords(docs, keywords).groupBy("keyword").agg(
        F.count(F.lit(1)).alias("matched_rows")
    )
    return keywords.join(counts, "keyword", "left").select(
        "keyword",
        F.col("standardized_name").alias("skill_name"),
        F.coalesce(F.col("matched_rows"), F.lit(0)).cast("long").alias("matched_rows"),
    )


def _version_pattern(keyword):
    """Regex finding the keyword as literal text, at most one space, then a version."""
    quoted = F.concat(
        F.lit("\\Q"), F.replace(keyword, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E")
    )
    return F.concat(quoted, F.lit(r" ?(\d+(?:\.\d+)*+)"))


def enrich(bronze: DataFrame, taxonomy: DataFrame, language: str) -> DataFrame:
    """Matches with category, ecosystem and the version mentioned right after the
    keyword, kept for one ecosystem."""
    attrs = (
        taxonomy.where(F.col("keyword").isNotNull())
        .groupBy(F.lower("keyword").alias("keyword"), "standardized_name")
        .agg(F.min("skill_category").alias("skill_category"), F.min("language").alias("language"))
        .where(F.col("language") == F.lit(language))
    )
    # Only the ecosystem's own keywords are searched for.
    keywords = taxonomy_load(taxonomy).join(attrs, ["keyword", "standardized_name"])
    docs = with_search_text(bronze).select("file_path", "ingestion_timestamp", "search_text")
    version = F.expr("nullif(regexp_extract(search_text, _pattern, 1), '')")
    matched = (
        match_keywords(docs, keywords.select("keyword", "standardized_name"))
        .withColumn("_pattern", _version_pattern(F.col("keyword")))
        .select("file_path", "ingestion_timestamp", "keyword", version.alias("version"))
    )
    return matched.join(keywords, "keyword").select(
        "file_path",
        "ingestion_timestamp",
        "keyword",
        F.col("standardized_name").alias("skill_name"),
        "skill_category",
        "language",
        "version",
    )


TERM_PATTERN = r"[\p{L}\p{Nd}+#]{2,}"
# A JSON string with an optional ':' after it; tokens ending in '":' are object keys.
JSON_STRING_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+":?'
JSON_ESCAPE = r"\\(u[0-9a-fA-F]{4}|.)"


def terms_in(search_text: Column) -> Column:
    """The terms of a search text, repeats included: runs of letters, digits, '+' and '#' (two or
    more) in its string values. Keys are left out, and escapes separate terms."""
    tokens = F.regexp_extract_all(search_text, F.lit(JSON_STRING_TOKEN), 0)
    values = F.filter(tokens, lambda t: ~t.endswith('":'))
    text = F.array_join(F.transform(values, lambda v: F.regexp_replace(v, JSON_ESCAPE, " ")), " ")
    return F.regexp_extract_all(text, F.lit(TERM_PATTERN), 0)


def unmatched_terms(bronze: DataFrame, taxonomy: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` terms found in most documents that matched no keyword (one document
    per path, its latest Bronze row). Terms are extracted where each row is read, so only
    term lists, not texts, reach the shuffle."""
    matched = match_keywords(_keyed_documents(bronze), taxonomy_load(taxonomy), "left")
    unmatched = matched.where(F.col("keyword").isNull())
    with_terms = unmatched.select(
        "file_path",
        "ingestion_timestamp",
        "_content_key",
        F.array_distinct(terms_in(F.col("search_text"))).alias("_terms"),
    )
    latest = keep_latest_rows(with_terms, bronze).dropDuplicates(["file_path"])
    terms = latest.select("file_path", F.explode("_terms").alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("documents"))
    best = counts.orderBy(F.col("documents").desc(), F.col("term")).limit(top)
    return best.select(
        "term",
        "documents",
        F.row_number().over(Window.orderBy(F.col("documents").desc(), F.col("term"))).cast("int").alias("rank"),
    )


def taxonomy_change(bronze: DataFrame, taxonomy: DataFrame, changes: DataFrame) -> DataFrame:
    """What ``changes`` to the taxonomy would do, per skill of the current or the changed one.

    ``changes`` holds lower-cased keywords, each once, with their new name, or NULL to remove
    them. Counts documents (each path's latest row) with the skill before and after, those
    that had no keyword at all and get one (``rescued``), and those left without any
    (``orphaned``). Both taxonomies are searched for in one pass."""
    names = (
        taxonomy_load(taxonomy)
        .withColumnRenamed("standardized_name", "_before")
        .join(changes.select("keyword", F.col("standardized_name").alias("_new"), F.lit(True).alias("_changed")), "keyword", "full")
        .select("keyword", "_before", F.when(F.col("_changed"), F.col("_new")).otherwise(F.col("_before")).alias("_after"))
    )
    matched = match_keywords(_keyed_documents(bronze), names.select("keyword", F.col("keyword").alias("standardized_name")))
    latest = keep_latest_rows(matched.select("file_path", "ingestion_timestamp", "_content_key", "keyword"), bronze)
    found = (
        latest.join(names, "keyword")
        .groupBy("file_path")
        .agg(F.collect_set("_before").alias("_before"), F.collect_set("_after").alias("_after"))
        .withColumn("skill_name", F.explode(F.array_union("_before", "_after")))
    )
    before, after = (F.array_contains(side, F.col("skill_name")) for side in ("_before", "_after"))
    counts = found.groupBy("skill_name").agg(
        F.count_if(before).alias("documents_before"),
        F.count_if(after).alias("documents_after"),
        F.count_if(after & (F.size("_before") == 0)).alias("rescued"),
        F.count_if(before & (F.size("_after") == 0)).alias("orphaned"),
    )
    skills = names.select(F.explode(F.array("_before", "_after")).alias("skill_name")).where("skill_name is not null")
    return skills.distinct().join(counts, "skill_name", "left").fillna(0)

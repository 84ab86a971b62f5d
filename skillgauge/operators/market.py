"""What the market asks for: skills per role, salaries per skill and business demand sheets.

Salary guides (XML) and demand sheets (CSV) are small documents that are right or wrong as a
whole, so each is parsed by a small Python function in the task that holds it. All joins and
counts are Spark's."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skillgauge.functions.levels import seniority_of
from skillgauge.functions.paths import JSON_EXTENSION, landing_day_of
from skillgauge.functions.payload import is_single_json, parsed_json, utf8_text
from skillgauge.operators.audits import content_key, keep_latest_rows
from skillgauge.operators.bronze_json import valid_payloads, variant_string
from skillgauge.operators.ingest import classify_files
from skillgauge.operators.matching import match_keywords, taxonomy_load, with_search_text, with_seniority
from skillgauge.session import shared_dir

# Where a record names its role, and where it lists the skills: the first pair present counts.
ROLE_FIELDS = (("role", "core_skills"), ("titulo", "requisitos"))

# What a role's own name says about its level; names without any of these words state none.
STATED_LEVEL_RULES = (("Senior", ("senior",)), ("Arquitecto", ("architect", "arquitect")), ("Junior", ("junior",)))

DEMAND_HEADER = "skill_category,skill_name,demand_level,related_roles,emerging_trend"
# One field and what ends it. A quoted field holds anything, with its quotes doubled.
CSV_FIELD = re.compile(r'(?:"((?:[^"]|"")*+)"|((?!")[^,\n]*?))(,|\r?\n|\Z)')
PLAIN_DECIMAL = re.compile(r"\d+(\.\d+)?", re.ASCII)


def skills_in(texts: DataFrame, column: str, taxonomy: DataFrame) -> DataFrame:
    """``(column, skill_name)``: the skills whose keywords stand in each distinct text.

    Texts are short and repeat a lot, so each is searched once."""
    distinct = texts.select(column).where(F.col(column).isNotNull()).distinct()
    found = match_keywords(distinct.withColumn("search_text", F.lower(column)), taxonomy_load(taxonomy))
    return found.select(column, F.col("standardized_name").alias("skill_name")).distinct()


def role_records(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``(file_path, item_index, role, items)``: records that name a role, in each path's latest
    Bronze row, with the strings of their skill list. ``keep`` names further columns of Bronze
    that each record takes along."""
    parsed = valid_payloads(bronze).withColumn("_content_key", content_key())
    value = F.col("_value")
    elements = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    records = parsed.select(
        "file_path", "ingestion_timestamp", "_content_key", *keep, F.posexplode(elements).alias("item_index", "_item")
    ).withColumn("_record", F.try_variant_get("_item", "$", "map<string,variant>"))

    def strings(field: str) -> Column:
        listed = F.try_variant_get(F.col("_record")[field], "$", "array<variant>")
        return F.filter(F.transform(listed, variant_string), lambda item: item.isNotNull())

    role, items = F.lit(None).cast("string"), F.lit(None).cast("array<string>")
    for name, skills in reversed(ROLE_FIELDS):
        named = variant_string(F.col("_record")[name])
        role, items = F.coalesce(named, role), F.when(named.isNotNull(), strings(skills)).otherwise(items)
    narrow = records.select(
        "file_path", "ingestion_timestamp", "_content_key", *keep, "item_index", role.alias("role"), items.alias("items")
    ).where(F.col("role").isNotNull())
    # A Bronze row stored twice gives the same records twice.
    return (
        keep_latest_rows(narrow, bronze)
        .dropDuplicates(["file_path", "item_index"])
        .select("file_path", "item_index", "role", "items", *keep)
    )


def record_skills(records: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """``(file_path, item_index, role, skill_name)``: the distinct skills each record lists."""
    listed = records.select("file_path", "item_index", "role", F.explode(F.array_distinct("items")).alias("item"))
    found = listed.join(skills_in(listed, "item", taxonomy), "item")
    return found.select("file_path", "item_index", "role", "skill_name").distinct()


def role_profiles(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per role and skill: records with the skill, all records of the role, and the share."""
    shared_dir(bronze.sparkSession)
    records = role_records(bronze).checkpoint()
    counts = record_skills(records, taxonomy).groupBy("role", "skill_name").agg(F.count("*").alias("records"))
    totals = records.groupBy("role").agg(F.count("*").alias("role_records"))
    return counts.join(totals, "role").select(
        "role", "skill_name", "records", "role_records", (F.col("records") / F.col("role_records")).alias("share")
    )


def level_placements(bronze: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Records by the level that their role states and the level that their whole file is scored
    under, with the skills they list and their share of all records that state that level."""
    shared_dir(bronze.sparkSession)
    classified = with_seniority(with_search_text(bronze)).drop("search_text")
    stated = seniority_of(F.lower("role"), STATED_LEVEL_RULES, None)
    records = (
        role_records(classified, ("seniority_level",))
        .select("*", stated.alias("stated_level"), F.col("seniority_level").alias("file_level"))
        .checkpoint()
    )
    skills = record_skills(records, taxonomy).groupBy("file_path", "item_index").agg(F.count("*").alias("skills"))
    placed = (
        records.join(skills, ["file_path", "item_index"], "left")
        .groupBy("stated_level", "file_level")
        .agg(F.count("*").alias("records"), F.coalesce(F.sum("skills"), F.lit(0)).alias("skill_mentions"))
    )
    stating = F.sum("records").over(Window.partitionBy("stated_level"))
    return placed.withColumn("share", F.col("records") / stating)


def guide_roles(content: bytes) -> list[tuple[str | None, str | None, float, str]]:
    """Country, currency, salary and requirements of each role of a salary guide; none if the
    bytes are not well-formed XML or not a guide."""
    try:
        guide = ET.fromstring(content)
    except (ET.ParseError, ValueError, LookupError):
        return []
    roles = []
    for country in guide.findall("country") if guide.tag == "salary_guide" else []:
        for role in country.findall("role"):
            salary = role.find("average_salary")
            amount = "" if salary is None else "".join(salary.itertext()).strip()
            if PLAIN_DECIMAL.fullmatch(amount):
                needs = "\n".join("".join(part.itertext()) for part in role.findall("key_requirements"))
                roles.append((country.get("code"), salary.get("currency"), float(amount), needs))
    return roles


def salary_roles(files: DataFrame) -> DataFrame:
    """``(country, currency, salary, requirements)`` of every role in the guides among ``files``."""

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [role for content in batch["content"] for role in guide_roles(content or b"")]
            yield pd.DataFrame(rows, columns=["country", "currency", "salary", "requirements"])

    guides = classify_files(files).where(F.col("file_ext") == "xml").select("content")
    return guides.mapInPandas(parse, "country string, currency string, salary double, requirements string")


def salaries_by_skill(files: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per country, currency and skill: roles that ask for it, and their mean, smallest and
    largest salary. Currencies are not converted."""
    shared_dir(files.sparkSession)
    roles = salary_roles(files).checkpoint()
    return (
        roles.join(skills_in(roles, "requirements", taxonomy), "requirements")
        .groupBy("country", "currency", "skill_name")
        .agg(
            F.count("*").alias("roles"),
            F.avg("salary").alias("avg_salary"),
            F.min("salary").alias("min_salary"),
            F.max("salary").alias("max_salary"),
        )
    )


def csv_records(text: str) -> Iterator[tuple[str, list[str]]]:
    """Each record as written and as fields; empty lines are skipped. A quote left open, or text
    after a closing quote, raises ``ValueError``."""
    start = at = 0
    fields: list[str] = []
    while at < len(text) or fields:
        field = CSV_FIELD.match(text, at)
        if field is None:
            raise ValueError("a quoted field does not end where its quote closes")
        quoted, plain, end = field.groups()
        fields.append(plain if quoted is None else quoted.replace('""', '"'))
        at = field.end()
        if end != ",":
            written = text[start : field.start(3)]
            if written:
                yield written, fields
            start, fields = at, []


def sheet_rows(content: bytes | None) -> list[tuple]:
    """``(record, five fields, reason)`` per record of a demand sheet. Rows with a reason are
    unusable: one record, or (record NULL) the whole sheet."""
    nothing = (None,) * 5
    try:
        records = list(csv_records((content or b"").decode("utf-8").removeprefix("\ufeff")))
    except UnicodeDecodeError:
        return [(None, *nothing, "not valid UTF-8")]
    except ValueError as error:
        return [(None, *nothing, str(error))]
    if not records or records[0][0] != DEMAND_HEADER:
        return [(None, *nothing, "does not start with the expected header")]
    return [
        (n, *(field or None for field in fields), None) if len(fields) == 5 else (n, *nothing, "not five fields")
        for n, (_, fields) in enumerate(records[1:], 1)
    ]


def demand_sheets(files: DataFrame) -> DataFrame:
    """Every record of the demand sheets (CSV) among ``files``, typed; ``reason`` says why a
    record or a whole sheet is unusable and is NULL for good records."""
    columns = ["record", "skill_category", "skill_name", "demand_level", "related_roles", "trend", "reason"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = pd.DataFrame(sheet_rows(content), columns=columns, dtype=object)
                found["record"] = found["record"].astype("Int64")
                found.insert(0, "path", path)
                yield found

    sheets = classify_files(files).where(F.col("file_ext") == "csv").select("path", "content")
    rows = sheets.mapInPandas(
        parse,
        "path string, record long, skill_category string, skill_name string, demand_level string,"
        " related_roles string, trend string, reason string",
    )
    trend = F.lower("trend")
    emerging = F.when(trend == "true", True).when(trend == "false", False)
    return rows.select(*rows.columns[:6], emerging.alias("emerging_trend"), "reason")


def trend_texts(files: DataFrame) -> DataFrame:
    """``(path, trend)``: what files call a trend. JSON files list trends under keys that end in
    '_trends', as strings or as objects with a 'trend'; demand sheets mark skills as emerging."""
    text = F.col("text")
    reports = (
        classify_files(files)
        .where(F.col("file_ext") == JSON_EXTENSION)
        .select("path", utf8_text(F.col("content")).alias("text"))
        .where(is_single_json(text))
        .select("path", parsed_json(text).alias("_value"))
    )
    value = F.col("_value")
    roots = F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.array(value))
    fields = F.try_variant_get("_root", "$", "map<string,variant>")
    lists = F.map_values(F.map_filter(fields, lambda key, _: key.endswith("_trends")))
    named = F.try_variant_get("_item", "$", "map<string,variant>")["trend"]
    listed = (
        reports.select("path", F.explode(roots).alias("_root"))
        .select("path", F.explode(lists).alias("_list"))
        .select("path", F.explode(F.try_variant_get("_list", "$", "array<variant>")).alias("_item"))
        .select("path", F.coalesce(variant_string(F.col("_item")), variant_string(named)).alias("trend"))
    )
    marked = demand_sheets(files).where("reason IS NULL AND emerging_trend").select("path", F.col("skill_name").alias("trend"))
    return listed.unionByName(marked).where("trend IS NOT NULL")


def emerging_trends(files: DataFrame, taxonomy: DataFrame, silver: DataFrame, root: str) -> DataFrame:
    """Per skill and month: landing files that call it a trend, and its mentions in Silver."""
    shared_dir(files.sparkSession)
    texts = trend_texts(files).checkpoint()
    month = F.trunc(landing_day_of(F.col("path"), root), "month").alias("month")
    named = (
        texts.join(skills_in(texts, "trend", taxonomy), "trend")
        .groupBy("skill_name", month)
        .agg(F.count_distinct("path").alias("trend_files"))
    )
    mentions = silver.groupBy("skill_name", F.trunc("execution_date", "month").alias("month")).agg(
        F.count("*").alias("mentions")
    )
    return named.join(mentions, ["skill_name", "month"], "left").fillna(0, ["mentions"])

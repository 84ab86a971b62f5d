"""Analyst access to the JSON payloads stored in Bronze.

Payloads are parsed into Spark's VARIANT type and read with
``try_variant_get``; arrays and objects are cast to ``array<variant>`` and
``map<string, variant>``, so no schema has to be inferred or declared."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skillgauge.functions.payload import is_single_json, parsed_json

POSTING_KEY = "titulo"


def _as_array(value: Column) -> Column:
    return F.try_variant_get(value, "$", "array<variant>")


def _as_object(value: Column) -> Column:
    return F.try_variant_get(value, "$", "map<string,variant>")


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def variant_string(value: Column) -> Column:
    """The string held by a variant; NULL when it is absent, null or not a string."""
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


def variant_text(value: Column) -> Column:
    """A string as itself, any other non-null value as its JSON text; NULL when absent
    or null."""
    kind = _kind(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), F.lit(None).cast("string"))
        .when(kind == "STRING", F.try_variant_get(value, "$", "string"))
        .otherwise(F.to_json(value))
    )


def valid_payloads(bronze: DataFrame) -> DataFrame:
    """Rows whose payload is one valid JSON value, with the parsed ``_value``."""
    payload = F.col("extracted_content")
    return bronze.where(is_single_json(payload)).withColumn("_value", parsed_json(payload))


def postings(bronze: DataFrame) -> DataFrame:
    """One row per posting: an object payload with a 'titulo' key, or each such object
    element of an array payload (``item_index`` is its 0-based position)."""
    parsed = valid_payloads(bronze)
    value = F.col("_value")
    as_object = _as_object(value)
    items = F.when(_as_array(value).isNotNull(), _as_array(value)).when(
        as_object.isNotNull() & F.map_contains_key(as_object, POSTING_KEY), F.array(value)
    )
    exploded = parsed.select(
        "file_path", "ingestion_timestamp", F.posexplode(items).alias("item_index", "_item")
    )
    obj = _as_object(F.col("_item"))
    kept = exploded.where(obj.isNotNull() & F.map_contains_key(obj, POSTING_KEY)).withColumn(
        "_obj", obj
    )
    def field(key: str) -> Column:
        return F.col("_obj").getItem(key)

    requisitos = _as_array(field("requisitos"))
    strings = F.transform(
        F.filter(requisitos, lambda e: _kind(e) == "STRING"),
        lambda e: F.try_variant_get(e, "$", "string"),
    )
    return kept.select(
        "file_path",
        "ingestion_timestamp",
        F.col("item_index").cast("int").alias("item_index"),
        variant_string(field("titulo")).alias("titulo"),
        variant_string(field("empresa")).alias("empresa"),
        variant_string(field("nivel")).alias("nivel"),
        variant_text(field("experiencia")).alias("experiencia"),
        F.when(requisitos.isNotNull(), strings).alias("requisitos"),
    )


def field_profile(bronze: DataFrame) -> DataFrame:
    """Fields carried by payloads: top-level object keys, and keys of object elements of
    array payloads written as '[].key'; rows holding each field and its occurrences."""
    parsed = valid_payloads(bronze)
    value = F.col("_value")
    top = F.map_keys(_as_object(value))
    nested = F.flatten(
        F.transform(
            _as_array(value),
            lambda e: F.coalesce(
                F.transform(F.map_keys(_as_object(e)), lambda k: F.concat(F.lit("[]."), k)),
                F.array().cast("array<string>"),
            ),
        )
    )
    fields = parsed.select(
        F.coalesce(top, nested, F.array().cast("array<string>")).alias("_fields")
    )
    per_row = fields.select(
        F.explode(F.array_distinct("_fields")).alias("field"), "_fields"
    ).select("field", F.size(F.filter("_fields", lambda f: f == F.col("field"))).alias("_n"))
    return per_row.groupBy("field").agg(
        F.count(F.lit(1)).alias("payload_rows"), F.sum("_n").cast("long").alias("occurrences")
    )

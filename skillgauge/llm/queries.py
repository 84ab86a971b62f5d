"""The operators applied to a folder of tables: ``documents``, ``labels``, ``pages`` and
``embeddings``, each read whole."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgauge.llm.embedding_dedup import embedding_duplicates
from skillgauge.llm.exact_dedup import WHITESPACE, exact_duplicates
from skillgauge.llm.language import identify_languages, learn_languages
from skillgauge.llm.licenses import scan_licenses
from skillgauge.llm.line_dedup import without_repeated_lines
from skillgauge.llm.mixing import mix_to_targets
from skillgauge.llm.sentencepiece import PieceModel, SentencePiece
from skillgauge.llm.session import ready
from skillgauge.llm.simhash_dedup import simhash_duplicates
from skillgauge.llm.toxicity import ExampleIndex, learn_toxicity, score_toxicity
from skillgauge.llm.urls import filter_urls, learn_url_model
from skillgauge.llm.warc import page_records, register_warc
from skillgauge.session import run_folder

HELD_OUT_OF = 5

# Shares of the tokens; sources, languages and topics without a share split the rest.
MIX_TARGETS = {
    "source": {"src0": 0.1},
    "lang": {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12},
    "topic": {"listing": 0.03, "contact": 0.02},
}

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder, in a session made ready for the operators."""
    return ready(spark).read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from learning: one in five, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % HELD_OUT_OF == 0, F.lit(False))


def with_mix_columns(docs: DataFrame) -> DataFrame:
    """``documents`` with the ``tokens`` and ``topic`` that the mix goes by.

    Tokens are words between white space; texts without any have none. The topic is ``listing`` for texts with cells between
    bars, ``contact`` for those with an address or link, else ``prose``.
    """
    text = F.coalesce("text", F.lit(""))
    topic = (
        F.when(F.contains(text, F.lit(" | ")), "listing")
        .when(F.contains(text, F.lit("@")) | F.contains(text, F.lit("://")), "contact")
        .otherwise("prose")
    )
    bare = F.btrim(text, F.lit(WHITESPACE))
    tokens = F.when(bare == "", 0).otherwise(F.size(F.split(bare, r"\s+")))
    return docs.withColumn("tokens", tokens).withColumn("topic", topic)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's sampling probability for a mix with set shares of sources, languages
    and topics, whether the sample holds it, and how far the mix is off its targets."""
    mixed = mix_to_targets(with_mix_columns(table(spark, folder, "documents")), MIX_TARGETS)
    return mixed.select(
        "doc_id", "source", "lang", "topic", "tokens", "mix_weight", "mix_probability", "mix_selected", "mix_off"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page, repeats as revisits, and read the archives back."""
    pages = table(spark, folder, "pages")
    register_warc(spark)
    archives = run_folder(spark, "archives")
    page_records(pages).write.format("warc").mode("append").save(archives)
    number = pages.schema["page_id"].dataType
    return spark.read.format("warc").load(archives).select(
        _page_of("record_id").cast(number).alias("page_id"),
        F.when(F.col("record_type") == "response", F.octet_length("payload"))
        .otherwise(F.col("payload_bytes"))
        .cast("long")
        .alias("payload_bytes"),
        F.when(F.col("record_type") == "response", F.sha2("payload", 256))
        .otherwise(F.col("payload_digest"))
        .alias("payload_digest"),
        "record_type",
        _page_of("refers_to").cast(number).alias("refers_to"),
        "target_uri",
    )


def _page_of(urn: str) -> Column:
    return F.nullif(F.substring_index(urn, ":", -1), F.lit(""))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names, grants and texts in every document."""
    return scan_licenses(table(spark, folder, "documents"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by its url, with a dictionary of all pages' titles."""
    pages = table(spark, folder, "pages")
    titles = pages.select(F.regexp_extract("html", r"(?is)<title[^>]*>(.*?)</title>", 1).alias("title"))
    return filter_urls(pages, learn_url_model(pages, titles, URL_RULES), URL_RULES)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and the one of each that stays."""
    found = exact_duplicates(table(spark, folder, "documents"), digest_all=True)
    return found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links between vectors with a cosine of 0.9 or more, and the groups they form."""
    return embedding_duplicates(table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in four bits or fewer."""
    return simhash_duplicates(table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document once lines found in three or more stay only in the last."""
    shorter = without_repeated_lines(table(spark, folder, "documents"))
    return shorter.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def piece_model(folder: str | None = None) -> PieceModel:
    """The 32,000-piece model in the folder of public tokenizers (default: TOKENIZER_DIR)."""
    return PieceModel.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids, and whether they decode to the very text."""
    docs = table(spark, folder, "documents")
    return tokenise(docs)


def tokenise(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``restored`` (they decode to the very text)."""
    codec = SentencePiece(docs.sparkSession, piece_model())
    coded = docs.select("doc_id", "text", codec.encode("text").alias("token_ids"))
    return coded.select(
        "doc_id",
        "token_ids",
        F.coalesce(F.size("token_ids"), F.lit(0)).alias("n_tokens"),
        codec.decode("token_ids").eqNullSafe(F.col("text")).alias("restored"),
    )


def toxicity_index(docs: DataFrame, labels: DataFrame) -> ExampleIndex:
    """Examples from the labelled documents that are not held out."""
    return learn_toxicity(docs, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to be toxic, going by its nearest labelled examples."""
    docs = table(spark, folder, "documents")
    scored = score_toxicity(docs, toxicity_index(docs, table(spark, folder, "labels")))
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )

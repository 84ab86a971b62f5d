"""From raw documents to training tokens: a pipeline of stages.

Each stage takes the session, the documents that the stage before kept and the folder of tables,
and returns a DataFrame. :func:`run` writes each result as Parquet below the shared folder and
hands it on, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skillgauge.llm.exact_dedup import drop_exact_duplicates
from skillgauge.llm.mixing import mix_to_targets
from skillgauge.llm.queries import MIX_TARGETS, table, tokenise, toxicity_index, with_mix_columns
from skillgauge.llm.simhash_dedup import drop_simhash_duplicates
from skillgauge.llm.toxicity import score_toxicity
from skillgauge.session import run_folder

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    labels = table(spark, folder, "labels")
    return score_toxicity(docs, toxicity_index(docs, labels)).where("toxicity < 0.5").select(COLUMNS)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs).select(COLUMNS)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose fingerprints differ in four bits or fewer."""
    return drop_simhash_duplicates(docs, words=4, radius=4).select(COLUMNS)


def sample_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample with the target shares of sources, languages and topics."""
    return mix_to_targets(with_mix_columns(docs), MIX_TARGETS).where(F.col("mix_selected")).select(COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' token ids."""
    return tokenise(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("mixing", sample_mix),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Put the documents of ``folder`` through all stages and return the last one's result."""
    docs = table(spark, folder, "documents")
    results = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{results}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

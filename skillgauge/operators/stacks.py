"""Technology stacks: skills that many documents ask for together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillgauge.operators.documents import document_skills
from skillgauge.session import shared_dir

SMALLEST = 3


def technology_stacks(bronze: DataFrame, taxonomy: DataFrame, min_share: float, min_documents: int) -> DataFrame:
    """Sets of three or more skills found together in at least ``min_documents`` documents and in at
    least ``min_share`` of all.

    ``lift`` tells how many times more often they meet than if each skill were spread by chance.
    A set is left out if the same documents all share a further skill. Spark's FP-growth finds
    the sets. Their number grows fast with the skills that a set holds, so ``min_share`` should stay
    above the share of near copies that list dozens of skills.
    """
    shared_dir(bronze.sparkSession)
    documents = document_skills(bronze, taxonomy).checkpoint()
    total = bronze.select("file_path").distinct().count()
    rich = documents.where(F.size("skills") >= SMALLEST)
    candidates = rich.count()
    fewest = max(min_documents, min_share * total, 1)
    if candidates < fewest:
        return documents.sparkSession.createDataFrame([], "skills array<string>, documents long, share double, lift double")
    # Half a document less than needed keeps rounding from losing sets; the exact test follows.
    found = FPGrowth(itemsCol="skills", minSupport=max(fewest - 0.5, 0.5) / candidates).fit(rich).freqItemsets
    share = F.col("documents") / F.lit(total)
    sets = (
        found.where(F.size("items") >= SMALLEST)
        .select(F.array_sort("items").alias("skills"), F.col("freq").alias("documents"))
        .where((F.col("documents") >= min_documents) & (share >= min_share))
        .checkpoint()
    )
    one_less = F.transform("skills", lambda skill: F.array_remove("skills", skill))
    contained = sets.where(F.size("skills") > SMALLEST).select(F.explode(one_less).alias("skills"), "documents")
    whole = sets.join(contained, ["skills", "documents"], "left_anti")
    single = documents.select(F.explode("skills").alias("skill")).groupBy("skill").agg((F.count("*") / total).alias("alone"))
    return (
        whole.withColumn("skill", F.explode("skills"))
        .join(single, "skill")
        .groupBy("skills", "documents")
        .agg(F.product("alone").alias("chance"))
        .select("skills", "documents", share.alias("share"), (share / F.col("chance")).alias("lift"))
    )

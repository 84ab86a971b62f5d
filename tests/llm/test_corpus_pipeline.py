"""The pipeline of stages over the given tables and over odd rows made up for the test."""

import corpus_pipeline


def test_stages_keep_clean_single_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        rows = kept.collect()
        assert rows and set(rows) <= set(docs.collect()), name
    assert corpus_pipeline.run(spark, folder).where("not restored").count() == 0


def test_stages_take_odd_rows(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = [(1, None, None, None, None), (2, "", "en", "s", 0), (3, "a b", "en", None, 3), (3, "a b", "en", None, 3),
            (None, "c", None, "s", 1), (4, "a  b", "xx", "s", 4), (5, "w " * 100_000, "en", "s", 9)]
    docs = spark.createDataFrame(rows, spark.read.parquet(f"{folder}/documents.parquet").schema)
    counts = {}
    for name, stage in corpus_pipeline.STAGES:
        counts[name] = stage(spark, docs, folder).count()
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    assert counts["toxicity"] == counts["tokens"] == len(rows)
    assert counts["exact dedup"] == 4 and counts["near dedup"] == 4

"""The pipeline's stages over a small table with odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_every_stage_keeps_the_columns_and_the_run_ends_in_tokens(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = docs.limit(1).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(None).cast("string").alias("text"),
        F.lit(None).cast("string").alias("lang"), F.lit(None).cast("string").alias("source"),
        F.lit(None).cast(docs.schema["n_chars"].dataType).alias("n_chars"),
    )
    docs = docs.select(*corpus_pipeline.COLUMNS).unionByName(odd)
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == list(corpus_pipeline.COLUMNS)
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] == counts[3] > 0 and counts[4] > 0
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert tokens.count() == counts[4]

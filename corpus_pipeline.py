"""Preparing a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all rows that the one
before it kept, and returns a DataFrame.  All stages but the last return the
columns of ``documents``; ``run`` writes each result as Parquet below the
shared folder in ``spark.checkpoint.dir`` and reads it again for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import bpe, mixture, secrets, simhash, toxicity
from orderlens.session import require_checkpoint_dir
from orderlens.sources.tables import load_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score as toxic go."""
    scored = toxicity.toxicity(docs, load_table(spark, folder, "labels"))
    return scored.filter(F.col("score") < toxicity.LIMIT).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates, the document that names it stays.

    Rows without an id cannot be told apart and stay.
    """
    groups = simhash.near_duplicates(docs)
    first = groups.filter(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null")).select(*COLUMNS)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets in the texts are replaced by a mark; no document goes."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(
        *COLUMNS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix takes them, to the nearest whole time.

    Documents without words stay once.
    """
    taken = mixture.words_taken(mixture.mix(docs)).select(
        "doc_id",
        F.when(F.col("size") == 0, 1).otherwise(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times"),
    )
    times = taken.filter("times > 0").groupBy("doc_id").agg(F.max("times").alias("times"))
    return (
        docs.join(times.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "times")))
        .select(*COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode(docs, bpe.read_ranks(bpe.rank_file()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each one's result written and read again."""
    out = f"{require_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load_table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{k}")
        docs = spark.read.parquet(f"{out}/{k}")
    return docs

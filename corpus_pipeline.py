"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, sf_dir) that works on what the
stage before it kept.  ``docs`` has the columns of the ``documents`` table;
``sf_dir`` holds the ``labels`` that the two filters learn from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkstats.llm import near_duplicates, personal_data, quality, queries, toxicity
from sparkstats.llm.storage import stored


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    model = quality.fit_quality(docs, trusted)
    return docs.where(quality.quality_verdict(F.col("text"), model)["kept"])


def drop_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches their language's threshold."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < toxicity.language_threshold(F.col("lang"), model))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, and one of each repeated row."""
    groups = stored(near_duplicates.near_duplicates(docs), "near-duplicates")
    again = groups.where("kept").groupBy("doc_id").count().where("count > 1").select("doc_id")
    once = docs.join(groups.where("not kept").select("doc_id").union(again), "doc_id", "left_anti")
    return once.select(docs.columns).unionByName(docs.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates())


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a label in place of every piece of personal data."""
    return docs.withColumn("text", personal_data.redact(F.col("text"))).withColumn("n_chars", F.length("text").cast("long"))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("toxicity", drop_toxic_text),
    ("near duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each result stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

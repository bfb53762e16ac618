"""From raw documents to a training mix: five stages, each written before the next one reads it.

Toxic documents go, one document of each near-duplicate class stays, documents with benchmark
passages go, secrets are masked, and the sources are mixed to equal weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefmap.jobs import output_folder
from reliefmap.llm.decontaminate import drop_contaminated
from reliefmap.llm.mixing import mix_sources
from reliefmap.llm.near_duplicates import keep_one_per_class
from reliefmap.llm.secret_scan import redact
from reliefmap.llm.text import table
from reliefmap.llm.toxicity import drop_toxic


def without_toxic_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_toxic(docs, table(spark, sf_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_one_per_class(docs)


def without_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic_text),
    ("near duplicates", without_near_duplicates),
    ("benchmark passages", without_benchmark_text),
    ("secrets", without_secrets),
    ("source mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; returns the mix."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = output_folder(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs

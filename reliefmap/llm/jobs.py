"""Corpus jobs over a folder of tables: each takes (spark, tables folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reliefmap.llm.decontaminate import find_contamination
from reliefmap.llm.line_dedup import drop_shared_lines
from reliefmap.llm.mixing import mix_sources
from reliefmap.llm.near_duplicates import near_duplicate_classes
from reliefmap.llm.passage_dedup import remove_repeated_passages
from reliefmap.llm.quality_model import score_quality
from reliefmap.llm.quality_rules import apply_quality_rules
from reliefmap.llm.secret_scan import scan_secrets
from reliefmap.llm.text import table
from reliefmap.llm.text_dedup import remove_repeated_text
from reliefmap.llm.toxicity import score_toxicity
from reliefmap.llm.url_filter import filter_urls

URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
BASE_SECRETS = ("assign", "access", "hex")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat benchmark passages."""
    return find_contamination(table(spark, tables, "documents"), table(spark, tables, "benchmark"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without 20-word passages seen earlier."""
    return remove_repeated_passages(table(spark, tables, "documents"))


def repeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without 50-byte strings of smaller documents."""
    return remove_repeated_text(table(spark, tables, "documents"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """The corpus with every source brought to the same share, in random order."""
    return mix_sources(table(spark, tables, "documents"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return near_duplicate_classes(table(spark, tables, "documents"))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block every crawled page by the longest rule for its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return filter_urls(table(spark, tables, "pages"), rules)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Text measures and the verdict of the quality rules for every document."""
    return apply_quality_rules(table(spark, tables, "documents"))


def _listed(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = scan_secrets(table(spark, tables, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select(
        "doc_id",
        *[of(kind).alias(f"n_{kind}") for kind in BASE_SECRETS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality score of every document."""
    return score_quality(table(spark, tables, "documents"), table(spark, tables, "labels"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(table(spark, tables, "documents"), table(spark, tables, "labels"))


def shared_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What stays of every document without lines that newer documents have too."""
    left = drop_shared_lines(table(spark, tables, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

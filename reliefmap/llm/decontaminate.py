"""Benchmark decontamination by spaced seeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reliefmap.jobs import ensure_checkpoint_dir
from reliefmap.llm import text as tx

# Ones are the word positions that a seed compares; words at zeros may differ.
MASKS = ("1101100101", "11101001001", "111111")
# Words of an item that must line up, and the share of them that must be equal.
MIN_OVERLAP = 13
MIN_EQUAL = 0.8
# Filters of at most 2**21 rows, whatever the size of benchmark and corpus, screen seeds and documents.
FILTER_BUCKETS = 1 << 21
SALTS = 16


def _hashed_words(rows: DataFrame, *keep: str) -> DataFrame:
    split = rows.select(*keep, tx.plain_words(F.col("text")).alias("_w"))
    return split.select(*keep, F.transform("_w", lambda w: F.xxhash64(w)).alias("_h"))


def _seeds(hashed: DataFrame, masks: tuple[str, ...], *keep: str) -> DataFrame:
    """One row per position and mask: ``at, seed``."""
    at = hashed.where(F.size("_h") > 0).select(
        *keep, "_h", F.explode(F.sequence(F.lit(0), F.size("_h") - 1)).alias("at")
    )
    seed = lambda n, mask: F.when(
        F.size("_h") - F.col("at") >= len(mask),
        F.xxhash64(F.lit(n), *[F.get("_h", F.col("at") + i) for i, x in enumerate(mask) if x == "1"]),
    )
    return at.select(
        *keep, "at", F.explode(F.array(*[seed(n, m) for n, m in enumerate(masks)])).alias("seed")
    ).where("seed is not null")


def _row_hash() -> Column:
    """Tells documents apart by id and text, as ids may be missing or shared."""
    return F.xxhash64("doc_id", "text")


def _bucket(hashed: Column) -> Column:
    return F.pmod(hashed, F.lit(FILTER_BUCKETS))


def find_contamination(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...] = MASKS) -> DataFrame:
    """Documents that repeat benchmark passages, even with some words exchanged.

    Texts are compared as lower-case letter-and-digit words. Each mask hashes a few word
    positions and ignores those between, so a hit survives substitutions there. Around
    every hit, item and document are laid side by side; the document is contaminated if
    some 13 aligned words of the item (all of them, if it has fewer) are at least 80 % equal.

    Returns one row per document text and item: ``doc_id, item_id, start`` (word position of
    the item's first word, which may lie before the text), ``n_equal`` and ``n_aligned``.
    Texts that share an id, or have none, are judged each on their own, and so are items;
    items with equal words are one, under their smallest id.
    Null, empty and shorter texts never match; items with fewer words than every mask
    can't be found. Repeated rows give one row. Extra columns are ignored.
    """
    return _matches(docs, benchmark, masks).drop("_row", "_key")


def _matches(docs: DataFrame, benchmark: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """What ``find_contamination`` returns, with ``_row`` and ``_key``: hashes of the document and of the item's words."""
    ensure_checkpoint_dir(docs.sparkSession)
    items = (
        _hashed_words(benchmark, "item_id")
        .where(F.size("_h") > 0)
        .groupBy("_h")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("_key", F.xxhash64("_h"))
    )
    index = _seeds(items, masks, "_key").select("seed", F.col("at").alias("item_at"), "_key")
    screen = index.select(_bucket(F.col("seed")).alias("bucket")).distinct()
    texts = docs.select("doc_id", "text", _row_hash().alias("_row"))
    words = _hashed_words(texts, "_row")
    near = (
        _seeds(words, masks, "_row")
        .withColumn("bucket", _bucket(F.col("seed")))
        .join(F.broadcast(screen), "bucket", "left_semi")
        # A passage that many documents share is one hot seed: deal it to several tasks.
        .withColumn("salt", F.pmod("_row", F.lit(SALTS)))
    )
    salted = index.select(
        "seed", "item_at", "_key", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")
    )
    hits = (
        near.join(salted, ["seed", "salt"])
        .select("_row", "_key", (F.col("at") - F.col("item_at")).alias("start"))
        .distinct()
        .checkpoint()
    )
    return _verify(hits, texts, items)


def _verify(hits: DataFrame, texts: DataFrame, items: DataFrame) -> DataFrame:
    # Few documents have hits: most others are left out before their words are split and dealt out.
    hit = hits.select(_bucket(F.col("_row")).alias("bucket")).distinct()
    screened = texts.withColumn("bucket", _bucket(F.col("_row"))).join(F.broadcast(hit), "bucket", "left_semi")
    laid = (
        _hashed_words(screened, "doc_id", "_row")
        .dropDuplicates(["_row"])
        .withColumnRenamed("_h", "_doc")
        .join(hits, "_row")
        .join(items.withColumnRenamed("_h", "_item"), "_key")
    )
    # One flag for each word of the item that has a counterpart in the document.
    flags = F.transform(
        "_item",
        lambda w, i: F.when(F.col("start") + i >= 0, F.get("_doc", F.greatest(F.col("start") + i, F.lit(0))) == w)
        .cast("int"),
    )
    window = F.least(F.size("_item"), F.lit(MIN_OVERLAP))
    compared = laid.select("_row", "_key", "doc_id", "item_id", "start", flags.alias("_eq"), window.alias("_n"))
    best = F.array_max(
        F.transform(
            F.sequence(F.lit(0), F.size("_eq") - F.col("_n")),
            lambda i: F.aggregate(F.slice("_eq", i + 1, F.col("_n")), F.lit(0), lambda a, x: a + x),
        )
    )
    total = F.aggregate("_eq", F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    aligned = F.size(F.filter("_eq", lambda x: x.isNotNull()))
    return (
        compared.where(best >= F.ceil(F.col("_n") * MIN_EQUAL))
        .groupBy("_row", "_key", "doc_id", "item_id")
        .agg(F.max(F.struct(total.alias("n_equal"), aligned.alias("n_aligned"), "start")).alias("m"))
        .select("_row", "_key", "doc_id", "item_id", "m.start", "m.n_equal", "m.n_aligned")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that ``find_contamination`` reports.

    Only rows with a reported text go, whatever other rows have the same id or none.
    """
    found = _matches(docs, benchmark, MASKS).select(F.col("_row").alias("_found")).distinct()
    return docs.join(found, _row_hash() == F.col("_found"), "left_anti")

"""URL filter: a blocked Bloom filter of listed URLs in front of an exact join."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# 2**20 blocks of 64 bytes: the filter never exceeds 64 MB. Longer lists only raise the
# share of false hits, which the exact join removes.
MAX_BLOCKS = 1 << 20
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (lower case) and path of a URL; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return F.translate(host, UPPER, LOWER), path


def _key(host: Column, path: Column) -> Column:
    return F.xxhash64(host, path)


def _bit(key: Column, word: int) -> Column:
    """The bit that a key sets in one of the eight words of its block."""
    return F.shiftrightunsigned(F.xxhash64(key, F.lit(word)), 58).cast("int")


def build_filter(keys: DataFrame) -> np.ndarray:
    """Blocked Bloom filter of the 64-bit keys in column ``key``: blocks x 8 words.

    Each key sets one bit in each word of one block, so a lookup touches one cache line.
    Spark ORs the bits by block; only the finished filter, of bounded size, is fetched.
    """
    n = keys.count()
    blocks = min(MAX_BLOCKS, 1 << max(0, (n * BITS_PER_KEY // 512).bit_length()))
    bits = [
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("key"), w))).alias(f"w{w}")
        for w in range(8)
    ]
    rows = keys.groupBy(F.pmod("key", F.lit(blocks)).alias("block")).agg(*bits).toPandas()
    table = np.zeros((blocks, 8), np.int64)
    table[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64)
    return table


def _probe(table: np.ndarray, spark) -> object:
    shared = spark.sparkContext.broadcast(table)

    @F.pandas_udf("boolean")
    def may_be_listed(key: pd.Series, bits: pd.DataFrame) -> pd.Series:
        words = shared.value[key.to_numpy(np.int64) % len(shared.value)]
        return pd.Series((words >> bits.to_numpy(np.int64) & 1).all(axis=1))

    return lambda key: may_be_listed(key, F.struct(*[_bit(key, w).alias(f"b{w}") for w in range(8)]))


def filter_urls(pages: DataFrame, rules: DataFrame, unlisted: str = "allow") -> DataFrame:
    """Judge every page by the longest listed URL that covers it.

    ``rules`` has ``host, path, verdict``. A rule covers its host and all subdomains, for
    paths that start with its own. Each page is looked up under its listed shapes (number
    of host labels, path length) in a blocked Bloom filter; possible hits meet the list in
    an exact join, which removes false positives. Among covering rules the longest text
    wins, then the longer host. Repeated rules count once; of contradicting ones, the
    greatest verdict does.

    Returns ``page_id, host, path, rule, verdict`` for every row of ``pages``. Pages that no
    rule covers, null URLs and URLs without ``://`` get a null rule and ``unlisted``.
    """
    spark = pages.sparkSession
    listed = (
        rules.select(F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict")
        .dropna()
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    host, path = host_and_path(F.col("url"))
    judged = pages.select("page_id", host.alias("host"), path.alias("path"))
    shape = listed.select(
        F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")
    )
    shapes = shape.distinct().collect()  # label counts x path lengths: few, however long the list
    if not shapes:
        return judged.select("*", F.lit(None).cast("string").alias("rule"), F.lit(unlisted).alias("verdict"))

    may_be_listed = _probe(build_filter(listed.select(_key(F.col("host"), F.col("path")).alias("key"))), spark)
    labels = F.size(F.split("host", r"\."))
    candidates = F.array_compact(
        F.array(
            *[
                F.when(
                    (labels >= s.labels) & (F.length("path") >= s.length),
                    F.struct(
                        F.substring_index("host", ".", -s.labels).alias("host"),
                        F.substring("path", 1, s.length).alias("path"),
                    ),
                )
                for s in shapes
            ]
        )
    )
    hits = (
        judged.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(candidates).alias("as"))
        .withColumn("key", _key(F.col("as.host"), F.col("as.path")))
        .where(may_be_listed(F.col("key")))
    )
    rule = F.concat("as.host", "as.path")
    exact = (
        hits.join(
            listed.select(F.struct("host", "path").alias("as"), "verdict"), "as"
        )
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length(rule), F.length("as.host"), rule.alias("rule"), "verdict")).alias("best"))
        .select("host", "path", "best.rule", "best.verdict")
    )
    return judged.join(exact, ["host", "path"], "left").select(
        "page_id", "host", "path", "rule", F.coalesce("verdict", F.lit(unlisted)).alias("verdict")
    )

"""How many requests a tile cache of each size would answer."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reliefmap.operators import lookup

# Requests are replayed in runs of about this many, which bounds what a task holds.
RUN_LENGTH = 1_000_000


def smaller_before(order: np.ndarray) -> np.ndarray:
    """For each number i of a permutation of 0..n-1: how many smaller numbers come before it.

    Numbers are split by one binary digit at a time. Two numbers are told apart by the first digit
    in which they differ, so each pair is counted once.
    """
    counts = np.zeros(len(order), np.int64)
    for bit in reversed(range(len(order).bit_length())):
        low = (order >> bit) & 1 == 0
        before = np.cumsum(low) - low
        group = order >> (bit + 1)
        first = np.flatnonzero(np.diff(group, prepend=-1))
        before -= np.repeat(before[first], np.diff(first, append=len(order)))
        counts[order[~low]] += before[~low]
        order = order[np.argsort(order >> bit, kind="stable")]
    return counts


def needed_sizes(tiles: np.ndarray) -> np.ndarray:
    """Per request, the least cache that still holds its tile: 0 for a tile's first request.

    That is the number of different tiles since its last request, itself too. Of the requests in
    between, those whose own last request is in between as well repeat a tile.
    """
    n = len(tiles)
    by_tile = np.argsort(tiles, kind="stable")
    last = np.full(n, -1)
    same = tiles[by_tile][1:] == tiles[by_tile][:-1]
    last[by_tile[1:][same]] = by_tile[:-1][same]
    repeats = smaller_before(np.argsort(-last, kind="stable"))
    return np.where(last >= 0, np.arange(n) - last - repeats, 0)


def _replay(run: pd.DataFrame) -> pd.DataFrame:
    run = run.sort_values(["requested_at", "request_id"])
    sizes = needed_sizes(pd.factorize(run["tile_key"])[0])[run["counts"].to_numpy()]
    tiles, requests = np.unique(sizes, return_counts=True)
    return pd.DataFrame({"tiles": tiles, "requests": requests})


def tile_cache_curve(log: DataFrame, tiles: DataFrame, run_length: int = RUN_LENGTH) -> DataFrame:
    """``tiles, hits, hit_ratio``: requests that a cache of the last ``tiles`` different tiles answers.

    One row per size that answers more requests than the next smaller one. Requests for stored
    tiles count once each, in order of ``(requested_at, request_id)``; those without a time don't
    count. The result does not depend on ``run_length``.

    The log is cut into runs by time, which are replayed side by side. A run begins with the
    last earlier request of each tile, which is all that it needs to know of the past. The session
    needs a checkpoint folder.
    """
    requests = (
        lookup.keyed_once(log, "requested_at")
        .select("request_id", "requested_at", "tile_key")
        .dropna()
        .join(tiles.select("tile_key"), "tile_key", "left_semi")
        .checkpoint()
    )
    total = requests.count()
    runs = max(1, math.ceil(total / run_length))
    # Written once, since Spark would choose new bounds each time it cut the log.
    cut = requests.repartitionByRange(runs, "requested_at", "request_id").withColumn("run", F.spark_partition_id()).checkpoint()

    ends = cut.groupBy("tile_key", "run").agg(F.max(F.struct("requested_at", "request_id")).alias("last"))
    until = F.lead("run", 1, runs - 1).over(Window.partitionBy("tile_key").orderBy("run"))
    known = ends.withColumn("until", until).where(F.col("until") > F.col("run"))
    past = known.select("last.*", "tile_key", F.explode(F.sequence(F.col("run") + 1, "until")).alias("run"))
    replayed = (
        cut.withColumn("counts", F.lit(True))
        .unionByName(past.withColumn("counts", F.lit(False)))
        .groupBy("run")
        .applyInPandas(_replay, "tiles bigint, requests bigint")
    )
    sizes = replayed.where("tiles > 0").groupBy("tiles").agg(F.sum("requests").alias("requests"))
    hits = F.sum("requests").over(Window.orderBy("tiles"))  # no more rows than stored tiles
    return sizes.select("tiles", hits.alias("hits")).withColumn("hit_ratio", F.col("hits") / F.lit(total))

"""Forecasting the next tile of a viewer session from the tiles before it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefmap.functions import time as tm
from reliefmap.operators import lookup

DEPTH = 3
# Standard errors by which a longer history must beat the shorter one's forecast.
CONFIDENCE = 1.5
# Requests with one common history are spread over this many join partitions.
SALTS = 16


def _last(keys: Column, n: int) -> Column:
    """The last ``n`` of an array, or all if there are fewer."""
    return F.slice(keys, F.greatest(F.size(keys) - n, F.lit(0)) + 1, n)


def with_history(log: DataFrame, depth: int = DEPTH, bucket_minutes: int = 60) -> DataFrame:
    """``request_id, day, tile_key, before``: each keyed request and its session's last keys before it.

    ``before`` holds up to ``depth`` keys, oldest first. A session's requests are ordered by
    ``(requested_at, request_id)``. Only those of one time bucket are sorted together, and the
    last keys of earlier buckets are carried over, so that no task holds a whole session.
    """
    bucket = F.floor(F.unix_micros("requested_at") / F.lit(bucket_minutes * tm.MICROS_PER_MINUTE)).cast("bigint")
    keyed = (
        lookup.keyed_once(log, "session_id", "requested_at")
        .select("request_id", "session_id", "requested_at", "tile_key", bucket.alias("bucket"))
        .dropna(subset=["session_id", "requested_at", "tile_key"])
    )
    in_bucket = Window.partitionBy("session_id", "bucket").orderBy("requested_at", "request_id").rowsBetween(-depth, -1)
    near = keyed.withColumn("near", F.collect_list("tile_key").over(in_bucket))
    tail = _last(F.concat("near", F.array("tile_key")), depth)
    tails = near.groupBy("session_id", "bucket").agg(F.max(F.struct("requested_at", "request_id", tail.alias("tail"))).alias("end"))
    by_session = Window.partitionBy("session_id").orderBy("bucket").rowsBetween(-depth, -1)
    carried = tails.select("session_id", "bucket", F.flatten(F.collect_list("end.tail").over(by_session)).alias("carried"))
    return near.join(carried, ["session_id", "bucket"]).select(
        "request_id", tm.utc_day(F.col("requested_at")).alias("day"), "tile_key", _last(F.concat("carried", "near"), depth).alias("before")
    )


def learn_next_tiles(counts: DataFrame, top: str, depth: int = DEPTH) -> list[DataFrame]:
    """``context, forecast`` for histories of 1 to ``depth`` keys, from ``before, tile_key, n``.

    The forecast after a history is the key that followed it most often (ties: the least). A
    history that was seen too rarely to tell its key from the forecast of the next shorter one
    takes that one, and the shortest fall back on ``top``.
    """
    levels = []
    for k in range(1, depth + 1):
        context = _last(F.col("before"), k)
        seen = counts.where(F.size("before") >= k).groupBy(context.alias("context"), "tile_key").agg(F.sum("n").alias("n"))
        if levels:
            shorter = levels[-1].select(F.col("context").alias("shorter"), F.col("forecast").alias("usual"))
            seen = seen.join(shorter, _last(F.col("context"), k - 1) == F.col("shorter"))
        else:
            seen = seen.withColumn("usual", F.lit(top))
        best = seen.groupBy("context", "usual").agg(
            F.min(F.struct((-F.col("n")).alias("n"), "tile_key")).alias("best"),
            F.sum(F.when(F.col("tile_key") == F.col("usual"), F.col("n")).otherwise(0)).alias("usual_n"),
        )
        n = -F.col("best.n")
        surely = n - F.col("usual_n") > CONFIDENCE * F.sqrt(n + F.col("usual_n"))
        levels.append(best.select("context", F.when(surely, F.col("best.tile_key")).otherwise(F.col("usual")).alias("forecast")).checkpoint())
    return levels


def next_tile_forecast(log: DataFrame, depth: int = DEPTH) -> DataFrame:
    """The last day's requests with the key forecast for each: ``request_id, tile_key, forecast``.

    A row for each request of the last UTC day that has an earlier one in its session. The model
    learns from earlier days which key follows a session's last ``depth`` keys, and takes
    fewer where that history is rare. Without earlier days the forecast is null. Lines without
    key, session or time don't count, and repeated lines count once. The session needs a
    checkpoint folder.
    """
    requests = with_history(log, depth).checkpoint()
    last_day = requests.agg(F.max("day")).first()[0]
    asked = requests.where((F.col("day") == F.lit(last_day)) & (F.size("before") > 0)).select("request_id", "tile_key", "before")
    counts = requests.where(F.col("day") < F.lit(last_day)).groupBy("before", "tile_key").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    most = counts.groupBy("tile_key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "tile_key").first()
    if most is None:
        return asked.select("request_id", "tile_key", F.lit(None).cast("string").alias("forecast"))

    histories = asked.select("before").distinct()
    forecasts = []
    for k, level in enumerate(learn_next_tiles(counts, most["tile_key"], depth), 1):
        known = level.select(F.col("context").alias(f"context_{k}"), F.col("forecast").alias(f"forecast_{k}"))
        full = (F.size("before") >= k) & (_last(F.col("before"), k) == F.col(f"context_{k}"))
        histories = histories.join(known, full, "left")
        forecasts.insert(0, F.col(f"forecast_{k}"))
    answers = histories.select(
        "before",
        F.coalesce(*forecasts, F.lit(most["tile_key"])).alias("forecast"),
        F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt"),
    )
    salted = asked.withColumn("salt", F.pmod(F.xxhash64("request_id"), F.lit(SALTS)).cast("int"))
    return salted.join(answers, ["before", "salt"]).select("request_id", "tile_key", "forecast")

"""Streaming request-log jobs: dedupe, per-line responses, live outcome windows."""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reliefmap import schemas
from reliefmap.operators import lookup
from reliefmap.plans.serving import default_tile

# Repeats of a line arrive at most this long (in logged_at) after the first copy.
REPEAT_DELAY = "6 hours"
# Request lines reach the log at most this long after the request.
LATENESS = "72 hours"
WINDOW = "5 minutes"
WINDOW_SECONDS = 300
# The counts of an hour's windows are kept together: each group of state has a cost of its own.
HOUR_SECONDS = 3600
# pandas holds no times after 2262, so windows after this one close with it.
LAST_CLOSE = 9_200_000_000


def request_stream(
    spark: SparkSession, path: str, glob: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """The request log under ``path`` as a stream of Parquet files, in arrival order."""
    reader = spark.readStream.schema(schemas.REQUESTS)
    if glob is not None:
        reader = reader.option("pathGlobFilter", glob)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


def _start(df: DataFrame, sink: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = (
        df.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def deduped_lines(lines: DataFrame, delay: str = REPEAT_DELAY) -> DataFrame:
    """First copy of each ``request_id``; state is kept for ``delay`` of ``logged_at``."""
    return lines.withWatermark("logged_at", delay).dropDuplicatesWithinWatermark(["request_id"])


def stream_dedupe_request_log(
    lines: DataFrame, sink: str, checkpoint: str, delay: str = REPEAT_DELAY, available_now: bool = True
) -> StreamingQuery:
    """Append one row per ``request_id`` to the Parquet table at ``sink``."""
    return _start(deduped_lines(lines, delay).select(*schemas.REQUEST_COLUMNS), sink, checkpoint, available_now)


def stream_tile_responses(
    lines: DataFrame,
    tiles: DataFrame,
    sink: str,
    checkpoint: str,
    default_image: bytes | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append one response per line (as ``serve_tile_requests``) to ``sink``.

    Each line is answered on its own against the fixed tile table, so the job
    holds no state and a restart re-answers exactly the uncommitted lines. Each
    micro-batch joins its lines to the tile table directly (no hot-key salting,
    which needs a count over the batch before the join).
    """
    image = default_tile() if default_image is None else default_image
    keyed = lookup.with_key(lines.select("request_id", "request_path"))
    responses = lookup.fill_missing_tiles(lookup.fetch_images(keyed, tiles, salt_buckets=1), image)
    return _start(responses, sink, checkpoint, available_now)


def _running_counts(key: tuple, lines: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The counts so far of an hour's windows that got new lines, kept until the watermark passes the hour."""
    if state.hasTimedOut:
        state.remove()
        return
    new = Counter()
    for part in lines:
        new.update(part.groupby(["start", "status"]).size().to_dict())
    counts = Counter({(start, status): n for start, status, n in zip(*state.get)} if state.exists else {})
    counts.update(new)
    starts, statuses = zip(*counts)
    state.update(([int(s) for s in starts], list(statuses), [int(n) for n in counts.values()]))
    state.setTimeoutTimestamp((int(key[0]) + HOUR_SECONDS) * 1000)
    yield pd.DataFrame([(*window, counts[window]) for window in new], columns=["start", "status", "requests"])


def window_outcomes(deduped: DataFrame, tiles: DataFrame, lateness: str = LATENESS) -> DataFrame:
    """Streaming counts per five-minute window of ``requested_at`` and status.

    Each batch gives the whole count so far of the windows that it changes.
    """
    timed = deduped.where(F.col("requested_at").isNotNull()).select("request_id", "request_path", "requested_at")
    classified = lookup.with_status(lookup.with_key(timed), tiles)
    seconds = F.unix_seconds("requested_at")
    closes = F.least(F.greatest(F.col("start") + WINDOW_SECONDS, F.lit(0)), F.lit(LAST_CLOSE))
    counts = (
        classified.select((seconds - F.pmod(seconds, F.lit(WINDOW_SECONDS))).alias("start"), "status")
        .withColumn("hour", F.col("start") - F.pmod("start", F.lit(HOUR_SECONDS)))
        .withColumn("closes", F.timestamp_seconds(closes))
        # The latest line was requested up to one window before its window closes.
        .withWatermark("closes", f"{lateness} {WINDOW}")
        .groupBy("hour")
        .applyInPandasWithState(
            _running_counts,
            "start bigint, status string, requests bigint",
            "starts array<bigint>, statuses array<string>, requests array<bigint>",
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return counts.select(F.timestamp_seconds("start").alias("window_start"), "status", "requests")


def stream_window_outcomes(
    deduped: DataFrame,
    tiles: DataFrame,
    sink: str,
    checkpoint: str,
    lateness: str = LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep live window counts in the Parquet table at ``sink``.

    ``deduped`` is the output of ``stream_dedupe_request_log`` read as a stream.
    Read it without ``maxFilesPerTrigger``: the dedupe writes each of its batches
    as several hash-partitioned files, and only whole batches keep log order.
    Then a line up to ``lateness`` late is never behind the watermark, since
    nothing logged before it was requested later than it was logged.

    Windows stay open for ``lateness`` of request time; each batch appends the new
    counts of the windows it changed, once even if it is replayed. All of it runs in
    Spark, which never has to call back into the Python process that started the stream.
    ``final_window_outcomes`` reads the latest count of each window.
    """
    return _start(window_outcomes(deduped, tiles, lateness), sink, checkpoint, available_now)


def final_window_outcomes(spark: SparkSession, sink: str) -> DataFrame:
    """``window_start, status, requests``: the latest, so largest, count written for each window."""
    counts = spark.read.schema("window_start timestamp, status string, requests bigint").parquet(sink)
    return counts.groupBy("window_start", "status").agg(F.max("requests").alias("requests"))

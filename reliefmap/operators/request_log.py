"""Reports over the request log: outcomes, demand, sessions, load and delays.

Log lines shipped twice are exact copies sharing ``request_id``; every report
that counts requests first keeps one line per ``request_id`` (one shuffle on a
near-unique key, so no skew), after projecting only the columns it needs.
Per-key counts aggregate map-side before shuffling, so the one tile that takes a
large share of the log costs a single partial count per partition. Days and
minutes are UTC.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reliefmap.functions import grid
from reliefmap.functions import requests as rq
from reliefmap.functions import time as tm
from reliefmap.operators import lookup
from reliefmap.operators.common import ranked_running_sum


def requests_once(log: DataFrame, *columns: str) -> DataFrame:
    """One line per ``request_id`` with the given columns."""
    cols = ["request_id", *[c for c in columns if c != "request_id"]]
    return log.select(*cols).dropDuplicates(["request_id"])


def classified(log: DataFrame, tiles: DataFrame, *columns: str) -> DataFrame:
    """Requests counted once, with ``routed``, ``tile_key`` and ``status``."""
    return lookup.with_status(lookup.keyed_once(log, *columns), tiles)


def with_day(df: DataFrame) -> DataFrame:
    """Keep requests with a request time and add their UTC ``day``."""
    return df.where(F.col("requested_at").isNotNull()).withColumn(
        "day", tm.utc_day(F.col("requested_at"))
    )


def _count_status(status: str):
    return F.sum(F.when(F.col("status") == status, F.col("requests")).otherwise(0))


def request_outcome_counts(log: DataFrame, tiles: DataFrame) -> DataFrame:
    """``status, requests, share`` over requests counted once."""
    by_key = lookup.status_counts(lookup.keyed_once(log), tiles)
    counts = by_key.groupBy("status").agg(F.sum("requests").alias("requests"))
    total = F.sum("requests").over(Window.partitionBy())
    return counts.select(
        "status", "requests", (F.col("requests") / total).cast("double").alias("share")
    )


def daily_hit_ratio(log: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per UTC day: requests, hits, fallbacks, not-founds and hits / (hits + fallbacks)."""
    by_key = lookup.status_counts(with_day(lookup.keyed_once(log, "requested_at")), tiles, "day")
    days = by_key.groupBy("day").agg(
        F.sum("requests").alias("requests"),
        _count_status(rq.STATUS_HIT).alias("hits"),
        _count_status(rq.STATUS_FALLBACK).alias("fallbacks"),
        _count_status(rq.STATUS_NOT_FOUND).alias("not_found"),
    )
    served = F.col("hits") + F.col("fallbacks")
    return days.withColumn(
        "hit_ratio", F.when(served > 0, F.col("hits") / served).cast("double")
    )


def key_counts(log: DataFrame) -> DataFrame:
    """``tile_key, requests`` over requests counted once with a non-null key."""
    keyed = lookup.keyed_once(log)
    return (
        keyed.where(F.col("tile_key").isNotNull())
        .groupBy("tile_key")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


def top_requested_tiles(log: DataFrame, tiles: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most requested keys (ties by key), ranked, with whether each is stored."""
    top = key_counts(log).orderBy(F.col("requests").desc(), F.col("tile_key").asc()).limit(n)
    ranked = top.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("requests").desc(), F.col("tile_key").asc())),
    )
    stored = lookup.stored_keys(tiles)
    return ranked.join(stored, "tile_key", "left").select(
        F.col("rank").cast("int"),
        "tile_key",
        "requests",
        F.coalesce(F.col("stored"), F.lit(False)).alias("stored"),
    )


def approx_heavy_tiles(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys that take at least ``min_share`` of all keyed lines, repeats included, found in one pass."""
    return lookup.heavy_keys(lookup.with_key(log.select("request_path")), min_share)


def missing_tile_demand(log: DataFrame, tiles: DataFrame) -> DataFrame:
    """Requested keys that are not stored: requests, sessions, first and last request."""
    keyed = lookup.keyed_once(log, "session_id", "requested_at")
    missing = keyed.where(F.col("tile_key").isNotNull()).join(
        lookup.stored_keys(tiles).select("tile_key"), "tile_key", "left_anti"
    )
    return missing.groupBy("tile_key").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("session_id").alias("sessions"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )


def malformed_requests(log: DataFrame) -> DataFrame:
    """Requests without a key, grouped by exact path, with the reason."""
    keyed = lookup.keyed_once(log)
    bad = keyed.where(F.col("tile_key").isNull()).withColumn(
        "reason", F.when(F.col("routed"), F.lit("bad_key")).otherwise(F.lit("not_routed"))
    )
    return bad.groupBy("request_path", "reason").agg(F.count(F.lit(1)).alias("requests"))


def requests_per_zoom(log: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per zoom text as the client wrote it: routed requests and hits."""
    routed = lookup.keyed_once(log).where(F.col("routed")).withColumnRenamed("seg_z", "z")
    return lookup.status_counts(routed, tiles, "z").groupBy("z").agg(
        F.sum("requests").alias("requests"), _count_status(rq.STATUS_HIT).alias("hits")
    )


def daily_sessions(log: DataFrame) -> DataFrame:
    """Per UTC day: requests and exact distinct non-null sessions."""
    days = with_day(requests_once(log, "requested_at", "session_id"))
    return days.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("session_id").alias("sessions")
    )


def approx_daily_sessions(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: HyperLogLog++ estimate of distinct sessions, one pass, no dedupe."""
    days = with_day(log.select("requested_at", "session_id"))
    return days.groupBy("day").agg(
        F.approx_count_distinct("session_id", rsd).cast("bigint").alias("est_sessions")
    )


def session_summary(log: DataFrame, tiles: DataFrame) -> DataFrame:
    """Per session: requests, distinct keys, hits, first and last request, duration."""
    reqs = classified(log, tiles, "session_id", "requested_at").where(
        F.col("session_id").isNotNull()
    )
    per = reqs.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.countDistinct("tile_key").alias("tiles"),
        F.count(F.when(F.col("status") == rq.STATUS_HIT, F.lit(1))).alias("hits"),
        F.min("requested_at").alias("first_at"),
        F.max("requested_at").alias("last_at"),
    )
    return per.withColumn("duration_s", tm.whole_seconds_between(F.col("first_at"), F.col("last_at")))


def dedupe_request_log(log: DataFrame) -> DataFrame:
    """One line per ``request_id`` with every column unchanged."""
    return log.dropDuplicates(["request_id"])


def late_log_lines(log: DataFrame, min_delay_s: int = 3600) -> DataFrame:
    """Requests logged more than ``min_delay_s`` seconds after they arrived."""
    once = requests_once(log, "requested_at", "logged_at").where(
        F.col("requested_at").isNotNull()
    )
    late = once.where(
        tm.micros_between(F.col("requested_at"), F.col("logged_at"))
        > F.lit(min_delay_s * tm.MICROS_PER_SECOND)
    )
    return late.select(
        "request_id",
        "requested_at",
        "logged_at",
        tm.whole_seconds_between(F.col("requested_at"), F.col("logged_at")).alias("delay_s"),
    )


def minute_counts(log: DataFrame) -> DataFrame:
    """``day, minute, requests`` for every UTC minute with requests."""
    days = with_day(requests_once(log, "requested_at"))
    return days.withColumn("minute", tm.utc_minute(F.col("requested_at"))).groupBy(
        "day", "minute"
    ).agg(F.count(F.lit(1)).alias("requests"))


def minute_load_percentiles(log: DataFrame) -> DataFrame:
    """Per day: median, 95th percentile and peak of requests over its 1440 minutes.

    Quiet minutes count as zero. The q-quantile is the ``ceil(q * 1440)``-th
    smallest count; zeros come first, so it is 0 when that rank falls among the
    quiet minutes, and otherwise a rank among the busy minutes. A day has at
    most 1440 busy minutes, which bounds each window group.
    """
    minutes_per_day = 1440
    counts = minute_counts(log)
    by_day = Window.partitionBy("day")
    ranked = counts.withColumns(
        {
            "busy": F.count(F.lit(1)).over(by_day),
            "pos": F.row_number().over(by_day.orderBy("requests")),
        }
    ).withColumn("quiet", F.lit(minutes_per_day) - F.col("busy"))

    def pick(rank: int):
        at = F.col("quiet") + F.col("pos") == F.lit(rank)
        return F.coalesce(
            F.max(F.when(at, F.col("requests"))),
            F.when(F.max("quiet") >= rank, F.lit(0)),
        ).cast("bigint")

    return ranked.groupBy("day").agg(
        pick(720).alias("p50"),
        pick(1368).alias("p95"),
        F.max("requests").cast("bigint").alias("peak"),
    )


def busiest_minute_per_day(log: DataFrame) -> DataFrame:
    """Per day: the minute with most requests (earliest on ties) and its count."""
    counts = minute_counts(log).withColumn("neg_minute", -F.unix_micros(F.col("minute")))
    best = counts.groupBy("day").agg(F.max(F.struct("requests", "neg_minute")).alias("b"))
    return best.select(
        "day",
        F.timestamp_micros(-F.col("b.neg_minute")).alias("minute"),
        F.col("b.requests").alias("requests"),
    )


def daily_top_tiles(log: DataFrame, n: int = 5) -> DataFrame:
    """Per day the ``n`` most requested keys, ties by key.

    The rank filter lets Spark keep only the top ``n`` per day in each partition
    before the shuffle, so no task gathers a whole day's keys.
    """
    keyed = with_day(lookup.keyed_once(log, "requested_at"))
    counts = (
        keyed.where(F.col("tile_key").isNotNull())
        .groupBy("day", "tile_key")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    order = Window.partitionBy("day").orderBy(F.col("requests").desc(), F.col("tile_key").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("day", F.col("rank").cast("int"), "tile_key", "requests")
    )


def cache_warm_list(log: DataFrame, tiles: DataFrame, target: float = 0.9) -> DataFrame:
    """Fewest most-hit stored keys that together serve ``target`` of all hits.

    The running total is a distributed prefix sum over range partitions, so no
    task holds all hit keys; the grand total is one number fetched first.
    """
    hits = (
        classified(log, tiles)
        .where(F.col("status") == rq.STATUS_HIT)
        .groupBy("tile_key")
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    total = hits.agg(F.sum("requests")).first()[0] or 0
    order = [F.col("requests").desc(), F.col("tile_key").asc()]
    running = ranked_running_sum(hits, order, "requests")
    kept = running.where(F.col("cum") - F.col("requests") < F.lit(target * total))
    return kept.select(
        F.col("rank").cast("int"),
        "tile_key",
        "requests",
        (F.col("cum") / F.lit(float(total) if total else None)).cast("double").alias("cum_share"),
    )


def request_heat_blocks(log: DataFrame, zoom: int = 7, size: int = 10) -> DataFrame:
    """Requests and distinct keys per ``size``-degree block, for keys on the grid at ``zoom``."""
    cells = lookup.keyed_once(log)
    on_grid = cells.where(
        (F.col("key_zoom") == zoom)
        & F.col("key_x").between(0, grid.GRID_COLUMNS - 1)
        & F.col("key_y").between(0, grid.GRID_ROWS - 1)
    )
    blocks = on_grid.select(
        "tile_key",
        grid.block_of(grid.lat_of_y(F.col("key_y")), size).alias("lat_block"),
        grid.block_of(grid.lng_of_x(F.col("key_x")), size).alias("lng_block"),
    )
    return blocks.groupBy("lat_block", "lng_block").agg(
        F.count(F.lit(1)).alias("requests"), F.countDistinct("tile_key").alias("tiles")
    )


def approx_log_delay_quantiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per day: exact count and approximate median and 99th percentile of log delay (s).

    ``percentile_approx`` keeps a bounded sketch per day and merges partial
    sketches across partitions; its rank error is at most ``n / accuracy``.
    """
    days = with_day(requests_once(log, "requested_at", "logged_at")).withColumn(
        "delay", tm.seconds_between(F.col("requested_at"), F.col("logged_at"))
    )
    q = days.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("delay", [0.5, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "day", "n", F.col("q")[0].cast("double").alias("p50"), F.col("q")[1].cast("double").alias("p99")
    )


def split_visits(log: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Split each session into visits separated by gaps of at least ``gap_minutes``.

    Requests are ordered by ``(requested_at, request_id)`` within a session. The
    previous request of each one is found inside its ``(session, time bucket)``
    window; the first request of a bucket takes the last time of the session's
    previous non-empty bucket from a small per-bucket table. Visit numbers are a
    running count of visit starts, again per bucket plus an offset carried from
    earlier buckets. No task ever holds a whole session, however busy it is, and
    the result is the same for any bucket size.
    """
    gap = gap_minutes * tm.MICROS_PER_MINUTE
    width = bucket_minutes * tm.MICROS_PER_MINUTE
    reqs = (
        requests_once(log, "session_id", "requested_at")
        .where(F.col("session_id").isNotNull() & F.col("requested_at").isNotNull())
        .withColumn("t", F.unix_micros("requested_at"))
        .withColumn("bucket", F.floor(F.col("t") / F.lit(width)).cast("bigint"))
    )
    in_bucket = Window.partitionBy("session_id", "bucket").orderBy("t", "request_id")
    reqs = reqs.withColumn("prev_t", F.lag("t").over(in_bucket))

    by_session = Window.partitionBy("session_id").orderBy("bucket")
    buckets = reqs.groupBy("session_id", "bucket").agg(F.max("t").alias("last_t"))
    buckets = buckets.withColumn("carried_t", F.lag("last_t").over(by_session)).drop("last_t")

    starts = (
        reqs.join(buckets, ["session_id", "bucket"])
        .withColumn("prev_t", F.coalesce(F.col("prev_t"), F.col("carried_t")))
        .withColumn(
            "start",
            F.when(F.col("prev_t").isNull() | (F.col("t") - F.col("prev_t") >= gap), 1).otherwise(0),
        )
        .withColumn(
            "local_visit",
            F.sum("start").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    offsets = (
        starts.groupBy("session_id", "bucket")
        .agg(F.sum("start").alias("n_starts"))
        .withColumn(
            "offset",
            F.coalesce(
                F.sum("n_starts").over(by_session.rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .drop("n_starts")
    )
    visits = starts.join(offsets, ["session_id", "bucket"]).withColumn(
        "visit", (F.col("offset") + F.col("local_visit")).cast("int")
    )
    return visits.groupBy("session_id", "visit").agg(
        F.min("requested_at").alias("start_at"),
        F.max("requested_at").alias("end_at"),
        F.count(F.lit(1)).alias("requests"),
    )


# Path fragments that only vulnerability scanners and crawlers ask a tile server for.
PROBE_PATTERN = (
    r"(?i)(\.php|\.env|\.git|wp-|/admin|/cgi-bin|\.\./|\.asp|/etc/passwd|"
    r"/phpmyadmin|/\.well-known/security|/actuator|/solr|/console|/shell|%2e%2e)"
)
# User agents of tools rather than map viewers.
TOOL_AGENT_PATTERN = r"(?i)(bot|crawl|spider|curl|wget|python|scan|nikto|sqlmap|masscan|zgrab|go-http)"


def detect_scanner_sessions(
    log: DataFrame,
    min_requests: int = 5,
    max_not_found_share: float = 0.5,
    long_path: int = 512,
    max_per_minute: int = 120,
) -> DataFrame:
    """Sessions whose requests look like scanners or crawlers rather than map viewers.

    Per session (requests counted once): how many were not tile requests, had a
    malformed key, hit known probe paths or had very long paths, the busiest
    minute, and how many lines came from tool-like user agents. A session is a
    ``scanner`` when it probes, sends a very long path, or is mostly not-found with
    at least ``min_requests`` requests; a ``crawler`` when it is not a scanner but
    exceeds ``max_per_minute`` in a minute or identifies as a tool; else ``viewer``.
    """
    keyed = lookup.keyed_once(log, "session_id", "requested_at", "user_agent").where(
        F.col("session_id").isNotNull()
    )
    path = F.coalesce(F.col("request_path"), F.lit(""))
    feats = keyed.withColumns(
        {
            "not_routed": (~F.col("routed")).cast("int"),
            "bad_key": (F.col("routed") & F.col("tile_key").isNull()).cast("int"),
            "probe": path.rlike(PROBE_PATTERN).cast("int"),
            "path_len": F.length(path),
            "tool": F.coalesce(F.col("user_agent").rlike(TOOL_AGENT_PATTERN), F.lit(False)).cast("int"),
            "minute": tm.utc_minute(F.col("requested_at")),
        }
    )
    per_minute = (
        feats.where(F.col("minute").isNotNull())
        .groupBy("session_id", "minute")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("session_id")
        .agg(F.max("n").alias("peak_per_minute"))
    )
    per = feats.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("not_routed").cast("bigint").alias("not_found"),
        F.sum("bad_key").cast("bigint").alias("bad_keys"),
        F.sum("probe").cast("bigint").alias("probes"),
        F.max("path_len").cast("int").alias("max_path_len"),
        F.countDistinct("request_path").alias("distinct_paths"),
        F.sum("tool").cast("bigint").alias("tool_lines"),
    )
    per = per.join(per_minute, "session_id", "left").withColumn(
        "peak_per_minute", F.coalesce(F.col("peak_per_minute"), F.lit(0)).cast("bigint")
    )
    share = F.col("not_found") / F.col("requests")
    scanner = (
        (F.col("probes") > 0)
        | (F.col("max_path_len") >= long_path)
        | ((F.col("requests") >= min_requests) & (share > max_not_found_share))
    )
    crawler = (F.col("peak_per_minute") > max_per_minute) | (F.col("tool_lines") > 0)
    kind = F.when(scanner, F.lit("scanner")).when(crawler, F.lit("crawler")).otherwise(F.lit("viewer"))
    return per.withColumn("not_found_share", share.cast("double")).withColumn("kind", kind)


def daily_key_counts(log: DataFrame) -> DataFrame:
    """``tile_key, day, requests`` over requests counted once with a key and a time."""
    keyed = with_day(lookup.keyed_once(log, "requested_at"))
    return (
        keyed.where(F.col("tile_key").isNotNull())
        .groupBy("tile_key", "day")
        .agg(F.count(F.lit(1)).alias("requests"))
    )


# Smoothing factors to choose from: the first weighs a month of days almost alike.
SMOOTHING = (0.02, 0.05, 0.1, 0.3)
FIT_DAYS = 3


def _daily_rate(age: Column, span: Column, alpha: float) -> Column:
    """Exponentially weighted mean of ``requests`` over ``span`` days; days without any count as zero."""
    weight = F.lit(alpha) * F.pow(F.lit(1.0 - alpha), age)
    return F.sum(F.when(age >= 0, weight * F.col("requests"))) / (1.0 - F.pow(F.lit(1.0 - alpha), F.max(span)))


def _likely_count(rate: Column) -> Column:
    """Median of a Poisson count with this mean: the guess with the least expected absolute error."""
    return F.greatest(F.lit(0.0), F.floor(rate + 1 / 3 - F.try_divide(F.lit(0.02), rate)).cast("double"))


def fit_smoothing(counts: DataFrame, last_day: date) -> float:
    """The factor of ``SMOOTHING`` that forecast the last ``FIT_DAYS`` days best from the days before them."""
    held = F.explode(F.array(*[F.lit(last_day - timedelta(days=k)) for k in range(FIT_DAYS)]))
    first = F.lit(counts.agg(F.min("day")).first()[0])
    age = F.datediff("held", "day") - 1
    rates = (
        counts.withColumn("held", held)
        .where((age >= -1) & (F.col("held") > first))
        .groupBy("tile_key", "held")
        .agg(
            F.sum(F.when(age == -1, F.col("requests")).otherwise(0)).alias("actual"),
            *[_daily_rate(age, F.datediff("held", first), a).alias(f"r{i}") for i, a in enumerate(SMOOTHING)],
        )
        .fillna(0.0)
    )
    error = lambda i: F.sum(F.abs(_likely_count(F.col(f"r{i}")) - F.col("actual")))
    errors = rates.agg(*[F.coalesce(error(i), F.lit(0.0)) for i in range(len(SMOOTHING))]).first()
    return min(zip(errors, SMOOTHING))[1]


def forecast_from_counts(counts: DataFrame, last_day: date, alpha: float | None = None) -> DataFrame:
    """Next-day forecast per key from the daily counts up to ``last_day``.

    ``expected_requests`` is the key's smoothed daily rate, and ``forecast`` the count that this
    rate makes most likely to be close. ``alpha`` is the smoothing factor; without it, the one
    that did best on the latest days is taken. One aggregation, no per-key series.
    """
    past = counts.where(F.col("day") <= F.lit(last_day))
    if alpha is None:
        alpha = fit_smoothing(past, last_day)
    first = past.agg(F.min("day")).first()[0]
    age = F.datediff(F.lit(last_day), F.col("day"))
    per = past.groupBy("tile_key").agg(
        _daily_rate(age, F.datediff(F.lit(last_day), F.lit(first)) + 1, alpha).alias("expected_requests"),
        F.sum(F.when(age == 0, F.col("requests")).otherwise(0)).cast("bigint").alias("last_day_requests"),
        F.count(F.lit(1)).alias("active_days"),
    )
    return per.select(
        "tile_key",
        F.date_add(F.lit(last_day), 1).alias("forecast_day"),
        _likely_count(F.col("expected_requests")).alias("forecast"),
        "expected_requests",
        "last_day_requests",
        "active_days",
    )


def forecast_tile_demand(log: DataFrame) -> DataFrame:
    """Forecast of next-day requests per tile key, from the whole log up to its last day."""
    counts = daily_key_counts(log).checkpoint()  # small beside the log, and read several times
    last = counts.agg(F.max("day")).first()[0]
    if last is None:
        return forecast_from_counts(counts, date(1970, 1, 1), SMOOTHING[0]).limit(0)
    return forecast_from_counts(counts, last)


# DuckDB reference SQL of the reports, over tile_requests and tile_store.
_ONCE = f"WITH {rq.ONCE_SOURCE_SQL} {rq.KEYED_LINES_SQL}"
_ALL = f"WITH {rq.ALL_SOURCE_SQL} {rq.KEYED_LINES_SQL}"
_DAY = rq.UTC_DAY_SQL

REQUEST_OUTCOME_COUNTS_SQL = f"""{_ONCE}
SELECT status, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM status_lines GROUP BY status
"""

DAILY_HIT_RATIO_SQL = f"""{_ONCE}
SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits,
       CAST(count(*) FILTER (WHERE status = 'fallback') AS BIGINT) AS fallbacks,
       CAST(count(*) FILTER (WHERE status = 'not_found') AS BIGINT) AS not_found,
       CASE WHEN count(*) FILTER (WHERE status IN ('hit', 'fallback')) > 0
            THEN CAST(count(*) FILTER (WHERE status = 'hit') AS DOUBLE)
                 / count(*) FILTER (WHERE status IN ('hit', 'fallback')) END AS hit_ratio
FROM status_lines WHERE requested_at IS NOT NULL GROUP BY 1
"""

TOP_REQUESTED_TILES_SQL = f"""{_ONCE},
counts AS (SELECT tile_key, CAST(count(*) AS BIGINT) AS requests FROM keyed_lines
           WHERE tile_key IS NOT NULL GROUP BY tile_key)
SELECT CAST(row_number() OVER (ORDER BY requests DESC, tile_key) AS INTEGER) AS rank, tile_key, requests,
       EXISTS (SELECT 1 FROM tile_store s WHERE s.tile_key = counts.tile_key) AS stored
FROM counts ORDER BY requests DESC, tile_key LIMIT 20
"""

HEAVY_TILES_SQL = f"""{_ALL},
counts AS (SELECT tile_key, CAST(count(*) AS BIGINT) AS est_requests FROM keyed_lines
           WHERE tile_key IS NOT NULL GROUP BY tile_key)
SELECT tile_key, est_requests FROM counts
WHERE est_requests >= 0.01 * (SELECT sum(est_requests) FROM counts)
"""

MISSING_TILE_DEMAND_SQL = f"""{_ONCE}
SELECT tile_key, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions,
       min(requested_at) AS first_at, max(requested_at) AS last_at
FROM keyed_lines
WHERE tile_key IS NOT NULL AND tile_key NOT IN (SELECT tile_key FROM tile_store)
GROUP BY tile_key
"""

MALFORMED_REQUESTS_SQL = f"""{_ONCE}
SELECT request_path, CASE WHEN routed THEN 'bad_key' ELSE 'not_routed' END AS reason,
       CAST(count(*) AS BIGINT) AS requests
FROM keyed_lines WHERE tile_key IS NULL GROUP BY 1, 2
"""

REQUESTS_PER_ZOOM_SQL = f"""{_ONCE}
SELECT z, CAST(count(*) AS BIGINT) AS requests, CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits
FROM status_lines WHERE routed GROUP BY z
"""

DAILY_SESSIONS_SQL = f"""
SELECT {_DAY} AS day, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT session_id) AS BIGINT) AS sessions
FROM (SELECT DISTINCT * FROM tile_requests) WHERE requested_at IS NOT NULL GROUP BY 1
"""

SESSION_SUMMARY_SQL = f"""{_ONCE}
SELECT session_id, CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT tile_key) AS BIGINT) AS tiles,
       CAST(count(*) FILTER (WHERE status = 'hit') AS BIGINT) AS hits,
       min(requested_at) AS first_at, max(requested_at) AS last_at,
       CAST((epoch_us(max(requested_at)) - epoch_us(min(requested_at))) // 1000000 AS BIGINT) AS duration_s
FROM status_lines WHERE session_id IS NOT NULL GROUP BY session_id
"""

DEDUPED_LOG_SQL = "SELECT DISTINCT * FROM tile_requests"

LATE_LOG_LINES_SQL = """
SELECT request_id, requested_at, logged_at,
       CAST((epoch_us(logged_at) - epoch_us(requested_at)) // 1000000 AS BIGINT) AS delay_s
FROM (SELECT DISTINCT * FROM tile_requests)
WHERE requested_at IS NOT NULL AND epoch_us(logged_at) - epoch_us(requested_at) > 3600000000
"""

_MINUTES_SQL = f"""
WITH minutes AS (
  SELECT {_DAY} AS day, date_trunc('minute', timezone('UTC', requested_at)) AS minute, count(*) AS c
  FROM (SELECT DISTINCT * FROM tile_requests) WHERE requested_at IS NOT NULL GROUP BY 1, 2)
"""

MINUTE_LOAD_PERCENTILES_SQL = f"""{_MINUTES_SQL},
days AS (SELECT day, list_sort(list(c)) AS l, count(*) AS busy, max(c) AS peak FROM minutes GROUP BY day)
SELECT day,
       CAST(CASE WHEN 1440 - busy >= 720 THEN 0 ELSE l[720 - (1440 - busy)] END AS BIGINT) AS p50,
       CAST(CASE WHEN 1440 - busy >= 1368 THEN 0 ELSE l[1368 - (1440 - busy)] END AS BIGINT) AS p95,
       CAST(peak AS BIGINT) AS peak
FROM days
"""

BUSIEST_MINUTE_PER_DAY_SQL = f"""{_MINUTES_SQL}
SELECT day, timezone('UTC', minute) AS minute, CAST(c AS BIGINT) AS requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY c DESC, minute) AS rn FROM minutes)
WHERE rn = 1
"""

DAILY_TOP_TILES_SQL = f"""{_ONCE},
counts AS (SELECT {_DAY} AS day, tile_key, count(*) AS requests FROM keyed_lines
           WHERE tile_key IS NOT NULL AND requested_at IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, tile_key, CAST(requests AS BIGINT) AS requests FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY requests DESC, tile_key) AS rank FROM counts)
WHERE rank <= 5
"""

CACHE_WARM_LIST_SQL = f"""{_ONCE},
hits AS (SELECT tile_key, count(*) AS requests FROM status_lines WHERE status = 'hit' GROUP BY tile_key),
run AS (SELECT *, row_number() OVER w AS rank, sum(requests) OVER w AS cum, sum(requests) OVER () AS total
        FROM hits WINDOW w AS (ORDER BY requests DESC, tile_key ROWS UNBOUNDED PRECEDING))
SELECT CAST(rank AS INTEGER) AS rank, tile_key, CAST(requests AS BIGINT) AS requests,
       CAST(cum AS DOUBLE) / total AS cum_share
FROM run WHERE cum - requests < 0.9 * total
"""

REQUEST_HEAT_BLOCKS_SQL = f"""{_ONCE},
cells AS (
  SELECT tile_key, CAST(x AS INTEGER) AS sx, CAST(180 - CAST(y AS HUGEINT) AS INTEGER) AS sy
  FROM keyed_lines WHERE tile_key IS NOT NULL AND key_zoom = 7)
SELECT CAST(floor((sy - 90) / 10) * 10 AS INTEGER) AS lat_block,
       CAST(floor((sx - 180) / 10) * 10 AS INTEGER) AS lng_block,
       CAST(count(*) AS BIGINT) AS requests, CAST(count(DISTINCT tile_key) AS BIGINT) AS tiles
FROM cells WHERE sx BETWEEN 0 AND 359 AND sy BETWEEN 0 AND 179 GROUP BY 1, 2
"""

SPLIT_VISITS_SQL = """
WITH reqs AS (
  SELECT * FROM (SELECT DISTINCT * FROM tile_requests)
  WHERE session_id IS NOT NULL AND requested_at IS NOT NULL),
gaps AS (
  SELECT *, lag(requested_at) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS prev
  FROM reqs),
starts AS (
  SELECT *, CASE WHEN prev IS NULL OR epoch_us(requested_at) - epoch_us(prev) >= 1800000000 THEN 1 ELSE 0 END AS s
  FROM gaps),
numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY requested_at, request_id ROWS UNBOUNDED PRECEDING) AS visit
  FROM starts)
SELECT session_id, CAST(visit AS INTEGER) AS visit, min(requested_at) AS start_at, max(requested_at) AS end_at,
       CAST(count(*) AS BIGINT) AS requests
FROM numbered GROUP BY 1, 2
"""


def daily_served_bytes(log: DataFrame, tiles: DataFrame, default_image_bytes: int) -> DataFrame:
    """Per UTC day: hits and fallbacks, and the image bytes each sent, to size a cache.

    Hits send the stored image; fallbacks send the default image of
    ``default_image_bytes``. Requests are counted once, by day and key, and these
    counts are joined with the stored image sizes. Neither the log nor image bytes
    move for the join, and a hot tile is one row a day.
    """
    sizes = tiles.select("tile_key", F.length("image").cast("bigint").alias("size")).where(
        F.col("tile_key").isNotNull()
    )
    reqs = with_day(lookup.keyed_once(log, "requested_at")).where(F.col("routed"))
    counts = reqs.groupBy("day", "tile_key").agg(F.count(F.lit(1)).alias("requests"))
    hit = F.col("size").isNotNull()
    days = counts.join(sizes, "tile_key", "left").groupBy("day").agg(
        F.sum(F.when(hit, F.col("requests")).otherwise(0)).alias("hits"),
        F.sum(F.when(hit, 0).otherwise(F.col("requests"))).alias("fallbacks"),
        F.sum(F.when(hit, F.col("requests") * F.col("size")).otherwise(0)).alias("hit_bytes"),
    )
    return days.withColumn("fallback_bytes", F.col("fallbacks") * F.lit(default_image_bytes).cast("bigint")).withColumn(
        "bytes", F.col("hit_bytes") + F.col("fallback_bytes")
    )


def daily_served_bytes_sql(default_image_bytes: int) -> str:
    """DuckDB reference SQL of ``daily_served_bytes``."""
    return f"""{_ONCE},
sized AS (
  SELECT k.requested_at, s.size FROM keyed_lines k
  LEFT JOIN (SELECT tile_key, octet_length(image) AS size FROM tile_store) s ON k.tile_key = s.tile_key
  WHERE k.routed AND k.requested_at IS NOT NULL)
SELECT {_DAY} AS day, CAST(count(size) AS BIGINT) AS hits, CAST(count(*) - count(size) AS BIGINT) AS fallbacks,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS hit_bytes,
       CAST((count(*) - count(size)) * {default_image_bytes} AS BIGINT) AS fallback_bytes,
       CAST(coalesce(sum(size), 0) + (count(*) - count(size)) * {default_image_bytes} AS BIGINT) AS bytes
FROM sized GROUP BY 1
"""

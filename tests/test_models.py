"""Scanner flags on made-up sessions, and forecast accuracy on held-out days."""

import datetime as dt

from pyspark.sql import functions as F

from reliefmap import jobs, schemas
from reliefmap.operators import request_log
from tests.conftest import data_dir

T0 = dt.datetime(2026, 9, 1, 8)


def test_scanner_crawler_and_viewer_sessions(spark):
    # Made-up sessions: a viewer panning around, a probe of admin paths, a fast fetcher.
    rows, rid = [], 0

    def add(session, path, seconds, agent="Mozilla/5.0"):
        nonlocal rid
        rid += 1
        t = T0 + dt.timedelta(seconds=seconds)
        rows.append((rid, t, t, session, path, agent))

    for i in range(30):
        add("viewer", f"/api.tiles/7/{240 + i % 5}/{50 + i % 3}", i * 20)
    for i, p in enumerate(["/wp-login.php", "/.env", "/admin", "/", "/.git/config", "/api.tiles/7/1/1"]):
        add("probe", p, i, "curl/8.1")
    for i in range(200):
        add("fetcher", f"/api.tiles/7/{i % 360}/{1 + i % 180}", i // 10, "tilefetch/1.0 (+batch prefetcher)")
    log = spark.createDataFrame(rows, schemas.REQUESTS)
    kinds = {r["session_id"]: r["kind"] for r in request_log.detect_scanner_sessions(log).collect()}
    assert kinds == {"viewer": "viewer", "probe": "scanner", "fetcher": "crawler"}


def test_forecast_recovers_steady_demand(spark):
    # Made-up counts: one key steady at 10 a day, one at 3 a day with gaps.
    days = [dt.date(2026, 9, d) for d in range(1, 21)]
    rows = [("a", d, 10) for d in days] + [("b", d, 3) for d in days[::2]]
    counts = spark.createDataFrame(rows, "tile_key string, day date, requests bigint")
    got = {r["tile_key"]: r for r in request_log.forecast_from_counts(counts, days[-1]).collect()}
    assert abs(got["a"]["expected_requests"] - 10) < 1e-9 and got["a"]["forecast"] == 10
    assert 1.0 < got["b"]["expected_requests"] < 3.0 and got["b"]["forecast"] in (1, 2)


def test_forecast_beats_zero_and_mean_on_held_out_days(spark):
    counts = request_log.daily_key_counts(jobs.request_lines(spark, data_dir("sf0.1"))).cache()
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    model = zero = mean = 0
    for back in range(4):
        day = last - dt.timedelta(days=back)
        before = counts.where(F.col("day") < F.lit(day))
        means = before.groupBy("tile_key").agg((F.sum("requests") / (day - first).days).alias("mean"))
        actual = counts.where(F.col("day") == F.lit(day)).select("tile_key", F.col("requests").alias("actual"))
        forecast = request_log.forecast_from_counts(counts, day - dt.timedelta(days=1)).select("tile_key", "forecast")
        scored = forecast.join(means, "tile_key").join(actual, "tile_key", "full_outer").fillna(0)
        off = lambda guess: F.sum(F.abs(F.col(guess) - F.col("actual")))
        errors = scored.agg(off("forecast"), F.sum("actual"), off("mean")).first()
        model, zero, mean = (a + b for a, b in zip((model, zero, mean), errors))
    assert model < mean < zero

"""Approximate jobs stay within their stated error bounds of exact answers."""

import math

from pyspark.sql import functions as F

from reliefmap import jobs
from reliefmap.operators import request_log, terrain
from tests.conftest import data_dir


def test_daily_sessions_estimate_within_five_percent(spark):
    tables = data_dir("sf0.1")
    exact = {r["day"]: r["sessions"] for r in jobs.daily_sessions(spark, tables).collect()}
    est = {r["day"]: r["est_sessions"] for r in jobs.approx_daily_sessions(spark, tables).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def _rank_ok(values, v, q, tolerance):
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return ranks and min(abs(r - target) for r in ranks) <= tolerance * n


def test_elevation_quantile_estimates_are_close_ranks(spark):
    tables = data_dir("sf0.01")
    files = jobs.dem_files(spark, tables)
    grids = {(r["lat"], r["lng"]): [h for h in r["heights"] if h != -32768]
             for r in terrain.cell_grids(files, jobs.TABLE_SIDE).collect()}
    for r in jobs.approx_elevation_quantiles(spark, tables).collect():
        vals = grids[(r["lat"], r["lng"])]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5, 0.01) and _rank_ok(vals, r["p90"], 0.9, 0.01)


def test_log_delay_quantile_estimates_are_close_ranks(spark):
    tables = data_dir("sf0.01")
    log = jobs.request_lines(spark, tables)
    once = request_log.with_day(request_log.requests_once(log, "requested_at", "logged_at"))
    delays = {}
    for r in once.select("day", ((F.unix_micros("logged_at") - F.unix_micros("requested_at")) / 1e6).alias("d")).collect():
        delays.setdefault(r["day"], []).append(r["d"])
    for r in jobs.approx_log_delay_quantiles(spark, tables).collect():
        vals = delays[r["day"]]
        assert r["n"] == len(vals)
        assert _rank_ok(vals, r["p50"], 0.5, 0.01) and _rank_ok(vals, r["p99"], 0.99, 0.01)


def test_heavy_tiles_bounds(spark):
    tables = data_dir("sf0.01")
    log = jobs.request_lines(spark, tables)
    keyed = request_log.lookup.with_key(log).where(F.col("tile_key").isNotNull())
    counts = {r["tile_key"]: r["count"] for r in keyed.groupBy("tile_key").count().collect()}
    n = sum(counts.values())
    got = {r["tile_key"]: r["est_requests"] for r in jobs.approx_heavy_tiles(spark, tables).collect()}
    for key, c in counts.items():
        if c >= 0.01 * n:
            assert key in got
        if c < 0.009 * n:
            assert key not in got
    for key, est in got.items():
        assert abs(est - counts[key]) <= 0.001 * n

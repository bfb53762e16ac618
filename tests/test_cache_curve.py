"""Cache sizes against a cache that is played through request by request."""

import datetime as dt
import random

import pytest

from reliefmap import jobs, schemas
from reliefmap.operators.cache_curve import tile_cache_curve
from tests.conftest import data_dir
from tests.test_next_tile import log_of
from tests.test_tileset import tile, tiles

T0 = dt.datetime(2026, 9, 1)


def played(keys):
    """Hits of a cache of each size, by moving every requested tile to the front of a list."""
    recent, needed = [], []
    for key in keys:
        if key in recent:
            needed.append(recent.index(key) + 1)
            recent.remove(key)
        recent.insert(0, key)
    return {n: sum(m <= n for m in needed) for n in set(needed)}


@pytest.mark.parametrize("run_length", [7, 60, 1_000_000])
def test_matches_a_played_cache(spark, run_length):
    rng = random.Random(run_length)
    visits = [(None, T0 + dt.timedelta(minutes=rng.randrange(99)), int(rng.paretovariate(0.7)) % 40) for _ in range(300)]
    visits += [(None, None, 3), (None, T0, None)]
    stored = tiles(spark, [tile(7, x, 130, b"") for x in range(30)])
    in_order = [x for i, (_, t, x) in sorted(enumerate(visits), key=lambda v: (v[1][1] or T0, v[0])) if t and x is not None and x < 30]
    rows = tile_cache_curve(log_of(spark, visits), stored, run_length).collect()
    assert {r.tiles: r.hits for r in rows} == played(in_order)
    assert all(r.hit_ratio == r.hits / len(in_order) for r in rows)
    assert max(r.hits for r in rows) == len(in_order) - len(set(in_order))


def test_runs_do_not_change_a_real_log(spark):
    log, stored = jobs.request_lines(spark, data_dir("sf0.01")), jobs.tile_table(spark, data_dir("sf0.01"))
    assert set(tile_cache_curve(log, stored, 900).collect()) == set(tile_cache_curve(log, stored).collect())


def test_nothing_requested(spark):
    log = spark.createDataFrame([], schemas.REQUESTS)
    assert tile_cache_curve(log, tiles(spark, [tile(7, 1, 1, b"")])).count() == 0

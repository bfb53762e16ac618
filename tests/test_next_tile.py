"""Next-tile forecasts on made-up sessions, and against the most requested tile on a real-sized log."""

import datetime as dt
import random
from collections import Counter, defaultdict

from reliefmap import jobs, schemas
from reliefmap.operators.next_tile import next_tile_forecast, with_history
from tests.conftest import data_dir

T0 = dt.datetime(2026, 9, 1)


def log_of(spark, visits):
    """Log lines of ``(session, time, x)``, some shipped twice; x is the tile's column."""
    rows = [(i, t, t, session, None if x is None else f"/api.tiles/7/{x}/50", None) for i, (session, t, x) in enumerate(visits)]
    return spark.createDataFrame(rows + rows[::7], schemas.REQUESTS)


def walks(rng, days, sessions):
    """Made-up sessions that follow one of four routes, which share tiles but leave them differently."""
    routes = [[1, 2, 3, 4, 5, 6], [9, 2, 3, 8, 5, 1], [7, 7, 3, 4, 9, 9], [6, 5, 4, 3, 2, 1]]
    for day in range(days):
        for s in range(sessions):
            start = T0 + dt.timedelta(days=day, seconds=rng.randrange(3600 * 20))
            for i, x in enumerate(rng.choice(routes)):
                yield f"{day}-{s}", start + dt.timedelta(minutes=i * 11), x if rng.random() < 0.95 else rng.randint(1, 99)


def share_right(rows):
    return sum(r.forecast == r.tile_key for r in rows) / len(rows)


def test_routes_are_learned(spark):
    visits = list(walks(random.Random(2), 6, 60))
    rows = next_tile_forecast(log_of(spark, visits)).collect()
    last_day = [v for v in visits if v[1] >= T0 + dt.timedelta(days=5)]
    firsts = {}
    for i, v in enumerate(visits):
        firsts.setdefault(v[0], i)
    assert {r.request_id for r in rows} == {i for i, v in enumerate(visits) if v in last_day and firsts[v[0]] != i}
    assert len(rows) == len({r.request_id for r in rows})
    assert share_right(rows) > 0.7


def test_history_crosses_time_buckets(spark):
    rng = random.Random(4)
    visits = [(rng.choice("ab"), T0 + dt.timedelta(minutes=rng.randrange(2000)), rng.randint(1, 5)) for _ in range(150)]
    visits += [(None, T0, 3), ("a", None, 3), ("a", T0, None)]
    expected, seen = {}, defaultdict(list)
    for i, (session, t, x) in sorted(enumerate(visits), key=lambda v: (v[1][1] or T0, v[0])):
        if session and t and x:
            expected[i] = seen[session][-3:]
            seen[session].append(f"{x},130,7")
    got = {r.request_id: r.before for r in with_history(log_of(spark, visits), bucket_minutes=20).collect()}
    assert got == expected


def test_no_worse_than_the_most_requested_tile(spark):
    log = jobs.request_lines(spark, data_dir("sf0.1"))
    rows = next_tile_forecast(log).collect()
    usual = Counter(r.tile_key for r in rows).most_common(1)[0][1] / len(rows)
    assert len(rows) > 1000 and share_right(rows) >= usual - 0.02


def test_first_day_and_empty_log(spark):
    one_day = log_of(spark, [("a", T0, 1), ("a", T0, 2)])
    assert [(r.request_id, r.forecast) for r in next_tile_forecast(one_day).collect()] == [(1, None)]
    assert next_tile_forecast(one_day.limit(0)).count() == 0
